"""Test cluster usage, attribution and pricing on a dataset small enough to verify by hand.

A single four-core node runs for one hour at a cloud cost of 8. The `shop` project uses one core, while `search`
and the platform each use half a core, leaving two cores idle.
"""

from __future__ import annotations

import pytest

from spendloom import Inputs, Scope, Warehouse
from spendloom.functions.frames import aggregate, with_columns, join_null_safe
from spendloom.operators.cost_shares import MATCH_KEYS
from spendloom.plans import attribution, cluster_days, cost_model, tables
from tests.comparing import (
    assert_rows_equal,
    assert_tables_equal,
    list_data_files,
    collect_rows,
)
from tests.rows import (
    AWS,
    CLUSTER,
    OTHER_CLUSTER,
    aws_line,
    utc_date,
    pod_hour,
    price_list,
    rate,
    source,
    tag_key,
)

pytestmark = pytest.mark.slow


def make_pod_hours(time: str = "02-01") -> list[dict]:
    return [
        pod_hour(time, cores, namespace=namespace)
        for namespace, cores in (("shop", 1), ("search", 0.5), ("kube-dns", 0.5))
    ]


def make_instance_line(time: str = "02-01", cost: float = 8.0) -> dict:
    return aws_line(time, cost, lineitem_resourceid="arn:instance/i-aaa")


def test_incremental_monthly_refresh_matches_full_refresh(spark, inputs_of, warehouse):
    # Only February's data identifies the node as a master, which also affects how January's idle capacity is classified.
    inputs = inputs_of(
        pod_usage=[
            *make_pod_hours("01-31"),
            pod_hour("02-01", namespace="platform-apiserver"),
        ]
    )
    full_refresh_warehouse = Warehouse.scratch(spark)
    for target_warehouse, scopes in (
        (full_refresh_warehouse, [Scope()]),
        (
            warehouse,
            [Scope(end=utc_date("01-31")), *[Scope(start=utc_date("02-01"))] * 2],
        ),
    ):
        for scope in scopes:
            cluster_days.refresh_cluster_usage(inputs, target_warehouse, scope)
            cluster_days.refresh_inventory(inputs, target_warehouse, scope)

    assert_tables_equal(
        warehouse,
        full_refresh_warehouse,
        tables.CLUSTER_USAGE,
        tables.NODES,
        tables.INVENTORY,
    )
    unallocated_df = warehouse.read(
        tables.CLUSTER_USAGE, "row_kind = 'unallocated'"
    ).select("namespace", "cpu_effective_hours")
    assert_rows_equal(
        unallocated_df, [("Platform unallocated", 2.0), ("Platform unallocated", 3.0)]
    )


def test_nodes_and_hosted_clusters_are_retained_when_missing_from_input(
    inputs_of, warehouse
):
    for inputs in (
        inputs_of(pod_usage=make_pod_hours(), aws_line_items=[make_instance_line()]),
        inputs_of(pod_usage=[pod_hour(node="node-b")]),
    ):
        nodes_df = cluster_days.refresh_nodes(inputs, warehouse)
        hosted_clusters_df = attribution.refresh_hosted_clusters(inputs, warehouse)
    assert_rows_equal(nodes_df.select("node"), [("node-a",), ("node-b",)])
    assert_rows_equal(hosted_clusters_df, [(CLUSTER, "AWS", AWS, 1)])


def test_attribution_overwrites_only_scoped_dates(inputs_of, warehouse):
    def make_inputs(cost: float) -> Inputs:
        return inputs_of(
            pod_usage=make_pod_hours("02-01") + make_pod_hours("02-02"),
            aws_line_items=[
                make_instance_line("02-01", cost),
                make_instance_line("02-02", cost),
            ],
        )

    attribution.refresh_cloud_on_cluster(make_inputs(8.0), warehouse, "AWS")
    attribution.refresh_cloud_on_cluster(
        make_inputs(16.0),
        warehouse,
        "AWS",
        Scope([AWS], utc_date("02-02"), utc_date("02-02")),
    )

    shop_df = warehouse.read(tables.CLOUD_ON_CLUSTER["AWS"], "namespace = 'shop'")
    assert_rows_equal(
        shop_df.selectExpr("day(usage_date)", "cost"), [(1, 2.0), (2, 4.0)]
    )
    totals_df = warehouse.read(
        tables.ROLLUPS["cloud_on_cluster_rollups"], "rollup_name = 'cost'"
    )
    assert_rows_equal(
        totals_df.selectExpr("day(usage_date)", "cost"), [(1, 8.0), (2, 16.0)]
    )


def test_cluster_overwrite_preserves_other_cluster_on_same_instance(
    inputs_of, warehouse
):
    def write_attribution(cost: float, cluster_ids: list[int] | None) -> None:
        pod_rows = [pod_hour(), pod_hour(source_id=OTHER_CLUSTER)]
        inputs = inputs_of(
            pod_usage=pod_rows, aws_line_items=[make_instance_line(cost=cost)]
        )
        plan = attribution.Attribution(
            inputs, columns=attribution.COMMON_COLUMNS, reuse=True
        )
        attribution.store_common_summary(plan, warehouse, cluster_ids)
        attribution.store_attributed_rollups(plan, warehouse, cluster_ids)

    write_attribution(8.0, None)
    write_attribution(20.0, [OTHER_CLUSTER])
    rollup_df = warehouse.read(
        tables.ROLLUPS["cloud_on_cluster_rollups"], "rollup_name = 'cost'"
    )
    for df in (warehouse.read(tables.ALL_CLOUDS_ON_CLUSTER), rollup_df):
        assert_rows_equal(
            aggregate(df, ["cluster_source_id"], cost="sum(cost)"),
            [(CLUSTER, 4.0), (OTHER_CLUSTER, 10.0)],
        )


def test_tagged_line_items_are_attributed_to_cluster_matched_outside_date_range(
    inputs_of,
):
    inputs = inputs_of(
        pod_usage=make_pod_hours("02-01") + make_pod_hours("02-09"),
        aws_line_items=[
            make_instance_line("02-01"),
            aws_line("02-09", 5.0, resourcetags={"cluster_project": "shop"}),
        ],
        tag_keys=[tag_key("AWS", "cluster_project")],
    )
    plan = attribution.Attribution(inputs, Scope(start=utc_date("02-05")))
    assert_rows_equal(
        plan.summary(["namespace"], ["cost"]).select("namespace", "cost"),
        [("shop", 5.0)],
    )


def test_new_cost_model_replaces_old_costs_without_rewriting_usage(
    inputs_of, warehouse
):
    def make_inputs(*rates: dict) -> Inputs:
        clusters = [
            source(cluster_id, "Cluster", price_lists=[price_list(*rates)])
            for cluster_id in (CLUSTER, OTHER_CLUSTER)
        ]
        other_cluster_pod = pod_hour(source_id=OTHER_CLUSTER, resource_id="elsewhere")
        return inputs_of(
            pod_usage=[*make_pod_hours(), other_cluster_pod],
            aws_line_items=[make_instance_line()],
            cost_sources=clusters,
        )

    cluster_days.refresh_cluster_usage(make_inputs(), warehouse)
    usage_files_before = list_data_files(warehouse, tables.CLUSTER_USAGE)
    cost_model.apply_cost_model(
        make_inputs(rate("node_cost_per_month", 290.0)), warehouse, utc_date("03-15")
    )
    cost_model.apply_cost_model(
        make_inputs(rate("cpu_core_usage_per_hour", 1.0)),
        warehouse,
        utc_date("03-15"),
        Scope([CLUSTER]),
    )

    costs_df = aggregate(
        cluster_days.read_cluster_facts(warehouse),
        ["source_id", "namespace"],
        before="sum(total_cost)",
        after="sum(total_cost + distributed_cost)",
    )
    assert_rows_equal(
        costs_df,
        [
            (CLUSTER, "shop", 3.0, 8.0),
            (CLUSTER, "search", 1.5, 4.0),
            (CLUSTER, "kube-dns", 1.5, 0.0),
            (CLUSTER, "Worker unallocated", 6.0, 0.0),
            (OTHER_CLUSTER, "shop", 2.5, 10.0),
            (OTHER_CLUSTER, "Worker unallocated", 7.5, 0.0),
        ],
    )
    assert list_data_files(warehouse, tables.CLUSTER_USAGE) == usage_files_before


def test_pricing_uses_price_list_valid_on_first_day_of_month(inputs_of):
    price_lists = [
        price_list(rate("cpu_core_usage_per_hour", 1.0), priority=2),
        price_list(
            rate("cpu_core_usage_per_hour", 5.0),
            valid_from=utc_date("10-02"),
            valid_to=utc_date("11-01"),
        ),
    ]
    inputs = inputs_of(
        pod_usage=[pod_hour(f"{month}-15") for month in (10, 11, 12)],
        cost_sources=[source(CLUSTER, "Cluster", price_lists=price_lists)],
    )
    costs_df = cost_model.CostModel(inputs, reuse=False).usage_costs.where(
        "namespace = 'shop'"
    )
    assert_rows_equal(
        costs_df.selectExpr("month(usage_date)", "cost"),
        [(10, 1.0), (11, 5.0), (12, 1.0)],
    )


def test_allocation_and_distribution_preserve_total_cost(spark, awkward_dir):
    model = cost_model.CostModel(Inputs(spark, awkward_dir))
    distributed_df = model.facts(utc_date("03-15")).where("row_kind = 'distributed'")
    pool_balances_df = aggregate(
        distributed_df,
        ["rate_type", "source_id", "usage_date"],
        balance="sum(distributed_cost)",
    )
    rate_types = [
        *cost_model.OVERHEAD_POOLS,
        *cost_model.UNATTRIBUTED_POOLS,
        cost_model.GPU_POOL,
    ]
    assert_rows_equal(
        aggregate(pool_balances_df, ["rate_type"], worst="max(abs(balance))"),
        [(rate_type, 0.0) for rate_type in rate_types],
    )

    expected_totals = collect_rows(
        aggregate(model.costs, ["source_id"], cost="sum(total_cost)")
    )
    assert_rows_equal(
        aggregate(model.costs_by_labels, ["source_id"], cost="sum(total_cost)"),
        expected_totals,
    )
    assert_rows_equal(
        aggregate(
            model.costs_by_rate(utc_date("03-15")), ["source_id"], cost="sum(cost)"
        ),
        expected_totals,
    )

    # Divide by the duplicate count so that identical billed rows are checked as separate line items.
    line_item_columns = model.attribution.billed.columns
    line_shares_df = model.attribution.lines.join(model.attribution.shares, MATCH_KEYS)
    allocated_df = aggregate(
        line_shares_df, [*line_item_columns, "match_type"], given="sum(part * fraction)"
    )
    duplicate_counts_df = aggregate(
        model.attribution.billed, line_item_columns, copies="count(*)"
    )
    allocation_ratios_df = with_columns(
        join_null_safe(allocated_df, duplicate_counts_df, line_item_columns),
        whole="given / copies",
    )
    ratio_bounds_df = aggregate(
        allocation_ratios_df, ["match_type"], least="min(whole)", most="max(whole)"
    )
    assert_rows_equal(
        ratio_bounds_df,
        [(match_type, 1.0, 1.0) for match_type in ("node", "volume", "network", "tag")],
    )
