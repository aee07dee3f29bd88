"""Tests for report requests against a warehouse populated by running the daily job through the CLI."""

from __future__ import annotations

import pytest

from spendloom import Inputs, Warehouse
from spendloom.cli import main
from spendloom.operators.org_units import get_subtree_unit_ids
from spendloom.operators.projects import CostGroupRule
from spendloom.operators.reports.selection import FieldFilter, Period
from spendloom.plans import tables
from spendloom.plans.reconciliation import (
    reconcile_cloud_costs,
    reconcile_cluster_usage,
)
from spendloom.plans.report_types import REPORT_TYPES
from spendloom.plans.reporting import (
    ReportRequest,
    build_report,
    build_forecast_report,
    choose_table,
)
from spendloom.plans.shared import parallel_map
from spendloom.queries.reports import report_request
from tests.comparing import assert_rows_equal, collect_rows
from tests.rows import (
    AWS,
    CLUSTER,
    aws_line,
    utc_date,
    gcp_line,
    org_row,
    pod_hour,
    source,
    tag_key,
    write_tables,
)

pytestmark = pytest.mark.slow

MARCH = Period.month(utc_date("03-14"))


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    def make_line_item(
        start_time: str, service: str, cost_eur: float, **columns: object
    ) -> dict:
        return aws_line(start_time, cost_eur, lineitem_productcode=service, **columns)

    instance_columns = {
        "lineitem_resourceid": "i-aaa",
        "product_productfamily": "Compute Instance",
    }
    lines = [
        make_line_item("02-01", "AmazonEC2", 2.0),
        make_line_item(
            "03-01",
            "AmazonEC2",
            4.0,
            resourcetags={"env": "prod"},
            lineitem_blendedcost=3.0,
            **instance_columns,
        ),
        make_line_item(
            "03-01",
            "AmazonS3",
            1.0,
            product_region="west",
            costcategory={"team": "data"},
        ),
        make_line_item("03-02", "AmazonRDS", 2.0, lineitem_usageaccountid="008"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("inputs"),
        aws_line_items=lines,
        gcp_line_items=[
            gcp_line(f"03-{n:02}", float(n), labels={"app": "shop"})
            for n in range(1, 15)
        ],
        pod_usage=[
            pod_hour(
                "03-01", pod_request_cpu_core_seconds=7200.0, pod_labels={"app": "web"}
            ),
            pod_hour("03-01", namespace="kube-dns"),
        ],
        org_units=[
            org_row("root"),
            org_row("labs", parent_unit_id="root"),
            org_row("labs", account_id="008"),
        ],
        cost_sources=[
            source(AWS, "AWS", currency="EUR", exchange_rate=0.5),
            source(CLUSTER, "Cluster"),
        ],
        tag_keys=[
            tag_key("AWS", "env", parent_key="environment"),
            tag_key("GCP", "app"),
            tag_key("Cluster", "app"),
        ],
    )


@pytest.fixture(scope="module")
def filled(spark, folder, tmp_path_factory) -> Warehouse:
    root = str(tmp_path_factory.mktemp("warehouse"))
    main(
        [
            "run",
            "daily",
            "--data",
            folder,
            "--warehouse",
            root,
            "--as-of",
            "2024-03-15",
        ],
        spark,
    )
    return Warehouse(spark, root)


@pytest.fixture
def report(spark, folder, filled):
    def run_report(
        columns: str,
        provider: str = "AWS",
        report_type: str = "costs",
        **options: object,
    ) -> list[tuple]:
        result_df = build_report(
            ReportRequest(provider, report_type, MARCH, **options),
            filled,
            Inputs(spark, folder)["cost_sources"],
        )
        return collect_rows(result_df.selectExpr(*columns.split()))

    return run_report


def test_selects_smallest_table_with_all_required_fields(filled):
    def get_selected_table(**options: object) -> str:
        table, condition = choose_table(
            ReportRequest("AWS", "costs", MARCH, **options), filled
        )
        return "summary" if table == tables.CLOUD_SUMMARIES["AWS"] else condition

    assert get_selected_table() == "rollup_name = 'cost'"
    assert (
        get_selected_table(access={"account_id": ["007"]})
        == "rollup_name = 'cost_by_account'"
    )
    assert (
        get_selected_table(
            group_by=["service"], filters={"account_id": FieldFilter(["7"])}
        )
        == "rollup_name = 'cost_by_service'"
    )
    assert (
        get_selected_table(
            group_by=["service"], exclusions={"region": FieldFilter(["west"])}
        )
        == "summary"
    )
    assert get_selected_table(group_by=["tag:environment"]) == "summary"


def test_top_n_groups_are_zero_filled_and_others_row_sorts_last(report):
    rows = report(
        "day(period_start) service total_cost",
        group_by=["service"],
        limit=1,
        with_total=True,
    )
    assert rows == [
        (1, "AmazonEC2", 8),
        (1, "Others", 2),
        (2, "AmazonEC2", 0),
        (2, "Others", 4),
        (None, None, 14),
    ]
    assert report("service", resolution="monthly", group_by=["service"], limit=2)[
        -1
    ] == ("Other",)


def test_page_sorted_by_name_omits_others_row(report):
    page_options = {
        "group_by": ["service"],
        "order_by": "service",
        "descending": False,
        "limit": 1,
        "offset": 1,
    }
    assert report("service rank_no", resolution="monthly", **page_options) == [
        ("AmazonRDS", 2)
    ]


def test_total_row_covers_all_pages(report):
    page_options = {
        "resolution": "monthly",
        "group_by": ["service"],
        "limit": 1,
        "offset": 1,
        "with_total": True,
    }
    assert report("service total_cost", **page_options) == [
        ("AmazonRDS", 4),
        (None, 14),
    ]


def test_sorts_groups_by_delta(report):
    delta_options = {
        "resolution": "monthly",
        "group_by": ["service"],
        "delta": "total_cost",
        "order_by": "delta",
    }
    assert report("service delta_percent", descending=False, **delta_options)[0] == (
        "AmazonEC2",
        100,
    )
    assert report("service delta_percent", limit=1, **delta_options) == [
        ("AmazonEC2", 100),
        ("Others", None),
    ]


def test_combines_filters_exclusions_and_access_lists(report):
    rows = report(
        "service total_cost",
        group_by=["service"],
        filters={"service": FieldFilter(contains=["amazon"])},
        exclusions={"region": FieldFilter(exactly=["west"])},
        access={"account_id": ["007"]},
        currency="EUR",
    )
    assert rows == [("AmazonEC2", 4)]
    assert report("total_cost", access={"account_id": []}) == []


def test_tags_are_reported_under_parent_key(report):
    rows = report(
        "`tag:environment` total_cost",
        resolution="monthly",
        group_by=["tag:environment"],
    )
    assert rows == [("prod", 8), ("No-environment", 6)]


@pytest.mark.parametrize(
    ("provider", "field", "expected"),
    [
        ("AWS", "category:team", [("No-team", 12), ("data", 2)]),
        ("CloudOnCluster", "tag:environment", [("prod", 8)]),
        ("CloudOnCluster", "source_name", [(f"source-{CLUSTER}", 8)]),
        ("Cluster", "tag:app", [("No-app", 2), ("web", 2)]),
    ],
)
def test_groups_costs_by_fields_missing_from_detail_table(
    report, provider, field, expected
):
    assert (
        report(
            f"`{field}` total_cost", provider, resolution="monthly", group_by=[field]
        )
        == expected
    )


def test_multi_column_filter_matches_either_column(report):
    or_filter = {"service|region": FieldFilter(contains=["rds", "west"])}
    assert report("total_cost", resolution="monthly", filters=or_filter) == [(6,)]


def test_org_unit_access_includes_descendants(spark, folder, report):
    unit_ids = get_subtree_unit_ids(
        Inputs(spark, folder)["org_units"], ["root"], utc_date("03-14")
    )
    assert report(
        "account_id", group_by=["account_id"], access={"org_unit_id": unit_ids}
    ) == [("008",)]


def test_groups_instances_by_tag_with_blended_cost(report):
    options = {
        "resolution": "monthly",
        "group_by": ["resource_id", "tag:environment"],
        "cost_type": "blended_cost",
    }
    assert report(
        "resource_id `tag:environment` total_cost", "AWS", "instances", **options
    ) == [("i-aaa", "prod", 6)]


def test_reports_usage_and_capacity_per_node(report):
    columns = "node capacity_hours usage_hours request_hours idle_hours"
    assert report(columns, "Cluster", "cpu_capacity", group_by=["node"]) == [
        ("node-a", 4, 2, 2, 1)
    ]


def test_grouping_does_not_double_count_capacity_or_cost(report):
    columns = "usage_hours request_hours capacity_hours total_cost efficiency_percent wasted_cost capacity_unused"
    namespace_options = {
        "group_by": ["namespace"],
        "order_by": "wasted_cost",
        "limit": 1,
        "with_total": True,
    }
    assert report(f"namespace {columns}", "Cluster", "cpu", **namespace_options) == [
        ("shop", 1, 2, 4, 2, 50, 1, 2),
        ("Other", 1, 0, 4, 1, 0, 0, 3),
        (None, 2, 2, 4, 3, 100, 0, 2),
    ]
    assert report(
        columns, "Cluster", "cpu", filters={"tag:app": FieldFilter(["web"])}
    ) == [(1, 2, 4, 2, 50, 1, 2)]
    assert report("namespace", "Cluster", "cpu", **namespace_options, offset=1) == [
        ("kube-dns",),
        (None,),
    ]


def test_usage_only_request_reads_from_rollup(filled):
    request = ReportRequest(
        "Cluster", "cpu", MARCH, show=["usage_hours"], group_by=["node"]
    )
    assert choose_table(request, filled)[1] == "rollup_name = 'pod_by_node'"


def test_reports_each_cost_pool_as_separate_measure(report):
    pool_columns = "platform_distributed worker_distributed storage_distributed"
    shop_options = {"filters": {"namespace": FieldFilter(exactly=["shop"])}}
    assert report(pool_columns, "Cluster", "distributed_costs", **shop_options) == [
        (1, 1, 0)
    ]


def test_breaks_down_org_unit_by_account_and_child_unit(report):
    fields = ["org_unit", "entity_type", "entity_name"]
    rows = report(f"{' '.join(fields)} total_cost", group_by=fields)
    assert rows == [
        ("labs", "account", "008", 4),
        ("root", "organizational_unit", "Labs", 4),
    ]
    assert report(
        "entity_name",
        group_by=fields,
        filters={"org_unit": FieldFilter(exactly=["root"])},
    ) == [("Labs",)]
    assert report("entity_name", group_by=fields, access={"account_id": ["007"]}) == []


def test_builds_forecast_from_report_request(spark, folder, filled):
    request = ReportRequest("GCP", "costs", MARCH, group_by=["tag:app"])
    forecast_df = build_forecast_report(
        request, filled, Inputs(spark, folder)["cost_sources"], utc_date("03-15")
    )
    assert_rows_equal(
        forecast_df.selectExpr("`tag:app`", "day(forecast_date)", "predicted_cost"),
        [("shop", n, float(n)) for n in range(15, 32)],
    )


def test_reconciliation_detects_late_arriving_lines(spark, folder, filled, inputs_of):
    inputs = Inputs(spark, folder)
    late_inputs = inputs_of(
        aws_line_items=[aws_line("03-01", 5.0), aws_line("03-09")],
        pod_usage=[pod_hour("03-01", 2.0)],
    )
    updated_inputs = inputs.with_tables(
        **{
            name: inputs[name].union(late_inputs[name])
            for name in ("aws_line_items", "pod_usage")
        }
    )

    discrepancies_df = reconcile_cloud_costs(updated_inputs, filled).selectExpr(
        "day(usage_date)", "problem", "cost_gap"
    )
    assert_rows_equal(discrepancies_df, [(1, "differs", 5.0), (9, "missing", None)])
    assert_rows_equal(
        reconcile_cluster_usage(updated_inputs, filled).select(
            "cpu_effective_hours_gap"
        ),
        [(2.0,)],
    )


def test_computes_delta_against_previous_month_or_another_measure(report):
    rows = report(
        "service delta_value delta_percent",
        resolution="monthly",
        group_by=["service"],
        delta="total_cost",
    )
    assert rows == [
        ("AmazonEC2", 4, 100),
        ("AmazonRDS", 4, None),
        ("AmazonS3", 2, None),
    ]
    delta_options = {
        "delta": "usage_hours",
        "delta_against": "request_hours",
        "filters": {"namespace": FieldFilter(["shop"])},
    }
    assert report("delta_value delta_percent", "Cluster", "cpu", **delta_options) == [
        (-1, -50)
    ]


def test_cluster_cost_by_cost_group_before_and_after_distribution(report):
    cost_group_options = {
        "group_by": ["cost_group"],
        "cost_groups": [CostGroupRule("sh%", "Sales")],
    }
    assert report("cost_group total_cost", "Cluster", **cost_group_options) == [
        ("Sales", 2),
        ("No-cost_group", 1),
        ("Platform", 1),
    ]
    assert report(
        "cost_group total_cost", "Cluster", "distributed_costs", **cost_group_options
    )[0] == ("Sales", 4)


def test_all_report_types_are_available_after_daily_run(spark, report):
    cases = [
        (provider, name)
        for provider, report_types in REPORT_TYPES.items()
        for name in report_types
    ]
    results = parallel_map(
        spark,
        lambda case: report("is_total", *case, resolution="monthly", with_total=True),
        cases,
    )
    assert all(rows[-1] == (True,) for rows in results)


def test_named_requests_build_required_tables(spark, folder):
    requests = {
        "services": ReportRequest(
            "AWS",
            "costs",
            MARCH,
            "monthly",
            group_by=["service"],
            limit=1,
            delta="total_cost",
        ),
        "attributed": ReportRequest("CloudOnCluster", "costs", MARCH, "monthly"),
    }
    assert_rows_equal(
        report_request(spark, folder, requests).select(
            "request", "group", "value", "delta_value"
        ),
        [
            ("services", "AmazonEC2", 8, 4),
            ("services", "Others", 6, 6),
            ("attributed", "", 8, None),
        ],
    )


def test_named_requests_build_joined_tables_for_measures_and_fields(spark, folder):
    page_options = {"group_by": ["namespace"], "limit": 1, "offset": 0}
    requests = {
        "waste": ReportRequest(
            "Cluster", "cpu", MARCH, show=["wasted_cost"], **page_options
        ),
        "pool": ReportRequest(
            "Cluster",
            "distributed_costs",
            MARCH,
            show=["worker_distributed"],
            **page_options,
        ),
        "units": ReportRequest(
            "AWS", "costs", MARCH, group_by=["org_unit", "entity_id"]
        ),
        "machines": ReportRequest(
            "Cluster",
            "virtual_machines",
            MARCH,
            "monthly",
            group_by=["vm_name", "tags"],
        ),
    }
    assert_rows_equal(
        report_request(spark, folder, requests).select("request", "group", "value"),
        [
            ("waste", "shop", 1),
            ("pool", "shop", 1),
            ("units", "labs / 008", 4),
            ("units", "root / labs", 4),
        ],
    )


def test_cli_writes_report(spark, folder, filled, tmp_path):
    options = f"--end 2024-03-14 --group-by service --filter service=ec2 service=s3 --output {tmp_path}/report"
    options += " --order-by total_cost@2024-03-01/asc service"
    main(
        [
            "report",
            "AWS",
            "costs",
            "--data",
            folder,
            "--warehouse",
            filled.root,
            *options.split(),
        ],
        spark,
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/report").select("service", "total_cost"),
        [("AmazonEC2", 8), ("AmazonS3", 2)],
    )


def test_cli_error_includes_unknown_field_name(spark, folder, filled):
    with pytest.raises(SystemExit, match="colour"):
        main(
            [
                "report",
                "AWS",
                "costs",
                "--data",
                folder,
                "--warehouse",
                filled.root,
                "--group-by",
                "colour",
            ],
            spark,
        )


@pytest.mark.parametrize(
    "job",
    [
        "cloud-summary",
        "remove-sources --source 1",
        "nodes --strict",
        "daily --source 1",
    ],
)
def test_cli_rejects_missing_and_unsupported_options(job, tmp_path):
    with pytest.raises(SystemExit):
        main(
            ["run", *job.split(), "--data", str(tmp_path), "--warehouse", str(tmp_path)]
        )


@pytest.mark.parametrize(
    "mistake",
    [
        {"limit": 3},
        {"offset": 1},
        {"delta": "price"},
        {"order_by": "region"},
        {"resolution": "hourly"},
    ],
)
def test_invalid_request_raises_value_error(mistake):
    with pytest.raises(ValueError):
        ReportRequest("AWS", "costs", MARCH, **mistake)
