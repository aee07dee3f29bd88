"""Ad hoc report requests served from the report tables, and cost exploration reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.dates import USAGE_MONTH
from spendloom.functions.frames import (
    aggregate,
    with_columns,
    select_columns,
    sum_measures,
    zero_snapped_sum_measures,
    union_all,
)
from spendloom.functions.sql import identifier, literal
from spendloom.operators import org_units, profiling, utilization
from spendloom.operators.cloud_lines import (
    CLOUDS,
    read_line_items,
    aggregate_daily_costs,
    aggregate_daily_lines,
)
from spendloom.operators.reports.presentation import with_usd_costs
from spendloom.operators.reports.selection import FieldFilter, Period
from spendloom.plans import tables, tags
from spendloom.plans.attribution import find_hosted_clusters
from spendloom.plans.cost_model import CostModel
from spendloom.plans.daily_run import refresh_report_tables
from spendloom.plans.reporting import (
    SortKey,
    ReportRequest,
    build_report,
    build_report_from_rows,
)
from spendloom.plans.shared import parallel_map, run_in_parallel
from spendloom.queries import LAST_USAGE_DAY, TODAY, prepare_scratch_run
from spendloom.sources.inputs import Inputs
from spendloom.sources.scratch import materialize

_THIS_MONTH = Period.month(LAST_USAGE_DAY)
_QUARTER = Period.last_days(90, LAST_USAGE_DAY)

DASHBOARD = {
    "AWS services against last month": ReportRequest(
        "AWS",
        "costs",
        _THIS_MONTH,
        group_by=["service"],
        limit=5,
        delta="total_cost",
        cost_type="amortized_cost",
    ),
    "AWS environments": ReportRequest(
        "AWS", "costs", _QUARTER, "monthly", group_by=["tag:environment"]
    ),
    "Azure regions outside the west": ReportRequest(
        "Azure",
        "costs",
        _QUARTER,
        group_by=["region"],
        exclusions={"region": FieldFilter(contains=["west"])},
    ),
    "GCP storage by project": ReportRequest(
        "GCP", "storage", _QUARTER, "monthly", group_by=["project_id"]
    ),
    "Cluster projects": ReportRequest(
        "Cluster", "costs", _QUARTER, "monthly", group_by=["namespace"], limit=10
    ),
}


def report_request(
    spark: SparkSession,
    data_dir: str,
    requests: Mapping[str, ReportRequest] = DASHBOARD,
) -> DataFrame:
    """Build the required report tables and serve each named request from the smallest table that covers it.

    Results share a common schema: `value` is the report's first measure and `group` holds the group labels.
    """
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    refresh_report_tables(inputs, warehouse, TODAY, requests.values())

    def build_normalized_report(name: str, request: ReportRequest) -> DataFrame:
        labels_sql = ", ".join(
            f"string({identifier(field)})" for field in request.group_by
        )
        return select_columns(
            build_report(request, warehouse, inputs["cost_sources"]),
            request=literal(name),
            period_start="period_start",
            group=f"concat_ws(' / ', array({labels_sql}))",
            rank_no="rank_no" if request.limit else "int(NULL)",
            measure=literal(request.measures[0]),
            value=f"double({request.measures[0]})",
            **{
                column: column if request.delta else "double(NULL)"
                for column in ("delta_value", "delta_percent")
            },
        )

    return union_all(
        build_normalized_report(name, request) for name, request in requests.items()
    )


def report_cost_explorer(
    spark: SparkSession, data_dir: str, sort_date: date = date(2024, 3, 10)
) -> DataFrame:
    """Return a daily cloud cost breakdown per account and service, ranked by cost on `sort_date`."""
    inputs = Inputs(spark, data_dir)
    sort_keys = [
        SortKey("total_cost", on_day=sort_date),
        SortKey("total_cost"),
        SortKey("service", descending=False),
    ]
    daily_lines = materialize(
        aggregate_daily_lines(
            read_line_items(inputs),
            ["account_id", "service"],
            **sum_measures("cost", "credit_amount"),
        )
    )

    def build_provider_report(provider: str) -> DataFrame:
        request = ReportRequest(
            provider,
            "costs",
            None,
            group_by=["service", "account_id"],
            order_by=sort_keys,
            numbered=True,
        )
        provider_lines = daily_lines.where(f"provider_type = {literal(provider)}")
        report_input = with_columns(
            provider_lines,
            unblended_cost="cost",
            account_id="coalesce(account_id, 'No-account')",
        )
        return select_columns(
            build_report_from_rows(request, report_input, inputs["cost_sources"]),
            f"{literal(provider)} AS provider_type",
            "period_start AS usage_date",
            *(
                "account_id",
                "service",
                "rank_no",
                "raw_cost",
                "markup_cost",
                "credit_amount",
            ),
            infra_total="infrastructure_cost",
            supplementary_total="supplementary_cost",
            cost_total="total_cost",
        )

    return union_all(parallel_map(spark, build_provider_report, CLOUDS))


def report_compute_waste(
    spark: SparkSession,
    data_dir: str,
    excluded_namespaces: Sequence[str] = ("platform", "kube"),
) -> DataFrame:
    """Return monthly CPU and memory usage, capacity, cost and waste per node, excluding sources pending deletion."""
    inputs = Inputs(spark, data_dir)
    model = CostModel(inputs)
    sources = inputs["cost_sources"]
    costs, daily_usage_dfs = run_in_parallel(
        spark,
        lambda: model.costs,
        lambda: model.clusters.gather("scheduled_pods", "nodes"),
    )
    report_input = with_columns(
        utilization.with_capacity_and_cost(*daily_usage_dfs, costs),
        usage_month=USAGE_MONTH,
    )
    usage_measures = [
        "usage_hours",
        "request_hours",
        "capacity_hours",
        *utilization.UNUSED_MEASURES,
    ]

    def build_resource_report(resource: str) -> DataFrame:
        request = ReportRequest(
            "Cluster",
            resource,
            None,
            "monthly",
            group_by=["source_id", "node"],
            exclusions=(
                {"namespace": FieldFilter(contains=excluded_namespaces)}
                if excluded_namespaces
                else {}
            ),
            access={"source_id": sources.where("NOT pending_delete")},
            order_by=[
                SortKey("wasted_cost"),
                SortKey("efficiency_percent", descending=False),
            ],
            numbered=True,
        )
        return select_columns(
            build_report_from_rows(request, report_input, sources),
            *(
                "source_id",
                "period_start AS usage_month",
                "node",
                f"{literal(resource)} AS resource",
                "rank_no",
            ),
            *(
                *usage_measures,
                "total_cost AS cost",
                "efficiency_percent",
                "wasted_cost",
            ),
        )

    return union_all(parallel_map(spark, build_resource_report, ("cpu", "memory")))


def report_org_unit_drilldown(
    spark: SparkSession, data_dir: str, as_of: date = LAST_USAGE_DAY
) -> DataFrame:
    """Return daily AWS costs in USD per organizational unit, broken down by its direct accounts and child units."""
    inputs = Inputs(spark, data_dir)
    org_unit_costs = org_units.with_org_unit(
        aggregate_daily_costs(read_line_items(inputs, ["AWS"]), "account_id"),
        inputs["org_units"],
    )
    unit_paths = org_units.build_unit_paths(inputs["org_units"], as_of)
    return aggregate(
        org_units.by_unit_entries(
            with_usd_costs(org_unit_costs, inputs["cost_sources"]), unit_paths
        ),
        [
            "source_id",
            "org_unit AS org_unit_id",
            "usage_date",
            "entity_type",
            "entity_id",
            "entity_name",
        ],
        **zero_snapped_sum_measures("raw_cost", "markup_cost", "total_cost"),
    )


def report_scope_pick_lists(
    spark: SparkSession, data_dir: str, disabled_keys: Sequence[str] = ("Budget Line",)
) -> DataFrame:
    """Return pick lists of clusters, org units and enabled cost categories. New category keys default to enabled."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    hosted_clusters, _ = run_in_parallel(
        spark,
        lambda: find_hosted_clusters(inputs),
        lambda: tags.refresh_category_keys(inputs, warehouse, disable=disabled_keys),
    )
    category_values = warehouse.read(tables.CLOUD_TAG_VALUES, "kind = 'cost_category'")
    enabled_categories = category_values.join(
        warehouse.read(tables.CATEGORY_KEYS, "enabled"), "tag_key", "semi"
    )
    return profiling.scope_lists(
        inputs["cost_sources"],
        inputs["pod_usage"],
        hosted_clusters,
        inputs["org_units"],
        enabled_categories,
    )
