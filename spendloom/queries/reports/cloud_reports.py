"""Cloud cost reports computed directly from line items."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.frames import (
    aggregate,
    with_columns,
    with_columns_evaluated_once,
    select_columns,
    sum_measures,
    zero_snapped_sum_measures,
)
from spendloom.functions.labels import label_value
from spendloom.functions.sql import zero_snapped_sum
from spendloom.operators import org_units
from spendloom.operators.cloud_lines import (
    read_line_items,
    aggregate_daily_costs,
    aggregate_daily_lines,
    aggregate_tagged_daily_lines,
)
from spendloom.operators.reports.deltas import (
    aggregate_with_previous_period,
    build_delta_report,
)
from spendloom.operators.reports.presentation import (
    with_usd_costs,
    convert_to_all_currencies,
    nest_rows,
    with_grand_total,
)
from spendloom.operators.reports.ranking import rank_groups
from spendloom.operators.reports.selection import (
    WILDCARD,
    FieldFilter,
    Period,
    group_label_expr,
    apply_filters,
)
from spendloom.operators.source_terms import with_source_settings
from spendloom.operators.tag_register import TagRegistry
from spendloom.plans.cloud_summaries import read_scoped_lines
from spendloom.queries import LAST_USAGE_DAY
from spendloom.sources.inputs import Inputs
from spendloom.sources.scratch import materialize


def report_filtered_costs(
    spark: SparkSession, data_dir: str, today: date = LAST_USAGE_DAY
) -> DataFrame:
    """Return 30 days of AWS costs in USD with a grand total, applying filters, exclusions and an access list."""
    inputs = Inputs(spark, data_dir)
    line_items = apply_filters(
        read_scoped_lines(inputs, Period.last_days(30, today).scope, ("AWS",)),
        filters={
            "service": FieldFilter(contains=["ec2", "rds"], exactly=["AmazonS3"]),
            "region": FieldFilter(contains_all=["th", "1"]),
        },
        exclusions={"product_family": FieldFilter(contains=["snapshot", "transfer"])},
        access={"account_id": org_units.filter_valid_on(inputs["org_units"], today)},
    )
    measures = ["raw_cost", "markup_cost", "total_cost"]
    daily_costs = with_usd_costs(
        aggregate_daily_costs(line_items, "account_id", "service"),
        inputs["cost_sources"],
    )
    return with_grand_total(
        aggregate(
            daily_costs,
            ["usage_date", "account_id", "service"],
            **zero_snapped_sum_measures(*measures),
        ),
        measures,
    )


def report_costs_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly costs per environment for line items with an app tag, excluding the retail and search teams."""
    inputs = Inputs(spark, data_dir)
    tagged_lines = apply_filters(
        aggregate_tagged_daily_lines(
            read_line_items(inputs),
            TagRegistry(inputs["tag_keys"]),
            [],
            **sum_measures("cost"),
        ),
        filters={"tag:app": FieldFilter(contains=[WILDCARD])},
        exclusions={"tag:owner_team": FieldFilter(contains=["retail", "search"])},
    )
    return aggregate(
        with_usd_costs(tagged_lines, inputs["cost_sources"]),
        [
            "provider_type",
            "usage_month",
            f"{group_label_expr('tag:environment')} AS environment",
        ],
        **zero_snapped_sum_measures("total_cost"),
        app_count="count(DISTINCT tag_set['app'])",
    )


def report_top_with_others(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return zero-filled daily costs for each provider's top services, grouping the rest into a final row."""
    inputs = Inputs(spark, data_dir)
    daily_costs = with_usd_costs(
        aggregate_daily_costs(read_line_items(inputs), "service"),
        inputs["cost_sources"],
    )
    service_costs = materialize(
        select_columns(
            daily_costs,
            "provider_type",
            "usage_date",
            "total_cost",
            service=group_label_expr("service"),
        )
    )
    return rank_groups(
        service_costs,
        "usage_date",
        ["service"],
        ["total_cost"],
        "round(total_cost, 6) DESC",
        limit,
        within=["provider_type"],
    )


def report_ranked_account_page(
    spark: SparkSession, data_dir: str, offset: int = 5, limit: int = 10
) -> DataFrame:
    """Return one page of AWS accounts sorted by alias, with monthly amortized costs in USD."""
    inputs = Inputs(spark, data_dir)
    monthly_costs = aggregate(
        read_line_items(inputs, ["AWS"]),
        ["source_id", "account_id", "usage_month"],
        **sum_measures("amortized_cost"),
    )
    costs_with_aliases = with_usd_costs(
        monthly_costs, inputs["cost_sources"], "amortized_cost"
    ).join(org_units.get_account_aliases(inputs["org_units"]), "account_id", "left")
    account_costs = materialize(
        with_columns(
            costs_with_aliases, account_alias="coalesce(account_alias, account_id)"
        )
    )
    page = rank_groups(
        account_costs,
        "usage_month",
        ["account_id", "account_alias"],
        ["total_cost"],
        "lower(account_alias)",
        limit,
        offset,
    )
    return page.select(
        "account_id", "usage_month", "rank_no", "account_alias", "total_cost"
    )


def report_period_delta(
    spark: SparkSession, data_dir: str, today: date = LAST_USAGE_DAY
) -> DataFrame:
    """Compare this month's daily cloud costs per account and service to the same days last month, with totals."""
    inputs = Inputs(spark, data_dir)
    period = Period.month(today)
    daily_costs = aggregate_daily_costs(
        read_scoped_lines(inputs, period.scope_with_previous), "account_id", "service"
    )
    group_keys = ["provider_type", "account_id", "service"]
    comparison = aggregate_with_previous_period(
        with_usd_costs(daily_costs, inputs["cost_sources"]),
        period,
        group_keys,
        ["total_cost"],
        "total_cost",
    )
    report = build_delta_report(
        comparison, ["provider_type"], "total_cost"
    ).withColumnRenamed("previous", "previous_cost")
    return report.select(
        "provider_type",
        "is_total",
        "usage_date",
        "account_id",
        "service",
        "total_cost",
        "previous_cost",
        "delta_value",
        "delta_percent",
    )


def report_currency_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert monthly cloud costs, including markup, from each billing currency to every known currency."""
    inputs = Inputs(spark, data_dir)
    group_keys = ["provider_type", "usage_month"]
    billed_costs = aggregate(
        read_line_items(inputs),
        [*group_keys, "source_id", "currency"],
        **sum_measures("cost"),
    )
    costs_with_markup = with_source_settings(
        billed_costs, inputs["cost_sources"], "markup"
    )
    monthly_costs = aggregate(
        costs_with_markup,
        [*group_keys, "currency AS billing_currency"],
        billed_cost=zero_snapped_sum("cost * (1 + markup)"),
    )
    return convert_to_all_currencies(monthly_costs, inputs["cost_sources"]).select(
        "provider_type",
        "usage_month",
        "billing_currency",
        "display_currency",
        "factor",
        "billed_cost",
        "total_cost",
    )


def report_nested_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GCP costs net of credits in USD, nested by invoice month, account, project and service."""
    inputs = Inputs(spark, data_dir)
    group_keys = ["invoice_month", "account_id"]
    billed_costs = aggregate(
        read_line_items(inputs, ["GCP"]),
        [*group_keys, "source_id", "project_id", "service"],
        **sum_measures("cost", "credit_amount"),
    )
    labelled_costs = with_columns(
        with_usd_costs(billed_costs, inputs["cost_sources"], credit="credit_amount"),
        project_id=group_label_expr("project_id", "project"),
        service=group_label_expr("service"),
    )
    return nest_rows(
        labelled_costs,
        group_keys,
        {"projects": "project_id", "services": "service"},
        "total_cost",
    )


def report_instance_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly usage, instance count and USD cost per cloud provider, instance type and unit."""
    inputs = Inputs(spark, data_dir)
    measures = sum_measures("usage_amount", "cost", "credit_amount")
    daily_lines = aggregate_daily_lines(
        read_line_items(inputs), ["instance_type", "unit", "resource_id"], **measures
    )
    instance_lines = with_columns_evaluated_once(
        daily_lines, is_machine="instance_type IS NOT NULL"
    ).where("is_machine")
    return aggregate(
        with_usd_costs(instance_lines, inputs["cost_sources"], credit="credit_amount"),
        ["provider_type", "usage_month", "instance_type", "unit"],
        resource_count="count(DISTINCT resource_id)",
        **zero_snapped_sum_measures("usage_amount", "total_cost"),
    )


def report_cost_categories(
    spark: SparkSession, data_dir: str, category: str = "business_unit"
) -> DataFrame:
    """Return monthly amortized AWS costs in USD, grouped by account and the given cost category's value."""
    inputs = Inputs(spark, data_dir)
    group_keys = ["usage_month", "account_id"]
    monthly_costs = aggregate(
        read_line_items(inputs, ["AWS"]),
        [*group_keys, "source_id", "categories_json"],
        **sum_measures("amortized_cost"),
    )
    categorized_costs = with_columns(
        monthly_costs, category=label_value("categories_json", category)
    )
    return aggregate(
        with_usd_costs(categorized_costs, inputs["cost_sources"], "amortized_cost"),
        [*group_keys, f"{group_label_expr('category', category)} AS category_value"],
        **zero_snapped_sum_measures("total_cost"),
    )
