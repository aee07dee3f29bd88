"""Data quality checks for completeness, consistency and unsafe text."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.sql import literal
from spendloom.operators import profiling, source_checks
from spendloom.operators.cloud_lines import (
    LINE_ITEM_TABLES,
    read_line_items,
    aggregate_daily_costs,
)
from spendloom.operators.cluster_usage import aggregate_daily_pod_usage
from spendloom.operators.rates import build_rate_periods
from spendloom.plans import exports
from spendloom.plans.attribution import find_hosted_clusters
from spendloom.queries import TODAY, prepare_scratch_run
from spendloom.sources.inputs import Inputs
from spendloom.sources.schemas import CLUSTER_TABLES


def source_data_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range covered per source and month, and the days missing within it."""
    inputs = Inputs(spark, data_dir)
    return profiling.coverage(
        {name: inputs[name] for name in (*LINE_ITEM_TABLES.values(), "pod_usage")}
    )


def daily_cost_reconciliation(
    spark: SparkSession, data_dir: str, summarized_at: datetime = datetime(2024, 3, 10)
) -> DataFrame:
    """Find daily source totals that are missing or off by over one currency unit in a summary as of `summarized_at`."""
    line_items = read_line_items(Inputs(spark, data_dir))
    return profiling.reconcile(
        line_items,
        aggregate_daily_costs(
            line_items.where(f"landed_at < {literal(summarized_at)}")
        ),
    )


def stale_cluster_sources(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find registered clusters that have never reported or last reported more than three days ago."""
    inputs = Inputs(spark, data_dir)
    report_dfs = (inputs[table] for table in ("report_files", *CLUSTER_TABLES))
    return source_checks.find_stale_clusters(inputs["cost_sources"], report_dfs, today)


def unpriced_cluster_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months with cluster usage but no effective price list, flagging those covered by a cloud bill."""
    inputs = Inputs(spark, data_dir)
    daily_pod_usage = aggregate_daily_pod_usage(inputs["pod_usage"])
    sources = inputs["cost_sources"]
    return source_checks.find_unpriced_months(
        daily_pod_usage,
        sources,
        build_rate_periods(sources),
        find_hosted_clusters(inputs),
    )


def cluster_text_validation(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Export sanitized cluster rows and return the unsafe, overlong or escaped names found."""
    return exports.validate_cluster_text(
        *prepare_scratch_run(spark, data_dir), strict=strict
    )
