"""Updates to stored cloud costs after markup changes or late-arriving line items."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.frames import (
    aggregate,
    with_columns,
    select_columns,
    sum_measures,
    union_all,
    with_group_totals,
)
from spendloom.functions.sql import literal
from spendloom.plans import cloud_summaries, markup, tables
from spendloom.queries import prepare_scratch_run
from spendloom.sources.scratch import materialize


def cloud_markup_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each source's current markup to the stored daily account costs and return the result."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    cloud_summaries.refresh_account_costs(inputs, warehouse)
    markup.apply_markup(inputs, warehouse)
    return warehouse.read(tables.ACCOUNT_COSTS).select(
        "provider_type",
        "source_id",
        "usage_date",
        "account_id",
        "cost",
        "markup_cost",
        "markup_blended",
        "markup_savingsplan",
        "markup_amortized",
    )


def late_lines_slice_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Load daily service costs as of `cutoff`, refresh them incrementally, and report how each source-day changed."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    group_keys = [*cloud_summaries.OVERWRITE_KEYS, "service"]
    cloud_summaries.refresh_service_costs(inputs, warehouse, landed_before=cutoff)
    previous_costs = materialize(
        select_columns(
            warehouse.read(tables.SERVICE_COSTS), *group_keys, previous_cost="cost"
        )
    )
    cloud_summaries.refresh_service_costs(inputs, warehouse, landed_since=cutoff)

    refreshed_costs = with_columns(
        warehouse.read(tables.SERVICE_COSTS),
        is_late=f"last_landed >= {literal(cutoff)}",
    )
    measures = {
        "is_late": "max(is_late)",
        **sum_measures("line_count", "cost", "previous_cost"),
    }
    comparison = materialize(
        aggregate(union_all([refreshed_costs, previous_costs]), group_keys, **measures)
    )
    state_expr = "CASE WHEN NOT max(is_late) THEN 'kept' WHEN count(previous_cost) = 0 THEN 'added' ELSE 'replaced' END"
    return with_group_totals(
        comparison, cloud_summaries.OVERWRITE_KEYS, slice_state=state_expr
    ).select(
        "provider_type",
        "source_id",
        "usage_date",
        "service",
        "line_count",
        "cost",
        "slice_state",
        "previous_cost",
    )
