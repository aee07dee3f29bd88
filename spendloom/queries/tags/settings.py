"""Queries that update the tag key registry and propagate its changes to summaries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from spendloom.plans import tables, tag_mapping, tags
from spendloom.queries import TODAY, prepare_scratch_run
from spendloom.sources.inputs import Inputs


def tag_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register newly discovered tag keys and return the updated registry."""
    return tags.discover_tag_keys(*prepare_scratch_run(spark, data_dir)).select(
        "provider_type", "tag_key", "enabled", "is_new"
    )


def tag_mapping_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map child keys to parents in the stored summary and return daily cloud costs and cluster CPU hours by tags."""
    unmapped_inputs, warehouse = prepare_scratch_run(spark, data_dir, map_tags=False)
    tag_mapping.refresh_tagged_amounts(unmapped_inputs, warehouse)
    tag_mapping.apply_tag_mapping(Inputs(spark, data_dir), warehouse)
    return warehouse.read(tables.TAGGED_AMOUNTS).select(
        "provider_type", "source_id", "usage_date", "tags", "amount"
    )


def tag_change_resummarize(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    changed_since: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Recompute the current month's daily costs by tags for sources that use a changed key."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    tag_mapping.resummarize_after_tag_change(inputs, warehouse, today, changed_since)
    tagged_costs = warehouse.read(tables.TAGGED_AMOUNTS).withColumnRenamed(
        "amount", "cost"
    )
    return tagged_costs.select(
        "provider_type", "source_id", "usage_date", "tags", "line_count", "cost"
    )
