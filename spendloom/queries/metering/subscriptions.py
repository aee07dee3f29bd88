"""Instance-hour metering for subscriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendloom.plans import metering, tables
from spendloom.queries import prepare_scratch_run


def metering_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cloud instances to meter, assigning each account to the source that delivered it first."""
    return metering.find_metering_candidates(*prepare_scratch_run(spark, data_dir))


def aws_metered_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one record per tagged AWS instance-hour and return the records read back from the export."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    metering.export_aws_hours(inputs, warehouse)
    return warehouse.read(metering.AWS_HOURS_EXPORT).drop("usage_month")


def azure_metered_hourly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one event per tagged Azure instance-hour and return the events read back from the export."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    metering.send_azure_events(inputs, warehouse)
    events = warehouse.read(metering.AZURE_EVENTS_EXPORT)
    return events.select(
        "source_id",
        "instance_key",
        "usage_date",
        "hour_no",
        "event_start",
        "event_end",
        "vcpu",
    )


def metering_incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each daily run extracted and skipped per instance and month, with the resulting high-water mark."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    metering.extract_new_aws_hours(inputs, warehouse)
    return warehouse.read(tables.METERING_RUNS)
