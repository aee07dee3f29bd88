"""Run each streaming job against a new warehouse until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators.deliveries import summarize_report_deliveries
from spendloom.plans import tables
from spendloom.queries import prepare_scratch_run
from spendloom.streaming.cluster_reports import follow_cluster_reports
from spendloom.streaming.running_totals import (
    AWS_DAILY_LINES,
    INVOICE_CROSSOVER,
    PROJECT_DAILY_USAGE,
    StreamingAggregate,
)


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, streaming_aggregate: StreamingAggregate
) -> DataFrame:
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    streaming_aggregate.start(inputs, warehouse).awaitTermination()
    return warehouse.read(streaming_aggregate.result).drop("usage_month")


def aws_daily_lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly AWS line items by day and resource, including all late-arriving data."""
    return _run_stream_to_completion(spark, data_dir, AWS_DAILY_LINES)


def pod_usage_daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily usage and exact pod counts per project and node."""
    return _run_stream_to_completion(spark, data_dir, PROJECT_DAILY_USAGE)


def gcp_invoice_crossover_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each GCP invoice's usage date range and its costs within, near and far outside the invoice month."""
    return _run_stream_to_completion(spark, data_dir, INVOICE_CROSSOVER)


def cluster_report_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all available reports and return the stored delivery per cluster, report type and day."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    follow_cluster_reports(inputs, warehouse).awaitTermination()
    return summarize_report_deliveries(warehouse.read(tables.REPORT_FILE_STATUS))
