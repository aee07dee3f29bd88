"""Classification, header validation and selection of delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators import deliveries
from spendloom.plans import tables
from spendloom.plans.file_ledger import archive_current_bills
from spendloom.queries import prepare_scratch_run
from spendloom.sources.inputs import Inputs


def cluster_file_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each cluster file's report type from its header alone, using 'unknown' if no type matches."""
    file_metadata = deliveries.describe_cluster_files(
        Inputs(spark, data_dir)["report_files"]
    )
    return file_metadata.select("file_id", "source_id", "report_type", "column_count")


def report_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required columns missing from each cloud billing file, regardless of its header format."""
    file_metadata = deliveries.describe_cloud_files(
        Inputs(spark, data_dir)["report_files"]
    )
    # Use explode_outer: with explode, the optimizer infers filters that would validate each header three times.
    explode_expr = "explode_outer(missing_columns) AS missing_column"
    return file_metadata.selectExpr(
        "file_id", explode_expr, "source_id", "provider_type"
    ).where("missing_column IS NOT NULL")


def cloud_manifest_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the latest delivery of each monthly bill and summarize what was retained and dropped per bill."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    archive_current_bills(inputs, warehouse)
    return deliveries.summarize_bill_deliveries(warehouse.read(tables.BILL_FILE_STATUS))
