"""Validation, selection and ingestion of delivered CSV files."""

from spendloom.queries.ingestion.deliveries import (
    cloud_manifest_replacement,
    cluster_file_classification,
    report_missing_columns,
)
from spendloom.queries.ingestion.loads import (
    aws_report_ingest,
    azure_report_ingest,
    cloud_source_processing_run,
    cluster_report_ingest,
    gcp_report_ingest,
    pod_report_daily_lines,
)

__all__ = [
    "aws_report_ingest",
    "azure_report_ingest",
    "cloud_manifest_replacement",
    "cloud_source_processing_run",
    "cluster_file_classification",
    "cluster_report_ingest",
    "gcp_report_ingest",
    "pod_report_daily_lines",
    "report_missing_columns",
]
