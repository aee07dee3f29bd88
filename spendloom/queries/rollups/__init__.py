"""Report tables for each rollup family, unioned and identified by `rollup_name`."""

from spendloom.queries.rollups.report_tables import (
    aws_rollups,
    azure_rollups,
    cloud_on_cluster_rollups,
    cluster_rollups,
    gcp_rollups,
    gpu_device_rollup,
)

__all__ = [
    "aws_rollups",
    "azure_rollups",
    "cloud_on_cluster_rollups",
    "cluster_rollups",
    "gcp_rollups",
    "gpu_device_rollup",
]
