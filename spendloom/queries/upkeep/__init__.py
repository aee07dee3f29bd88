"""Data maintenance queries: coverage, reconciliation, validation, export and deletion."""

from spendloom.queries.upkeep.checks import (
    cluster_text_validation,
    daily_cost_reconciliation,
    source_data_coverage,
    stale_cluster_sources,
    unpriced_cluster_months,
)
from spendloom.queries.upkeep.lifecycle import (
    expired_data_removal,
    line_table_export,
    source_data_removal,
)

__all__ = [
    "cluster_text_validation",
    "daily_cost_reconciliation",
    "expired_data_removal",
    "line_table_export",
    "source_data_coverage",
    "source_data_removal",
    "stale_cluster_sources",
    "unpriced_cluster_months",
]
