"""Streaming queries that run until all available input is processed."""

from spendloom.queries.streams.catching_up import (
    aws_daily_lines_stream,
    cluster_report_upsert_stream,
    gcp_invoice_crossover_stream,
    pod_usage_daily_stream,
)

__all__ = [
    "aws_daily_lines_stream",
    "cluster_report_upsert_stream",
    "gcp_invoice_crossover_stream",
    "pod_usage_daily_stream",
]
