"""Exports for software vendors: subscription metering records and committed spend."""

from spendloom.queries.metering.subscriptions import (
    aws_metered_hours,
    azure_metered_hourly_events,
    metering_candidates,
    metering_incremental_extract,
)
from spendloom.queries.metering.vendor_spend import (
    aws_vendor_spend_export,
    azure_gcp_vendor_spend_export,
)

__all__ = [
    "aws_metered_hours",
    "aws_vendor_spend_export",
    "azure_gcp_vendor_spend_export",
    "azure_metered_hourly_events",
    "metering_candidates",
    "metering_incremental_extract",
]
