"""Cloud billing summaries and the AWS organization hierarchy used to report on them."""

from spendloom.queries.cloud.organizations import org_unit_cost_rollup, org_unit_tree
from spendloom.queries.cloud.summaries import (
    aws_daily_summary,
    aws_instance_monthly_summary,
    azure_daily_summary,
    gcp_daily_summary,
)
from spendloom.queries.cloud.updates import (
    cloud_markup_update,
    late_lines_slice_refresh,
)

__all__ = [
    "aws_daily_summary",
    "aws_instance_monthly_summary",
    "azure_daily_summary",
    "cloud_markup_update",
    "gcp_daily_summary",
    "late_lines_slice_refresh",
    "org_unit_cost_rollup",
    "org_unit_tree",
]
