"""Checks that find cluster sources with incomplete cost data so their owners can be notified."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from spendloom.functions.dates import USAGE_MONTH, utc_day
from spendloom.functions.frames import (
    aggregate,
    select_columns,
    zero_snapped_sum_measures,
    union_all,
)
from spendloom.functions.sql import literal
from spendloom.operators.rates import filter_months_without_rates

STALE_THRESHOLD_DAYS = 3

_EFFECTIVE_HOURS = ("cpu_effective_hours", "memory_effective_hours")


def _get_active_clusters(cost_sources: DataFrame) -> DataFrame:
    return cost_sources.where("provider_type = 'Cluster' AND NOT pending_delete")


def find_stale_clusters(
    cost_sources: DataFrame, landed_tables: Iterable[DataFrame], today: date
) -> DataFrame:
    """Return active clusters whose latest delivery across the tables is missing or more than three days old."""
    landing_times = union_all(
        df.select("source_id", "landed_at") for df in landed_tables
    )
    latest_deliveries = aggregate(
        landing_times.where(f"{utc_day('landed_at')} <= {literal(today)}"),
        ["source_id"],
        last_delivery="max(landed_at)",
    )
    freshness_df = select_columns(
        _get_active_clusters(cost_sources).join(latest_deliveries, "source_id", "left"),
        "source_id",
        "source_name",
        "last_delivery",
        silent_days=f"datediff({literal(today)}, {utc_day('last_delivery')})",
    )
    return freshness_df.where(
        f"silent_days IS NULL OR silent_days > {STALE_THRESHOLD_DAYS}"
    )


def find_unpriced_months(
    pods: DataFrame,
    cost_sources: DataFrame,
    rate_periods: DataFrame,
    hosted_clusters: DataFrame,
) -> DataFrame:
    """Return the months in which a cluster had usage but no rate in effect.

    If the cluster is also not hosted on a known cloud source (`is_hosted`), its usage has zero cost.
    """
    monthly_usage = aggregate(
        pods,
        ["source_id", f"{USAGE_MONTH} AS usage_month"],
        **zero_snapped_sum_measures(*_EFFECTIVE_HOURS),
    )
    hosted_flags = aggregate(
        hosted_clusters, ["cluster_source_id AS source_id"], is_hosted="true"
    )
    unpriced_months = filter_months_without_rates(monthly_usage, rate_periods).join(
        _get_active_clusters(cost_sources), "source_id"
    )
    return select_columns(
        unpriced_months.join(hosted_flags, "source_id", "left"),
        "source_id",
        "source_name",
        "usage_month",
        *_EFFECTIVE_HOURS,
        is_hosted="is_hosted IS TRUE",
    )
