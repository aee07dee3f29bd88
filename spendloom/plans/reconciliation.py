"""Reconcile stored summaries against their source line items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spendloom.functions.frames import (
    with_columns,
    with_columns_evaluated_once,
    select_columns,
    union_all,
)
from spendloom.functions.sql import literal
from spendloom.operators.cloud_lines import (
    CLOUDS,
    aggregate_daily_costs,
    invoice_month_position,
)
from spendloom.operators.cluster_usage import aggregate_daily_pod_usage
from spendloom.operators.profiling import reconcile
from spendloom.plans import tables
from spendloom.plans.cloud_summaries import read_scoped_lines
from spendloom.sources.inputs import Inputs
from spendloom.sources.scope import FULL_SCOPE, Scope
from spendloom.sources.warehouse import Warehouse


def reconcile_cloud_costs(
    inputs: Inputs,
    warehouse: Warehouse,
    scope: Scope = FULL_SCOPE,
    providers: Sequence[str] = CLOUDS,
) -> DataFrame:
    """Return the days on which a provider's stored daily summary is missing or does not match the billed cost."""

    def read_summary(provider: str) -> DataFrame:
        summary_df = warehouse.read(tables.CLOUD_SUMMARIES[provider], scope.covers())
        cost_column = "unblended_cost" if provider == "AWS" else "cost"
        return select_columns(
            summary_df,
            "source_id",
            "usage_date",
            provider_type=literal(provider),
            cost=cost_column,
        )

    daily_df = aggregate_daily_costs(
        read_scoped_lines(inputs, scope, tuple(providers)), "invoice_month"
    )
    billed_df = with_columns_evaluated_once(
        daily_df, placement=invoice_month_position()
    ).where("provider_type <> 'GCP' OR placement <> 'outside'")
    return reconcile(billed_df, union_all(map(read_summary, providers)))


def reconcile_cluster_usage(
    inputs: Inputs, warehouse: Warehouse, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the days on which a cluster's pod facts are missing or their core-hours differ from the raw usage."""
    pod_usage_df = aggregate_daily_pod_usage(
        inputs.within(scope, ["pod_usage"])["pod_usage"]
    ).where("node IS NOT NULL")
    facts_df = warehouse.read(
        tables.CLUSTER_USAGE, f"row_kind = 'pod' AND {scope.covers()}"
    )
    raw_df, stored_df = (
        with_columns(df, provider_type="'Cluster'") for df in (pod_usage_df, facts_df)
    )
    return reconcile(raw_df, stored_df, "cpu_effective_hours")
