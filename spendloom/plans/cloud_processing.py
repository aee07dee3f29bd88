"""Restartable end-to-end pipeline for cloud bills, from file ingestion to reporting tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.functions.frames import (
    aggregate,
    with_columns,
    max_measures,
    select_columns,
    union_all,
)
from spendloom.functions.sql import zero_if_null, zero_snapped_sum
from spendloom.operators.deliveries import BILL_KEYS
from spendloom.operators.source_terms import with_markup
from spendloom.plans import tables
from spendloom.plans.cloud_summaries import (
    refresh_rollups,
    refresh_stored_aws_details,
    refresh_summary,
    read_scoped_lines,
)
from spendloom.plans.landing import land_bills, with_landed_inputs
from spendloom.plans.shared import parallel_map, run_in_parallel
from spendloom.plans.tags import store_cloud_tag_values
from spendloom.sources.inputs import Inputs
from spendloom.sources.scope import FULL_SCOPE, Scope
from spendloom.sources.scratch import materialize
from spendloom.sources.warehouse import Warehouse

_COST_COLUMNS = {
    "AWS": "lineitem_unblendedcost",
    "Azure": "costinbillingcurrency",
    "GCP": "cost",
}


def process_cloud_sources(
    inputs: Inputs, warehouse: Warehouse, scope: Scope = FULL_SCOPE
) -> None:
    """Ingest the bills in scope, then refresh summaries, rollups and tag catalogs for those that changed.

    A manifest is marked 'landed' once its files are loaded and 'complete' only after its summaries are written.
    A restart skips loaded files and complete manifests, and resumes the remaining work.
    """
    land_bills(inputs, warehouse, scope)
    manifests = materialize(
        _get_pending_manifests(inputs, warehouse, scope), "manifests"
    )
    warehouse.replace(
        tables.BILL_MANIFESTS,
        with_columns(manifests, state="'landed'"),
        manifests.select(*BILL_KEYS),
    )

    affected_scopes = _get_affected_scopes(manifests)
    if affected_scopes:
        landed_inputs = with_landed_inputs(inputs, warehouse)

        def refresh_provider(provider: str) -> None:
            refresh_summary(
                landed_inputs, warehouse, provider, affected_scopes[provider]
            )
            refresh_rollups(warehouse, provider, affected_scopes[provider])
            if provider == "AWS":
                refresh_stored_aws_details(
                    landed_inputs, warehouse, affected_scopes[provider]
                )

        lines = union_all(
            read_scoped_lines(landed_inputs, provider_scope, (provider,))
            for provider, provider_scope in affected_scopes.items()
        )
        run_in_parallel(
            inputs.spark,
            lambda: parallel_map(inputs.spark, refresh_provider, affected_scopes),
            lambda: store_cloud_tag_values(inputs, warehouse, lines),
        )
    warehouse.replace(
        tables.BILL_MANIFESTS,
        with_columns(manifests, state="'complete'"),
        manifests.select(*BILL_KEYS),
    )


def _summarize_landed_lines(warehouse: Warehouse, bills: DataFrame) -> DataFrame:
    def read_provider_lines(provider: str) -> DataFrame:
        lines = warehouse.read(tables.DAILY_BILL_LINES[provider], bills)
        return select_columns(
            lines, *BILL_KEYS, "usage_date", "line_count", cost=_COST_COLUMNS[provider]
        )

    return union_all(parallel_map(warehouse.spark, read_provider_lines, _COST_COLUMNS))


def _get_pending_manifests(
    inputs: Inputs, warehouse: Warehouse, scope: Scope
) -> DataFrame:
    """Return the current manifests that are not complete, with line item statistics and the date range to refresh.

    The range includes the dates covered by the bill's previous manifest, whose stale summary rows must be removed.
    """
    retained_loads = warehouse.read(
        tables.BILL_LOADS, f"kept AND {scope.covers_months('billing_month')}"
    )
    manifests = aggregate(
        retained_loads,
        BILL_KEYS,
        **max_measures("provider_type", "manifest_id"),
        file_count="count(*)",
        rejected_files="count_if(status = 'rejected')",
    )
    previous_ranges = []
    if warehouse.exists(tables.BILL_MANIFESTS):
        stored_manifests = warehouse.read(tables.BILL_MANIFESTS)
        manifests = manifests.join(
            stored_manifests.where("state = 'complete'"),
            [*BILL_KEYS, "manifest_id", "file_count"],
            "anti",
        )
        refresh_range_exprs = {
            "due_from": "IF(state = 'complete', first_day, due_from)",
            "due_until": "IF(state = 'complete', last_day, due_until)",
        }
        previous_ranges = [
            select_columns(
                stored_manifests.join(manifests, BILL_KEYS, "semi"),
                *BILL_KEYS,
                **refresh_range_exprs,
            )
        ]
    manifests = materialize(manifests, "open-bills")
    daily_lines = _summarize_landed_lines(warehouse, manifests.select(*BILL_KEYS))
    manifest_stats = aggregate(
        union_all(
            [
                manifests,
                with_columns(
                    daily_lines, due_from="usage_date", due_until="usage_date"
                ),
                *previous_ranges,
            ]
        ),
        BILL_KEYS,
        **max_measures(
            "provider_type", "manifest_id", "file_count", "rejected_files", "due_until"
        ),
        due_from="min(due_from)",
        line_count="coalesce(sum(line_count), 0)",
        first_day="min(usage_date)",
        last_day="max(usage_date)",
        cost=zero_snapped_sum(zero_if_null("cost")),
    )
    return with_markup(manifest_stats, inputs["cost_sources"], markup_cost="cost")


def _get_affected_scopes(manifests: DataFrame) -> dict[str, Scope]:
    """Return a scope per provider covering the sources and date range of its pending manifests."""
    provider_ranges = aggregate(
        manifests.where("due_from IS NOT NULL"),
        ["provider_type"],
        sources="collect_set(source_id)",
        first_day="min(due_from)",
        last_day="max(due_until)",
    )
    return {
        provider: Scope(sources, first_day, last_day)
        for provider, sources, first_day, last_day in provider_ranges.collect()
    }
