"""Restartable end-to-end pipeline for cluster reports, from delivered files to priced report tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from spendloom.functions.frames import aggregate, with_columns
from spendloom.operators.deliveries import IS_CLUSTER_REPORT
from spendloom.plans import daily_run, tables
from spendloom.plans.cluster_days import DailyClusterUsage, find_role_change_date_ranges
from spendloom.plans.cost_model import close_gpu_months
from spendloom.plans.due_days import due_days, monthly_spans
from spendloom.plans.landing import (
    REPORT_LEDGER,
    land_cluster_reports,
    with_landed_inputs,
)
from spendloom.plans.shared import run_in_parallel
from spendloom.sources.inputs import Inputs
from spendloom.sources.scope import FULL_SCOPE, Scope
from spendloom.sources.scratch import materialize
from spendloom.sources.warehouse import Warehouse


def _get_pending_manifests(warehouse: Warehouse, scope: Scope) -> DataFrame:
    """Return the current manifest of each incomplete report, with the date range covered by all of its deliveries."""
    scope_filter = f"{IS_CLUSTER_REPORT} AND {scope.covers_months('report_month')} AND {scope.covers_day('report_day')}"
    current_manifests = aggregate(
        warehouse.read(tables.REPORT_LOADS, scope_filter),
        REPORT_LEDGER.period,
        manifest_id="max(manifest_id) FILTER (WHERE kept)",
        file_count="count_if(kept)",
        first_day="least(min(first_day), report_day)",
        last_day="greatest(max(last_day), report_day)",
    )
    if not warehouse.exists(tables.REPORT_MANIFESTS):
        return current_manifests
    return current_manifests.join(
        warehouse.read(tables.REPORT_MANIFESTS, "state = 'complete'"),
        current_manifests.columns,
        "anti",
    )


def process_cluster_sources(
    inputs: Inputs, warehouse: Warehouse, as_of: date, scope: Scope = FULL_SCOPE
) -> None:
    """Load the reports in scope, then summarize usage, price it and distribute costs for the changed days.

    A manifest is marked 'landed' once its files are loaded and 'complete' only after its costs are written. A restart
    skips loaded files and complete manifests. Stored cloud spend is used as is; the update run reattributes it.
    """
    land_cluster_reports(inputs, warehouse, scope)
    manifests = materialize(_get_pending_manifests(warehouse, scope), "manifests")
    report_keys = manifests.select(REPORT_LEDGER.period)
    warehouse.replace(
        tables.REPORT_MANIFESTS, with_columns(manifests, state="'landed'"), report_keys
    )

    landed_inputs = with_landed_inputs(inputs.without_lines(), warehouse)
    changed_ranges = [manifests]
    if warehouse.exists(tables.NODES):
        changed_ranges.append(
            find_role_change_date_ranges(
                landed_inputs, warehouse, Scope.of_spans(monthly_spans(manifests))
            )
        )
    with due_days(warehouse, "cluster-sources", *changed_ranges) as date_ranges:
        if date_ranges or not warehouse.exists(tables.CLUSTER_COSTS):
            clusters = DailyClusterUsage(
                landed_inputs, Scope.of_spans(date_ranges), warehouse
            )
            run_in_parallel(
                inputs.spark,
                lambda: daily_run.store_clusters(landed_inputs, warehouse, clusters),
                lambda: daily_run.price_clusters(
                    landed_inputs, warehouse, clusters, as_of
                ),
            )
            daily_run.refresh_monthly_tables(landed_inputs, warehouse, clusters)

    if last_as_of := warehouse.note(tables.REPORT_MANIFESTS):
        close_gpu_months(inputs, warehouse, as_of, since=date.fromisoformat(last_as_of))
    warehouse.leave_note(tables.REPORT_MANIFESTS, as_of.isoformat())
    warehouse.replace(
        tables.REPORT_MANIFESTS,
        with_columns(manifests, state="'complete'"),
        report_keys,
    )
