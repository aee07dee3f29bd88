"""Jobs that export vendor spend, raw line items and sanitized cluster reports to downstream systems."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from spendloom.functions.dates import USAGE_MONTH, utc_day
from spendloom.functions.frames import with_columns, select_columns, union_all
from spendloom.functions.sql import is_in
from spendloom.operators.cloud_lines import LINE_ITEM_TABLES, CLOUDS
from spendloom.operators.text_validation import sanitize, find_text_issues
from spendloom.operators.vendor_spend import Vendor, get_vendor_lines
from spendloom.plans.shared import parallel_map
from spendloom.sources.exports import csv_export
from spendloom.sources.inputs import Inputs
from spendloom.sources.schemas import LINE_TABLE_SCHEMAS, TIME_COLUMNS
from spendloom.sources.scope import FULL_SCOPE, Scope
from spendloom.sources.scratch import materialize
from spendloom.sources.warehouse import ShuffleStrategy, Table, Warehouse

VENDOR_SPEND = csv_export(
    "vendor_spend", ("provider_type", "source_id", "usage_month", "usage_date")
)
LINE_EXPORTS = {
    name: csv_export(
        f"lines/{name}",
        ("source_id", "usage_month", "usage_date"),
        ShuffleStrategy.BY_ROWS,
        compression="gzip",
    )
    for name in LINE_TABLE_SCHEMAS
}
SANITIZED_REPORTS = {
    name: Table(
        f"exports/sanitized/{name}", ("usage_month",), shuffle=ShuffleStrategy.NONE
    )
    for name in ("pod_usage", "storage_usage", "vm_usage", "gpu_usage")
}


class InvalidTextError(ValueError):
    """Raised when strict validation finds names that are unsafe or too long."""


def export_vendor_spend(
    inputs: Inputs,
    warehouse: Warehouse,
    vendor: Vendor,
    as_of: date,
    scope: Scope = FULL_SCOPE,
    providers: Sequence[str] = CLOUDS,
) -> None:
    """Export the vendor's line items as CSV partitioned by source and day, overwriting the partitions in scope."""
    scoped_inputs = inputs.within(scope, LINE_ITEM_TABLES.values())
    vendor_lines = union_all(
        get_vendor_lines(cloud, scoped_inputs[LINE_ITEM_TABLES[cloud]], vendor, as_of)
        for cloud in providers
    )
    warehouse.replace(
        VENDOR_SPEND,
        vendor_lines,
        f"{is_in('provider_type', providers)} AND {scope.covers()}",
    )


def export_lines(
    inputs: Inputs,
    warehouse: Warehouse,
    names: Sequence[str],
    scope: Scope = FULL_SCOPE,
) -> None:
    """Export all rows and columns of the named line tables as compressed CSV, overwriting the partitions in scope."""
    scoped_inputs = inputs.within(scope, names)

    def export_table(name: str) -> None:
        export_df = select_columns(
            scoped_inputs[name],
            "*",
            usage_date=utc_day(TIME_COLUMNS[name]),
            usage_month=USAGE_MONTH,
        )
        warehouse.replace(LINE_EXPORTS[name], export_df, scope.covers())

    parallel_map(inputs.spark, export_table, names)


def validate_cluster_text(
    inputs: Inputs,
    warehouse: Warehouse,
    scope: Scope = FULL_SCOPE,
    strict: bool = False,
) -> DataFrame:
    """Export all cluster rows in scope with sanitized names, and return the validation issues.

    If `strict` is set, any issue raises `InvalidTextError` before anything is written.
    """
    scoped_inputs = inputs.within(scope, SANITIZED_REPORTS)
    issues = materialize(
        find_text_issues({name: scoped_inputs[name] for name in SANITIZED_REPORTS}),
        "text-issues",
    )
    if strict and (count := issues.count()):
        raise InvalidTextError(
            f"{count} distinct values in cluster reports are suspicious, too long or need escaping"
        )

    def export_report(name: str) -> None:
        sanitized_df = with_columns(
            sanitize(scoped_inputs[name]),
            usage_month=f"trunc({utc_day('interval_start')}, 'month')",
        )
        scope_filter = (
            f"{scope.covers_months()} AND {scope.covers_lines('interval_start')}"
        )
        warehouse.replace(SANITIZED_REPORTS[name], sanitized_df, scope_filter)

    parallel_map(inputs.spark, export_report, SANITIZED_REPORTS)
    return issues
