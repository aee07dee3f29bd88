"""Purge expired months and deleted sources from a warehouse. Input tables are never modified."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame

from spendloom.functions.dates import month_start, utc_day
from spendloom.functions.frames import (
    aggregate,
    with_columns,
    select_columns,
    union_all,
)
from spendloom.functions.sql import any_of, literal, is_in
from spendloom.plans import exports, metering, tables
from spendloom.plans.shared import parallel_map
from spendloom.sources.inputs import Inputs
from spendloom.sources.schemas import TIME_COLUMNS
from spendloom.sources.scratch import materialize
from spendloom.sources.warehouse import MissingTableError, Table, Warehouse

RETENTION_MONTHS = 4

_TABLES = (
    *tables.ALL_TABLES,
    exports.VENDOR_SPEND,
    *exports.LINE_EXPORTS.values(),
    *exports.SANITIZED_REPORTS.values(),
    metering.AWS_HOURS_EXPORT,
    metering.INCREMENTAL_AWS_HOURS_EXPORT,
    metering.AZURE_EVENTS_EXPORT,
)

_SOURCE_COLUMNS = ("source_id", "cloud_source_id", "cluster_source_id", "owner_id")

# Month partition columns in order of precedence, each mapped to an expression that yields 'YYYYMM'.
_MONTH_EXPRS = {
    **{
        column: f"coalesce({column}, '')"
        for column in ("stored_month", "invoice_month")
    },
    **{
        column: f"date_format({column}, 'yyyyMM')"
        for column in ("usage_month", "billing_month", "report_month")
    },
}


def store_copies(inputs: Inputs, warehouse: Warehouse, names: Iterable[str]) -> None:
    """Copy input tables to the warehouse, partitioned by source and, for line items, by month (GCP: invoice month)."""

    def copy_table(name: str) -> None:
        df = inputs[name]
        if name in TIME_COLUMNS:
            usage_month = f"date_format({utc_day(TIME_COLUMNS[name])}, 'yyyyMM')"
            df = with_columns(
                df,
                stored_month=(
                    "invoice_month" if name == "gcp_line_items" else usage_month
                ),
            )
        warehouse.overwrite(tables.COPIES[name], df)

    parallel_map(inputs.spark, copy_table, names)


def remove_expired(
    warehouse: Warehouse,
    as_of: date,
    months_to_keep: int = RETENTION_MONTHS,
    simulate: bool = False,
) -> DataFrame:
    """Delete month partitions that are more than `months_to_keep` months before the month of `as_of`.

    Returns `rows_before`, a `removed` flag and `rows_left` per table, source and stored_month.
    `simulate` performs a dry run that leaves the tables unchanged.
    """
    if months_to_keep < 0:
        raise ValueError("months_to_keep must not be negative")
    cutoff = literal(f"{month_start(as_of, -months_to_keep):%Y%m}")
    month_exprs = {
        table: month_expr
        for table in filter(warehouse.exists, _TABLES)
        # Retain exported events: they are also the deduplication state that prevents an hour from being resent.
        if table is not metering.AZURE_EVENTS_EXPORT
        if (
            month_expr := next(
                (
                    sql
                    for column, sql in _MONTH_EXPRS.items()
                    if column in table.partition_by
                ),
                None,
            )
        )
    }
    conditions = {
        table: f"{month_expr} < {cutoff}" for table, month_expr in month_exprs.items()
    }
    return _delete_rows(
        warehouse,
        conditions,
        {
            table: {"stored_month": month_expr}
            for table, month_expr in month_exprs.items()
        },
        simulate,
    )


def remove_sources(
    inputs: Inputs, warehouse: Warehouse, simulate: bool = False
) -> DataFrame:
    """Delete the rows of sources marked for deletion from every table and export.

    Returns `rows_before`, a `removed` flag and `rows_left` per table and source.
    """
    # The collected list is bounded by the size of the source registry; inlining it enables partition pruning.
    pending_delete_ids = [
        row.source_id
        for row in inputs["cost_sources"]
        .where("pending_delete")
        .select("source_id")
        .collect()
    ]
    conditions = {
        table: any_of(is_in(column, pending_delete_ids) for column in columns)
        for table in filter(warehouse.exists, _TABLES)
        if (columns := _get_source_columns(warehouse, table))
    }
    return _delete_rows(warehouse, conditions, {}, simulate)


def _get_source_columns(warehouse: Warehouse, table: Table) -> list[str]:
    return [
        column for column in warehouse.schema(table).names if column in _SOURCE_COLUMNS
    ]


def _delete_rows(
    warehouse: Warehouse,
    conditions: Mapping[Table, str],
    group_exprs: Mapping[Table, Mapping[str, str]],
    simulate: bool,
) -> DataFrame:
    """Delete the rows matching each table's condition and return the row counts before and after."""
    if not conditions:
        raise MissingTableError(
            f"no job has written a table below {warehouse.root} yet"
        )

    def count_rows(count_column: str) -> DataFrame:
        def read_flagged_rows(table: Table) -> DataFrame:
            return select_columns(
                warehouse.read(table),
                table_name=literal(table.name),
                source_id=next(
                    iter(_get_source_columns(warehouse, table)), "bigint(NULL)"
                ),
                **group_exprs.get(table, {}),
                removed=f"({conditions[table]}) IS TRUE",
            )

        flagged_df = union_all(
            parallel_map(warehouse.spark, read_flagged_rows, conditions)
        )
        return materialize(
            aggregate(flagged_df, flagged_df.columns, **{count_column: "count(*)"}),
            "census",
        )

    before_df = count_rows("rows_before")
    if simulate:
        return with_columns(before_df, rows_left="rows_before")
    parallel_map(
        warehouse.spark,
        lambda table: warehouse.delete(table, conditions[table]),
        conditions,
    )
    counts_df = union_all([before_df, count_rows("rows_left")])
    return aggregate(
        counts_df,
        before_df.columns[:-1],
        rows_before="sum(rows_before)",
        rows_left="coalesce(sum(rows_left), 0)",
    )
