"""Load delivered CSV files into hourly and daily line tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from spendloom.functions.frames import (
    aggregate,
    with_columns,
    select_columns,
    union_all,
)
from spendloom.functions.labels import format_labels, parse_labels
from spendloom.functions.sql import literal, is_in
from spendloom.operators.cloud_lines import LINE_ITEM_TABLES, CLOUDS
from spendloom.operators.report_records import (
    extract_cluster_lines,
    filter_valid_records,
    aggregate_lines_by_day,
    parse_records,
    count_records_by_outcome,
)
from spendloom.plans import tables
from spendloom.plans.file_ledger import (
    FileLedger,
    create_bill_ledger,
    create_cluster_report_ledger,
    with_content,
)
from spendloom.plans.shared import parallel_map, run_in_parallel
from spendloom.sources.inputs import Inputs
from spendloom.sources.schemas import LINE_TABLE_SCHEMAS, TIME_COLUMNS
from spendloom.sources.scope import FULL_SCOPE, Scope
from spendloom.sources.scratch import materialize
from spendloom.sources.warehouse import Table, Warehouse

BILL_LEDGER = create_bill_ledger(
    tables.BILL_LOADS, is_rejected="kept AND size(missing_columns) > 0"
)
REPORT_LEDGER = create_cluster_report_ledger(tables.REPORT_LOADS)

_REPORT_INPUT_TABLES = {
    "pod": "pod_usage",
    "storage": "storage_usage",
    "vm": "vm_usage",
    "gpu": "gpu_usage",
}


def get_pending_records(
    file_statuses: DataFrame, files: DataFrame, provider: str
) -> DataFrame:
    """Parse the records from the pending files of the given provider type."""
    provider_filter = f"provider_type = {literal(provider)}"
    pending_files = with_content(
        file_statuses.where(f"status = 'pending' AND {provider_filter}"),
        files.where(provider_filter),
    )
    return parse_records(pending_files, provider)


def _write_line_tables(
    warehouse: Warehouse,
    hourly_table: Table,
    daily_table: Table,
    time_column: str,
    new_lines: DataFrame,
    periods: DataFrame,
    file_statuses: DataFrame,
) -> None:
    """Update both tables so that the changed periods contain the rows from loaded files plus `new_lines`."""
    current_lines, stale_files = new_lines, "false"
    if warehouse.exists(hourly_table):
        existing_lines = warehouse.read(hourly_table, periods)
        loaded_files = file_statuses.where("status = 'loaded'")
        current_lines = union_all(
            [
                new_lines,
                materialize(existing_lines.join(loaded_files, "file_id", "semi")),
            ]
        )
        # Stale files are either newly superseded or were partially loaded by an interrupted run.
        stale_files = materialize(
            aggregate(existing_lines, [*hourly_table.partition_by, "file_id"]).join(
                loaded_files, "file_id", "anti"
            )
        )
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.replace(hourly_table, new_lines, stale_files),
        lambda: warehouse.replace(
            daily_table, aggregate_lines_by_day(current_lines, time_column), periods
        ),
    )


def _update_ledger(
    warehouse: Warehouse,
    ledger: FileLedger,
    file_statuses: DataFrame,
    load_stats: DataFrame,
) -> None:
    """Record file statuses and load stats. Superseded files keep their stats, which identify the affected days."""
    stat_columns = load_stats.columns[1:]
    joined_df = file_statuses.join(
        load_stats.toDF("file_id", *(f"new_{name}" for name in stat_columns)),
        "file_id",
        "left",
    )
    stat_exprs = {
        name: f"coalesce(new_{name}, {name if name in file_statuses.columns else 'NULL'})"
        for name in stat_columns
    }
    ledger.record(
        warehouse,
        with_columns(joined_df, **stat_exprs)
        .drop(*(f"new_{name}" for name in stat_columns))
        .fillna(0, stat_columns),
    )


def land_bills(
    inputs: Inputs,
    warehouse: Warehouse,
    scope: Scope = FULL_SCOPE,
    providers: Sequence[str] = CLOUDS,
) -> None:
    """Load the current cloud bill files for the billing months in scope.

    Files missing a required column are rejected. The ledger tracks rejected files and skipped record counts per file.
    """
    files = inputs["report_files"].where(scope.covers_months("billing_month"))
    file_statuses = BILL_LEDGER.review(warehouse, files).where(
        is_in("provider_type", providers)
    )
    changed_periods = BILL_LEDGER.changed_periods(file_statuses)

    def land_provider(provider: str) -> DataFrame:
        records = materialize(
            get_pending_records(file_statuses, files, provider), "records"
        )
        hourly_table = tables.BILL_LINES[provider]
        daily_table = tables.DAILY_BILL_LINES[provider]
        time_column = TIME_COLUMNS[LINE_ITEM_TABLES[provider]]
        _write_line_tables(
            warehouse,
            hourly_table,
            daily_table,
            time_column,
            filter_valid_records(records),
            changed_periods,
            file_statuses,
        )
        return count_records_by_outcome(records, time_column)

    _update_ledger(
        warehouse,
        BILL_LEDGER,
        file_statuses,
        union_all(parallel_map(inputs.spark, land_provider, providers)),
    )


def land_cluster_reports(
    inputs: Inputs, warehouse: Warehouse, scope: Scope = FULL_SCOPE
) -> None:
    """Load the current cluster reports for the days in scope into an hourly and a daily table per report type.

    Files with an unknown type or day are rejected. The ledger tracks rejected files and dropped record counts per file.
    """
    scope_filter = f"{scope.covers_source()} AND (report_day IS NULL OR {scope.covers_day('report_day')})"
    files = inputs["report_files"].where(scope_filter)
    file_statuses = REPORT_LEDGER.review(warehouse, files)
    records = materialize(
        get_pending_records(file_statuses, files, "Cluster"), "records"
    )
    changed_periods = REPORT_LEDGER.changed_periods(file_statuses)

    def land_report_type(report_type: str) -> None:
        periods = changed_periods.where(f"report_type = {literal(report_type)}").drop(
            "report_type"
        )
        hourly_table = tables.REPORT_LINES[report_type]
        daily_table = tables.DAILY_REPORT_LINES[report_type]
        _write_line_tables(
            warehouse,
            hourly_table,
            daily_table,
            "interval_start",
            extract_cluster_lines(records, report_type),
            periods,
            file_statuses,
        )

    parallel_map(inputs.spark, land_report_type, tables.REPORT_LINES)
    _update_ledger(
        warehouse,
        REPORT_LEDGER,
        file_statuses,
        count_records_by_outcome(records, "interval_start"),
    )


def _read_landed_lines(
    warehouse: Warehouse, table: Table, ledger_table: Table, scope: Scope
) -> DataFrame:
    """Read the month partitions with rows in scope. Pruning uses the ledger, as a row can fall outside its file's month."""
    if not (scope.start or scope.end) or not warehouse.exists(ledger_table):
        return warehouse.read(table)
    month_column = table.partition_by[-1]
    files = warehouse.read(
        ledger_table,
        f"{scope.covers_source()} AND {scope.meets('first_day', 'last_day')}",
    )
    return warehouse.read(
        table,
        is_in(
            month_column, (row[0] for row in aggregate(files, [month_column]).collect())
        ),
    )


def _read_landed_labels(warehouse: Warehouse, scope: Scope) -> DataFrame:
    def read_labels(kind: str) -> DataFrame:
        lines = _read_landed_lines(
            warehouse, tables.REPORT_LINES[f"{kind}_labels"], tables.REPORT_LOADS, scope
        )
        return with_columns(
            lines, kind=literal(kind), entity=kind, labels=f"{kind}_labels"
        )

    labels = union_all(map(read_labels, ("node", "namespace")))
    return select_columns(
        labels,
        *LINE_TABLE_SCHEMAS["cluster_labels"],
        precedence=format_labels(parse_labels("labels")),
    )


def with_landed_inputs(inputs: Inputs, warehouse: Warehouse) -> Inputs:
    """Return inputs that read each landed line table from the warehouse, for use by any job."""
    tables_by_input = {
        **{
            LINE_ITEM_TABLES[cloud]: (table, tables.BILL_LOADS)
            for cloud, table in tables.BILL_LINES.items()
        },
        **{
            name: (tables.REPORT_LINES[report_type], tables.REPORT_LOADS)
            for report_type, name in _REPORT_INPUT_TABLES.items()
        },
    }

    def read_input(name: str, scope: Scope) -> DataFrame:
        return select_columns(
            _read_landed_lines(warehouse, *tables_by_input[name], scope),
            *LINE_TABLE_SCHEMAS[name],
        )

    readers = {
        name: partial(read_input, name)
        for name, (table, _) in tables_by_input.items()
        if warehouse.exists(table)
    }
    if warehouse.exists(tables.REPORT_LOADS):
        readers["cluster_labels"] = partial(_read_landed_labels, warehouse)
    return inputs.with_tables(**readers)
