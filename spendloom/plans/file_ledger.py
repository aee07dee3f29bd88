"""Track the load status of every delivered file so that ingestion is restartable.

A file is 'pending' until its rows are stored and 'loaded' afterwards, unless it is 'rejected' or
'superseded' by another delivery. Statuses are always computed over both recorded and new files, so arrival
order does not matter. The ledger is written last, so an interrupted load is retried on the next run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from spendloom.functions.frames import (
    aggregate,
    with_columns,
    select_columns,
    union_all,
)
from spendloom.functions.sql import case_when
from spendloom.operators import deliveries
from spendloom.plans import tables
from spendloom.sources.inputs import Inputs
from spendloom.sources.scratch import materialize
from spendloom.sources.warehouse import Table, Warehouse


@dataclass(frozen=True)
class FileLedger:
    """A file status table and its status rules. `period` lists the key columns of the data that a delivery replaces."""

    table: Table
    period: list[str]
    describe: Callable[[DataFrame], DataFrame]
    choose: Callable[[DataFrame], DataFrame]
    is_rejected: str

    def review(self, warehouse: Warehouse, files: DataFrame) -> DataFrame:
        """Return all known files for the periods in `files`, with their target `status` and an `is_change` flag."""
        known_files = materialize(
            with_columns(self.describe(files), status="string(NULL)"), "files"
        )
        if warehouse.exists(self.table):
            recorded_files = warehouse.read(
                self.table, known_files.select(*self.period)
            )
            known_files = union_all(
                [recorded_files, known_files.join(recorded_files, "file_id", "anti")]
            )
        status_rules = [
            (self.is_rejected, "'rejected'"),
            ("NOT kept", "'superseded'"),
            ("status = 'loaded'", "status"),
        ]
        status_expr = case_when(status_rules, "'pending'")
        return materialize(
            with_columns(
                self.choose(known_files),
                is_change=f"NOT status <=> {status_expr}",
                status=status_expr,
            ),
            "review",
        )

    def changed_periods(self, file_statuses: DataFrame) -> DataFrame:
        return aggregate(file_statuses.where("is_change"), self.period)

    def record(self, warehouse: Warehouse, file_statuses: DataFrame) -> None:
        """Upsert changed statuses into the ledger, marking pending files as loaded."""
        updates = with_columns(
            file_statuses.where("is_change"),
            status="IF(status = 'pending', 'loaded', status)",
        ).drop("is_change")
        warehouse.replace(
            self.table, updates, updates.select(*self.table.partition_by, "file_id")
        )


def create_bill_ledger(table: Table, is_rejected: str = "false") -> FileLedger:
    """Create a cloud bill ledger that keeps the latest delivery for each month."""
    return FileLedger(
        table,
        deliveries.BILL_KEYS,
        deliveries.describe_cloud_files,
        deliveries.keep_newest_bills,
        is_rejected,
    )


def create_cluster_report_ledger(table: Table) -> FileLedger:
    """Create a cluster report ledger that keeps the most complete delivery for each day."""
    return FileLedger(
        table,
        [*deliveries.CLUSTER_REPORT_KEYS, "report_month"],
        deliveries.describe_cluster_files,
        deliveries.keep_fullest_reports,
        f"NOT ({deliveries.IS_CLUSTER_REPORT})",
    )


def with_content(file_metadata: DataFrame, files: DataFrame) -> DataFrame:
    """Join file metadata to file content. The metadata is small, so Spark usually broadcasts it."""
    return select_columns(files, "file_id", "file_name", "content", "landed_at").join(
        file_metadata, "file_id"
    )


def archive_current_files(
    warehouse: Warehouse,
    ledger: FileLedger,
    archive: Table,
    new_files: DataFrame,
    all_files: DataFrame,
) -> None:
    """Update `archive` with `new_files` so that it holds the content of exactly the current files.

    A superseded file becomes current if a later file from the same manifest is selected. Only in that case is
    its content reloaded from `all_files`.
    """
    file_statuses = ledger.review(warehouse, new_files)
    pending_files = select_columns(
        file_statuses.where("status = 'pending'"),
        "file_id",
        "manifest_id",
        *ledger.period,
    )
    needs_reload = (
        warehouse.exists(ledger.table)
        and not pending_files.join(new_files, "file_id", "anti").isEmpty()
    )
    changed_keys = file_statuses.where("is_change").select(
        *archive.partition_by, "file_id"
    )
    warehouse.replace(
        archive,
        with_content(pending_files, all_files if needs_reload else new_files),
        changed_keys,
    )
    ledger.record(warehouse, file_statuses)


def archive_current_bills(inputs: Inputs, warehouse: Warehouse) -> None:
    """Archive the files from each cloud bill's latest manifest and delete those from superseded manifests."""
    files = inputs["report_files"]
    archive_current_files(
        warehouse,
        create_bill_ledger(tables.BILL_FILE_STATUS),
        tables.BILL_FILES,
        files,
        files,
    )
