"""Streaming ingestion of cluster reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendloom.plans import tables
from spendloom.plans.file_ledger import (
    archive_current_files,
    create_cluster_report_ledger,
)
from spendloom.sources.inputs import Inputs
from spendloom.sources.warehouse import Warehouse
from spendloom.streaming.micro_batches import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    start_stream,
)


def follow_cluster_reports(
    inputs: Inputs, warehouse: Warehouse, pace: TriggerConfig = CATCH_UP_TRIGGER
) -> StreamingQuery:
    """Upsert the most complete report per source, type and day.

    A report that covers no more hours than the current one is only recorded as superseded.
    """
    ledger = create_cluster_report_ledger(tables.REPORT_FILE_STATUS)

    def upsert(batch_warehouse: Warehouse, batch_df: DataFrame, _batch_id: int) -> None:
        archive_current_files(
            batch_warehouse,
            ledger,
            tables.REPORT_FILES,
            batch_df,
            inputs["report_files"],
        )

    stream_df = inputs.stream("report_files", pace.files_per_batch).where(
        "provider_type = 'Cluster'"
    )
    return start_stream(stream_df, warehouse, tables.REPORT_FILES.name, upsert, pace)
