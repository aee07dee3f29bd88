"""Run a `foreachBatch` handler on each micro-batch of an input table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendloom.sources.scratch import scratch_space
from spendloom.sources.warehouse import Warehouse

BatchHandler = Callable[[Warehouse, DataFrame, int], None]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. `every` is a processing-time interval (e.g. '5 minutes'); if unset, `availableNow` is used."""

    every: str | None = None
    files_per_batch: int | None = None


CATCH_UP_TRIGGER = TriggerConfig()


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_handler: BatchHandler,
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Start the streaming query, checkpointing to the warehouse so that it resumes where it stopped.

    After a failure, Spark replays the last batch to `batch_handler` with the same rows and batch ID.
    Intermediate results are deleted after each batch, so the query can run indefinitely.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(batch_df.sparkSession):
            batch_handler(
                Warehouse(batch_df.sparkSession, warehouse.root), batch_df, batch_id
            )

    writer = stream_df.writeStream.foreachBatch(run_batch)
    writer = (
        writer.trigger(processingTime=trigger.every)
        if trigger.every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/streams/{name}"
    ).start()
