"""Materialize intermediate results in the cluster's shared checkpoint directory.

A result reused by several steps is written once as Parquet. Unlike a cache, it survives executor loss,
and each reader benefits from column pruning.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from spendloom.sources import files

_active_scratch_dir: ContextVar[str | None] = ContextVar("scratch space", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    if active_dir := _active_scratch_dir.get():
        return active_dir
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spendloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir}/spendloom-{sc.applicationId}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A path that no run has used, below `spark.checkpoint.dir`."""
    return f"{_get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit. DataFrames created in the block must not be used outside it."""
    with files.own_folder(spark, _get_scratch_root(spark)) as scratch_dir:
        token = _active_scratch_dir.set(scratch_dir)
        try:
            yield
        finally:
            _active_scratch_dir.reset(token)


def materialize(frame: DataFrame, purpose: str = "rows") -> DataFrame:
    """Eagerly write the DataFrame to scratch storage and read it back, truncating its lineage."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
