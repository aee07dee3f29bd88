"""Materialize an operator's intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spendloom.sources.scratch import new_scratch_path, scratch_space

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup. This is safe because materialized tables are never recomputed."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _write(frame: DataFrame, path: str, **options: object) -> DataFrame:
    with _shuffle_cleanup_enabled(frame.sparkSession):
        frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame, purpose: str, **options: object) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, so the result survives executor loss."""
    return _write(frame, new_scratch_path(frame.sparkSession, purpose), **options)


def materialize_with_cleanup(
    spark: SparkSession, steps: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the DataFrame returned by `steps`, then delete the intermediate tables it created."""
    path = new_scratch_path(spark, purpose)
    with scratch_space(spark):
        return _write(steps(), path)
