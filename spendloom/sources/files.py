"""Helpers for direct file system access using Spark's Hadoop configuration."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def has_entries(spark: SparkSession, directory: str) -> bool:
    file_system, path = _get_filesystem_and_path(spark, directory)
    return file_system.exists(path) and len(file_system.listStatus(path)) > 0


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.create(path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


@contextmanager
def own_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named temporary directory under `parent` and delete it on exit."""
    temp_dir = f"{parent}/run-{uuid.uuid4().hex}"
    file_system, path = _get_filesystem_and_path(spark, temp_dir)
    file_system.mkdirs(path)
    try:
        yield temp_dir
    finally:
        file_system.delete(path, True)


def remove_own_file(spark: SparkSession, uri: str) -> None:
    """Delete a file that this run just wrote to a new directory, then delete the directory if it is empty."""
    file_system, path = _get_filesystem_and_path(
        spark, getattr(spark._jvm, "java.net.URI")(uri)
    )
    file_system.delete(path, False)
    if len(file_system.listStatus(path.getParent())) == 0:
        file_system.delete(path.getParent(), False)
