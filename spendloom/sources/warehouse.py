"""Warehouse tables stored as partitioned directories that jobs update incrementally.

Every change goes through Spark's writer as an append or a dynamic partition overwrite, so unaffected
partitions are not rewritten and data paths are never deleted directly. A dynamic overwrite swaps
partitions only after all new files are complete, so it can safely read the rows it replaces.
It only replaces partitions that receive output, so a partition that loses all its rows is overwritten
with a marker file, which the same run then deletes.

Concurrent writes to the same partition are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from enum import Enum, auto

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendloom.functions.frames import (
    aggregate,
    join_null_safe,
    select_columns,
    hint_shuffle_join,
    union_all,
)
from spendloom.functions.sql import literal, is_in
from spendloom.sources import files
from spendloom.sources.scratch import materialize, new_scratch_path

Transform = Callable[[DataFrame], DataFrame]
# A SQL predicate, or a DataFrame of keys to match using null-safe equality.
RowFilter = str | DataFrame

ROWS_PER_TASK = 200_000


class MissingTableError(LookupError):
    """Raised when a table is read before any job has written it."""


class ShuffleStrategy(Enum):
    """How rows are repartitioned before a write."""

    # Rebalance by size: a small partition gets one file, and a large one is split across many tasks.
    BY_SIZE = auto()
    # Limit each task's sort to roughly `ROWS_PER_TASK` rows, regardless of shuffle compression. Intended for raw line
    # tables, which are cheap to count and sample up front.
    BY_ROWS = auto()
    # Write without a shuffle. Intended for tables that are as large as their input and have few partitions.
    NONE = auto()


@dataclass(frozen=True)
class Table:
    """A table definition: its directory under the warehouse root, partition columns and file format."""

    name: str
    partition_by: tuple[str, ...]
    format: str = "parquet"
    options: Mapping[str, object] = field(default_factory=dict, hash=False)
    shuffle: ShuffleStrategy = ShuffleStrategy.BY_SIZE


class Warehouse:
    """Manages the tables under a root directory on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def exists(self, table: Table) -> bool:
        return files.exists(self.spark, self._schema_file(table))

    def schema(self, table: Table) -> StructType:
        if not self.exists(table):
            raise MissingTableError(
                f"no job has written table {table.name} below {self.root} yet"
            )
        return StructType.fromJson(
            json.loads(files.read_text(self.spark, self._schema_file(table)))
        )

    def read(self, table: Table, where: RowFilter | None = None) -> DataFrame:
        """Read the table, optionally filtered by a SQL predicate or a DataFrame of keys."""
        schema = self.schema(table)
        reader = self.spark.read.format(table.format).options(
            **table.options, pathGlobFilter=f"*.{table.format}*"
        )
        df = reader.schema(schema).load(self.path(table)).selectExpr(*schema.names)
        if isinstance(where, DataFrame):
            pruning_cols = [
                name for name in table.partition_by if name in where.columns
            ]
            df = (
                df.where(
                    _build_partition_predicate(
                        _collect_partition_keys(where, pruning_cols), pruning_cols
                    )
                )
                if pruning_cols
                else df
            )
        return df if where is None else _filter_matching_rows(df, where)

    def append(self, table: Table, df: DataFrame) -> None:
        self._write(table, df, "append")

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Fully overwrite each partition that is present in `df`."""
        self._write(table, df, "overwrite")

    def replace(self, table: Table, df: DataFrame, where: RowFilter) -> None:
        """Replace the rows matching `where` with `df`."""
        stale_partitions = self._partitions_with(table, where)
        if not stale_partitions:
            self.append(table, df)
            return
        df = materialize(df)
        incoming_partitions = _collect_partition_keys(df, table.partition_by)
        existing_df = self._read_partitions(
            table, stale_partitions | incoming_partitions
        )
        self._swap(
            table,
            existing_df,
            union_all([_exclude_matching_rows(existing_df, where), df]),
            stale_partitions - incoming_partitions,
        )

    def merge(self, table: Table, df: DataFrame, combine: Transform) -> None:
        """Upsert `df`. `combine` must reduce the union of existing and incoming rows to one row per key."""
        if not self.exists(table):
            self.append(table, df)
            return
        df = materialize(df)
        existing_df = self._read_partitions(
            table, _collect_partition_keys(df, table.partition_by)
        )
        self.overwrite(table, combine(union_all([existing_df, df])))

    def insert_new(self, table: Table, df: DataFrame, keys: list[str]) -> None:
        """Append rows whose keys do not already exist in their partition. No other partitions are read."""
        if self.exists(table):
            df = materialize(df)
            existing_df = self._read_partitions(
                table, _collect_partition_keys(df, table.partition_by)
            )
            df = join_null_safe(df, hint_shuffle_join(existing_df), keys, "anti")
        self.append(table, df)

    def update(self, table: Table, transform: Transform, where: RowFilter) -> None:
        """Apply `transform` to the rows matching `where`. It must not move rows between partitions."""
        if partitions := self._partitions_with(table, where):
            existing_df = self._read_partitions(table, partitions)
            self.overwrite(
                table,
                union_all(
                    [
                        _exclude_matching_rows(existing_df, where),
                        transform(_filter_matching_rows(existing_df, where)),
                    ]
                ),
            )

    def delete(self, table: Table, where: RowFilter) -> None:
        """Delete the rows matching `where`."""
        if partitions := self._partitions_with(table, where):
            existing_df = self._read_partitions(table, partitions)
            self._swap(
                table,
                existing_df,
                _exclude_matching_rows(existing_df, where),
                partitions,
            )

    def note(self, table: Table) -> str | None:
        """Return the contents of the table's sidecar note file, or None if no job has written one."""
        note_path = self._note_file(table)
        return (
            files.read_text(self.spark, note_path)
            if files.exists(self.spark, note_path)
            else None
        )

    def leave_note(self, table: Table, text: str) -> None:
        files.write_text(self.spark, self._note_file(table), text)

    def _partitions_with(self, table: Table, where: RowFilter) -> set[str]:
        return (
            _collect_partition_keys(self.read(table, where), table.partition_by)
            if self.exists(table)
            else set()
        )

    def _read_partitions(self, table: Table, partitions: set[str]) -> DataFrame:
        return self.read(
            table, _build_partition_predicate(partitions, table.partition_by)
        )

    def _swap(
        self,
        table: Table,
        existing_df: DataFrame,
        replacement_df: DataFrame,
        drop_candidates: set[str],
    ) -> None:
        """Replace the complete partitions in `existing_df`, dropping any `drop_candidates` that end up empty."""
        partition_cols = table.partition_by
        empty_partitions = (
            drop_candidates
            and drop_candidates
            - _collect_partition_keys(replacement_df, partition_cols)
        )
        empty_partitions_df = (
            materialize(
                aggregate(
                    existing_df.where(
                        _build_partition_predicate(empty_partitions, partition_cols)
                    ),
                    partition_cols,
                )
            )
            if empty_partitions
            else None
        )
        self.overwrite(table, replacement_df)
        if empty_partitions:
            self._empty(table, empty_partitions_df)

    def _empty(self, table: Table, partitions_df: DataFrame) -> None:
        marker_literal = literal(uuid.uuid4().hex)
        markers_df = select_columns(partitions_df, "*", value=marker_literal)
        writer = markers_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*table.partition_by).text(
            self.path(table), compression="none"
        )
        written_df = self.spark.read.schema(markers_df.schema).text(
            self.path(table), pathGlobFilter="*.txt"
        )
        for (marker_path,) in (
            written_df.where(f"value = {marker_literal}")
            .select("_metadata.file_path")
            .collect()
        ):
            files.remove_own_file(self.spark, marker_path)

    def _write(self, table: Table, df: DataFrame, mode: str) -> None:
        self._record_schema(table, df.schema)
        writer = (
            _repartition_for_write(table, df)
            .write.format(table.format)
            .mode(mode)
            .partitionBy(*table.partition_by)
        )
        writer.options(partitionOverwriteMode="dynamic", **table.options).save(
            self.path(table)
        )

    def _schema_file(self, table: Table) -> str:
        return f"{self.path(table)}/_schema.json"

    def _note_file(self, table: Table) -> str:
        return f"{self.path(table)}/_note"

    def _record_schema(self, table: Table, schema: StructType) -> None:
        """Create or evolve the schema file, which preserves partition types and marks the directory as a table."""
        if self.exists(table):
            existing_schema = self.schema(table)
            new_fields = [
                column for column in schema if column.name not in existing_schema.names
            ]
            if not new_fields:
                return
            schema = StructType([*existing_schema, *new_fields])
        elif files.has_entries(self.spark, self.path(table)):
            raise FileExistsError(
                f"{self.path(table)} holds files that this library did not write"
            )
        files.write_text(self.spark, self._schema_file(table), schema.json())


def _repartition_for_write(table: Table, df: DataFrame) -> DataFrame:
    if table.shuffle is ShuffleStrategy.NONE or not table.partition_by:
        return df
    if table.shuffle is ShuffleStrategy.BY_ROWS:
        num_partitions = max(
            df.count() // ROWS_PER_TASK + 1,
            df.sparkSession.sparkContext.defaultParallelism,
        )
        return df.repartitionByRange(
            num_partitions, *table.partition_by, F.xxhash64(*df.columns)
        )
    return df.hint("rebalance", *table.partition_by)


def _partition_key_expr(columns: Sequence[str]) -> str:
    return f"to_json(array({', '.join(f'string({column})' for column in columns)}))"


def _collect_partition_keys(df: DataFrame, columns: Sequence[str]) -> set[str]:
    """Collect one short key per partition. The result is smaller than the file listing Spark keeps for any read."""
    return {
        row[0]
        for row in aggregate(df, columns)
        .selectExpr(_partition_key_expr(columns))
        .collect()
    }


def _build_partition_predicate(partitions: set[str], columns: Sequence[str]) -> str:
    """Build a predicate from literal values to enable partition pruning."""
    return is_in(_partition_key_expr(columns), sorted(partitions))


def _filter_matching_rows(df: DataFrame, where: RowFilter) -> DataFrame:
    return (
        df.where(where)
        if isinstance(where, str)
        else join_null_safe(df, where, where.columns, "semi")
    )


def _exclude_matching_rows(df: DataFrame, where: RowFilter) -> DataFrame:
    if isinstance(where, str):
        return df.where(f"({where}) IS NOT TRUE")
    return join_null_safe(df, where, where.columns, "anti")
