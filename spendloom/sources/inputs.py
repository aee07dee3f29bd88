"""Batch and streaming readers for a run's input tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from spendloom.sources.schemas import LINE_TABLE_SCHEMAS, TIME_COLUMNS, get_schema_ddl
from spendloom.sources.scope import FULL_SCOPE, Scope

# A DataFrame, or a reader function that returns at least the rows in a scope, which allows partition pruning.
InputSource = DataFrame | Callable[[Scope], DataFrame]


@dataclass(frozen=True)
class Inputs:
    """An input directory with one `<table>.parquet` file or subdirectory per table.

    `inputs["pod_usage"]` reads a table. Any table can be overridden with a DataFrame.
    """

    spark: SparkSession
    folder: str
    overrides: Mapping[str, InputSource] = field(default_factory=dict)

    def __getitem__(self, table: str) -> DataFrame:
        return self._read(table, FULL_SCOPE)

    def _read(self, table: str, scope: Scope) -> DataFrame:
        source = self.overrides.get(table)
        if source is None:
            return self.spark.read.schema(get_schema_ddl(table)).parquet(
                f"{self.folder}/{table}.parquet"
            )
        return source if isinstance(source, DataFrame) else source(scope)

    def with_tables(self, **tables: InputSource) -> Inputs:
        return replace(self, overrides={**self.overrides, **tables})

    def within(
        self, scope: Scope, tables: Iterable[str] = LINE_TABLE_SCHEMAS
    ) -> Inputs:
        """Return inputs with the given line tables filtered to the scope's sources and dates."""
        if scope == FULL_SCOPE:
            return self
        return self.with_tables(
            **{
                table: self._read(table, scope).where(
                    scope.covers_lines(TIME_COLUMNS[table])
                )
                for table in tables
            }
        )

    def where(self, condition: str) -> Inputs:
        """Return inputs with every line table filtered by `condition`."""
        return self.with_tables(
            **{table: self[table].where(condition) for table in LINE_TABLE_SCHEMAS}
        )

    def without_lines(self) -> Inputs:
        """Return inputs with empty line tables, so their files do not need to exist."""
        return self.with_tables(
            **{table: self._empty(table) for table in LINE_TABLE_SCHEMAS}
        )

    def _empty(self, table: str) -> DataFrame:
        return self.spark.sql(
            f"SELECT inline(CAST(array() AS array<struct<{get_schema_ddl(table)}>>))"
        ).where("false")

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over the table's existing and newly arriving files."""
        reader = self.spark.readStream.schema(get_schema_ddl(table))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source rejects a path to a single file, but accepts a glob that matches one.
        escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.folder)
        return reader.parquet(f"{escaped_dir}/{{{table}.parquet}}")
