"""Helpers for comparing results row by row, with a tolerance for floating-point error due to summation order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from spendloom.plans.shared import parallel_map
from spendloom.plans.tables import ALL_TABLES
from spendloom.sources.schemas import TABLE_SCHEMAS
from spendloom.sources.warehouse import Table, Warehouse


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as nested tuples, with timestamps normalized to UTC."""
    return [_normalize_value(row) for row in df.toArrow().to_pylist()]


def run_sql(sql: str, input_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in `input_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(input_dir, f"{table}.parquet")
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(sql)
        return list(result.columns), [
            _normalize_value(row) for row in result.fetchall()
        ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring row order."""
    actual_rows = (
        collect_rows(actual)
        if isinstance(actual, DataFrame)
        else list(map(_normalize_value, actual))
    )
    expected_rows = list(map(_normalize_value, expected))
    approx_indices = {
        index
        for row in actual_rows
        for index, value in enumerate(row)
        if isinstance(value, float | tuple)
    }

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value)
            for index, value in enumerate(row)
            if index not in approx_indices
        ]
        rounded_values = [
            round(value, 6) for value in row if isinstance(value, int | float)
        ]
        return exact_values, rounded_values

    for left, right in zip(
        sorted(actual_rows, key=sort_key), sorted(expected_rows, key=sort_key)
    ):
        assert _values_match(
            left, right
        ), f"{len(actual_rows)} rows for {len(expected_rows)} expected;\n  found {left}\n  for   {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows for {len(expected_rows)} expected"


def assert_tables_equal(actual: Warehouse, expected: Warehouse, *tables: Table) -> None:
    for table in tables:
        expected_df = expected.read(table)
        assert_rows_equal(
            actual.read(table).select(*expected_df.columns), collect_rows(expected_df)
        )


def list_data_files(
    warehouse: Warehouse, table: Table, path_filter: str = ""
) -> set[Path]:
    """Return the table's data files whose path contains `path_filter`. Every write generates new file names."""
    data_files = {
        path
        for path in Path(warehouse.path(table)).rglob("part-*")
        if path_filter in str(path)
    }
    assert data_files, f"{table.name} has no files in {path_filter!r}"
    return data_files


def corrupt_files(files: Iterable[Path]) -> None:
    """Overwrite files with invalid content, so that any job that reads them fails."""
    for path in files:
        path.write_bytes(b"not a table")


def assert_warehouses_equal(actual: Warehouse, expected: Warehouse) -> None:
    """Assert that every table in `expected` has the same rows in `actual`."""
    expected_tables = [table for table in ALL_TABLES if expected.exists(table)]
    assert len(expected_tables) > 20

    def compare_table(table: Table) -> None:
        try:
            assert_tables_equal(actual, expected, table)
        except AssertionError as error:
            raise AssertionError(f"{table.name}: {error}") from error

    parallel_map(actual.spark, compare_table, expected_tables)
