"""Distributed row numbering for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spendloom.functions.frames import (
    aggregate,
    with_columns,
    join_null_safe,
    over,
    sort_column,
)
from spendloom.sources.scratch import materialize


def with_row_numbers(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by the SQL ORDER BY expressions in `order`.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned evenly, numbered
    within each partition, and offset by the group's row count in the preceding partitions.
    """
    partitioned_rows = materialize(frame).repartitionByRange(
        *map(sort_column, [*keys, *order])
    )
    # Range boundaries are sampled, so materialize the partition IDs to keep both downstream steps consistent.
    rows_with_partition_id = materialize(
        with_columns(partitioned_rows, range_no="spark_partition_id()")
    )
    partition_keys = [*keys, "range_no"]
    row_counts = aggregate(
        rows_with_partition_id, partition_keys, range_rows="count(*)"
    )
    offsets = with_columns(
        row_counts, rows_before=f"sum(range_rows) {over(keys, 'range_no')} - range_rows"
    )
    row_number_expr = (
        f"rows_before + row_number() {over(partition_keys, ', '.join(order))}"
    )
    numbered_rows = with_columns(
        join_null_safe(rows_with_partition_id, offsets, partition_keys),
        **{name: row_number_expr},
    )
    return numbered_rows.drop("range_no", "range_rows", "rows_before")
