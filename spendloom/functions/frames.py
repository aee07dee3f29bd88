"""DataFrame transformations that take SQL expressions as keyword arguments."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.sql import (
    all_of,
    zero_if_null,
    identifier,
    text,
    zero_snapped_sum,
)


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [f"{sql} AS {identifier(name)}" for name, sql in expressions.items()]


def select_columns(df: DataFrame, /, *columns: str, **expressions: str) -> DataFrame:
    """Select the given columns, followed by the named expressions."""
    return df.selectExpr(*columns, *_alias_expressions(expressions))


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add columns, replacing any existing columns with the same name."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def with_columns_evaluated_once(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns, evaluating each exactly once per row at this point in the plan.

    The optimizer inlines regular columns into downstream filters and pushes those below aggregates, which would
    parse text once per hourly line item instead of once per daily group. A generator acts as an optimization barrier.
    """
    return df.selectExpr(
        "*",
        f"inline_outer(array(struct({', '.join(_alias_expressions(expressions))})))",
    )


def aggregate(df: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Aggregate by `keys` (column names or `expression AS name`). With no measures, return the distinct keys."""
    if not measures:
        return df.selectExpr(*keys).distinct()
    return df.groupBy(*map(F.expr, keys)).agg(
        *map(F.expr, _alias_expressions(measures))
    )


def sum_measures(*columns: str) -> dict[str, str]:
    """Map each column name to its `sum` aggregate."""
    return {column: f"sum({column})" for column in columns}


def zero_snapped_sum_measures(*columns: str) -> dict[str, str]:
    """Map each column name to a `sum` aggregate that snaps near-zero totals to exactly 0."""
    return {column: zero_snapped_sum(column) for column in columns}


def max_measures(*columns: str) -> dict[str, str]:
    """Map each column name to its `max` aggregate."""
    return {column: f"max({column})" for column in columns}


def texts(*columns: str) -> dict[str, str]:
    """Map each column name to an expression that converts empty strings to null."""
    return {column: text(column) for column in columns}


def zero_filled_columns(*columns: str) -> dict[str, str]:
    """Map each column name to an expression that fills nulls with 0."""
    return {column: zero_if_null(column) for column in columns}


def collect_sorted_set(expr: str) -> str:
    """Build an aggregate that collects the distinct non-null values in ascending order."""
    return f"sort_array(collect_set({expr}))"


def over(keys: Sequence[str], order_by: str = "") -> str:
    """Build an OVER clause. Each window partition runs in one task, so use only on partitions known to be small."""
    clauses = [
        f"PARTITION BY {', '.join(keys)}" if keys else "",
        f"ORDER BY {order_by}" if order_by else "",
    ]
    return f"OVER ({' '.join(clauses)})"


def sort_column(term: str) -> Column:
    """Parse a sort expression with an optional `ASC NULLS LAST` or `DESC NULLS LAST` suffix."""
    for suffix, direction in (
        (" ASC NULLS LAST", F.asc_nulls_last),
        (" DESC NULLS LAST", F.desc_nulls_last),
    ):
        if term.endswith(suffix):
            return direction(F.expr(term.removesuffix(suffix)))
    return F.expr(term)


def with_distinct_count(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Add the count of distinct non-null values of `column` in each row's window partition."""
    rank_expr = (
        f"IF({column} IS NULL, 0, dense_rank() {over(keys, f'{column} NULLS LAST')})"
    )
    return with_columns(
        with_columns(df, **{output_col: rank_expr}),
        **{output_col: f"max({output_col}) {over(keys)}"},
    )


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast when both sides of the join scale with the input.

    Spark estimates sizes from the source files, ignoring compression and rows added by generators, so it could
    collect gigabytes in one process. A sort-merge join can spill to disk and split skewed partitions.
    """
    return df.hint("merge")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], /, **measures: str
) -> DataFrame:
    """Add group-level aggregates to each row using a join, which unlike a window can split a skewed group."""
    return join_null_safe(df, hint_shuffle_join(aggregate(df, keys, **measures)), keys)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on keys with the same names on both sides.

    Unless one side is broadcast, both are shuffled for the join, even if one was just aggregated by
    the same keys. Adaptive query execution needs those shuffles to split a skewed key.
    """
    renamed = right.withColumnsRenamed({key: f"right_{key}" for key in keys})
    joined = left.join(
        renamed, F.expr(all_of(f"{key} <=> right_{key}" for key in keys)), how
    )
    return joined.drop(*(f"right_{key}" for key in keys))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
