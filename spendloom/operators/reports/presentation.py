"""Final report stages: currency conversion, grand totals and nesting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from spendloom.functions.frames import (
    aggregate,
    with_columns,
    select_columns,
    zero_snapped_sum_measures,
    union_all,
)
from spendloom.functions.sql import zero_if_null, snap_to_zero, zero_snapped_sum
from spendloom.operators.source_terms import with_source_settings


def with_usd_costs(
    df: DataFrame, cost_sources: DataFrame, cost: str = "cost", credit: str = "0D"
) -> DataFrame:
    """Add raw_cost, markup_cost at the source's markup, and total_cost net of credits, all in USD."""
    return with_columns(
        with_source_settings(df, cost_sources, "markup", "per_dollar"),
        raw_cost=f"{cost} / per_dollar",
        markup_cost=f"{cost} * markup / per_dollar",
        total_cost=f"({cost} * (1 + markup) + {credit}) / per_dollar",
    )


def get_exchange_rates(cost_sources: DataFrame) -> DataFrame:
    """Return the maximum exchange rate for each known currency, in units per USD."""
    return aggregate(
        cost_sources.where("currency <> '' AND exchange_rate > 0"),
        ["currency"],
        rate="max(exchange_rate)",
    )


def convert_to_all_currencies(df: DataFrame, cost_sources: DataFrame) -> DataFrame:
    """Convert billed_cost, emitting one row per known display_currency. An unknown billing_currency converts 1:1."""
    rates_df = get_exchange_rates(cost_sources).selectExpr(
        "map_from_entries(collect_list(struct(currency, rate)))"
    )
    exploded_df = df.withColumn("rates", rates_df.scalar()).selectExpr(
        "*", "explode(rates) AS (display_currency, rate)"
    )
    factor = "coalesce(rate / rates[billing_currency], 1D)"
    return select_columns(
        exploded_df,
        *df.columns,
        "display_currency",
        factor=factor,
        total_cost="billed_cost * factor",
    )


def with_grand_total(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Append a grand total row with `is_total` set and null keys, even if the input is empty."""
    grand_total = aggregate(
        df,
        [],
        is_total="true",
        **{measure: zero_if_null(zero_snapped_sum(measure)) for measure in measures},
    )
    return union_all([select_columns(df, "false AS is_total", "*"), grand_total])


def nest_rows(
    df: DataFrame, keys: Sequence[str], levels: Mapping[str, str], measure: str
) -> DataFrame:
    """Return one row per `keys` with the measure's total and nested arrays sorted case-insensitively by name.

    `levels` maps each array's name to its string column, outermost first. The innermost entries hold the measure.
    """
    level_cols = list(levels.values())
    nested_df = aggregate(
        df, [*keys, *level_cols], **zero_snapped_sum_measures(measure)
    )
    child_col = measure
    for name, column in reversed(levels.items()):
        level_cols.pop()
        sorted_entries = f"sort_array(collect_list(struct(lower({column}) AS position, struct({column}, {child_col}) AS entry)))"
        nested_df = aggregate(
            nested_df,
            [*keys, *level_cols],
            **{
                measure: snap_to_zero(f"sum({measure})"),
                name: f"{sorted_entries}.entry",
            },
        )
        child_col = name
    return nested_df
