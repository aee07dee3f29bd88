"""Period-over-period comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spendloom.functions.frames import (
    aggregate,
    with_columns,
    select_columns,
    zero_snapped_sum_measures,
    union_all,
)
from spendloom.functions.sql import zero_if_null, snap_to_zero, stack, zero_snapped_sum
from spendloom.operators.reports.selection import Period


def union_current_and_previous(
    daily_df: DataFrame, period: Period, measures: Sequence[str], delta_measure: str
) -> DataFrame:
    """Combine current-period rows (`is_current`) with previous-period rows shifted to their comparison dates.

    Shifted rows have null measures and store `delta_measure` in `previous`. Aggregating both sets together avoids
    a join and lets null keys match.
    """
    date_variants = [
        ("true", "usage_date"),
        ("false", period.counterpart("usage_date")),
    ]
    stacked_df = daily_df.selectExpr(
        "*", stack(date_variants, "is_current, day")
    ).where(period.scope.covers_day("day"))
    current_measures = {
        measure: f"IF(is_current, {measure}, NULL)" for measure in measures
    }
    aligned_df = with_columns(
        with_columns(stacked_df, previous=f"IF(is_current, NULL, {delta_measure})"),
        **current_measures,
        usage_date="day",
    )
    return aligned_df.drop("day")


def aggregate_with_previous_period(
    daily_df: DataFrame,
    period: Period,
    group_cols: Sequence[str],
    measures: Sequence[str],
    delta_measure: str,
) -> DataFrame:
    """Sum the measures by day and group, with the previous period's `delta_measure` in `previous`.

    `is_current` is false for groups that have rows only on the corresponding day of the previous period.
    """
    return aggregate(
        union_current_and_previous(daily_df, period, measures, delta_measure),
        ["usage_date", *group_cols],
        **{
            measure: zero_snapped_sum(zero_if_null(measure))
            for measure in (*measures, "previous")
        },
        is_current="max(is_current)",
    )


def with_delta(df: DataFrame, delta_measure: str) -> DataFrame:
    """Add the change from `previous` to `delta_measure`. The percentage is null if `previous` rounds to 0.00."""
    percent_expr = "IF(round(previous, 2) = 0, NULL, 100 * delta_value / previous + 0D)"
    return select_columns(
        df,
        "*",
        delta_value=snap_to_zero(f"{delta_measure} - previous"),
        delta_percent=percent_expr,
    )


def build_delta_report(
    comparison_df: DataFrame, total_keys: Sequence[str], measure: str
) -> DataFrame:
    """Return the current rows of `aggregate_with_previous_period` with deltas, plus a total per `total_keys`.

    Totals (`is_total`) cover only days with current rows, including groups with only a previous value on those days.
    """
    daily_totals = aggregate(
        comparison_df,
        [*total_keys, "usage_date"],
        is_current="max(is_current)",
        **zero_snapped_sum_measures(measure, "previous"),
    )
    totals = aggregate(
        daily_totals.where("is_current"),
        total_keys,
        is_total="true",
        **zero_snapped_sum_measures(measure, "previous"),
    )
    current_df = with_columns(comparison_df.where("is_current"), is_total="false").drop(
        "is_current"
    )
    return with_delta(union_all([current_df, totals]), measure)
