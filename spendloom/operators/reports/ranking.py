"""Top-N ranking and pagination of report groups."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from spendloom.functions.frames import (
    aggregate,
    with_columns,
    join_null_safe,
    max_measures,
    over,
    sum_measures,
    union_all,
)
from spendloom.functions.sql import zero_if_null, zero_snapped_sum

# Groups a DataFrame by the given keys and aggregates its measures.
Aggregator = Callable[[DataFrame, Sequence[str]], DataFrame]


def rank_groups(
    df: DataFrame,
    period_col: str,
    group_cols: Sequence[str],
    measures: Sequence[str],
    order_by: str,
    limit: int,
    offset: int | None = None,
    within: Sequence[str] = (),
    add_up: Aggregator | None = None,
) -> DataFrame:
    """Rank group totals by `order_by` and return `limit` groups for every period, filling gaps with zeros.

    Without an offset, return the top groups and combine the rest into one group, 'Others' (or 'Other').
    With an offset, return one page of the ranking. `within` lists the columns that partition the ranking.
    Measures are summed unless `add_up` provides a custom aggregator.
    """
    max_rank = (offset or 0) + limit
    add_up = add_up or (
        lambda input_df, keys: aggregate(input_df, keys, **sum_measures(*measures))
    )
    group_totals = add_up(df, [*within, *group_cols])
    # Spark pushes the rank limit below the shuffle. Keep two extra ranks to distinguish 'Other' from 'Others'.
    top_groups = with_columns(
        group_totals,
        rank_no=f"row_number() {over(within, ', '.join([order_by, *group_cols]))}",
    )
    top_groups = top_groups.where(f"rank_no <= {max_rank + 2}").select(
        *within, *group_cols, "rank_no"
    )

    capped_rank = f"least(rank_no, {max_rank + 1})"
    ranked_df = join_null_safe(df, top_groups, [*within, *group_cols], "left")
    period_totals = add_up(
        with_columns(ranked_df, rank_no=capped_rank), [*within, period_col, "rank_no"]
    )
    others_label = f"IF(rank_no = {max_rank + 1}, 'Other', 'Others')"
    label_exprs = (
        {}
        if offset is not None
        else {
            column: f"IF(rank_no > {max_rank}, {others_label}, {column})"
            for column in group_cols
        }
    )
    group_labels = with_columns(
        top_groups, rank_no=capped_rank, is_heading="true", **label_exprs
    )

    # From here on there is at most one row per rank and period.
    combined_df = with_columns(
        union_all([period_totals, group_labels]),
        periods=f"collect_set({period_col}) {over(within)}",
    )
    filled_df = aggregate(
        with_columns(
            combined_df,
            **{period_col: f"explode(IF(is_heading, periods, array({period_col})))"},
        ),
        [*within, period_col, "rank_no"],
        **max_measures(*group_cols),
        **{measure: zero_snapped_sum(zero_if_null(measure)) for measure in measures},
    )
    return (
        filled_df
        if offset is None
        else filled_df.where(f"rank_no > {offset} AND rank_no <= {max_rank}")
    )
