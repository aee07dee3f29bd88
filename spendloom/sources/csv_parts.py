"""Split CSV files of any size into self-contained CSV parts.

Whether a line break ends a record depends on all preceding text, so Spark's CSV reader processes a multi-line file
in a single task. This module parses each batch of lines speculatively from both initial states: outside and inside
a quoted field. Propagating the state through the batches in order then resolves the actual state, so one file can
be processed across all tasks. Quoting rules match `csv_text`, so the parts contain exactly the original records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.functions import csv_text
from spendloom.functions.frames import (
    aggregate,
    with_columns,
    over,
    select_columns,
    sum_measures,
)
from spendloom.sources.scratch import materialize

_BATCH_KEYS = ["file", "block_start", "batch"]
_BATCH_ORDER = "block_start, batch"
_CONCAT_LINES_EXPR = r"array_join(sort_array(collect_list(struct(block_start, line_id, line))).line, '\n')"

# The parser state is 1 inside quotes and 0 outside. `after_<state>` is a segment's end state if it starts in `<state>`.
_PARSER_STATES = (0, 1)


def _exclusive_running_sum(
    value_expr: str, partition_by: list[str], order_by: str
) -> str:
    return f"(sum({value_expr}) {over(partition_by, order_by)} - {value_expr})"


def _propagate_parser_states(
    segments_df: DataFrame, partition_by: list[str], order_by: str
) -> DataFrame:
    """Make `after_<state>` relative to the window partition's start. A segment preserves, flips or resets the state."""
    parity_df = with_columns(
        segments_df,
        flips=f"count_if(after_0 > after_1) {over(partition_by, order_by)} % 2",
    )
    last_reset_df = with_columns(
        parity_df,
        fixed=f"last(IF(after_0 = after_1, after_0 ^ flips, NULL), true) {over(partition_by, order_by)}",
    )
    propagated_df = with_columns(
        last_reset_df,
        **{
            f"after_{state}": f"coalesce(fixed, {state}) ^ flips"
            for state in _PARSER_STATES
        },
    )
    return propagated_df.drop("flips", "fixed")


def _with_record_numbers(lines_df: DataFrame, batch_size: int) -> DataFrame:
    """Add the CSV record number to each line. The header is record 0."""
    batched_df = with_columns(
        with_columns(lines_df, line_id="monotonically_increasing_id()"),
        batch=f"line_id div {batch_size}",
        **{
            f"after_{state}": f"int({csv_text.ends_in_quotes('line', state == 1)})"
            for state in _PARSER_STATES
        },
    )
    record_end_exprs = {
        f"ends_{state}": rf"int(after_{state} = 0 AND line RLIKE '[^\r]')"
        for state in _PARSER_STATES
    }
    record_offset_exprs = {
        f"before_{state}": _exclusive_running_sum(
            f"ends_{state}", _BATCH_KEYS, "line_id"
        )
        for state in _PARSER_STATES
    }
    speculative_df = materialize(
        with_columns(
            with_columns(
                _propagate_parser_states(batched_df, _BATCH_KEYS, "line_id"),
                **record_end_exprs,
            ),
            **record_offset_exprs,
        ),
        "csv-lines",
    )

    end_state_exprs = {
        f"after_{state}": f"max_by(after_{state}, line_id)" for state in _PARSER_STATES
    }
    batch_states_df = _propagate_parser_states(
        aggregate(
            speculative_df,
            _BATCH_KEYS,
            **sum_measures(*record_end_exprs),
            **end_state_exprs,
        ),
        ["file"],
        _BATCH_ORDER,
    )
    resolved_df = with_columns(
        batch_states_df,
        is_inside=f"lag(after_0, 1, 0) {over(['file'], _BATCH_ORDER)} = 1",
    )
    first_record_expr = _exclusive_running_sum(
        "IF(is_inside, ends_1, ends_0)", ["file"], _BATCH_ORDER
    )
    joined_df = speculative_df.join(
        select_columns(
            resolved_df, *_BATCH_KEYS, "is_inside", first_record=first_record_expr
        ),
        _BATCH_KEYS,
    )
    return with_columns(
        joined_df, record_no="first_record + IF(is_inside, before_1, before_0)"
    )


def split_into_parts(lines_df: DataFrame, records_per_part: int) -> DataFrame:
    """Return one row per `file` and `part`, with the header and the part's records in `content`.

    `lines_df` must come directly from a text scan, with columns `file`, `block_start` (the input split's offset)
    and `line`. The records in each part do not depend on input split boundaries.
    """
    part_expr = f"greatest(record_no - 1, 0) div {records_per_part}"
    records_df = with_columns(
        _with_record_numbers(lines_df, records_per_part), part=part_expr
    )
    bodies_df = aggregate(records_df, ["file", "part"], body=_CONCAT_LINES_EXPR)
    headers_df = aggregate(
        records_df.where("record_no = 0"),
        ["file"],
        header=f"get({csv_text.split_records(_CONCAT_LINES_EXPR)}, 0)",
    )
    # Replicate the header for each part first, so the join does not shuffle a whole file into one partition.
    last_parts_df = aggregate(records_df, ["file"], last_part="max(part)").where(
        "last_part > 0"
    )
    part_headers_df = with_columns(
        headers_df.join(last_parts_df, "file"), part="explode(sequence(1, last_part))"
    )
    return select_columns(
        bodies_df.join(part_headers_df, ["file", "part"], "left"),
        "file",
        "part",
        content=r"concat_ws('\n', header, body)",
    )
