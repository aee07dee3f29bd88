"""Prefilter a large table before a shuffle, using a broadcast of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.frames import aggregate

_NUM_SLOTS = 2**21


def approx_semi_join(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Return rows whose numeric `join_key` is in `keys_df`, plus false positives that match on the low bits."""
    slot_expr = f"{join_key} & {_NUM_SLOTS - 1}"
    slots = F.broadcast(aggregate(keys_df, [f"{slot_expr} AS wanted_slot"]))
    return df.join(slots, F.expr(f"{slot_expr} = wanted_slot"), "left_semi")
