"""Substring matching that avoids a nested loop join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.functions.frames import (
    aggregate,
    with_columns,
    select_columns,
    hint_shuffle_join,
    union_all,
)
from spendloom.functions.sql import case_when

# A fragment's join key is its prefix of the largest width that does not exceed its length.
_PREFIX_WIDTHS = (16, 8, 4, 2, 1)


def find_substring_matches(texts: DataFrame, fragments: DataFrame) -> DataFrame:
    """Return distinct pairs of `texts.text` and non-empty `fragments.fragment` where the text contains the fragment.

    Uses two equi-joins. The first matches every position in a text against the fragment prefixes to find the
    candidate lengths at that position. The second matches those candidate substrings against the fragments.
    Each position is checked once per length, however many fragments share a prefix, so the work is linear in
    the total text length. Each prefix width is joined separately, so short fragments do not reduce the join
    selectivity for long ones.
    """
    width_expr = case_when(
        (f"length(fragment) >= {width}", str(width)) for width in _PREFIX_WIDTHS
    )
    fragments_with_width = select_columns(
        fragments.where("fragment <> ''"), "fragment", width=width_expr
    )

    def find_matches_for_width(width: int) -> DataFrame:
        distinct_fragments = aggregate(
            fragments_with_width.where(f"width = {width}"), ["fragment"]
        )
        lengths_by_prefix = aggregate(
            distinct_fragments,
            [
                f"left(fragment, {width}) AS prefix",
                "length(fragment) AS fragment_length",
            ],
        )
        eligible_texts = aggregate(texts.where(f"length(text) >= {width}"), ["text"])
        positions = with_columns(
            eligible_texts, start=f"explode(sequence(1, length(text) - {width} + 1))"
        )
        prefix_matches = with_columns(
            positions, prefix=f"substring(text, start, {width})"
        ).join(hint_shuffle_join(lengths_by_prefix), "prefix")
        candidates = select_columns(
            prefix_matches, "text", fragment="substring(text, start, fragment_length)"
        )
        return candidates.join(distinct_fragments, "fragment", "semi")

    distinct_widths = [
        row.width for row in aggregate(fragments_with_width, ["width"]).collect()
    ]
    return union_all(
        map(find_matches_for_width, distinct_widths or _PREFIX_WIDTHS[:1])
    ).distinct()
