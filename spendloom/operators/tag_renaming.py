"""Rename child tag keys to their parent keys in summaries.

Rows with the same grouping key after renaming are merged. A renamed or merged row stores its source rows in
`originals`, so remapping and pricing always start from the original tags. The column is null for all other rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from spendloom.functions.frames import (
    aggregate,
    with_columns,
    max_measures,
    select_columns,
    sum_measures,
    zero_snapped_sum_measures,
)
from spendloom.functions.labels import format_labels
from spendloom.operators.tag_register import TagRegistry

ORIGINALS_COLUMN = "originals"


class TaggedSummarySpec(NamedTuple):
    """The tag columns and merge rules of a summary. `provider` is a SQL expression.

    Amounts and counts are summed, arrays are unioned, `greatest` columns take the max, and the rest are grouping keys.
    """

    provider: str
    tag_set: str = "tag_set"
    text: str = "tags"
    greatest: tuple[str, ...] = ()


def _build_merge_aggregates(
    summary: DataFrame, spec: TaggedSummarySpec
) -> dict[str, str]:
    array_columns = [name for name, dtype in summary.dtypes if dtype == "array<string>"]
    return {
        **zero_snapped_sum_measures(
            *(name for name, dtype in summary.dtypes if dtype == "double")
        ),
        **sum_measures(*(name for name in summary.columns if name.endswith("_count"))),
        **{
            name: f"sort_array(array_distinct(flatten(collect_list({name}))))"
            for name in array_columns
        },
        **max_measures(*spec.greatest),
    }


def restore_original_rows(summary: DataFrame) -> DataFrame:
    """Return the summary as it was before any tag keys were renamed."""
    original_fields = summary.schema[ORIGINALS_COLUMN].dataType.elementType.names
    key_columns = [
        name
        for name in summary.columns
        if name not in (*original_fields, ORIGINALS_COLUMN)
    ]
    restored = select_columns(
        summary,
        *key_columns,
        f"inline(coalesce({ORIGINALS_COLUMN}, array(struct({', '.join(original_fields)}))))",
    )
    return restored.select(summary.drop(ORIGINALS_COLUMN).columns)


def rename_to_parent_keys(
    summary: DataFrame, spec: TaggedSummarySpec, registry: TagRegistry
) -> DataFrame:
    """Rename each child key once and re-aggregate. Expects original rows, as returned by `restore_original_rows`."""
    measures = _build_merge_aggregates(summary, spec)
    with_original = with_columns(
        summary, original=f"struct({', '.join([spec.text, spec.tag_set, *measures])})"
    )
    if not registry.may_rename:
        return select_columns(
            with_original,
            *summary.columns,
            **{ORIGINALS_COLUMN: "IF(false, array(original), NULL)"},
        )
    renamed = registry.with_parent_keys(with_original, spec.tag_set, spec.provider)
    comparator = f"(a, b) -> int(a.{spec.text} > b.{spec.text}) - int(a.{spec.text} < b.{spec.text})"
    originals_expr = f"IF(max({spec.text} <> original.{spec.text}), array_sort(collect_list(original), {comparator}), NULL)"
    merged = aggregate(
        with_columns(renamed, **{spec.text: format_labels(spec.tag_set)}),
        [name for name in summary.columns if name not in (*measures, spec.tag_set)],
        **measures,
        **{
            spec.tag_set: f"any_value({spec.tag_set})",
            ORIGINALS_COLUMN: originals_expr,
        },
    )
    return merged.select(*summary.columns, ORIGINALS_COLUMN)


def find_outdated_rows(
    summary: DataFrame, spec: TaggedSummarySpec, registry: TagRegistry
) -> DataFrame:
    """Return the original rows whose tags under the current registry differ from those stored in the summary."""
    original_rows = restore_original_rows(with_columns(summary, shown=spec.text))
    return registry.with_parent_keys(original_rows, spec.tag_set, spec.provider).where(
        f"{format_labels(spec.tag_set)} <> shown"
    )
