"""Helpers for tag and label maps.

A label map is a non-null `map<string,string>`, sorted by key, with no null values. Line item tables store
it as a JSON string, which may be malformed; reports represent it as `key=value` pairs joined by `|`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.functions.sql import bind, identifier, literal

EMPTY_ENTRIES = "CAST(array() AS array<struct<key:string,value:string>>)"
EMPTY_LABELS = "CAST(map() AS map<string,string>)"


def parse_json_strict(json: str, schema: str, single_quotes: bool = False) -> str:
    """Parse a JSON string, returning null unless the entire string is exactly one value of type `schema`."""
    options = f"map('allowSingleQuotes', '{single_quotes}', 'allowNonNumericNumbers', 'false')"
    # Wrap the input in an array, since from_json stops after the first value and would accept trailing text.
    parsed = (
        f"from_json(concat('[', {json}, ']'), {literal(f'array<{schema}>')}, {options})"
    )
    # A trailing `]` could close that array early. Wrapping the input in an object rejects this case.
    is_complete = f"""NOT contains({json}, ']') OR json_object_keys(concat('{{"":', {json}, '}}')) IS NOT NULL"""
    return bind(
        parsed, "found", f"IF(size(found) = 1 AND ({is_complete}), found[0], NULL)"
    )


def label_entry(key: str, value: str) -> str:
    """Build a (key, value) struct for a label map entry."""
    return f"named_struct('key', {key}, 'value', {value})"


def entries_of(labels: str) -> str:
    """Return the entries of a label map, or an empty array if it is null."""
    return f"coalesce(map_entries({labels}), {EMPTY_ENTRIES})"


def label_set(entries: str) -> str:
    """Build a label map from (key, value) entries, keeping the last value for each key and then dropping nulls."""
    is_last = "NOT exists(slice(pairs, position + 2, size(pairs)), later -> later.key <=> pair.key)"
    has_duplicates = "size(array_distinct(pairs.key)) < size(pairs)"
    deduplicated = (
        f"IF({has_duplicates}, filter(pairs, (pair, position) -> {is_last}), pairs)"
    )
    non_null = f"filter({deduplicated}, pair -> pair.key IS NOT NULL AND pair.value IS NOT NULL)"
    return bind(
        f"coalesce({entries}, {EMPTY_ENTRIES})",
        "pairs",
        f"map_from_entries(sort_array({non_null}))",
    )


def parse_labels(json: str) -> str:
    """Parse a JSON object into a label map. Any other input yields an empty map."""
    return label_set(f"map_entries({parse_json_strict(json, 'map<string,string>')})")


def may_contain_key(json: str, key: str) -> str:
    """Build a prefilter that is false if the JSON contains neither the key nor an escape that could encode it."""
    return rf"(contains({json}, {literal(key)}) OR contains({json}, '\\'))"


def label_value(json: str, key: str) -> str:
    """Extract a single label value from a JSON object. This is much cheaper than building the full map."""
    field = identifier(key)
    return f"IF({may_contain_key(json, key)}, {parse_json_strict(json, f'struct<{field}:string>')}.{field}, NULL)"


def merge_labels(*label_maps: str) -> str:
    """Merge label maps, with later maps taking precedence. Null maps are treated as empty."""
    return label_set(f"concat({', '.join(map(entries_of, label_maps))})")


def lowercase_labels(labels: str) -> str:
    """Lowercase all keys and values, keeping the maximum value when keys collide."""
    lowercased = f"transform(map_entries({labels}), mixed -> {label_entry('lower(mixed.key)', 'lower(mixed.value)')})"
    return label_set(f"sort_array({lowercased})")


def format_labels(labels: str, separator: str = "=") -> str:
    """Format a label map as `key=value` pairs joined by `|`, or '' if it is empty."""
    pairs = f"transform(map_entries({labels}), pair -> concat(pair.key, '{separator}', pair.value))"
    return f"array_join({pairs}, '|')"


def explode_labels(df: DataFrame, labels: str, *columns: str) -> DataFrame:
    """Explode a label map into one row per entry, with `columns`, tag_key and tag_value."""
    # A plain explode makes the optimizer infer a size filter, which repeats the parsing below aggregates.
    exploded = df.selectExpr(
        *columns, f"explode_outer({labels}) AS (tag_key, tag_value)"
    )
    return exploded.where("tag_key IS NOT NULL")
