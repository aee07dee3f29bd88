"""The tag key registry, which defines the enabled keys and their parent key mappings."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from spendloom.functions.frames import (
    aggregate,
    with_columns,
    with_columns_evaluated_once,
    select_columns,
    union_all,
)
from spendloom.functions.labels import label_entry, label_set, parse_labels
from spendloom.functions.sql import bind, literal, is_in, switch, text

ENABLED_KEY_LIMIT = 200
_AUTO_ENABLED_PROVIDERS = ("AWS", "Azure")


class TagRegistry:
    """Filters and renames the keys of label maps according to `tag_keys`.

    A registry with at most `inline_limit` enabled keys is inlined as SQL literals to avoid a join.
    A larger registry is joined to the distinct key lists of the input rows.
    """

    def __init__(self, tag_keys: DataFrame, inline_limit: int = 2000) -> None:
        self.enabled = select_columns(
            tag_keys.where("enabled"),
            "provider_type",
            "tag_key",
            parent_key=text("parent_key"),
        )
        self._inline_limit = inline_limit

    def keep_enabled(
        self,
        df: DataFrame,
        column: str,
        provider: str = "provider_type",
        also: tuple[str, ...] = (),
    ) -> DataFrame:
        """Filter the map in `column` to the keys enabled for the row's provider, plus those in `also`."""
        if self._inline is None:
            df = self._join_parents(df, column, provider)
            is_enabled = "map_contains_key(parents, name)"
        else:
            is_enabled = switch(
                provider,
                {
                    provider_type: is_in("name", keys)
                    for provider_type, keys in self._inline.items()
                },
                "false",
            )
        filtered_map = f"map_filter({column}, (name, value) -> {is_enabled} OR {is_in('name', also)})"
        return _replace_column_once(df, column, filtered_map).drop("parents")

    def with_tag_set(self, lines: DataFrame) -> DataFrame:
        """Add `tag_set`, a map of the enabled tags parsed from each line item's `tags_json`."""
        return self.keep_enabled(
            with_columns(lines, tag_set=parse_labels("tags_json")), "tag_set"
        )

    def with_parent_keys(
        self, df: DataFrame, column: str, provider: str = "provider_type"
    ) -> DataFrame:
        """Rename each child key of the map in `column` to its parent key, non-recursively.

        If the parent key is already present, it keeps its value; otherwise the smallest child key takes precedence.
        """
        if self._inline is None:
            df = self._join_parents(df, column, provider)
            parent_map = "parents"
        else:
            empty_map = _parent_map_expr({})
            parent_map = switch(
                provider,
                {
                    provider_type: _parent_map_expr(keys)
                    for provider_type, keys in self._inline.items()
                },
                empty_map,
            )
        parent_key = f"({parent_map})[tag.key]"
        child_entries = (
            f"filter(map_entries({column}), tag -> {parent_key} IS NOT NULL)"
        )
        other_entries = f"filter(map_entries({column}), tag -> {parent_key} IS NULL)"
        renamed_map = label_set(
            f"concat(transform(reverse(children), tag -> {label_entry(parent_key, 'tag.value')}), {other_entries})"
        )
        result_expr = bind(
            child_entries,
            "children",
            f"IF(size(children) = 0, {column}, {renamed_map})",
        )
        return _replace_column_once(df, column, result_expr).drop("parents")

    @property
    def may_rename(self) -> bool:
        """False if it is known that no enabled key has a parent."""
        return self._inline is None or any(
            parent for keys in self._inline.values() for parent in keys.values()
        )

    @cached_property
    def digest(self) -> str:
        """A hash of the enabled keys, which changes when a key is enabled or disabled."""
        keys = aggregate(self.enabled, ["provider_type", "tag_key"])
        return str(
            keys.selectExpr("bit_xor(xxhash64(provider_type, tag_key))").first()[0]
        )

    @cached_property
    def _inline(self) -> dict[str, dict[str, str | None]] | None:
        """A mapping of provider -> enabled key -> parent key, or None if the registry is too large to inline."""
        rows = self.enabled.take(self._inline_limit + 1)
        if len(rows) > self._inline_limit:
            return None
        by_provider: dict[str, dict[str, str | None]] = {}
        for provider, key, parent in rows:
            by_provider.setdefault(provider, {})[key] = parent
        return by_provider

    def _join_parents(self, df: DataFrame, column: str, provider: str) -> DataFrame:
        """Add `parents`, which maps each of the row's enabled keys to its parent key or null."""
        join_keys = ["key_provider", "key_list"]
        keyed_df = with_columns(
            df, key_provider=provider, key_list=f"map_keys({column})"
        )
        exploded_keys = with_columns(
            aggregate(keyed_df, join_keys), tag_key="explode_outer(key_list)"
        )
        parent_lookup = aggregate(
            self.enabled,
            ["provider_type AS key_provider", "tag_key"],
            parent="max(parent_key)",
        )
        enabled_keys = exploded_keys.join(parent_lookup, ["key_provider", "tag_key"])
        parent_maps = aggregate(
            enabled_keys,
            join_keys,
            parents="map_from_entries(collect_list(struct(tag_key, parent)))",
        )
        return keyed_df.join(parent_maps, join_keys, "left").drop(*join_keys)


def _parent_map_expr(parents: dict[str, str | None]) -> str:
    pairs = ", ".join(
        f"{literal(child)}, {literal(parent)}"
        for child, parent in parents.items()
        if parent
    )
    return f"CAST(map({pairs}) AS map<string,string>)"


def _replace_column_once(df: DataFrame, column: str, expression: str) -> DataFrame:
    return (
        with_columns_evaluated_once(df, replacement=expression)
        .drop(column)
        .withColumnRenamed("replacement", column)
    )


def build_new_key_rows(
    observed_keys: DataFrame, registered_keys: DataFrame, limit: int = ENABLED_KEY_LIMIT
) -> DataFrame:
    """Build registry rows for the observed (provider_type, tag_key) pairs missing from `registered_keys`.

    New AWS and then Azure keys are enabled in key order while the registry has fewer than `limit` enabled keys,
    because each enabled key increases the cardinality of the daily summaries. All other keys start disabled.
    """
    key_columns = ["provider_type", "tag_key"]
    new_keys = observed_keys.join(registered_keys, key_columns, "anti")
    remaining_slots = max(limit - registered_keys.where("enabled").count(), 0)
    auto_enabled_keys = (
        new_keys.where(is_in("provider_type", _AUTO_ENABLED_PROVIDERS))
        .orderBy(*key_columns)
        .limit(remaining_slots)
    )
    flagged_keys = union_all(
        [
            with_columns(new_keys, enabled="false"),
            with_columns(auto_enabled_keys, enabled="true"),
        ]
    )
    return aggregate(flagged_keys, key_columns, enabled="max(enabled)")
