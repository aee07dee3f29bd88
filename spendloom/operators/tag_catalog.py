"""Catalogs of the tag, label and cost-category values in use.

Catalogs are built and stored with one row per value, so a key with millions of values does not cause data
skew. Values are collected into arrays only in the final listing step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spendloom.functions.dates import USAGE_MONTH
from spendloom.functions.frames import (
    aggregate,
    with_columns,
    with_columns_evaluated_once,
    select_columns,
    hint_shuffle_join,
    collect_sorted_set,
    union_all,
)
from spendloom.functions.labels import explode_labels, format_labels, parse_labels
from spendloom.functions.sql import literal
from spendloom.operators.cluster_usage import (
    POD_LABELS,
    VOLUME_LABELS,
    with_inherited_labels,
    with_merged_labels,
)
from spendloom.operators.numbering import with_row_numbers
from spendloom.operators.tag_register import TagRegistry

_TAG_KEY_COLUMNS = ["provider_type", "tag_key"]
_TAG_PAIR_COLUMNS = [*_TAG_KEY_COLUMNS, "tag_value"]


def _explode_tags_and_categories(
    df: DataFrame, registry: TagRegistry, *columns: str
) -> DataFrame:
    stack_expr = f"stack(2, 'tag', tag_set, 'cost_category', {parse_labels('categories_json')}) AS (kind, entries)"
    return explode_labels(
        registry.with_tag_set(df).selectExpr(*columns, stack_expr),
        "entries",
        *columns,
        "kind",
    )


def extract_cloud_tag_values(lines: DataFrame, registry: TagRegistry) -> DataFrame:
    """Return the distinct enabled tags and AWS cost categories per account and month."""
    account_month_keys = ["provider_type", "source_id", "usage_month", "account_id"]
    raw_tags = aggregate(lines, [*account_month_keys, "tags_json", "categories_json"])
    return _explode_tags_and_categories(
        raw_tags, registry, *account_month_keys
    ).distinct()


def extract_cluster_label_values(
    pods: DataFrame, mounts: DataFrame, labels: DataFrame, registry: TagRegistry
) -> DataFrame:
    """Return the enabled pod and mounted volume labels, including inherited ones, per month, project and node.

    Labels rarely change, so each distinct combination is merged once per month instead of once per day.
    """
    location_keys = ["source_id", "usage_month", "namespace", "node"]

    def build_label_sets(
        df: DataFrame, kind: str, label_columns: Sequence[str]
    ) -> DataFrame:
        daily_labels = with_columns(
            with_inherited_labels(df, labels), usage_month=USAGE_MONTH
        )
        monthly_labels = aggregate(
            daily_labels,
            [*location_keys, "node_labels", "namespace_labels", *label_columns],
            kind=literal(kind),
        )
        return with_merged_labels(monthly_labels, registry, label_columns)

    label_sets = union_all(
        [
            build_label_sets(pods, "pod", POD_LABELS),
            build_label_sets(mounts, "volume", VOLUME_LABELS),
        ]
    )
    label_values = explode_labels(
        label_sets, "label_set", "'Cluster' AS provider_type", "kind", *location_keys
    )
    return label_values.join(registry.enabled, _TAG_KEY_COLUMNS, "semi").distinct()


def extract_attributed_tag_values(
    lines: DataFrame, shares: DataFrame, registry: TagRegistry
) -> DataFrame:
    """Return the enabled tags and cost categories of the line items attributed to each cluster project, per month.

    Both sides are aggregated by month before the join. A bitmask of days keeps the join exact at daily grain.
    """
    join_keys = [
        "provider_type",
        "cloud_source_id",
        "usage_month",
        "match_type",
        "match_key",
    ]
    day_mask_expr = "bit_or(shiftleft(1L, day(usage_date)))"
    raw_tags = aggregate(
        lines, [*join_keys, "tags_json", "categories_json"], line_days=day_mask_expr
    )
    monthly_tags = aggregate(
        _explode_tags_and_categories(raw_tags, registry, *join_keys, "line_days"),
        [*join_keys, "kind", "tag_key", "tag_value"],
        line_days="bit_or(line_days)",
    )
    monthly_shares = aggregate(
        with_columns(shares, usage_month=USAGE_MONTH),
        [*join_keys, "cluster_source_id", "namespace"],
        share_days=day_mask_expr,
    )
    return aggregate(
        monthly_tags.join(hint_shuffle_join(monthly_shares), join_keys).where(
            "(line_days & share_days) <> 0"
        ),
        [
            "provider_type",
            "cloud_source_id",
            "cluster_source_id",
            "usage_month",
            "namespace",
            "kind",
            "tag_key",
            "tag_value",
        ],
    )


def find_disabled_entries(catalog: DataFrame, registry: TagRegistry) -> DataFrame:
    """Return the (provider_type, kind, tag_key) entries that are not enabled. Cost categories cannot be disabled."""
    return aggregate(
        catalog.where("kind <> 'cost_category'"), [*_TAG_KEY_COLUMNS, "kind"]
    ).join(registry.enabled, _TAG_KEY_COLUMNS, "anti")


def collect_values_by_key(catalog: DataFrame) -> DataFrame:
    """Collect each key's values in a catalog into a sorted array."""
    return aggregate(
        catalog,
        [name for name in catalog.columns if name != "tag_value"],
        tag_values=collect_sorted_set("tag_value"),
    )


def get_value_locations(*catalogs: DataFrame) -> DataFrame:
    """Return one row per tag value, source and location (`kind`, `place`): an account, namespace or node."""
    tag_values = union_all(catalogs).where("kind <> 'cost_category'")
    account_expr = "account_id" if "account_id" in tag_values.columns else "NULL"
    locations_expr = f"stack(3, 'account', string({account_expr}), 'namespace', namespace, 'node', node) AS (kind, place)"
    return aggregate(tag_values, [*_TAG_PAIR_COLUMNS, "source_id", locations_expr])


def build_value_index(locations: DataFrame) -> DataFrame:
    """List the accounts, namespaces and nodes that use each tag value, and count its sources."""
    location_aggs = {
        f"{kind}s": collect_sorted_set(f"IF(kind = '{kind}', place, NULL)")
        for kind in ("account", "namespace", "node")
    }
    return aggregate(
        locations,
        _TAG_PAIR_COLUMNS,
        source_count="count(DISTINCT source_id)",
        **location_aggs,
    )


def get_distinct_tag_values(
    cloud_catalog: DataFrame, cluster_catalog: DataFrame
) -> DataFrame:
    """Return the distinct tag key-value pairs per provider type."""
    return aggregate(
        union_all([cloud_catalog.where("kind = 'tag'"), cluster_catalog]),
        _TAG_PAIR_COLUMNS,
    )


def build_key_listing(tag_values: DataFrame, registry: TagRegistry) -> DataFrame:
    """List the enabled keys for reporting, rolling child keys and their values up to the parent key."""
    return aggregate(
        with_columns(
            tag_values.join(registry.enabled, _TAG_KEY_COLUMNS),
            child="IF(parent_key IS NULL, NULL, tag_key)",
        ),
        ["provider_type", "coalesce(parent_key, tag_key) AS tag_key"],
        tag_values=collect_sorted_set("tag_value"),
        child_keys=collect_sorted_set("child"),
    )


def search_values(tag_values: DataFrame, search_term: str) -> DataFrame:
    """Find values containing `search_term` (case-insensitive), ranked per key with prefix matches first."""
    term_expr = f"lower({literal(search_term)})"
    matches = with_columns(
        tag_values.where(f"contains(lower(tag_value), {term_expr})"),
        is_prefix=f"startswith(lower(tag_value), {term_expr})",
    )
    ranked = with_row_numbers(
        matches,
        _TAG_KEY_COLUMNS,
        ["NOT is_prefix", "lower(tag_value)", "tag_value"],
        "match_no",
    )
    return select_columns(
        ranked, *_TAG_PAIR_COLUMNS, "is_prefix", match_no="int(match_no)"
    )


def label_set_hashes(pod_usage: DataFrame) -> DataFrame:
    """Return each source's distinct pod label sets, with a hash that ignores key order, whitespace and escaping."""
    raw_labels = aggregate(pod_usage, ["source_id", "pod_labels"], row_count="count(*)")
    canonical = with_columns_evaluated_once(
        raw_labels, label_text=format_labels(parse_labels("pod_labels"), ":")
    ).where("label_text <> ''")
    return aggregate(
        canonical,
        ["source_id", "label_text"],
        label_hash="sha2(label_text, 256)",
        row_count="sum(row_count)",
    )
