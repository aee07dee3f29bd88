"""Match cluster nodes and volumes to billed cloud resources.

Each distinct resource is compared with each distinct cluster identifier once, regardless of date. Dates, sources
and line items are then added back with equi-joins.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from spendloom.functions.dates import DAYS_IN_MONTH
from spendloom.functions.frames import (
    aggregate,
    with_columns,
    select_columns,
    hint_shuffle_join,
    union_all,
    with_group_totals,
)
from spendloom.functions.sql import literal, is_in, round_half_up, stack
from spendloom.operators.containment import find_substring_matches

CLOUD_DAY_KEYS = ["provider_type", "cloud_source_id", "usage_date"]
RESOURCE_KEYS = ["provider_type", "cloud_source_id", "resource"]
RESOURCE_DAY_KEYS = [*CLOUD_DAY_KEYS, "resource"]

# The cloud line item aggregates that `match_resources` expects in its daily billing input.
RESOURCE_AGGREGATES = {
    "line_count": "count(*)",
    "peak_cost": "max(cost)",
    "peak_rate": "max(unblended_rate)",
    "disk_gib": "max(disk_gib)",
}


class _MatchRule(NamedTuple):
    """A provider's rule for matching a node or volume, or for detecting that it hosts a cluster (`host`).

    Rows reference a rule by its index in `_MATCH_RULES`.
    """

    provider: str
    kind: str
    cloud_text: str
    relation: str
    cluster_text: str


_LAST_SEGMENT = "substring_index(resource, '/', -1)"
_MATCH_RULES = (
    _MatchRule("AWS", "host", "resource", "contains", "resource_id"),
    _MatchRule("AWS", "node", "resource", "contains", "resource_id"),
    _MatchRule("AWS", "volume", "resource", "contains", "csi_volume_handle"),
    _MatchRule("Azure", "host", "split_part(resource, '/', 9)", "equals", "node"),
    _MatchRule(
        "Azure",
        "node",
        f"replace(lower({_LAST_SEGMENT}), '_osdisk')",
        "equals",
        "lower(node)",
    ),
    _MatchRule("Azure", "volume", _LAST_SEGMENT, "contains", "volume"),
    _MatchRule(
        "Azure",
        "volume",
        f"lower({_LAST_SEGMENT})",
        "equals",
        "lower(csi_volume_handle)",
    ),
    _MatchRule("GCP", "host", "resource", "contains", "node"),
    _MatchRule("GCP", "node", "resource", "contains", "node"),
    _MatchRule("GCP", "volume", "resource", "contains", "csi_volume_handle"),
)
_IS_HOST_RULE = is_in(
    "rule", [index for index, rule in enumerate(_MATCH_RULES) if rule.kind == "host"]
)
_IS_SUBSTRING_RULE = is_in(
    "rule",
    [index for index, rule in enumerate(_MATCH_RULES) if rule.relation == "contains"],
)


def _build_match_identifiers(
    df: DataFrame, target_col: str, id_col: str, kinds: set[str]
) -> DataFrame:
    distinct_targets = aggregate(
        df, ["source_id AS cluster_source_id", "usage_date", target_col, id_col]
    )
    rules = [
        (index, literal(rule.kind), rule.cluster_text)
        for index, rule in enumerate(_MATCH_RULES)
        if rule.kind in kinds
    ]
    identifiers = select_columns(
        distinct_targets,
        "cluster_source_id",
        "usage_date",
        stack(rules, "rule, kind, fragment"),
        target=target_col,
    )
    return identifiers.where("fragment <> ''")


def build_node_identifiers(pods: DataFrame) -> DataFrame:
    """Return each node's (`target`) match key (`fragment`) per cluster, day and rule."""
    return _build_match_identifiers(pods, "node", "resource_id", {"host", "node"})


def build_volume_identifiers(volumes: DataFrame) -> DataFrame:
    """Return each volume's (`target`) match key (`fragment`) per cluster, day and rule."""
    return _build_match_identifiers(volumes, "volume", "csi_volume_handle", {"volume"})


def find_resource_fragments(billing_df: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Return the matching cluster identifiers (`fragment`) per cloud source, resource and rule."""
    resources = aggregate(billing_df.where("resource IS NOT NULL"), RESOURCE_KEYS)
    rules = [
        (index, literal(rule.provider), literal(rule.relation), rule.cloud_text)
        for index, rule in enumerate(_MATCH_RULES)
    ]
    candidates = resources.selectExpr(
        "*", stack(rules, "rule, provider, relation, text")
    ).where("provider = provider_type")
    substring_candidates = candidates.where("relation = 'contains'")
    substring_matches = substring_candidates.join(
        find_substring_matches(
            substring_candidates, identifiers.where(_IS_SUBSTRING_RULE)
        ),
        "text",
    )
    exact_candidates = with_columns(
        candidates.where("relation = 'equals'"), fragment="text"
    )
    exact_matches = exact_candidates.join(
        aggregate(identifiers.where("fragment <> ''"), ["fragment"]), "fragment", "semi"
    )
    return select_columns(
        union_all([substring_matches, exact_matches]),
        *resources.columns,
        "rule",
        "fragment",
    )


def match_hosted_clusters(fragments: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Return the cloud sources that host each cluster, with the number of matched machines across all dates."""
    host_fragments = aggregate(
        identifiers.where("kind = 'host'"), ["cluster_source_id", "rule", "fragment"]
    )
    cloud_fragments = aggregate(
        fragments, ["provider_type", "cloud_source_id", "rule", "fragment"]
    )
    group_cols = ["cluster_source_id", "provider_type", "cloud_source_id"]
    return aggregate(
        cloud_fragments.join(host_fragments, ["rule", "fragment"]),
        group_cols,
        matched_ids="count(*)",
    )


def find_linked_sources(fragments: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Link each cloud source to the clusters whose machines or disks it bills, for cost attribution."""
    cluster_fragments = aggregate(
        identifiers, ["cluster_source_id", "rule", "fragment"]
    )
    cloud_fragments = aggregate(fragments, ["cloud_source_id", "rule", "fragment"])
    return aggregate(
        cloud_fragments.join(cluster_fragments, ["rule", "fragment"]),
        ["cloud_source_id", "cluster_source_id"],
    )


def match_resources(
    billing_df: DataFrame, fragments: DataFrame, identifiers: DataFrame
) -> DataFrame:
    """Match billed resources to nodes or volumes (`kind`, `target`) per day, with counts and disk size.

    Disk names often contain the machine's name, so a resource that matches a volume has its node matches dropped.
    """
    # AWS does not report disk size, so derive it from: hourly cost = size * monthly rate / hours in the month.
    implied_gib = round_half_up(
        f"try_divide(max(peak_cost), max(peak_rate)) * 24 * {DAYS_IN_MONTH}"
    )
    # Most resources are unrelated to any cluster, so the join filters them out before aggregation.
    daily_resources = aggregate(
        billing_df.join(fragments.where(f"NOT {_IS_HOST_RULE}"), RESOURCE_KEYS),
        [*RESOURCE_DAY_KEYS, "rule", "fragment"],
        line_count="sum(line_count)",
        disk_gib=f"coalesce(max(disk_gib), {implied_gib})",
    )
    targets = identifiers.where("kind <> 'host' AND target IS NOT NULL")
    joined_df = daily_resources.join(
        hint_shuffle_join(targets), ["usage_date", "rule", "fragment"]
    )
    capacity_expr = (
        "IF(kind = 'volume' AND disk_gib > 0, disk_gib, NULL) AS capacity_gib"
    )
    matches = aggregate(
        joined_df,
        [
            *RESOURCE_DAY_KEYS,
            "cluster_source_id",
            "kind",
            "target",
            "line_count",
            capacity_expr,
        ],
    )
    kind_aggregates = {
        "backs_volume": "max(kind = 'volume')",
        "node_count": "count_if(kind = 'node')",
    }
    flagged_df = with_group_totals(matches, RESOURCE_DAY_KEYS, **kind_aggregates)
    return flagged_df.where("kind = 'volume' OR NOT backs_volume").drop("backs_volume")
