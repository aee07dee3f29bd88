"""Allocation of cloud costs to cluster projects.

Allocation has two steps. First, a `part` of each line item is assigned to a `match_key`, which identifies a node,
a disk or a group of projects that match its tags. Then each share with that `match_type` and key receives its
`fraction` of the key's daily total. For every line item, part * fraction sums to 1, so nothing is double-counted.
Amounts are aggregated between the two steps, so line items are never joined directly to projects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spendloom.functions.dates import USAGE_MONTH
from spendloom.functions.frames import (
    aggregate,
    with_columns,
    join_null_safe,
    max_measures,
    over,
    select_columns,
    hint_shuffle_join,
    zero_snapped_sum_measures,
)
from spendloom.functions.sql import EPSILON, zero_snapped_sum
from spendloom.operators.cluster_usage import (
    NODE_CAPACITY,
    PROJECT_NODE_DAY_KEYS,
    ALLOCATION_WEIGHT,
)
from spendloom.operators.projects import NETWORK_UNATTRIBUTED, STORAGE_UNATTRIBUTED
from spendloom.operators.resource_matching import CLOUD_DAY_KEYS, RESOURCE_DAY_KEYS
from spendloom.operators.source_terms import with_markup, with_source_settings

MATCH_KEYS = [*CLOUD_DAY_KEYS, "match_type", "match_key"]

_TARGET_KEYS = ["cluster_source_id", "usage_date", "target"]
_RESOURCE_KEY_EXPR = (
    "IF(kind = 'node', concat(cluster_source_id, '/', target), resource) AS match_key"
)


def _get_billed_nodes(matches: DataFrame) -> DataFrame:
    nodes = aggregate(
        matches.where("kind = 'node'"),
        [*CLOUD_DAY_KEYS, "cluster_source_id", "target", _RESOURCE_KEY_EXPR],
    )
    return with_columns(nodes, node="target")


def node_shares(matches: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Compute each project's share of a node as a fraction of its capacity. A zero-capacity node is fully idle."""
    project_shares = select_columns(
        occupancy,
        "usage_date",
        "namespace",
        cluster_source_id="source_id",
        target="node",
        match_type="'node'",
        fraction=f"IF({NODE_CAPACITY} = 0, double(is_idle), {ALLOCATION_WEIGHT} / {NODE_CAPACITY})",
    )
    return (
        _get_billed_nodes(matches)
        .join(hint_shuffle_join(project_shares), _TARGET_KEYS)
        .drop("target")
    )


def compute_network_shares(matches: DataFrame) -> DataFrame:
    """Assign each node's network cost to a pseudo-project on that node, as traffic cannot be attributed to pods."""
    nodes = _get_billed_nodes(matches).drop("target")
    return with_columns(
        nodes,
        namespace=f"'{NETWORK_UNATTRIBUTED}'",
        match_type="'network'",
        fraction="1D",
    )


def compute_volume_shares(matches: DataFrame, volumes: DataFrame) -> DataFrame:
    """Allocate each disk to its volumes by size, splitting unclaimed or overcommitted capacity evenly by cluster."""
    volume_sizes = aggregate(
        volumes,
        ["source_id AS cluster_source_id", "usage_date", "volume AS target"],
        size="max(capacity_gib)",
        namespace=f"IF(max(claim) IS NULL OR max(namespace) IS NULL, '{STORAGE_UNATTRIBUTED}', max(namespace))",
    )
    matched_volumes = matches.where("kind = 'volume'").join(
        hint_shuffle_join(volume_sizes), _TARGET_KEYS
    )
    disk_cluster_keys = [*RESOURCE_DAY_KEYS, "cluster_source_id", "capacity_gib"]
    claims = aggregate(
        matched_volumes, [*disk_cluster_keys, "namespace"], size="sum(size)"
    )
    # Pre-aggregate so each disk's window partition has one row per cluster, regardless of its volume count.
    disks = select_columns(
        aggregate(
            claims,
            disk_cluster_keys,
            size="sum(size)",
            first_namespace="min(namespace)",
        ),
        *disk_cluster_keys,
        "first_namespace",
        claimed=f"sum(size) {over(RESOURCE_DAY_KEYS)}",
        clusters=f"count(*) {over(RESOURCE_DAY_KEYS)}",
    )
    with_disk = join_null_safe(claims, hint_shuffle_join(disks), disk_cluster_keys)
    with_capacity = with_columns(
        with_disk, capacity="coalesce(capacity_gib, claimed)"
    ).where("capacity <> 0")
    remainder_condition = (
        f"namespace = first_namespace AND abs(capacity - claimed) > {EPSILON}"
    )
    remainder_expr = f"IF({remainder_condition}, (capacity - claimed) / clusters, NULL)"
    allocations = with_capacity.selectExpr(
        *RESOURCE_DAY_KEYS,
        "cluster_source_id",
        "capacity",
        f"stack(2, namespace, size, '{STORAGE_UNATTRIBUTED}', {remainder_expr}) AS (namespace, part)",
    )
    keys = [*CLOUD_DAY_KEYS, "resource AS match_key", "cluster_source_id", "namespace"]
    return aggregate(
        allocations.where("part IS NOT NULL"),
        keys,
        match_type="'volume'",
        fraction=zero_snapped_sum("part / capacity"),
    )


def match_lines_by_resource(line_items: DataFrame, matches: DataFrame) -> DataFrame:
    """Return line items of matched resources with match_type, match_key and part, excluding disk data transfer."""
    resource_mapping = aggregate(
        matches,
        [
            *RESOURCE_DAY_KEYS,
            "kind",
            _RESOURCE_KEY_EXPR,
            "IF(kind = 'node', 1 / node_count, 1D) AS part",
        ],
    )
    matched = line_items.join(
        hint_shuffle_join(resource_mapping), RESOURCE_DAY_KEYS
    ).where("direction IS NULL OR kind = 'node'")
    return with_columns(
        matched, match_type="IF(direction IS NULL, kind, 'network')"
    ).drop("kind")


def match_lines_by_tag_signature(
    line_items: DataFrame, matches: DataFrame, signatures: DataFrame
) -> DataFrame:
    """Return line items that have a tag signature and whose resource matches no node or volume that day."""
    with_signature = join_null_safe(
        line_items, signatures, ["provider_type", "tags_json"]
    )
    return with_signature.join(hint_shuffle_join(matches), RESOURCE_DAY_KEYS, "anti")


def _sum_by_match_key(
    line_items: DataFrame, measures: Sequence[str], extra_keys: Sequence[str] = ()
) -> DataFrame:
    return aggregate(
        line_items,
        [*MATCH_KEYS, *extra_keys],
        **{measure: f"sum(part * {measure})" for measure in measures},
    )


def attribute_costs(
    line_items: DataFrame,
    shares: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    max_columns: Sequence[str] = (),
) -> DataFrame:
    """Sum fraction * measure by cloud source, cluster, day and `keys`, which may come from either input."""
    line_item_columns = [
        name for name in (*keys, *max_columns) if name not in shares.columns
    ]
    amounts = _sum_by_match_key(line_items, measures, line_item_columns)
    attributed = aggregate(
        amounts.join(hint_shuffle_join(shares), MATCH_KEYS),
        [*CLOUD_DAY_KEYS, "cluster_source_id", *keys],
        **{measure: zero_snapped_sum(f"fraction * {measure}") for measure in measures},
        **max_measures(*max_columns),
    )
    return with_columns(attributed, usage_month=USAGE_MONTH)


def cloud_spend(line_items: DataFrame, shares: DataFrame) -> DataFrame:
    """Compute amortized cost, credits and data transfer per cluster project, node and cloud source."""
    with_measures = with_columns(
        line_items,
        cost="coalesce(amortized_cost, cost)",
        data_in_gb="IF(match_type = 'network' AND direction = 'IN', quantity, 0D)",
        data_out_gb="IF(match_type = 'network' AND direction = 'OUT', quantity, 0D)",
    )
    measures = ["cost", "credit_amount", "data_in_gb", "data_out_gb"]
    return aggregate(
        _sum_by_match_key(with_measures, measures).join(
            hint_shuffle_join(shares), MATCH_KEYS
        ),
        [
            "cluster_source_id AS source_id",
            "usage_date",
            "namespace",
            "node",
            "cloud_source_id",
        ],
        **{measure: f"sum(fraction * {measure})" for measure in measures},
        usage_month=USAGE_MONTH,
    )


def compute_infrastructure_costs(
    spend: DataFrame, cost_sources: DataFrame
) -> DataFrame:
    """Sum `cloud_spend` by project and node, applying the cloud markup, then credits, then the cluster markup."""
    costs = aggregate(
        with_source_settings(spend, cost_sources, "markup", source="cloud_source_id"),
        PROJECT_NODE_DAY_KEYS,
        raw_cost=zero_snapped_sum("cost * (1 + markup) + credit_amount"),
        **zero_snapped_sum_measures("data_in_gb", "data_out_gb"),
    )
    return with_markup(costs, cost_sources, markup_cost="raw_cost")
