"""Charge calculations for a cluster cost model.

Each function returns rows with source_id, usage_date, namespace, cost_type, metric and cost.
`rate_card` is the output of `build_rate_card`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.functions.dates import DAYS_IN_MONTH
from spendloom.functions.frames import (
    aggregate,
    with_columns,
    select_columns,
    hint_shuffle_join,
    sum_measures,
    zero_snapped_sum_measures,
    union_all,
    with_group_totals,
)
from spendloom.functions.labels import explode_labels
from spendloom.functions.sql import snap_to_zero, switch, zero_snapped_sum
from spendloom.operators.cluster_usage import (
    ALLOCATED_HOUR_COLUMNS,
    CLUSTER_CAPACITY,
    CLUSTER_DAY_KEYS,
    NODE_CAPACITY,
    NODE_DAY_KEYS,
    PROJECT_NODE_DAY_KEYS,
    POD_HOUR_COLUMNS,
    PROJECT_DAY_KEYS,
    ALLOCATION_WEIGHT,
    aggregate_cluster_capacity,
    select_labels_by_kind,
)
from spendloom.operators.projects import IS_SYSTEM
from spendloom.operators.rates import (
    EXPLODE_LABELS_WITH_NULL_ROW,
    with_plain_rates,
    with_rates,
)

COST_TYPES = ("Infrastructure", "Supplementary")

# Aggregate expressions that sum charges into infrastructure_cost and supplementary_cost.
COST_BY_TYPE = {
    f"{name.lower()}_cost": zero_snapped_sum(f"IF(cost_type = '{name}', cost, 0D)")
    for name in COST_TYPES
}

# Mappings from each usage metric to the measure column it prices.
COMPUTE_METRICS = {
    "cpu_core_usage_per_hour": "cpu_usage_hours",
    "cpu_core_request_per_hour": "cpu_request_hours",
    "cpu_core_effective_usage_per_hour": "cpu_effective_hours",
    "memory_gb_usage_per_hour": "memory_usage_hours",
    "memory_gb_request_per_hour": "memory_request_hours",
    "memory_gb_effective_usage_per_hour": "memory_effective_hours",
}
USAGE_METRICS = {
    **COMPUTE_METRICS,
    "storage_gb_usage_per_month": "usage_gib_months",
    "storage_gb_request_per_month": "request_gib_months",
}

# Mapping from each node metric to the daily billable quantity for an entire node.
NODE_METRICS = {
    "node_cost_per_month": f"1 / {DAYS_IN_MONTH}",
    "node_core_cost_per_month": f"cpu_cores / {DAYS_IN_MONTH}",
    "node_core_cost_per_hour": "cpu_capacity_hours",
}

_CHARGE_KEYS = [*PROJECT_NODE_DAY_KEYS, "cost_type", "metric"]
_LABEL_COLUMNS = ["tag_key", "tag_value"]


def usage_costs(
    allocations: DataFrame, storage: DataFrame, rate_card: DataFrame
) -> DataFrame:
    """Compute CPU, memory and storage costs at plain rates, including idle capacity."""
    storage_usage = aggregate(
        storage,
        PROJECT_NODE_DAY_KEYS,
        **sum_measures("usage_gib_months", "request_gib_months"),
    )
    usage = union_all(
        [
            select_columns(
                allocations, *PROJECT_NODE_DAY_KEYS, *ALLOCATED_HOUR_COLUMNS
            ),
            storage_usage,
        ]
    ).where("namespace IS NOT NULL")
    usage_with_rates = with_columns(
        with_plain_rates(usage, rate_card, USAGE_METRICS),
        quantity=switch("metric", USAGE_METRICS),
    )
    return select_columns(
        usage_with_rates.where("quantity IS NOT NULL"),
        *_CHARGE_KEYS,
        "quantity",
        cost="quantity * rate",
    )


def compute_label_usage_charges(
    pods: DataFrame, storage: DataFrame, rate_card: DataFrame
) -> DataFrame:
    """Compute CPU, memory and storage charges for each usage row and label that has a rate."""
    usage = union_all([pods, storage]).where("namespace IS NOT NULL")
    usage_by_label = explode_labels(
        usage, "label_set", *PROJECT_NODE_DAY_KEYS, *USAGE_METRICS.values()
    )
    usage_with_rates = with_columns(
        with_rates(usage_by_label, rate_card, USAGE_METRICS),
        quantity=switch("metric", USAGE_METRICS),
    )
    return with_columns(
        usage_with_rates.where("rate IS NOT NULL AND quantity IS NOT NULL"),
        cost="quantity * rate",
    )


def sum_charges_by_label(charges: DataFrame) -> DataFrame:
    """Sum the output of `compute_label_usage_charges` by project, node, metric and label."""
    return aggregate(
        charges,
        [*_CHARGE_KEYS, *_LABEL_COLUMNS, "by_default"],
        **zero_snapped_sum_measures("quantity", "cost"),
    )


def node_and_cluster_costs(
    allocations: DataFrame, nodes: DataFrame, rate_card: DataFrame
) -> DataFrame:
    """Allocate node, core and cluster charges by share of capacity. Nodes with zero capacity are not charged."""
    allocations_with_capacity = allocations.join(
        aggregate_cluster_capacity(nodes), CLUSTER_DAY_KEYS
    )
    shares = with_columns(
        allocations_with_capacity.where(
            f"{NODE_CAPACITY} <> 0 AND {CLUSTER_CAPACITY} <> 0"
        ),
        node_share=f"{ALLOCATION_WEIGHT} / {NODE_CAPACITY}",
        cluster_share=f"{ALLOCATION_WEIGHT} / {CLUSTER_CAPACITY}",
        running_hours=f"coalesce(try_divide({NODE_CAPACITY}, IF(by_memory, memory_gib, cpu_cores)), 0)",
    )
    quantity_exprs = {
        **{
            metric: f"node_share * {node_quantity}"
            for metric, node_quantity in NODE_METRICS.items()
        },
        "cluster_core_cost_per_hour": "node_share * cpu_capacity_hours",
        "cluster_cost_per_month": f"cluster_share / {DAYS_IN_MONTH}",
        "cluster_cost_per_hour": "cluster_share * running_hours",
    }
    return select_columns(
        with_plain_rates(shares, rate_card, quantity_exprs),
        *_CHARGE_KEYS,
        cost=f"rate * {switch('metric', quantity_exprs)}",
    )


def compute_node_label_shares(
    pods: DataFrame, nodes: DataFrame, rate_card: DataFrame
) -> DataFrame:
    """For each pod row and label with a node rate, compute the full node `price` and the row's `share` of the node."""
    usage_by_label = explode_labels(
        pods,
        "label_set",
        *PROJECT_NODE_DAY_KEYS,
        "label_set",
        "cpu_effective_hours",
        "memory_effective_hours",
    )
    usage_with_rates = with_rates(usage_by_label, rate_card, NODE_METRICS).where(
        "rate IS NOT NULL"
    )
    usage_with_node_price = with_columns(
        usage_with_rates.join(
            hint_shuffle_join(nodes.drop(*POD_HOUR_COLUMNS)), NODE_DAY_KEYS
        ),
        by_memory="by_memory AND endswith(metric, '_per_month')",
        price=f"rate * {switch('metric', NODE_METRICS)}",
    )
    return with_columns(
        usage_with_node_price.where(f"{NODE_CAPACITY} <> 0"),
        share=f"{ALLOCATION_WEIGHT} / {NODE_CAPACITY}",
    )


def node_label_costs(
    pods: DataFrame, nodes: DataFrame, rate_card: DataFrame
) -> DataFrame:
    """Allocate label-based node charges by share to projects with the label, and the remainder to idle capacity."""
    # Emit two rows per share: one adds it to the project, the other subtracts it from the idle share, which starts at 1.
    share_entries_expr = "stack(2, namespace, 0, share, idle_project, 1, -share) AS (namespace, opening, share)"
    share_entries = select_columns(
        compute_node_label_shares(pods, nodes, rate_card),
        *NODE_DAY_KEYS,
        "cost_type",
        "metric",
        *_LABEL_COLUMNS,
        "price",
        share_entries_expr,
    )
    return aggregate(
        share_entries,
        [*_CHARGE_KEYS, *_LABEL_COLUMNS],
        cost=snap_to_zero("max(price) * (max(opening) + sum(share))"),
    )


def project_label_costs(
    labels: DataFrame, pods: DataFrame, rate_card: DataFrame
) -> DataFrame:
    """Split the monthly fee for each user project label, enabled or not, evenly across the project's nodes."""
    project_labels = explode_labels(
        select_labels_by_kind(labels, "namespace").where(f"NOT {IS_SYSTEM}"),
        "label_set",
        *PROJECT_DAY_KEYS,
    )
    fees = with_rates(project_labels, rate_card, ["project_per_month"]).where(
        "rate IS NOT NULL"
    )
    project_nodes = aggregate(
        pods.where("node IS NOT NULL AND namespace IS NOT NULL"), PROJECT_NODE_DAY_KEYS
    )
    nodes_with_counts = with_group_totals(
        project_nodes, PROJECT_DAY_KEYS, node_count="count(*)"
    )
    fees_by_node = fees.join(
        hint_shuffle_join(nodes_with_counts), PROJECT_DAY_KEYS, "left"
    )
    return select_columns(
        fees_by_node,
        *_CHARGE_KEYS,
        *_LABEL_COLUMNS,
        cost=f"rate / {DAYS_IN_MONTH} / coalesce(node_count, 1)",
    )


def claim_costs(storage: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Split each monthly PVC rate, plain or per label key, across the project's claims that it applies to."""
    claims = storage.where(
        "namespace IS NOT NULL AND claim IS NOT NULL AND capacity_gib_months <> 0"
    )
    claim_labels = aggregate(
        select_columns(
            claims, *PROJECT_DAY_KEYS, "claim", EXPLODE_LABELS_WITH_NULL_ROW
        ),
        [*PROJECT_DAY_KEYS, "claim", "tag_key"],
        tag_value="max(tag_value)",
    )
    claims_with_counts = with_group_totals(
        claim_labels, [*PROJECT_DAY_KEYS, "tag_key"], claim_count="count(*)"
    )
    claims_with_rates = with_rates(
        claims_with_counts, rate_card, ["pvc_cost_per_month"]
    ).where("rate IS NOT NULL")
    return select_columns(
        claims_with_rates,
        *PROJECT_DAY_KEYS,
        "claim",
        "cost_type",
        "metric",
        *_LABEL_COLUMNS,
        cost=f"rate / {DAYS_IN_MONTH} / claim_count",
    )
