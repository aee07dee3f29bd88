"""Cluster cost breakdowns by workload label and by rate."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.functions.dates import USAGE_MONTH
from spendloom.functions.frames import (
    aggregate,
    zero_filled_columns,
    with_columns,
    join_null_safe,
    select_columns,
    hint_shuffle_join,
    sum_measures,
    zero_snapped_sum_measures,
    union_all,
    with_group_totals,
)
from spendloom.functions.labels import EMPTY_LABELS
from spendloom.functions.sql import is_in, switch
from spendloom.operators.cluster_usage import (
    NODE_DAY_KEYS,
    PROJECT_NODE_DAY_KEYS,
    PROJECT_DAY_KEYS,
    VM_LABEL,
    ALLOCATION_WEIGHT,
    with_label_text,
)
from spendloom.operators.gpus import IDLE_VENDOR
from spendloom.operators.pricing import COST_BY_TYPE, COST_TYPES, USAGE_METRICS
from spendloom.operators.rates import (
    EXPLODE_LABELS_WITH_NULL_ROW,
    split_costs_by_rate_name,
    with_rates,
)
from spendloom.operators.source_terms import with_source_settings
from spendloom.operators.virtual_machines import get_vm_pods
from spendloom.sources.scratch import materialize

_COST_COLUMNS = ["raw_cost", "markup_cost", *COST_BY_TYPE]
_LABEL_COLUMNS = ["tag_key", "tag_value"]


def allocate_usage_costs_to_labels(
    pods: DataFrame, storage: DataFrame, rate_card: DataFrame
) -> DataFrame:
    """Price each label set's CPU, memory and storage usage at the base rates and any matching label rates."""
    usage = union_all([pods, storage]).where("namespace IS NOT NULL")
    exploded = select_columns(
        usage,
        *PROJECT_NODE_DAY_KEYS,
        "label_set",
        *USAGE_METRICS.values(),
        EXPLODE_LABELS_WITH_NULL_ROW,
    )
    charges = with_columns(
        with_rates(exploded, rate_card, USAGE_METRICS),
        cost=f"rate * {switch('metric', USAGE_METRICS)}",
    )
    return charges.where("cost IS NOT NULL")


def allocate_node_costs_to_labels(shares: DataFrame) -> DataFrame:
    """Allocate node cost to pods by `compute_node_label_shares`, and the idle remainder to the rate's label."""
    group_keys = [
        *NODE_DAY_KEYS,
        "idle_project AS namespace",
        "cost_type",
        "metric",
        *_LABEL_COLUMNS,
    ]
    idle_costs = aggregate(
        shares,
        group_keys,
        cost="max(price) * (1 - sum(share))",
        label_set="map(tag_key, tag_value)",
    )
    return union_all([with_columns(shares, cost="price * share"), idle_costs])


def _split_fees_across_label_sets(
    fees: DataFrame,
    labelled_usage: DataFrame,
    owner_keys: list[str],
    default_labels: str,
) -> DataFrame:
    """Split each fee evenly across its owner's label sets. A labelled fee applies only to sets with that label."""
    label_sets = aggregate(
        with_label_text(labelled_usage),
        [*owner_keys, "labels"],
        label_set="any_value(label_set)",
    )
    exploded = select_columns(
        label_sets, *owner_keys, "label_set", EXPLODE_LABELS_WITH_NULL_ROW
    )
    join_keys = [*owner_keys, *_LABEL_COLUMNS]
    joined = join_null_safe(
        fees,
        hint_shuffle_join(with_group_totals(exploded, join_keys, bearers="count(*)")),
        join_keys,
        "left",
    )
    return with_columns(
        joined,
        cost="cost / coalesce(bearers, 1)",
        label_set=f"coalesce(label_set, {default_labels})",
    )


def allocate_vm_costs_to_labels(fees: DataFrame, pods: DataFrame) -> DataFrame:
    """Allocate each VM's fees to its pods' label sets, or to just the VM name label if it had no pods that day."""
    return _split_fees_across_label_sets(
        fees,
        get_vm_pods(pods),
        [*PROJECT_DAY_KEYS, "vm_name"],
        f"map('{VM_LABEL}', vm_name)",
    )


def allocate_pvc_costs_to_labels(fees: DataFrame, storage: DataFrame) -> DataFrame:
    """Allocate each PVC's fees to its volumes' label sets. These fees are not tied to a node, so `node` is null."""
    volumes = storage.where("capacity_gib_months <> 0")
    return with_columns(
        _split_fees_across_label_sets(
            fees, volumes, [*PROJECT_DAY_KEYS, "claim"], EMPTY_LABELS
        ),
        node="string(NULL)",
    )


def costs_by_labels(
    costs: DataFrame, charges: list[DataFrame], pods: DataFrame, cost_sources: DataFrame
) -> DataFrame:
    """Break down the fact table's costs by day, project, node and label set, preserving totals.

    `charges` is the subset of costs that already has a `label_set`. A project's remaining cost on a node is
    allocated to its pods on that node by effective hours, or left unlabelled if there are none.
    """
    labelled_charges = with_label_text(
        union_all(
            select_columns(df, *PROJECT_NODE_DAY_KEYS, "label_set", "cost_type", "cost")
            for df in charges
        )
    )
    direct_costs = materialize(
        aggregate(
            labelled_charges,
            [*PROJECT_NODE_DAY_KEYS, "labels"],
            **COST_BY_TYPE,
            label_set="any_value(label_set)",
        )
    )
    deductions = select_columns(
        direct_costs,
        *PROJECT_NODE_DAY_KEYS,
        **{name: f"-{name}" for name in COST_BY_TYPE},
    )
    remaining_costs = aggregate(
        union_all(
            [select_columns(costs, *PROJECT_NODE_DAY_KEYS, *_COST_COLUMNS), deductions]
        ),
        PROJECT_NODE_DAY_KEYS,
        **sum_measures(*_COST_COLUMNS),
    )

    weights = select_columns(
        with_source_settings(pods, cost_sources, "by_memory"),
        *PROJECT_NODE_DAY_KEYS,
        "label_set",
        weight=ALLOCATION_WEIGHT,
    )
    shares = with_group_totals(
        weights.where("weight > 0"), PROJECT_NODE_DAY_KEYS, place_weight="sum(weight)"
    )
    allocated_costs = select_columns(
        join_null_safe(
            remaining_costs, hint_shuffle_join(shares), PROJECT_NODE_DAY_KEYS, "left"
        ),
        *PROJECT_NODE_DAY_KEYS,
        label_set=f"coalesce(label_set, {EMPTY_LABELS})",
        **{
            name: f"{name} * coalesce(weight / place_weight, 1)"
            for name in _COST_COLUMNS
        },
    )
    all_costs = with_label_text(
        with_columns(
            union_all([direct_costs, allocated_costs]),
            **zero_filled_columns(*_COST_COLUMNS),
        )
    )
    label_totals = aggregate(
        all_costs,
        [*PROJECT_NODE_DAY_KEYS, "labels"],
        **zero_snapped_sum_measures(*_COST_COLUMNS),
        label_set="any_value(label_set)",
    )
    return with_columns(
        label_totals, total_cost=" + ".join(_COST_COLUMNS), usage_month=USAGE_MONTH
    )


def costs_by_rate(
    charges: DataFrame, cloud_costs: DataFrame, distributed_costs: DataFrame
) -> DataFrame:
    """Break down each project's monthly cost into line items that sum to its cost after distribution.

    An item's `category` is 'raw' or 'markup' for cloud spend, 'rate' for a rate card charge (which also has a
    metric, cost type and label key), or 'overhead' for a share of a cost pool.
    """
    unpivot_expr = (
        "stack(2, 'raw', raw_cost, 'markup', markup_cost) AS (category, cost)"
    )
    line_items = union_all(
        [
            select_columns(cloud_costs, *PROJECT_DAY_KEYS, "rate_type", unpivot_expr),
            with_columns(
                charges.where(is_in("cost_type", COST_TYPES)), category="'rate'"
            ),
            select_columns(
                distributed_costs,
                *PROJECT_DAY_KEYS,
                "rate_type",
                category="'overhead'",
                cost="distributed_cost",
            ),
        ]
    )
    project_month_keys = ["source_id", f"{USAGE_MONTH} AS usage_month", "namespace"]
    item_keys = ["category", "rate_type", "metric", "cost_type", "tag_key"]
    return aggregate(
        line_items,
        [*project_month_keys, *item_keys],
        **zero_snapped_sum_measures("cost"),
    )


def costs_by_rate_name(charges: DataFrame, rate_names: DataFrame) -> DataFrame:
    """Sum each project's monthly charges by user-defined rate name, combining rates that share a name."""
    keyed_charges = with_columns(
        charges,
        usage_month=USAGE_MONTH,
        tag_key=f"IF(rate_type = 'gpu_idle', '{IDLE_VENDOR}', tag_key)",
    )
    project_month_keys = ["source_id", "usage_month", "namespace"]
    monthly_costs = aggregate(
        keyed_charges,
        [*project_month_keys, "metric", "cost_type", "tag_key"],
        **sum_measures("cost"),
    )
    return aggregate(
        split_costs_by_rate_name(monthly_costs, rate_names),
        [*project_month_keys, "rate_name"],
        **COST_BY_TYPE,
    )
