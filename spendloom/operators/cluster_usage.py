"""Daily aggregations of hourly cluster metrics: pods, volumes, node capacity and idle capacity.

Each hourly table is first rolled up to daily grain with a hash aggregate on its raw columns. Label parsing
and joins run afterwards, on far fewer rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spendloom.functions.dates import DAYS_IN_MONTH, utc_day
from spendloom.functions.frames import (
    aggregate,
    with_columns,
    with_columns_evaluated_once,
    max_measures,
    select_columns,
    hint_shuffle_join,
    sum_measures,
    texts,
    union_all,
    with_group_totals,
)
from spendloom.functions.labels import (
    EMPTY_LABELS,
    format_labels,
    merge_labels,
    parse_labels,
)
from spendloom.functions.sql import (
    GIB,
    zero_if_null,
    max_at_latest_time,
    literal,
    snap_to_zero,
    text,
)
from spendloom.operators.projects import (
    PLATFORM_UNALLOCATED,
    WORKER_UNALLOCATED,
    cost_group,
)
from spendloom.operators.tag_register import TagRegistry

VM_LABEL = "vm_kubevirt_io_name"

# JSON columns holding pod-level and volume-level labels; later columns override earlier ones.
POD_LABELS = ("pod_labels",)
VOLUME_LABELS = ("persistentvolume_labels", "persistentvolumeclaim_labels")

CLUSTER_DAY_KEYS = ["source_id", "usage_date"]
NODE_DAY_KEYS = [*CLUSTER_DAY_KEYS, "node"]
PROJECT_DAY_KEYS = [*CLUSTER_DAY_KEYS, "namespace"]
PROJECT_NODE_DAY_KEYS = [*PROJECT_DAY_KEYS, "node"]
_ENTITY_DAY_KEYS = [*CLUSTER_DAY_KEYS, "kind", "entity"]


def _hour_sums(resource: str, unit: str, divisor: float) -> dict[str, str]:
    seconds = {
        kind: zero_if_null(f"pod_{kind}_{resource}_{unit}_seconds")
        for kind in ("usage", "request", "limit")
    }
    seconds["effective"] = f"greatest({seconds['usage']}, {seconds['request']})"
    return {
        f"{resource}_{kind}_hours": f"sum({value}) / {divisor}"
        for kind, value in seconds.items()
    }


# Aggregates over pod_usage rows, in core-hours and GiB-hours. Effective is the greater of usage and request.
POD_HOUR_SUMS = {
    **_hour_sums("cpu", "core", 3600),
    **_hour_sums("memory", "byte", 3600 * GIB),
}
POD_HOUR_COLUMNS = list(POD_HOUR_SUMS)
ALLOCATED_HOUR_COLUMNS = [name for name in POD_HOUR_COLUMNS if "limit" not in name]
STORAGE_MONTH_COLUMNS = [
    "capacity_gib_months",
    "request_gib_months",
    "usage_gib_months",
]
CAPACITY_HOUR_COLUMNS = ["cpu_capacity_hours", "memory_capacity_hours"]

# Usage and capacity of the resource (CPU or memory) that the cluster's cost model allocates by.
ALLOCATION_WEIGHT = "IF(by_memory, memory_effective_hours, cpu_effective_hours)"
NODE_CAPACITY = "IF(by_memory, memory_capacity_hours, cpu_capacity_hours)"
CLUSTER_CAPACITY = (
    "IF(by_memory, cluster_memory_capacity_hours, cluster_cpu_capacity_hours)"
)


def _normalize_readings(readings: DataFrame, *text_columns: str) -> DataFrame:
    return with_columns(
        readings, usage_date=utc_day("interval_start"), **texts(*text_columns)
    )


def aggregate_daily_pod_usage(pod_usage: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum pod hours by day, project, node and `extra_keys` (any of pod, resource_id and pod_labels)."""
    readings = _normalize_readings(pod_usage, "namespace", "node", "pod", "resource_id")
    return aggregate(
        readings, [*NODE_DAY_KEYS, "namespace", *extra_keys], **POD_HOUR_SUMS
    )


def aggregate_daily_volume_usage(storage_usage: DataFrame) -> DataFrame:
    """Aggregate volume usage by day and mounting pod, in GiB and GiB-months."""
    readings = with_columns(
        _normalize_readings(
            storage_usage, "namespace", "pod", "storageclass", "csi_volume_handle"
        ),
        claim=text("persistentvolumeclaim"),
        volume=text("persistentvolume"),
    )
    keys = ["pod", "claim", "volume", "storageclass", "csi_volume_handle"]
    byte_seconds = {
        "capacity_gib_months": "persistentvolumeclaim_capacity_byte_seconds",
        "request_gib_months": "volume_request_storage_byte_seconds",
        "usage_gib_months": "persistentvolumeclaim_usage_byte_seconds",
    }
    return aggregate(
        readings,
        [*PROJECT_DAY_KEYS, *keys, *VOLUME_LABELS],
        capacity_gib=f"max({zero_if_null('persistentvolumeclaim_capacity_bytes')}) / {GIB}",
        **{
            name: f"sum({zero_if_null(column)}) / ({GIB * 86400} * {DAYS_IN_MONTH})"
            for name, column in byte_seconds.items()
        },
    )


def get_latest_daily_labels(cluster_labels: DataFrame) -> DataFrame:
    """Return the latest `label_set` per day for each node and namespace.

    Ties are broken by the highest `precedence`, if that column exists, and then by the greatest label string.
    """
    tiebreakers = {"precedence"}.intersection(cluster_labels.columns)
    readings = _normalize_readings(cluster_labels.where("entity <> ''"))
    versions = aggregate(
        readings,
        [*_ENTITY_DAY_KEYS, "labels", *tiebreakers],
        last_seen="max(interval_start)",
    )
    sort_key = f"struct({', '.join(['last_seen', *tiebreakers])})"
    latest = aggregate(
        versions, _ENTITY_DAY_KEYS, labels=max_at_latest_time("labels", sort_key)
    )
    return with_columns_evaluated_once(latest, label_set=parse_labels("labels")).drop(
        "labels"
    )


def with_running_hours(labels: DataFrame, cluster_labels: DataFrame) -> DataFrame:
    """Add `running_hours`, the number of distinct hours each node was reported, to the daily labels."""
    nodes = _normalize_readings(cluster_labels.where("kind = 'node'"))
    hours = aggregate(
        nodes, _ENTITY_DAY_KEYS, running_hours="count(DISTINCT interval_start)"
    )
    return labels.join(hint_shuffle_join(hours), _ENTITY_DAY_KEYS, "left")


def select_labels_by_kind(
    labels: DataFrame, kind: str, output_column: str = "label_set"
) -> DataFrame:
    """Select the daily labels of one kind, renaming the entity column to that kind."""
    return select_columns(
        labels.where(f"kind = {literal(kind)}"),
        *CLUSTER_DAY_KEYS,
        **{kind: "entity", output_column: "label_set"},
    )


def filter_enabled_labels(df: DataFrame, registry: TagRegistry) -> DataFrame:
    """Filter `label_set` to the enabled keys and the VM name label."""
    return registry.keep_enabled(
        df, "label_set", provider="'Cluster'", also=(VM_LABEL,)
    )


def with_inherited_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add node_labels and namespace_labels by joining the output of `get_latest_daily_labels`."""
    with_node_labels = df.join(
        hint_shuffle_join(select_labels_by_kind(labels, "node", "node_labels")),
        NODE_DAY_KEYS,
        "left",
    )
    return with_node_labels.join(
        hint_shuffle_join(
            select_labels_by_kind(labels, "namespace", "namespace_labels")
        ),
        PROJECT_DAY_KEYS,
        "left",
    )


def with_merged_labels(
    df: DataFrame, registry: TagRegistry, label_columns: Sequence[str]
) -> DataFrame:
    """Merge node labels, namespace labels and the JSON `label_columns` into `label_set`, keeping enabled keys."""
    inherited_columns = ["node_labels", "namespace_labels"]
    merged = with_columns(
        df,
        label_set=merge_labels(*inherited_columns, *map(parse_labels, label_columns)),
    ).drop(*inherited_columns, *label_columns)
    return filter_enabled_labels(merged, registry)


def with_label_text(df: DataFrame) -> DataFrame:
    """Add `labels`, the string representation of `label_set`."""
    return with_columns(df, labels=format_labels("label_set"))


def with_pod_labels(
    df: DataFrame, pods: DataFrame, labels: DataFrame, registry: TagRegistry
) -> DataFrame:
    """Add the `label_set` of each row's pod, taking the greatest by label string if it had several that day.

    `pods` must have the pod and pod_labels columns.
    """
    pod_keys = [*PROJECT_NODE_DAY_KEYS, "pod"]
    matched_pods = pods.join(hint_shuffle_join(df), pod_keys, "semi")
    labelled = with_merged_labels(
        with_inherited_labels(matched_pods, labels), registry, POD_LABELS
    )
    label_sets = aggregate(
        with_label_text(labelled), pod_keys, label_set="max_by(label_set, labels)"
    )
    return with_columns(
        df.join(hint_shuffle_join(label_sets), pod_keys, "left"),
        label_set=f"coalesce(label_set, {EMPTY_LABELS})",
    )


def pod_summary(labelled_pods: DataFrame) -> DataFrame:
    """Aggregate pod usage by day, project, node and label set."""
    summary = aggregate(
        with_label_text(labelled_pods),
        [*PROJECT_NODE_DAY_KEYS, "labels"],
        label_set="any_value(label_set)",
        **sum_measures(*POD_HOUR_COLUMNS),
        **max_measures("resource_id"),
    )
    return with_columns(summary, category=cost_group())


def join_volumes_to_nodes(volumes: DataFrame, pods: DataFrame) -> DataFrame:
    """Join daily volume usage to every node where the mounting pod ran that day. Unmatched rows get a null node."""
    pod_nodes = aggregate(
        pods.where("node IS NOT NULL"), [*PROJECT_DAY_KEYS, "pod", "node"]
    )
    return volumes.join(
        hint_shuffle_join(pod_nodes), [*PROJECT_DAY_KEYS, "pod"], "left"
    )


def _split_across_nodes(mounts: DataFrame) -> DataFrame:
    """Divide a volume's request and usage by its node count, because every node that mounts it reports it."""
    return with_columns(
        with_group_totals(
            mounts, [*CLUSTER_DAY_KEYS, "volume"], node_count="count(DISTINCT node)"
        ),
        request_gib_months="request_gib_months / greatest(node_count, 1)",
        usage_gib_months="usage_gib_months / greatest(node_count, 1)",
    ).drop("node_count")


def storage_usage(mounts: DataFrame, *extra_keys: str, **measures: str) -> DataFrame:
    """Aggregate the output of `join_volumes_to_nodes` by day, PVC, node and `extra_keys`."""
    summary = aggregate(
        mounts,
        [*PROJECT_NODE_DAY_KEYS, "claim", "volume", "storageclass", *extra_keys],
        **measures,
        **max_measures("capacity_gib"),
        **sum_measures(*STORAGE_MONTH_COLUMNS),
    )
    return _split_across_nodes(summary)


def storage_summary(labelled_mounts: DataFrame) -> DataFrame:
    """Compute `storage_usage` per label set."""
    return storage_usage(
        with_label_text(labelled_mounts), "labels", label_set="any_value(label_set)"
    )


def aggregate_daily_nodes(pod_usage: DataFrame) -> DataFrame:
    """Compute each node's daily size, capacity and total pod hours.

    Node capacity is repeated on every pod row, so it is deduplicated per interval before it is summed.
    """
    intervals = aggregate(
        pod_usage.where("node <> ''"),
        ["source_id", "node", "interval_start"],
        cpu_cores=f"max({zero_if_null('node_capacity_cpu_cores')})",
        memory_gib=f"max({zero_if_null('node_capacity_memory_bytes')}) / {GIB}",
        cpu_capacity_hours=f"max({zero_if_null('node_capacity_cpu_core_seconds')}) / 3600",
        memory_capacity_hours=f"max({zero_if_null('node_capacity_memory_byte_seconds')}) / {3600 * GIB}",
        **POD_HOUR_SUMS,
    )
    return aggregate(
        _normalize_readings(intervals),
        NODE_DAY_KEYS,
        **max_measures("cpu_cores", "memory_gib"),
        **sum_measures(*CAPACITY_HOUR_COLUMNS, *POD_HOUR_COLUMNS),
    )


def with_pod_hours(nodes: DataFrame, pods: DataFrame) -> DataFrame:
    """Replace the pod hours in daily node rows with totals from an existing `aggregate_daily_pod_usage` result.

    The capacity scan can then prune the usage columns, which compress poorly and make up most of the table's size.
    """
    pod_hours = aggregate(
        pods.where("node IS NOT NULL"), NODE_DAY_KEYS, **sum_measures(*POD_HOUR_COLUMNS)
    )
    return nodes.drop(*POD_HOUR_COLUMNS).join(
        hint_shuffle_join(pod_hours), NODE_DAY_KEYS
    )


def aggregate_cluster_capacity(nodes: DataFrame) -> DataFrame:
    """Sum the node capacity from `aggregate_daily_nodes` by cluster and day."""
    return aggregate(
        nodes,
        CLUSTER_DAY_KEYS,
        **{f"cluster_{name}": f"sum({name})" for name in CAPACITY_HOUR_COLUMNS},
    )


def with_idle_project(nodes: DataFrame, topology: DataFrame) -> DataFrame:
    """Add `idle_project`, the pseudo-project that a node's idle capacity is attributed to, based on its role."""
    with_role = nodes.join(
        select_columns(topology, "source_id", "node", "node_role"),
        ["source_id", "node"],
        "left",
    )
    idle_project = f"IF(node_role IN ('master', 'infra'), '{PLATFORM_UNALLOCATED}', '{WORKER_UNALLOCATED}')"
    return with_columns(with_role, idle_project=idle_project)


def compute_unallocated_capacity(nodes: DataFrame) -> DataFrame:
    """Subtract pod hours from each node's capacity. The result is negative for an overcommitted node."""
    idle_exprs = {
        name: snap_to_zero(f"{name.split('_')[0]}_capacity_hours - {name}")
        for name in ALLOCATED_HOUR_COLUMNS
    }
    return select_columns(nodes, *NODE_DAY_KEYS, namespace="idle_project", **idle_exprs)


def compute_node_occupancy(pods: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each node's daily hours per project and its idle remainder (`is_idle`), joined to node capacity."""
    allocations = union_all(
        [
            with_columns(pods, is_idle="false"),
            with_columns(compute_unallocated_capacity(nodes), is_idle="true"),
        ]
    )
    occupancy = aggregate(
        allocations,
        [*NODE_DAY_KEYS, "namespace"],
        **max_measures("is_idle"),
        **sum_measures(*ALLOCATED_HOUR_COLUMNS),
    )
    return occupancy.join(
        hint_shuffle_join(nodes.drop(*POD_HOUR_COLUMNS)), NODE_DAY_KEYS
    )


def build_usage_facts(
    pods: DataFrame, storage: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Union the pod summary, storage summary and idle capacity, with `row_kind` as the discriminator column."""
    idle = with_columns(
        compute_unallocated_capacity(nodes),
        row_kind="'unallocated'",
        labels="''",
        label_set=EMPTY_LABELS,
    )
    return union_all(
        [
            with_columns(pods, row_kind="'pod'"),
            with_columns(storage, row_kind="'storage'"),
            idle,
        ]
    )
