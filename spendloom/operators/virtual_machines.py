"""Sizing, storage and cost calculations for virtual machines (VMs) running in clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.functions.dates import DAYS_IN_MONTH, USAGE_MONTH, utc_day
from spendloom.functions.frames import (
    aggregate,
    with_columns,
    with_columns_evaluated_once,
    select_columns,
    hint_shuffle_join,
    collect_sorted_set,
    sum_measures,
    texts,
    union_all,
    with_group_totals,
)
from spendloom.functions.labels import explode_labels, label_value, may_contain_key
from spendloom.functions.sql import (
    GIB,
    zero_if_null,
    max_at_latest_time,
    snap_to_zero,
    switch,
    text,
    zero_snapped_sum,
)
from spendloom.operators.cluster_usage import (
    PROJECT_DAY_KEYS,
    VM_LABEL,
    ALLOCATION_WEIGHT,
)
from spendloom.operators.pricing import COMPUTE_METRICS
from spendloom.operators.rates import with_plain_rates, with_rates
from spendloom.operators.source_terms import with_source_settings
from spendloom.sources.scratch import materialize

# Maps each VM metric to a SQL expression for the units a VM consumes per day.
VM_METRICS = {
    "vm_cost_per_hour": "hours",
    "vm_core_cost_per_hour": "hours * cores",
    "vm_cost_per_month": f"1 / {DAYS_IN_MONTH}",
    "vm_core_cost_per_month": f"cores / {DAYS_IN_MONTH}",
}

_CLUSTER_MONTH_KEYS = ["source_id", "usage_month"]
_PROJECT_MONTH_KEYS = [*_CLUSTER_MONTH_KEYS, "namespace"]
_VM_MONTH_KEYS = [*_PROJECT_MONTH_KEYS, "vm_name"]
_VM_DAY_KEYS = [*PROJECT_DAY_KEYS, "vm_name"]
_VM_NAME_EXPR = text(f"label_set['{VM_LABEL}']")


def aggregate_vm_versions(vm_usage: DataFrame) -> DataFrame:
    """Aggregate uptime hours and last-seen time per VM, day and configuration (node, size and volume claim)."""
    usage = select_columns(
        vm_usage,
        "source_id",
        "interval_start",
        "vm_uptime_total_seconds",
        **texts("namespace", "vm_name", "node"),
        usage_date=utc_day("interval_start"),
        claim=text("vm_persistentvolumeclaim_name"),
        cores=zero_if_null("vm_cpu_request_cores"),
        memory_gib=f"{zero_if_null('vm_memory_request_bytes')} / {GIB}",
    )
    return aggregate(
        usage,
        [*_VM_DAY_KEYS, "node", "claim", "cores", "memory_gib"],
        usage_month=USAGE_MONTH,
        hours=f"sum({zero_if_null('vm_uptime_total_seconds')}) / 3600",
        last_seen="max(interval_start)",
    )


def get_vm_pods(pods: DataFrame) -> DataFrame:
    """Filter labelled pod rows to those that belong to a VM, adding a `vm_name` column."""
    return with_columns(pods, vm_name=_VM_NAME_EXPR).where("vm_name IS NOT NULL")


def compute_vm_costs(
    vm_versions: DataFrame, pods: DataFrame, rate_card: DataFrame
) -> DataFrame:
    """Compute daily costs per VM from untagged rates and the tag rates matching its pod labels."""
    daily_usage = aggregate(
        vm_versions,
        _VM_DAY_KEYS,
        hours="sum(hours)",
        cores="max(cores)",
        node=max_at_latest_time("node", "last_seen"),
    )
    labels = aggregate(
        explode_labels(get_vm_pods(pods), "label_set", *_VM_DAY_KEYS),
        [*_VM_DAY_KEYS, "tag_key"],
        tag_value="max(tag_value)",
    )
    usage_with_rates = with_rates(
        union_all(
            [daily_usage, daily_usage.join(hint_shuffle_join(labels), _VM_DAY_KEYS)]
        ),
        rate_card,
        VM_METRICS,
    )
    columns = [*_VM_DAY_KEYS, "cost_type", "metric", "tag_key", "tag_value", "node"]
    return select_columns(
        usage_with_rates.where("rate IS NOT NULL"),
        *columns,
        cost=f"rate * {switch('metric', VM_METRICS)}",
    )


def _get_vm_claims(vm_versions: DataFrame) -> DataFrame:
    return aggregate(vm_versions.where("claim IS NOT NULL"), [*_VM_MONTH_KEYS, "claim"])


def aggregate_monthly_vm_usage(vm_versions: DataFrame, volumes: DataFrame) -> DataFrame:
    """Aggregate each VM's latest node and size, uptime and storage per month.

    `is_current` flags the VMs present in the cluster's last reported interval of the month.
    """
    monthly_usage = aggregate(
        vm_versions,
        _VM_MONTH_KEYS,
        node=max_at_latest_time("node", "last_seen"),
        request_cores=max_at_latest_time("cores", "last_seen"),
        request_memory_gib=max_at_latest_time("memory_gib", "last_seen"),
        last_seen="max(last_seen)",
        uptime_hours=zero_snapped_sum("hours"),
    )
    storage = aggregate(
        with_columns(volumes, usage_month=USAGE_MONTH),
        [*_PROJECT_MONTH_KEYS, "claim"],
        storageclass="max(storageclass)",
        capacity_bytes=f"try_cast(max(capacity_gib) * {GIB} AS bigint)",
    )
    claims = aggregate(
        _get_vm_claims(vm_versions).join(
            storage, [*_PROJECT_MONTH_KEYS, "claim"], "left"
        ),
        _VM_MONTH_KEYS,
        claims="sort_array(collect_list(struct(claim, storageclass, capacity_bytes)))",
    )
    return select_columns(
        with_group_totals(
            monthly_usage, _CLUSTER_MONTH_KEYS, latest="max(last_seen)"
        ).join(claims, _VM_MONTH_KEYS, "left"),
        *_VM_MONTH_KEYS,
        "node",
        "request_cores",
        "request_memory_gib",
        is_current="last_seen = latest",
        uptime_hours="uptime_hours",
        claims="coalesce(claims, array())",
    )


def _get_snapshot_days(scheduled_pods: DataFrame) -> DataFrame:
    """Return the snapshot date per cluster and month.

    Uses the second-latest date where there is one, because the latest may be incomplete.
    """
    second_latest = f"try_element_at({collect_sorted_set('usage_date')}, -2)"
    return aggregate(
        scheduled_pods,
        _CLUSTER_MONTH_KEYS,
        usage_date=f"coalesce({second_latest}, max(usage_date))",
    )


def build_vm_tags(
    vm_versions: DataFrame, pods: DataFrame, storage: DataFrame
) -> DataFrame:
    """Build each VM's monthly `tags` from its pod and volume claim labels on the snapshot date.

    Pod labels take precedence when a key appears in both.
    """
    snapshot_dates = _get_snapshot_days(pods)
    join_keys = [*_CLUSTER_MONTH_KEYS, "usage_date"]
    vm_pods = get_vm_pods(pods.join(snapshot_dates, join_keys, "semi"))
    vm_storage = storage.join(snapshot_dates, join_keys, "semi").join(
        _get_vm_claims(vm_versions), [*_PROJECT_MONTH_KEYS, "claim"]
    )
    labels = union_all(
        explode_labels(df, "label_set", *_VM_MONTH_KEYS, f"{origin} AS origin")
        for origin, df in enumerate([vm_pods, vm_storage])
    )
    values_by_origin = aggregate(
        labels,
        [*_VM_MONTH_KEYS, "tag_key", "origin"],
        tag_values=collect_sorted_set("tag_value"),
    )
    values_by_key = aggregate(
        values_by_origin,
        [*_VM_MONTH_KEYS, "tag_key"],
        tag_values="min_by(tag_values, origin)",
    )
    tags = aggregate(
        values_by_key,
        _VM_MONTH_KEYS,
        tags="sort_array(collect_list(struct(tag_key, tag_values)))",
    )
    vms = aggregate(vm_versions, _VM_MONTH_KEYS)
    return with_columns(
        vms.join(tags, _VM_MONTH_KEYS, "left"), tags="coalesce(tags, array())"
    )


def infer_vms_from_pods(pods: DataFrame, volumes: DataFrame) -> DataFrame:
    """Infer VMs from pod usage for clusters without a VM report.

    `pods` must include the `pod` and `pod_labels` columns.
    """
    scheduled_pods = with_columns(
        pods.where("node IS NOT NULL"), usage_month=USAGE_MONTH
    )
    snapshot_dates = _get_snapshot_days(scheduled_pods)
    candidate_pods = with_columns_evaluated_once(
        scheduled_pods.where(may_contain_key("pod_labels", VM_LABEL)),
        vm_name=label_value("pod_labels", VM_LABEL),
    )
    vm_pods = materialize(candidate_pods.where("vm_name <> ''"), "machine-pods")
    sizes = aggregate(
        vm_pods.join(snapshot_dates, [*_CLUSTER_MONTH_KEYS, "usage_date"], "semi"),
        [*_VM_MONTH_KEYS, "usage_date AS snapshot_date"],
        node="max(node)",
        request_cores="sum(cpu_request_hours) / 24",
        request_memory_gib="sum(memory_request_hours) / 24",
    )
    mounts = aggregate(
        with_columns(volumes, usage_month=USAGE_MONTH),
        [*_PROJECT_MONTH_KEYS, "pod", "claim"],
    )
    vm_mounts = aggregate(vm_pods, [*_VM_MONTH_KEYS, "pod"]).join(
        mounts, [*_PROJECT_MONTH_KEYS, "pod"]
    )
    claims = aggregate(vm_mounts, _VM_MONTH_KEYS, claims=collect_sorted_set("claim"))
    return with_columns(
        sizes.join(claims, _VM_MONTH_KEYS, "left"), claims="coalesce(claims, array())"
    )


def machine_totals(
    vm_versions: DataFrame,
    pods: DataFrame,
    cost_sources: DataFrame,
    rate_card: DataFrame,
    vm_costs: DataFrame,
    claim_costs: DataFrame,
    overhead: DataFrame,
) -> DataFrame:
    """Compute monthly costs per VM: direct charges, allocated project overhead, pod usage and storage."""
    weighted_pods = with_columns(
        with_source_settings(pods, cost_sources, "by_memory"),
        vm_name=_VM_NAME_EXPR,
        weight=ALLOCATION_WEIGHT,
    )
    usage = aggregate(
        weighted_pods.where("vm_name IS NOT NULL"),
        _VM_DAY_KEYS,
        **sum_measures("weight", *COMPUTE_METRICS.values()),
    )
    overhead_rates = aggregate(
        union_all(
            [
                select_columns(weighted_pods, *PROJECT_DAY_KEYS, "weight"),
                select_columns(overhead, *PROJECT_DAY_KEYS, "distributed_cost"),
            ]
        ),
        PROJECT_DAY_KEYS,
        overhead_per_weight="try_divide(sum(distributed_cost), sum(weight))",
    )
    usage_with_overhead = usage.join(
        hint_shuffle_join(overhead_rates), PROJECT_DAY_KEYS
    )
    daily_costs = union_all(
        [
            select_columns(vm_versions, *_VM_DAY_KEYS, is_reported="true"),
            select_columns(vm_costs, *_VM_DAY_KEYS, machine_cost="cost"),
            select_columns(
                usage_with_overhead,
                *_VM_DAY_KEYS,
                overhead_cost="weight * overhead_per_weight",
            ),
            select_columns(
                with_plain_rates(usage, rate_card, COMPUTE_METRICS),
                *_VM_DAY_KEYS,
                usage_cost=f"rate * {switch('metric', COMPUTE_METRICS)}",
            ),
        ]
    )
    claims = hint_shuffle_join(_get_vm_claims(vm_versions))
    storage_costs = with_columns(claim_costs, usage_month=USAGE_MONTH).join(
        claims, [*_PROJECT_MONTH_KEYS, "claim"]
    )
    cost_columns = ["machine_cost", "overhead_cost", "usage_cost", "storage_cost"]
    monthly_costs = aggregate(
        union_all(
            [
                with_columns(daily_costs, usage_month=USAGE_MONTH),
                select_columns(storage_costs, *_VM_MONTH_KEYS, storage_cost="cost"),
            ]
        ),
        _VM_MONTH_KEYS,
        is_reported="max(is_reported)",
        **{column: zero_snapped_sum(zero_if_null(column)) for column in cost_columns},
    )
    return select_columns(
        monthly_costs.where("is_reported"),
        *_VM_MONTH_KEYS,
        *cost_columns,
        total_cost=snap_to_zero(" + ".join(cost_columns)),
    )
