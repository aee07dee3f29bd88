"""GPU usage and cost for dedicated devices and Multi-Instance GPU (MIG) slices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.functions.dates import DAYS_IN_MONTH, USAGE_MONTH, utc_day
from spendloom.functions.frames import (
    aggregate,
    with_columns,
    max_measures,
    select_columns,
    hint_shuffle_join,
    collect_sorted_set,
    sum_measures,
    texts,
    zero_snapped_sum_measures,
    union_all,
)
from spendloom.functions.sql import (
    EPSILON,
    zero_if_null,
    case_when,
    literal,
    text,
    zero_snapped_sum,
    parse_unsigned_int,
)
from spendloom.operators.cluster_usage import CLUSTER_DAY_KEYS, NODE_DAY_KEYS
from spendloom.operators.projects import GPU_UNALLOCATED
from spendloom.operators.rates import with_rates

# Maximum number of MIG slices supported by each GPU model.
MAX_SLICES_BY_MODEL = {
    "A30": 4,
    "A100": 7,
    "H100": 7,
    "H200": 7,
    "B200": 7,
    "RTX PRO 6000": 4,
    "RTX PRO 5000": 2,
}

# Idle GPUs are detected from this vendor's node labels and priced at its rates.
IDLE_VENDOR = "nvidia"

GB_PER_MIB = 0.001048576

_GPU_METRICS = ["gpu_cost_per_month"]
_MODE_EXPR = "IF(profile IS NULL, 'dedicated', 'MIG')"
_PROFILE_PATTERN = literal(r"\A([0-9]+)g\.([0-9]+)gb\z")


def _normalize_model_name(column: str) -> str:
    return text(f"trim(regexp_replace({column}, '[^A-Za-z0-9]+', ' '))")


def _extract_profile_number(group_index: int, data_type: str) -> str:
    return f"try_cast(regexp_extract(lower(trim(profile)), {_PROFILE_PATTERN}, {group_index}) AS {data_type})"


def aggregate_daily_gpu_usage(gpu_usage: DataFrame) -> DataFrame:
    """Sum uptime hours by day, pod and device or slice. Slices of unknown models are treated as dedicated devices."""
    keys = [*NODE_DAY_KEYS, "namespace", "pod", "gpu_uuid"]
    readings = with_columns(
        gpu_usage,
        usage_date=utc_day("interval_start"),
        **texts(
            "node",
            "namespace",
            "pod",
            "gpu_uuid",
            "gpu_vendor_name",
            "mig_instance_id",
            "mig_profile",
        ),
    )
    reported_usage = aggregate(
        readings,
        [*keys, "mig_instance_id", "gpu_vendor_name", "gpu_model_name", "mig_profile"],
        uptime_hours=f"sum({zero_if_null('gpu_pod_uptime')}) / 3600",
    )
    max_slices_expr = case_when(
        (f"contains(upper(model), '{name}')", str(count))
        for name, count in MAX_SLICES_BY_MODEL.items()
    )
    normalized_usage = select_columns(
        reported_usage,
        *keys,
        "uptime_hours",
        vendor="IF(gpu_vendor_name = 'nvidia_com_gpu', 'nvidia', gpu_vendor_name)",
        model=_normalize_model_name("gpu_model_name"),
        max_slices=f"IF(mig_profile IS NULL, NULL, {max_slices_expr})",
        profile="IF(max_slices IS NULL, NULL, mig_profile)",
        slices=_extract_profile_number(1, "int"),
        slice_memory_mib=f"try_multiply({_extract_profile_number(2, 'bigint')}, 1024)",
        mig_instance_id="IF(max_slices IS NULL, NULL, mig_instance_id)",
    )
    attribute_aggs = max_measures(
        "vendor", "model", "profile", "slices", "max_slices", "slice_memory_mib"
    )
    return aggregate(
        normalized_usage,
        [*keys, "mig_instance_id"],
        **attribute_aggs,
        **sum_measures("uptime_hours"),
    )


def _apply_gpu_rates(daily_usage: DataFrame, rate_card: DataFrame) -> DataFrame:
    usage_with_rates = with_rates(
        daily_usage,
        rate_card,
        _GPU_METRICS,
        key_fits="startswith(vendor, rate_key)",
        value="model",
    )
    cost_expr = (
        f"rate / {DAYS_IN_MONTH} * uptime_hours / 24 * coalesce(slices / max_slices, 1)"
    )
    return with_columns(usage_with_rates.where("rate IS NOT NULL"), cost=cost_expr)


def compute_usage_costs(
    daily_usage: DataFrame, rate_card: DataFrame, *extra_keys: str
) -> DataFrame:
    """Prorate each GPU model's monthly rate by the project's uptime and the fraction of the device it used."""
    keys = [
        "source_id",
        "usage_date",
        "namespace",
        "node",
        "model",
        "cost_type",
        "metric",
        "rate_key AS tag_key",
    ]
    return aggregate(
        _apply_gpu_rates(daily_usage, rate_card),
        [*keys, *extra_keys],
        **zero_snapped_sum_measures("uptime_hours", "cost"),
    )


def compute_daily_device_costs(
    daily_usage: DataFrame, rate_card: DataFrame
) -> DataFrame:
    """Compute uptime hours and cost by day, project and device or slice. Usage without a rate is kept at zero cost."""
    device_keys = [
        *NODE_DAY_KEYS,
        "namespace",
        "vendor",
        "model",
        "gpu_uuid",
        "mig_instance_id",
        "profile",
    ]
    return aggregate(
        union_all(
            [
                daily_usage,
                select_columns(
                    _apply_gpu_rates(daily_usage, rate_card), *device_keys, "cost"
                ),
            ]
        ),
        device_keys,
        gpu_mode=_MODE_EXPR,
        **max_measures("slices", "max_slices"),
        **zero_snapped_sum_measures("uptime_hours"),
        cost=zero_snapped_sum(zero_if_null("cost")),
        usage_month=USAGE_MONTH,
    )


def compute_idle_costs(
    daily_usage: DataFrame, labels: DataFrame, rate_card: DataFrame
) -> DataFrame:
    """Compute the cost of each node's unused slice-hours, deriving capacity from its labels and their running hours."""
    gpu_nodes = select_columns(
        labels.where("kind = 'node' AND label_set['nvidia_com_gpu_present'] = 'True'"),
        *CLUSTER_DAY_KEYS,
        "entity AS node",
        "running_hours",
        devices=parse_unsigned_int("label_set['nvidia_com_gpu_count']"),
        model=_normalize_model_name("label_set['nvidia_com_gpu_product']"),
        counts_slices="lower(trim(label_set['nvidia_com_mig_strategy'])) <=> 'single'",
    )
    node_usage = aggregate(
        daily_usage,
        NODE_DAY_KEYS,
        max_slices="max(max_slices)",
        used_hours="sum(uptime_hours * coalesce(slices, 1))",
    )
    idle_capacity = select_columns(
        gpu_nodes.join(hint_shuffle_join(node_usage), NODE_DAY_KEYS, "left"),
        *NODE_DAY_KEYS,
        "model",
        device_slices="coalesce(max_slices, 1)",
        idle_slice_hours=f"running_hours * devices * IF(counts_slices, 1, device_slices) - {zero_if_null('used_hours')}",
    ).where(f"idle_slice_hours > {EPSILON}")
    idle_with_rates = with_rates(
        idle_capacity,
        rate_card,
        _GPU_METRICS,
        key_fits=f"rate_key = '{IDLE_VENDOR}'",
        value="model",
    )
    return select_columns(
        idle_with_rates.where("rate IS NOT NULL"),
        *NODE_DAY_KEYS,
        "cost_type",
        "metric",
        namespace=literal(GPU_UNALLOCATED),
        model="model",
        idle_slice_hours="idle_slice_hours",
        cost=f"rate * idle_slice_hours / ({DAYS_IN_MONTH} * 24 * device_slices)",
    )


def aggregate_monthly_gpu_usage(daily_usage: DataFrame) -> DataFrame:
    """Aggregate device, MIG instance and project counts and uptime hours by month, node, model and mode."""
    return aggregate(
        daily_usage,
        [
            "source_id",
            f"{USAGE_MONTH} AS usage_month",
            "node",
            "vendor",
            "model",
            f"{_MODE_EXPR} AS gpu_mode",
        ],
        device_count="count(DISTINCT gpu_uuid)",
        instance_count="count(DISTINCT mig_instance_id)",
        project_count="count(DISTINCT namespace)",
        **zero_snapped_sum_measures("uptime_hours"),
        profiles=collect_sorted_set("IF(slices IS NULL, NULL, lower(trim(profile)))"),
        slice_memory_gb=f"max(slice_memory_mib) * {GB_PER_MIB}D",
    )


def aggregate_monthly_mig_profiles(daily_usage: DataFrame) -> DataFrame:
    """Aggregate MIG instance count, size and uptime by month, node, model and profile, excluding unparseable profiles."""
    return aggregate(
        daily_usage.where("slices IS NOT NULL"),
        [
            "source_id",
            f"{USAGE_MONTH} AS usage_month",
            "node",
            "vendor",
            "model",
            "lower(trim(profile)) AS profile",
        ],
        **max_measures("slices", "max_slices"),
        memory_gib="max(slice_memory_mib) / 1024",
        instance_count="count(DISTINCT gpu_uuid, mig_instance_id)",
        **zero_snapped_sum_measures("uptime_hours"),
    )
