"""Reports on cluster capacity utilization and project request efficiency."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.functions.dates import USAGE_MONTH
from spendloom.functions.frames import (
    aggregate,
    with_columns,
    join_null_safe,
    max_measures,
    select_columns,
    sum_measures,
    zero_snapped_sum_measures,
    union_all,
)
from spendloom.functions.sql import (
    zero_if_null,
    round_half_up,
    snap_to_zero,
    switch,
    zero_snapped_sum,
)
from spendloom.operators.cluster_usage import (
    ALLOCATED_HOUR_COLUMNS,
    CAPACITY_HOUR_COLUMNS,
    NODE_DAY_KEYS,
    PROJECT_NODE_DAY_KEYS,
    POD_HOUR_COLUMNS,
)
from spendloom.operators.pricing import COMPUTE_METRICS
from spendloom.operators.rates import with_plain_rates

_CAPACITY_DENOMINATOR = "IF(capacity_hours > 0, capacity_hours, 1)"

# Measures derived from the summed usage_hours, request_hours and capacity_hours of one resource.
UNUSED_MEASURES = {
    "capacity_unused": snap_to_zero(
        "greatest(capacity_hours - greatest(usage_hours, request_hours), 0D)"
    ),
    "request_unused": snap_to_zero("greatest(request_hours - usage_hours, 0D)"),
    "capacity_unused_percent": f"100 * capacity_unused / {_CAPACITY_DENOMINATOR}",
    "request_unused_percent": f"100 * request_unused / {_CAPACITY_DENOMINATOR}",
}


def efficiency_exprs(cost_expr: str) -> dict[str, str]:
    """Build expressions for summed usage_hours as a percentage of request_hours, and the cost of unused requests."""
    unused_hours = snap_to_zero("request_hours - usage_hours")
    return {
        "efficiency_percent": f"IF(request_hours = 0, 0, bigint({round_half_up('100 * usage_hours / request_hours')}))",
        "wasted_cost": f"IF(request_hours = 0, 0D, greatest(0D, {cost_expr} * {unused_hours} / request_hours))",
    }


def _unpivot_resources_expr(
    measures: list[str], **extra_columns: tuple[str, str]
) -> str:
    """Build a `stack` that unpivots `<measure>_hours` and the `extra_columns` pairs into 'cpu' and 'memory' rows."""
    column_pairs = {
        **{
            f"{measure}_hours": (f"cpu_{measure}_hours", f"memory_{measure}_hours")
            for measure in measures
        },
        **extra_columns,
    }
    cpu_columns, memory_columns = (
        ", ".join(columns) for columns in zip(*column_pairs.values())
    )
    return f"stack(2, 'cpu', {cpu_columns}, 'memory', {memory_columns}) AS (resource, {', '.join(column_pairs)})"


def build_capacity_report(nodes: DataFrame) -> DataFrame:
    """Roll `aggregate_daily_nodes` up to monthly usage, requests and unused capacity per node and cluster (null node)."""
    monthly_usage = aggregate(
        nodes,
        ["source_id", f"{USAGE_MONTH} AS usage_month", "node"],
        **sum_measures(*POD_HOUR_COLUMNS, *CAPACITY_HOUR_COLUMNS),
        **max_measures("cpu_cores", "memory_gib"),
    )
    unpivot_expr = _unpivot_resources_expr(
        ["usage", "request", "limit", "capacity"],
        capacity_count=("cpu_cores", "memory_gib"),
    )
    rollup = aggregate(
        with_columns(
            select_columns(
                monthly_usage, "source_id", "usage_month", "node", unpivot_expr
            ),
            node="explode(array(node, NULL))",
        ),
        ["source_id", "usage_month", "resource", "node"],
        **zero_snapped_sum_measures(
            "usage_hours",
            "request_hours",
            "limit_hours",
            "capacity_hours",
            "capacity_count",
        ),
    )
    return select_columns(rollup, "*", **UNUSED_MEASURES)


def build_efficiency_report(pods: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Compute each project's monthly usage as a percentage of its requests, and the cost of unused requests."""
    monthly_usage = aggregate(
        pods.where("node IS NOT NULL"),
        ["source_id", f"{USAGE_MONTH} AS usage_date", "namespace"],
        **sum_measures(*ALLOCATED_HOUR_COLUMNS),
    )
    keys = ["source_id", "usage_date AS usage_month", "namespace"]
    costs = select_columns(
        with_plain_rates(monthly_usage, rate_card, COMPUTE_METRICS),
        *keys,
        resource="split_part(metric, '_', 1)",
        cost=f"rate * {switch('metric', COMPUTE_METRICS)}",
    )
    resource_totals = aggregate(
        union_all(
            [
                select_columns(
                    monthly_usage, *keys, _unpivot_resources_expr(["usage", "request"])
                ),
                costs,
            ]
        ),
        ["source_id", "usage_month", "namespace", "resource"],
        **zero_snapped_sum_measures("usage_hours", "request_hours"),
        delta_hours=zero_snapped_sum("usage_hours - request_hours"),
        cost=zero_snapped_sum(zero_if_null("cost")),
    )
    return with_columns(resource_totals, **efficiency_exprs("cost"))


def with_capacity_and_cost(
    pods: DataFrame, nodes: DataFrame, costs: DataFrame
) -> DataFrame:
    """Enrich pod rows with the node's total daily capacity and the project's CPU and memory costs on that node.

    Cloud spend is included in full in both the CPU cost and the memory cost.
    """
    cost_aggs = {
        f"{resource}_cost": f"sum(raw_cost + markup_cost + {resource}_cost)"
        for resource in ("cpu", "memory")
    }
    pods_with_capacity = pods.join(
        nodes.select(*NODE_DAY_KEYS, *CAPACITY_HOUR_COLUMNS), NODE_DAY_KEYS, "left"
    )
    return join_null_safe(
        pods_with_capacity,
        aggregate(costs.where("node IS NOT NULL"), PROJECT_NODE_DAY_KEYS, **cost_aggs),
        PROJECT_NODE_DAY_KEYS,
        "left",
    )


def build_volume_report(storage: DataFrame) -> DataFrame:
    """Report each volume claim's monthly capacity, and its usage, request and unused request in GiB-months."""
    monthly_usage = aggregate(
        storage.where("claim IS NOT NULL"),
        ["source_id", f"{USAGE_MONTH} AS usage_month", "namespace", "claim"],
        **max_measures("storageclass", "capacity_gib"),
        **zero_snapped_sum_measures("usage_gib_months", "request_gib_months"),
    )
    return select_columns(
        monthly_usage,
        "*",
        request_unused=snap_to_zero(
            "greatest(request_gib_months - usage_gib_months, 0D)"
        ),
        request_unused_percent="coalesce(100 * try_divide(request_unused, request_gib_months), 0D)",
    )
