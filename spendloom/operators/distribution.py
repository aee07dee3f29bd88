"""Distribution of shared and idle costs to projects in proportion to their usage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from spendloom.functions.dates import month_start
from spendloom.functions.frames import (
    aggregate,
    with_columns,
    select_columns,
    hint_shuffle_join,
    union_all,
)
from spendloom.functions.sql import EPSILON, any_of, case_when, literal, snap_to_zero
from spendloom.operators.cluster_usage import (
    CLUSTER_DAY_KEYS,
    NODE_DAY_KEYS,
    PROJECT_DAY_KEYS,
    ALLOCATION_WEIGHT,
)
from spendloom.operators.projects import (
    IS_SYSTEM,
    NETWORK_UNATTRIBUTED,
    PLATFORM_GROUP,
    PLATFORM_UNALLOCATED,
    STORAGE_UNATTRIBUTED,
    WORKER_UNALLOCATED,
    CostGroupRule,
)
from spendloom.operators.source_terms import with_source_settings

# The rate type under which each pool of shared cost is distributed.
POOLS = {
    "platform": "platform_distributed",
    "worker": "worker_distributed",
    "storage": "unattributed_storage",
    "network": "unattributed_network",
    "gpu": "gpu_distributed",
}
OVERHEAD_POOLS = (POOLS["platform"], POOLS["worker"])
UNATTRIBUTED_POOLS = (POOLS["storage"], POOLS["network"])
GPU_POOL = POOLS["gpu"]

# The part of a fact row's distributed_cost that comes from each pool.
POOL_AMOUNTS = {
    f"{name}_distributed": f"IF(rate_type = '{rate_type}', distributed_cost, 0D)"
    for name, rate_type in POOLS.items()
}

# Aggregate cost of fact rows after distribution. Large amounts cancel out here, hence the wider tolerance.
DISTRIBUTED_TOTAL = snap_to_zero(
    "coalesce(sum(total_cost + distributed_cost), 0D)", tolerance=1e-6
)


@dataclass(frozen=True)
class DistributionConfig:
    """User settings for cost distribution.

    Projects that match any of `platform_patterns` (% is a wildcard) are treated as platform projects.
    `switches` has the columns source_id, rate_type (the pool) and `is_on`; a null source_id sets the default for
    sources without their own row. Pools are enabled by default, and a disabled pool's cost is not distributed.
    """

    platform_patterns: Sequence[str] = ()
    switches: DataFrame | None = None

    @property
    def platform_rules(self) -> list[CostGroupRule]:
        return [
            CostGroupRule(pattern, PLATFORM_GROUP) for pattern in self.platform_patterns
        ]

    @property
    def is_platform(self) -> str:
        return any_of([IS_SYSTEM, *(rule.condition for rule in self.platform_rules)])

    @property
    def members(self) -> dict[str, str]:
        """SQL predicates selecting the namespaces in each usage-based pool, keyed by rate type."""
        return {
            POOLS[
                "platform"
            ]: f"{self.is_platform} OR namespace = '{PLATFORM_UNALLOCATED}'",
            POOLS["worker"]: f"namespace = '{WORKER_UNALLOCATED}'",
            POOLS["storage"]: f"namespace = '{STORAGE_UNATTRIBUTED}'",
            POOLS["network"]: f"namespace = '{NETWORK_UNATTRIBUTED}'",
        }

    def switched_on(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose rate_type is enabled for their source."""
        if self.switches is None:
            return df
        overrides = aggregate(
            self.switches, ["source_id", "rate_type"], own_switch="min(is_on)"
        )
        defaults = aggregate(
            self.switches.where("source_id IS NULL"),
            ["rate_type"],
            general_switch="min(is_on)",
        )
        with_switches = df.join(overrides, ["source_id", "rate_type"], "left").join(
            defaults, "rate_type", "left"
        )
        return with_switches.where("coalesce(own_switch, general_switch, true)").select(
            df.columns
        )


def build_pool_switches(
    cost_sources: DataFrame, conditions: Mapping[str, str]
) -> DataFrame:
    """Build `DistributionConfig.switches` from one SQL predicate on `cost_sources` per named pool.

    The default for unknown sources comes from evaluating each predicate on an all-null row.
    """
    if not conditions or not conditions.keys() <= POOLS.keys():
        raise ValueError(f"name one or more of the pools {list(POOLS)}")
    unknown_source = cost_sources.sparkSession.sql("SELECT bigint(NULL) AS source_id")
    switch_structs = (
        f"struct('{POOLS[name]}' AS rate_type, ({sql}) IS TRUE AS is_on)"
        for name, sql in conditions.items()
    )
    return select_columns(
        union_all([cost_sources, unknown_source]),
        "source_id",
        f"inline(array({', '.join(switch_structs)}))",
    )


def distribute_pools(
    pool_costs: DataFrame, recipients: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Distribute each pool's full cost to the recipients with the same `keys`, in proportion to `weight`.

    `pool_costs` holds the `cost` per rate_type and namespace. Each pool's output rows sum to zero. If the
    recipients have no weight, the pool is not distributed and produces no rows.
    """
    keys = list(keys)
    total_weights = aggregate(recipients, keys, total_weight="sum(weight)").where(
        f"total_weight > {EPSILON}"
    )
    pools = aggregate(pool_costs, [*keys, "rate_type"], pool="sum(cost)").join(
        hint_shuffle_join(total_weights), keys
    )
    output_keys = [*keys, "rate_type", "namespace"]
    adjustments = union_all(
        [
            select_columns(
                pool_costs.join(hint_shuffle_join(total_weights), keys),
                *output_keys,
                amount="-cost",
            ),
            select_columns(
                recipients.join(hint_shuffle_join(pools), keys),
                *output_keys,
                amount="pool * weight / total_weight",
            ),
        ]
    )
    return aggregate(adjustments, output_keys, distributed_cost="sum(amount)").where(
        f"abs(distributed_cost) > {EPSILON}"
    )


def distribute_by_usage(
    costs: DataFrame,
    rate_types: Sequence[str],
    pods: DataFrame,
    cost_sources: DataFrame,
    config: DistributionConfig,
) -> DataFrame:
    """Distribute the pools in `costs` to each day's user projects by effective CPU or memory hours."""
    pool_conditions = {name: config.members[name] for name in rate_types}
    rate_type_expr = case_when(
        (condition, literal(name)) for name, condition in pool_conditions.items()
    )
    pooled = with_columns(costs, rate_type=rate_type_expr).where(
        "rate_type IS NOT NULL"
    )
    pool_costs = aggregate(pooled, [*PROJECT_DAY_KEYS, "rate_type"], cost="sum(cost)")
    user_pods = pods.where(
        f"node IS NOT NULL AND NOT {any_of([config.is_platform, *pool_conditions.values()])}"
    )
    recipients = aggregate(
        with_source_settings(user_pods, cost_sources, "by_memory"),
        PROJECT_DAY_KEYS,
        weight=f"sum({ALLOCATION_WEIGHT})",
    )
    return config.switched_on(
        distribute_pools(pool_costs, recipients, CLUSTER_DAY_KEYS)
    )


def distribute_idle_gpus(
    idle_costs: DataFrame,
    daily_gpu_usage: DataFrame,
    as_of: date,
    config: DistributionConfig,
) -> DataFrame:
    """Distribute each node's idle GPU cost to projects by GPU slice-hours, for months completed before `as_of`."""
    in_completed_month = f"usage_date < {literal(month_start(as_of))}"
    recipients = aggregate(
        daily_gpu_usage.where(in_completed_month),
        [*NODE_DAY_KEYS, "namespace"],
        weight="sum(uptime_hours * coalesce(slices, max_slices, 1))",
    )
    pool_costs = with_columns(
        idle_costs.where(in_completed_month), rate_type=literal(GPU_POOL)
    )
    return config.switched_on(distribute_pools(pool_costs, recipients, NODE_DAY_KEYS))
