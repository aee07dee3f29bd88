"""Queries that distribute shared and idle costs to user projects."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.frames import aggregate, zero_snapped_sum_measures
from spendloom.functions.sql import zero_snapped_sum
from spendloom.operators.cluster_usage import PROJECT_DAY_KEYS
from spendloom.operators.distribution import DISTRIBUTED_TOTAL, POOL_AMOUNTS
from spendloom.plans import cost_model, tables
from spendloom.plans.cluster_days import store_daily_cluster_tables
from spendloom.plans.cost_model import GPU_TABLES, CostModel
from spendloom.plans.shared import run_in_parallel
from spendloom.queries import TODAY, prepare_scratch_run
from spendloom.sources.inputs import Inputs

_DISTRIBUTION_COLUMNS = [
    "source_id",
    "usage_date",
    "rate_type",
    "namespace",
    "distributed_cost",
]

# SQL predicates that select the sources for which each cost pool is enabled.
_IS_PRICED = "coalesce(size(price_lists), 0) > 0"
POOL_CONDITIONS = {
    "platform": _IS_PRICED,
    "worker": _IS_PRICED,
    "storage": f"NOT {_IS_PRICED} OR distribution = 'memory'",
    "network": f"NOT {_IS_PRICED} OR distribution = 'memory'",
    "gpu": f"{_IS_PRICED} AND distribution = 'memory'",
}


def gpu_cost_distribution(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Distribute idle GPU costs for completed months to the projects that used each node's GPUs."""
    distributed_costs = CostModel(
        Inputs(spark, data_dir), reuse=GPU_TABLES
    ).distributed_gpus(as_of)
    return distributed_costs.select(
        "source_id", "usage_date", "node", "namespace", "distributed_cost"
    )


def platform_worker_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute platform costs and idle worker costs to user projects in proportion to usage."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    cost_model.distribute_overhead(inputs, warehouse)
    return warehouse.read(tables.CLUSTER_COSTS).select(*_DISTRIBUTION_COLUMNS)


def unattributed_cost_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute unattributed cloud storage and network costs to user projects in proportion to usage."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    cost_model.distribute_unattributed(inputs, warehouse)
    return warehouse.read(tables.CLUSTER_COSTS).select(*_DISTRIBUTION_COLUMNS)


def overhead_settings_redistribution(
    spark: SparkSession,
    data_dir: str,
    as_of: date = TODAY,
    platform_patterns: Sequence[str] = ("log-agents", "%-gateway-%"),
    pool_conditions: Mapping[str, str] = POOL_CONDITIONS,
) -> DataFrame:
    """Redistribute stored overhead using new settings and return each project's daily cost and pool allocations."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    model = CostModel(inputs, warehouse=warehouse)
    run_in_parallel(
        spark,
        lambda: store_daily_cluster_tables(model.clusters, warehouse),
        lambda: cost_model.store_cost_facts(model, warehouse, as_of),
    )
    cost_model.redistribute(
        inputs,
        warehouse,
        as_of,
        platform_patterns=platform_patterns,
        pools=pool_conditions,
    )
    return aggregate(
        warehouse.read(tables.CLUSTER_COSTS),
        PROJECT_DAY_KEYS,
        **zero_snapped_sum_measures("total_cost"),
        **{
            name: zero_snapped_sum(amount_expr)
            for name, amount_expr in POOL_AMOUNTS.items()
        },
        distributed_total=DISTRIBUTED_TOTAL,
    )
