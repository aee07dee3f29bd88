"""Daily usage and capacity of clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.frames import aggregate
from spendloom.functions.sql import zero_if_null, zero_snapped_sum
from spendloom.operators import cluster_usage, gpus, topology
from spendloom.plans import cluster_days
from spendloom.plans.cluster_days import DailyClusterUsage
from spendloom.queries import prepare_scratch_run
from spendloom.sources.inputs import Inputs
from spendloom.sources.scratch import materialize


def cluster_pod_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return core-hours and GiB-hours per day, project, node and label set. Pods inherit node and namespace labels."""
    return DailyClusterUsage(Inputs(spark, data_dir), reuse=False).pod_summary.select(
        "source_id",
        "usage_date",
        "namespace",
        "node",
        "labels",
        *cluster_usage.POD_HOUR_COLUMNS,
        "resource_id",
        "category",
    )


def cluster_storage_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume capacity, request and usage in GiB-months per day, claim and mounting node."""
    return DailyClusterUsage(
        Inputs(spark, data_dir), reuse=False
    ).storage_summary.select(
        "source_id",
        "usage_date",
        "namespace",
        "node",
        "claim",
        "volume",
        "storageclass",
        "labels",
        "capacity_gib",
        "capacity_gib_months",
        "request_gib_months",
        "usage_gib_months",
    )


def cluster_daily_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's daily size and capacity, joined with its cluster's total capacity."""
    daily_nodes = cluster_usage.aggregate_daily_nodes(
        Inputs(spark, data_dir)["pod_usage"]
    )
    node_capacity = materialize(
        daily_nodes.drop(*cluster_usage.POD_HOUR_COLUMNS), "nodes"
    )
    return node_capacity.join(
        cluster_usage.aggregate_cluster_capacity(node_capacity),
        cluster_usage.CLUSTER_DAY_KEYS,
    ).select(
        "source_id",
        "usage_date",
        "node",
        "cpu_cores",
        "memory_gib",
        "cpu_capacity_hours",
        "memory_capacity_hours",
        "cluster_cpu_capacity_hours",
        "cluster_memory_capacity_hours",
    )


def cluster_unallocated_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's daily unallocated capacity, assigned to the platform or worker pseudo-project."""
    inputs = Inputs(spark, data_dir)
    node_roles = topology.build_node_topology(
        topology.collect_node_role_signals(
            inputs["pod_usage"], inputs["cluster_labels"]
        )
    )
    return cluster_usage.compute_unallocated_capacity(
        cluster_usage.with_idle_project(
            cluster_usage.aggregate_daily_nodes(inputs["pod_usage"]), node_roles
        )
    )


def cluster_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write usage rows to the cluster fact table and return control totals per source, day and row kind."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir, map_tags=False)
    cluster_days.refresh_cluster_usage(inputs, warehouse)
    return aggregate(
        cluster_days.read_cluster_facts(warehouse),
        ["source_id", "usage_date", "row_kind"],
        row_count="count(*)",
        namespace_count="count(DISTINCT namespace)",
        node_count="count(DISTINCT node)",
        labelled_rows="count_if(labels <> '')",
        **{
            name: zero_snapped_sum(zero_if_null(name))
            for name in (
                "cpu_effective_hours",
                "memory_effective_hours",
                "usage_gib_months",
            )
        },
    )


def gpu_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GPU hours per day, pod and device or slice, with normalized model names and slice sizes."""
    return gpus.aggregate_daily_gpu_usage(Inputs(spark, data_dir)["gpu_usage"])
