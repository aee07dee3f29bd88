"""Inventory of cluster nodes, projects, volumes and virtual machines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators import cluster_usage, virtual_machines
from spendloom.operators.projects import CostGroupRule, cost_groups
from spendloom.plans import cluster_days, tables
from spendloom.queries import prepare_scratch_run
from spendloom.sources.inputs import Inputs

COST_GROUP_RULES = (
    CostGroupRule("%-billing-%", "Finance"),
    CostGroupRule("%-ledger-%", "Finance"),
    CostGroupRule("log-%", "Operations"),
    CostGroupRule("%-monitoring", "Operations"),
    CostGroupRule("amber-%", "Operations"),
)


def cluster_node_topology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the node dimension: instance ID, size, role, architecture and when each node was seen."""
    return cluster_days.refresh_nodes(*prepare_scratch_run(spark, data_dir))


def topology_inventory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return the inventory of cluster projects, cluster volumes and GCP project-service-region combinations."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    cluster_days.refresh_inventory(inputs, warehouse)
    return warehouse.read(tables.INVENTORY)


def cost_group_listing(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[CostGroupRule] = COST_GROUP_RULES,
) -> DataFrame:
    """List each project with its clusters and the cost group of the first rule that matches its name."""
    inputs = Inputs(spark, data_dir)
    return cost_groups(inputs["pod_usage"], inputs["cost_sources"], rules)


def vm_attributes_from_pods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each virtual machine's node, resource requests and volume claims per month from its pods alone."""
    inputs = Inputs(spark, data_dir)
    pods = cluster_usage.aggregate_daily_pod_usage(
        inputs["pod_usage"], "pod", "pod_labels"
    )
    return virtual_machines.infer_vms_from_pods(
        pods, cluster_usage.aggregate_daily_volume_usage(inputs["storage_usage"])
    )
