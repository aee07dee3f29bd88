"""Cluster queries: daily usage and capacity, nodes, projects, GPUs and virtual machines."""

from spendloom.queries.clusters.inventory import (
    cluster_node_topology,
    cost_group_listing,
    topology_inventory_upsert,
    vm_attributes_from_pods,
)
from spendloom.queries.clusters.usage import (
    cluster_daily_capacity,
    cluster_pod_daily_summary,
    cluster_storage_daily_summary,
    cluster_summary_refresh,
    cluster_unallocated_capacity,
    gpu_daily_usage,
)

__all__ = [
    "cluster_daily_capacity",
    "cluster_node_topology",
    "cluster_pod_daily_summary",
    "cluster_storage_daily_summary",
    "cluster_summary_refresh",
    "cluster_unallocated_capacity",
    "cost_group_listing",
    "gpu_daily_usage",
    "topology_inventory_upsert",
    "vm_attributes_from_pods",
]
