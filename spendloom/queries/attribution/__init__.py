"""Cloud-to-cluster cost attribution: matching, the four allocation methods, and summaries."""

from spendloom.queries.attribution.matches import (
    cloud_cluster_matched_tags,
    cloud_disk_capacity,
    cloud_resource_match,
    cluster_infrastructure_map,
)
from spendloom.queries.attribution.splits import (
    cloud_network_unattributed,
    cloud_node_cost_split,
    cloud_tag_cost_split,
    cloud_volume_cost_split,
)
from spendloom.queries.attribution.summaries import (
    all_clouds_on_cluster_summary,
    aws_on_cluster_summary,
    azure_on_cluster_summary,
    cloud_on_cluster_tag_costs,
    cloud_on_cluster_tag_summary,
    cluster_infrastructure_costs,
    gcp_on_cluster_summary,
)

__all__ = [
    "all_clouds_on_cluster_summary",
    "aws_on_cluster_summary",
    "azure_on_cluster_summary",
    "cloud_cluster_matched_tags",
    "cloud_disk_capacity",
    "cloud_network_unattributed",
    "cloud_node_cost_split",
    "cloud_on_cluster_tag_costs",
    "cloud_on_cluster_tag_summary",
    "cloud_resource_match",
    "cloud_tag_cost_split",
    "cloud_volume_cost_split",
    "cluster_infrastructure_costs",
    "cluster_infrastructure_map",
    "gcp_on_cluster_summary",
]
