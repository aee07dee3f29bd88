"""Cluster cost model queries: rates, individual charges, totals and shared cost distribution."""

from spendloom.queries.pricing.charges import (
    claim_monthly_costs,
    cluster_usage_costs,
    effective_rates,
    gpu_costs,
    gpu_unallocated_costs,
    node_cluster_costs,
    node_tag_costs,
    project_tag_costs,
    tag_usage_costs,
    vm_costs,
)
from spendloom.queries.pricing.distributions import (
    gpu_cost_distribution,
    overhead_settings_redistribution,
    platform_worker_distribution,
    unattributed_cost_distribution,
)
from spendloom.queries.pricing.totals import (
    cluster_cost_model_run,
    cluster_costs_by_labels,
    cluster_costs_by_rate,
    cluster_costs_by_rate_name,
    vm_cost_summary,
)

__all__ = [
    "claim_monthly_costs",
    "cluster_cost_model_run",
    "cluster_costs_by_labels",
    "cluster_costs_by_rate",
    "cluster_costs_by_rate_name",
    "cluster_usage_costs",
    "effective_rates",
    "gpu_cost_distribution",
    "gpu_costs",
    "gpu_unallocated_costs",
    "node_cluster_costs",
    "node_tag_costs",
    "overhead_settings_redistribution",
    "platform_worker_distribution",
    "project_tag_costs",
    "tag_usage_costs",
    "unattributed_cost_distribution",
    "vm_cost_summary",
    "vm_costs",
]
