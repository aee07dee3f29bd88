"""Cost and usage reports."""

from spendloom.queries.reports.cloud_reports import (
    report_cost_categories,
    report_costs_by_tag,
    report_currency_conversion,
    report_filtered_costs,
    report_instance_types,
    report_nested_costs,
    report_period_delta,
    report_ranked_account_page,
    report_top_with_others,
)
from spendloom.queries.reports.cluster_reports import (
    report_capacity,
    report_efficiency,
    report_gpus,
    report_mig_profiles,
    report_project_costs,
    report_virtual_machines,
    report_vm_tags,
    report_volumes,
)
from spendloom.queries.reports.requests import (
    report_compute_waste,
    report_cost_explorer,
    report_org_unit_drilldown,
    report_request,
    report_scope_pick_lists,
)

__all__ = [
    "report_capacity",
    "report_compute_waste",
    "report_cost_categories",
    "report_cost_explorer",
    "report_costs_by_tag",
    "report_currency_conversion",
    "report_efficiency",
    "report_filtered_costs",
    "report_gpus",
    "report_instance_types",
    "report_mig_profiles",
    "report_nested_costs",
    "report_org_unit_drilldown",
    "report_period_delta",
    "report_project_costs",
    "report_ranked_account_page",
    "report_request",
    "report_scope_pick_lists",
    "report_top_with_others",
    "report_virtual_machines",
    "report_vm_tags",
    "report_volumes",
]
