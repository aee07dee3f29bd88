"""Definitions of the warehouse tables that the jobs maintain."""

from __future__ import annotations

from spendloom.operators.cloud_lines import LINE_ITEM_TABLES, CLOUDS
from spendloom.operators.deliveries import REPORT_TYPE_COLUMNS
from spendloom.operators.rollups import (
    AWS_ROLLUPS,
    AZURE_ROLLUPS,
    CLOUD_ON_CLUSTER_ROLLUPS,
    CLUSTER_ROLLUPS,
    GCP_ROLLUPS,
    OVERHEAD_ROLLUPS,
)
from spendloom.sources.schemas import LINE_TABLE_SCHEMAS
from spendloom.sources.warehouse import Table

ALL_TABLES: list[Table] = []


def _register_table(name: str, *partition_by: str) -> Table:
    ALL_TABLES.append(Table(name, partition_by))
    return ALL_TABLES[-1]


def _register_daily_table(name: str, *source_columns: str) -> Table:
    """Register a daily aggregate table partitioned by source, month and day."""
    return _register_table(name, *source_columns, "usage_month", "usage_date")


def _register_bill_table(name: str, provider: str) -> Table:
    """Register a line item table. A GCP bill can span several invoices, so GCP is also partitioned by invoice month."""
    return _register_table(
        name,
        "source_id",
        *(["invoice_month"] if provider == "GCP" else []),
        "billing_month",
    )


# Delivered files: the contents of current files and the status of every file.
BILL_FILES = _register_table("files/bills", "source_id", "billing_month")
BILL_FILE_STATUS = _register_table("files/bill_status", "billing_month")
REPORT_FILES = _register_table("files/cluster_reports", "source_id", "report_month")
REPORT_FILE_STATUS = _register_table("files/cluster_report_status", "report_month")

# Line items ingested from delivered files, by provider type or cluster report type.
BILL_LOADS = _register_table("landed/bill_loads", "billing_month")
BILL_MANIFESTS = _register_table("landed/bill_manifests", "billing_month")
BILL_LINES = {
    cloud: _register_bill_table(f"landed/{LINE_ITEM_TABLES[cloud]}", cloud)
    for cloud in CLOUDS
}
DAILY_BILL_LINES = {
    cloud: _register_bill_table(f"landed/{LINE_ITEM_TABLES[cloud]}_daily", cloud)
    for cloud in CLOUDS
}
REPORT_LOADS = _register_table("landed/cluster_report_loads", "report_month")
REPORT_MANIFESTS = _register_table("landed/cluster_report_manifests", "report_month")
REPORT_LINES = {
    report_type: _register_table(
        f"landed/{report_type}_lines", "source_id", "report_month"
    )
    for report_type in REPORT_TYPE_COLUMNS
}
DAILY_REPORT_LINES = {
    report_type: _register_table(
        f"landed/{report_type}_lines_daily", "source_id", "report_month"
    )
    for report_type in REPORT_TYPE_COLUMNS
}

# Warehouse copies of the input tables.
LINE_COPIES = {
    name: _register_table(f"copies/{name}", "source_id", "stored_month")
    for name in LINE_TABLE_SCHEMAS
}
COPIES = {
    **LINE_COPIES,
    **{
        name: _register_table(f"copies/{name}", "source_id")
        for name in ("report_files", "org_units")
    },
}

CLOUD_SUMMARIES = {
    "AWS": _register_table("summaries/aws_daily", "source_id", "usage_month"),
    "Azure": _register_table("summaries/azure_daily", "source_id", "usage_month"),
    "GCP": _register_table("summaries/gcp_daily", "source_id", "invoice_month"),
}
AWS_CATEGORIES = _register_table(
    "summaries/aws_daily_by_category", "source_id", "usage_month"
)
AWS_INSTANCES = _register_table("summaries/aws_instances", "source_id", "usage_month")
ACCOUNT_COSTS = _register_table("summaries/account_costs", "source_id", "usage_month")
SERVICE_COSTS = _register_daily_table(
    "summaries/service_costs", "provider_type", "source_id"
)
TAGGED_AMOUNTS = _register_table("summaries/tagged_amounts", "source_id", "usage_month")

# The cluster fact table is stored in two parts, so that pricing never rewrites usage.
CLUSTER_USAGE = _register_daily_table("cluster_facts/usage", "source_id")
CLUSTER_COSTS = _register_table("cluster_facts/costs", "source_id", "usage_month")
CLUSTER_LABEL_COSTS = _register_table(
    "summaries/cluster_costs_by_labels", "source_id", "usage_month"
)
VIRTUAL_MACHINES = _register_table(
    "summaries/virtual_machines", "source_id", "usage_month"
)
GPU_DEVICES = _register_table("summaries/gpu_devices", "source_id", "usage_month")

# Pricing inputs other than the usage rows, stored so that pricing never rereads the raw line items.
DAILY_NODES = _register_table("cluster_facts/nodes", "source_id", "usage_month")
DAILY_LABELS = _register_table("cluster_facts/labels", "source_id", "usage_month")
DAILY_VMS = _register_table(
    "cluster_facts/virtual_machines", "source_id", "usage_month"
)
DAILY_GPUS = _register_table("cluster_facts/gpus", "source_id", "usage_month")
CLOUD_SPEND = _register_table("cluster_facts/cloud_spend", "source_id", "usage_month")

# Shared cost distribution settings.
POOL_SWITCHES = _register_table("settings/pool_switches", "rate_type")
PLATFORM_PATTERNS = _register_table("settings/platform_patterns", "cost_group")

CLOUD_ON_CLUSTER = {
    cloud: _register_daily_table(
        f"summaries/{cloud.lower()}_on_cluster", "cloud_source_id", "cluster_source_id"
    )
    for cloud in CLOUDS
}
_CLOUD_MONTH = ("provider_type", "usage_month", "cloud_source_id")
ALL_CLOUDS_ON_CLUSTER = _register_table(
    "summaries/all_clouds_on_cluster", *_CLOUD_MONTH
)
TAGGED_CLOUDS_ON_CLUSTER = _register_table(
    "summaries/all_clouds_on_cluster_by_tags", *_CLOUD_MONTH
)

# Each rollup is a separate logical table, stored in its family's `rollup_name=<name>` partition.
ROLLUPS = {
    family.name: _register_table(
        f"rollups/{family.name}",
        "rollup_name",
        "invoice_month" if family is GCP_ROLLUPS else "usage_month",
        "cloud_source_id" if family is CLOUD_ON_CLUSTER_ROLLUPS else "source_id",
    )
    for family in (
        AWS_ROLLUPS,
        AZURE_ROLLUPS,
        GCP_ROLLUPS,
        CLUSTER_ROLLUPS,
        OVERHEAD_ROLLUPS,
        CLOUD_ON_CLUSTER_ROLLUPS,
    )
}

NODES = _register_table("dimensions/nodes", "source_id")
INVENTORY = _register_table("dimensions/inventory", "source_id")
HOSTED_CLUSTERS = _register_table("dimensions/hosted_clusters", "provider_type")
CLOUD_RESOURCES = _register_table("dimensions/cloud_resources", "cloud_source_id")
CLUSTER_NAMES = _register_table("dimensions/cluster_names", "cluster_source_id")
ORG_TREE = _register_table("dimensions/org_tree", "source_id")

# Incremental update state: arrivals already seen, and the days that a started run has yet to refresh.
ARRIVALS = _register_table("runs/arrivals", "landed_month")
PENDING_DAYS = _register_table("runs/due_days", "job")

TAG_KEYS = _register_table("tags/keys", "provider_type")
CATEGORY_KEYS = _register_table("tags/category_keys", "provider_type")
CLOUD_TAG_VALUES = _register_table("tags/cloud_values", "provider_type", "usage_month")
CLUSTER_LABEL_VALUES = _register_table("tags/cluster_values", "kind", "usage_month")
ATTRIBUTED_TAG_VALUES = _register_table(
    "tags/attributed_values", "provider_type", "usage_month"
)
TAG_VALUE_LOCATIONS = _register_table("tags/value_places", "provider_type")

ACCOUNT_OWNERS = _register_table("metering/account_owners", "provider_type")
METERING_RUNS = _register_table("metering/runs", "usage_month")
METERING_PROGRESS = _register_table("metering/progress")

# Result tables maintained by streaming queries, each backed by a table of partial aggregates.
LIVE_AWS_LINES = _register_table("live/aws_daily_lines", "usage_month", "usage_date")
LIVE_PROJECT_USAGE = _register_table(
    "live/project_daily_usage", "usage_month", "usage_date"
)
LIVE_INVOICE_CROSSOVER = _register_table(
    "live/invoice_crossover", "source_id", "invoice_month"
)
STREAM_PARTIALS = {
    result: _register_table(f"{result.name}_partials", *result.partition_by, "slot")
    for result in (LIVE_AWS_LINES, LIVE_PROJECT_USAGE, LIVE_INVOICE_CROSSOVER)
}
