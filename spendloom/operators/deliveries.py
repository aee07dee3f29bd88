"""Classification of report files and deduplication of deliveries that cover the same period."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.functions import csv_text
from spendloom.functions.frames import (
    aggregate,
    with_columns,
    with_columns_evaluated_once,
    select_columns,
    with_group_totals,
)
from spendloom.functions.sql import array_literal, case_when, literal, is_in, switch

# Required columns in each provider's billing export.
REQUIRED_COLUMNS = {
    "AWS": [
        "lineitem_usagestartdate",
        "lineitem_usageaccountid",
        "lineitem_lineitemtype",
        "lineitem_productcode",
        "lineitem_resourceid",
        "lineitem_usageamount",
        "lineitem_unblendedrate",
        "lineitem_unblendedcost",
        "lineitem_blendedcost",
        "lineitem_currencycode",
    ],
    "Azure": [
        "date",
        "subscriptionid",
        "metercategory",
        "unitofmeasure",
        "quantity",
        "costinbillingcurrency",
        "tags",
        "resourceid",
        "billingcurrencycode",
        "resourcegroup",
    ],
    "GCP": [
        "usage_start_time",
        "invoice_month",
        "billing_account_id",
        "project_id",
        "service_id",
        "sku_id",
        "cost_type",
        "cost",
        "currency",
        "credits",
        "usage_amount_in_pricing_units",
    ],
}

# Alternative column names used by Azure exports.
COLUMN_ALIASES = {
    "resourceid": "instancename",
    "billingcurrencycode": "billingcurrency",
    "resourcegroup": "resourcegroupname",
}

# The columns, besides interval_start, that identify each cluster report type; the first matching type is used.
REPORT_TYPE_COLUMNS = {
    "storage": [
        "namespace",
        "pod",
        "persistentvolumeclaim",
        "persistentvolume",
        "persistentvolumeclaim_usage_byte_seconds",
        "persistentvolume_labels",
    ],
    "pod": [
        "namespace",
        "pod",
        "node",
        "pod_usage_cpu_core_seconds",
        "pod_usage_memory_byte_seconds",
        "pod_labels",
    ],
    "node_labels": ["node", "node_labels"],
    "namespace_labels": ["namespace", "namespace_labels"],
    "vm": ["namespace", "node", "vm_name", "vm_uptime_total_seconds", "vm_labels"],
    "gpu": ["namespace", "node", "pod", "gpu_uuid", "gpu_pod_uptime"],
}

# Deduplication keys: deliveries with the same key are versions of the same bill or report.
BILL_KEYS = ["source_id", "billing_month"]
CLUSTER_REPORT_KEYS = ["source_id", "report_type", "report_day"]

IS_CLUSTER_REPORT = "report_type <> 'unknown' AND report_day IS NOT NULL"

_FILE_COLUMNS = [
    "file_id",
    "source_id",
    "provider_type",
    "manifest_id",
    "manifest_created_at",
]


def _missing_columns_expr(columns: list[str]) -> str:
    """Build a SQL array of the `columns` missing from the normalized header `names`, allowing for aliases."""

    def name_if_missing_expr(column: str) -> str:
        accepted_names = sorted(
            {
                csv_text.loose_name(column),
                csv_text.loose_name(COLUMN_ALIASES.get(column, column)),
            }
        )
        return f"IF(arrays_overlap(names, {array_literal(accepted_names)}), NULL, {literal(column)})"

    return f"array_compact(array({', '.join(map(name_if_missing_expr, columns))}))"


def describe_cloud_files(report_files: DataFrame) -> DataFrame:
    """Return metadata for each cloud billing file, including required columns missing from its header."""
    bills = report_files.where(is_in("provider_type", REQUIRED_COLUMNS))
    missing_expr = switch(
        "provider_type",
        {
            provider: _missing_columns_expr(columns)
            for provider, columns in REQUIRED_COLUMNS.items()
        },
    )
    with_header = with_columns_evaluated_once(
        bills, names=csv_text.normalize_column_names(csv_text.parse_header("content"))
    )
    return select_columns(
        with_header, *_FILE_COLUMNS, "billing_month", missing_columns=missing_expr
    )


def describe_cluster_files(report_files: DataFrame) -> DataFrame:
    """Return metadata for each cluster file, including the report type inferred from its header."""
    report_type_cases = (
        (
            f"size(array_except({array_literal(['interval_start', *columns])}, header)) = 0",
            literal(report_type),
        )
        for report_type, columns in REPORT_TYPE_COLUMNS.items()
    )
    return select_columns(
        with_columns_evaluated_once(
            report_files.where("provider_type = 'Cluster'"),
            header=csv_text.parse_header("content"),
        ),
        *_FILE_COLUMNS,
        "report_day",
        report_month="trunc(report_day, 'month')",
        report_hours="coalesce(report_hours, 0)",
        report_type=case_when(report_type_cases, "'unknown'"),
        column_count="size(header)",
    )


def keep_newest_bills(files: DataFrame) -> DataFrame:
    """Flag the cloud files in each bill's latest manifest as `kept`, since every delivery is a full snapshot."""
    with_selected_manifest = with_group_totals(
        files,
        BILL_KEYS,
        winner="max(struct(manifest_created_at, manifest_id)).manifest_id",
    )
    return with_columns(with_selected_manifest, kept="manifest_id = winner").drop(
        "winner"
    )


def keep_fullest_reports(files: DataFrame) -> DataFrame:
    """Flag the cluster files in each daily report's delivery with the most hours as `kept`; ties use the earliest."""
    selected_manifest_expr = (
        "min(struct(-report_hours, manifest_created_at, manifest_id)).manifest_id"
    )
    with_selected_manifest = with_group_totals(
        files, CLUSTER_REPORT_KEYS, winner=selected_manifest_expr
    )
    return with_columns(
        with_selected_manifest, kept=f"{IS_CLUSTER_REPORT} AND manifest_id = winner"
    ).drop("winner")


def _file_count_exprs() -> dict[str, str]:
    return {"kept_files": "count_if(kept)", "dropped_files": "count_if(NOT kept)"}


def summarize_bill_deliveries(flagged_files: DataFrame) -> DataFrame:
    """Return each bill's current manifest and the number of files and manifests it supersedes."""
    return aggregate(
        flagged_files,
        BILL_KEYS,
        manifest_id="max(manifest_id) FILTER (WHERE kept)",
        **_file_count_exprs(),
        dropped_manifests="count(DISTINCT manifest_id) - 1",
    )


def summarize_report_deliveries(flagged_files: DataFrame) -> DataFrame:
    """Return each cluster report's selected manifest, its hours, and the counts of kept and dropped files."""
    return aggregate(
        flagged_files.where(IS_CLUSTER_REPORT),
        CLUSTER_REPORT_KEYS,
        manifest_id="max(manifest_id) FILTER (WHERE kept)",
        report_hours="max(report_hours)",
        **_file_count_exprs(),
    )
