"""Ingestion of records from delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.dates import utc_day
from spendloom.functions.frames import (
    aggregate,
    max_measures,
    select_columns,
    sum_measures,
    zero_snapped_sum_measures,
    union_all,
)
from spendloom.functions.labels import format_labels, parse_labels
from spendloom.functions.sql import zero_if_null, literal, zero_snapped_sum
from spendloom.operators import deliveries
from spendloom.operators.report_records import (
    extract_cluster_lines,
    aggregate_lines_by_day,
)
from spendloom.plans import landing, tables
from spendloom.plans.cloud_processing import process_cloud_sources
from spendloom.queries import prepare_scratch_run
from spendloom.sources.warehouse import Warehouse

# Primary metric column for each cluster report type.
_PRIMARY_METRIC_COLUMNS = {
    "pod": "pod_usage_cpu_core_seconds",
    "storage": "persistentvolumeclaim_usage_byte_seconds",
    "vm": "vm_uptime_total_seconds",
    "gpu": "gpu_pod_uptime",
}


def _labels_json_to_text(json_expr: str) -> str:
    return format_labels(parse_labels(json_expr))


def _land_in_scratch_warehouse(
    spark: SparkSession, data_dir: str, provider: str
) -> Warehouse:
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    landing.land_bills(inputs, warehouse, providers=[provider])
    return warehouse


def aws_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the current AWS bills and return line items aggregated by day, resource, tags and cost category."""
    lines = select_columns(
        _land_in_scratch_warehouse(spark, data_dir, "AWS").read(
            tables.DAILY_BILL_LINES["AWS"]
        ),
        "source_id",
        "billing_month",
        "usage_date",
        account_id="lineitem_usageaccountid",
        resource_id="lineitem_resourceid",
        product_code="lineitem_productcode",
        line_type="lineitem_lineitemtype",
        tags=_labels_json_to_text("resourcetags"),
        cost_category=_labels_json_to_text("costcategory"),
        line_count="line_count",
        usage_amount="lineitem_usageamount",
        unblended_cost="lineitem_unblendedcost",
        unblended_rate="lineitem_unblendedrate",
    )
    return _aggregate_by_dimensions(
        lines,
        **sum_measures("line_count"),
        **zero_snapped_sum_measures("usage_amount", "unblended_cost"),
        **max_measures("unblended_rate"),
    )


def azure_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the current Azure bills and return every loaded line item."""
    return select_columns(
        _land_in_scratch_warehouse(spark, data_dir, "Azure").read(
            tables.BILL_LINES["Azure"]
        ),
        "source_id",
        "billing_month",
        usage_date=utc_day("usage_time"),
        subscription_id="subscriptionid",
        resource_group="resourcegroup",
        resource_id="resourceid",
        meter_category="metercategory",
        currency="billingcurrencycode",
        quantity="quantity",
        cost="costinbillingcurrency",
        tags=_labels_json_to_text("tags"),
    )


def gcp_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the current GCP bills and return line items aggregated by invoice month, day, SKU, resource and labels."""
    lines = select_columns(
        _land_in_scratch_warehouse(spark, data_dir, "GCP").read(
            tables.DAILY_BILL_LINES["GCP"]
        ),
        "source_id",
        "invoice_month",
        "usage_date",
        "billing_account_id",
        "project_id",
        "service_id",
        "sku_id",
        "cost_type",
        region="location_region",
        resource_name="resource_name",
        labels=_labels_json_to_text("labels"),
        line_count="line_count",
        usage_amount="usage_amount_in_pricing_units",
        cost="cost",
        credit_amount="credit_amount",
    )
    return _aggregate_by_dimensions(
        lines,
        **sum_measures("line_count"),
        **zero_snapped_sum_measures("usage_amount", "cost", "credit_amount"),
    )


def cluster_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the selected cluster reports and return record counts by outcome and a control total per report."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    landing.land_cluster_reports(inputs, warehouse)
    loaded_reports = (
        select_columns(
            warehouse.read(table),
            "source_id",
            "report_day",
            "first_time",
            "last_time",
            report_type=literal(report_type),
            reading=_PRIMARY_METRIC_COLUMNS.get(report_type, "0D"),
        )
        for report_type, table in tables.DAILY_REPORT_LINES.items()
    )
    return aggregate(
        union_all(
            [warehouse.read(tables.REPORT_LOADS, "status = 'loaded'"), *loaded_reports]
        ),
        deliveries.CLUSTER_REPORT_KEYS,
        bad_records="sum(malformed_records)",
        **sum_measures("anomalous_records", "landed_records"),
        first_interval="min(first_time)",
        last_interval="max(last_time)",
        total=zero_snapped_sum(zero_if_null("reading")),
    )


def pod_report_daily_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the selected pod reports to one row per day, pod and label set, with effective usage."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    files = inputs["report_files"]
    pod_reports = landing.REPORT_LEDGER.review(warehouse, files).where(
        "report_type = 'pod'"
    )
    lines = select_columns(
        aggregate_lines_by_day(
            extract_cluster_lines(
                landing.get_pending_records(pod_reports, files, "Cluster"), "pod"
            ),
            "interval_start",
        ),
        "source_id",
        "usage_date",
        "namespace",
        "node",
        "pod",
        "line_count",
        "node_role",
        labels=_labels_json_to_text("pod_labels"),
        cpu_usage_seconds="pod_usage_cpu_core_seconds",
        cpu_request_seconds="pod_request_cpu_core_seconds",
        cpu_effective_seconds="pod_effective_cpu_core_seconds",
        memory_effective_byte_seconds="pod_effective_memory_byte_seconds",
    )
    seconds_columns = (name for name in lines.columns if name.endswith("_seconds"))
    return _aggregate_by_dimensions(
        lines,
        **sum_measures("line_count"),
        **zero_snapped_sum_measures(*seconds_columns),
        **max_measures("node_role"),
    )


def cloud_source_processing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all cloud bills from file ingestion through rollups and return metrics for each completed manifest."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    process_cloud_sources(inputs, warehouse)
    return warehouse.read(tables.BILL_MANIFESTS, "state = 'complete'").select(
        "source_id",
        "billing_month",
        "manifest_id",
        "rejected_files",
        "line_count",
        "first_day",
        "last_day",
        "cost",
        "markup_cost",
    )


def _aggregate_by_dimensions(lines: DataFrame, **measures: str) -> DataFrame:
    """Aggregate the measures, grouping by all other columns."""
    return aggregate(
        lines, [name for name in lines.columns if name not in measures], **measures
    )
