"""Queries that materialize each family of report tables and read back the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.frames import aggregate, zero_snapped_sum_measures
from spendloom.operators.cloud_lines import read_line_items
from spendloom.operators.cloud_summaries import build_aws_resource_daily
from spendloom.operators.rollups import CLOUD_ON_CLUSTER_ROLLUPS, CLUSTER_ROLLUPS
from spendloom.plans import tables
from spendloom.plans.attribution import (
    COMMON_COLUMNS,
    Attribution,
    store_attributed_rollups,
)
from spendloom.plans.cloud_summaries import (
    CLOUD_ROLLUPS,
    store_rollups,
    build_daily_summary,
)
from spendloom.plans.cost_model import (
    GPU_TABLES,
    CostModel,
    store_cluster_rollups,
    store_gpu_devices,
)
from spendloom.queries import prepare_scratch_run


def _materialize_cloud_rollups(
    spark: SparkSession, data_dir: str, provider: str
) -> DataFrame:
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    family = CLOUD_ROLLUPS[provider]
    line_items = read_line_items(inputs, [provider])
    daily_summary = (
        build_aws_resource_daily(line_items, inputs["cost_sources"])
        if provider == "AWS"
        else build_daily_summary(inputs, provider, line_items)
    )
    store_rollups(warehouse, family, daily_summary)
    return warehouse.read(tables.ROLLUPS[family.name])


def aws_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ten AWS report tables covering cost, compute, storage, network and database."""
    return _materialize_cloud_rollups(spark, data_dir, "AWS").select(
        "rollup_name",
        "source_id",
        "usage_date",
        "account_id",
        "service",
        "product_family",
        "region",
        "availability_zone",
        "instance_type",
        "usage_amount",
        "unblended_cost",
        "amortized_cost",
        "markup_cost",
        "resource_count",
    )


def azure_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the eight Azure report tables."""
    return _materialize_cloud_rollups(spark, data_dir, "Azure").select(
        "rollup_name",
        "source_id",
        "usage_date",
        "account_id",
        "service",
        "region",
        "instance_type",
        "usage_amount",
        "cost",
        "markup_cost",
        "currency",
    )


def gcp_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fourteen GCP report tables, each keyed by invoice month."""
    return _materialize_cloud_rollups(spark, data_dir, "GCP").select(
        "rollup_name",
        "source_id",
        "invoice_month",
        "usage_date",
        "account_id",
        "project_id",
        "region",
        "service",
        "instance_type",
        "usage_amount",
        "cost",
        "credit_amount",
        "markup_cost",
    )


def cluster_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cluster cost, pod, network and volume report tables."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    store_cluster_rollups(CostModel(inputs), warehouse)
    return warehouse.read(tables.ROLLUPS[CLUSTER_ROLLUPS.name]).select(
        "rollup_name",
        "source_id",
        "usage_date",
        "namespace",
        "node",
        "claim",
        "storageclass",
        "total_cost",
        "cpu_usage_hours",
        "cpu_request_hours",
        "memory_usage_hours",
        "memory_request_hours",
        "data_in_gb",
        "data_out_gb",
        "usage_gib_months",
        "request_gib_months",
    )


def cloud_on_cluster_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report tables for cloud spend attributed to each cluster, summed across its cloud sources."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    store_attributed_rollups(Attribution(inputs, columns=COMMON_COLUMNS), warehouse)
    group_keys = [
        "rollup_name",
        "provider_type",
        "cluster_source_id",
        "usage_date",
        "account_id",
        "region",
        "service",
        "instance_type",
    ]
    return aggregate(
        warehouse.read(tables.ROLLUPS[CLOUD_ON_CLUSTER_ROLLUPS.name]),
        group_keys,
        **zero_snapped_sum_measures("cost", "markup_cost"),
    )


def gpu_device_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the GPU report table: hours and cost per day, project and device or slice, including unpriced usage."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    store_gpu_devices(CostModel(inputs, reuse=GPU_TABLES), warehouse)
    return warehouse.read(tables.GPU_DEVICES).drop("usage_month")
