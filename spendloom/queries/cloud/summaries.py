"""Daily and monthly summaries of cloud bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendloom.plans import cloud_summaries, tables
from spendloom.queries import prepare_scratch_run


def _materialize_summary(
    spark: SparkSession, data_dir: str, provider: str
) -> DataFrame:
    inputs, warehouse = prepare_scratch_run(spark, data_dir, map_tags=False)
    cloud_summaries.refresh_summary(inputs, warehouse, provider)
    return warehouse.read(tables.CLOUD_SUMMARIES[provider])


def aws_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AWS usage and cost per day, account, product and enabled tags, with markup and organizational unit."""
    return _materialize_summary(spark, data_dir, "AWS").select(
        "source_id",
        "usage_date",
        "account_id",
        "service",
        "product_family",
        "region",
        "availability_zone",
        "instance_type",
        "unit",
        "tags",
        "usage_amount",
        "unblended_cost",
        "blended_cost",
        "savingsplan_cost",
        "amortized_cost",
        "markup_cost",
        "currency",
        "resource_ids",
        "org_unit_id",
        "account_alias",
    )


def azure_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Azure usage, normalized to single units, and cost per day, subscription, service and enabled tags."""
    return _materialize_summary(spark, data_dir, "Azure").select(
        "source_id",
        "usage_date",
        "account_id",
        "account_name",
        "region",
        "service",
        "instance_type",
        "tags",
        "usage_amount",
        "cost",
        "markup_cost",
        "unit",
        "currency",
        "resource_count",
    )


def gcp_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GCP usage, cost and credits per invoice month and day, including usage dates outside the invoice month."""
    return _materialize_summary(spark, data_dir, "GCP").select(
        "source_id",
        "invoice_month",
        "usage_date",
        "account_id",
        "project_id",
        "service_id",
        "sku_id",
        "region",
        "instance_type",
        "cost_type",
        "tags",
        "project_name",
        "service",
        "sku",
        "unit",
        "currency",
        "usage_amount",
        "cost",
        "credit_amount",
        "markup_cost",
    )


def aws_instance_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each EC2 instance's monthly usage and cost, with its latest name, size and tags."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir, map_tags=False)
    cloud_summaries.refresh_instances(inputs, warehouse)
    return warehouse.read(tables.AWS_INSTANCES).select(
        "source_id",
        "usage_month",
        "resource_id",
        "first_day",
        "last_day",
        "account_id",
        "region",
        "operating_system",
        "usage_amount",
        "unblended_cost",
        "markup_cost",
        "amortized_cost",
        "instance_type",
        "instance_name",
        "vcpu",
        "tags",
    )
