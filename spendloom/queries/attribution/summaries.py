"""Summaries of attributed cloud spend, per provider and across providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.frames import (
    aggregate,
    with_columns,
    max_measures,
    zero_snapped_sum_measures,
)
from spendloom.functions.sql import zero_snapped_sum
from spendloom.operators import tag_catalog
from spendloom.operators.cost_shares import attribute_costs
from spendloom.operators.reports.selection import group_label_expr
from spendloom.operators.source_terms import with_source_settings
from spendloom.plans import attribution as jobs
from spendloom.plans import tables
from spendloom.plans.attribution import Attribution
from spendloom.plans.cost_model import refresh_infrastructure_costs
from spendloom.queries import prepare_scratch_run
from spendloom.sources.inputs import Inputs

_ATTRIBUTION_KEYS = [
    "provider_type",
    "cloud_source_id",
    "cluster_source_id",
    "usage_date",
]


def _aggregate_stored_attribution(
    spark: SparkSession, data_dir: str, provider: str, keys: list[str], **measures: str
) -> DataFrame:
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    jobs.refresh_cloud_on_cluster(inputs, warehouse, provider)
    attributed = warehouse.read(tables.CLOUD_ON_CLUSTER[provider])
    return aggregate(
        attributed,
        ["cloud_source_id", "cluster_source_id", "usage_date", *keys],
        **measures,
    )


def aws_on_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AWS unblended, blended, amortized and markup cost per cluster project, match type and account."""
    measures = {
        "unblended_cost": zero_snapped_sum("cost"),
        **zero_snapped_sum_measures("blended_cost", "amortized_cost", "markup_cost"),
    }
    return _aggregate_stored_attribution(
        spark, data_dir, "AWS", ["namespace", "match_type", "account_id"], **measures
    )


def azure_on_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Azure spend per cluster project, match type, subscription and service."""
    measures = {
        **zero_snapped_sum_measures("cost", "markup_cost"),
        **max_measures("currency"),
    }
    return _aggregate_stored_attribution(
        spark,
        data_dir,
        "Azure",
        ["namespace", "match_type", "account_id", "service"],
        **measures,
    )


def gcp_on_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GCP spend and credits per usage date, invoice month, cluster project, match type and GCP project."""
    measures = zero_snapped_sum_measures("cost", "credit_amount", "markup_cost")
    return _aggregate_stored_attribution(
        spark,
        data_dir,
        "GCP",
        ["invoice_month", "namespace", "match_type", "project_id"],
        **measures,
    )


def all_clouds_on_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily attributed spend for AWS, Azure and GCP in a single table."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    jobs.refresh_all_clouds_on_cluster(inputs, warehouse)
    return warehouse.read(tables.ALL_CLOUDS_ON_CLUSTER).select(
        *_ATTRIBUTION_KEYS,
        "namespace",
        "account_id",
        "service",
        "region",
        "instance_type",
        "product_family",
        "unit",
        "cost",
        "markup_cost",
    )


def cluster_infrastructure_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attributed cloud spend as stored in the cluster fact table, with the cluster's own markup."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    refresh_infrastructure_costs(inputs, warehouse)
    return warehouse.read(tables.CLUSTER_COSTS).select(
        "source_id",
        "usage_date",
        "namespace",
        "node",
        "raw_cost",
        "markup_cost",
        "data_in_gb",
        "data_out_gb",
    )


def cloud_on_cluster_tag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag and cost category values on each cluster project's cloud spend, per month."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    jobs.store_attributed_tags(
        Attribution(inputs, columns=["categories_json"]), warehouse
    )
    return tag_catalog.collect_values_by_key(
        warehouse.read(tables.ATTRIBUTED_TAG_VALUES)
    )


def cloud_on_cluster_tag_costs(
    spark: SparkSession, data_dir: str, tag_key: str = "environment"
) -> DataFrame:
    """Return monthly cloud spend in dollars per cluster project and `tag_key` value, including markup and net of credits."""
    inputs = Inputs(spark, data_dir)
    lines, shares = Attribution(inputs).gather("lines_with_tags", "shares")
    lines_with_tag_value = with_columns(
        lines, tag_value=group_label_expr(f"tag:{tag_key}")
    )
    attributed = attribute_costs(
        lines_with_tag_value,
        shares,
        ["namespace", "tag_value"],
        ["cost", "credit_amount"],
    )
    return aggregate(
        with_source_settings(
            attributed,
            inputs["cost_sources"],
            "markup",
            "per_dollar",
            source="cloud_source_id",
        ),
        ["provider_type", "cluster_source_id", "usage_month", "namespace", "tag_value"],
        total_cost=zero_snapped_sum(
            "(cost * (1 + markup) + credit_amount) / per_dollar"
        ),
    )
