"""Queries for effective rates and individual charge types."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators import pricing, rates
from spendloom.plans.cost_model import CostModel
from spendloom.queries import LAST_USAGE_DAY
from spendloom.sources.inputs import Inputs


def _build_cost_model(spark: SparkSession, data_dir: str) -> CostModel:
    return CostModel(Inputs(spark, data_dir), reuse=False)


def effective_rates(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 1, 1),
    end_date: date = LAST_USAGE_DAY,
) -> DataFrame:
    """Return the plain, tag and default rates from the effective price list for each source and month."""
    monthly_rates = rates.expand_rates_by_month(
        rates.build_rate_periods(Inputs(spark, data_dir)["cost_sources"]),
        start_date,
        end_date,
    )
    return monthly_rates.select(
        "source_id",
        "usage_month",
        "metric",
        "cost_type",
        "rate_kind",
        "tag_key",
        "tag_value",
        "rate",
        "list_name",
    )


def cluster_usage_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price CPU, memory and storage usage, including idle capacity, at the plain (untagged) rates."""
    return _build_cost_model(spark, data_dir).usage_costs


def node_cluster_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate monthly and hourly node, core and cluster charges to projects by share of capacity."""
    return _build_cost_model(spark, data_dir).node_and_cluster_costs


def claim_monthly_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate plain and label-based monthly claim rates by day and split them across a project's volume claims."""
    return _build_cost_model(spark, data_dir).claim_costs.drop("metric", "tag_value")


def tag_usage_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price CPU, memory and storage usage by label value, falling back to the key's default rate."""
    return pricing.sum_charges_by_label(
        _build_cost_model(spark, data_dir).label_usage_costs
    )


def node_tag_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate label-based node charges to projects, assigning the remainder to idle capacity."""
    return _build_cost_model(spark, data_dir).node_label_costs


def project_tag_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each project's monthly fee, based on its namespace labels, across the nodes it uses."""
    return _build_cost_model(spark, data_dir).project_label_costs.drop("metric")


def vm_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price virtual machines per hour, month, core-hour and core-month at plain and label-based rates."""
    return _build_cost_model(spark, data_dir).virtual_machine_costs.drop("tag_value")


def gpu_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each project's GPU time at the GPU model's monthly rate, scaled to the slice in use."""
    return _build_cost_model(spark, data_dir).gpu_used_costs.drop("metric")


def gpu_unallocated_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost of idle GPU slices on each node."""
    return _build_cost_model(spark, data_dir).gpu_idle_costs.drop("metric")
