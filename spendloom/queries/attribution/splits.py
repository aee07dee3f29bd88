"""Allocation of cloud line item costs to cluster projects by node, volume, tag and network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators.cost_shares import attribute_costs
from spendloom.plans.attribution import Attribution
from spendloom.sources.inputs import Inputs

_ATTRIBUTION_KEYS = [
    "provider_type",
    "cloud_source_id",
    "cluster_source_id",
    "usage_date",
]


def _build_resource_attribution(spark: SparkSession, data_dir: str) -> Attribution:
    return Attribution(Inputs(spark, data_dir), by_tags=False)


def cloud_node_cost_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each node's daily instance cost to its projects and idle capacity by share of node capacity."""
    lines, shares = _build_resource_attribution(spark, data_dir).gather(
        "resource_lines", "node_shares"
    )
    attributed = attribute_costs(
        lines, shares, ["node", "namespace", "fraction"], ["cost"]
    )
    return attributed.select(
        *_ATTRIBUTION_KEYS, "node", "namespace", "fraction", "cost"
    )


def cloud_volume_cost_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each disk's daily cost to projects by volume size, with the remainder as unattributed storage."""
    lines, shares = _build_resource_attribution(spark, data_dir).gather(
        "resource_lines", "volume_shares"
    )
    attributed = attribute_costs(
        lines, shares, ["match_key", "namespace", "fraction"], ["cost"]
    )
    return attributed.withColumnRenamed("match_key", "resource").select(
        *_ATTRIBUTION_KEYS, "resource", "namespace", "fraction", "cost"
    )


def cloud_tag_cost_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the cost of tagged services evenly across the clusters and projects matched by label or name."""
    lines, shares = Attribution(Inputs(spark, data_dir)).gather(
        "tag_lines", "tag_shares"
    )
    attributed = attribute_costs(lines, shares, ["namespace", "data_source"], ["cost"])
    return attributed.select(*_ATTRIBUTION_KEYS, "namespace", "data_source", "cost")


def cloud_network_unattributed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data transfer usage and cost per cluster node and direction."""
    lines, shares = _build_resource_attribution(spark, data_dir).gather(
        "resource_lines", "network_shares"
    )
    attributed = attribute_costs(
        lines, shares, ["node", "direction", "namespace"], ["quantity", "cost"]
    )
    return attributed.withColumnRenamed("quantity", "gigabytes").select(
        *_ATTRIBUTION_KEYS, "node", "direction", "namespace", "gigabytes", "cost"
    )
