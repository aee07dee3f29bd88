"""Queries that match cloud resources and tags to clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.frames import aggregate
from spendloom.operators import tag_matching
from spendloom.operators.resource_matching import RESOURCE_DAY_KEYS
from spendloom.plans import attribution as jobs
from spendloom.plans.attribution import Attribution
from spendloom.queries import prepare_scratch_run
from spendloom.sources.inputs import Inputs


def _build_resource_attribution(spark: SparkSession, data_dir: str) -> Attribution:
    return Attribution(Inputs(spark, data_dir), by_tags=False)


def cluster_infrastructure_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each cluster to the cloud sources that host it by matching its nodes to billed resources."""
    return jobs.refresh_hosted_clusters(*prepare_scratch_run(spark, data_dir))


def cloud_resource_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes or volumes matched to each billed resource per day."""
    matches = _build_resource_attribution(spark, data_dir).matches
    return matches.select(
        "provider_type",
        "cloud_source_id",
        "usage_date",
        "resource",
        "cluster_source_id",
        "kind",
        "target",
        "line_count",
    )


def cloud_cluster_matched_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cloud tags that match a label or a project, node or cluster name in a cluster hosted on their source."""
    plan = Attribution(Inputs(spark, data_dir))
    return tag_matching.find_matched_tags(
        *plan.gather("billed", "asked_tokens", "hosted", "offered_tokens")
    )


def cloud_disk_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capacity of each cloud disk backing cluster volumes, where it can be inferred from line items."""
    matches = _build_resource_attribution(spark, data_dir).matches
    return aggregate(
        matches.where("capacity_gib IS NOT NULL"), [*RESOURCE_DAY_KEYS, "capacity_gib"]
    )
