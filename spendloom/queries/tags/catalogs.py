"""Catalogs of the tag and label values in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators import tag_catalog
from spendloom.operators.tag_register import TagRegistry
from spendloom.plans import tables, tags
from spendloom.queries import prepare_scratch_run
from spendloom.sources.inputs import Inputs


def cloud_tag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values of each enabled tag and each cost category per cloud account and month."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    tags.refresh_cloud_tag_values(inputs, warehouse)
    return tag_catalog.collect_values_by_key(warehouse.read(tables.CLOUD_TAG_VALUES))


def cluster_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values of each enabled pod and volume label per project, node and month."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    tags.refresh_cluster_label_values(inputs, warehouse)
    label_values = warehouse.read(tables.CLUSTER_LABEL_VALUES)
    return tag_catalog.collect_values_by_key(
        label_values.select(
            "source_id",
            "usage_month",
            "kind",
            "namespace",
            "node",
            "tag_key",
            "tag_value",
        )
    )


def tag_value_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag value's source count and the accounts, projects and nodes that use it."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    tags.refresh_value_index(inputs, warehouse)
    return tag_catalog.build_value_index(warehouse.read(tables.TAG_VALUE_LOCATIONS))


def tag_key_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tag keys available for reporting, merging child keys and their values into the parent key."""
    inputs = Inputs(spark, data_dir)
    return tag_catalog.build_key_listing(
        tag_catalog.get_distinct_tag_values(*tags.values_in_use(inputs)),
        TagRegistry(inputs["tag_keys"]),
    )


def tag_value_search(
    spark: SparkSession, data_dir: str, search_term: str = "prod"
) -> DataFrame:
    """Return the tag values containing `search_term`, ranking prefix matches first."""
    return tag_catalog.search_values(
        tag_catalog.get_distinct_tag_values(
            *tags.values_in_use(Inputs(spark, data_dir))
        ),
        search_term,
    )


def label_set_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stable SHA-256 hash and usage record count for each distinct pod label set."""
    return tag_catalog.label_set_hashes(Inputs(spark, data_dir)["pod_usage"])
