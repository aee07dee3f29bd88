"""Tests for the tag registry and the jobs that depend on it."""

from __future__ import annotations

import pytest

from spendloom import Inputs
from spendloom.functions.labels import format_labels
from spendloom.operators.cloud_lines import read_line_items
from spendloom.operators.tag_catalog import collect_values_by_key
from spendloom.operators.tag_register import TagRegistry
from spendloom.plans import cloud_summaries, tables, tag_mapping
from tests.comparing import assert_rows_equal, list_data_files, collect_rows
from tests.rows import utc_timestamp, aws_line, azure_line, utc_date, gcp_line, tag_key

pytestmark = pytest.mark.slow


def test_registry_above_inline_limit_returns_same_tags(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)

    def resolve_tags(registry: TagRegistry):
        mapped_df = registry.with_parent_keys(
            registry.with_tag_set(read_line_items(inputs)), "tag_set"
        )
        return mapped_df.selectExpr(
            "provider_type", "tags_json", format_labels("tag_set")
        )

    assert_rows_equal(
        resolve_tags(TagRegistry(inputs["tag_keys"], inline_limit=3)),
        collect_rows(resolve_tags(TagRegistry(inputs["tag_keys"]))),
    )


def test_repeated_tag_mapping_is_not_transitive_and_skips_sources_without_child_keys(
    inputs_of, warehouse
):
    summary_table = tables.CLOUD_SUMMARIES["Azure"]
    inputs = inputs_of(
        azure_line_items=[
            azure_line(tags={"env": "prod"}),
            azure_line(tags={"tier": "web"}, source_id=77),
        ],
        tag_keys=[
            tag_key("Azure", "env", parent_key="stage"),
            tag_key("Azure", "stage", parent_key="tier"),
            tag_key("Azure", "tier"),
        ],
    )
    cloud_summaries.refresh_summary(inputs, warehouse, "Azure")
    files_before = list_data_files(warehouse, summary_table, "source_id=77")
    for _ in range(2):
        tag_mapping.apply_tag_mapping(inputs, warehouse)
    assert_rows_equal(
        warehouse.read(summary_table).select("tags"), [("stage=prod",), ("tier=web",)]
    )
    assert list_data_files(warehouse, summary_table, "source_id=77") == files_before


def test_tag_key_change_recomputes_only_current_month_for_affected_sources(
    inputs_of, warehouse
):
    def make_line_items(cost: float) -> list[dict]:
        tagged_lines = [
            azure_line(day, cost, tags={"env": "prod"}, source_id=1)
            for day in ("02-29", "03-01")
        ]
        return [*tagged_lines, azure_line("03-01", cost, source_id=2)]

    cloud_summaries.refresh_summary(
        inputs_of(azure_line_items=make_line_items(1.0)), warehouse, "Azure"
    )
    tag_mapping.refresh_tagged_amounts(
        inputs_of(azure_line_items=make_line_items(1.0)), warehouse
    )
    updated_inputs = inputs_of(
        azure_line_items=make_line_items(2.0),
        tag_keys=[
            tag_key(
                "Azure", "env", parent_key="stage", changed_at=utc_timestamp("03-02")
            )
        ],
    )
    scope = tag_mapping.resummarize_after_tag_change(
        updated_inputs, warehouse, utc_date("03-15"), utc_timestamp("03-01")
    )

    assert scope.source_ids == [1]
    for table, cost_column in (
        (tables.CLOUD_SUMMARIES["Azure"], "cost"),
        (tables.TAGGED_AMOUNTS, "amount"),
    ):
        stored_df = warehouse.read(table).selectExpr(
            "source_id", "month(usage_date)", "tags", cost_column
        )
        assert_rows_equal(
            stored_df, [(1, 2, "", 1.0), (1, 3, "stage=prod", 2.0), (2, 3, "", 1.0)]
        )


def test_tag_mapping_merges_matching_rows_and_can_be_extended_or_reverted(
    inputs_of, warehouse
):
    lines = [
        aws_line(
            cost=1.0,
            resourcetags={"env": "prod", "team": "x"},
            lineitem_resourceid="i-b",
        ),
        aws_line(
            cost=2.0,
            resourcetags={"environment": "prod", "team": "x"},
            lineitem_resourceid="i-a",
        ),
    ]

    def remap_summary(**parent_keys: str):
        keys = [
            tag_key("AWS", key, parent_key=parent_keys.get(key))
            for key in ("env", "environment", "team")
        ]
        if not warehouse.exists(tables.CLOUD_SUMMARIES["AWS"]):
            cloud_summaries.refresh_summary(
                inputs_of(aws_line_items=lines, tag_keys=keys), warehouse, "AWS"
            )
        tag_mapping.apply_tag_mapping(inputs_of(tag_keys=keys), warehouse)
        return warehouse.read(tables.CLOUD_SUMMARIES["AWS"]).select(
            "tags", "unblended_cost", "resource_ids"
        )

    assert_rows_equal(
        remap_summary(env="environment"),
        [("environment=prod|team=x", 3.0, ["i-a", "i-b"])],
    )
    assert_rows_equal(
        remap_summary(env="environment", team="owner"),
        [("environment=prod|owner=x", 3.0, ["i-a", "i-b"])],
    )
    assert_rows_equal(
        remap_summary(),
        [("env=prod|team=x", 1.0, ["i-b"]), ("environment=prod|team=x", 2.0, ["i-a"])],
    )


def test_disabled_tag_key_is_removed_from_category_and_instance_tables(
    inputs_of, warehouse
):
    instance_fields = {
        "lineitem_resourceid": "i-1",
        "product_productfamily": "Compute Instance",
    }
    lines = [aws_line("03-01", resourcetags={"env": "prod"}, **instance_fields)]
    initial_inputs = inputs_of(aws_line_items=lines, tag_keys=[tag_key("AWS", "env")])
    cloud_summaries.refresh_aws_categories(initial_inputs, warehouse)
    cloud_summaries.refresh_instances(initial_inputs, warehouse)
    updated_inputs = inputs_of(
        aws_line_items=lines,
        tag_keys=[tag_key("AWS", "env", False, changed_at=utc_timestamp("03-02"))],
    )
    tag_mapping.resummarize_after_tag_change(
        updated_inputs, warehouse, utc_date("03-15"), utc_timestamp("03-01")
    )
    for table in (tables.AWS_CATEGORIES, tables.AWS_INSTANCES):
        assert_rows_equal(warehouse.read(table).select("tags"), [("",)])
