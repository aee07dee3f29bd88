"""Test that cloud summary jobs overwrite only the requested scope."""

from __future__ import annotations

import pytest

from spendloom import Scope
from spendloom.operators.org_units import build_unit_paths
from spendloom.operators.rollups import AWS_ROLLUPS
from spendloom.plans import cloud_summaries, markup, tables
from tests.comparing import assert_rows_equal, list_data_files
from tests.rows import (
    AWS,
    utc_timestamp,
    aws_line,
    azure_line,
    utc_date,
    gcp_line,
    org_row,
    source,
)

pytestmark = pytest.mark.slow


def test_summary_and_rollups_overwrite_only_scoped_sources_and_dates(
    inputs_of, warehouse
):
    def refresh(scope: Scope, *line_items: dict) -> None:
        cloud_summaries.refresh_summary(
            inputs_of(azure_line_items=list(line_items)), warehouse, "Azure", scope
        )
        cloud_summaries.refresh_rollups(warehouse, "Azure", scope)

    refresh(
        Scope(),
        *(
            azure_line(day, source_id=source_id)
            for day in ("02-01", "02-02", "02-03")
            for source_id in (1, 2)
        ),
    )
    refresh(
        Scope([1], utc_date("02-02"), utc_date("02-03")),
        *(azure_line(day, 9.0, source_id=1) for day in ("02-01", "02-02")),
    )

    expected = [(1, 1, 1.0), (1, 2, 9.0), (2, 1, 1.0), (2, 2, 1.0), (2, 3, 1.0)]
    rollup_df = warehouse.read(
        tables.ROLLUPS["azure_rollups"], "rollup_name = 'cost_by_account'"
    )
    for df in (warehouse.read(tables.CLOUD_SUMMARIES["Azure"]), rollup_df):
        assert_rows_equal(
            df.selectExpr("source_id", "day(usage_date)", "cost"), expected
        )


def test_each_rollup_is_readable_from_its_own_partition(spark, inputs_of, warehouse):
    line_items = [
        aws_line(cost=2.0, product_instancetype="m5", lineitem_resourceid=resource_id)
        for resource_id in ("i-a", "i-a", "i-b")
    ]
    cloud_summaries.refresh_summary(
        inputs_of(aws_line_items=[*line_items, aws_line()]), warehouse, "AWS"
    )
    cloud_summaries.refresh_rollups(warehouse, "AWS")

    compute_df = cloud_summaries.read_rollup(warehouse, AWS_ROLLUPS, "compute")
    assert "account_id" not in compute_df.columns
    partition_path = (
        f"{warehouse.path(tables.ROLLUPS[AWS_ROLLUPS.name])}/rollup_name=compute"
    )
    for df in (compute_df, spark.read.parquet(partition_path)):
        assert_rows_equal(
            df.select("instance_type", "unblended_cost", "resource_count"),
            [("m5", 6.0, 2)],
        )


def test_invoice_refresh_preserves_other_invoices_on_same_date(inputs_of, warehouse):
    def make_line_items(cost: float) -> list[dict]:
        return [
            gcp_line("02-01", cost, invoice_month=month)
            for month in ("202401", "202402")
        ]

    cloud_summaries.refresh_summary(
        inputs_of(gcp_line_items=make_line_items(1.0)), warehouse, "GCP"
    )
    cloud_summaries.refresh_summary(
        inputs_of(gcp_line_items=make_line_items(2.0)),
        warehouse,
        "GCP",
        invoice_month="202401",
    )
    summary_df = warehouse.read(tables.CLOUD_SUMMARIES["GCP"])
    assert_rows_equal(
        summary_df.select("invoice_month", "cost"), [("202401", 2.0), ("202402", 1.0)]
    )


def test_instance_refresh_overwrites_full_months(inputs_of, warehouse):
    instance = {
        "lineitem_resourceid": "i-1",
        "product_productfamily": "Compute Instance",
    }
    line_items = [
        aws_line("02-01", product_instancetype="small", **instance),
        aws_line("02-20", product_instancetype="large", **instance),
    ]
    cloud_summaries.refresh_instances(
        inputs_of(aws_line_items=line_items[:1]), warehouse
    )
    cloud_summaries.refresh_instances(
        inputs_of(aws_line_items=line_items),
        warehouse,
        Scope([AWS], utc_date("02-20"), utc_date("02-20")),
    )
    assert_rows_equal(
        warehouse.read(tables.AWS_INSTANCES).select("instance_type", "unblended_cost"),
        [("large", 2.0)],
    )


def test_markup_does_not_compound_and_respects_date_range(inputs_of, warehouse):
    def make_inputs(markup_percent: float):
        line_items = [aws_line("02-01", 100.0), aws_line("02-02", 100.0)]
        return inputs_of(
            aws_line_items=line_items,
            cost_sources=[source(AWS, "AWS", markup_percent=markup_percent)],
        )

    cloud_summaries.refresh_account_costs(make_inputs(10.0), warehouse)
    cloud_summaries.refresh_summary(make_inputs(10.0), warehouse, "AWS")
    markup.apply_markup(make_inputs(10.0), warehouse)
    markup.apply_markup(
        make_inputs(-5.0), warehouse, Scope([AWS], start=utc_date("02-02"))
    )
    for table in (tables.ACCOUNT_COSTS, tables.CLOUD_SUMMARIES["AWS"]):
        assert_rows_equal(
            warehouse.read(table).selectExpr(
                "day(usage_date)", "amortized_cost", "markup_cost"
            ),
            [(1, 100, 10), (2, 100, -5)],
        )


def test_late_arriving_line_items_rewrite_only_affected_partitions(
    inputs_of, warehouse
):
    inputs = inputs_of(
        aws_line_items=[
            aws_line("02-01"),
            aws_line("02-02"),
            aws_line("02-02", 5.0, landed_at=utc_timestamp("03-04")),
        ]
    )
    cloud_summaries.refresh_service_costs(
        inputs, warehouse, landed_before=utc_timestamp("03-01")
    )
    files_before = list_data_files(
        warehouse, tables.SERVICE_COSTS, "usage_date=2024-02-01"
    )
    for since in ("03-01", "03-01", "03-20"):
        cloud_summaries.refresh_service_costs(
            inputs, warehouse, landed_since=utc_timestamp(since)
        )
    assert_rows_equal(
        warehouse.read(tables.SERVICE_COSTS).selectExpr("day(usage_date)", "cost"),
        [(1, 1.0), (2, 6.0)],
    )
    assert (
        list_data_files(warehouse, tables.SERVICE_COSTS, "usage_date=2024-02-01")
        == files_before
    )


def test_unit_paths_resolve_deep_hierarchy_and_exclude_cycles(inputs_of):
    hierarchy_rows = [
        org_row(f"u{level}", parent_unit_id=f"u{level - 1}" if level else None)
        for level in range(150)
    ]
    cyclic_rows = [
        org_row(unit_id, parent_unit_id=parent_id)
        for unit_id, parent_id in ("ab", "bc", "ca", "da", "ee")
    ]
    paths_df = build_unit_paths(
        inputs_of(org_units=hierarchy_rows + cyclic_rows)["org_units"],
        utc_date("03-14"),
    )
    assert_rows_equal(
        paths_df.select("org_unit_id", "path"),
        [(f"u{level}", [f"u{n}" for n in range(level + 1)]) for level in range(150)],
    )
