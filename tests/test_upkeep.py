"""Tests for exports, text validation, retention and stale source detection."""

from __future__ import annotations

import random
import re
import time
from datetime import date
from pathlib import Path

import pytest

from spendloom import Scope
from spendloom.operators.text_validation import find_text_issues
from spendloom.plans import exports, retention, tables
from spendloom.queries.metering.vendor_spend import VENDOR
from spendloom.queries.upkeep import stale_cluster_sources
from tests.comparing import assert_rows_equal, list_data_files, collect_rows
from tests.rows import (
    AWS,
    CLUSTER,
    OTHER_CLUSTER,
    utc_timestamp,
    aws_line,
    utc_date,
    gcp_line,
    pod_hour,
    pod_report,
    source,
)
from tests.stopping import stopped_before_writing

pytestmark = pytest.mark.slow

# Synthetic names that exercise CSV edge cases or are unsafe in HTML.
EDGE_CASE_NAMES = [
    'a,"b"',
    '""',
    "back\\",
    '\\"',
    " pad ",
    "two\nlines",
    "cr\r\nlf",
    "cr\r",
    "nul\0in",
    "\0",
    "#note",
    "é\U0001f600",
    "<b>",
]


def test_exported_table_round_trips(inputs_of, warehouse):
    inputs = inputs_of(
        pod_usage=[
            pod_hour("02-01 23:59:59.123456", 1 / 3, pod=name, pod_labels=name)
            for name in EDGE_CASE_NAMES
        ]
    )
    for _ in range(2):
        exports.export_lines(inputs, warehouse, ["pod_usage"])
    exported_df = warehouse.read(exports.LINE_EXPORTS["pod_usage"]).drop(
        "usage_date", "usage_month"
    )
    assert_rows_equal(exported_df, collect_rows(inputs["pod_usage"]))


def test_vendor_export_overwrites_by_day_and_marks_finalized_days(inputs_of, warehouse):
    inputs = inputs_of(
        gcp_line_items=[
            gcp_line(day, sku_description="Quillfern seat")
            for day in ("01-30", "01-31")
        ]
    )
    exports.export_vendor_spend(inputs, warehouse, VENDOR, utc_date("02-14"))
    exports.export_vendor_spend(
        inputs, warehouse, VENDOR, utc_date("02-15"), Scope(start=utc_date("01-31"))
    )
    exported_df = warehouse.read(exports.VENDOR_SPEND).select(
        "usage_date", "finalized_on"
    )
    assert_rows_equal(
        exported_df, [(utc_date("01-30"), None), (utc_date("01-31"), utc_date("02-15"))]
    )


def test_strict_validation_writes_nothing_and_lenient_validation_keeps_all_rows(
    inputs_of, warehouse
):
    inputs = inputs_of(
        pod_usage=[pod_hour(pod=name) for name in ("fine", "<b>&\0", "<b>&\0")]
    )
    with pytest.raises(exports.InvalidTextError):
        exports.validate_cluster_text(inputs, warehouse, strict=True)
    assert not Path(warehouse.root).exists()

    assert_rows_equal(
        exports.validate_cluster_text(inputs, warehouse).select(
            "column_name", "row_count"
        ),
        [("pod", 2)],
    )
    sanitized_df = warehouse.read(exports.SANITIZED_REPORTS["pod_usage"]).select("pod")
    assert_rows_equal(
        sanitized_df, [("fine",), ("&lt;b&gt;&amp;",), ("&lt;b&gt;&amp;",)]
    )


def test_expired_months_are_listed_in_dry_run_then_deleted_without_rewriting_others(
    inputs_of, warehouse
):
    inputs = inputs_of(aws_line_items=[aws_line("01-31 23:00"), aws_line("02-01")])
    table = tables.COPIES["aws_line_items"]
    retention.store_copies(inputs, warehouse, ["aws_line_items"])
    all_files = list_data_files(warehouse, table)
    retained_files = list_data_files(warehouse, table, "202402")

    def run_retention(**options: bool):
        report_df = retention.remove_expired(warehouse, date(2024, 6, 10), **options)
        return report_df.select("stored_month", "removed", "rows_left")

    assert_rows_equal(
        run_retention(simulate=True), [("202401", True, 1), ("202402", False, 1)]
    )
    assert list_data_files(warehouse, table) == all_files
    assert_rows_equal(run_retention(), [("202401", True, 0), ("202402", False, 1)])
    assert_rows_equal(run_retention(), [("202402", False, 1)])
    assert list_data_files(warehouse, table, "202402") == retained_files
    assert inputs["aws_line_items"].count() == 2


def test_rerun_completes_interrupted_source_removal(inputs_of, warehouse):
    inputs = inputs_of(
        aws_line_items=[aws_line(), aws_line(source_id=99)],
        pod_usage=[pod_hour()],
        cost_sources=[
            source(AWS, "AWS", pending_delete=True),
            source(CLUSTER, "Cluster", pending_delete=True),
        ],
    )
    retention.store_copies(inputs, warehouse, ["aws_line_items", "pod_usage"])
    unknown_source_files = list_data_files(
        warehouse, tables.COPIES["aws_line_items"], "source_id=99"
    )
    with stopped_before_writing(tables.COPIES["pod_usage"]):
        retention.remove_sources(inputs, warehouse)

    report_df = retention.remove_sources(inputs, warehouse).select(
        "source_id", "rows_before", "rows_left"
    )
    assert_rows_equal(report_df, [(99, 1, 1), (CLUSTER, 1, 0)])
    assert (
        list_data_files(warehouse, tables.COPIES["aws_line_items"], "source_id=99")
        == unknown_source_files
    )


def test_day_missing_from_restated_bill_is_removed_from_exports(inputs_of, warehouse):
    lines = [
        gcp_line(day, sku_description="Quillfern seat")
        for day in ("01-29", "01-30", "01-31")
    ]
    for bill_lines, scope in (
        (lines, Scope()),
        (lines[2:], Scope(start=utc_date("01-30"))),
    ):
        exports.export_vendor_spend(
            inputs_of(gcp_line_items=bill_lines),
            warehouse,
            VENDOR,
            utc_date("02-14"),
            scope,
        )
        exports.export_lines(
            inputs_of(gcp_line_items=bill_lines), warehouse, ["gcp_line_items"], scope
        )
    for table in (exports.VENDOR_SPEND, exports.LINE_EXPORTS["gcp_line_items"]):
        assert {
            path.parent.name[-5:] for path in list_data_files(warehouse, table)
        } == {"01-29", "01-31"}


def test_deleted_source_is_removed_from_sanitized_copies_and_exports(
    spark, inputs_of, warehouse
):
    inputs = inputs_of(
        pod_usage=[pod_hour(), pod_hour("03-01"), pod_hour(source_id=OTHER_CLUSTER)],
        cost_sources=[source(CLUSTER, "Cluster", pending_delete=True)],
    )
    exports.validate_cluster_text(inputs, warehouse)
    exports.export_lines(inputs, warehouse, ["pod_usage"])
    retention.remove_sources(inputs, warehouse)
    sanitized_df = spark.read.parquet(
        warehouse.path(exports.SANITIZED_REPORTS["pod_usage"])
    )
    exported_df = spark.read.csv(
        warehouse.path(exports.LINE_EXPORTS["pod_usage"]), header=True
    )
    for df in (sanitized_df, exported_df):
        assert_rows_equal(df.select("source_id"), [(OTHER_CLUSTER,)])


def test_cluster_is_stale_only_without_recent_usage_rows_or_report_files(
    spark, inputs_of
):
    inputs = inputs_of(
        pod_usage=[
            pod_hour(source_id=1, landed_at=utc_timestamp("03-12")),
            pod_hour(source_id=2, landed_at=utc_timestamp("03-11")),
        ],
        report_files=[pod_report(1, source_id=3, created="03-14")],
        cost_sources=[source(source_id, "Cluster") for source_id in (1, 2, 3, 4)],
    )
    assert_rows_equal(
        stale_cluster_sources(spark, inputs.folder).select("source_id", "silent_days"),
        [(2, 4), (4, None)],
    )


def find_suspicious_values(spark, values: list[str]) -> set[str]:
    issues_df = find_text_issues(
        {"pods": spark.createDataFrame([(value,) for value in values], "pod string")}
    )
    return {row.raw_value for row in issues_df.where("suspicious").collect()}


@pytest.mark.parametrize(
    ("plain", "pieces"),
    [
        (r"SELECT\s+.+\s+FROM", ["select", "FROM", " ", " ", "\n", "\t", "x"]),
        (r"/\*.*\*/", ["/", "*", "/*", "\n", "x"]),
        (
            r"<(script|embed)[^>]*>|<svg[^>]*onload",
            ["<script", "<Embed", "<svg", "onload", ">", "\n", "x"],
        ),
        (r"on\w+\s*=", ["on", "o", "N", "=", " ", "_", "é"]),
    ],
)
def test_linear_time_patterns_match_same_values_as_naive_regexes(spark, plain, pieces):
    # Build random values from synthetic SQL injection and XSS payload fragments.
    rng = random.Random(0)
    values = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(8000)]
    expected = set(filter(re.compile(plain, re.IGNORECASE | re.ASCII).search, values))
    assert len(expected) > 100 and find_suspicious_values(spark, values) == expected


def test_long_adversarial_names_are_fully_scanned_within_time_limit(spark):
    # Synthetic values that would take hours to scan with catastrophic regex backtracking.
    tokens = [
        " ",
        " select",
        " select\n",
        "\n",
        "/* ",
        "<script",
        "<svg",
        "on",
        "update x ",
    ]
    benign_values = [
        "select" + token * (100_000 // len(token)) + "." for token in tokens
    ]
    malicious_value = f"select{' ' * 100_000}* from"
    start_time = time.perf_counter()
    assert find_suspicious_values(spark, [*benign_values, malicious_value]) == {
        malicious_value
    }
    assert time.perf_counter() - start_time < 30


def test_large_daily_partition_is_fully_exported_with_bounded_task_size(
    inputs_of, warehouse, monkeypatch
):
    monkeypatch.setattr("spendloom.sources.warehouse.ROWS_PER_TASK", 100)
    inputs = inputs_of(pod_usage=[pod_hour(pod=f"web-{i}") for i in range(1000)])
    exports.export_lines(inputs, warehouse, ["pod_usage"])
    exported_df = warehouse.read(exports.LINE_EXPORTS["pod_usage"])
    rows_per_file = (
        exported_df.selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
        .collect()
    )
    assert max(row_count for _, row_count in rows_per_file) <= 150
    assert_rows_equal(
        exported_df.drop("usage_date", "usage_month"), collect_rows(inputs["pod_usage"])
    )
