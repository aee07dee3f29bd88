"""Test that streaming matches batch results regardless of arrival order, micro-batch boundaries and restarts."""

from __future__ import annotations

import pytest

from spendloom.plans import tables
from spendloom.queries.reference_sql import build_reference_sql
from spendloom.streaming.cluster_reports import follow_cluster_reports
from spendloom.streaming.micro_batches import TriggerConfig
from spendloom.streaming.running_totals import (
    AWS_DAILY_LINES,
    INVOICE_CROSSOVER,
    PROJECT_DAILY_USAGE,
)
from tests.awkward_tables import generate_edge_case_tables
from tests.comparing import assert_rows_equal, list_data_files, run_sql
from tests.rows import add_file, aws_line, pod_report
from tests.stopping import stopped_before_writing

pytestmark = pytest.mark.slow

STREAMS = {
    "aws_daily_lines_stream": AWS_DAILY_LINES,
    "pod_usage_daily_stream": PROJECT_DAILY_USAGE,
    "gcp_invoice_crossover_stream": INVOICE_CROSSOVER,
}


@pytest.mark.parametrize("name", STREAMS)
def test_late_rows_and_replayed_batch_are_counted_exactly_once(
    inputs_of, warehouse, name
):
    stream = STREAMS[name]
    rows = generate_edge_case_tables()[stream.lines]
    inputs = inputs_of(**{stream.lines: rows[::3]})
    with stopped_before_writing(stream.result):
        stream.start(inputs, warehouse).awaitTermination()
    add_file(inputs.folder, stream.lines, rows[1::3])
    add_file(inputs.folder, stream.lines, rows[2::3])
    stream.start(inputs, warehouse, TriggerConfig(files_per_batch=1)).awaitTermination()

    columns, expected = run_sql(build_reference_sql(name), inputs.folder)
    assert_rows_equal(warehouse.read(stream.result).select(*columns), expected)


def test_stored_report_is_replaced_only_by_report_with_more_hours(inputs_of, warehouse):
    initial_report = pod_report(12)
    same_hours_report = pod_report(12, manifest_id=2, created="02-06")
    more_hours_report = pod_report(24, "db", manifest_id=2, created="02-06")
    inputs = inputs_of(report_files=[initial_report])
    follow_cluster_reports(inputs, warehouse).awaitTermination()
    files_before = list_data_files(warehouse, tables.REPORT_FILES)

    add_file(inputs.folder, "report_files", [same_hours_report])
    follow_cluster_reports(inputs, warehouse).awaitTermination()
    assert list_data_files(warehouse, tables.REPORT_FILES) == files_before

    add_file(inputs.folder, "report_files", [more_hours_report])
    with stopped_before_writing(tables.REPORT_FILE_STATUS):
        follow_cluster_reports(inputs, warehouse).awaitTermination()
    follow_cluster_reports(inputs, warehouse).awaitTermination()

    assert_rows_equal(
        warehouse.read(tables.REPORT_FILES).select("content"),
        [(same_hours_report["content"],), (more_hours_report["content"],)],
    )
    status_df = warehouse.read(tables.REPORT_FILE_STATUS).select(
        "manifest_id", "status"
    )
    assert_rows_equal(status_df, [(1, "superseded"), (2, "loaded"), (2, "loaded")])


def test_micro_batches_keep_at_most_two_state_partitions_per_day_and_skip_unaffected_days(
    inputs_of, warehouse
):
    inputs = inputs_of(aws_line_items=[aws_line("02-01"), aws_line("02-02")])
    AWS_DAILY_LINES.start(inputs, warehouse).awaitTermination()
    files_before = list_data_files(
        warehouse, tables.LIVE_AWS_LINES, "usage_date=2024-02-01"
    )
    for _ in range(6):
        add_file(inputs.folder, "aws_line_items", [aws_line("02-02")])
    with stopped_before_writing(tables.LIVE_AWS_LINES):
        AWS_DAILY_LINES.start(
            inputs, warehouse, TriggerConfig(files_per_batch=1)
        ).awaitTermination()
    AWS_DAILY_LINES.start(
        inputs, warehouse, TriggerConfig(files_per_batch=1)
    ).awaitTermination()

    assert_rows_equal(
        warehouse.read(tables.LIVE_AWS_LINES).selectExpr(
            "day(usage_date)", "line_count"
        ),
        [(1, 1), (2, 7)],
    )
    assert (
        list_data_files(warehouse, tables.LIVE_AWS_LINES, "usage_date=2024-02-01")
        == files_before
    )
    assert (
        len(
            {
                path.parent
                for path in list_data_files(
                    warehouse, tables.STREAM_PARTIALS[tables.LIVE_AWS_LINES]
                )
            }
        )
        == 3
    )
