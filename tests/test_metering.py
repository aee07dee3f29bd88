"""Tests for metering idempotency: reruns must never meter the same hour twice."""

from __future__ import annotations

import pytest

from spendloom.plans import metering, tables
from tests.comparing import assert_rows_equal, list_data_files
from tests.rows import utc_timestamp, aws_line, azure_line, utc_date
from tests.stopping import stopped_before_writing

pytestmark = pytest.mark.slow


def aws_instance_hour(start_time: str, landed_at: str, **columns: object) -> dict:
    instance_columns = {
        "lineitem_resourceid": "i-1",
        "product_vcpu": "2",
        "resourcetags": {"COM_VENDOR_OS": "9"},
    }
    return aws_line(
        start_time, landed_at=utc_timestamp(landed_at), **instance_columns, **columns
    )


def azure_vm_day(hours: float) -> dict:
    vm_columns = {
        "tags": '{"com\\u005fvendor_os": "9"}',
        "additionalinfo": {"VCPUs": 2},
    }
    return azure_line(
        metercategory="Virtual Machines",
        resourceid="/machines/Web",
        quantity=hours,
        **vm_columns,
    )


def test_account_remains_assigned_to_stored_source(inputs_of, warehouse):
    owner_line = aws_instance_hour("02-02", "02-03", source_id=5)
    earlier_line = aws_instance_hour("02-01", "02-02", source_id=4)
    metering.find_metering_candidates(inputs_of(aws_line_items=[owner_line]), warehouse)
    candidates_df = metering.find_metering_candidates(
        inputs_of(aws_line_items=[owner_line, earlier_line]), warehouse
    )
    assert_rows_equal(
        candidates_df.select("source_id", "line_count", "other_sources"), [(5, 1, 1)]
    )


def test_late_arriving_line_appends_only_unsent_hours(inputs_of, warehouse):
    metering.send_azure_events(
        inputs_of(azure_line_items=[azure_vm_day(1.5)]), warehouse
    )
    for _ in range(2):
        metering.send_azure_events(
            inputs_of(azure_line_items=[azure_vm_day(1.5), azure_vm_day(10_001.0)]),
            warehouse,
        )
    events_df = warehouse.read(metering.AZURE_EVENTS_EXPORT)
    assert_rows_equal(
        events_df.select("instance_key", "hour_no"),
        [("sub::Web", hour) for hour in range(10_003)],
    )


def test_full_export_is_idempotent(inputs_of, warehouse):
    inputs = inputs_of(aws_line_items=[aws_instance_hour("02-01", "02-02")] * 2)
    for _ in range(2):
        metering.export_aws_hours(inputs, warehouse)
    assert_rows_equal(
        warehouse.read(metering.AWS_HOURS_EXPORT).select("start_time", "product_ids"),
        [(utc_timestamp("02-01"), "479")] * 2,
    )


def test_daily_runs_resume_from_high_water_mark_after_interruption(
    inputs_of, warehouse
):
    arrivals = [
        ("02-01 05:00", "02-02"),
        ("02-01 03:00", "02-03"),
        ("02-01 09:00", "02-03"),
        ("02-01 09:00", "02-04"),
    ]
    inputs = inputs_of(
        aws_line_items=[aws_instance_hour(*arrival) for arrival in arrivals]
    )
    metering.extract_new_aws_hours(inputs, warehouse, through=utc_date("02-02"))
    with stopped_before_writing(tables.METERING_PROGRESS):
        metering.extract_new_aws_hours(inputs, warehouse, through=utc_date("02-03"))
    for _ in range(2):
        metering.extract_new_aws_hours(inputs, warehouse)

    assert_rows_equal(
        warehouse.read(metering.INCREMENTAL_AWS_HOURS_EXPORT).select("start_time"),
        [(utc_timestamp("02-01 05:00"),), (utc_timestamp("02-01 09:00"),)],
    )
    runs_df = warehouse.read(tables.METERING_RUNS).selectExpr(
        "day(run_date)", "extracted_lines", "skipped_lines", "high_water_mark"
    )
    assert_rows_equal(
        runs_df,
        [
            (2, 1, 0, utc_timestamp("02-01 05:00")),
            (3, 1, 1, utc_timestamp("02-01 09:00")),
            (4, 0, 1, utc_timestamp("02-01 09:00")),
        ],
    )


def test_azure_events_derive_subscription_from_tags(inputs_of, warehouse):
    tags = {
        "com_vendor_os": "7",
        "com_vendor_os_variant": "SAP",
        "com_vendor_os_sla": "standard",
    }
    vm_columns = {
        "metercategory": "Virtual Machines",
        "resourceid": "/vms/a",
        "additionalinfo": {"VCPUs": 2},
    }
    metering.send_azure_events(
        inputs_of(azure_line_items=[azure_line(quantity=2.0, tags=tags, **vm_columns)]),
        warehouse,
    )
    events_df = warehouse.read(metering.AZURE_EVENTS_EXPORT).select(
        "hour_no", "os_role", "sla", "product_ids"
    )
    assert_rows_equal(
        events_df, [(hour, "SAP", "Standard", "146-69") for hour in (0, 1)]
    )


def test_line_arriving_later_on_run_date_is_extracted_exactly_once(
    inputs_of, warehouse
):
    lines = [
        aws_instance_hour("02-01 05:00", "02-02"),
        aws_instance_hour("02-01 07:00", "02-03 01:00"),
    ]
    metering.extract_new_aws_hours(inputs_of(aws_line_items=lines), warehouse)
    exported_files = list_data_files(warehouse, metering.INCREMENTAL_AWS_HOURS_EXPORT)
    late_lines = [
        aws_instance_hour(f"02-01 {hour}:00", "02-03 22:00")
        for hour in ("04", "06", "07")
    ]
    for _ in range(2):
        metering.extract_new_aws_hours(
            inputs_of(aws_line_items=lines + late_lines), warehouse
        )

    assert exported_files < list_data_files(
        warehouse, metering.INCREMENTAL_AWS_HOURS_EXPORT
    )
    extracted_df = warehouse.read(metering.INCREMENTAL_AWS_HOURS_EXPORT).select(
        "start_time"
    )
    assert_rows_equal(
        extracted_df, [(utc_timestamp(f"02-01 0{hour}:00"),) for hour in (5, 6, 7, 7)]
    )
    runs_df = warehouse.read(tables.METERING_RUNS).selectExpr(
        "day(run_date)", "extracted_lines", "skipped_lines"
    )
    assert_rows_equal(runs_df, [(2, 1, 0), (3, 3, 1)])


def test_export_drops_month_removed_by_restatement(inputs_of, warehouse):
    lines = [aws_instance_hour("01-31", "02-02"), aws_instance_hour("02-01", "02-02")]
    for restated_lines in (lines, lines[:1]):
        metering.export_aws_hours(inputs_of(aws_line_items=restated_lines), warehouse)
    assert_rows_equal(
        warehouse.read(metering.AWS_HOURS_EXPORT).select("start_time"),
        [(utc_timestamp("01-31"),)],
    )
