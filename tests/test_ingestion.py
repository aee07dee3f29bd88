"""Tests for file ingestion: parsing delivered reports and handling restated deliveries."""

from __future__ import annotations

import csv
import gzip
import io
import random

import pytest

from spendloom import Scope
from spendloom.operators.report_records import parse_records
from spendloom.plans import tables
from spendloom.plans.cloud_processing import process_cloud_sources
from spendloom.plans.cluster_days import DailyClusterUsage
from spendloom.plans.file_ledger import archive_current_bills
from spendloom.plans.landing import land_bills, land_cluster_reports, with_landed_inputs
from spendloom.plans.shared import parallel_map
from spendloom.queries import ingestion
from spendloom.sources.report_folder import read_report_folder
from tests import plain_ingestion
from tests.comparing import (
    assert_rows_equal,
    list_data_files,
    corrupt_files,
    collect_rows,
)
from tests.rows import (
    AWS,
    CLUSTER,
    utc_timestamp,
    aws_bill,
    csv_text,
    utc_date,
    pod_report,
    report_file,
    source,
    tag_key,
)
from tests.stopping import stopped_before_writing

pytestmark = pytest.mark.slow

HOURLY = tables.BILL_LINES["AWS"]
DAILY = tables.DAILY_BILL_LINES["AWS"]


@pytest.mark.parametrize(
    "name",
    [
        "aws_report_ingest",
        "azure_report_ingest",
        "gcp_report_ingest",
        "cluster_report_ingest",
        "pod_report_daily_lines",
        "cloud_source_processing_run",
    ],
)
def test_ingestion_matches_reference_implementation(
    spark, sample_dir, awkward_dir, name
):
    def compare(folder: str) -> None:
        expected = getattr(plain_ingestion, name)(folder)
        assert expected
        assert_rows_equal(getattr(ingestion, name)(spark, folder), expected)

    parallel_map(spark, compare, [sample_dir, awkward_dir])


def test_only_newer_manifest_replaces_archived_files(inputs_of, warehouse):
    january_file = report_file("january", billing_month=utc_date("01-01"))
    archive_current_bills(
        inputs_of(report_files=[january_file, report_file("first", 7, "02-05")]),
        warehouse,
    )
    january_data_files = list_data_files(warehouse, tables.BILL_FILES, "2024-01-01")
    archive_current_bills(
        inputs_of(report_files=[report_file("newest", 3, "02-09")]), warehouse
    )
    archive_current_bills(
        inputs_of(report_files=[report_file("old but late", 9, "02-07")]), warehouse
    )

    assert_rows_equal(
        warehouse.read(tables.BILL_FILES).select("content", "manifest_id"),
        [("january", 1), ("newest", 3)],
    )
    assert (
        list_data_files(warehouse, tables.BILL_FILES, "2024-01-01")
        == january_data_files
    )


def test_retries_interrupted_load_and_skips_loaded_files(inputs_of, warehouse):
    first_bill = aws_bill(("02-01", 1), ("02-99", 5))
    second_bill = aws_bill(("02-01", 2))
    with stopped_before_writing(tables.BILL_LOADS):
        land_bills(inputs_of(report_files=[first_bill]), warehouse, providers=["AWS"])
    land_bills(inputs_of(report_files=[first_bill]), warehouse, providers=["AWS"])
    initial_data_files = list_data_files(warehouse, HOURLY)
    land_bills(
        inputs_of(report_files=[first_bill, second_bill, report_file("no,report")]),
        warehouse,
        providers=["AWS"],
    )

    assert initial_data_files < list_data_files(warehouse, HOURLY)
    assert_rows_equal(
        warehouse.read(HOURLY).select("lineitem_unblendedcost"), [(1.0,), (2.0,)]
    )
    assert_rows_equal(
        warehouse.read(DAILY).select("line_count", "lineitem_unblendedcost"), [(2, 3.0)]
    )
    assert_rows_equal(
        warehouse.read(tables.BILL_LOADS).select(
            "status", "landed_records", "malformed_records"
        ),
        [("loaded", 1, 1), ("loaded", 1, 0), ("rejected", 0, 0)],
    )


def test_restated_bill_updates_rollups_after_interrupted_run(inputs_of, warehouse):
    files = [
        aws_bill(("02-01", 1), ("02-09", 2)),
        aws_bill(("02-01", 50), source_id=99),
    ]
    settings = {"cost_sources": [source(AWS, "AWS", markup_percent=10.0)]}
    process_cloud_sources(
        inputs_of(report_files=files, **settings), warehouse, Scope([AWS])
    )

    restated_inputs = inputs_of(
        report_files=[*files, aws_bill(("02-01", 4), manifest_id=2, created="02-20")],
        **settings,
    )
    with stopped_before_writing(tables.ROLLUPS["aws_rollups"]):
        process_cloud_sources(restated_inputs, warehouse, Scope([AWS]))
    assert_rows_equal(
        warehouse.read(tables.BILL_MANIFESTS).select("manifest_id", "state"),
        [(2, "landed")],
    )
    process_cloud_sources(restated_inputs, warehouse, Scope([AWS]))

    assert_rows_equal(
        warehouse.read(tables.BILL_MANIFESTS).select("manifest_id", "state", "cost"),
        [(2, "complete", 4.0)],
    )
    totals_df = warehouse.read(tables.ROLLUPS["aws_rollups"], "rollup_name = 'cost'")
    assert_rows_equal(
        totals_df.select("source_id", "usage_date", "unblended_cost", "markup_cost"),
        [(AWS, utc_date("02-01"), 4.0, 0.4)],
    )


def test_more_complete_cluster_report_overwrites_day_and_updates_summaries(
    inputs_of, warehouse
):
    land_cluster_reports(inputs_of(report_files=[pod_report(2)]), warehouse)
    restated_inputs = inputs_of(
        report_files=[
            pod_report(5, manifest_id=2),
            pod_report(3, manifest_id=3, created="02-09"),
        ]
    )
    land_cluster_reports(restated_inputs, warehouse)

    assert_rows_equal(
        warehouse.read(tables.DAILY_REPORT_LINES["pod"]).select("line_count"), [(5,)]
    )
    summary_df = DailyClusterUsage(
        with_landed_inputs(restated_inputs, warehouse), reuse=False
    ).pod_summary
    assert_rows_equal(
        summary_df.select("source_id", "namespace", "cpu_usage_hours"),
        [(CLUSTER, "shop", 5.0)],
    )


def test_ingests_files_from_drop_folder(spark, inputs_of, warehouse, tmp_path):
    created = int(utc_timestamp("02-05").timestamp())
    folder = (
        tmp_path
        / f"drop/provider_type=AWS/source_id=1/billing_month=2024-02-01/manifest_id=4/created={created}"
    )
    folder.mkdir(parents=True)
    (folder / "a.csv").write_text(aws_bill(("02-01", 1))["content"])
    (folder / "b.csv.gz").write_bytes(
        gzip.compress(aws_bill(("02-02", 2))["content"].encode())
    )
    (folder / "manifest.json").write_text("{}")

    files_df = read_report_folder(spark, str(tmp_path / "drop"))
    assert files_df.dtypes == inputs_of()["report_files"].dtypes
    land_bills(
        inputs_of().with_tables(report_files=files_df), warehouse, providers=["AWS"]
    )
    assert_rows_equal(
        warehouse.read(HOURLY).select("manifest_id", "lineitem_unblendedcost"),
        [(4, 1.0), (4, 2.0)],
    )


def test_splits_large_files_on_record_boundaries_regardless_of_partition_size(
    spark, tmp_path
):
    def parse_csv(content: str) -> list[list[str]]:
        return [
            record for record in csv.reader(io.StringIO(content, newline="")) if record
        ]

    rng = random.Random(7)
    header = ["number", "two\nlines"]
    records = [
        [str(n), "".join(rng.choices(["x", '"', ",", "\n", "\r\n", "é"], k=n % 30))]
        for n in range(200)
    ]
    (tmp_path / "plain.csv").write_bytes(
        csv_text([], header, *records[:50], [], *records[50:]).encode()
    )
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(csv_text(header, *records, line_end="\r\n").encode())
    )
    (tmp_path / "bare.csv").write_text(csv_text(header))

    def read_parts(max_partition_bytes: int) -> dict[int, tuple]:
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        rows = read_report_folder(session, str(tmp_path), records_per_part=8).collect()
        return {row.file_id: (row.file_name, parse_csv(row.content)) for row in rows}

    small_partition_result = read_parts(500)
    expected_parts = [
        [header, *records[start : start + 8]] for start in range(0, len(records), 8)
    ]
    expected = [
        ("bare.csv", [header]),
        *(
            (name, part)
            for name in ("plain.csv", "packed.csv.gz")
            for part in expected_parts
        ),
    ]
    assert sorted(small_partition_result.values()) == sorted(expected)
    assert read_parts(2**27) == small_partition_result


@pytest.mark.parametrize("records_per_part", [1, 7, 5000])
def test_parses_unescaped_quotes_and_multiline_fields_consistently_across_part_sizes(
    spark, tmp_path, records_per_part
):
    rng = random.Random(3)
    # Synthetic malformed CSV: unescaped quotes inside fields and random sequences of CSV special characters.
    unescaped_csv = "number,text\n" + "".join(
        f'{n},3.5" disk\n' if n % 9 == 0 else f'{n},"two\nlines"\n' for n in range(100)
    )
    contents = [
        unescaped_csv,
        *(
            "a,b\n" + "".join(rng.choices(['"', '"', ",", "x", "\n", "\r\n"], k=400))
            for _ in range(8)
        ),
    ]
    for index, content in enumerate(contents):
        (tmp_path / f"{index}.csv").write_bytes(content.encode())

    def parse_data_rows(file_name: str, content: str) -> list[tuple]:
        return [
            (file_name, *record)
            for record in csv.reader(io.StringIO(content, newline=""))
            if record
        ][1:]

    def strip_trailing_newline(content: str) -> str:
        return content.removesuffix("\n")

    parts = read_report_folder(spark, str(tmp_path), records_per_part).collect()
    expected = [
        record
        for index, content in enumerate(contents)
        for record in parse_data_rows(f"{index}.csv", strip_trailing_newline(content))
    ]
    assert sorted(
        record
        for part in parts
        for record in parse_data_rows(part.file_name, part.content)
    ) == sorted(expected)
    assert sum(part.file_name == "0.csv" for part in parts) == -(
        -100 // records_per_part
    )


def test_large_file_is_parsed_across_multiple_partitions(spark, inputs_of):
    files_df = inputs_of(
        report_files=[aws_bill(*(("02-01", cost) for cost in range(500)))]
    )["report_files"]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parsed_rows = collect_rows(
            parse_records(files_df, "AWS", 10).selectExpr(
                "lineitem_unblendedcost", "spark_partition_id()"
            )
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(cost for cost, _ in parsed_rows) == list(range(500))
    assert len({partition_id for _, partition_id in parsed_rows}) > 1


def test_date_range_prunes_month_partitions_without_matching_days(inputs_of, warehouse):
    bills = [
        aws_bill(("01-05", 1), billing_month=utc_date("01-01")),
        aws_bill(("02-05", 2)),
        aws_bill(("02-05", 4), ("03-01", 8), billing_month=utc_date("03-01")),
    ]
    inputs = inputs_of(report_files=bills)
    land_bills(inputs, warehouse, providers=["AWS"])
    corrupt_files(list_data_files(warehouse, HOURLY, "2024-01-01"))
    line_items_df = with_landed_inputs(inputs, warehouse).within(
        Scope(start=utc_date("02-05"), end=utc_date("02-05"))
    )["aws_line_items"]
    assert_rows_equal(line_items_df.select("lineitem_unblendedcost"), [(2.0,), (4.0,)])


def test_new_bill_is_aggregated_by_parent_tag_key(inputs_of, warehouse):
    header, record = aws_bill(("02-01", 1))["content"].splitlines()
    tagged_csv = f"{header},resourceTags/user:env,resourceTags/user:stage\n{record},prod,\n{record},,prod\n"
    tag_keys = [tag_key("AWS", "env", parent_key="stage"), tag_key("AWS", "stage")]
    process_cloud_sources(
        inputs_of(report_files=[report_file(tagged_csv)], tag_keys=tag_keys), warehouse
    )
    assert_rows_equal(
        warehouse.read(tables.CLOUD_SUMMARIES["AWS"]).select("tags", "unblended_cost"),
        [("stage=prod", 2.0)],
    )
