"""Reference implementation that computes expected ingestion results record by record with the standard library."""

from __future__ import annotations

import ast
import csv
import io
import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime

from spendloom.queries.reference_sql import build_reference_sql
from tests.comparing import run_sql

_TIME_COLUMN_FORMATS = {
    "AWS": ("lineitemusagestartdate", ["%Y-%m-%dT%H:%M:%SZ"]),
    "Azure": ("date", ["%Y-%m-%d", "%m/%d/%Y"]),
    "GCP": ("usagestarttime", ["%Y-%m-%d %H:%M:%S+00:00"]),
    "Cluster": ("intervalstart", ["%Y-%m-%d %H:%M:%S +0000 UTC"]),
}
_COST_COLUMNS = {
    "AWS": "lineitemunblendedcost",
    "Azure": "costinbillingcurrency",
    "GCP": "cost",
}
_USAGE_COLUMNS = {
    "pod": "podusagecpucoreseconds",
    "storage": "persistentvolumeclaimusagebyteseconds",
    "vm": "vmuptimetotalseconds",
    "gpu": "gpupoduptime",
}


def _parse_float(text: str | None) -> float:
    return (
        float(text)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text or "")
        else 0.0
    )


def _parse_or_default(
    text: str | None, parse: Callable[[str], object], kind: type
) -> object:
    try:
        value = parse(text or "")
    except (ValueError, SyntaxError):
        return kind()
    return value if isinstance(value, kind) else kind()


def _format_tags(pairs: Iterable[tuple]) -> str:
    return "|".join(
        f"{key}={value}"
        for key, value in sorted(dict(pairs).items())
        if value is not None
    )


class CsvRecord:
    """A parsed CSV record. `time` is None if the record is malformed."""

    def __init__(self, provider: str, header: list[str], cells: list[str]) -> None:
        self.written = dict(zip(header, cells))
        self._loose = {
            re.sub("[^a-z0-9]", "", name.lower()): cell
            for name, cell in self.written.items()
        }
        time_column, time_formats = _TIME_COLUMN_FORMATS[provider]
        self.time = None
        for time_format in time_formats if len(cells) == len(header) else []:
            try:
                timestamp = datetime.strptime(self._loose[time_column], time_format)
            except ValueError:
                continue
            self.time = (
                timestamp
                if timestamp.strftime(time_format) == self._loose[time_column]
                else None
            )

    def text(self, names: str) -> str | None:
        return next(
            (self._loose[name] for name in names.split("|") if self._loose.get(name)),
            None,
        )

    def texts(self, names: str) -> list[str | None]:
        return [self.text(name) for name in names.split()]

    def number(self, name: str) -> float:
        return _parse_float(self._loose.get(name))

    def packed(self, prefix: str) -> str:
        cells = self.written.items()
        return _format_tags(
            (name.removeprefix(prefix), cell)
            for name, cell in cells
            if name.startswith(prefix) and cell
        )

    def is_anomalous(self, report_type: str) -> bool:
        counters = (
            cell
            for name, cell in self.written.items()
            if name.endswith(("_seconds", "_bytes"))
        )
        return report_type in ("pod", "storage") and any(
            _parse_float(cell) > 1e18 for cell in counters
        )


def _read_files(data_dir: str, sql: str) -> Iterator[tuple[dict, list[CsvRecord]]]:
    columns, rows = run_sql(sql, data_dir)
    for file in (dict(zip(columns, row)) for row in rows):
        csv_rows = [
            cells
            for cells in csv.reader(io.StringIO(file["content"] or "", newline=""))
            if cells
        ]
        yield file, (
            []
            if file.get("rejected")
            else [
                CsvRecord(file["provider_type"], csv_rows[0], cells)
                for cells in csv_rows[1:]
            ]
        )


def _read_bills(data_dir: str) -> Iterator[tuple[dict, list[CsvRecord]]]:
    return _read_files(
        data_dir,
        f"""SELECT f.*, coalesce(markup_percent, 0) / 100 AS markup,
            file_id IN (SELECT file_id FROM ({build_reference_sql("report_missing_columns")})) AS rejected
        FROM report_files f
        JOIN ({build_reference_sql("cloud_manifest_replacement")}) USING (source_id, billing_month, manifest_id)
        LEFT JOIN cost_sources USING (source_id)
        WHERE f.provider_type <> 'Cluster'""",
    )


def _read_bill_records(
    data_dir: str, provider: str
) -> Iterator[tuple[dict, CsvRecord]]:
    for file, records in _read_bills(data_dir):
        yield from (
            (file, record)
            for record in records
            if record.time and file["provider_type"] == provider
        )


def _read_cluster_reports(data_dir: str) -> Iterator[tuple[dict, list[CsvRecord]]]:
    return _read_files(
        data_dir,
        f"""SELECT f.*, report_type FROM report_files f
        JOIN ({build_reference_sql("cluster_file_classification")}) USING (file_id, source_id)
        JOIN ({build_reference_sql("cluster_report_upsert_stream")})
        USING (source_id, report_type, report_day, manifest_id)""",
    )


def _aggregate_rows(rows: Iterable[tuple], *reducers: Callable) -> list[tuple]:
    """Group rows by their leading columns and aggregate each trailing column with its reducer, ignoring None."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[: -len(reducers)]].append(row[-len(reducers) :])

    def aggregate(reducer: Callable, values: tuple) -> object:
        non_null_values = [value for value in values if value is not None]
        return reducer(non_null_values) if non_null_values else None

    return [
        (*key, *map(aggregate, reducers, zip(*values)))
        for key, values in groups.items()
    ]


def aws_report_ingest(data_dir: str) -> list[tuple]:
    rows = (
        (
            file["source_id"],
            file["billing_month"],
            record.time.date(),
            *record.texts(
                "lineitemusageaccountid lineitemresourceid lineitemproductcode lineitemlineitemtype"
            ),
            record.packed("resourceTags/user:"),
            record.packed("costCategory/"),
            1,
            *map(
                record.number,
                [
                    "lineitemusageamount",
                    "lineitemunblendedcost",
                    "lineitemunblendedrate",
                ],
            ),
        )
        for file, record in _read_bill_records(data_dir, "AWS")
    )
    return _aggregate_rows(rows, sum, sum, sum, max)


def azure_report_ingest(data_dir: str) -> list[tuple]:
    def normalize_tags(text: str) -> str:
        return _format_tags(
            _parse_or_default(
                text if "{" in text else "{" + text + "}", json.loads, dict
            ).items()
        )

    return [
        (
            file["source_id"],
            file["billing_month"],
            record.time.date(),
            *record.texts(
                "subscriptionid resourcegroup|resourcegroupname resourceid|instancename metercategory"
            ),
            record.text("billingcurrencycode|billingcurrency"),
            *map(record.number, ["quantity", "costinbillingcurrency"]),
            normalize_tags(record.text("tags") or ""),
        )
        for file, record in _read_bill_records(data_dir, "Azure")
    ]


def gcp_report_ingest(data_dir: str) -> list[tuple]:
    def parse_credit_amount(text: str | None) -> float:
        credit_entries = _parse_or_default(text, json.loads, list) or _parse_or_default(
            text, ast.literal_eval, list
        )
        return float(credit_entries[0].get("amount") or 0) if credit_entries else 0.0

    rows = (
        (
            file["source_id"],
            record.text("invoicemonth"),
            record.time.date(),
            *record.texts(
                "billingaccountid projectid serviceid skuid costtype locationregion resourcename"
            ),
            _format_tags(
                (label["key"], label["value"])
                for label in _parse_or_default(record.text("labels"), json.loads, list)
            ),
            1,
            *map(record.number, ["usageamountinpricingunits", "cost"]),
            parse_credit_amount(record.text("credits")),
        )
        for file, record in _read_bill_records(data_dir, "GCP")
    )
    return _aggregate_rows(rows, sum, sum, sum, sum)


def cluster_report_ingest(data_dir: str) -> list[tuple]:
    rows = []
    for file, records in _read_cluster_reports(data_dir):
        report_key = (file["source_id"], file["report_type"], file["report_day"])
        rows.append((*report_key, 0, 0, 0, None, None, 0.0))
        for record in records:
            if record.time is None:
                rows.append((*report_key, 1, 0, 0, None, None, 0.0))
            elif record.is_anomalous(file["report_type"]):
                rows.append((*report_key, 0, 1, 0, None, None, 0.0))
            else:
                rows.append(
                    (
                        *report_key,
                        0,
                        0,
                        1,
                        record.time,
                        record.time,
                        record.number(_USAGE_COLUMNS.get(file["report_type"])),
                    )
                )
    return _aggregate_rows(rows, sum, sum, sum, min, max, sum)


def pod_report_daily_lines(data_dir: str) -> list[tuple]:
    rows = []
    for file, records in _read_cluster_reports(data_dir):
        for record in records:
            if (
                file["report_type"] == "pod"
                and record.time
                and not record.is_anomalous("pod")
            ):
                label_pairs = [
                    label.split(":")
                    for label in (record.text("podlabels") or "").split("|")
                    if label.count(":") == 1
                ]
                labels = _format_tags(
                    (key.replace("label_", ""), value) for key, value in label_pairs
                )
                cpu = [
                    record.number(f"pod{kind}cpucoreseconds")
                    for kind in ("usage", "request")
                ]
                memory = [
                    record.number(f"pod{kind}memorybyteseconds")
                    for kind in ("usage", "request")
                ]
                pod_key = (
                    file["source_id"],
                    record.time.date(),
                    *record.texts("namespace node pod"),
                    labels,
                )
                rows.append(
                    (*pod_key, 1, *cpu, max(cpu), max(memory), record.text("noderole"))
                )
    return _aggregate_rows(rows, sum, sum, sum, sum, sum, max)


def cloud_source_processing_run(data_dir: str) -> list[tuple]:
    rows = []
    for file, records in _read_bills(data_dir):
        bill_key = (file["source_id"], file["billing_month"], file["manifest_id"])
        rows.append((*bill_key, int(file["rejected"]), 0, None, None, 0.0, 0.0))
        for record in (record for record in records if record.time):
            cost = record.number(_COST_COLUMNS[file["provider_type"]])
            rows.append(
                (
                    *bill_key,
                    0,
                    1,
                    record.time.date(),
                    record.time.date(),
                    cost,
                    cost * file["markup"],
                )
            )
    return _aggregate_rows(rows, sum, sum, min, max, sum, sum)
