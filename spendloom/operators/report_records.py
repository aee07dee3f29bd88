"""Parse delivered CSV files into typed line items that match the line table schemas.

Each record gets an `outcome`: 'landed', 'malformed' (wrong field count or unparseable timestamp) or
'anomalous'. Missing columns default to null for strings and 0 for numbers. Tags, labels and credits are
normalized from provider-specific formats to JSON objects.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from spendloom.functions import csv_text
from spendloom.functions.dates import utc_day
from spendloom.functions.frames import (
    aggregate,
    with_columns,
    with_columns_evaluated_once,
    max_measures,
    select_columns,
    sum_measures,
)
from spendloom.functions.labels import (
    label_entry,
    parse_json_strict,
    label_set,
    parse_labels,
)
from spendloom.functions.sql import zero_if_null, case_when, literal, matches
from spendloom.operators.deliveries import COLUMN_ALIASES
from spendloom.sources.schemas import LINE_TABLE_SCHEMAS

# Values above this threshold indicate a counter overflow in the collector.
ANOMALY_THRESHOLD = 1e18

RECORDS_PER_PART = 1000

# Rates and gauges, which are aggregated per day with max instead of sum.
_NON_ADDITIVE_COLUMNS = {
    "lineitem_unblendedrate",
    "node_capacity_cpu_cores",
    "node_capacity_memory_bytes",
    "persistentvolumeclaim_capacity_bytes",
    "vm_cpu_request_cores",
    "vm_memory_request_bytes",
    "gpu_memory_capacity_mib",
}

_FILE_COLUMNS = ["file_id", "manifest_id", "source_id", "landed_at"]
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def _get_data_columns(table: str) -> dict[str, str]:
    return {
        name: dtype
        for name, dtype in LINE_TABLE_SCHEMAS[table].items()
        if name not in _FILE_COLUMNS
    }


CLUSTER_REPORT_COLUMNS = {
    "pod": _get_data_columns("pod_usage"),
    "storage": _get_data_columns("storage_usage"),
    "node_labels": {
        "interval_start": "timestamp",
        "node": "string",
        "node_labels": "string",
    },
    "namespace_labels": {
        "interval_start": "timestamp",
        "namespace": "string",
        "namespace_labels": "string",
    },
    "vm": _get_data_columns("vm_usage"),
    "gpu": _get_data_columns("gpu_usage"),
}


def _make_utc_parser(pattern: str) -> Callable[[str], str]:
    return (
        lambda value: f"IF({matches(value, pattern)}, try_cast(concat(left({value}, 19), 'Z') AS timestamp), NULL)"
    )


def _parse_azure_date(value: str) -> str:
    iso_date = rf"regexp_replace({value}, '^([0-9]{{2}})/([0-9]{{2}})/([0-9]{{4}})$', '$3-$1-$2')"
    return f"IF({matches(iso_date, _DATE_PATTERN)}, try_cast(concat({iso_date}, 'T00:00:00Z') AS timestamp), NULL)"


def _find_prefixed_columns(prefix: str) -> str:
    """Return SQL for the (key, position) of each header column named `<prefix><key>`."""
    key = f"IF(startswith(name, {literal(prefix)}), substring(name, {len(prefix) + 1}), NULL)"
    key_positions = f"transform(header, (name, position) -> named_struct('key', {key}, 'position', position))"
    return f"filter({key_positions}, found -> found.key IS NOT NULL)"


def _pack_columns_as_json(columns: str) -> str:
    entries = f"transform({columns}, found -> {label_entry('found.key', 'get(cells, found.position)')})"
    return f"""to_json({label_set(f"filter({entries}, tag -> tag.value <> '')")})"""


def _parse_azure_tags(value: str) -> str:
    return f"""to_json({parse_labels(f"IF(contains({value}, '{{'), {value}, concat('{{', {value}, '}}'))")})"""


def _parse_gcp_labels(value: str) -> str:
    return f"to_json({label_set(parse_json_strict(value, 'array<struct<key:string,value:string>>'))})"


def _parse_gcp_credit(value: str) -> str:
    """Return SQL for the amount of the first credit in a list serialized as JSON or as a Python literal."""
    credits_expr = parse_json_strict(
        rf"regexp_replace({value}, '\\b(None|True|False)\\b', 'null')",
        "array<struct<amount:double>>",
        True,
    )
    return zero_if_null(f"get({credits_expr}, 0).amount")


def _parse_cluster_labels(value: str) -> str:
    pairs = f"filter(transform(split({value}, '[|]'), piece -> split(piece, ':')), halves -> size(halves) = 2)"
    label = label_entry("replace(halves[0], 'label_')", "halves[1]")
    labels = label_set(f"transform({pairs}, halves -> {label})")
    # Short-circuit on null, the common case: a record has at most two of the six label columns.
    return f"IF({value} IS NULL, '{{}}', to_json({labels}))"


@dataclass(frozen=True)
class _Dialect:
    """CSV parsing rules for one provider type.

    `columns` is the output schema, with the line's timestamp first; those in `converted` need more than a cast.
    `file_columns` are copied from the file's row, and `per_file` expressions are precomputed from its header.
    """

    columns: Mapping[str, str]
    read_time: Callable[[str], str]
    file_columns: tuple[str, ...]
    converted: Mapping[str, str]
    header_names: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    loose_headers: bool = True
    per_file: Mapping[str, str] = field(default_factory=dict)
    is_anomalous: str = "false"

    def names_of(self, column: str) -> tuple[str, ...]:
        return self.header_names.get(column, (column,))


_CLUSTER_COLUMNS = {
    name: dtype
    for columns in CLUSTER_REPORT_COLUMNS.values()
    for name, dtype in columns.items()
}
_COUNTER_POSITIONS = "transform(header, (name, position) -> IF(name RLIKE '_(seconds|bytes)$', position, NULL))"

_DIALECTS = {
    "AWS": _Dialect(
        _get_data_columns("aws_line_items"),
        _make_utc_parser(f"{_DATE_PATTERN}T{_TIME_PATTERN}Z"),
        ("billing_month",),
        {
            "resourcetags": _pack_columns_as_json("tag_columns"),
            "costcategory": _pack_columns_as_json("category_columns"),
        },
        per_file={
            "tag_columns": _find_prefixed_columns("resourceTags/user:"),
            "category_columns": _find_prefixed_columns("costCategory/"),
        },
    ),
    "Azure": _Dialect(
        _get_data_columns("azure_line_items"),
        _parse_azure_date,
        ("billing_month",),
        {"tags": _parse_azure_tags("tags")},
        header_names={
            "usage_time": ("date",),
            **{name: (name, alias) for name, alias in COLUMN_ALIASES.items()},
        },
    ),
    "GCP": _Dialect(
        _get_data_columns("gcp_line_items"),
        _make_utc_parser(f"{_DATE_PATTERN} {_TIME_PATTERN}[+]00:00"),
        ("billing_month",),
        {
            "labels": _parse_gcp_labels("labels"),
            "system_labels": _parse_gcp_labels("system_labels"),
            "credit_amount": _parse_gcp_credit("credits"),
            "credits": "to_json(named_struct('amount', credit_amount))",
        },
    ),
    "Cluster": _Dialect(
        _CLUSTER_COLUMNS,
        _make_utc_parser(f"{_DATE_PATTERN} {_TIME_PATTERN} [+]0000 UTC"),
        ("report_type", "report_month", "report_day"),
        {
            name: _parse_cluster_labels(name)
            for name in _CLUSTER_COLUMNS
            if name.endswith("_labels")
        },
        loose_headers=False,
        per_file={"counters": f"array_compact({_COUNTER_POSITIONS})"},
        is_anomalous=(
            "report_type IN ('pod', 'storage') AND"
            f" exists(counters, position -> {csv_text.exceeds('cells[position]', ANOMALY_THRESHOLD)})"
        ),
    ),
}


def _split_and_repartition(files: DataFrame, records_per_part: int) -> DataFrame:
    """Split files on record boundaries and rebalance the chunks. Each `part` keeps its file's `header`."""
    with_header = with_columns_evaluated_once(
        files, header=csv_text.parse_header("content")
    )
    parts = with_header.selectExpr(
        "*",
        f"posexplode({csv_text.parts('content', records_per_part)}) AS (part_no, part)",
    )
    return parts.drop("content").hint("rebalance", "file_id", "part_no")


def _with_column_positions(parts: DataFrame, dialect: _Dialect) -> DataFrame:
    """Add the header's `width` and an `at_<name>` index for each known column (-1 if it is missing)."""
    normalize_name = csv_text.loose_name if dialect.loose_headers else str
    with_names = with_columns_evaluated_once(
        parts,
        names=(
            csv_text.normalize_column_names("header")
            if dialect.loose_headers
            else "header"
        ),
    )
    positions = {
        f"at_{name}": f"int(array_position(names, '{normalize_name(name)}')) - 1"
        for column in dialect.columns
        for name in dialect.names_of(column)
    }
    return with_columns(
        with_names, width="size(header)", **dialect.per_file, **positions
    )


def parse_records(
    files: DataFrame, provider: str, records_per_part: int = RECORDS_PER_PART
) -> DataFrame:
    """Parse one provider type's files into records. `files` needs the file metadata, `content` and `landed_at`.

    Column positions are resolved once per part, so each record needs only array lookups.
    """
    dialect = _DIALECTS[provider]
    parts = _with_column_positions(
        _split_and_repartition(files, records_per_part), dialect
    )
    records = parts.selectExpr(
        "*", f"posexplode({csv_text.split_records('part')}) AS (record_no, record)"
    )

    def cell_expr(column: str) -> str:
        return f"coalesce({', '.join(f'get(cells, at_{name})' for name in dialect.names_of(column))})"

    with_cells = with_columns_evaluated_once(
        records.where("part_no > 0 OR record_no > 0"), cells=csv_text.cells("record")
    )
    raw_df = with_columns(
        with_cells, **{column: cell_expr(column) for column in dialect.columns}
    )

    parsers = {"string": str, "double": csv_text.number, "timestamp": dialect.read_time}
    typed_exprs = {
        name: parsers[dtype](name)
        for name, dtype in dialect.columns.items()
        if name not in dialect.converted
    }
    timestamp_expr = next(iter(typed_exprs.values()))
    outcomes = [
        (f"size(cells) <> width OR {timestamp_expr} IS NULL", "'malformed'"),
        (dialect.is_anomalous, "'anomalous'"),
    ]
    return select_columns(
        raw_df,
        *_FILE_COLUMNS,
        *dialect.file_columns,
        outcome=case_when(outcomes, "'landed'"),
        **typed_exprs,
        **dialect.converted,
    )


def count_records_by_outcome(records: DataFrame, time_col: str) -> DataFrame:
    """Return each file's record counts by outcome and the date range of its records."""
    counts = {
        f"{outcome}_records": f"count_if(outcome = '{outcome}')"
        for outcome in ("landed", "malformed", "anomalous")
    }
    date_bounds = {
        "first_day": utc_day(f"min({time_col})"),
        "last_day": utc_day(f"max({time_col})"),
    }
    return aggregate(records, ["file_id"], **counts, **date_bounds)


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that are neither malformed nor anomalous."""
    return records.where("outcome = 'landed'").drop("outcome")


def extract_cluster_lines(records: DataFrame, report_type: str) -> DataFrame:
    """Return the valid lines of one cluster report type. For pods, add effective usage: max(usage, request)."""
    report_records = filter_valid_records(records).where(
        f"report_type = {literal(report_type)}"
    )
    lines = select_columns(
        report_records,
        *_FILE_COLUMNS,
        "report_month",
        "report_day",
        *CLUSTER_REPORT_COLUMNS[report_type],
    )
    if report_type != "pod":
        return lines
    units = ("cpu_core_seconds", "memory_byte_seconds")
    return with_columns(
        lines,
        **{
            f"pod_effective_{unit}": f"greatest(pod_usage_{unit}, pod_request_{unit})"
            for unit in units
        },
    )


def aggregate_lines_by_day(hourly_df: DataFrame, time_col: str) -> DataFrame:
    """Aggregate hourly lines by source, day and all string and date columns."""
    keys = [name for name, dtype in hourly_df.dtypes if dtype in ("string", "date")]
    measures = [name for name, dtype in hourly_df.dtypes if dtype == "double"]
    return aggregate(
        hourly_df,
        ["source_id", f"{utc_day(time_col)} AS usage_date", *keys],
        line_count="count(*)",
        first_time=f"min({time_col})",
        last_time=f"max({time_col})",
        **sum_measures(
            *(name for name in measures if name not in _NON_ADDITIVE_COLUMNS)
        ),
        **max_measures(*(name for name in measures if name in _NON_ADDITIVE_COLUMNS)),
    )
