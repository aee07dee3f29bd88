"""Builders for synthetic input table rows. Unspecified columns default to null."""

from __future__ import annotations

import csv
import io
import json
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spendloom.sources.schemas import TABLE_SCHEMAS

GIB = 2.0**30
AWS = 1
AZURE = 2
GCP = 3
CLUSTER = 10
OTHER_CLUSTER = 11

_RATE_TYPE = pa.struct(
    {
        **dict.fromkeys(["metric", "cost_type", "tag_key", "tag_value"], pa.string()),
        "is_default": pa.bool_(),
        "rate": pa.float64(),
    }
)
_PRICE_LIST_TYPE = pa.struct(
    {
        "list_name": pa.string(),
        "priority": pa.int32(),
        "valid_from": pa.date32(),
        "valid_to": pa.date32(),
        "rates": pa.list_(_RATE_TYPE),
    }
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    TABLE_SCHEMAS["cost_sources"]["price_lists"]: pa.list_(_PRICE_LIST_TYPE),
}

_ids = count(1)


def utc_timestamp(text: str) -> datetime:
    """Parse a string such as '02-01' or '02-01 05:00' as a UTC timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}").replace(tzinfo=UTC)


def utc_date(text: str) -> date:
    return utc_timestamp(text).date()


def add_file(folder: str | Path, table: str, rows: list[dict]) -> None:
    """Append one Parquet file to a table, serializing dict values as JSON strings."""
    schema = pa.schema(
        {
            name: _ARROW_TYPES[data_type]
            for name, data_type in TABLE_SCHEMAS[table].items()
        }
    )
    assert all(
        set(row) <= set(schema.names) for row in rows
    ), f"{table} has no such column"
    serialized_rows = [
        {
            name: json.dumps(value) if isinstance(value, dict) else value
            for name, value in row.items()
        }
        for row in rows
    ]
    table_dir = Path(folder, f"{table}.parquet")
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(serialized_rows, schema),
        table_dir / f"part-{next(_ids)}.parquet",
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for table in TABLE_SCHEMAS:
        add_file(folder, table, tables.pop(table, []))
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def aws_line(time: str = "02-01", cost: float | None = 1.0, **columns: object) -> dict:
    return {
        "source_id": AWS,
        "lineitem_usagestartdate": utc_timestamp(time),
        "lineitem_usageenddate": utc_timestamp(time),
        "landed_at": utc_timestamp(time),
        "lineitem_usageaccountid": "007",
        "lineitem_lineitemtype": "Usage",
        "lineitem_productcode": "AmazonEC2",
        "lineitem_unblendedcost": cost,
        **columns,
    }


def azure_line(
    time: str = "02-01", cost: float | None = 1.0, **columns: object
) -> dict:
    defaults = {
        "source_id": AZURE,
        "usage_time": utc_timestamp(time),
        "landed_at": utc_timestamp(time),
        "subscriptionid": "sub",
    }
    return {**defaults, "costinbillingcurrency": cost, **columns}


def gcp_line(time: str = "02-01", cost: float | None = 1.0, **columns: object) -> dict:
    defaults = {
        "source_id": GCP,
        "usage_start_time": utc_timestamp(time),
        "landed_at": utc_timestamp(time),
        "billing_account_id": "billing",
    }
    return {
        **defaults,
        "invoice_month": f"{utc_timestamp(time):%Y%m}",
        "cost": cost,
        **columns,
    }


def usage_record(time: str = "02-01", **columns: object) -> dict:
    return {
        "source_id": CLUSTER,
        "interval_start": utc_timestamp(time),
        "landed_at": utc_timestamp(time),
        **columns,
    }


def pod_hour(time: str = "02-01", cores: float = 1.0, **columns: object) -> dict:
    """Build a usage record for a pod using `cores` cores for one hour on a four-core node."""
    defaults = {
        "namespace": "shop",
        "pod": "web",
        "node": "node-a",
        "resource_id": "i-aaa",
        "pod_usage_cpu_core_seconds": cores * 3600,
        "node_capacity_cpu_cores": 4.0,
        "node_capacity_cpu_core_seconds": 4 * 3600.0,
    }
    return usage_record(time, **{**defaults, **columns})


def volume_hour(
    claim_name: str,
    capacity_gib: float = 1.0,
    labels: dict | None = None,
    **columns: object,
) -> dict:
    defaults = {
        "namespace": "shop",
        "persistentvolumeclaim": claim_name,
        "persistentvolume": f"volume-{claim_name}",
        "persistentvolumeclaim_labels": labels,
        "persistentvolumeclaim_capacity_bytes": capacity_gib * GIB,
        "persistentvolumeclaim_capacity_byte_seconds": capacity_gib * GIB * 3600,
    }
    return usage_record(**{**defaults, **columns})


def vm_hour(time: str = "02-01", **columns: object) -> dict:
    """Build a usage record for a four-core VM running for one hour."""
    defaults = {
        "namespace": "shop",
        "vm_name": "vm",
        "node": "node-a",
        "vm_cpu_request_cores": 4.0,
    }
    return usage_record(time, vm_uptime_total_seconds=3600.0, **{**defaults, **columns})


def gpu_hour(namespace: str, mig_profile: str, time: str = "02-01") -> dict:
    device = {
        "node": "node-a",
        "gpu_uuid": "gpu-1",
        "gpu_vendor_name": "nvidia",
        "gpu_model_name": "A100",
    }
    mig_usage = {
        "mig_profile": mig_profile,
        "mig_instance_id": mig_profile,
        "gpu_pod_uptime": 3600.0,
    }
    return usage_record(time, namespace=namespace, pod="trainer", **device, **mig_usage)


def gpu_node(time: str = "02-01") -> dict:
    """Build a label record for a node with one GPU."""
    labels = {
        "nvidia_com_gpu_present": "True",
        "nvidia_com_gpu_count": "1",
        "nvidia_com_gpu_product": "A100",
    }
    return usage_record(time, kind="node", entity="node-a", labels=labels)


def source(source_id: int, provider_type: str, **columns: object) -> dict:
    defaults = {
        "source_id": source_id,
        "provider_type": provider_type,
        "source_name": f"source-{source_id}",
    }
    return {**defaults, "pending_delete": False, **columns}


def rate(metric: str, value: float | None, **columns: object) -> dict:
    return {"metric": metric, "cost_type": "Infrastructure", "rate": value, **columns}


def price_list(*rates: dict, **columns: object) -> dict:
    default_validity = {"valid_from": date(2000, 1, 1), "valid_to": date(9999, 12, 31)}
    return {
        "list_name": "list",
        "priority": 1,
        **default_validity,
        "rates": list(rates),
        **columns,
    }


def tag_key(
    provider_type: str, key: str, enabled: bool = True, **columns: object
) -> dict:
    return {
        "tag_key_id": next(_ids),
        "provider_type": provider_type,
        "tag_key": key,
        "enabled": enabled,
        **columns,
    }


def org_row(unit_id: str, **columns: object) -> dict:
    defaults = {
        "org_row_id": next(_ids),
        "source_id": AWS,
        "org_unit_id": unit_id,
        "org_unit_name": unit_id.title(),
    }
    return {**defaults, "created_on": date(2023, 1, 1), **columns}


def csv_text(*records: list, line_end: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(records)
    return buffer.getvalue()


def report_file(
    content: str | None, manifest_id: int = 1, created: str = "02-05", **columns: object
) -> dict:
    return {
        "file_id": next(_ids),
        "source_id": AWS,
        "provider_type": "AWS",
        "manifest_id": manifest_id,
        "manifest_created_at": utc_timestamp(created),
        "billing_month": utc_date("02-01"),
        "file_name": "report.csv",
        "content": content,
        "landed_at": utc_timestamp(created),
        **columns,
    }


def aws_bill(*charges: tuple[str, float], **columns: object) -> dict:
    """Build a complete AWS billing file with one record per (day, cost) pair."""
    column_names = "UsageAccountId LineItemType ProductCode ResourceId UsageAmount UnblendedRate BlendedCost CurrencyCode"
    header = [
        f"lineItem/{name}"
        for name in ["UsageStartDate", "UnblendedCost", *column_names.split()]
    ]
    records = (
        [
            f"2024-{day}T00:00:00Z",
            cost,
            "007",
            "Usage",
            "AmazonS3",
            "bucket",
            1,
            1,
            1,
            "USD",
        ]
        for day, cost in charges
    )
    return report_file(csv_text(header, *records), **columns)


def pod_report(hours: int | None, pod: str = "web", **columns: object) -> dict:
    """Build a pod report for 1 February with hourly records, each using one core."""
    header = "interval_start namespace pod node pod_usage_cpu_core_seconds pod_usage_memory_byte_seconds pod_labels"
    records = (
        [f"2024-02-01 {hour:02}:00:00 +0000 UTC", "shop", pod, "node-a", 3600, 0, ""]
        for hour in range(hours or 1)
    )
    defaults = {
        "source_id": CLUSTER,
        "provider_type": "Cluster",
        "report_day": utc_date("02-01"),
        "report_hours": hours,
    }
    return report_file(csv_text(header.split(), *records), **{**defaults, **columns})
