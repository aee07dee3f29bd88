"""End-to-end tests: partial runs and reruns after new line items or config changes must match a full rebuild."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spendloom import Inputs, Scope, Warehouse
from spendloom.plans import tables
from spendloom.plans.cluster_processing import process_cluster_sources
from spendloom.plans.landing import land_cluster_reports, with_landed_inputs
from spendloom.plans.markup import apply_markup
from spendloom.plans.reconciliation import (
    reconcile_cloud_costs,
    reconcile_cluster_usage,
)
from spendloom.plans.reporting import ReportRequest, build_report
from spendloom.plans.shared import parallel_map
from spendloom.plans.tag_mapping import apply_tag_mapping, resummarize_after_tag_change
from spendloom.sources.schemas import LINE_TABLE_SCHEMAS, TABLE_SCHEMAS
from tests.comparing import assert_rows_equal, corrupt_files
from tests.rows import (
    AWS,
    CLUSTER,
    OTHER_CLUSTER,
    utc_timestamp,
    aws_line,
    azure_line,
    csv_text,
    utc_date,
    gpu_hour,
    gpu_node,
    vm_hour,
    pod_hour,
    pod_report,
    price_list,
    rate,
    source,
    tag_key,
    volume_hour,
)
from tests.stopping import stopped_before_writing

pytestmark = pytest.mark.slow

TODAY = utc_date("03-15")
LAST_OF_FEBRUARY = utc_date("02-29")
STANDALONE_CLUSTER = 12


def build_input_tables(
    markup_percent: float = 10.0, cpu_rate: float = 1.0, **extra_rows: list[dict]
) -> dict[str, list[dict]]:
    """Build rows for an AWS-hosted cluster with a VM and a GPU, two clusters on no known cloud, and an Azure source."""
    rates = [
        rate("cpu_core_usage_per_hour", cpu_rate),
        rate("cpu_core_usage_per_hour", 2.0, tag_key="env", tag_value="prod"),
        rate("gpu_cost_per_month", 4872.0, tag_key="nvidia", tag_value="A100"),
    ]
    days = ("01-31", "02-01")
    labels = {"env": "prod", "vm_kubevirt_io_name": "vm"}
    pods = [
        {"pod_labels": labels},
        {"namespace": "kube-dns"},
        {"namespace": "logs"},
        {
            "source_id": OTHER_CLUSTER,
            "resource_id": "i-bbb",
            "pod_labels": {"env": "prod"},
        },
        {"source_id": STANDALONE_CLUSTER, "resource_id": "metal"},
    ]
    charges = [{"lineitem_resourceid": "i-aaa"}, {"resourcetags": {"env": "prod"}}]
    base_tables = {
        "aws_line_items": [
            aws_line(day, 8.0, **charge) for day in days for charge in charges
        ],
        "azure_line_items": [azure_line(day) for day in days],
        "pod_usage": [pod_hour(day, **pod) for day in days for pod in pods],
        "storage_usage": [volume_hour("disk", labels={"env": "test", "tier": "gold"})],
        "vm_usage": [
            vm_hour(day, vm_persistentvolumeclaim_name="disk") for day in days
        ],
        "gpu_usage": [gpu_hour("shop", "3g.20gb", day) for day in days],
        "cluster_labels": [gpu_node(day) for day in days],
        "cost_sources": [
            source(AWS, "AWS", markup_percent=markup_percent),
            source(CLUSTER, "Cluster", price_lists=[price_list(*rates)]),
        ],
    }
    default_tag_keys = [
        tag_key(provider_type, "env", parent_key="stage")
        for provider_type in ("AWS", "Cluster")
    ] + [tag_key("Cluster", "tier")]
    return {
        table: rows + extra_rows.get(table, []) for table, rows in base_tables.items()
    } | {"tag_keys": extra_rows.get("tag_keys", default_tag_keys)}


def list_warehouse_files(warehouse: Warehouse, *path_fragments: str) -> set[Path]:
    return {
        path
        for path in Path(warehouse.root).rglob("part-*")
        if all(fragment in str(path) for fragment in path_fragments)
    }


def corrupt_line_files(inputs: Inputs) -> Inputs:
    corrupt_files(
        path
        for table in LINE_TABLE_SCHEMAS
        for path in Path(inputs.folder, f"{table}.parquet").iterdir()
    )
    return inputs


def test_cluster_manifests_are_marked_complete_only_after_costs_are_written(
    inputs_of, warehouse
):
    def make_node_label_report(*label_strings: str) -> dict:
        records = (
            ["2024-02-01 00:00:00 +0000 UTC", "node-a", labels]
            for labels in label_strings
        )
        return pod_report(1) | {
            "content": csv_text(["interval_start", "node", "node_labels"], *records)
        }

    cost_sources = [
        source(
            CLUSTER,
            "Cluster",
            price_lists=[price_list(rate("cpu_core_usage_per_hour", 1.0))],
        )
    ]
    config_tables = {
        "cost_sources": cost_sources,
        "tag_keys": [tag_key("Cluster", "a"), tag_key("Cluster", "c")],
    }
    initial_reports = [pod_report(2), make_node_label_report("a:b|c:d", "a:bc")]
    process_cluster_sources(
        inputs_of(report_files=initial_reports, **config_tables), warehouse, TODAY
    )

    updated_inputs = inputs_of(
        report_files=[*initial_reports, pod_report(5, manifest_id=2)], **config_tables
    )
    with stopped_before_writing(tables.CLUSTER_COSTS):
        process_cluster_sources(updated_inputs, warehouse, TODAY, Scope([CLUSTER]))
    manifests_df = warehouse.read(tables.REPORT_MANIFESTS).select(
        "manifest_id", "state"
    )
    assert_rows_equal(manifests_df, [(1, "complete"), (2, "landed")])
    process_cluster_sources(updated_inputs, warehouse, TODAY)

    assert_rows_equal(
        warehouse.read(tables.REPORT_MANIFESTS).select("state"), [("complete",)] * 2
    )
    assert_rows_equal(
        warehouse.read(tables.CLUSTER_USAGE, "row_kind = 'pod'").select("labels"),
        [("a=b|c=d",)],
    )
    # The report omits node capacity, so unallocated capacity is negative by the project's entire usage.
    shop_df = warehouse.read(tables.CLUSTER_COSTS, "namespace = 'shop'")
    assert_rows_equal(
        shop_df.selectExpr("sum(total_cost)", "sum(distributed_cost)"), [(5.0, -5.0)]
    )
    files_before = list_warehouse_files(warehouse)
    process_cluster_sources(updated_inputs, warehouse, TODAY)
    assert list_warehouse_files(warehouse) == files_before


def write_to_folder(inputs: Inputs, folder: Path) -> str:
    def write_table(table: str) -> None:
        pq.write_table(inputs[table].toArrow(), folder / f"{table}.parquet")

    parallel_map(inputs.spark, write_table, TABLE_SCHEMAS)
    return str(folder)
