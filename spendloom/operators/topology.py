"""Dimensions derived from line items: cluster nodes, projects and volumes, and GCP service locations.

Each is an aggregate whose `combine_*` function also merges new rows incrementally into the stored ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.functions.dates import utc_day
from spendloom.functions.frames import (
    aggregate,
    with_columns_evaluated_once,
    max_measures,
    select_columns,
    union_all,
)
from spendloom.functions.labels import parse_labels
from spendloom.functions.sql import zero_if_null, literal, text

_API_SERVER_PROJECT = "platform-apiserver"
_INVENTORY_KEYS = ["kind", "source_id", "item", "detail", "locator"]


def collect_node_role_signals(
    pod_usage: DataFrame, cluster_labels: DataFrame
) -> DataFrame:
    """Collect the per-node signals from pod usage and node labels that `build_node_topology` uses to assign roles."""
    pod_signals = aggregate(
        pod_usage.where("node <> ''"),
        [
            "source_id",
            "node",
            f"{text('resource_id')} AS resource_id",
            f"{text('node_role')} AS reported_role",
        ],
        cpu_cores=f"max({zero_if_null('node_capacity_cpu_cores')})",
        runs_api_server=f"max(namespace = '{_API_SERVER_PROJECT}')",
        first_seen="min(interval_start)",
        last_seen="max(interval_start)",
    )
    distinct_labels = aggregate(
        cluster_labels.where("kind = 'node'"), ["source_id", "entity AS node", "labels"]
    )
    label_signals = select_columns(
        with_columns_evaluated_once(distinct_labels, label_set=parse_labels("labels")),
        "source_id",
        "node",
        labelled_infra="label_set['node_role_kubernetes_io'] = 'infra'",
        architecture=text("lower(label_set['kubernetes_io_arch'])"),
    )
    return combine_evidence(union_all([pod_signals, label_signals]))


def combine_evidence(evidence: DataFrame) -> DataFrame:
    """Merge `collect_node_role_signals` rows into one row per node."""
    max_columns = [
        "resource_id",
        "reported_role",
        "cpu_cores",
        "runs_api_server",
        "labelled_infra",
        "architecture",
        "last_seen",
    ]
    return aggregate(
        evidence,
        ["source_id", "node"],
        first_seen="min(first_seen)",
        **max_measures(*max_columns),
    )


def build_node_topology(evidence: DataFrame) -> DataFrame:
    """Return the nodes that ran a pod. Older collectors report no role, so it is inferred from the other signals."""
    return select_columns(
        evidence.where("first_seen IS NOT NULL"),
        "source_id",
        "node",
        "resource_id",
        "cpu_cores",
        node_role="coalesce(reported_role, IF(runs_api_server, 'master', IF(labelled_infra, 'infra', 'worker')))",
        architecture="architecture",
        first_seen="first_seen",
        last_seen="last_seen",
    )


def build_inventory(
    pod_usage: DataFrame, storage_usage: DataFrame, gcp_line_items: DataFrame
) -> DataFrame:
    """List cluster projects, volumes and GCP project-service-region combinations with first and last seen dates."""

    def extract_entries(
        df: DataFrame, kind: str, time_column: str, **columns: str
    ) -> DataFrame:
        column_exprs = {name: text(column) for name, column in columns.items()}
        return select_columns(
            df,
            "source_id",
            kind=literal(kind),
            first_day=utc_day(time_column),
            last_day=utc_day(time_column),
            **column_exprs,
        )

    volume_columns = {
        "item": "persistentvolume",
        "detail": "persistentvolumeclaim",
        "locator": "csi_volume_handle",
    }
    service_columns = {
        "item": "project_id",
        "detail": "service_id",
        "locator": "location_region",
    }
    return combine_inventory(
        union_all(
            [
                extract_entries(
                    pod_usage, "project", "interval_start", item="namespace"
                ),
                extract_entries(
                    storage_usage, "volume", "interval_start", **volume_columns
                ),
                extract_entries(
                    gcp_line_items, "gcp", "usage_start_time", **service_columns
                ),
            ]
        )
    )


def combine_inventory(entries: DataFrame) -> DataFrame:
    """Merge `build_inventory` rows into one row per inventory entry."""
    return aggregate(
        entries, _INVENTORY_KEYS, first_day="min(first_day)", last_day="max(last_day)"
    )
