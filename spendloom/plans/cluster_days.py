"""Daily cluster tables shared by summaries, pricing and cloud attribution, and the jobs that write them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.functions.dates import USAGE_MONTH, utc_day
from spendloom.functions.frames import (
    aggregate,
    with_columns,
    select_columns,
    sum_measures,
    union_all,
)
from spendloom.operators import cluster_usage, tag_catalog, topology
from spendloom.operators.cluster_usage import (
    PROJECT_NODE_DAY_KEYS,
    POD_HOUR_COLUMNS,
    POD_LABELS,
    STORAGE_MONTH_COLUMNS,
    VOLUME_LABELS,
    with_inherited_labels,
    with_merged_labels,
)
from spendloom.operators.gpus import aggregate_daily_gpu_usage
from spendloom.operators.source_terms import with_source_settings
from spendloom.operators.tag_register import TagRegistry
from spendloom.operators.tag_renaming import restore_original_rows
from spendloom.operators.virtual_machines import aggregate_vm_versions
from spendloom.plans import tables
from spendloom.plans.shared import (
    Plan,
    Reuse,
    parallel_map,
    run_in_parallel,
    once,
    stored,
    stored_for_reuse,
)
from spendloom.plans.tagged_tables import replace_tagged
from spendloom.sources.inputs import Inputs
from spendloom.sources.scope import FULL_SCOPE, Scope
from spendloom.sources.warehouse import Table, Warehouse

# DataFrames worth reusing: a job that makes one pass each over pods and volumes reads these twice.
PODS_AND_LABELS = ("detailed_pods", "labels")

# Maps each table stored alongside the usage facts to the `DailyClusterUsage` attribute that populates it.
_PRICING_INPUT_TABLES = {
    tables.DAILY_NODES: "nodes",
    tables.DAILY_LABELS: "timed_labels",
    tables.DAILY_VMS: "machines",
    tables.DAILY_GPUS: "labelled_gpus",
}


class DailyClusterUsage(Plan):
    """Cluster usage for the scope, aggregated to daily grain.

    With `reuse`, each DataFrame is materialized on first use to avoid repeated scans across outputs. Without it,
    each output is a single lazy plan that reads only the columns it needs.

    A node's role is derived from its full history, so its idle capacity is allocated consistently for any date
    range. That history comes from the node dimension if a warehouse is given; otherwise the inputs are scanned.
    """

    def __init__(
        self,
        inputs: Inputs,
        scope: Scope = FULL_SCOPE,
        warehouse: Warehouse | None = None,
        reuse: Reuse = True,
    ) -> None:
        super().__init__(inputs.spark, reuse)
        self.inputs = inputs.within(scope)
        self.register = TagRegistry(inputs["tag_keys"])
        self._all_inputs = inputs
        self.scope = scope
        self._warehouse = warehouse

    @stored
    def detailed_pods(self) -> DataFrame:
        return cluster_usage.aggregate_daily_pod_usage(
            self.inputs["pod_usage"], "pod", "resource_id", *POD_LABELS
        )

    def _pods(self, *detail_columns: str) -> DataFrame:
        """Return daily pod hours with at least the given detail columns."""
        if self.reuses("detailed_pods"):
            return self.detailed_pods
        return cluster_usage.aggregate_daily_pod_usage(
            self.inputs["pod_usage"], *detail_columns
        )

    @property
    def project_hours(self) -> DataFrame:
        return self._pods()

    @property
    def pod_machines(self) -> DataFrame:
        return self._pods("resource_id")

    @property
    def placements(self) -> DataFrame:
        return self._pods("pod")

    @property
    def scheduled_pods(self) -> DataFrame:
        return (
            self._pods("resource_id", *POD_LABELS).where("node IS NOT NULL").drop("pod")
        )

    @stored_for_reuse
    def volumes(self) -> DataFrame:
        return cluster_usage.aggregate_daily_volume_usage(self.inputs["storage_usage"])

    @stored_for_reuse
    def labels(self) -> DataFrame:
        return cluster_usage.get_latest_daily_labels(self.inputs["cluster_labels"])

    @stored_for_reuse
    def timed_labels(self) -> DataFrame:
        return cluster_usage.with_running_hours(
            self.labels, self.inputs["cluster_labels"]
        )

    @once
    def enabled_labels(self) -> DataFrame:
        """Labels that pods and volumes can inherit. Most node labels are disabled and are dropped before the join."""
        return cluster_usage.filter_enabled_labels(self.labels, self.register)

    @stored_for_reuse
    def gpus(self) -> DataFrame:
        return aggregate_daily_gpu_usage(self.inputs["gpu_usage"])

    @property
    def labelled_gpus(self) -> DataFrame:
        return cluster_usage.with_pod_labels(
            *self.gather("gpus", "detailed_pods", "enabled_labels"), self.register
        )

    @stored
    def machines(self) -> DataFrame:
        return aggregate_vm_versions(self.inputs["vm_usage"])

    @once
    def node_roles(self) -> DataFrame:
        if self._warehouse:
            return refresh_nodes(self._all_inputs, self._warehouse, self.scope)
        return topology.build_node_topology(
            _read_node_role_signals(self._all_inputs.within(self.scope.all_days()))
        )

    @stored
    def nodes(self) -> DataFrame:
        """Daily capacity and pod usage per node, with the allocation method and target project for idle capacity."""
        roles = self.node_roles
        daily_nodes = cluster_usage.aggregate_daily_nodes(self.inputs["pod_usage"])
        if self.reuses("detailed_pods"):
            daily_nodes = cluster_usage.with_pod_hours(daily_nodes, self.detailed_pods)
        return with_source_settings(
            cluster_usage.with_idle_project(daily_nodes, roles),
            self.inputs["cost_sources"],
            "by_memory",
        )

    @stored_for_reuse
    def occupancy(self) -> DataFrame:
        return cluster_usage.compute_node_occupancy(
            *self.gather("project_hours", "nodes")
        )

    @property
    def mounts(self) -> DataFrame:
        return cluster_usage.join_volumes_to_nodes(
            *self.gather("volumes", "placements")
        )

    @stored_for_reuse
    def labelled_pods(self) -> DataFrame:
        """Pod hours with their `label_set`. Rows are not regrouped by label set, as sums and listings don't need it."""
        pods_with_inherited_labels = with_inherited_labels(
            *self.gather("scheduled_pods", "enabled_labels")
        )
        return with_merged_labels(pods_with_inherited_labels, self.register, POD_LABELS)

    @stored_for_reuse
    def labelled_mounts(self) -> DataFrame:
        mounts_with_inherited_labels = with_inherited_labels(
            *self.gather("mounts", "enabled_labels")
        )
        return with_merged_labels(
            mounts_with_inherited_labels, self.register, VOLUME_LABELS
        )

    @property
    def pod_summary(self) -> DataFrame:
        return cluster_usage.pod_summary(self.labelled_pods)

    @stored_for_reuse
    def storage_summary(self) -> DataFrame:
        return cluster_usage.storage_summary(self.labelled_mounts)

    @property
    def storage_usage(self) -> DataFrame:
        """Volume usage per claim and node. Includes labels only when `storage_summary` is reused."""
        return (
            self.storage_summary
            if self.reuses("storage_summary")
            else cluster_usage.storage_usage(self.mounts)
        )

    @property
    def facts(self) -> DataFrame:
        """Usage rows for the cluster fact table."""
        usage_facts = cluster_usage.build_usage_facts(
            *self.gather("pod_summary", "storage_summary", "nodes")
        )
        return with_columns(usage_facts, usage_month=USAGE_MONTH)

    @property
    def label_values(self) -> DataFrame:
        """Rows for the pod and volume label catalog."""
        return tag_catalog.extract_cluster_label_values(
            *self.gather("scheduled_pods", "mounts", "enabled_labels"), self.register
        )


class StoredDailyUsage(Plan):
    """The pricing inputs of `DailyClusterUsage`, read from the scope's warehouse partitions instead of raw usage."""

    def __init__(self, inputs: Inputs, scope: Scope, warehouse: Warehouse) -> None:
        super().__init__(inputs.spark, reuse=True)
        self.register = TagRegistry(inputs["tag_keys"])
        self.scope = scope
        self._cost_sources = inputs["cost_sources"]
        self._warehouse = warehouse

    def _read(self, table: Table) -> DataFrame:
        return self._warehouse.read(table, self.scope.covers())

    @stored
    def facts(self) -> DataFrame:
        """Usage facts with their original labels restored, because rates refer to labels before tag mapping."""
        return restore_original_rows(self._read(tables.CLUSTER_USAGE))

    @property
    def labelled_pods(self) -> DataFrame:
        return self.facts.where("row_kind = 'pod'").select(
            *PROJECT_NODE_DAY_KEYS, "label_set", *POD_HOUR_COLUMNS
        )

    @property
    def storage_summary(self) -> DataFrame:
        return self.facts.where("row_kind = 'storage'").select(
            *PROJECT_NODE_DAY_KEYS, "claim", "label_set", *STORAGE_MONTH_COLUMNS
        )

    @once
    def nodes(self) -> DataFrame:
        return with_source_settings(
            self._read(tables.DAILY_NODES).drop("usage_month"),
            self._cost_sources,
            "by_memory",
        )

    @stored
    def occupancy(self) -> DataFrame:
        return cluster_usage.compute_node_occupancy(self.labelled_pods, self.nodes)

    @once
    def labels(self) -> DataFrame:
        return self._read(tables.DAILY_LABELS)

    @once
    def machines(self) -> DataFrame:
        return self._read(tables.DAILY_VMS)

    @once
    def gpus(self) -> DataFrame:
        return self._read(tables.DAILY_GPUS)

    project_hours, storage_usage, timed_labels, labelled_gpus = (
        labelled_pods,
        storage_summary,
        labels,
        gpus,
    )


class StoredProjectHours(StoredDailyUsage):
    """Variant of `StoredDailyUsage` for jobs that only need project hours. Avoids reading or materializing labels."""

    @stored
    def project_hours(self) -> DataFrame:
        return aggregate(
            self._read(tables.CLUSTER_USAGE).where("row_kind = 'pod'"),
            PROJECT_NODE_DAY_KEYS,
            **sum_measures(*POD_HOUR_COLUMNS),
        )


def _read_node_role_signals(inputs: Inputs) -> DataFrame:
    return topology.collect_node_role_signals(
        inputs["pod_usage"], inputs["cluster_labels"]
    )


def refresh_nodes(
    inputs: Inputs, warehouse: Warehouse, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Merge the scope's node role signals into the node dimension and return the updated dimension.

    The first run does a full scan so that later runs only need to read their own date range.
    """
    inputs_to_scan = inputs.within(scope) if warehouse.exists(tables.NODES) else inputs
    warehouse.merge(
        tables.NODES, _read_node_role_signals(inputs_to_scan), topology.combine_evidence
    )
    return topology.build_node_topology(warehouse.read(tables.NODES))


def find_role_change_date_ranges(
    inputs: Inputs, warehouse: Warehouse, scope: Scope
) -> DataFrame:
    """Return the stored `source_id`, `first_day` and `last_day` of nodes whose role the scope's data would change."""
    stored_signals = warehouse.read(tables.NODES, scope.covers_source())
    merged_signals = topology.combine_evidence(
        union_all([stored_signals, _read_node_role_signals(inputs.within(scope))])
    )
    changed_nodes = topology.build_node_topology(stored_signals).join(
        topology.build_node_topology(merged_signals),
        ["source_id", "node", "node_role"],
        "anti",
    )
    return select_columns(
        changed_nodes,
        "source_id",
        first_day=utc_day("first_seen"),
        last_day=utc_day("last_seen"),
    )


def refresh_inventory(
    inputs: Inputs, warehouse: Warehouse, scope: Scope = FULL_SCOPE
) -> None:
    """Merge the projects, volumes and GCP service locations in the scope into the stored inventory."""
    scoped_inputs = inputs.within(scope)
    updates = topology.build_inventory(
        scoped_inputs["pod_usage"],
        scoped_inputs["storage_usage"],
        scoped_inputs["gcp_line_items"],
    )
    warehouse.merge(tables.INVENTORY, updates, topology.combine_inventory)


def store_cluster_usage(clusters: DailyClusterUsage, warehouse: Warehouse) -> None:
    """Overwrite the cluster usage facts for the plan's scope."""
    replace_tagged(
        warehouse,
        tables.CLUSTER_USAGE,
        clusters.facts,
        clusters.scope.covers(),
        clusters.register,
    )


def store_daily_cluster_tables(
    clusters: DailyClusterUsage, warehouse: Warehouse
) -> None:
    """Overwrite the plan's scope in the usage facts and the other tables that `StoredDailyUsage` reads."""

    def store_pricing_input(table: Table) -> None:
        # Cost model settings are not persisted because they are looked up again on every pricing run.
        df = getattr(clusters, _PRICING_INPUT_TABLES[table]).drop("by_memory")
        warehouse.replace(
            table, with_columns(df, usage_month=USAGE_MONTH), clusters.scope.covers()
        )

    run_in_parallel(
        clusters.spark,
        lambda: store_cluster_usage(clusters, warehouse),
        lambda: parallel_map(
            clusters.spark, store_pricing_input, _PRICING_INPUT_TABLES
        ),
    )


def has_stored_daily_usage(warehouse: Warehouse) -> bool:
    return all(map(warehouse.exists, (tables.CLUSTER_USAGE, *_PRICING_INPUT_TABLES)))


def refresh_cluster_usage(
    inputs: Inputs, warehouse: Warehouse, scope: Scope = FULL_SCOPE
) -> None:
    """Update the node roles, then overwrite the cluster usage facts and pricing inputs for the scope."""
    store_daily_cluster_tables(
        DailyClusterUsage(inputs, scope, warehouse, reuse=PODS_AND_LABELS), warehouse
    )


def read_cluster_facts(warehouse: Warehouse) -> DataFrame:
    """Read the full cluster fact table: usage rows, plus cost rows once pricing has run."""
    existing_tables = filter(
        warehouse.exists, (tables.CLUSTER_USAGE, tables.CLUSTER_COSTS)
    )
    return union_all(map(warehouse.read, existing_tables))
