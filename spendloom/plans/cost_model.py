"""Apply cluster cost models: attribute cloud costs, price usage and distribute overhead to projects."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from spendloom.functions.dates import USAGE_MONTH, month_end, month_start
from spendloom.functions.frames import (
    aggregate,
    zero_filled_columns,
    with_columns,
    select_columns,
    zero_snapped_sum_measures,
    union_all,
)
from spendloom.functions.sql import literal, is_in
from spendloom.operators import (
    cost_breakdown,
    distribution,
    gpus,
    pricing,
    rates,
    virtual_machines,
)
from spendloom.operators.cluster_usage import (
    CLUSTER_DAY_KEYS,
    PROJECT_NODE_DAY_KEYS,
    PROJECT_DAY_KEYS,
)
from spendloom.operators.cost_shares import compute_infrastructure_costs
from spendloom.operators.distribution import (
    GPU_POOL,
    OVERHEAD_POOLS,
    POOLS,
    UNATTRIBUTED_POOLS,
    DistributionConfig,
)
from spendloom.operators.rollups import CLUSTER_ROLLUPS, OVERHEAD_ROLLUPS
from spendloom.operators.source_terms import with_source_settings
from spendloom.plans import tables
from spendloom.plans.attribution import Attribution
from spendloom.plans.cloud_summaries import store_rollups
from spendloom.plans.cluster_days import (
    DailyClusterUsage,
    StoredDailyUsage,
    StoredProjectHours,
    has_stored_daily_usage,
)
from spendloom.plans.overhead_settings import (
    save_overhead_settings,
    load_overhead_settings,
)
from spendloom.plans.shared import (
    Plan,
    Reuse,
    run_in_parallel,
    once,
    stored,
    stored_for_reuse,
)
from spendloom.plans.tagged_tables import replace_tagged
from spendloom.sources.inputs import Inputs
from spendloom.sources.scope import FULL_SCOPE, Scope
from spendloom.sources.scratch import materialize
from spendloom.sources.warehouse import Warehouse

CLOUD_RATE_TYPE = "cloud"

# Each rate type maps to a `CostModel` property named `<rate type>_costs` that returns its charges.
CHARGE_RATE_TYPES = (
    "usage",
    "label_usage",
    "node_and_cluster",
    "node_label",
    "project_label",
    "claim",
    "virtual_machine",
    "gpu_used",
    "gpu_idle",
)

# Intermediate tables to materialize because the GPU jobs read them twice.
GPU_TABLES = ("gpus", "gpu_idle_costs")

_CHARGE_COLUMNS = [*PROJECT_NODE_DAY_KEYS, "cost_type", "metric", "tag_key", "cost"]
_AMOUNT_COLUMNS = [
    "raw_cost",
    "markup_cost",
    "infrastructure_cost",
    "supplementary_cost",
    "cpu_cost",
    "memory_cost",
    "gpu_cost",
    "distributed_cost",
    "data_in_gb",
    "data_out_gb",
]


class CostModel(Plan):
    """Compute all costs for the clusters and days in scope from line items, pricing each day at its month's rates.

    Attributing cloud spend requires data from every cluster, so by default pricing and attribution share the daily
    tables of all clusters. If only one charge type is needed, disable `reuse` or limit it to specific tables.
    `line_columns` is passed to `attribution` for callers that also summarize it.
    """

    def __init__(
        self,
        inputs: Inputs,
        scope: Scope = FULL_SCOPE,
        warehouse: Warehouse | None = None,
        reuse: Reuse = True,
        line_columns: Sequence[str] = (),
        clusters: DailyClusterUsage | StoredDailyUsage | None = None,
    ) -> None:
        super().__init__(inputs.spark, reuse)
        self.inputs = inputs
        self.scope = scope
        self.warehouse = warehouse
        self.overhead = load_overhead_settings(warehouse)
        usage_scope = scope.all_sources() if reuse is True else scope
        self.clusters = clusters or DailyClusterUsage(
            inputs, usage_scope, warehouse, reuse
        )
        self._line_columns = line_columns

    @once
    def attribution(self) -> Attribution:
        return Attribution(
            self.inputs,
            self.scope.all_sources(),
            self.warehouse,
            columns=self._line_columns,
            reuse=bool(self._line_columns),
            clusters=self.clusters if self._reuse is True else None,
        )

    @stored_for_reuse
    def card(self) -> DataFrame:
        """The rate card for the sources in scope. Other clusters have no rates, so they incur no charges."""
        return rates.build_rate_card(
            rates.build_rate_periods(
                self.inputs["cost_sources"].where(self.scope.covers_source())
            )
        )

    def _with_card(self, *table_names: str) -> list[DataFrame]:
        """Return the named `DailyClusterUsage` tables, followed by the rate card."""
        daily_dfs, rate_card = run_in_parallel(
            self.spark, lambda: self.clusters.gather(*table_names), lambda: self.card
        )
        return [*daily_dfs, rate_card]

    @property
    def usage_costs(self) -> DataFrame:
        return pricing.usage_costs(*self._with_card("occupancy", "storage_usage"))

    @property
    def label_usage_costs(self) -> DataFrame:
        return pricing.compute_label_usage_charges(
            *self._with_card("labelled_pods", "storage_summary")
        )

    @property
    def node_and_cluster_costs(self) -> DataFrame:
        return pricing.node_and_cluster_costs(*self._with_card("occupancy", "nodes"))

    @property
    def node_label_costs(self) -> DataFrame:
        return pricing.node_label_costs(*self._with_card("labelled_pods", "nodes"))

    @property
    def project_label_costs(self) -> DataFrame:
        return pricing.project_label_costs(*self._with_card("labels", "project_hours"))

    @once
    def claim_costs(self) -> DataFrame:
        return pricing.claim_costs(*self._with_card("storage_summary"))

    @once
    def virtual_machine_costs(self) -> DataFrame:
        return virtual_machines.compute_vm_costs(
            *self._with_card("machines", "labelled_pods")
        )

    @property
    def gpu_used_costs(self) -> DataFrame:
        return gpus.compute_usage_costs(*self._with_card("gpus"))

    @stored_for_reuse
    def gpu_idle_costs(self) -> DataFrame:
        return gpus.compute_idle_costs(*self._with_card("gpus", "timed_labels"))

    @property
    def charges(self) -> DataFrame:
        """The union of all rate card charges, each tagged with its rate type."""
        charge_dfs = self.gather(
            *(f"{rate_type}_costs" for rate_type in CHARGE_RATE_TYPES)
        )

        def select_charge_columns(rate_type: str, costs: DataFrame) -> DataFrame:
            return select_columns(
                costs,
                *(name for name in _CHARGE_COLUMNS if name in costs.columns),
                rate_type=literal(rate_type),
            )

        return union_all(map(select_charge_columns, CHARGE_RATE_TYPES, charge_dfs))

    @stored
    def priced(self) -> DataFrame:
        """`charges` aggregated to fact rows. Node and cluster charges count as CPU or memory cost, per their allocation basis."""
        resource_expr = "IF(rate_type = 'node_and_cluster', IF(by_memory, 'memory', 'cpu'), split_part(metric, '_', 1))"
        cost_exprs = {
            f"{name}_cost": f"IF({resource_expr} = '{name}', cost, 0D)"
            for name in ("cpu", "memory")
        }
        charges = with_columns(
            with_source_settings(
                self.charges, self.inputs["cost_sources"], "by_memory"
            ),
            **cost_exprs,
        )
        totals = aggregate(
            charges,
            [*PROJECT_NODE_DAY_KEYS, "rate_type"],
            **pricing.COST_BY_TYPE,
            **zero_snapped_sum_measures(*cost_exprs),
        )
        gpu_cost_expr = "IF(startswith(rate_type, 'gpu_'), infrastructure_cost + supplementary_cost, 0D)"
        return _to_fact_rows(with_columns(totals, gpu_cost=gpu_cost_expr), "cost")

    @property
    def cloud_spend(self) -> DataFrame:
        return self._in_scope(self.attribution.cloud_spend)

    @stored
    def cloud(self) -> DataFrame:
        """Attributed cloud spend as fact rows."""
        costs = compute_infrastructure_costs(
            self.cloud_spend, self.inputs["cost_sources"]
        )
        return _to_fact_rows(
            with_columns(costs, rate_type=literal(CLOUD_RATE_TYPE)), "cost"
        )

    @property
    def costs(self) -> DataFrame:
        """All cost rows, before any distribution."""
        return union_all(self.gather("cloud", "priced"))

    @property
    def distributed_overhead(self) -> DataFrame:
        """Platform and idle worker costs distributed to user projects. GPU costs are distributed separately."""
        return self._distribute(
            with_columns(self.costs, cost="total_cost - gpu_cost"), OVERHEAD_POOLS
        )

    @property
    def distributed_unattributed(self) -> DataFrame:
        """Unclaimed cloud disk and node network costs distributed to user projects."""
        return self._distribute(
            with_columns(self.cloud, cost="total_cost"), UNATTRIBUTED_POOLS
        )

    def distributed_gpus(self, as_of: date) -> DataFrame:
        """Distribute idle GPU costs for completed months to the projects that used the GPUs."""
        distributed_costs = distribution.distribute_idle_gpus(
            self.gpu_idle_costs, self.clusters.gpus, as_of, self.overhead
        )
        return _to_fact_rows(distributed_costs, "distributed")

    def distributed(self, as_of: date) -> DataFrame:
        usage_based_dfs = self.gather(
            "distributed_overhead", "distributed_unattributed"
        )
        return union_all([*usage_based_dfs, self.distributed_gpus(as_of)])

    def facts(self, as_of: date) -> DataFrame:
        """Return the cost rows and the distribution rows derived from them."""
        return union_all([self.costs, self.distributed(as_of)])

    def costs_by_rate(self, as_of: date) -> DataFrame:
        distributed_costs = self.distributed(as_of)
        return cost_breakdown.costs_by_rate(self.charges, self.cloud, distributed_costs)

    @property
    def costs_by_rate_name(self) -> DataFrame:
        sources = self.inputs["cost_sources"].where(self.scope.covers_source())
        return cost_breakdown.costs_by_rate_name(
            self.charges,
            rates.compute_named_rate_shares(sources, self.inputs["rate_names"]),
        )

    @property
    def costs_by_labels(self) -> DataFrame:
        costs, vm_costs, pvc_costs = self.gather(
            "costs", "virtual_machine_costs", "claim_costs"
        )
        labelled_tables = ("labelled_pods", "storage_summary", "labelled_gpus")
        pods, storage, gpu_usage, nodes, rate_card = self._with_card(
            *labelled_tables, "nodes"
        )
        direct_costs = [
            cost_breakdown.allocate_usage_costs_to_labels(pods, storage, rate_card),
            cost_breakdown.allocate_node_costs_to_labels(
                pricing.compute_node_label_shares(pods, nodes, rate_card)
            ),
            cost_breakdown.allocate_vm_costs_to_labels(vm_costs, pods),
            cost_breakdown.allocate_pvc_costs_to_labels(pvc_costs, storage),
            gpus.compute_usage_costs(gpu_usage, rate_card, "label_set"),
        ]
        return cost_breakdown.costs_by_labels(
            costs, direct_costs, pods, self.inputs["cost_sources"]
        )

    @property
    def gpu_devices(self) -> DataFrame:
        return self._in_scope(gpus.compute_daily_device_costs(*self._with_card("gpus")))

    @property
    def machine_totals(self) -> DataFrame:
        vm_costs, pvc_costs, overhead = self.gather(
            "virtual_machine_costs", "claim_costs", "distributed_overhead"
        )
        vms, pods, rate_card = self._with_card("machines", "labelled_pods")
        sources = self.inputs["cost_sources"]
        return self._in_scope(
            virtual_machines.machine_totals(
                vms, pods, sources, rate_card, vm_costs, pvc_costs, overhead
            )
        )

    def _in_scope(self, df: DataFrame) -> DataFrame:
        return df.where(self.scope.covers_source())

    def _distribute(self, costs: DataFrame, pools: Sequence[str]) -> DataFrame:
        project_hours = self._in_scope(self.clusters.project_hours)
        distributed_costs = distribution.distribute_by_usage(
            costs, pools, project_hours, self.inputs["cost_sources"], self.overhead
        )
        return _to_fact_rows(distributed_costs, "distributed")


class WarehouseCostModel(CostModel):
    """Cost model backed by stored cloud spend and, unless `clusters` is provided, stored daily usage.

    It does not read cloud line items or rows from other clusters.
    """

    def __init__(
        self,
        inputs: Inputs,
        scope: Scope,
        warehouse: Warehouse,
        clusters: DailyClusterUsage | StoredDailyUsage | None = None,
    ) -> None:
        super().__init__(
            inputs,
            scope,
            warehouse,
            clusters=clusters or StoredDailyUsage(inputs, scope, warehouse),
        )

    @property
    def cloud_spend(self) -> DataFrame:
        return self.warehouse.read(tables.CLOUD_SPEND, self.scope.covers())

    @property
    def cloud(self) -> DataFrame:
        return (
            super().cloud
            if self.warehouse.exists(tables.CLOUD_SPEND)
            else self.priced.limit(0)
        )


class StoredCostModel(WarehouseCostModel):
    """Cost model that uses the stored cost rows as is, even if rates have changed since they were written."""

    @stored
    def costs(self) -> DataFrame:
        return self.warehouse.read(
            tables.CLUSTER_COSTS, f"{self.scope.covers()} AND row_kind = 'cost'"
        )

    @property
    def cloud(self) -> DataFrame:
        return self.costs.where(f"rate_type = '{CLOUD_RATE_TYPE}'")

    @property
    def gpu_idle_costs(self) -> DataFrame:
        idle_costs = self.warehouse.read(
            tables.CLUSTER_COSTS, f"{self.scope.covers()} AND rate_type = 'gpu_idle'"
        )
        return select_columns(idle_costs, *PROJECT_NODE_DAY_KEYS, cost="total_cost")


def build_pricing_model(
    inputs: Inputs, warehouse: Warehouse, scope: Scope
) -> CostModel:
    """Build a cost model from the stored daily tables, falling back to line items if they don't exist yet."""
    if not has_stored_daily_usage(warehouse):
        return CostModel(inputs, scope, warehouse)
    if not warehouse.exists(tables.CLOUD_SPEND) and not warehouse.exists(
        tables.REPORT_MANIFESTS
    ):
        refresh_infrastructure_costs(inputs, warehouse)
    return WarehouseCostModel(inputs, scope, warehouse)


def load_priced_model(
    inputs: Inputs,
    warehouse: Warehouse,
    scope: Scope,
    reuse: Reuse = True,
    days: type[StoredDailyUsage] = StoredDailyUsage,
) -> CostModel:
    """Load a cost model from the stored cost rows and daily tables, falling back to line items if either is missing."""
    if has_stored_daily_usage(warehouse) and warehouse.exists(tables.CLUSTER_COSTS):
        return StoredCostModel(inputs, scope, warehouse, days(inputs, scope, warehouse))
    return CostModel(inputs, scope, warehouse, reuse)


def _to_fact_rows(df: DataFrame, row_kind: str) -> DataFrame:
    """Conform `df` to the fact table's cost row schema, filling missing amounts with zero. Requires a rate_type column."""
    input_columns = set(df.columns)
    return select_columns(
        df,
        *PROJECT_DAY_KEYS,
        node="node" if "node" in input_columns else "string(NULL)",
        usage_month=USAGE_MONTH,
        row_kind=literal(row_kind),
        rate_type="rate_type",
        **{
            **dict.fromkeys(_AMOUNT_COLUMNS, "0D"),
            **zero_filled_columns(*input_columns.intersection(_AMOUNT_COLUMNS)),
        },
        total_cost="raw_cost + markup_cost + infrastructure_cost + supplementary_cost",
    )


def _refresh_overhead_rollups(warehouse: Warehouse, scope: Scope) -> None:
    store_rollups(
        warehouse,
        OVERHEAD_ROLLUPS,
        warehouse.read(tables.CLUSTER_COSTS),
        scope.covers(),
    )


def store_cost_rows(
    warehouse: Warehouse, scope: Scope, rate_types: Iterable[str], df: DataFrame
) -> None:
    """Overwrite the fact rows in scope for the given rate types, preserving usage rows and other rate types."""
    warehouse.replace(
        tables.CLUSTER_COSTS,
        df,
        f"{scope.covers()} AND {is_in('rate_type', rate_types)}",
    )
    if warehouse.exists(tables.ROLLUPS[OVERHEAD_ROLLUPS.name]):
        _refresh_overhead_rollups(warehouse, scope)


def refresh_infrastructure_costs(
    inputs: Inputs, warehouse: Warehouse, scope: Scope = FULL_SCOPE
) -> None:
    """Write attributed cloud spend to the fact table for the clusters and days in scope."""
    warehouse.replace(
        tables.CLOUD_SPEND,
        CostModel(inputs, scope, warehouse, reuse=False).cloud_spend,
        scope.covers(),
    )
    store_cost_rows(
        warehouse,
        scope,
        [CLOUD_RATE_TYPE],
        WarehouseCostModel(inputs, scope, warehouse).cloud,
    )


def distribute_overhead(
    inputs: Inputs, warehouse: Warehouse, scope: Scope = FULL_SCOPE
) -> None:
    """Overwrite the platform and worker distribution rows for the clusters and days in scope."""
    model = load_priced_model(inputs, warehouse, scope)
    store_cost_rows(warehouse, scope, OVERHEAD_POOLS, model.distributed_overhead)


def distribute_unattributed(
    inputs: Inputs, warehouse: Warehouse, scope: Scope = FULL_SCOPE
) -> None:
    """Overwrite the storage and network distribution rows for the clusters and days in scope."""
    model = load_priced_model(inputs, warehouse, scope, reuse=False)
    store_cost_rows(
        warehouse, scope, UNATTRIBUTED_POOLS, model.distributed_unattributed
    )


def distribute_gpus(
    inputs: Inputs, warehouse: Warehouse, as_of: date, scope: Scope = FULL_SCOPE
) -> None:
    """Overwrite the GPU distribution rows for the clusters and days in scope. Run this after month end."""
    model = load_priced_model(inputs, warehouse, scope, reuse=GPU_TABLES)
    store_cost_rows(warehouse, scope, [GPU_POOL], model.distributed_gpus(as_of))


def close_gpu_months(
    inputs: Inputs, warehouse: Warehouse, as_of: date, since: date
) -> None:
    """Distribute outstanding idle GPU costs for completed months, starting with the month of `since`."""
    if month_start(since) >= month_start(as_of):
        return
    completed_months = Scope(
        start=month_start(since), end=month_end(month_start(as_of, -1))
    )
    rollup_filter = f"{completed_months.covers()} AND rate_type = '{GPU_POOL}'"
    # The rollup is written last, so any day it contains has been fully processed.
    processed_days = warehouse.read(
        tables.ROLLUPS[OVERHEAD_ROLLUPS.name], rollup_filter
    )
    distributed_costs = materialize(
        StoredCostModel(inputs, completed_months, warehouse).distributed_gpus(as_of),
        "gpu-shares",
    )
    date_bounds = {"first_day": "min(usage_date)", "last_day": "max(usage_date)"}
    date_ranges = aggregate(
        distributed_costs.join(processed_days, CLUSTER_DAY_KEYS, "anti"),
        ["source_id", "usage_month"],
        **date_bounds,
    )
    if pending_ranges := date_ranges.drop("usage_month").collect():
        scope = Scope.of_spans(pending_ranges)
        store_cost_rows(
            warehouse, scope, [GPU_POOL], distributed_costs.where(scope.covers())
        )


def redistribute(
    inputs: Inputs,
    warehouse: Warehouse,
    as_of: date,
    scope: Scope = FULL_SCOPE,
    platform_patterns: Sequence[str] = (),
    pools: Mapping[str, str] | None = None,
) -> None:
    """Save new shared cost settings and use them to redistribute the stored costs in scope without repricing.

    `pools` maps a pool (platform, worker, storage, network or gpu) to a SQL predicate on cost_sources that selects
    the sources it is enabled for. `platform_patterns` adds matching projects to the platform group.
    """
    pool_switches = (
        distribution.build_pool_switches(inputs["cost_sources"], pools)
        if pools
        else None
    )
    save_overhead_settings(
        warehouse, DistributionConfig(platform_patterns, pool_switches)
    )
    model = load_priced_model(inputs, warehouse, scope, days=StoredProjectHours)
    store_cost_rows(warehouse, scope, POOLS.values(), model.distributed(as_of))
    if warehouse.exists(tables.VIRTUAL_MACHINES):
        refresh_machine_costs(inputs, warehouse, scope)


def store_cluster_rollups(model: CostModel, warehouse: Warehouse) -> None:
    """Overwrite the cluster report tables for the model's scope. Usage is rolled up in parallel with pricing."""
    scope_filter = model.scope.covers()
    _, costs = run_in_parallel(
        model.spark,
        lambda: store_rollups(
            warehouse,
            CLUSTER_ROLLUPS.only("pod", "volume"),
            model.clusters.facts,
            scope_filter,
        ),
        lambda: model.costs,
    )
    store_rollups(
        warehouse, CLUSTER_ROLLUPS.only("cost", "network"), costs, scope_filter
    )


def store_gpu_devices(model: CostModel, warehouse: Warehouse) -> None:
    """Overwrite the GPU report table for the model's scope."""
    warehouse.replace(tables.GPU_DEVICES, model.gpu_devices, model.scope.covers())


def store_label_costs(model: CostModel, warehouse: Warehouse) -> None:
    """Overwrite the cost breakdown by label for the model's scope."""
    label_costs = with_columns(model.costs_by_labels, row_kind="'cost'")
    replace_tagged(
        warehouse,
        tables.CLUSTER_LABEL_COSTS,
        label_costs,
        model.scope.covers(),
        model.clusters.register,
    )


def store_cost_facts(model: CostModel, warehouse: Warehouse, as_of: date) -> None:
    """Overwrite the fact table's cost and distribution rows for the model's scope.

    All rate types are replaced in a single write, so readers never see new costs with a stale distribution,
    and removed rates leave no stale rows.
    """
    warehouse.replace(tables.CLUSTER_COSTS, model.facts(as_of), model.scope.covers())
    _refresh_overhead_rollups(warehouse, model.scope)


def store_costs(model: CostModel, warehouse: Warehouse, as_of: date) -> None:
    """Overwrite the fact table and report tables for the model's scope."""
    run_in_parallel(
        model.spark,
        lambda: store_cost_facts(model, warehouse, as_of),
        lambda: store_cluster_rollups(model, warehouse),
        lambda: store_gpu_devices(model, warehouse),
    )


def apply_cost_model(
    inputs: Inputs, warehouse: Warehouse, as_of: date, scope: Scope = FULL_SCOPE
) -> None:
    """Compute and distribute costs for the clusters and days in scope, and refresh their report tables."""
    model = build_pricing_model(inputs, warehouse, scope)
    store_costs(model, warehouse, as_of)
    refresh_stored_breakdowns(model, warehouse)


def refresh_stored_breakdowns(model: CostModel, warehouse: Warehouse) -> None:
    """Refresh the label and VM cost breakdowns, if they exist, to keep them in sync with the fact table."""
    if warehouse.exists(tables.CLUSTER_LABEL_COSTS):
        store_label_costs(model, warehouse)
    if warehouse.exists(tables.VIRTUAL_MACHINES):
        refresh_machine_costs(model.inputs, warehouse, model.scope)


def store_vm_totals(model: CostModel, warehouse: Warehouse) -> None:
    """Overwrite the VM summary for the model's scope, which must cover whole months."""
    warehouse.replace(
        tables.VIRTUAL_MACHINES, model.machine_totals, model.scope.covers_months()
    )


def refresh_machine_costs(
    inputs: Inputs, warehouse: Warehouse, scope: Scope = FULL_SCOPE
) -> None:
    """Fully rebuild the VM summary for each month that overlaps the scope."""
    store_vm_totals(
        load_priced_model(inputs, warehouse, scope.whole_months()), warehouse
    )
