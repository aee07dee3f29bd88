"""Supported report types, with their source tables and measures."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from spendloom.functions.frames import with_columns, join_null_safe
from spendloom.functions.sql import is_in
from spendloom.operators import org_units, utilization, virtual_machines
from spendloom.operators.cluster_usage import NODE_DAY_KEYS, PROJECT_NODE_DAY_KEYS
from spendloom.operators.distribution import POOL_AMOUNTS
from spendloom.operators.rollups import (
    AWS_ROLLUPS,
    AZURE_ROLLUPS,
    CLOUD_ON_CLUSTER_ROLLUPS,
    CLUSTER_ROLLUPS,
    GCP_ROLLUPS,
    OVERHEAD_ROLLUPS,
    RollupFamily,
)
from spendloom.plans import tables
from spendloom.sources.warehouse import Table

AWS_COST_TYPES = (
    "unblended_cost",
    "blended_cost",
    "savingsplan_cost",
    "amortized_cost",
)
ORG_UNIT_FIELDS = frozenset(["org_unit", "entity_type", "entity_id", "entity_name"])


class ReportEnrichment(NamedTuple):
    """Fields and measures that `join` adds to the detail rows from other tables when a request uses them."""

    offers: frozenset[str]
    tables: tuple[Table, ...]
    join: Callable[..., DataFrame]


@dataclass(frozen=True)
class ReportType:
    """Source tables and measures of a report type. The first measure is the default sort key.

    Reports read the rollups of `subject` in `family`, falling back to `details`. `finer` maps a set column to the
    table that breaks the details down by that column. `money` expressions are in the currency of the source
    identified by the `source` column, and may reference `markup` and, for AWS, the requested `{cost_type}`.

    `money` and `quantities` are summed. Measures in `counted_once` repeat across rows and are deduplicated at their
    own grain; these grains must nest, from finest to coarsest. `derived` measures are computed from the sums.
    """

    details: Table
    family: RollupFamily | None = None
    subject: str | None = None
    money: Mapping[str, str] = field(default_factory=dict)
    quantities: Mapping[str, str] = field(default_factory=dict)
    counted_once: Mapping[str, Sequence[str]] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)
    finer: Mapping[str, Table] = field(default_factory=dict)
    extension: ReportEnrichment | None = None
    source: str = "source_id"
    is_monthly: bool = False
    is_about_usage: bool = False

    @property
    def measures(self) -> list[str]:
        base_measures = (
            [*self.quantities, *self.money]
            if self.is_about_usage
            else [*self.money, *self.quantities]
        )
        return [*base_measures, *self.derived]


def _passthrough_columns(*columns: str) -> dict[str, str]:
    return {column: column for column in columns}


def _build_cloud_cost_measures(cost: str, credit: str = "0D") -> dict[str, str]:
    """Build cloud cost measures. All cloud cost is infrastructure; only cluster price lists add supplementary cost."""
    total_cost = f"{cost} * (1 + markup) + {credit}"
    return {
        "total_cost": total_cost,
        "raw_cost": cost,
        "markup_cost": f"{cost} * markup",
        "credit_amount": credit,
        "infrastructure_cost": total_cost,
        "supplementary_cost": "0D",
    }


def _build_cloud_report_types(cost_report: ReportType) -> dict[str, ReportType]:
    """Return the cost report type plus a variant that includes usage for each service family."""
    subjects = {
        "instance_types": "compute",
        "storage": "storage",
        "network": "network",
        "database": "database",
    }
    usage_report = replace(cost_report, quantities=_passthrough_columns("usage_amount"))
    return {
        "costs": cost_report,
        **{
            name: replace(usage_report, subject=subject)
            for name, subject in subjects.items()
        },
    }


def _build_pod_report_type(resource: str) -> ReportType:
    """Build a report type for pod usage, node capacity and cost, including unused capacity and wasted cost."""
    hours = {
        f"{metric}_hours": f"{resource}_{metric}_hours"
        for metric in ("usage", "request", "limit", "capacity")
    }
    measure_grains = {
        "total_cost": PROJECT_NODE_DAY_KEYS,
        "capacity_hours": NODE_DAY_KEYS,
    }
    derived = {
        **utilization.UNUSED_MEASURES,
        **utilization.efficiency_exprs("total_cost"),
    }
    join_tables = tables.DAILY_NODES, tables.CLUSTER_COSTS
    return ReportType(
        tables.CLUSTER_USAGE,
        CLUSTER_ROLLUPS,
        "pod",
        money={"total_cost": f"{resource}_cost"},
        quantities=hours,
        counted_once=measure_grains,
        derived=derived,
        extension=ReportEnrichment(
            frozenset([*measure_grains, *derived]),
            join_tables,
            utilization.with_capacity_and_cost,
        ),
        is_about_usage=True,
    )


def _with_vm_tags(
    machines: DataFrame, versions: DataFrame, usage: DataFrame
) -> DataFrame:
    tags_df = virtual_machines.build_vm_tags(
        versions, usage.where("row_kind = 'pod'"), usage.where("row_kind = 'storage'")
    )
    tagged_df = join_null_safe(machines, tags_df, tags_df.columns[:-1], "left")
    return with_columns(tagged_df, tag_set="map_from_entries(tags)")


def _build_capacity_report_type(resource: str) -> ReportType:
    """Build a report type for node and cluster utilization. A node's capacity is the sum of its pod and idle rows."""

    def hours_expr(metric: str, *row_kinds: str) -> str:
        return f"IF({is_in('row_kind', row_kinds)}, {resource}_{metric}_hours, 0D)"

    quantities = {
        "capacity_hours": hours_expr("effective", "pod", "unallocated"),
        "usage_hours": hours_expr("usage", "pod"),
        "request_hours": hours_expr("request", "pod"),
        "idle_hours": hours_expr("effective", "unallocated"),
    }
    return ReportType(tables.CLUSTER_USAGE, quantities=quantities)


_AWS_COST_MEASURES = _build_cloud_cost_measures("{cost_type}")
_COST_MEASURES_WITH_CREDITS = _build_cloud_cost_measures("cost", "credit_amount")
_CLUSTER_COST_MEASURES = _passthrough_columns(
    "total_cost", "raw_cost", "markup_cost", "infrastructure_cost", "supplementary_cost"
)
_DISTRIBUTED_COST_MEASURES = {
    **_CLUSTER_COST_MEASURES,
    "total_cost": "total_cost + distributed_cost",
    "distributed_cost": "distributed_cost",
    **POOL_AMOUNTS,
}

_AWS_COST_REPORT = ReportType(
    tables.CLOUD_SUMMARIES["AWS"],
    AWS_ROLLUPS,
    "cost",
    _AWS_COST_MEASURES,
    finer={"category_set": tables.AWS_CATEGORIES},
    extension=ReportEnrichment(
        ORG_UNIT_FIELDS, (tables.ORG_TREE,), org_units.by_unit_entries
    ),
)
_AWS_INSTANCE_REPORT = ReportType(
    tables.AWS_INSTANCES,
    money=_AWS_COST_MEASURES,
    quantities=_passthrough_columns("usage_amount"),
    is_monthly=True,
)
_ATTRIBUTED_COST_REPORT = ReportType(
    tables.ALL_CLOUDS_ON_CLUSTER,
    CLOUD_ON_CLUSTER_ROLLUPS,
    "cost",
    _COST_MEASURES_WITH_CREDITS,
    finer={"tag_set": tables.TAGGED_CLOUDS_ON_CLUSTER},
    source="cloud_source_id",
)

REPORT_TYPES: Mapping[str, Mapping[str, ReportType]] = {
    "AWS": {
        **_build_cloud_report_types(_AWS_COST_REPORT),
        "instances": _AWS_INSTANCE_REPORT,
    },
    "Azure": _build_cloud_report_types(
        ReportType(
            tables.CLOUD_SUMMARIES["Azure"],
            AZURE_ROLLUPS,
            "cost",
            _build_cloud_cost_measures("cost"),
        )
    ),
    "GCP": _build_cloud_report_types(
        ReportType(
            tables.CLOUD_SUMMARIES["GCP"],
            GCP_ROLLUPS,
            "cost",
            _COST_MEASURES_WITH_CREDITS,
        )
    ),
    "CloudOnCluster": _build_cloud_report_types(_ATTRIBUTED_COST_REPORT),
    "Cluster": {
        "costs": ReportType(
            tables.CLUSTER_COSTS,
            CLUSTER_ROLLUPS,
            "cost",
            _CLUSTER_COST_MEASURES,
            finer={"tag_set": tables.CLUSTER_LABEL_COSTS},
        ),
        "distributed_costs": ReportType(
            tables.CLUSTER_COSTS,
            OVERHEAD_ROLLUPS,
            "distributed",
            _DISTRIBUTED_COST_MEASURES,
        ),
        "cpu": _build_pod_report_type("cpu"),
        "memory": _build_pod_report_type("memory"),
        "cpu_capacity": _build_capacity_report_type("cpu"),
        "memory_capacity": _build_capacity_report_type("memory"),
        "volumes": ReportType(
            tables.CLUSTER_USAGE,
            CLUSTER_ROLLUPS,
            "volume",
            quantities=_passthrough_columns(
                "usage_gib_months", "request_gib_months", "capacity_gib_months"
            ),
        ),
        "network": ReportType(
            tables.CLUSTER_COSTS,
            CLUSTER_ROLLUPS,
            "network",
            quantities=_passthrough_columns("data_out_gb", "data_in_gb"),
        ),
        "gpus": ReportType(
            tables.GPU_DEVICES,
            money={"total_cost": "cost"},
            quantities=_passthrough_columns("uptime_hours"),
        ),
        "virtual_machines": ReportType(
            tables.VIRTUAL_MACHINES,
            money=_passthrough_columns(
                "total_cost",
                "machine_cost",
                "overhead_cost",
                "usage_cost",
                "storage_cost",
            ),
            extension=ReportEnrichment(
                frozenset(["tags", "tag_set"]),
                (tables.DAILY_VMS, tables.CLUSTER_USAGE),
                _with_vm_tags,
            ),
            is_monthly=True,
        ),
    },
}
