"""Report rollups: small aggregates of a daily summary, declared per family and built in one pass."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from spendloom.functions.dates import USAGE_MONTH
from spendloom.functions.frames import aggregate, with_columns, max_measures
from spendloom.functions.sql import array_literal, contains_any, is_in, zero_snapped_sum
from spendloom.operators.projects import NETWORK_UNATTRIBUTED

# The services that count as network or database spend in each cloud.
AWS_NETWORK = ("AmazonVPC", "AmazonCloudFront", "AmazonRoute53", "AmazonAPIGateway")
AWS_DATABASE = (
    "AmazonRDS",
    "AmazonDynamoDB",
    "AmazonElastiCache",
    "AmazonNeptune",
    "AmazonRedshift",
    "AmazonDocumentDB",
)
AZURE_NETWORK = (
    "Virtual Network",
    "VPN",
    "DNS",
    "Traffic Manager",
    "ExpressRoute",
    "Load Balancer",
    "Application Gateway",
)
AZURE_DATABASE = ("Cosmos DB", "Cache for Redis")

# Keywords that classify a GCP service as database or network spend, followed by the GCP storage services.
GCP_DATABASE_WORDS = (
    "SQL",
    "Spanner",
    "Bigtable",
    "Firestore",
    "Firebase",
    "Memorystore",
    "MongoDB",
)
GCP_NETWORK_WORDS = (
    "Network",
    "VPC",
    "Firewall",
    "Route",
    "IP",
    "DNS",
    "CDN",
    "NAT",
    "Traffic Director",
    "Service Discovery",
    "Cloud Domains",
    "Private Service Connect",
    "Cloud Armor",
)
GCP_STORAGE = ("Filestore", "Storage", "Cloud Storage", "Data Transfer")


@dataclass(frozen=True)
class RollupGroup:
    """Rollups that share a `where` filter, one per entry in `groupings` (name suffix -> grouping keys)."""

    name: str
    where: str
    groupings: Mapping[str, tuple[str, ...]]
    measures: tuple[str, ...]
    counts_resources: bool = False


class Rollup(NamedTuple):
    """A report table that aggregates the rows selected by `subject`, grouped by `keys`."""

    name: str
    keys: tuple[str, ...]
    subject: RollupGroup

    @property
    def columns(self) -> tuple[str, ...]:
        """The key and measure columns of this rollup."""
        count_cols = ("resource_count",) if self.subject.counts_resources else ()
        return (*self.keys, *self.subject.measures, *count_cols)


@dataclass(frozen=True)
class RollupFamily:
    """The rollups of one summary. All are keyed by `grain` and aggregate the `described` columns with max."""

    name: str
    grain: tuple[str, ...]
    subjects: tuple[RollupGroup, ...]
    described: tuple[str, ...] = ()

    @property
    def rollups(self) -> list[Rollup]:
        return [
            Rollup(subject.name + suffix, keys, subject)
            for subject in self.subjects
            for suffix, keys in subject.groupings.items()
        ]

    def rollup(self, name: str) -> Rollup:
        return {rollup.name: rollup for rollup in self.rollups}[name]

    def subject(self, name: str) -> RollupGroup:
        return {subject.name: subject for subject in self.subjects}[name]

    def only(self, *subject_names: str) -> RollupFamily:
        return replace(self, subjects=tuple(map(self.subject, subject_names)))

    def smallest_with(self, subject_name: str, columns: Iterable[str]) -> Rollup | None:
        """Return the subject's rollup with the fewest keys that covers all the columns, or None."""
        required_keys = set(columns) - set(self.grain)
        candidates = [
            rollup
            for rollup in self.rollups
            if rollup.subject.name == subject_name and required_keys <= set(rollup.keys)
        ]
        return min(candidates, key=lambda rollup: len(rollup.keys), default=None)


def _null_unless_in_rollup(family: RollupFamily, column: str, expr: str) -> str:
    """Return SQL that evaluates to `expr` for rollups that include the column, and to null otherwise."""
    names = [rollup.name for rollup in family.rollups if column in rollup.columns]
    return (
        expr
        if len(names) == len(family.rollups)
        else f"IF({is_in('rollup_name', names)}, {expr}, NULL)"
    )


def compute_rollups(summary: DataFrame, family: RollupFamily) -> DataFrame:
    """Compute all rollups in the family, identified by `rollup_name`. Keys and measures that do not apply are null.

    Each row is exploded into one copy per matching rollup. Map-side aggregation combines the copies, so
    the whole family needs only one scan and one small shuffle.
    """
    rollup_name_arrays = ", ".join(
        f"IF({subject.where}, {array_literal(subject.name + suffix for suffix in subject.groupings)}, array())"
        for subject in family.subjects
    )
    exploded_df = with_columns(
        summary, rollup_name=f"explode(concat({rollup_name_arrays}))"
    )
    key_exprs = {
        key: _null_unless_in_rollup(family, key, key)
        for rollup in family.rollups
        for key in rollup.keys
    }
    measure_exprs = {
        name: _null_unless_in_rollup(family, name, name)
        for subject in family.subjects
        for name in subject.measures
    }
    count_exprs = {}
    if any(subject.counts_resources for subject in family.subjects):
        # Rows are exploded per resource; keep measures only on the first copy to avoid double counting.
        resources = _null_unless_in_rollup(family, "resource_count", "resource_ids")
        exploded_df = exploded_df.selectExpr(
            "*", f"posexplode_outer({resources}) AS (resource_no, resource)"
        )
        measure_exprs = {
            name: f"IF(resource_no > 0, NULL, {expr})"
            for name, expr in measure_exprs.items()
        }
        count_exprs["resource_count"] = _null_unless_in_rollup(
            family, "resource_count", "count(DISTINCT resource)"
        )
    return aggregate(
        exploded_df,
        [
            "rollup_name",
            *family.grain,
            *(f"{expr} AS {key}" for key, expr in key_exprs.items()),
        ],
        **{name: zero_snapped_sum(expr) for name, expr in measure_exprs.items()},
        **count_exprs,
        **max_measures(*family.described),
        usage_month=USAGE_MONTH,
    )


_ACCOUNT_KEYS = ("account_id",)
_SERVICE_KEYS = ("account_id", "service")
_REGION_KEYS = ("account_id", "region")
_INSTANCE_TYPE_GROUPINGS = {
    "": ("instance_type",),
    "_by_account": ("account_id", "instance_type"),
}

_AWS_MEASURES = (
    "usage_amount",
    "unblended_cost",
    "blended_cost",
    "savingsplan_cost",
    "amortized_cost",
    "markup_cost",
)
AWS_ROLLUPS = RollupFamily(
    "aws_rollups",
    ("source_id", "usage_date"),
    (
        RollupGroup(
            "cost",
            "true",
            {
                "": (),
                "_by_account": _ACCOUNT_KEYS,
                "_by_service": (*_SERVICE_KEYS, "product_family"),
                "_by_region": (*_REGION_KEYS, "availability_zone"),
            },
            _AWS_MEASURES,
        ),
        RollupGroup(
            "compute",
            "instance_type IS NOT NULL",
            _INSTANCE_TYPE_GROUPINGS,
            _AWS_MEASURES,
            counts_resources=True,
        ),
        RollupGroup(
            "storage",
            "contains(product_family, 'Storage') AND unit = 'GB-Mo'",
            {"": ("product_family",), "_by_account": ("account_id", "product_family")},
            _AWS_MEASURES,
        ),
        RollupGroup(
            "network", is_in("service", AWS_NETWORK), {"": _SERVICE_KEYS}, _AWS_MEASURES
        ),
        RollupGroup(
            "database",
            is_in("service", AWS_DATABASE),
            {"": _SERVICE_KEYS},
            _AWS_MEASURES,
        ),
    ),
)

_AZURE_MEASURES = ("usage_amount", "cost", "markup_cost")
AZURE_ROLLUPS = RollupFamily(
    "azure_rollups",
    ("source_id", "usage_date"),
    (
        RollupGroup(
            "cost",
            "true",
            {
                "": (),
                "_by_account": _ACCOUNT_KEYS,
                "_by_service": _SERVICE_KEYS,
                "_by_location": _REGION_KEYS,
            },
            _AZURE_MEASURES,
        ),
        RollupGroup(
            "compute",
            "instance_type IS NOT NULL AND unit = 'Hrs'",
            {"": ("account_id", "instance_type")},
            _AZURE_MEASURES,
        ),
        RollupGroup(
            "storage",
            "contains(service, 'Storage') AND unit = 'GB-Mo'",
            {"": _SERVICE_KEYS},
            _AZURE_MEASURES,
        ),
        RollupGroup(
            "network",
            is_in("service", AZURE_NETWORK),
            {"": _SERVICE_KEYS},
            _AZURE_MEASURES,
        ),
        RollupGroup(
            "database",
            f"{is_in('service', AZURE_DATABASE)} OR contains(lower(service), 'database')",
            {"": _SERVICE_KEYS},
            _AZURE_MEASURES,
        ),
    ),
    described=("currency",),
)

_GCP_MEASURES = ("usage_amount", "cost", "credit_amount", "markup_cost")
_GCP_GROUPINGS = {
    "": (),
    "_by_account": _ACCOUNT_KEYS,
    "_by_project": ("account_id", "project_id"),
    "_by_region": _REGION_KEYS,
    "_by_service": _SERVICE_KEYS,
}
_IS_GCP_DISK = (
    f"service = 'Compute Engine' AND {contains_any('lower(sku)', [' pd ', 'snapshot'])}"
)
GCP_ROLLUPS = RollupFamily(
    "gcp_rollups",
    ("source_id", "invoice_month", "usage_date"),
    (
        RollupGroup("cost", "true", _GCP_GROUPINGS, _GCP_MEASURES),
        RollupGroup(
            "storage",
            f"{is_in('service', GCP_STORAGE)} OR ({_IS_GCP_DISK})",
            _GCP_GROUPINGS,
            _GCP_MEASURES,
        ),
        RollupGroup(
            "compute",
            "contains(sku, 'Instance Core running')",
            _INSTANCE_TYPE_GROUPINGS,
            _GCP_MEASURES,
        ),
        RollupGroup(
            "database",
            contains_any("service", GCP_DATABASE_WORDS),
            {"": _SERVICE_KEYS},
            _GCP_MEASURES,
        ),
        RollupGroup(
            "network",
            contains_any("service", GCP_NETWORK_WORDS),
            {"": _SERVICE_KEYS},
            _GCP_MEASURES,
        ),
    ),
)

_ATTRIBUTED_MEASURES = ("usage_amount", "cost", "credit_amount", "markup_cost")
_IS_ATTRIBUTED_STORAGE = (
    "unit IN ('GB-Mo', 'gibibyte month') AND (contains(product_family, 'Storage')"
    " OR contains(service, 'Storage') OR service IN ('Filestore', 'Data Transfer'))"
)
_IS_ATTRIBUTED_DATABASE = f"contains(service, 'Database') OR {is_in('service', AWS_DATABASE + AZURE_DATABASE)}"
CLOUD_ON_CLUSTER_ROLLUPS = RollupFamily(
    "cloud_on_cluster_rollups",
    ("provider_type", "cloud_source_id", "cluster_source_id", "usage_date"),
    (
        RollupGroup(
            "cost",
            "true",
            {
                "": (),
                "_by_account": _ACCOUNT_KEYS,
                "_by_region": _REGION_KEYS,
                "_by_service": _SERVICE_KEYS,
            },
            _ATTRIBUTED_MEASURES,
        ),
        RollupGroup(
            "compute",
            "instance_type IS NOT NULL",
            {"": (*_SERVICE_KEYS, "instance_type")},
            _ATTRIBUTED_MEASURES,
        ),
        RollupGroup(
            "storage", _IS_ATTRIBUTED_STORAGE, {"": _SERVICE_KEYS}, _ATTRIBUTED_MEASURES
        ),
        RollupGroup(
            "database",
            _IS_ATTRIBUTED_DATABASE,
            {"": _SERVICE_KEYS},
            _ATTRIBUTED_MEASURES,
        ),
        RollupGroup(
            "network",
            is_in("service", AWS_NETWORK + AZURE_NETWORK),
            {"": _SERVICE_KEYS},
            _ATTRIBUTED_MEASURES,
        ),
    ),
)

_CLUSTER_GROUPINGS = {"": (), "_by_project": ("namespace",), "_by_node": ("node",)}
_CLUSTER_COST_MEASURES = (
    "raw_cost",
    "markup_cost",
    "infrastructure_cost",
    "supplementary_cost",
    "total_cost",
)
CLUSTER_ROLLUPS = RollupFamily(
    "cluster_rollups",
    ("source_id", "usage_date"),
    (
        RollupGroup(
            "cost", "row_kind = 'cost'", _CLUSTER_GROUPINGS, _CLUSTER_COST_MEASURES
        ),
        RollupGroup(
            "pod",
            "row_kind = 'pod'",
            _CLUSTER_GROUPINGS,
            tuple(
                f"{resource}_{metric}_hours"
                for resource in ("cpu", "memory")
                for metric in ("usage", "request", "limit")
            ),
        ),
        RollupGroup(
            "network",
            f"rate_type = 'cloud' AND namespace = '{NETWORK_UNATTRIBUTED}'",
            _CLUSTER_GROUPINGS,
            ("data_in_gb", "data_out_gb"),
        ),
        RollupGroup(
            "volume",
            "row_kind = 'storage' AND claim IS NOT NULL",
            {
                "": ("claim", "storageclass"),
                "_by_project": ("namespace", "claim", "storageclass"),
            },
            ("usage_gib_months", "request_gib_months", "capacity_gib_months"),
        ),
    ),
)

# The grain includes rate_type so that each cost pool can be reported separately.
OVERHEAD_ROLLUPS = RollupFamily(
    "overhead_rollups",
    ("source_id", "usage_date", "rate_type"),
    (
        RollupGroup(
            "distributed",
            "true",
            {"_by_project": ("namespace",)},
            (*_CLUSTER_COST_MEASURES, "distributed_cost"),
        ),
    ),
)
