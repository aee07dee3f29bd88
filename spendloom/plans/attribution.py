"""Jobs that attribute cloud spend to the cluster projects that incur it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spendloom.functions.frames import (
    aggregate,
    with_columns,
    max_measures,
    sum_measures,
    union_all,
)
from spendloom.functions.labels import format_labels
from spendloom.functions.sql import all_of, is_in
from spendloom.operators import (
    cost_shares,
    resource_matching,
    tag_catalog,
    tag_matching,
)
from spendloom.operators.cloud_lines import CLOUDS, aggregate_daily_lines
from spendloom.operators.resource_matching import RESOURCE_KEYS
from spendloom.operators.rollups import CLOUD_ON_CLUSTER_ROLLUPS
from spendloom.operators.source_terms import with_markup
from spendloom.plans import tables
from spendloom.plans.cloud_summaries import read_scoped_lines, store_rollups
from spendloom.plans.cluster_days import PODS_AND_LABELS, DailyClusterUsage
from spendloom.plans.shared import (
    Plan,
    parallel_map,
    run_in_parallel,
    stored,
    stored_for_reuse,
)
from spendloom.plans.tagged_tables import replace_tagged
from spendloom.plans.tags import store_catalog
from spendloom.sources.inputs import Inputs
from spendloom.sources.scope import FULL_SCOPE, Scope
from spendloom.sources.scratch import materialize
from spendloom.sources.warehouse import Warehouse

# Line item columns in the cross-provider summary, and the additional ones in the per-provider summaries.
COMMON_COLUMNS = (
    "account_id",
    "service",
    "region",
    "instance_type",
    "product_family",
    "unit",
)
_PROVIDER_SPECIFIC_COLUMNS = ("invoice_month", "project_id")
ALL_COLUMNS = (
    *COMMON_COLUMNS,
    *_PROVIDER_SPECIFIC_COLUMNS,
    "currency",
    "categories_json",
)

_COMMON_MEASURES = ["usage_amount", "cost", "credit_amount"]
_MEASURES = [*_COMMON_MEASURES, "blended_cost", "amortized_cost"]
HOSTING_KEYS = ["cluster_source_id", "provider_type", "cloud_source_id"]
_CLOUD_COLUMN_RENAMES = {"source_id": "cloud_source_id", "resource_id": "resource"}


class Attribution(Plan):
    """Plan that allocates line items to clusters for the cloud sources and dates in scope.

    Each line item is matched against every cluster, since several can share it. `columns` lists the line item
    columns that results will be grouped by. If `by_tags` is false, tags and labels are not read and only
    resource-based shares are available. Set `reuse` when computing several summaries, and pass `clusters` to
    share cluster usage with other jobs.
    """

    def __init__(
        self,
        inputs: Inputs,
        scope: Scope = FULL_SCOPE,
        warehouse: Warehouse | None = None,
        *,
        providers: Sequence[str] = CLOUDS,
        columns: Sequence[str] = (),
        by_tags: bool = True,
        reuse: bool = False,
        clusters: DailyClusterUsage | None = None,
    ) -> None:
        super().__init__(inputs.spark, reuse)
        self.inputs = inputs
        self.scope = scope
        self.providers = tuple(providers)
        reused_frames = (*PODS_AND_LABELS, "volumes") if by_tags else ()
        self.clusters = clusters or DailyClusterUsage(
            inputs, scope.all_sources(), warehouse, reuse=reused_frames
        )
        self._warehouse = warehouse
        self._columns = [
            *columns,
            "resource_id",
            "direction",
            *(["tags_json"] if by_tags else []),
        ]

    @stored
    def billed(self) -> DataFrame:
        """Daily line items with the columns needed for matching and output. This is the only scan of the bills."""
        lines = read_scoped_lines(self.inputs, self.scope, self.providers)
        daily_lines = aggregate_daily_lines(
            lines,
            self._columns,
            **resource_matching.RESOURCE_AGGREGATES,
            **sum_measures("quantity", *_MEASURES),
        )
        return daily_lines.withColumnsRenamed(_CLOUD_COLUMN_RENAMES)

    @stored
    def names(self) -> DataFrame:
        """Identifiers under which each node and volume may appear in a cloud bill."""
        pods, volumes = self.clusters.gather("pod_machines", "volumes")
        return union_all(
            [
                resource_matching.build_node_identifiers(pods),
                resource_matching.build_volume_identifiers(volumes),
            ]
        )

    @stored
    def fragments(self) -> DataFrame:
        """Identifiers from `names` found in each billed resource ID."""
        return resource_matching.find_resource_fragments(
            *self.gather("billed", "names")
        )

    @stored
    def matches(self) -> DataFrame:
        """Daily matches between cloud resources and the nodes or volumes they back."""
        return resource_matching.match_resources(
            *self.gather("billed", "fragments", "names")
        )

    @stored
    def hosted(self) -> DataFrame:
        """Clusters hosted by each cloud source on any date.

        Dates outside the scope come from the stored mapping if it exists, or else from a scan of the inputs.
        """
        if self.scope == FULL_SCOPE or (
            self._warehouse and self._warehouse.exists(tables.HOSTED_CLUSTERS)
        ):
            hosted_clusters = resource_matching.match_hosted_clusters(
                *self.gather("fragments", "names")
            )
        else:
            hosted_clusters = find_hosted_clusters(self.inputs)
        return (
            upsert_hosted_clusters(self._warehouse, hosted_clusters)
            if self._warehouse
            else hosted_clusters
        )

    @property
    def offered_tokens(self) -> DataFrame:
        """Label and name tokens that identify each cluster project for tag matching."""
        labelled_dfs = self.clusters.gather("labelled_pods", "labelled_mounts")
        return tag_matching.extract_cluster_tokens(
            *labelled_dfs, self.inputs["cost_sources"]
        )

    @stored
    def asked_tokens(self) -> DataFrame:
        """Label and name tokens extracted from line item tags."""
        return tag_matching.extract_cloud_tag_tokens(
            self.billed, self.clusters.register
        )

    @stored
    def tag_targets(self) -> DataFrame:
        return tag_matching.find_tag_targets(
            *self.gather("offered_tokens", "asked_tokens")
        )

    @property
    def resource_lines(self) -> DataFrame:
        return cost_shares.match_lines_by_resource(*self.gather("billed", "matches"))

    @stored
    def signed_lines(self) -> DataFrame:
        """Line items that can only be matched to a cluster by their tags."""
        daily_lines, matches, cloud_tokens, targets = self.gather(
            "billed", "matches", "asked_tokens", "tag_targets"
        )
        return cost_shares.match_lines_by_tag_signature(
            daily_lines,
            matches,
            tag_matching.build_tag_signatures(cloud_tokens, targets),
        )

    @stored
    def tag_groups(self) -> DataFrame:
        return tag_matching.tag_groups(
            *self.gather("signed_lines", "tag_targets", "hosted")
        )

    @stored_for_reuse
    def tag_lines(self) -> DataFrame:
        return tag_matching.split_lines_by_group(
            *self.gather("signed_lines", "tag_groups")
        )

    @property
    def lines(self) -> DataFrame:
        """Line items eligible for allocation, with their match type and key."""
        return union_all(self.gather("resource_lines", "tag_lines"))

    @property
    def lines_with_tags(self) -> DataFrame:
        return with_columns(
            self.clusters.register.with_tag_set(self.lines),
            tags=format_labels("tag_set"),
        )

    @property
    def node_shares(self) -> DataFrame:
        matches, occupancy = run_in_parallel(
            self.spark, lambda: self.matches, lambda: self.clusters.occupancy
        )
        return cost_shares.node_shares(matches, occupancy)

    @property
    def volume_shares(self) -> DataFrame:
        return cost_shares.compute_volume_shares(self.matches, self.clusters.volumes)

    @property
    def network_shares(self) -> DataFrame:
        return cost_shares.compute_network_shares(self.matches)

    @stored
    def resource_shares(self) -> DataFrame:
        return union_all(self.gather("node_shares", "volume_shares", "network_shares"))

    @property
    def tag_shares(self) -> DataFrame:
        return tag_matching.tag_shares(self.tag_groups)

    @property
    def shares(self) -> DataFrame:
        """Each project's allocation fraction per day, match type and key."""
        return union_all(self.gather("resource_shares", "tag_shares"))

    @property
    def cloud_spend(self) -> DataFrame:
        return cost_shares.cloud_spend(*self.gather("lines", "shares"))

    def summary(
        self, keys: Sequence[str], measures: Sequence[str], greatest: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate attributed amounts by cloud source, cluster, day and `keys`, and add the cloud source's markup."""
        lines, shares = self.gather(
            "lines_with_tags" if "tags" in keys else "lines", "shares"
        )
        attributed_costs = cost_shares.attribute_costs(
            lines, shares, keys, measures, greatest
        )
        return with_markup(
            attributed_costs,
            self.inputs["cost_sources"],
            "cloud_source_id",
            markup_cost="cost",
        )

    def common_summary(self, *keys: str) -> DataFrame:
        """Summarize attributed spend in the cross-provider schema. The plan must include `COMMON_COLUMNS`."""
        return self.summary(["namespace", *COMMON_COLUMNS, *keys], _COMMON_MEASURES)

    def covers(self, cluster_ids: Sequence[int] | None = None) -> str:
        """Return a SQL predicate for the rows this attribution overwrites, optionally limited to `cluster_ids`."""
        cluster_predicate = Scope(cluster_ids).covers_source("cluster_source_id")
        return all_of(
            [
                is_in("provider_type", self.providers),
                self.scope.covers("cloud_source_id"),
                cluster_predicate,
            ]
        )


def find_hosted_clusters(inputs: Inputs, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Find clusters whose nodes are billed by the cloud sources in scope. Only identifier columns are read."""
    resources = aggregate(
        read_scoped_lines(inputs, scope).withColumnsRenamed(_CLOUD_COLUMN_RENAMES),
        RESOURCE_KEYS,
    )
    pods = DailyClusterUsage(inputs, scope.all_sources(), reuse=False).pod_machines
    identifiers = (
        resource_matching.build_node_identifiers(pods)
        .where("kind = 'host'")
        .drop("usage_date")
        .distinct()
    )
    resources, identifiers = parallel_map(
        inputs.spark, materialize, [resources, identifiers]
    )
    return resource_matching.match_hosted_clusters(
        resource_matching.find_resource_fragments(resources, identifiers), identifiers
    )


def upsert_hosted_clusters(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Upsert (cluster, cloud source) pairs into the hosted clusters table and return the updated table."""
    warehouse.merge(
        tables.HOSTED_CLUSTERS,
        updates,
        lambda df: aggregate(df, HOSTING_KEYS, **max_measures("matched_ids")),
    )
    return warehouse.read(tables.HOSTED_CLUSTERS)


def refresh_hosted_clusters(
    inputs: Inputs, warehouse: Warehouse, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Upsert the clusters hosted by the cloud sources in scope and return the updated table.

    The first run does a full scan so that later runs only need to read their own date range.
    """
    scan_scope = scope if warehouse.exists(tables.HOSTED_CLUSTERS) else FULL_SCOPE
    return upsert_hosted_clusters(warehouse, find_hosted_clusters(inputs, scan_scope))


def store_common_summary(
    attribution: Attribution,
    warehouse: Warehouse,
    cluster_ids: Sequence[int] | None = None,
) -> None:
    """Overwrite the attribution's scope in the cross-provider summary, optionally limited to `cluster_ids`."""
    predicate = attribution.covers(cluster_ids)
    warehouse.replace(
        tables.ALL_CLOUDS_ON_CLUSTER,
        attribution.common_summary().where(predicate),
        predicate,
    )


def store_tagged_summary(attribution: Attribution, warehouse: Warehouse) -> None:
    """Overwrite the attribution's scope in the summary of attributed spend grouped by tags."""
    summary = attribution.common_summary("tags", "tag_set")
    registry = attribution.clusters.register
    replace_tagged(
        warehouse,
        tables.TAGGED_CLOUDS_ON_CLUSTER,
        summary,
        attribution.covers(),
        registry,
    )


def store_cloud_spend(attribution: Attribution, warehouse: Warehouse) -> None:
    """Overwrite the attribution's scope in the cloud spend table used by cluster cost models."""
    warehouse.replace(
        tables.CLOUD_SPEND,
        attribution.cloud_spend,
        attribution.scope.covers("cloud_source_id"),
    )


def store_attributed_rollups(
    attribution: Attribution,
    warehouse: Warehouse,
    cluster_ids: Sequence[int] | None = None,
) -> None:
    """Overwrite the attribution's scope in the reporting rollups, optionally limited to `cluster_ids`."""
    store_rollups(
        warehouse,
        CLOUD_ON_CLUSTER_ROLLUPS,
        attribution.common_summary(),
        attribution.covers(cluster_ids),
    )


def store_attributed_tags(attribution: Attribution, warehouse: Warehouse) -> None:
    """Merge the tags on each cluster project's attributed spend into the attributed tag catalog.

    The plan must include the `categories_json` column.
    """
    registry = attribution.clusters.register
    tag_values = tag_catalog.extract_attributed_tag_values(
        *attribution.gather("lines", "shares"), registry
    )
    store_catalog(warehouse, tables.ATTRIBUTED_TAG_VALUES, tag_values, registry)


def store_attribution(attribution: Attribution, warehouse: Warehouse) -> None:
    """Overwrite the attribution's scope in the per-provider summaries and the rollups, and merge its tags.

    The plan must include `ALL_COLUMNS`.
    """
    spark = attribution.spark
    predicate = attribution.covers()

    def store_summaries() -> None:
        keys = ["namespace", "match_type", *COMMON_COLUMNS, *_PROVIDER_SPECIFIC_COLUMNS]
        summary = materialize(
            attribution.summary(keys, _MEASURES, greatest=["currency"]), "attributed"
        )

        def store_provider_summary(provider: str) -> None:
            provider_summary = summary.where(is_in("provider_type", [provider]))
            warehouse.replace(
                tables.CLOUD_ON_CLUSTER[provider], provider_summary, predicate
            )

        run_in_parallel(
            spark,
            lambda: store_rollups(
                warehouse, CLOUD_ON_CLUSTER_ROLLUPS, summary, predicate
            ),
            lambda: parallel_map(spark, store_provider_summary, attribution.providers),
        )

    run_in_parallel(
        spark, store_summaries, lambda: store_attributed_tags(attribution, warehouse)
    )


def refresh_cloud_on_cluster(
    inputs: Inputs, warehouse: Warehouse, provider: str, scope: Scope = FULL_SCOPE
) -> None:
    """Recompute one provider's attribution for the scope, updating its hosted clusters, summary, tags and rollups."""
    attribution = Attribution(
        inputs, scope, warehouse, providers=[provider], columns=ALL_COLUMNS, reuse=True
    )
    store_attribution(attribution, warehouse)


def refresh_all_clouds_on_cluster(
    inputs: Inputs,
    warehouse: Warehouse,
    scope: Scope = FULL_SCOPE,
    providers: Sequence[str] = CLOUDS,
    cluster_ids: Sequence[int] | None = None,
) -> None:
    """Recompute the cross-provider summary of attributed spend for the given scope, providers and clusters."""
    attribution = Attribution(
        inputs, scope, providers=providers, columns=COMMON_COLUMNS
    )
    store_common_summary(attribution, warehouse, cluster_ids)
