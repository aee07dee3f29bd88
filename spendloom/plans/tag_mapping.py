"""Jobs that propagate tag configuration changes to stored summaries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from spendloom.functions.dates import USAGE_MONTH
from spendloom.functions.frames import aggregate, select_columns, union_all
from spendloom.functions.labels import explode_labels, format_labels, parse_labels
from spendloom.functions.sql import literal, zero_snapped_sum
from spendloom.operators.cloud_lines import CLOUDS, aggregate_tagged_daily_lines
from spendloom.operators.tag_register import TagRegistry
from spendloom.operators.tag_renaming import (
    restore_original_rows,
    find_outdated_rows,
    rename_to_parent_keys,
)
from spendloom.plans import cloud_summaries, tables
from spendloom.plans.cloud_summaries import read_scoped_lines
from spendloom.plans.cluster_days import DailyClusterUsage
from spendloom.plans.shared import parallel_map
from spendloom.plans.tagged_tables import TAGGED_TABLES, replace_tagged
from spendloom.plans.tags import written_tags
from spendloom.plans.updates import restate
from spendloom.sources.inputs import Inputs
from spendloom.sources.scope import FULL_SCOPE, Scope
from spendloom.sources.scratch import materialize
from spendloom.sources.warehouse import Table, Warehouse


def _aggregate_cloud_amounts(
    inputs: Inputs, scope: Scope, registry: TagRegistry
) -> DataFrame:
    return aggregate_tagged_daily_lines(
        read_scoped_lines(inputs, scope),
        registry,
        [],
        line_count="count(*)",
        amount="sum(cost)",
    )


def aggregate_amounts_by_tags(df: DataFrame) -> DataFrame:
    """Aggregate amounts and line counts by provider type, source, day and tags."""
    return aggregate(
        df,
        ["provider_type", "source_id", "usage_date", "tags"],
        line_count="sum(line_count)",
        amount=zero_snapped_sum("amount"),
        tag_set="any_value(tag_set)",
        usage_month=USAGE_MONTH,
    )


def refresh_tagged_amounts(
    inputs: Inputs, warehouse: Warehouse, scope: Scope = FULL_SCOPE
) -> None:
    """Overwrite the in-scope days of the enabled-tag summary, using cost for clouds and CPU hours for clusters."""
    cluster_usage = DailyClusterUsage(inputs, scope, reuse=False)
    cluster_amounts = select_columns(
        cluster_usage.labelled_pods,
        "source_id",
        "usage_date",
        provider_type="'Cluster'",
        tags=format_labels("label_set"),
        tag_set="label_set",
        amount="cpu_usage_hours",
    )
    amounts = aggregate_amounts_by_tags(
        union_all(
            [
                _aggregate_cloud_amounts(inputs, scope, cluster_usage.register),
                cluster_amounts,
            ]
        )
    )
    replace_tagged(
        warehouse,
        tables.TAGGED_AMOUNTS,
        amounts,
        scope.covers(),
        cluster_usage.register,
    )


def apply_tag_mapping(
    inputs: Inputs, warehouse: Warehouse, scope: Scope = FULL_SCOPE
) -> None:
    """Map child tag keys to their current parent keys in the in-scope rows of every stored summary with tags.

    Mappings are always applied to the original tags, so they are not transitive and can be changed or removed.
    Only partitions containing changed rows are rewritten.
    """
    registry = TagRegistry(inputs["tag_keys"])

    def remap_table(table: Table) -> None:
        shape = TAGGED_TABLES[table]
        scope_filter = scope.covers_table(warehouse.schema(table).names)

        def remap_rows(df: DataFrame) -> DataFrame:
            remapped = rename_to_parent_keys(
                restore_original_rows(df.where(scope_filter)), shape, registry
            )
            return union_all([df.where(f"NOT {scope_filter}"), remapped])

        stale_partitions = aggregate(
            find_outdated_rows(warehouse.read(table, scope_filter), shape, registry),
            table.partition_by,
        )
        warehouse.update(table, remap_rows, materialize(stale_partitions, "partitions"))

    parallel_map(inputs.spark, remap_table, filter(warehouse.exists, TAGGED_TABLES))


def find_affected_sources(
    inputs: Inputs,
    month_scope: Scope,
    changed_since: datetime,
    with_clusters: bool = False,
) -> DataFrame:
    """Return the cloud sources, and optionally clusters, whose line items for the month use a reconfigured tag key."""
    raw_tags = written_tags(inputs.within(month_scope)).where(
        "true" if with_clusters else "provider_type <> 'Cluster'"
    )
    source_tags = explode_labels(
        raw_tags, parse_labels("tags_json"), "provider_type", "source_id"
    )
    changed_keys = inputs["tag_keys"].where(f"changed_at >= {literal(changed_since)}")
    return aggregate(
        source_tags.join(changed_keys, ["provider_type", "tag_key"], "semi"),
        ["provider_type", "source_id"],
    )


def resummarize_after_tag_change(
    inputs: Inputs, warehouse: Warehouse, as_of: date, changed_since: datetime
) -> Scope:
    """Recompute the current month's summaries for sources that use a changed tag key, and return that scope.

    Tags also drive project attribution and rate selection, so if the warehouse contains cluster costs,
    attribution and pricing are rerun for the affected clusters.
    """
    month_scope = Scope(start=as_of, end=as_of).whole_months()
    has_cluster_costs = warehouse.exists(tables.CLUSTER_COSTS)
    # Safe to collect: at most one row per registered source. As literals, the IDs prune the second line item scan.
    affected_sources = find_affected_sources(
        inputs, month_scope, changed_since, with_clusters=has_cluster_costs
    ).collect()
    scope = Scope(
        sorted({source_id for _, source_id in affected_sources}),
        month_scope.start,
        month_scope.end,
    )

    registry = TagRegistry(inputs["tag_keys"])
    if has_cluster_costs:
        refresh_tagged_amounts(inputs, warehouse, scope)
        restate(
            inputs,
            warehouse,
            as_of,
            [
                (source_id, month_scope.start, month_scope.end)
                for source_id in scope.source_ids
            ],
        )
        return scope

    amounts = aggregate_amounts_by_tags(
        _aggregate_cloud_amounts(inputs, scope, registry)
    )
    replace_tagged(warehouse, tables.TAGGED_AMOUNTS, amounts, scope.covers(), registry)
    summarized_providers = (
        provider
        for provider in CLOUDS
        if warehouse.exists(tables.CLOUD_SUMMARIES[provider])
    )
    parallel_map(
        inputs.spark,
        lambda provider: cloud_summaries.refresh_summary(
            inputs, warehouse, provider, scope
        ),
        summarized_providers,
    )
    cloud_summaries.refresh_stored_aws_details(inputs, warehouse, scope)
    return scope
