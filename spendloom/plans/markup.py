"""Propagate markup changes to all stored tables without rereading cloud bills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.frames import aggregate, with_columns
from spendloom.operators.cloud_lines import CLOUDS
from spendloom.operators.rollups import CLOUD_ON_CLUSTER_ROLLUPS, CLUSTER_ROLLUPS
from spendloom.operators.source_terms import markup_expr, with_source_settings
from spendloom.operators.tag_renaming import ORIGINALS_COLUMN
from spendloom.plans import cost_model, tables
from spendloom.plans.cloud_summaries import ACCOUNT_MARKUPS, CLOUD_ROLLUPS
from spendloom.plans.shared import parallel_map
from spendloom.sources.inputs import Inputs
from spendloom.sources.scope import FULL_SCOPE, Scope
from spendloom.sources.warehouse import Table, Warehouse

_ATTRIBUTION_TABLES = (
    *tables.CLOUD_ON_CLUSTER.values(),
    tables.ALL_CLOUDS_ON_CLUSTER,
    tables.TAGGED_CLOUDS_ON_CLUSTER,
    tables.ROLLUPS[CLOUD_ON_CLUSTER_ROLLUPS.name],
)

# For each stored cloud table, maps its markup columns to the cost columns they are derived from.
_MARKUP_COLUMNS_BY_TABLE = {
    tables.ACCOUNT_COSTS: ACCOUNT_MARKUPS,
    tables.AWS_CATEGORIES: {"markup_cost": "unblended_cost"},
    tables.AWS_INSTANCES: {"markup_cost": "unblended_cost"},
    **dict.fromkeys(_ATTRIBUTION_TABLES, {"markup_cost": "cost"}),
    **{
        table: {"markup_cost": "unblended_cost" if cloud == "AWS" else "cost"}
        for cloud in CLOUDS
        for table in (
            tables.CLOUD_SUMMARIES[cloud],
            tables.ROLLUPS[CLOUD_ROLLUPS[cloud].name],
        )
    },
}


def _apply_markup(
    df: DataFrame, cost_sources: DataFrame, markup_columns: dict[str, str]
) -> DataFrame:
    join_key = "source_id" if "source_id" in df.columns else "cloud_source_id"
    joined_df = with_source_settings(df, cost_sources, "markup", source=join_key)
    if ORIGINALS_COLUMN in df.columns:
        ((markup_column, cost_column),) = markup_columns.items()
        updated_originals = F.transform(
            ORIGINALS_COLUMN,
            lambda x: x.withField(markup_column, x[cost_column] * F.col("markup")),
        )
        joined_df = joined_df.withColumn(ORIGINALS_COLUMN, updated_originals)
    return with_columns(
        joined_df,
        **{
            markup_column: markup_expr(cost_column)
            for markup_column, cost_column in markup_columns.items()
        },
    ).drop("markup")


def _recompute_cluster_costs(
    inputs: Inputs, warehouse: Warehouse, scope: Scope
) -> None:
    """Recompute and redistribute cluster cloud costs, which include both the cloud source's and the cluster's markup."""
    cloud_spend = warehouse.read(
        tables.CLOUD_SPEND, f"{scope.covers()} OR {scope.covers('cloud_source_id')}"
    )
    date_ranges = aggregate(
        cloud_spend,
        ["source_id"],
        first_day="min(usage_date)",
        last_day="max(usage_date)",
    ).collect()
    if not date_ranges:
        return
    cluster_scope = Scope.of_spans(date_ranges)
    cloud_costs = cost_model.WarehouseCostModel(inputs, cluster_scope, warehouse).cloud
    cost_model.store_cost_rows(
        warehouse, cluster_scope, [cost_model.CLOUD_RATE_TYPE], cloud_costs
    )
    cost_model.distribute_overhead(inputs, warehouse, cluster_scope)
    cost_model.distribute_unattributed(inputs, warehouse, cluster_scope)
    model = cost_model.load_priced_model(inputs, warehouse, cluster_scope)
    if warehouse.exists(tables.ROLLUPS[CLUSTER_ROLLUPS.name]):
        cost_model.store_cluster_rollups(model, warehouse)
    cost_model.refresh_stored_breakdowns(model, warehouse)


def apply_markup(
    inputs: Inputs, warehouse: Warehouse, scope: Scope = FULL_SCOPE
) -> None:
    """Apply the markup from the current cost models to the stored cloud and cluster costs in scope."""

    def update_table(table: Table) -> None:
        scope_filter = scope.covers_table(warehouse.schema(table).names)
        warehouse.update(
            table,
            lambda df: _apply_markup(
                df, inputs["cost_sources"], _MARKUP_COLUMNS_BY_TABLE[table]
            ),
            scope_filter,
        )

    parallel_map(
        inputs.spark, update_table, filter(warehouse.exists, _MARKUP_COLUMNS_BY_TABLE)
    )
    if warehouse.exists(tables.CLOUD_SPEND):
        _recompute_cluster_costs(inputs, warehouse, scope)
