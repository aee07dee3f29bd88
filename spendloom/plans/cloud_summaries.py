"""Jobs that maintain the summaries and rollups of cloud bills."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from spendloom.functions.frames import (
    aggregate,
    with_columns,
    zero_snapped_sum_measures,
)
from spendloom.functions.sql import literal, is_in
from spendloom.operators.cloud_lines import (
    LINE_ITEM_TABLES,
    CLOUDS,
    read_line_items,
    aggregate_daily_lines,
)
from spendloom.operators.cloud_summaries import (
    build_aws_instance_monthly,
    build_aws_summary,
    azure_summary,
    gcp_summary,
)
from spendloom.operators.org_units import build_unit_paths
from spendloom.operators.rollups import (
    AWS_ROLLUPS,
    AZURE_ROLLUPS,
    GCP_ROLLUPS,
    RollupFamily,
    compute_rollups,
)
from spendloom.operators.tag_register import TagRegistry
from spendloom.plans import tables
from spendloom.plans.tagged_tables import replace_tagged
from spendloom.sources.inputs import Inputs
from spendloom.sources.scope import FULL_SCOPE, Scope
from spendloom.sources.scratch import materialize
from spendloom.sources.warehouse import Warehouse

CLOUD_ROLLUPS = {"AWS": AWS_ROLLUPS, "Azure": AZURE_ROLLUPS, "GCP": GCP_ROLLUPS}
OVERWRITE_KEYS = ["provider_type", "source_id", "usage_date"]

# Maps each markup column in the daily account costs table to the cost column it is derived from.
ACCOUNT_MARKUPS = {
    "markup_cost": "cost",
    "markup_blended": "blended_cost",
    "markup_savingsplan": "savingsplan_cost",
    "markup_amortized": "amortized_cost",
}


def read_scoped_lines(
    inputs: Inputs, scope: Scope, providers: tuple[str, ...] = CLOUDS
) -> DataFrame:
    """Read cloud line items in the common schema, pushing the scope filter down to the scan."""
    return read_line_items(
        inputs.within(scope, [LINE_ITEM_TABLES[provider] for provider in providers]),
        providers,
    )


def build_daily_summary(
    inputs: Inputs, provider: str, lines: DataFrame, registry: TagRegistry | None = None
) -> DataFrame:
    """Build the provider's daily summary from the given line items."""
    registry = registry or TagRegistry(inputs["tag_keys"])
    cost_sources = inputs["cost_sources"]
    if provider == "AWS":
        return build_aws_summary(lines, registry, cost_sources, inputs["org_units"])
    return {"Azure": azure_summary, "GCP": gcp_summary}[provider](
        lines, registry, cost_sources
    )


def refresh_summary(
    inputs: Inputs,
    warehouse: Warehouse,
    provider: str,
    scope: Scope = FULL_SCOPE,
    invoice_month: str | None = None,
) -> None:
    """Overwrite a provider's daily summary for the scope, optionally limited to one GCP invoice month."""
    invoice_predicate = (
        f"invoice_month = {literal(invoice_month)}" if invoice_month else "true"
    )
    lines = read_scoped_lines(inputs, scope, (provider,)).where(invoice_predicate)
    registry = TagRegistry(inputs["tag_keys"])
    summary = build_daily_summary(inputs, provider, lines, registry)
    replace_tagged(
        warehouse,
        tables.CLOUD_SUMMARIES[provider],
        summary,
        f"{scope.covers()} AND {invoice_predicate}",
        registry,
    )


def refresh_aws_categories(
    inputs: Inputs, warehouse: Warehouse, scope: Scope = FULL_SCOPE
) -> None:
    """Overwrite the AWS cost category summary for the scope."""
    lines = read_scoped_lines(inputs, scope, ("AWS",))
    registry = TagRegistry(inputs["tag_keys"])
    summary = build_aws_summary(
        lines, registry, inputs["cost_sources"], inputs["org_units"], by_categories=True
    )
    replace_tagged(warehouse, tables.AWS_CATEGORIES, summary, scope.covers(), registry)


def store_rollups(
    warehouse: Warehouse,
    family: RollupFamily,
    summary: DataFrame,
    predicate: str = "true",
) -> None:
    """Overwrite the rows matching `predicate` in all rollups of a family."""
    family_predicate = is_in("rollup_name", (rollup.name for rollup in family.rollups))
    warehouse.replace(
        tables.ROLLUPS[family.name],
        compute_rollups(summary.where(predicate), family),
        f"({predicate}) AND {family_predicate}",
    )


def read_rollup(warehouse: Warehouse, family: RollupFamily, name: str) -> DataFrame:
    """Read one rollup of a family, selecting only its keys and measures. Other rollups' partitions are pruned."""
    rollup_df = warehouse.read(
        tables.ROLLUPS[family.name], f"rollup_name = {literal(name)}"
    )
    return rollup_df.select(
        *family.grain, *family.rollup(name).columns, *family.described
    )


def refresh_rollups(
    warehouse: Warehouse, provider: str, scope: Scope = FULL_SCOPE
) -> None:
    """Rebuild a provider's rollups for the scope from its stored daily summary."""
    store_rollups(
        warehouse,
        CLOUD_ROLLUPS[provider],
        warehouse.read(tables.CLOUD_SUMMARIES[provider]),
        scope.covers(),
    )


def refresh_instances(
    inputs: Inputs, warehouse: Warehouse, scope: Scope = FULL_SCOPE
) -> None:
    """Fully overwrite each month of the EC2 instance table that overlaps the scope."""
    month_scope = scope.whole_months()
    lines = read_scoped_lines(inputs, month_scope, ("AWS",))
    registry = TagRegistry(inputs["tag_keys"])
    instances = build_aws_instance_monthly(lines, registry, inputs["cost_sources"])
    replace_tagged(
        warehouse,
        tables.AWS_INSTANCES,
        instances,
        month_scope.covers_months(),
        registry,
    )


def refresh_stored_aws_details(
    inputs: Inputs, warehouse: Warehouse, scope: Scope
) -> None:
    """Refresh the AWS cost category and instance tables, if they exist, to keep them in sync with the summary."""
    for table, refresh in (
        (tables.AWS_CATEGORIES, refresh_aws_categories),
        (tables.AWS_INSTANCES, refresh_instances),
    ):
        if warehouse.exists(table):
            refresh(inputs, warehouse, scope)


def refresh_org_tree(
    inputs: Inputs, warehouse: Warehouse, as_of: date, scope: Scope = FULL_SCOPE
) -> None:
    """Overwrite the organizational unit tree for the sources in scope with its snapshot on `as_of`."""
    source_predicate = scope.covers_source()
    warehouse.replace(
        tables.ORG_TREE,
        build_unit_paths(inputs["org_units"].where(source_predicate), as_of),
        source_predicate,
    )


def refresh_account_costs(
    inputs: Inputs, warehouse: Warehouse, scope: Scope = FULL_SCOPE
) -> None:
    """Overwrite the daily account costs for the scope. Markup columns are null until `apply_markup` runs."""
    costs = aggregate_daily_lines(
        read_scoped_lines(inputs, scope),
        ["account_id"],
        **zero_snapped_sum_measures(*ACCOUNT_MARKUPS.values()),
    )
    costs_with_null_markup = with_columns(
        costs, **dict.fromkeys(ACCOUNT_MARKUPS, "double(NULL)")
    )
    warehouse.replace(tables.ACCOUNT_COSTS, costs_with_null_markup, scope.covers())


def refresh_service_costs(
    inputs: Inputs,
    warehouse: Warehouse,
    landed_since: datetime | None = None,
    landed_before: datetime | None = None,
) -> None:
    """Refresh daily service costs from cloud line items, optionally only those ingested before `landed_before`.

    With `landed_since`, the refresh is incremental: only the (source, day) partitions with line items ingested
    since then are recomputed, and the rest are not rewritten. `last_landed` records each row's freshness.
    """
    lines = read_line_items(inputs).where(
        f"landed_at < {literal(landed_before)}" if landed_before else "true"
    )
    if landed_since:
        changed_partitions = materialize(
            aggregate(
                lines.where(f"landed_at >= {literal(landed_since)}"), OVERWRITE_KEYS
            ),
            "slices",
        )
        first_day, last_day = changed_partitions.selectExpr(
            "min(usage_date)", "max(usage_date)"
        ).first()
        if first_day is None:
            return
        lines = lines.where(
            Scope(start=first_day, end=last_day).covers_time("usage_time")
        ).join(changed_partitions, OVERWRITE_KEYS, "semi")
    costs = aggregate_daily_lines(
        lines,
        ["service"],
        line_count="count(*)",
        **zero_snapped_sum_measures("cost"),
        last_landed="max(landed_at)",
    )
    warehouse.overwrite(tables.SERVICE_COSTS, costs)
