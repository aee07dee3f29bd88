"""Build cost and usage reports from warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from spendloom.functions.dates import USAGE_MONTH, month_start
from spendloom.functions.frames import (
    aggregate,
    with_columns,
    max_measures,
    select_columns,
    sort_column,
    sum_measures,
    union_all,
    with_group_totals,
)
from spendloom.functions.sql import (
    zero_if_null,
    identifier,
    literal,
    is_in,
    zero_snapped_sum,
)
from spendloom.operators.forecast import forecast, get_history_scope
from spendloom.operators.numbering import with_row_numbers
from spendloom.operators.projects import CLASSIFICATION, CostGroupRule, cost_group
from spendloom.operators.reports.deltas import union_current_and_previous, with_delta
from spendloom.operators.reports.presentation import get_exchange_rates
from spendloom.operators.reports.ranking import rank_groups
from spendloom.operators.reports.selection import (
    Access,
    FieldFilter,
    Period,
    get_field_columns,
    group_key_expr,
    apply_filters,
)
from spendloom.operators.rollups import Rollup
from spendloom.operators.source_terms import with_source_settings
from spendloom.plans import tables
from spendloom.plans.overhead_settings import load_overhead_settings
from spendloom.plans.report_types import (
    AWS_COST_TYPES,
    ORG_UNIT_FIELDS,
    REPORT_TYPES,
    ReportEnrichment,
    ReportType,
)
from spendloom.sources.scope import FULL_SCOPE, Scope
from spendloom.sources.warehouse import Table, Warehouse

# Fields that are not stored, but derived from the namespace or looked up in the source registry.
_PROJECT_FIELDS = ("cost_group", "classification")
_SOURCE_FIELDS = ("source_name", "cluster_id")


class SortKey(NamedTuple):
    """A report sort key: a measure, a group-by field or 'delta' (the relative change). Nulls sort last.

    With `on_day`, rows are sorted by their group's measure on that day, and groups with no row for it sort last.
    """

    key: str
    descending: bool = True
    on_day: date | None = None


@dataclass(frozen=True)
class ReportRequest:
    """A cost or usage query over `period`, or over all dates if `period` is None.

    Fields are columns of the report type's table, `tag:KEY`, `category:KEY` for AWS, the `cost_group` and
    `classification` of a namespace, the `source_name` and `cluster_id` of the source or hosted cluster, and the `tags`
    of a virtual machine. For AWS, `org_unit` is a cost's own unit or any ancestor, and `entity_type`, `entity_id`
    and `entity_name` break that unit down into its own accounts and its direct child units.

    `show` selects measures and defaults to all. `order_by` takes one or more keys, each a `SortKey` or a name sorted
    according to `descending`. `numbered` adds a `rank_no` within each period. `limit` keeps the top groups and
    aggregates the rest as 'Others'; with `offset` it paginates instead. `delta` names a measure to compare with
    the previous period, or with the measure `delta_against` of the same row. `with_total` appends a grand total
    over all groups, including those on other pages and those present only in the previous period. Days or months
    with no current rows are excluded from both the report and the comparison.
    """

    provider: str
    report_type: str
    period: Period | None
    resolution: str = "daily"
    group_by: Sequence[str] = ()
    filters: Mapping[str, FieldFilter] = field(default_factory=dict)
    exclusions: Mapping[str, FieldFilter] = field(default_factory=dict)
    access: Access = field(default_factory=dict)
    show: Sequence[str] = ()
    order_by: str | Sequence[str | SortKey] = ()
    descending: bool = True
    numbered: bool = False
    limit: int | None = None
    offset: int | None = None
    delta: str | None = None
    delta_against: str | None = None
    with_total: bool = False
    currency: str = "USD"
    cost_type: str = "unblended_cost"
    cost_groups: Sequence[CostGroupRule] = ()

    def __post_init__(self) -> None:
        _validate_choice("provider", self.provider, list(REPORT_TYPES))
        _validate_choice(
            "report_type", self.report_type, list(REPORT_TYPES[self.provider])
        )
        _validate_choice(
            "resolution",
            self.resolution,
            ["monthly"] if self.kind.is_monthly else ["daily", "monthly"],
        )
        _validate_choice("cost_type", self.cost_type, AWS_COST_TYPES)
        base_measures = [
            name for name in self.measures if name not in self.kind.derived
        ]
        _validate_choice("delta", self.delta, [None, *base_measures])
        _validate_choice(
            "delta_against",
            self.delta_against,
            [None, *base_measures] if self.delta else [None],
        )
        for name in self.show:
            _validate_choice("show", name, self.kind.measures)
        for sort_key in self.orders:
            allowed_day_keys = [
                name for name in base_measures if name not in self.kind.counted_once
            ]
            allowed_keys = [
                *self.measures,
                *self.group_by,
                *(["delta"] if self.delta else []),
            ]
            _validate_choice(
                "order_by",
                sort_key.key,
                allowed_day_keys if sort_key.on_day else allowed_keys,
            )
        if self.looks_back and self.period is None:
            raise ValueError("a comparison with the previous period needs a period")
        if self.columns & ORG_UNIT_FIELDS and "org_unit" not in self.group_by:
            raise ValueError(
                "a cost counts for every unit above it, so group by org_unit too"
            )
        if self.limit is not None and (self.limit < 1 or not self.group_by):
            raise ValueError("limit must be positive and needs group_by")
        if self.offset is not None and (self.offset < 0 or self.limit is None):
            raise ValueError("offset must not be negative and needs limit")

    @property
    def kind(self) -> ReportType:
        return REPORT_TYPES[self.provider][self.report_type]

    @property
    def measures(self) -> list[str]:
        return list(self.show) or self.kind.measures

    @property
    def summed(self) -> list[str]:
        """The measures to sum: those selected, or all base measures if any selected measure is derived."""
        has_derived = not self.kind.derived.keys().isdisjoint(self.measures)
        return (
            [*self.kind.money, *self.kind.quantities] if has_derived else self.measures
        )

    @property
    def orders(self) -> list[SortKey]:
        keys = (
            [self.order_by]
            if isinstance(self.order_by, str | SortKey)
            else self.order_by or self.measures[:1]
        )
        return [
            key if isinstance(key, SortKey) else SortKey(key, self.descending)
            for key in keys
        ]

    @property
    def columns(self) -> set[str]:
        """The columns that the request groups or filters by."""
        fields = [*self.group_by, *self.filters, *self.exclusions, *self.access]
        return {column for name in fields for column in get_field_columns(name)}

    @property
    def named_source(self) -> str:
        return "cluster_source_id" if self.provider == "CloudOnCluster" else "source_id"

    @property
    def stored_fields(self) -> set[str]:
        """The columns a table must have to serve the request."""
        base_columns = {
            **dict.fromkeys(_PROJECT_FIELDS, "namespace"),
            **dict.fromkeys(_SOURCE_FIELDS, self.named_source),
        }
        return {base_columns.get(column, column) for column in self.columns}

    @property
    def details(self) -> Table:
        """The detail table to fall back to if no rollup can serve the request."""
        granular_tables = (
            table for column, table in self.kind.finer.items() if column in self.columns
        )
        return next(granular_tables, self.kind.details)

    @property
    def extension(self) -> ReportEnrichment | None:
        """The report type's enrichment, if the request needs it."""
        enrichment = self.kind.extension
        return (
            enrichment
            if enrichment and enrichment.offers & {*self.columns, *self.measures}
            else None
        )

    @property
    def rollup(self) -> Rollup | None:
        """The smallest rollup that can serve the request."""
        family = None if self.extension else self.kind.family
        return family and family.smallest_with(self.kind.subject, self.stored_fields)

    @property
    def table(self) -> Table:
        """The cheapest table to read that can serve the request."""
        return tables.ROLLUPS[self.kind.family.name] if self.rollup else self.details

    @property
    def tables(self) -> tuple[Table, ...]:
        return (self.table, *(self.extension.tables if self.extension else ()))

    @property
    def looks_back(self) -> bool:
        return bool(self.delta) and not self.delta_against


def _validate_choice(name: str, value: object, allowed: Sequence[object]) -> None:
    if value not in allowed:
        raise ValueError(f"{name} is {value!r}, but must be one of {list(allowed)}")


def choose_table(request: ReportRequest, warehouse: Warehouse) -> tuple[Table, str]:
    """Return a table and row filter: the smallest stored rollup with the request's fields, else the detail table."""
    report_type = request.kind
    if request.rollup and warehouse.exists(request.table):
        return request.table, f"rollup_name = {literal(request.rollup.name)}"
    return request.details, (
        report_type.family.subject(report_type.subject).where
        if report_type.family
        else "true"
    )


def build_report(
    request: ReportRequest, warehouse: Warehouse, cost_sources: DataFrame
) -> DataFrame:
    """Build a report with one row of measures per period_start and group, sorted as requested."""

    def read_scoped_table(table: Table) -> DataFrame:
        is_month_partitioned = "usage_month" in table.partition_by
        return warehouse.read(
            table,
            _get_read_scope(request).covers_months() if is_month_partitioned else None,
        )

    rows = warehouse.read(*choose_table(request, warehouse))
    if request.extension:
        rows = request.extension.join(
            rows, *map(read_scoped_table, request.extension.tables)
        )
    if "cost_group" in request.columns:
        request = replace(
            request,
            cost_groups=[
                *load_overhead_settings(warehouse).platform_rules,
                *request.cost_groups,
            ],
        )
    return build_report_from_rows(
        request,
        rows.limit(0) if _references_disabled_category(request, warehouse) else rows,
        cost_sources,
    )


def build_report_from_rows(
    request: ReportRequest, rows: DataFrame, cost_sources: DataFrame
) -> DataFrame:
    """Build a report like `build_report`, from any daily rows that have the columns the request needs."""
    group_columns = [f"group_{index}" for index in range(len(request.group_by))]
    sort_exprs = _build_sort_exprs(request, group_columns)
    day_measures = _build_day_sort_measures(request)
    rows = _with_comparison_columns(
        request, _select_report_measures(request, rows, cost_sources, group_columns)
    )
    aggregate_fn = partial(_aggregate_measures, request)
    comparison_columns = ["previous"] if request.delta else []

    if request.limit:
        page_args = ", ".join(sort_exprs), request.limit, request.offset
        ranked_df = rank_groups(
            rows,
            "period_start",
            group_columns,
            [*request.summed, *comparison_columns],
            *page_args,
            add_up=aggregate_fn,
        )
        report_df = _with_derived_measures(request, ranked_df)
        sort_exprs = ["rank_no"]
    else:
        report_df = aggregate_fn(rows, ["period_start", *group_columns]).where(
            "is_current"
        )
        sort_exprs = [*sort_exprs, *group_columns]
        if day_measures and group_columns:
            renamed_df = report_df.withColumnsRenamed(
                {name: f"own_{name}" for name in day_measures}
            )
            report_df = with_group_totals(
                renamed_df,
                group_columns,
                **{name: f"sum(own_{name})" for name in day_measures},
            )
        if request.numbered:
            report_df = with_columns(
                with_row_numbers(report_df, ["period_start"], sort_exprs, "rank_no"),
                rank_no="int(rank_no)",
            )
    extra_columns = ["rank_no"] if request.limit or request.numbered else []
    if request.with_total:
        report_df = union_all(
            [
                with_columns(report_df, is_total="false"),
                with_columns(aggregate_fn(rows, []), is_total="true"),
            ]
        )
        extra_columns.append("is_total")

    group_aliases = (
        f"{column} AS {identifier(name)}"
        for column, name in zip(group_columns, request.group_by)
    )
    sorted_df = report_df.orderBy(
        *map(sort_column, ["period_start ASC NULLS LAST", *sort_exprs])
    )
    report_df = select_columns(
        sorted_df,
        "period_start",
        *group_aliases,
        *extra_columns,
        *request.measures,
        *comparison_columns,
    )
    return with_delta(report_df, request.delta) if request.delta else report_df


def build_forecast_report(
    request: ReportRequest, warehouse: Warehouse, cost_sources: DataFrame, today: date
) -> DataFrame:
    """Forecast the request's first measure per group through month end, applying its filters and access lists."""
    history = get_history_scope(today)
    reset_options = dict.fromkeys(["limit", "offset", "delta", "delta_against"]) | {
        "with_total": False,
        "numbered": False,
    }
    measure_options = {"show": request.measures[:1], "order_by": ()}
    daily_request = replace(
        request,
        period=Period(history.start, history.end),
        resolution="daily",
        **reset_options,
        **measure_options,
    )
    series_keys = [identifier(name) for name in request.group_by]
    daily_df = select_columns(
        build_report(daily_request, warehouse, cost_sources),
        *series_keys,
        usage_date="period_start",
        cost=daily_request.measures[0],
    )
    return forecast(daily_df, series_keys, today)


def _references_disabled_category(request: ReportRequest, warehouse: Warehouse) -> bool:
    fields = (*request.group_by, *request.filters, *request.exclusions)
    keys = [
        name.removeprefix("category:")
        for name in fields
        if name.startswith("category:")
    ]
    if not keys or not warehouse.exists(tables.CATEGORY_KEYS):
        return False
    return not warehouse.read(
        tables.CATEGORY_KEYS, f"NOT enabled AND {is_in('tag_key', keys)}"
    ).isEmpty()


def _build_day_sort_measures(request: ReportRequest) -> dict[str, str]:
    return {
        f"order_{index}": f"IF(usage_date = {literal(sort_key.on_day)}, {sort_key.key}, NULL)"
        for index, sort_key in enumerate(request.orders)
        if sort_key.on_day
    }


def _build_sort_exprs(request: ReportRequest, group_columns: list[str]) -> list[str]:
    """Build the ORDER BY expressions. Amounts are rounded so that floating-point summation order cannot break ties."""

    def sort_value_expr(index: int, sort_key: SortKey) -> str:
        if sort_key.key in request.group_by:
            return (
                f"lower(string({group_columns[request.group_by.index(sort_key.key)]}))"
            )
        if sort_key.key == "delta":
            return f"round(try_divide({request.delta} - previous, IF(round(previous, 2) = 0, NULL, previous)), 9)"
        return f"round({f'order_{index}' if sort_key.on_day else sort_key.key}, 6)"

    return [
        f"{sort_value_expr(index, sort_key)} {'DESC' if sort_key.descending else 'ASC'} NULLS LAST"
        for index, sort_key in enumerate(request.orders)
    ]


def _get_report_period(request: ReportRequest) -> Period:
    """Return the request's period, extended to the month start for monthly tables, whose rows are dated the 1st."""
    period = request.period
    return (
        Period(month_start(period.start), period.end)
        if request.kind.is_monthly
        else period
    )


def _get_read_scope(request: ReportRequest) -> Scope:
    if request.period is None:
        return FULL_SCOPE
    return (
        _get_report_period(request).scope_with_previous
        if request.looks_back
        else _get_report_period(request).scope
    )


def _select_report_measures(
    request: ReportRequest,
    rows: DataFrame,
    cost_sources: DataFrame,
    group_columns: list[str],
) -> DataFrame:
    """Filter rows for the request and select their grain columns, group keys and measures in the display currency."""
    report_type, rows = request.kind, rows.withColumnRenamed("label_set", "tag_set")
    if missing_fields := request.stored_fields.difference(rows.columns):
        raise ValueError(
            f"{request.provider} {request.report_type} reports have no field {sorted(missing_fields)}"
        )
    if report_type.is_monthly:
        rows = with_columns(rows, usage_date="usage_month")
    if "namespace" in request.stored_fields:
        rows = with_columns(
            rows,
            cost_group=cost_group(request.cost_groups),
            classification=CLASSIFICATION,
        )
    if not request.columns.isdisjoint(_SOURCE_FIELDS):
        source_names_df = select_columns(
            cost_sources, *_SOURCE_FIELDS, **{request.named_source: "source_id"}
        )
        rows = rows.join(source_names_df, request.named_source, "left")
    rows = apply_filters(
        rows.where(_get_read_scope(request).covers()),
        request.filters,
        request.exclusions,
        request.access,
    )

    exchange_rate = literal(_get_display_exchange_rate(cost_sources, request.currency))
    cost_exprs = {
        name: f"({sql.format(cost_type=request.cost_type)}) / per_dollar * {exchange_rate}"
        for name, sql in report_type.money.items()
    }
    measures = {
        name: (cost_exprs | report_type.quantities)[name] for name in request.summed
    }
    group_exprs = {
        column: group_key_expr(rows, name)
        for column, name in zip(group_columns, request.group_by)
    }
    grain = {"usage_date"}.union(
        *(
            columns
            for name, columns in report_type.counted_once.items()
            if name in measures
        )
    )
    if cost_exprs.keys() & measures.keys():
        rows = with_source_settings(
            rows, cost_sources, "markup", "per_dollar", source=report_type.source
        )
    return select_columns(rows, *sorted(grain), **group_exprs, **measures)


def _with_comparison_columns(request: ReportRequest, rows: DataFrame) -> DataFrame:
    """Add period_start and the columns used for delta comparison and sorting."""
    if request.looks_back:
        rows = union_current_and_previous(
            rows, _get_report_period(request), request.summed, request.delta
        )
    else:
        rows = with_columns(
            rows, is_current="true", previous=request.delta_against or "double(NULL)"
        )
    period_start = USAGE_MONTH if request.resolution == "monthly" else "usage_date"
    rows = with_columns(
        rows, period_start=period_start, **_build_day_sort_measures(request)
    )
    if not request.looks_back:
        return rows
    return rows.join(
        aggregate(rows.where("is_current"), ["period_start"]), "period_start", "semi"
    )


def _aggregate_measures(
    request: ReportRequest, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate all measures by `keys`, first deduplicating repeated measures at their own grain."""
    source_measures = {
        **{name: name for name in request.summed},
        "previous": request.delta_against or request.delta,
    }
    grains = {
        name: tuple(request.kind.counted_once.get(measure, ()))
        for name, measure in source_measures.items()
    }
    extra_aggs = {
        "is_current": "max(is_current)",
        **sum_measures(*_build_day_sort_measures(request)),
    }
    for grain in sorted(filter(None, set(grains.values())), key=len, reverse=True):
        repeated = [
            name
            for name, measure_grain in grains.items()
            if 0 < len(measure_grain) <= len(grain)
        ]
        rows = aggregate(
            rows,
            [*keys, *grain],
            **sum_measures(*source_measures) | max_measures(*repeated),
            **extra_aggs,
        )
    aggregated_df = aggregate(
        rows,
        keys,
        **{name: zero_if_null(zero_snapped_sum(name)) for name in source_measures},
        **extra_aggs,
    )
    return _with_derived_measures(request, aggregated_df)


def _with_derived_measures(
    request: ReportRequest, aggregated_df: DataFrame
) -> DataFrame:
    derived = request.kind.derived
    return (
        aggregated_df
        if derived.keys().isdisjoint(request.measures)
        else select_columns(aggregated_df, "*", **derived)
    )


def _get_display_exchange_rate(cost_sources: DataFrame, currency: str) -> float:
    if currency == "USD":
        return 1.0
    rate_row = (
        get_exchange_rates(cost_sources)
        .where(f"currency = {literal(currency)}")
        .first()
    )
    if rate_row is None:
        raise ValueError(f"no source states an exchange rate for {currency!r}")
    return rate_row.rate
