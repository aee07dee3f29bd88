"""Resolve price lists into effective rates and join those rates to usage."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.dates import USAGE_MONTH, month_start
from spendloom.functions.frames import (
    aggregate,
    with_columns,
    join_null_safe,
    over,
    select_columns,
    texts,
    zero_snapped_sum_measures,
)
from spendloom.functions.labels import label_entry
from spendloom.functions.sql import EPSILON, literal, is_in

# SQL generator that prepares input for `with_rates`: one row per label_set entry, plus a null-key row for plain rates.
EXPLODE_LABELS_WITH_NULL_ROW = f"inline(array_append(map_entries(label_set), {label_entry('string(NULL)', 'string(NULL)')})) AS (tag_key, tag_value)"

_PERIOD_KEYS = ["source_id", "priced_from", "priced_until"]


def _period_covers_month(month_expr: str) -> str:
    return f"{month_expr} >= priced_from AND {month_expr} < priced_until"


def _get_effective_rate_entries(cost_sources: DataFrame) -> DataFrame:
    """Return the entries of each period's effective price list, with their `position` in the list.

    Price list start and end dates define the period boundaries. Each period uses the active list with the lowest
    priority number. The result is thus independent of which months have usage, and an open-ended list is one period.
    """
    is_complete_expr = "list.priority IS NOT NULL AND list.valid_from IS NOT NULL AND list.valid_to IS NOT NULL"
    price_lists = select_columns(
        cost_sources,
        "source_id",
        lists=f"filter(price_lists, list -> {is_complete_expr})",
    )
    boundaries = with_columns(
        price_lists,
        cuts="sort_array(array_union(lists.valid_from, transform(lists, list -> list.valid_to + 1)))",
    )
    periods = boundaries.selectExpr("*", "posexplode(cuts) AS (cut, priced_from)")
    active_lists_expr = "filter(lists, list -> list.valid_from <= priced_from AND priced_from <= list.valid_to)"
    effective_lists = select_columns(
        periods,
        "source_id",
        "priced_from",
        priced_until="get(cuts, cut + 1)",
        covering=active_lists_expr,
        winner="get(covering, int(array_position(covering.priority, array_min(covering.priority))) - 1)",
    )
    entries = select_columns(
        effective_lists,
        *_PERIOD_KEYS,
        "winner.list_name",
        "posexplode(winner.rates) AS (position, entry)",
    )
    return with_columns(
        entries.select(*_PERIOD_KEYS, "list_name", "position", "entry.*"),
        **texts("list_name", "metric", "cost_type", "tag_key", "tag_value"),
    ).where("metric IS NOT NULL AND cost_type IS NOT NULL AND rate IS NOT NULL")


def build_rate_periods(cost_sources: DataFrame) -> DataFrame:
    """Build non-overlapping rate periods for each source. A month uses the period that contains its first day.

    `rate_kind` is 'plain' (no label), 'tag' (a specific label value) or 'default' (all other values of a label key).
    """
    entries = _get_effective_rate_entries(cost_sources)
    label_kinds_expr = (
        "array(IF(tag_value IS NULL, NULL, 'tag'), IF(is_default, 'default', NULL))"
    )
    rate_kinds_expr = f"IF(tag_key IS NULL, array('plain'), {label_kinds_expr})"
    return aggregate(
        with_columns(entries, rate_kind=f"explode({rate_kinds_expr})").where(
            "rate_kind IS NOT NULL"
        ),
        [
            *_PERIOD_KEYS,
            "list_name",
            "metric",
            "cost_type",
            "rate_kind",
            "tag_key",
            "IF(rate_kind = 'tag', tag_value, NULL) AS tag_value",
        ],
        **zero_snapped_sum_measures("rate"),
    )


def compute_named_rate_shares(
    cost_sources: DataFrame, rate_names: DataFrame
) -> DataFrame:
    """Return each rate's `rate_name` and its `share` of the charges for its period, metric, cost type and label key.

    Each plain entry is a separate rate, while entries with the same label key form a single rate.
    Uses the latest custom name, falling back to the metric name.
    """
    charge_keys = [*_PERIOD_KEYS, "list_name", "metric", "cost_type", "tag_key"]
    entry_no_expr = (
        f"IF(tag_key IS NULL, row_number() {over(charge_keys, 'position')}, 1)"
    )
    entry_rates = aggregate(
        with_columns(_get_effective_rate_entries(cost_sources), entry_no=entry_no_expr),
        [*charge_keys, "entry_no"],
        **zero_snapped_sum_measures("rate"),
    )
    total_rate_expr = f"sum(rate) {over(charge_keys)}"
    shares = with_columns(
        entry_rates,
        share=f"IF(abs({total_rate_expr}) > {EPSILON}, rate / {total_rate_expr}, 1 / count(*) {over(charge_keys)})",
    )

    join_keys = ["source_id", "list_name", "metric", "cost_type", "tag_key", "entry_no"]
    normalized_names = with_columns(
        rate_names, **texts("list_name", "tag_key", "custom_name")
    )
    latest_names = aggregate(
        normalized_names, join_keys, custom_name="max_by(custom_name, rate_name_id)"
    )
    shares_with_names = join_null_safe(shares, latest_names, join_keys, "left")
    return select_columns(
        shares_with_names,
        *charge_keys,
        "share",
        rate_name="coalesce(custom_name, metric)",
    )


def split_costs_by_rate_name(
    monthly_charges: DataFrame, rate_shares: DataFrame
) -> DataFrame:
    """Split the `cost` of monthly charges across their rates, using the shares from `compute_named_rate_shares`."""
    charges_with_shares = join_null_safe(
        monthly_charges, rate_shares, ["source_id", "metric", "cost_type", "tag_key"]
    ).where(_period_covers_month("usage_month"))
    return with_columns(charges_with_shares, cost="cost * share")


def expand_rates_by_month(
    periods: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Expand rate periods to one row per rate and month, from the month of `start_date` through that of `end_date`."""
    months_expr = f"explode(sequence({literal(month_start(start_date))}, {literal(end_date)}, INTERVAL 1 MONTH))"
    return (
        with_columns(periods, usage_month=months_expr)
        .where(_period_covers_month("usage_month"))
        .drop("priced_from", "priced_until")
    )


def filter_months_without_rates(
    monthly_rows: DataFrame, periods: DataFrame
) -> DataFrame:
    """Return the rows whose source_id has no rates for their usage_month."""
    distinct_periods = aggregate(
        periods, ["source_id AS rate_source", "priced_from", "priced_until"]
    )
    return monthly_rows.join(
        distinct_periods,
        F.expr(f"source_id = rate_source AND {_period_covers_month('usage_month')}"),
        "anti",
    )


def build_rate_card(periods: DataFrame) -> DataFrame:
    """Aggregate each rate period to one row per metric, cost type and label key, so pricing needs only one join."""
    return aggregate(
        periods,
        [
            "source_id AS rate_source",
            "priced_from",
            "priced_until",
            "metric",
            "cost_type",
            "tag_key AS rate_key",
        ],
        value_rates="map_from_entries(collect_list(struct(tag_value, rate)) FILTER (WHERE rate_kind = 'tag'))",
        base_rate="max(rate) FILTER (WHERE rate_kind <> 'tag')",
    )


def with_rates(
    usage: DataFrame,
    rate_card: DataFrame,
    metrics: Iterable[str],
    key_fits: str = "rate_key <=> tag_key",
    value: str = "tag_value",
) -> DataFrame:
    """Join each usage row to the rates for its label key and month, producing one row per metric and cost type.

    `rate` is the label value's rate, falling back to the key's default (`by_default`) and then to null. Rows with a
    null key match the plain rates.
    """
    join_condition = f"source_id = rate_source AND {key_fits} AND {_period_covers_month(USAGE_MONTH)}"
    joined = usage.join(
        rate_card.where(is_in("metric", metrics)), F.expr(join_condition)
    )
    usage_with_rates = with_columns(
        joined,
        rate=f"coalesce(value_rates[{value}], base_rate)",
        by_default=f"value_rates[{value}] IS NULL",
    )
    return usage_with_rates.drop(
        "rate_source", "priced_from", "priced_until", "value_rates", "base_rate"
    )


def with_plain_rates(
    usage: DataFrame, rate_card: DataFrame, metrics: Iterable[str]
) -> DataFrame:
    """Join usage without labels to the plain rates. See `with_rates`."""
    return with_rates(
        usage, rate_card, metrics, key_fits="rate_key IS NULL", value="string(NULL)"
    )
