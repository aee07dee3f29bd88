"""Outlier detection and forecasts through month end for daily cost time series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.frames import (
    aggregate,
    with_columns,
    zero_snapped_sum_measures,
)
from spendloom.functions.sql import literal, stack, zero_snapped_sum
from spendloom.operators.cloud_lines import read_line_items
from spendloom.operators.forecast import (
    forecast,
    get_history_scope,
    with_outlier_bounds,
)
from spendloom.operators.source_terms import with_source_settings
from spendloom.plans.attribution import Attribution
from spendloom.plans.cloud_summaries import read_scoped_lines
from spendloom.plans.cost_model import CostModel
from spendloom.queries import TODAY
from spendloom.sources.inputs import Inputs

_ACCOUNT_KEYS = ["provider_type", "source_id", "account_id"]

_COST_TYPE_EXPRS = {
    "infrastructure": "raw_cost + markup_cost + infrastructure_cost",
    "supplementary": "supplementary_cost",
    "total": "total_cost",
}


def cost_outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cloud account's daily cost, flagging outliers outside the account's IQR bounds."""
    daily_costs = aggregate(
        read_line_items(Inputs(spark, data_dir)),
        [*_ACCOUNT_KEYS, "usage_date"],
        **zero_snapped_sum_measures("cost"),
    )
    return with_outlier_bounds(daily_costs, _ACCOUNT_KEYS)


def cloud_cost_forecast(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Forecast each cloud account's marked-up daily cost through month end, with a 95% prediction interval and fit statistics."""
    inputs = Inputs(spark, data_dir)
    daily_costs = aggregate(
        read_scoped_lines(inputs, get_history_scope(today)),
        [*_ACCOUNT_KEYS, "usage_date"],
        **zero_snapped_sum_measures("cost"),
    )
    costs_with_markup = with_columns(
        with_source_settings(daily_costs, inputs["cost_sources"], "markup"),
        cost="cost * (1 + markup)",
    )
    return forecast(costs_with_markup, _ACCOUNT_KEYS, today)


def cluster_cost_forecast(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Forecast each cluster's infrastructure, supplementary and total cost through month end, with a 95% prediction interval."""
    unpivot_expr = stack(
        (
            (literal(cost_kind), cost_expr)
            for cost_kind, cost_expr in _COST_TYPE_EXPRS.items()
        ),
        "cost_kind, cost",
    )
    costs = CostModel(
        Inputs(spark, data_dir), get_history_scope(today)
    ).costs.selectExpr("*", unpivot_expr)
    series_keys = ["source_id", "cost_kind"]
    daily_costs = aggregate(
        costs, [*series_keys, "usage_date"], **zero_snapped_sum_measures("cost")
    )
    return forecast(daily_costs, series_keys, today).drop("r_squared", "slope_p_value")


def cloud_on_cluster_forecast(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Forecast attributed spend per cluster and provider through month end, including markup and net of credits."""
    attributed = Attribution(Inputs(spark, data_dir), get_history_scope(today)).summary(
        [], ["cost", "credit_amount"]
    )
    series_keys = ["provider_type", "cluster_source_id"]
    daily_costs = aggregate(
        attributed,
        [*series_keys, "usage_date"],
        cost=zero_snapped_sum("cost + markup_cost + credit_amount"),
    )
    return forecast(daily_costs, series_keys, today)
