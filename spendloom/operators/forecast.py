"""Outlier detection and linear regression cost forecasts for multiple daily time series.

Each series has one row per day, so window partition size is bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from spendloom.functions.dates import month_end
from spendloom.functions.frames import (
    aggregate,
    with_columns,
    max_measures,
    over,
    select_columns,
)
from spendloom.functions.sql import EPSILON, array_literal, identifier, literal
from spendloom.functions.student_t import central_probability, critical_value
from spendloom.sources.scope import Scope

HISTORY_DAYS = 31
MIN_DATA_POINTS = 8
CONFIDENCE_LEVEL = 0.95


def get_history_scope(today: date) -> Scope:
    """Return the lookback window for a forecast made on `today`."""
    return Scope(
        start=today - timedelta(days=HISTORY_DAYS), end=today - timedelta(days=1)
    )


def with_outlier_bounds(
    daily_costs: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Add each series' Tukey fences (1.5 * IQR beyond the quartiles of `cost`) and an `is_outlier` flag."""
    with_quartiles = with_columns(
        daily_costs,
        quartiles=f"percentile(cost, array(0.25, 0.75)) {over(series_keys)}",
    )
    return select_columns(
        with_quartiles,
        *map(identifier, daily_costs.columns),
        lower_fence="quartiles[0] - 1.5 * (quartiles[1] - quartiles[0])",
        upper_fence="quartiles[1] + 1.5 * (quartiles[1] - quartiles[0])",
        is_outlier=f"cost < lower_fence - {EPSILON} OR cost > upper_fence + {EPSILON}",
    )


def forecast(
    daily_costs: DataFrame, series_keys: Sequence[str], today: date
) -> DataFrame:
    """Forecast each series from today to month end with a least-squares fit on recent days, excluding outliers.

    The result includes the prediction interval for a single day, clipped at 0, and goodness-of-fit statistics.
    """
    inliers = with_outlier_bounds(
        daily_costs.where(get_history_scope(today).covers_day()), series_keys
    ).where("NOT is_outlier")
    with_stats = with_columns(
        with_columns(inliers, day=f"datediff(usage_date, {literal(today)})"),
        mean_day=f"avg(day) {over(series_keys)}",
        mean_cost=f"avg(cost) {over(series_keys)}",
        slope=f"regr_slope(cost, day) {over(series_keys)}",
    )
    # Sum squared residuals directly: Syy - Sxy^2 / Sxx suffers catastrophic cancellation for a near-perfect fit.
    fits = aggregate(
        with_stats,
        series_keys,
        **max_measures("mean_day", "mean_cost", "slope"),
        point_count="int(count(*))",
        day_squares="sum(pow(day - mean_day, 2))",
        cost_squares="sum(pow(cost - mean_cost, 2))",
        residual_squares="sum(pow(cost - mean_cost - slope * (day - mean_day), 2))",
        is_flat=f"max(cost) - min(cost) < {EPSILON}",
    ).where(f"point_count >= {MIN_DATA_POINTS}")

    critical_values = array_literal(
        critical_value(CONFIDENCE_LEVEL, dof) for dof in range(1, HISTORY_DAYS - 1)
    )
    central_probability_expr = central_probability(
        "atan2(abs(slope) * sqrt(day_squares), sqrt(residual_squares))",
        "(point_count - 2)",
    )
    fits_with_metrics = with_columns(
        fits,
        margin=f"element_at({critical_values}, point_count - 2) * sqrt(residual_squares / (point_count - 2))",
        r_squared="IF(is_flat, NULL, pow(slope, 2) * day_squares / cost_squares)",
        slope_p_value=f"IF(is_flat, NULL, round(1 - {central_probability_expr}, 8))",
    )
    prediction_expr = "mean_cost + slope * (day - mean_day)"
    half_width_expr = (
        "margin * sqrt(1 + 1 / point_count + pow(day - mean_day, 2) / day_squares)"
    )
    return select_columns(
        with_columns(
            fits_with_metrics,
            day=f"explode(sequence(0, {(month_end(today) - today).days}))",
        ),
        *series_keys,
        forecast_date=f"{literal(today)} + day",
        predicted_cost=f"greatest({prediction_expr}, 0D)",
        lower_cost=f"greatest({prediction_expr} - {half_width_expr}, 0D)",
        upper_cost=f"greatest({prediction_expr} + {half_width_expr}, 0D)",
        point_count="point_count",
        r_squared="r_squared",
        slope_p_value="slope_p_value",
    )
