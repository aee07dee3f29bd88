"""Validate forecasts against a NumPy linear regression and a numerically integrated t-distribution."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from spendloom.queries import TODAY, forecasts
from spendloom.queries.reference_sql import build_reference_sql
from tests.comparing import collect_rows, run_sql
from tests.rows import AWS, CLUSTER, aws_line, pod_hour, price_list, rate, source

pytestmark = pytest.mark.slow

NODES, WEIGHTS = np.polynomial.legendre.leggauss(200)


def two_sided_p_value(t: float, dof: int) -> float:
    """Compute P(|T| > t) by integrating the density with the substitution t = sqrt(dof) * tan(angle)."""
    start_angle = math.atan(t / math.sqrt(dof))
    half_width = (math.pi / 2 - start_angle) / 2
    scale = 2 * math.gamma((dof + 1) / 2) / math.gamma(dof / 2) / math.sqrt(math.pi)
    return (
        scale
        * half_width
        * float(WEIGHTS @ np.cos(start_angle + half_width * (NODES + 1)) ** (dof - 1))
    )


def reference_t_critical_value(dof: int) -> float:
    low, high = 0.0, 20.0
    while high - low > 1e-11:
        mid = (low + high) / 2
        low, high = (mid, high) if two_sided_p_value(mid, dof) > 0.05 else (low, mid)
    return low


def reference_forecast(daily_sql: str, folder: str) -> dict[tuple, list]:
    """Compute expected forecasts per series and date. `daily_sql` must return (*series keys, date, cost)."""
    series = defaultdict(list)
    for *key, usage_date, cost in run_sql(daily_sql, folder)[1]:
        if -31 <= (usage_date - TODAY).days < 0:
            series[tuple(key)].append(((usage_date - TODAY).days, cost))
    expected = {}
    for key, points in series.items():
        days, costs = np.array(points).T
        q1, q3 = np.percentile(costs, [25, 75])
        inlier_mask = (costs >= q1 - 1.5 * (q3 - q1) - 1e-9) & (
            costs <= q3 + 1.5 * (q3 - q1) + 1e-9
        )
        days = days[inlier_mask]
        costs = costs[inlier_mask]
        sample_size = int(inlier_mask.sum())
        if sample_size < 8:
            continue
        coefficients, sum_squares_x = (
            np.polyfit(days, costs, 1),
            ((days - days.mean()) ** 2).sum(),
        )
        residual_std = math.sqrt(
            ((costs - np.polyval(coefficients, days)) ** 2).sum() / (sample_size - 2)
        )
        fit_stats = [None, None]
        if np.ptp(costs) >= 1e-9:
            t_stat = (
                abs(coefficients[0]) * math.sqrt(sum_squares_x) / residual_std
                if residual_std
                else math.inf
            )
            fit_stats = [
                np.corrcoef(days, costs)[0, 1] ** 2,
                two_sided_p_value(t_stat, sample_size - 2),
            ]
        t_critical = reference_t_critical_value(sample_size - 2)
        for days_ahead in range(17):
            margin = (
                t_critical
                * residual_std
                * math.sqrt(
                    1
                    + 1 / sample_size
                    + (days_ahead - days.mean()) ** 2 / sum_squares_x
                )
            )
            prediction_with_bounds = [
                max(np.polyval(coefficients, days_ahead) + sign * margin, 0)
                for sign in (0, -1, 1)
            ]
            expected[(*key, TODAY + timedelta(days=days_ahead))] = [
                *prediction_with_bounds,
                sample_size,
                *fit_stats,
            ]
    return expected


def assert_forecast(forecast_df, daily_sql: str, folder: str) -> None:
    key_length = forecast_df.columns.index("forecast_date") + 1
    actual = {row[:key_length]: row[key_length:] for row in collect_rows(forecast_df)}
    expected = reference_forecast(daily_sql, folder)
    assert expected and actual.keys() == expected.keys()
    for key, actual_values in actual.items():
        expected_values = [
            None if value is None else pytest.approx(value, rel=1e-8, abs=1e-8)
            for value in expected[key]
        ]
        assert list(actual_values) == expected_values[: len(actual_values)], key


def days_before_today(num_days: int) -> list[tuple[int, str]]:
    return [
        (days_ago, f"{TODAY - timedelta(days=days_ago):%m-%d}")
        for days_ago in range(num_days)
    ]


def test_account_forecasts(spark, inputs_of, sample_dir):
    cost_patterns = {
        "flat": lambda days_ago: 3.0,
        "straight": lambda days_ago: 100.0 - days_ago,
        "falling below zero": lambda days_ago: days_ago + math.sin(days_ago),
        "with a spike": lambda days_ago: (
            500.0 if days_ago == 4 else 10 + math.cos(days_ago)
        ),
        "with gaps": lambda days_ago: None if days_ago % 3 else 20 + math.sin(days_ago),
        "seven days": lambda days_ago: 1.0 + days_ago if days_ago <= 7 else None,
    }
    line_items = [
        aws_line(day, cost_fn(days_ago), lineitem_usageaccountid=account)
        for account, cost_fn in cost_patterns.items()
        for days_ago, day in days_before_today(35)
        if cost_fn(days_ago) is not None
    ]
    synthetic_dir = inputs_of(
        aws_line_items=line_items,
        cost_sources=[source(AWS, "AWS", markup_percent=10.0)],
    ).folder
    daily_sql = f"""SELECT provider_type, source_id, account_id, usage_date, sum(cost * (1 + markup))
        FROM ({build_reference_sql("billed_lines")}) GROUP BY ALL"""
    for folder in (synthetic_dir, sample_dir):
        assert_forecast(forecasts.cloud_cost_forecast(spark, folder), daily_sql, folder)


@pytest.fixture
def growing_cluster(inputs_of) -> str:
    cluster_price_list = price_list(
        rate("cpu_core_usage_per_hour", 2.0, cost_type="Supplementary"),
        rate("node_cost_per_month", 9.0),
    )
    return inputs_of(
        pod_usage=[
            pod_hour(f"{day} {hour:02}:00")
            for days_ago, day in days_before_today(20)
            for hour in range(22 - days_ago + days_ago % 2)
        ],
        aws_line_items=[
            aws_line(
                day, 40 - days_ago + math.sin(days_ago), lineitem_resourceid="i-aaa"
            )
            for days_ago, day in days_before_today(20)
        ],
        cost_sources=[
            source(CLUSTER, "Cluster", price_lists=[cluster_price_list]),
            source(AWS, "AWS", markup_percent=10.0),
        ],
    ).folder


def test_cluster_forecasts(spark, growing_cluster):
    daily_sql = f"""SELECT source_id, unnest(['infrastructure', 'supplementary', 'total']), usage_date,
            unnest([sum(raw_cost + markup_cost + infrastructure_cost), sum(supplementary_cost), sum(total_cost)])
        FROM ({build_reference_sql("cluster_cost_model_run")}) GROUP BY source_id, usage_date"""
    assert_forecast(
        forecasts.cluster_cost_forecast(spark, growing_cluster),
        daily_sql,
        growing_cluster,
    )


def test_attributed_spend_forecasts(spark, growing_cluster):
    daily_sql = f"""SELECT provider_type, cluster_source_id, usage_date, sum(fraction * (cost * (1 + markup) + credit))
        FROM ({build_reference_sql("attributed_lines")}) GROUP BY ALL"""
    assert_forecast(
        forecasts.cloud_on_cluster_forecast(spark, growing_cluster),
        daily_sql,
        growing_cluster,
    )
