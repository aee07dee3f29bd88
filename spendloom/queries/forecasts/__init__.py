"""Daily cost outlier detection and forecasts through month end."""

from spendloom.queries.forecasts.daily_costs import (
    cloud_cost_forecast,
    cloud_on_cluster_forecast,
    cluster_cost_forecast,
    cost_outlier_days,
)

__all__ = [
    "cloud_cost_forecast",
    "cloud_on_cluster_forecast",
    "cluster_cost_forecast",
    "cost_outlier_days",
]
