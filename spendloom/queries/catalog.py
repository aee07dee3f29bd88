"""Catalog of built-in queries, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spendloom.queries import (
    attribution,
    cloud,
    clusters,
    forecasts,
    ingestion,
    metering,
    pricing,
    reports,
    rollups,
    streams,
    tags,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    attribution,
    cloud,
    clusters,
    forecasts,
    ingestion,
    metering,
    pricing,
    reports,
    rollups,
    streams,
    tags,
    upkeep,
)


def get_all_queries() -> dict[str, Query]:
    """Return every query exported by the query packages, keyed by name."""
    return {
        name: getattr(package, name)
        for package in _PACKAGES
        for name in package.__all__
    }
