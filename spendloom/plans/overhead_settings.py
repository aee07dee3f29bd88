"""Cost distribution settings, persisted in the warehouse so that all subsequent jobs use the same configuration."""

from __future__ import annotations

from spendloom.functions.sql import array_literal, literal
from spendloom.operators.distribution import DistributionConfig
from spendloom.operators.projects import PLATFORM_GROUP
from spendloom.plans import tables
from spendloom.sources.warehouse import Warehouse


def save_overhead_settings(warehouse: Warehouse, config: DistributionConfig) -> None:
    """Overwrite the stored cost distribution settings."""
    patterns_expr = (
        f"explode(CAST({array_literal(config.platform_patterns)} AS array<string>))"
    )
    patterns_df = warehouse.spark.sql(
        f"SELECT {patterns_expr} AS pattern, {literal(PLATFORM_GROUP)} AS cost_group"
    )
    warehouse.replace(tables.PLATFORM_PATTERNS, patterns_df, "true")
    if config.switches is None:
        warehouse.delete(tables.POOL_SWITCHES, "true")
    else:
        warehouse.replace(
            tables.POOL_SWITCHES,
            config.switches.select("source_id", "rate_type", "is_on"),
            "true",
        )


def load_overhead_settings(warehouse: Warehouse | None) -> DistributionConfig:
    """Load the stored cost distribution settings, falling back to the defaults."""
    if warehouse is None or not warehouse.exists(tables.PLATFORM_PATTERNS):
        return DistributionConfig()
    patterns = sorted(
        row.pattern for row in warehouse.read(tables.PLATFORM_PATTERNS).collect()
    )
    return DistributionConfig(
        patterns,
        (
            warehouse.read(tables.POOL_SWITCHES)
            if warehouse.exists(tables.POOL_SWITCHES)
            else None
        ),
    )
