"""Per-source cost model settings: markup, currency and cost allocation basis.

Settings are joined without a broadcast hint, so Spark broadcasts them only when they are small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.functions.frames import with_columns, select_columns

# Setting name -> (expression over cost_sources, default when the setting is unset or the source is unknown).
_SOURCE_SETTINGS = {
    "markup": ("markup_percent / 100", "0D"),
    "per_dollar": ("IF(exchange_rate > 0, exchange_rate, NULL)", "1D"),
    "by_memory": ("distribution = 'memory'", "false"),
}


def with_source_settings(
    df: DataFrame, cost_sources: DataFrame, *settings: str, source: str = "source_id"
) -> DataFrame:
    """Add the requested settings: `markup` (a fraction), `per_dollar` (units per USD) or `by_memory` (CPU if false)."""
    settings_df = select_columns(
        cost_sources,
        **{source: "source_id"},
        **{name: _SOURCE_SETTINGS[name][0] for name in settings},
    )
    joined_df = df.join(settings_df, source, "left")
    return with_columns(
        joined_df,
        **{name: f"coalesce({name}, {_SOURCE_SETTINGS[name][1]})" for name in settings},
    )


def markup_expr(cost: str) -> str:
    """Return SQL for the markup on a cost. Adding 0 normalizes the -0.0 from a discount on zero cost to 0.0."""
    return f"{cost} * markup + 0D"


def with_markup(
    df: DataFrame, cost_sources: DataFrame, source: str = "source_id", **cost_exprs: str
) -> DataFrame:
    """Set each named column to the source's markup on the given cost. Existing markup is replaced, not compounded."""
    joined_df = with_source_settings(df, cost_sources, "markup", source=source)
    return with_columns(
        joined_df, **{name: markup_expr(cost) for name, cost in cost_exprs.items()}
    ).drop("markup")
