"""AWS organizational unit hierarchies and cost rollups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators import org_units
from spendloom.operators.cloud_lines import read_line_items, aggregate_daily_costs
from spendloom.queries import LAST_USAGE_DAY
from spendloom.sources.inputs import Inputs


def org_unit_tree(
    spark: SparkSession, data_dir: str, as_of: date = LAST_USAGE_DAY
) -> DataFrame:
    """Return each AWS organization's units as of a date, with their path, level, sub-units and accounts."""
    return org_units.build_unit_tree(Inputs(spark, data_dir)["org_units"], as_of)


def org_unit_cost_rollup(
    spark: SparkSession, data_dir: str, as_of: date = LAST_USAGE_DAY
) -> DataFrame:
    """Return monthly AWS cost per organizational unit, both direct and including all descendants."""
    inputs = Inputs(spark, data_dir)
    return org_units.compute_subtree_costs(
        aggregate_daily_costs(read_line_items(inputs, ["AWS"]), "account_id"),
        inputs["org_units"],
        as_of,
    )
