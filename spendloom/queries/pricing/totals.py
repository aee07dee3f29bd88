"""Full cost model results aggregated by project, virtual machine, label or rate."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.frames import aggregate, zero_snapped_sum_measures
from spendloom.plans import cost_model, tables
from spendloom.plans.cost_model import CostModel
from spendloom.queries import TODAY, prepare_scratch_run
from spendloom.sources.inputs import Inputs


def cluster_cost_model_run(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Apply each cluster's full cost model and return stored daily costs per project and node before distribution."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    cost_model.apply_cost_model(inputs, warehouse, as_of)
    return aggregate(
        warehouse.read(tables.CLUSTER_COSTS, "row_kind = 'cost'"),
        ["source_id", "usage_date", "namespace", "node"],
        **zero_snapped_sum_measures(
            "raw_cost",
            "markup_cost",
            "infrastructure_cost",
            "supplementary_cost",
            "gpu_cost",
            "total_cost",
        ),
    )


def vm_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly costs per VM: direct charges, allocated overhead, pod usage and volume claims."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    cost_model.refresh_machine_costs(inputs, warehouse)
    return warehouse.read(tables.VIRTUAL_MACHINES)


def cluster_costs_by_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total daily costs per project and node, grouped by pod and volume labels."""
    return CostModel(Inputs(spark, data_dir)).costs_by_labels.drop(
        "label_set", "usage_month"
    )


def cluster_costs_by_rate(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Return monthly project costs itemized by cloud spend, markup, rate and overhead allocation."""
    return CostModel(Inputs(spark, data_dir)).costs_by_rate(as_of)


def cluster_costs_by_rate_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly project charges grouped by the user-defined rate names in the price lists."""
    return CostModel(Inputs(spark, data_dir)).costs_by_rate_name
