"""Cluster cost, capacity and resource reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.dates import USAGE_MONTH
from spendloom.functions.frames import aggregate, with_columns
from spendloom.functions.sql import snap_to_zero, zero_snapped_sum
from spendloom.operators import (
    cluster_usage,
    gpus,
    rates,
    utilization,
    virtual_machines,
)
from spendloom.operators.projects import CLASSIFICATION
from spendloom.operators.source_terms import with_source_settings
from spendloom.plans.cluster_days import PODS_AND_LABELS, DailyClusterUsage
from spendloom.plans.cost_model import CostModel
from spendloom.queries import TODAY
from spendloom.sources.inputs import Inputs
from spendloom.sources.scratch import materialize


def report_project_costs(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Return each project's total monthly cost in USD across clusters, before and after overhead distribution."""
    inputs = Inputs(spark, data_dir)
    return aggregate(
        with_source_settings(
            CostModel(inputs).facts(as_of), inputs["cost_sources"], "per_dollar"
        ),
        ["usage_month", "namespace"],
        classification=CLASSIFICATION,
        infra_total=zero_snapped_sum(
            "(raw_cost + markup_cost + infrastructure_cost) / per_dollar"
        ),
        supplementary_total=zero_snapped_sum("supplementary_cost / per_dollar"),
        cost_total=zero_snapped_sum("total_cost / per_dollar"),
        distributed_total=snap_to_zero(
            "sum((total_cost + distributed_cost) / per_dollar)", tolerance=1e-6
        ),
        cluster_count="count(DISTINCT source_id)",
    )


def report_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly CPU and memory usage, requests and unused capacity at node and cluster level."""
    return utilization.build_capacity_report(
        cluster_usage.aggregate_daily_nodes(Inputs(spark, data_dir)["pod_usage"])
    )


def report_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's monthly CPU and memory request utilization and the cost of unused requests."""
    inputs = Inputs(spark, data_dir)
    rate_card = rates.build_rate_card(rates.build_rate_periods(inputs["cost_sources"]))
    return utilization.build_efficiency_report(
        cluster_usage.aggregate_daily_pod_usage(inputs["pod_usage"]), rate_card
    )


def report_gpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly GPU devices, slices, memory and hours per node, model and mode."""
    return gpus.aggregate_monthly_gpu_usage(
        gpus.aggregate_daily_gpu_usage(Inputs(spark, data_dir)["gpu_usage"])
    )


def report_virtual_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly uptime and storage per virtual machine, with its latest node and size."""
    inputs = Inputs(spark, data_dir)
    vm_versions = materialize(
        virtual_machines.aggregate_vm_versions(inputs["vm_usage"])
    )
    return virtual_machines.aggregate_monthly_vm_usage(
        vm_versions, cluster_usage.aggregate_daily_volume_usage(inputs["storage_usage"])
    )


def report_vm_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each virtual machine's tags per month, merged from its pod and volume claim labels."""
    daily_usage = DailyClusterUsage(
        Inputs(spark, data_dir), reuse=(*PODS_AND_LABELS, "labelled_pods")
    )
    vms, *labelled_dfs = daily_usage.gather(
        "machines", "labelled_pods", "labelled_mounts"
    )
    mapped_dfs = (
        daily_usage.register.with_parent_keys(df, "label_set", "'Cluster'")
        for df in labelled_dfs
    )
    return virtual_machines.build_vm_tags(
        vms, *(with_columns(df, usage_month=USAGE_MONTH) for df in mapped_dfs)
    )


def report_mig_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, instance count and hours of each Multi-Instance GPU (MIG) profile per node and month."""
    return gpus.aggregate_monthly_mig_profiles(
        gpus.aggregate_daily_gpu_usage(Inputs(spark, data_dir)["gpu_usage"])
    )


def report_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each volume claim's monthly usage to its requested storage."""
    return utilization.build_volume_report(
        DailyClusterUsage(Inputs(spark, data_dir), reuse=False).storage_usage
    )
