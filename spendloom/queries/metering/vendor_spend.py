"""Exports of cloud line items that count toward a vendor's committed spend."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.frames import (
    aggregate,
    max_measures,
    zero_snapped_sum_measures,
)
from spendloom.operators.vendor_spend import Vendor
from spendloom.plans import exports
from spendloom.queries import LAST_USAGE_DAY, prepare_scratch_run

VENDOR = Vendor(
    "Quillfern",
    ("Quillfern", "QFOS"),
    vcpu_hour_prices=((8, 0.0144), (127, 0.0108)),
    largest_price=0.0096,
)


def _aggregate_exported_spend(
    spark: SparkSession,
    data_dir: str,
    providers: Sequence[str],
    vendor: Vendor,
    as_of: date,
    group_keys: list[str],
) -> DataFrame:
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    exports.export_vendor_spend(inputs, warehouse, vendor, as_of, providers=providers)
    measures = {
        "line_count": "count(*)",
        **zero_snapped_sum_measures("usage_amount", "vendor_cost"),
        **max_measures("finalized_on"),
    }
    return aggregate(warehouse.read(exports.VENDOR_SPEND), group_keys, **measures)


def aws_vendor_spend_export(
    spark: SparkSession,
    data_dir: str,
    vendor: Vendor = VENDOR,
    as_of: date = LAST_USAGE_DAY,
) -> DataFrame:
    """Export AWS line items that count toward the vendor's committed spend and return their daily totals."""
    group_keys = ["source_id", "usage_date", "account_id", "resource_id", "line_type"]
    return _aggregate_exported_spend(
        spark, data_dir, ["AWS"], vendor, as_of, group_keys
    )


def azure_gcp_vendor_spend_export(
    spark: SparkSession,
    data_dir: str,
    vendor: Vendor = VENDOR,
    as_of: date = LAST_USAGE_DAY,
) -> DataFrame:
    """Export Azure and GCP line items that count toward the vendor's committed spend and return their daily totals."""
    group_keys = [
        "provider_type",
        "source_id",
        "usage_date",
        "account_id",
        "service",
        "resource_id",
    ]
    return _aggregate_exported_spend(
        spark, data_dir, ["Azure", "GCP"], vendor, as_of, group_keys
    )
