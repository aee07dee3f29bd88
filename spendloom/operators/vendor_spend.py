"""Identify the cloud line items that count toward a customer's committed spend with a software vendor."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from spendloom.functions.frames import select_columns
from spendloom.functions.sql import (
    all_of,
    any_of,
    contains_any,
    case_when,
    literal,
    parse_unsigned_int,
)
from spendloom.operators.cloud_lines import normalize_line_items

# A month's bill is finalized on this day of the following month.
FINALIZATION_DAY = 15


@dataclass(frozen=True)
class Vendor:
    """A software vendor as it appears in cloud billing data.

    `licence_marks` are substrings of the line item description that identify AWS instances with a bundled licence.
    `vcpu_hour_prices` holds the licence's list price tiers as (max vCPUs, price per vCPU-hour),
    and `largest_price` applies above the last tier.
    """

    name: str
    licence_marks: tuple[str, ...]
    vcpu_hour_prices: tuple[tuple[int, float], ...]
    largest_price: float


def _get_aws_vendor_lines(lines: DataFrame, vendor: Vendor) -> DataFrame:
    vendor_name = literal(vendor.name)
    has_bundled_licence = contains_any(
        "lineitem_lineitemdescription", vendor.licence_marks
    )
    is_sold_by_vendor = f"bill_billingentity = 'AWS Marketplace' AND contains(lineitem_legalentity, {vendor_name})"
    is_resold = all_of(
        [
            contains_any("lineitem_legalentity", ["Amazon Web Services", "AWS"]),
            f"contains(product_productname, {vendor_name}) OR ({has_bundled_licence} AND lineitem_lineitemtype <> 'RIFee')",
        ]
    )
    # The bill does not itemize a bundled licence separately from its instance, so estimate it from the list price.
    vcpus = parse_unsigned_int("product_vcpu")
    tiers = (
        (f"{vcpus} <= {max_vcpus}", literal(price))
        for max_vcpus, price in vendor.vcpu_hour_prices
    )
    licence_rate = f"IF({has_bundled_licence}, {vcpus} * {case_when(tiers, literal(vendor.largest_price))}, NULL)"
    eligible_lines = lines.where(any_of([is_sold_by_vendor, is_resold]))
    return normalize_line_items(
        "AWS", eligible_lines, vendor_cost=f"coalesce(quantity * {licence_rate}, cost)"
    )


def _get_azure_vendor_lines(lines: DataFrame, vendor: Vendor) -> DataFrame:
    vendor_name = literal(vendor.name)
    is_sold_by_vendor = (
        f"publishertype = 'Marketplace' AND contains(publishername, {vendor_name})"
    )
    is_sold_by_azure = "publishertype = 'Azure' OR (publishertype = 'Marketplace' AND publishername IN ('Microsoft', 'Azure'))"
    is_resold = all_of([is_sold_by_azure, f"contains(metersubcategory, {vendor_name})"])
    return normalize_line_items(
        "Azure", lines.where(any_of([is_sold_by_vendor, is_resold])), vendor_cost="cost"
    )


def _get_gcp_vendor_lines(lines: DataFrame, vendor: Vendor) -> DataFrame:
    has_vendor_name = any_of(
        f"contains({column}, {literal(vendor.name)})"
        for column in ("sku_description", "service_description")
    )
    return normalize_line_items(
        "GCP", lines.where(has_vendor_name), vendor_cost="coalesce(cost, 0D)"
    )


def get_vendor_lines(
    provider: str, lines: DataFrame, vendor: Vendor, as_of: date
) -> DataFrame:
    """Return a provider's eligible line items with `vendor_cost` and `finalized_on` (null until the month is final)."""
    get_provider_lines = {
        "AWS": _get_aws_vendor_lines,
        "Azure": _get_azure_vendor_lines,
        "GCP": _get_gcp_vendor_lines,
    }[provider]
    finalization_date = f"last_day(usage_date) + {FINALIZATION_DAY}"
    return select_columns(
        get_provider_lines(lines, vendor),
        "provider_type",
        "source_id",
        "usage_month",
        "usage_date",
        "usage_time",
        "account_id",
        "service",
        "resource_id",
        "line_type",
        "quantity AS usage_amount",
        "vendor_cost",
        "currency",
        finalized_on=f"IF({finalization_date} <= {literal(as_of)}, {finalization_date}, NULL)",
    )
