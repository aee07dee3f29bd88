"""Normalize AWS, Azure and GCP billing line items to a common schema, so downstream logic can be shared."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spendloom.functions.dates import USAGE_MONTH, utc_day
from spendloom.functions.frames import (
    aggregate,
    with_columns,
    select_columns,
    sum_measures,
    texts,
    union_all,
)
from spendloom.functions.labels import parse_json_strict, format_labels, label_value
from spendloom.functions.sql import (
    GIB,
    zero_if_null,
    bind,
    first_non_empty,
    case_when,
    literal,
    matches,
    is_in,
    switch,
    text,
)
from spendloom.operators.tag_register import TagRegistry
from spendloom.sources.inputs import Inputs
from spendloom.sources.schemas import TIME_COLUMNS

LINE_ITEM_TABLES = {
    "AWS": "aws_line_items",
    "Azure": "azure_line_items",
    "GCP": "gcp_line_items",
}
CLOUDS = tuple(LINE_ITEM_TABLES)

# AWS line types whose amortized cost is the savings plan's effective cost.
SAVINGS_PLAN_LINE_TYPES = (
    "SavingsPlanCoveredUsage",
    "SavingsPlanNegation",
    "SavingsPlanUpfrontFee",
    "SavingsPlanRecurringFee",
)

# Azure managed-disk tiers and their sizes in GiB.
AZURE_DISK_TIERS = {
    "P1": 4,
    "P4": 32,
    "P6": 64,
    "P10": 128,
    "P15": 256,
    "P20": 512,
    "P30": 1024,
}

# A GCP invoice can include usage up to this many days outside the invoice month.
INVOICE_MARGIN_DAYS = 3

# SQL predicate on normalized line items.
IS_EC2_INSTANCE = "product_code = 'AmazonEC2' AND contains(product_family, 'Compute Instance') AND resource_id IS NOT NULL"

_AWS_COLUMNS = {
    "account_id": text("lineitem_usageaccountid"),
    "service": (
        f"IF(bill_billingentity = 'AWS Marketplace', {first_non_empty('product_productname', 'lineitem_productcode')},"
        f" {text('lineitem_productcode')})"
    ),
    "product_code": text("lineitem_productcode"),
    "product_family": text("product_productfamily"),
    "line_type": text("lineitem_lineitemtype"),
    "usage_type": text("lineitem_usagetype"),
    "region": text("product_region"),
    "availability_zone": text("lineitem_availabilityzone"),
    "resource_id": text("lineitem_resourceid"),
    "operating_system": text("product_operatingsystem"),
    "vcpu": text("product_vcpu"),
    "unit": text("pricing_unit"),
    "currency": text("lineitem_currencycode"),
    "stated_instance_type": text("product_instancetype"),
    "stated_direction": (
        "CASE WHEN endswith(lineitem_usagetype, '-In-Bytes') THEN 'IN'"
        " WHEN endswith(lineitem_usagetype, '-Out-Bytes') THEN 'OUT' END"
    ),
    "tags_json": "resourcetags",
    "categories_json": "costcategory",
    "quantity": zero_if_null("lineitem_usageamount"),
    "usage_amount": f"IF(lineitem_lineitemtype = 'SavingsPlanNegation', 0D, {zero_if_null('lineitem_usageamount')})",
    "cost": zero_if_null("lineitem_unblendedcost"),
    "blended_cost": zero_if_null("lineitem_blendedcost"),
    "savingsplan_cost": zero_if_null("savingsplan_savingsplaneffectivecost"),
    "amortized_cost": zero_if_null(
        f"IF({is_in('lineitem_lineitemtype', SAVINGS_PLAN_LINE_TYPES)},"
        " savingsplan_savingsplaneffectivecost, lineitem_unblendedcost)"
    ),
    "credit_amount": "0D",
    "unblended_rate": zero_if_null("lineitem_unblendedrate"),
}

_UNIT_FIRST_WORD = "split_part(unitofmeasure, ' ', 1)"
_UNIT_SECOND_WORD = "split_part(unitofmeasure, ' ', 2)"
# Virtual machines are priced per '100 Hours' but report their quantity in single hours.
_AZURE_MULTIPLIER = (
    f"IF({matches(_UNIT_FIRST_WORD, '[0-9]+([.][0-9]+)?')} AND {_UNIT_SECOND_WORD} <> ''"
    f" AND NOT (unitofmeasure = '100 Hours' AND metercategory <=> 'Virtual Machines'), double({_UNIT_FIRST_WORD}), 1D)"
)
_AZURE_COLUMNS = {
    "account_id": first_non_empty("subscriptionid", "subscriptionguid"),
    "account_name": first_non_empty(
        "subscriptionname", "subscriptionid", "subscriptionguid"
    ),
    "service": first_non_empty("servicename", "metercategory"),
    "region": text("resourcelocation"),
    "resource_id": text("resourceid"),
    "resource_group": text("resourcegroup"),
    "unit": case_when(
        [
            (f"{_UNIT_SECOND_WORD} IN ('Hour', 'Hours')", "'Hrs'"),
            (f"{_UNIT_SECOND_WORD} = 'GB/Month'", "'GB-Mo'"),
            (matches("unitofmeasure", "[^ ]* [^ ]+"), _UNIT_SECOND_WORD),
        ],
        text("unitofmeasure"),
    ),
    "currency": first_non_empty("billingcurrencycode", "billingcurrency"),
    "details_json": "additionalinfo",
    "tags_json": "tags",
    "quantity": zero_if_null("quantity"),
    "usage_amount": f"{zero_if_null('quantity')} * {_AZURE_MULTIPLIER}",
    "cost": zero_if_null("costinbillingcurrency"),
    "credit_amount": "0D",
    "disk_gib": case_when(
        (f"contains(metername, '{tier} ')", f"{size}D")
        for tier, size in reversed(AZURE_DISK_TIERS.items())
    ),
}

_GCP_COLUMNS = {
    **texts(
        "invoice_month",
        "project_id",
        "project_name",
        "service_id",
        "sku_id",
        "cost_type",
        "currency",
    ),
    "account_id": text("billing_account_id"),
    "service": text("service_description"),
    "sku": text("sku_description"),
    "region": text("location_region"),
    "resource_id": text("resource_name"),
    "unit": text("usage_pricing_unit"),
    "stated_direction": (
        "CASE WHEN contains(sku_description, 'Data Transfer In') THEN 'IN'"
        " WHEN contains(sku_description, 'Data Transfer Out') THEN 'OUT' END"
    ),
    "details_json": "system_labels",
    "tags_json": "labels",
    "quantity": zero_if_null("usage_amount_in_pricing_units"),
    "usage_amount": zero_if_null("usage_amount_in_pricing_units"),
    "cost": zero_if_null("cost"),
    "credit_amount": zero_if_null(
        f"IF(credits <> '{{}}', {parse_json_strict('credits', 'struct<amount:double>')}.amount, NULL)"
    ),
    "disk_gib": f"{zero_if_null('usage_amount')} / {GIB} / 3600",
}

_COLUMNS_BY_PROVIDER = {
    "AWS": _AWS_COLUMNS,
    "Azure": _AZURE_COLUMNS,
    "GCP": _GCP_COLUMNS,
}
_NUMERIC_COLUMNS = {
    "blended_cost",
    "savingsplan_cost",
    "amortized_cost",
    "unblended_rate",
    "disk_gib",
}
_NULL_DEFAULTS = {
    name: "double(NULL)" if name in _NUMERIC_COLUMNS else "string(NULL)"
    for name in {**_AWS_COLUMNS, **_AZURE_COLUMNS, **_GCP_COLUMNS}
}

_INSTANCE_TYPES = {
    "Azure": bind(label_value("details_json", "ServiceType"), "name", text("name")),
    "GCP": bind(label_value("details_json", "machine_spec"), "name", text("name")),
}
_DIRECTIONS = {
    "Azure": f"map('DataTrIn', 'IN', 'DataTrOut', 'OUT')[{label_value('details_json', 'DataTransferDirection')}]",
}

# Columns read directly from `stated_<column>` for some providers and parsed from `details_json` for others.
_PARSED_COLUMNS = {
    "instance_type": switch("provider_type", _INSTANCE_TYPES, "stated_instance_type"),
    "direction": switch("provider_type", _DIRECTIONS, "stated_direction"),
}


def normalize_line_items(
    provider: str, lines: DataFrame, **extra_columns: str
) -> DataFrame:
    """Map one provider's line items to the common schema, adding `extra_columns` computed from its raw columns.

    `quantity` is usage as billed; `usage_amount` is usage in `unit`. Columns the provider does not supply are null.
    """
    time_column = TIME_COLUMNS[LINE_ITEM_TABLES[provider]]
    return select_columns(
        lines,
        "source_id",
        "landed_at",
        provider_type=literal(provider),
        usage_time=time_column,
        usage_date=utc_day(time_column),
        usage_month=USAGE_MONTH,
        **{**_NULL_DEFAULTS, **_COLUMNS_BY_PROVIDER[provider], **extra_columns},
    )


def read_line_items(inputs: Inputs, providers: Sequence[str] = CLOUDS) -> DataFrame:
    """Return the union of the given providers' normalized line items. Unused columns are pruned from the scans."""
    return union_all(
        normalize_line_items(provider, inputs[LINE_ITEM_TABLES[provider]])
        for provider in providers
    )


def aggregate_daily_lines(
    lines: DataFrame, columns: Sequence[str], /, **measures: str
) -> DataFrame:
    """Aggregate line items by provider, source, day and `columns`, which may include `instance_type` and `direction`.

    Grouping by the raw JSON string allows a plain hash aggregate, and the JSON is parsed once per group.
    Equivalent JSON values that are serialized differently therefore remain separate rows.
    """
    raw_columns = [
        f"stated_{column}" if column in _PARSED_COLUMNS else column
        for column in columns
    ]
    json_columns = (
        [] if _PARSED_COLUMNS.keys().isdisjoint(columns) else ["details_json"]
    )
    daily = aggregate(
        lines,
        ["provider_type", "source_id", "usage_date", *raw_columns, *json_columns],
        **measures,
    )
    return select_columns(
        daily,
        "provider_type",
        "source_id",
        "usage_date",
        *measures,
        usage_month=USAGE_MONTH,
        **{column: _PARSED_COLUMNS.get(column, column) for column in columns},
    )


def aggregate_tagged_daily_lines(
    lines: DataFrame, registry: TagRegistry, columns: Sequence[str], /, **measures: str
) -> DataFrame:
    """Like `aggregate_daily_lines`, but also return the enabled tags as `tag_set` and as the string `tags`."""
    daily = registry.with_tag_set(
        aggregate_daily_lines(lines, [*columns, "tags_json"], **measures)
    )
    return with_columns(daily, tags=format_labels("tag_set"))


def aggregate_daily_costs(lines: DataFrame, *columns: str) -> DataFrame:
    """Aggregate line item count and cost by provider, source, day and `columns`."""
    return aggregate_daily_lines(
        lines, columns, line_count="count(*)", **sum_measures("cost")
    )


def invoice_month_position() -> str:
    """Return a SQL expression that classifies a GCP line item's usage date relative to its invoice month.

    The result is 'inside' the month, 'before' or 'after' it by up to `INVOICE_MARGIN_DAYS`, or otherwise 'outside'.
    """
    is_valid_month = matches("invoice_month", "[0-9]{4}(0[1-9]|1[0-2])")
    month_start = f"IF({is_valid_month}, make_date(int(left(invoice_month, 4)), int(right(invoice_month, 2)), 1), NULL)"
    month_end = f"last_day({month_start})"
    return case_when(
        [
            (f"usage_date >= {month_start} AND usage_date <= {month_end}", "'inside'"),
            (
                f"usage_date < {month_start} AND usage_date >= {month_start} - {INVOICE_MARGIN_DAYS}",
                "'before'",
            ),
            (
                f"usage_date > {month_end} AND usage_date <= {month_end} + {INVOICE_MARGIN_DAYS}",
                "'after'",
            ),
        ],
        "'outside'",
    )
