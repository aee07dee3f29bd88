"""Daily and monthly cloud billing summaries. All take line items in the schema returned by `read_line_items`."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.functions.frames import (
    aggregate,
    with_columns,
    with_columns_evaluated_once,
    max_measures,
    collect_sorted_set,
    sum_measures,
    zero_snapped_sum_measures,
)
from spendloom.functions.labels import format_labels, parse_labels
from spendloom.functions.sql import (
    max_at_latest_time,
    text,
    zero_snapped_sum,
    parse_unsigned_int,
)
from spendloom.operators.cloud_lines import (
    IS_EC2_INSTANCE,
    aggregate_daily_lines,
    invoice_month_position,
    aggregate_tagged_daily_lines,
)
from spendloom.operators.org_units import with_org_unit
from spendloom.operators.source_terms import with_markup
from spendloom.operators.tag_register import TagRegistry

# Descriptive columns of the GCP summary that are not grouping keys.
GCP_NAME_COLUMNS = ("project_name", "service", "sku", "unit", "currency")

_DAY_KEYS = ["source_id", "usage_month", "usage_date"]
_AWS_KEYS = [
    "account_id",
    "service",
    "product_family",
    "region",
    "availability_zone",
    "instance_type",
    "unit",
]
_AWS_MEASURES = ["usage_amount", "blended_cost", "savingsplan_cost", "amortized_cost"]
_TAG_SET_AGG = {"tag_set": "any_value(tag_set)"}


def build_aws_summary(
    lines: DataFrame,
    register: TagRegistry,
    cost_sources: DataFrame,
    org_units: DataFrame,
    by_categories: bool = False,
) -> DataFrame:
    """Aggregate all AWS cost metrics by day, account, product and enabled tags, adding the account's org unit that day.

    If `by_categories` is set, also group by cost categories, returned in `category_set`.
    """
    keys = _AWS_KEYS
    detail_columns = [
        "currency",
        "resource_id",
        *(["categories_json"] if by_categories else []),
    ]
    daily = aggregate_tagged_daily_lines(
        lines, register, keys + detail_columns, **sum_measures("cost", *_AWS_MEASURES)
    )
    if by_categories:
        daily = with_columns(daily, category_set=parse_labels("categories_json"))
        keys = [*keys, "category_set"]
    summary = aggregate(
        daily,
        [*_DAY_KEYS, *keys, "tags"],
        unblended_cost=zero_snapped_sum("cost"),
        resource_ids=collect_sorted_set("resource_id"),
        **zero_snapped_sum_measures(*_AWS_MEASURES),
        **max_measures("currency"),
        **_TAG_SET_AGG,
    )
    return with_org_unit(
        with_markup(summary, cost_sources, markup_cost="unblended_cost"), org_units
    )


def build_aws_resource_daily(lines: DataFrame, cost_sources: DataFrame) -> DataFrame:
    """Build the `build_aws_summary` columns that rollups need, with per-resource rows instead of lists and no tags."""
    daily = aggregate_daily_lines(
        lines,
        [*_AWS_KEYS, "resource_id"],
        unblended_cost="sum(cost)",
        **sum_measures(*_AWS_MEASURES),
    )
    return with_markup(
        with_columns(daily, resource_ids="array(resource_id)"),
        cost_sources,
        markup_cost="unblended_cost",
    )


def azure_summary(
    lines: DataFrame, register: TagRegistry, cost_sources: DataFrame
) -> DataFrame:
    """Aggregate Azure cost and usage (normalized to single units) by day, subscription, service and enabled tags."""
    keys = ["account_id", "account_name", "region", "service", "instance_type"]
    detail_columns = ["unit", "currency", "resource_id"]
    daily = aggregate_tagged_daily_lines(
        lines, register, keys + detail_columns, **sum_measures("usage_amount", "cost")
    )
    summary = aggregate(
        daily,
        [*_DAY_KEYS, *keys, "tags"],
        resource_count="count(DISTINCT resource_id)",
        **zero_snapped_sum_measures("usage_amount", "cost"),
        **max_measures("unit", "currency"),
        **_TAG_SET_AGG,
    )
    return with_markup(summary, cost_sources, markup_cost="cost")


def gcp_summary(
    lines: DataFrame, register: TagRegistry, cost_sources: DataFrame
) -> DataFrame:
    """Aggregate GCP cost and credits by invoice, day, project, SKU and enabled tags.

    Usage more than `INVOICE_MARGIN_DAYS` outside the invoice month is excluded.
    """
    keys = [
        "invoice_month",
        "account_id",
        "project_id",
        "service_id",
        "sku_id",
        "region",
        "instance_type",
        "cost_type",
    ]
    measures = ["usage_amount", "cost", "credit_amount"]
    daily = aggregate_tagged_daily_lines(
        lines, register, [*keys, *GCP_NAME_COLUMNS], **sum_measures(*measures)
    )
    invoiced = with_columns_evaluated_once(
        daily, placement=invoice_month_position()
    ).where("placement <> 'outside'")
    summary = aggregate(
        invoiced,
        [*_DAY_KEYS, *keys, "tags"],
        **max_measures(*GCP_NAME_COLUMNS),
        **zero_snapped_sum_measures(*measures),
        **_TAG_SET_AGG,
    )
    return with_markup(summary, cost_sources, markup_cost="cost")


def build_aws_instance_monthly(
    lines: DataFrame, register: TagRegistry, cost_sources: DataFrame
) -> DataFrame:
    """Aggregate monthly usage and cost per EC2 instance, with the name, size and tags from its latest usage hour."""
    instance_keys = ["source_id", "usage_month", "resource_id"]
    attribute_columns = ["account_id", "region", "operating_system"]
    # An instance has few versions in a month, so its tags are parsed once per version rather than per hour.
    versions = aggregate(
        lines.where(IS_EC2_INSTANCE),
        [
            *instance_keys,
            *attribute_columns,
            "stated_instance_type",
            "vcpu",
            "tags_json",
        ],
        first_day="min(usage_date)",
        last_day="max(usage_date)",
        last_time="max(usage_time)",
        unblended_cost="sum(IF(line_type = 'SavingsPlanCoveredUsage', 0D, cost))",
        **sum_measures(*_AWS_MEASURES),
    )
    tagged = with_columns(
        with_columns_evaluated_once(versions, tag_set=parse_labels("tags_json")),
        name_tag=text("tag_set['Name']"),
    )
    monthly = aggregate(
        with_columns(
            register.keep_enabled(tagged, "tag_set", provider="'AWS'"),
            tags=format_labels("tag_set"),
        ),
        instance_keys,
        first_day="min(first_day)",
        **max_measures("last_day", *attribute_columns),
        **zero_snapped_sum_measures("unblended_cost", *_AWS_MEASURES),
        instance_type=max_at_latest_time("stated_instance_type", "last_time"),
        instance_name=max_at_latest_time("name_tag", "last_time"),
        vcpu=max_at_latest_time(parse_unsigned_int("vcpu"), "last_time"),
        tags=max_at_latest_time("tags", "last_time"),
        tag_set="max_by(tag_set, struct(last_time, tags))",
    )
    return with_markup(monthly, cost_sources, markup_cost="unblended_cost")
