"""Subscription metering: hourly usage of cloud instances tagged as running the vendor's operating system."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.functions.dates import utc_day, utc_hour
from spendloom.functions.frames import (
    aggregate,
    with_columns,
    with_columns_evaluated_once,
    join_null_safe,
    over,
    select_columns,
    union_all,
)
from spendloom.functions.labels import lowercase_labels, parse_labels
from spendloom.functions.sql import lookup, is_in, parse_unsigned_int
from spendloom.operators.cloud_lines import normalize_line_items

METERING_TAG = "com_vendor_os"

# Mappings from the values of the suffixed metering tags to subscription attributes.
ROLES = {"workstation": "Workstation", "hpc": "Compute Node", "sap": "SAP"}
USAGE_KINDS = {
    "development/test": "Development/Test",
    "disaster recovery": "Disaster Recovery",
}
SERVICE_LEVELS = {"standard": "Standard", "self-support": "Self-Support"}

# Product IDs as (version 7, later versions) pairs, and the ID of the extended-life add-on.
PRODUCT_IDS = {"base": (69, 479), "SAP": (146, 241), "Compute Node": (76, 479)}
EXTENDED_LIFE_PRODUCT_ID = 204

ACCOUNT_KEYS = ["provider_type", "account_id"]
WATERMARK_KEYS = ["source_id", "resource_id", "usage_month"]

_USAGE_LINE_TYPES = ("Usage", "SavingsPlanCoveredUsage", "DiscountedUsage")
_HOURS_PER_BLOCK = 10_000


def _tag_expr(suffix: str = "") -> str:
    return f"folded_tags['{METERING_TAG}{suffix}']"


def _prefilter_tagged_lines(line_items: DataFrame) -> DataFrame:
    """Before parsing, drop line items whose JSON has neither the tag name nor a Unicode escape that could encode it."""
    return line_items.where(
        rf"contains(lower(tags_json), '{METERING_TAG}') OR contains(tags_json, '\\u')"
    )


def _filter_tagged_lines(line_items: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        line_items, folded_tags=lowercase_labels(parse_labels("tags_json"))
    ).where(f"{_tag_expr()} IS NOT NULL")


def _filter_lines_with_vcpus(line_items: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        line_items, details=lowercase_labels(parse_labels("details_json"))
    ).where("details['vcpus'] IS NOT NULL")


def _get_aws_instance_lines(aws_line_items: DataFrame) -> DataFrame:
    ec2_lines = aws_line_items.where("lineitem_productcode = 'AmazonEC2'")
    return _prefilter_tagged_lines(
        normalize_line_items("AWS", ec2_lines, end_time="lineitem_usageenddate")
    )


def _get_azure_instance_lines(azure_line_items: DataFrame) -> DataFrame:
    vm_lines = azure_line_items.where(
        "metercategory = 'Virtual Machines' AND resourceid <> ''"
    )
    return _prefilter_tagged_lines(normalize_line_items("Azure", vm_lines))


def candidates(aws_line_items: DataFrame, azure_line_items: DataFrame) -> DataFrame:
    """Return tagged instances by source, account and month, as partial aggregates that need further aggregation."""

    def aggregate_tagged_by_month(line_items: DataFrame) -> DataFrame:
        keys = [
            *ACCOUNT_KEYS,
            "source_id",
            "resource_id",
            "usage_month",
            "tags_json",
            "details_json",
        ]
        monthly_instances = aggregate(
            line_items,
            keys,
            line_count="count(*)",
            last_usage="max(usage_time)",
            first_landed="min(landed_at)",
        )
        return _filter_tagged_lines(monthly_instances)

    aws_candidates = aggregate_tagged_by_month(
        _get_aws_instance_lines(aws_line_items).where("resource_id IS NOT NULL")
    )
    azure_candidates = _filter_lines_with_vcpus(
        aggregate_tagged_by_month(_get_azure_instance_lines(azure_line_items))
    )
    return union_all([aws_candidates, azure_candidates]).drop(
        "tags_json", "details_json", "folded_tags", "details"
    )


def get_first_source_per_account(candidates: DataFrame) -> DataFrame:
    """Return the source whose data landed first for each account. An account can be billed through multiple sources."""
    return aggregate(
        candidates,
        ACCOUNT_KEYS,
        owner_id="min(struct(first_landed, source_id)).source_id",
    )


def filter_candidates_by_owner(candidates: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the instances to meter, using only each account's owning source to avoid double counting."""
    candidates_with_owner = join_null_safe(candidates, owners, ACCOUNT_KEYS)
    instances = aggregate(
        candidates_with_owner.where("source_id = owner_id"),
        [*ACCOUNT_KEYS, "resource_id", "usage_month", "source_id"],
        line_count="sum(line_count)",
        last_usage="max(last_usage)",
    )
    other_source_counts = aggregate(
        candidates_with_owner,
        ACCOUNT_KEYS,
        other_sources="count(DISTINCT IF(source_id = owner_id, NULL, source_id))",
    )
    return join_null_safe(instances, other_source_counts, ACCOUNT_KEYS)


def _subscription_attribute_exprs() -> dict[str, str]:
    """Return SQL expressions that derive subscription attributes from an instance's tags."""

    def product_id_expr(product_name: str) -> str:
        return f"IF({_tag_expr()} = '7', '{PRODUCT_IDS[product_name][0]}', '{PRODUCT_IDS[product_name][1]}')"

    role_expr = lookup(_tag_expr("_variant"), ROLES, "Server")
    sap_id_expr = f"IF({role_expr} = 'SAP', {product_id_expr('SAP')}, NULL)"
    addon_id_expr = (
        f"IF({_tag_expr('_addon')} = 'els', '{EXTENDED_LIFE_PRODUCT_ID}', NULL)"
    )
    combined_ids_expr = (
        f"concat_ws('-', {sap_id_expr}, {product_id_expr('base')}, {addon_id_expr})"
    )
    return {
        "os_role": role_expr,
        "usage_kind": lookup(_tag_expr("_usage"), USAGE_KINDS, "Production"),
        "sla": lookup(_tag_expr("_sla"), SERVICE_LEVELS, "Premium"),
        "converted": f"{_tag_expr('_conversion')} <=> 'true'",
        "product_ids": f"IF({role_expr} = 'Compute Node', {product_id_expr('Compute Node')}, {combined_ids_expr})",
    }


def build_aws_hourly_records(aws_line_items: DataFrame) -> DataFrame:
    """Build one metering record per tagged instance-hour, with subscription attributes derived from its tags."""
    usage_lines = aws_line_items.where(
        f"{is_in('lineitem_lineitemtype', _USAGE_LINE_TYPES)} AND product_vcpu <> ''"
    )
    return select_columns(
        _filter_tagged_lines(_get_aws_instance_lines(usage_lines)),
        "source_id",
        "account_id",
        "resource_id",
        "usage_time AS start_time",
        "end_time",
        "vcpu",
        **_subscription_attribute_exprs(),
        usage_month="usage_month",
        run_date=utc_day("landed_at"),
    )


def with_watermarks(
    hourly_records: DataFrame, previous_watermarks: DataFrame | None
) -> DataFrame:
    """Add the watermark at the start of each record's daily run (`mark`) and flag records later than it (`is_new`).

    `previous_watermarks` holds the high_water_mark of earlier runs. All runs are processed in a single pass, using a
    window over one row per instance, month and run.
    """
    run_watermarks = aggregate(
        hourly_records, [*WATERMARK_KEYS, "run_date"], high_water_mark="max(start_time)"
    )
    if previous_watermarks is not None:
        run_watermarks = union_all(
            [
                aggregate(
                    previous_watermarks,
                    WATERMARK_KEYS,
                    high_water_mark="max(high_water_mark)",
                ),
                run_watermarks,
            ]
        )
    previous_runs_window = over(
        WATERMARK_KEYS,
        "run_date NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    )
    start_watermarks = select_columns(
        run_watermarks,
        *WATERMARK_KEYS,
        "run_date",
        mark=f"max(high_water_mark) {previous_runs_window}",
    )
    return with_columns(
        hourly_records.join(start_watermarks, [*WATERMARK_KEYS, "run_date"]),
        is_new="mark IS NULL OR start_time > mark",
    )


def summarize_runs(watermarked_records: DataFrame) -> DataFrame:
    """Return each daily run's extracted and skipped line counts and final watermark, by instance and month."""
    return aggregate(
        watermarked_records,
        [*WATERMARK_KEYS, "run_date"],
        extracted_lines="count_if(is_new)",
        skipped_lines="count_if(NOT is_new)",
        high_water_mark="max(greatest(mark, start_time))",
    )


def build_azure_hourly_records(azure_line_items: DataFrame) -> DataFrame:
    """Expand each tagged instance's daily usage into one metering record per hour.

    Azure bills daily, sometimes across multiple line items. Subscription attributes come from the last one to land.
    """
    line_items = _filter_lines_with_vcpus(
        _filter_tagged_lines(
            _get_azure_instance_lines(azure_line_items.where("quantity > 0"))
        )
    )
    vm_name_expr = "coalesce(details['vmname'], substring_index(resource_id, '/', -1))"
    instance_key_expr = f"concat_ws(':', coalesce(account_id, ''), coalesce(resource_group, ''), {vm_name_expr}) AS instance_key"
    attributes = _subscription_attribute_exprs()
    daily_usage = aggregate(
        with_columns(line_items, **attributes),
        ["source_id", instance_key_expr, "usage_month", "usage_date"],
        hours="int(sum(ceil(quantity)))",
        **{
            name: f"max(struct(landed_at, {', '.join(attributes)})).{name}"
            for name in attributes
        },
        vcpu=f"""max({parse_unsigned_int("details['vcpus']")})""",
    )
    # Explode in blocks to bound array size, even when the line items are heavily skewed toward one instance.
    blocks = with_columns(
        daily_usage, block=f"explode(sequence(0, hours - 1, {_HOURS_PER_BLOCK}))"
    ).hint("rebalance")
    hourly_records = with_columns(
        blocks,
        hour_no=f"explode(sequence(block, least(block + {_HOURS_PER_BLOCK}, hours) - 1))",
    )
    return select_columns(
        hourly_records,
        "source_id",
        "instance_key",
        "usage_date",
        "hour_no",
        *attributes,
        event_start=utc_hour("usage_date", "hour_no"),
        event_end=utc_hour("usage_date", "hour_no + 1"),
        vcpu="vcpu",
        usage_month="usage_month",
    )
