"""Jobs that export metering records to a subscription service without sending duplicate hours."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from spendloom.functions.sql import literal
from spendloom.operators import metering
from spendloom.plans import tables
from spendloom.sources.exports import csv_export, json_export
from spendloom.sources.inputs import Inputs
from spendloom.sources.scope import FULL_SCOPE, Scope
from spendloom.sources.scratch import materialize
from spendloom.sources.warehouse import Warehouse

RECORDS_PER_FILE = 200_000

AWS_HOURS_EXPORT = csv_export(
    "aws_metered_hours",
    ("source_id", "usage_month"),
    maxRecordsPerFile=RECORDS_PER_FILE,
)
INCREMENTAL_AWS_HOURS_EXPORT = csv_export(
    "new_aws_metered_hours", ("run_date",), maxRecordsPerFile=RECORDS_PER_FILE
)
AZURE_EVENTS_EXPORT = json_export(
    "azure_metered_events",
    ("source_id", "usage_month"),
    maxRecordsPerFile=RECORDS_PER_FILE,
)


def find_metering_candidates(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Permanently assign an owning source to each new account, and return the instances to meter."""
    candidates = materialize(
        metering.candidates(inputs["aws_line_items"], inputs["azure_line_items"]),
        "candidates",
    )
    warehouse.insert_new(
        tables.ACCOUNT_OWNERS,
        metering.get_first_source_per_account(candidates),
        metering.ACCOUNT_KEYS,
    )
    return metering.filter_candidates_by_owner(
        candidates, warehouse.read(tables.ACCOUNT_OWNERS)
    )


def export_aws_hours(
    inputs: Inputs, warehouse: Warehouse, scope: Scope = FULL_SCOPE
) -> None:
    """Export all AWS metering records for the months that overlap the scope, overwriting those partitions."""
    line_items = inputs.within(scope.whole_months(), ["aws_line_items"])[
        "aws_line_items"
    ]
    warehouse.replace(
        AWS_HOURS_EXPORT,
        metering.build_aws_hourly_records(line_items).drop("run_date"),
        scope.covers_months(),
    )


def send_azure_events(
    inputs: Inputs, warehouse: Warehouse, scope: Scope = FULL_SCOPE
) -> None:
    """Append hourly events for the Azure VMs in scope, skipping events that were already sent."""
    events = metering.build_azure_hourly_records(
        inputs.within(scope, ["azure_line_items"])["azure_line_items"]
    )
    warehouse.insert_new(
        AZURE_EVENTS_EXPORT,
        events,
        ["source_id", "instance_key", "usage_date", "hour_no"],
    )


def extract_new_aws_hours(
    inputs: Inputs, warehouse: Warehouse, through: date | None = None
) -> None:
    """Run the pending daily metering extracts, up to and including the landing date `through`.

    The last run date is reprocessed because more line items may have landed that day. Only records missing from the
    output are appended, and watermarks and progress are saved afterwards, so restarts are idempotent.
    """
    last_run_date = None
    if warehouse.exists(tables.METERING_PROGRESS):
        last_run_date = (
            warehouse.read(tables.METERING_PROGRESS)
            .selectExpr("max(run_date)")
            .first()[0]
        )
    if last_run_date and through and last_run_date > through:
        return
    pending_scope = Scope(start=last_run_date, end=through)

    line_items = inputs["aws_line_items"].where(
        f"lineitem_resourceid <> '' AND {pending_scope.covers_time('landed_at')}"
    )
    watermarks = (
        warehouse.read(tables.METERING_RUNS, f"run_date < {literal(last_run_date)}")
        if last_run_date
        else None
    )
    watermarked_records = materialize(
        metering.with_watermarks(
            materialize(metering.build_aws_hourly_records(line_items), "hours"),
            watermarks,
        ),
        "marked-hours",
    )

    new_records = watermarked_records.where("is_new").drop("mark", "is_new")
    if warehouse.exists(INCREMENTAL_AWS_HOURS_EXPORT):
        new_records = new_records.exceptAll(
            warehouse.read(
                INCREMENTAL_AWS_HOURS_EXPORT, pending_scope.covers_day("run_date")
            )
        )
    warehouse.append(INCREMENTAL_AWS_HOURS_EXPORT, new_records)
    warehouse.replace(
        tables.METERING_RUNS,
        metering.summarize_runs(watermarked_records),
        pending_scope.covers_day("run_date"),
    )
    warehouse.append(
        tables.METERING_PROGRESS,
        watermarked_records.selectExpr("max(run_date) AS run_date"),
    )
