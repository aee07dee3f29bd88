"""Line table exports and data deletion."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.frames import (
    aggregate,
    select_columns,
    zero_snapped_sum_measures,
    union_all,
)
from spendloom.functions.sql import zero_if_null, literal
from spendloom.plans import exports, retention, tables
from spendloom.plans.shared import parallel_map
from spendloom.queries import prepare_scratch_run

# The measure and label columns of each exported table, whose control totals verify that the export is complete.
_CONTROL_COLUMNS = {
    "aws_line_items": ("lineitem_unblendedcost", "resourcetags"),
    "pod_usage": ("pod_usage_cpu_core_seconds", "pod_labels"),
    "storage_usage": (
        "persistentvolumeclaim_usage_byte_seconds",
        "persistentvolumeclaim_labels",
    ),
}

_TABLE_NAME_EXPR = "substring_index(table_name, '/', -1) AS table_name"


def line_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export raw line tables as CSV, read the files back and return control totals per source and day."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    exports.export_lines(inputs, warehouse, list(_CONTROL_COLUMNS))

    def read_export(name: str) -> DataFrame:
        measure_col, labels_col = _CONTROL_COLUMNS[name]
        export_df = warehouse.read(exports.LINE_EXPORTS[name])
        return select_columns(
            export_df,
            "source_id",
            "usage_date",
            table_name=literal(name),
            total=zero_if_null(measure_col),
            labels=labels_col,
        )

    return aggregate(
        union_all(parallel_map(spark, read_export, _CONTROL_COLUMNS)),
        ["table_name", "source_id", "usage_date"],
        row_count="count(*)",
        **zero_snapped_sum_measures("total"),
        label_chars="sum(coalesce(length(labels), 0))",
    )


def expired_data_removal(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2024, 6, 10),
    months_to_keep: int = retention.RETENTION_MONTHS,
) -> DataFrame:
    """Delete expired months from a stored copy of the line tables and report what was deleted and retained."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    retention.store_copies(inputs, warehouse, tables.LINE_COPIES)
    audit_df = retention.remove_expired(warehouse, as_of, months_to_keep)
    return audit_df.selectExpr(
        _TABLE_NAME_EXPR,
        "source_id",
        "stored_month",
        "rows_before AS row_count",
        "removed AS expired",
        "rows_left",
    )


def source_data_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge sources marked for deletion from a stored copy of the tables and return row counts before and after."""
    inputs, warehouse = prepare_scratch_run(spark, data_dir)
    retention.store_copies(inputs, warehouse, tables.COPIES)
    return retention.remove_sources(inputs, warehouse).selectExpr(
        _TABLE_NAME_EXPR, "source_id", "rows_before", "removed", "rows_left"
    )
