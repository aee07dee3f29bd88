"""Read CSV report files directly from their landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.frames import select_columns
from spendloom.sources.csv_parts import split_into_parts
from spendloom.sources.schemas import TABLE_SCHEMAS
from spendloom.sources.scratch import materialize

_PATH_PARTITION_COLUMNS = (
    "source_id",
    "provider_type",
    "manifest_id",
    "billing_month",
    "report_day",
    "report_hours",
)
_FILE_METADATA_EXPR = "struct(_metadata.file_path AS path, _metadata.file_name AS name, _metadata.file_modification_time AS changed)"


def read_report_folder(
    spark: SparkSession, landing_dir: str, records_per_part: int = 5000
) -> DataFrame:
    """Read the `.csv` and `.csv.gz` files under `landing_dir` as rows of the `report_files` input table.

    Delivery metadata is parsed from Hive-style `name=value` directories, in any order: source_id,
    provider_type, manifest_id, billing_month, created (Unix epoch seconds), and for clusters report_day and
    report_hours. Each file yields one row per `records_per_part` records, each including the header. Part IDs
    depend on that value, so keep it constant for a warehouse. Files are split again on every call, so pass
    the deepest directory that contains the new deliveries.
    """

    def partition_value_expr(name: str, data_type: str) -> str:
        return (
            f"try_cast(regexp_substr(file.path, '(?<=/{name}=)[^/]+') AS {data_type})"
        )

    text_df = spark.read.text(
        landing_dir,
        recursiveFileLookup=True,
        pathGlobFilter="*.{csv,csv.gz}",
        lineSep="\n",
    )
    lines_df = select_columns(
        text_df,
        line="value",
        file=_FILE_METADATA_EXPR,
        block_start="_metadata.file_block_start",
    )
    column_exprs = {
        "file_id": "xxhash64(file.path, part)",
        **{
            name: partition_value_expr(name, TABLE_SCHEMAS["report_files"][name])
            for name in _PATH_PARTITION_COLUMNS
        },
        "manifest_created_at": f"timestamp_seconds({partition_value_expr('created', 'bigint')})",
        "file_name": "file.name",
        "content": "content",
        "landed_at": "file.changed",
    }
    parts_df = materialize(split_into_parts(lines_df, records_per_part), "csv-parts")
    return select_columns(
        parts_df, **{name: column_exprs[name] for name in TABLE_SCHEMAS["report_files"]}
    )
