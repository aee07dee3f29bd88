"""Test that warehouse table operations write only the affected partitions."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest

from spendloom.functions.frames import aggregate, with_columns, sum_measures
from spendloom.plans.shared import parallel_map
from spendloom.sources.scratch import materialize, scratch_space
from spendloom.sources.warehouse import Table
from tests.comparing import assert_rows_equal, list_data_files, corrupt_files

TABLE = Table("amounts", ("month",))
INITIAL_ROWS = [("01", "a", 1), ("01", None, 2), ("02", "a", 3), (None, "a", 4)]


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(
        rows, "month string, name string, amount bigint"
    )


@pytest.fixture(autouse=True)
def stored(warehouse, frame):
    warehouse.append(TABLE, frame(*INITIAL_ROWS))


def test_read_preserves_column_order_and_partition_types(warehouse):
    assert_rows_equal(warehouse.read(TABLE), INITIAL_ROWS)


def test_replace_preserves_unmatched_rows_and_skips_unaffected_partitions(
    warehouse, frame
):
    files_before = list_data_files(warehouse, TABLE, "month=02")
    for _ in range(2):
        warehouse.replace(TABLE, frame(("01", "a", 9)), "month = '01' AND name = 'a'")
    assert_rows_equal(warehouse.read(TABLE), [("01", "a", 9), *INITIAL_ROWS[1:]])
    assert list_data_files(warehouse, TABLE, "month=02") == files_before


def test_emptied_partition_is_removed_and_can_be_repopulated(spark, warehouse, frame):
    warehouse.replace(TABLE, frame(), "month = '01' OR month IS NULL")
    assert_rows_equal(warehouse.read(TABLE), [INITIAL_ROWS[2]])
    assert_rows_equal(
        spark.read.parquet(warehouse.path(TABLE)).select("amount"), [(3,)]
    )
    assert [
        partition_dir.name
        for partition_dir in Path(warehouse.path(TABLE)).glob("month=*")
    ] == ["month=02"]
    warehouse.replace(TABLE, frame(INITIAL_ROWS[0]), "month = '01'")
    assert_rows_equal(warehouse.read(TABLE), [INITIAL_ROWS[0], INITIAL_ROWS[2]])


def test_delete_with_unsafe_partition_values_preserves_other_partitions(
    warehouse, frame
):
    # Synthetic partition values that would be unsafe as path components.
    warehouse.append(
        TABLE,
        frame(*((month, "odd", 0) for month in ("..", "../month=02", "a b%20*", "0"))),
    )
    warehouse.delete(TABLE, "name = 'odd'")
    assert_rows_equal(warehouse.read(TABLE), INITIAL_ROWS)


def test_rows_stay_deleted_when_marker_cleanup_fails(warehouse):
    with patch(
        "spendloom.sources.files.remove_own_file", side_effect=OSError
    ), pytest.raises(OSError):
        warehouse.delete(TABLE, "month = '01'")
    assert_rows_equal(warehouse.read(TABLE), INITIAL_ROWS[2:])


def test_insert_new_reads_only_affected_partitions(warehouse, frame):
    corrupt_files(list_data_files(warehouse, TABLE, "month=02"))
    warehouse.insert_new(TABLE, frame(("01", "b", 5)), ["month", "name"])
    assert warehouse.read(TABLE, "month = '01'").count() == 3


def test_delete_matches_null_keys(warehouse, frame):
    warehouse.delete(TABLE, frame(INITIAL_ROWS[1], INITIAL_ROWS[3]).drop("amount"))
    assert_rows_equal(warehouse.read(TABLE), [INITIAL_ROWS[0], INITIAL_ROWS[2]])


def test_merge_combines_new_and_existing_rows(warehouse, frame):
    warehouse.merge(
        TABLE,
        frame(("01", None, 5), ("03", "b", 6)),
        lambda df: aggregate(df, ["month", "name"], **sum_measures("amount")),
    )
    assert_rows_equal(
        warehouse.read(TABLE),
        [INITIAL_ROWS[0], ("01", None, 7), *INITIAL_ROWS[2:], ("03", "b", 6)],
    )


def test_insert_new_preserves_existing_rows(warehouse, frame):
    warehouse.insert_new(
        TABLE, frame(("01", None, 5), ("03", "b", 6)), ["month", "name"]
    )
    assert_rows_equal(warehouse.read(TABLE), [*INITIAL_ROWS, ("03", "b", 6)])


def test_update_can_add_a_column(warehouse):
    warehouse.update(TABLE, lambda df: with_columns(df, seen="true"), "amount = 1")
    assert_rows_equal(
        warehouse.read(TABLE), [(*row, row[2] == 1 or None) for row in INITIAL_ROWS]
    )


def test_overwrite_rejects_non_table_directory(warehouse, frame):
    unmanaged_file = Path(warehouse.root, "foreign", "month=01", "keep.txt")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("not ours")
    with pytest.raises(FileExistsError):
        warehouse.overwrite(Table("foreign", ("month",)), frame(*INITIAL_ROWS))
    assert unmanaged_file.read_text() == "not ours"


def test_read_missing_table_raises_lookup_error(warehouse):
    with pytest.raises(LookupError, match="missing"):
        warehouse.read(Table("missing", ()))


def test_materialize_writes_to_checkpoint_directory(spark, frame):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(frame(*INITIAL_ROWS)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in uri for uri in files)


def test_scratch_space_cleans_up_only_its_own_files(spark, frame):
    def list_input_files(df) -> list[Path]:
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    existing_df = materialize(frame(*INITIAL_ROWS))
    with scratch_space(spark):
        (worker_thread_df,) = parallel_map(spark, materialize, [existing_df])
        scratch_files = list_input_files(worker_thread_df)
        assert scratch_files and all(path.exists() for path in scratch_files)
    assert not any(path.exists() for path in scratch_files)
    assert_rows_equal(existing_df, INITIAL_ROWS)


def test_failed_update_leaves_table_unchanged(warehouse):
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.update(
            TABLE,
            lambda df: with_columns(df, amount="raise_error('made-up failure')"),
            "amount = 1",
        )
    assert_rows_equal(warehouse.read(TABLE), INITIAL_ROWS)
