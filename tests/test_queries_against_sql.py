"""Tests that every query with reference SQL matches the result of running that SQL in DuckDB."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from spendloom.queries.catalog import get_all_queries
from spendloom.queries.reference_sql import has_reference_sql, build_reference_sql
from tests.comparing import assert_rows_equal, collect_rows, run_sql

pytestmark = pytest.mark.slow

QUERIES = {
    name: query for name, query in get_all_queries().items() if has_reference_sql(name)
}


@pytest.fixture(scope="module")
def comparison(
    request, spark, sample_dir, awkward_dir
) -> Iterator[Callable[[str, str], Future]]:
    """Submit all selected comparisons to a thread pool, since each mostly waits on small Spark jobs."""
    dataset_dirs = {"sample": sample_dir, "awkward": awkward_dir}

    def compare(name: str, tables: str) -> None:
        result_df = QUERIES[name](spark, dataset_dirs[tables])
        expected_columns, expected_rows = run_sql(
            build_reference_sql(name), dataset_dirs[tables]
        )
        assert result_df.columns == expected_columns
        assert_rows_equal(collect_rows(result_df), expected_rows)
        assert (
            expected_rows or tables == "sample"
        ), "the awkward tables should give every query something to do"

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    futures = {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    yield lambda name, tables: futures[name, tables]
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_query_matches_reference_sql(comparison, name, tables):
    comparison(name, tables).result()
