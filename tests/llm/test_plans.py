"""Tests for the physical plan properties that operators need to scale on a large cluster."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

from spendloom.llm import byte_bpe, queries, staging, word_exchange
from spendloom.llm.line_dedup import dedup_lines
from spendloom.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    replace_random_words,
    make_df,
    generate_text,
)


@pytest.fixture
def stored(monkeypatch) -> list[tuple[str, str, int]]:
    """Record the path, physical plan and row count of each staging table written during the test."""
    writes, original_write = [], staging._write

    def write_and_record(df, path, **options):
        staged_df = original_write(df, path, **options)
        writes.append((path, get_physical_plan(df), staged_df.count()))
        return staged_df

    monkeypatch.setattr(staging, "_write", write_and_record)
    return writes


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_personal_data_plans_have_no_python_udfs_or_nested_loop_joins(
    spark, sample_dir, stored
):
    final_plan = get_physical_plan(queries.personal_data_spans(spark, sample_dir))
    plans = "\n".join([final_plan, *(plan for _, plan, _ in stored)])
    assert len(stored) > 2 and not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", plans
    )


def test_line_dedup_bounds_pairs_for_large_group_and_cleans_up_intermediate_tables(
    spark, stored
):
    rows = [
        (doc_id, replace_random_words(generate_text(0, 60), doc_id, 1))
        for doc_id in range(1500)
    ]
    assert (
        dedup_lines(make_df(spark, rows), postings_per_cell=64)
        .where("text <> ''")
        .count()
        == 1
    )
    assert sum(count for path, _, count in stored if "line-pairs" in path) < 20 * len(
        rows
    )
    assert [Path(urlparse(path).path).exists() for path, *_ in stored] == [False] * (
        len(stored) - 1
    ) + [True]


@pytest.mark.parametrize(
    "operator",
    [
        dedup_lines,
        lambda df, **kwargs: byte_bpe.encode(df, byte_bpe.read_ranks(), **kwargs),
    ],
    ids=["line dedup", "encoding"],
)
def test_relayed_word_exchange_matches_direct_exchange(
    spark, stored, monkeypatch, operator
):
    texts = [
        f"{replace_random_words(generate_text(n % 40, 30), n, n % 5)}\nthe end"
        for n in range(120)
    ]
    docs_df = make_df(spark, [*enumerate(texts), *EDGE_CASE_DOCUMENTS])
    direct_rows = operator(docs_df).collect()
    assert not any("word-relays" in path for path, *_ in stored)

    monkeypatch.setattr(word_exchange, "FAN_OUT", 3)
    relayed_rows = operator(docs_df, words_per_block=100).collect()
    assert sum("word-relays" in path for path, *_ in stored) >= 2
    assert Counter(map(repr, relayed_rows)) == Counter(map(repr, direct_rows))


def test_drop_near_duplicates_does_not_broadcast(spark, stored):
    final_plan = get_physical_plan(
        drop_near_duplicates(make_df(spark, EDGE_CASE_DOCUMENTS))
    )
    assert stored and "Broadcast" not in "\n".join(
        [final_plan, *(plan for _, plan, _ in stored)]
    )


def test_near_duplicate_groups_does_not_broadcast(spark, stored):
    final_plan = get_physical_plan(
        near_duplicate_groups(make_df(spark, EDGE_CASE_DOCUMENTS))
    )
    assert stored and "Broadcast" not in "\n".join(
        [final_plan, *(plan for _, plan, _ in stored)]
    )
