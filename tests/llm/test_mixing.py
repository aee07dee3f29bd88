from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from spendloom.llm import queries
from spendloom.llm.mixing import (
    assign_cyclic_weights,
    run_flight_phase,
    run_landing_phase,
    mix,
    plan_mix,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS, make_df


def assert_balanced(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        target, sampling_rate = rows[0].target, rows[0].target / max(
            rows[0].source_size, 1
        )
        assert rows[0].source_size == sum(row.size for row in rows)
        assert all(
            abs(row.copies - sampling_rate) < 1 and row.copies <= 3 for row in rows
        )
        assert (
            abs(sum(row.size * row.copies for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert abs(sum(row.copies for row in rows) - sampling_rate * len(rows)) < 2


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = rng.random(12).tolist()
    word_counts = [0, 5, 5, 5, 5, 9, 20, 1, 300, 7, 7, 2]
    doc_counts = [1] * 11 + [3]
    samples = np.array(
        [
            run_flight_phase(
                probabilities, word_counts, doc_counts, rng.random(12).tolist()
            )
            for _ in range(4000)
        ]
    )
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= 2
    assert samples @ word_counts == pytest.approx(np.dot(probabilities, word_counts))
    assert samples @ doc_counts == pytest.approx(np.dot(probabilities, doc_counts))
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.03)


def test_landing_phase_minimizes_word_count_error():
    assert run_landing_phase([1.0, 0.4, 0.4, 0.0], [5, 100, 60, 9], [1] * 4) == [
        1,
        0,
        1,
        0,
    ]


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    source_sizes = {"B": 700, "a": 90, "é": 10, None: 200}
    docs_df = make_df(
        spark,
        [
            (n, "w " * size, source)
            for n, (source, size) in enumerate(source_sizes.items())
        ],
    )
    weights_df = assign_cyclic_weights(docs_df)
    assert dict(map(tuple, weights_df.collect())) == {"B": 1, "a": 2, "é": 3, None: 1}
    targets = {
        row.source: row.target for row in plan_mix(docs_df, weights_df).collect()
    }
    assert targets == pytest.approx({"B": 350, "a": 270, "é": 30, None: 350})


def test_multilevel_flight_phase_is_balanced_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (n, "w " * rng.randrange(60), rng.choice(["hot", "hot", "hot", "x", "y", None]))
        for n in range(900)
    ]
    weights_df = assign_cyclic_weights(make_df(spark, rows))
    plan = plan_mix(make_df(spark, rows), weights_df, per_flight=16).collect()
    assert len(plan) == len(rows)
    assert_balanced(plan)
    assert set(
        plan_mix(
            make_df(spark, rows[::-1], partitions=5), weights_df, per_flight=16
        ).collect()
    ) == set(plan)


def test_duplicate_rows_dominating_a_source_are_sampled_individually(spark):
    rows = [(None, "w " * 30, "a")] * 301 + [
        (n, "w " * (n % 50), "abc"[n % 3]) for n in range(600)
    ]
    docs_df = make_df(spark, rows)
    plan = plan_mix(docs_df, assign_cyclic_weights(docs_df)).collect()
    assert len(plan) == len(rows) and {
        row.copies for row in plan if row.doc_id is None
    } == {0, 1}
    assert_balanced(plan)


def test_sampling_of_duplicate_documents_is_deterministic(spark):
    schema = DOCUMENT_SCHEMA.append(
        pa.field("carried", pa.map_(pa.string(), pa.int64()))
    )
    rows = [(1, "a b c", "only", {"crawl": n}) for n in range(40)]
    weights_df = assign_cyclic_weights(make_df(spark, rows))
    input_dfs = make_df(spark, rows, schema), make_df(
        spark, rows[::-1], schema, partitions=5
    )
    first, second = (
        sorted(row.carried["crawl"] for row in mix(df, weights_df, 0.25).collect())
        for df in input_dfs
    )
    assert first == second and len(set(first)) == 10


def test_mix_replicates_edge_case_rows_as_planned(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "a b c", "small"),
        (1, "a b c", "unweighted"),
        (2, None, "wordless"),
    ]
    docs_df = make_df(spark, rows)
    weights_df = spark.createDataFrame(
        [(None, 1), ("small", 5), ("wordless", 1)], "source string, weight int"
    )
    plan = plan_mix(docs_df, weights_df).collect()
    mixed_df = mix(docs_df, weights_df)
    assert len(plan) == len(rows) and mixed_df.columns == docs_df.columns
    assert {row.source: row.copies for row in plan if row.source} == {
        "small": 3,
        "unweighted": 0,
        "wordless": 0,
    }
    planned_counts = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert (
        Counter((row.doc_id, row.source) for row in mixed_df.collect())
        == planned_counts
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, "", "b")]])
def test_corpus_without_words_has_zero_targets_and_copies(spark, rows):
    docs_df = make_df(spark, rows)
    assert [
        (row.target, row.copies)
        for row in plan_mix(docs_df, assign_cyclic_weights(docs_df)).collect()
    ] == [(0, 0)] * len(rows)


def test_query_allocates_full_word_budget(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir).collect()
    assert_balanced(plan)
    assert all(row.taken == row.size * row.copies for row in plan)
    assert sum({row.source: row.target for row in plan}.values()) == pytest.approx(
        sum(row.size for row in plan)
    )
