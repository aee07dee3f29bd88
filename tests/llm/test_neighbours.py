from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from spendloom.llm import queries
from spendloom.llm.neighbours import build_vector_index, nearest_neighbours
from tests.llm.corpus import make_df, load_sample_rows

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def brute_force_neighbours(rows, query_stride, k=10):
    neighbours = []
    for query_id, query in rows:
        if query_id % query_stride == 0:
            ranked = sorted(
                (math.dist(query, vector), vec_id)
                for vec_id, vector in rows
                if vec_id != query_id
            )
            neighbours += [
                (query_id, rank, vec_id, distance)
                for rank, (distance, vec_id) in enumerate(ranked[:k], 1)
            ]
    return sorted(neighbours)


def run_neighbour_search(spark, rows, query_stride, **search_options):
    vectors_df = make_df(spark, rows, VECTOR_SCHEMA)
    neighbours_df = nearest_neighbours(
        build_vector_index(vectors_df),
        vectors_df.where(f"vec_id % {query_stride} = 0"),
        **search_options,
    )
    return sorted(map(tuple, neighbours_df.collect()))


def recall(actual, expected):
    return len({row[0:3:2] for row in actual} & {row[0:3:2] for row in expected}) / len(
        expected
    )


@pytest.mark.parametrize("spread_of_clusters", [0, 30])
def test_high_recall_and_exact_distances_across_blocks(spark, spread_of_clusters):
    rng = np.random.default_rng(0)
    centroids = 100 + spread_of_clusters * rng.standard_normal((5, 48))
    rows = list(
        enumerate(
            (
                centroids[rng.integers(5, size=1500)] + rng.standard_normal((1500, 48))
            ).tolist()
        )
    )
    actual = run_neighbour_search(spark, rows, 5, numbers_per_block=64 * 200)
    assert (
        len(actual) == 3000 and recall(actual, brute_force_neighbours(rows, 5)) >= 0.99
    )
    exact_distances = [
        math.dist(rows[query_id][1], rows[vec_id][1])
        for query_id, _, vec_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(exact_distances, 1e-12)


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    rows = [
        (n, [1.0, 2.0, 3.0] if n % 3 == 0 else [float(n), 0.0, 1.0]) for n in range(300)
    ]
    assert run_neighbour_search(
        spark, rows, 30, numbers_per_block=64 * 70
    ) == brute_force_neighbours(rows, 30)


def test_ignores_invalid_vectors(spark):
    valid_rows = [(0, [1.0, 1.0]), (1, [2.0, 1.0]), (2, [0.0, 1.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_rows,
        *valid_rows,
        *enumerate(invalid_vectors, 3),
        (None, [1.0, 1.0]),
    ]
    assert run_neighbour_search(spark, rows, 1) == brute_force_neighbours(valid_rows, 1)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (3, [2.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert run_neighbour_search(spark, rows, 2) == []


def test_query_achieves_high_recall(spark, sample_dir):
    expected = brute_force_neighbours(
        load_sample_rows(sample_dir, "embeddings", "vec_id", "embedding"), 100
    )
    assert (
        recall(queries.nearest_embeddings(spark, sample_dir).collect(), expected)
        >= 0.98
    )
