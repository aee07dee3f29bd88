from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from spendloom.llm import components, queries
from spendloom.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    replace_random_words,
    make_df,
    generate_text,
    load_sample_rows,
    words,
)


def reference_fingerprint(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [tokens[start : start + 4] for start in range(max(1, len(tokens) - 3))]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_duplicate_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4:
            groups = [groups[i] if group == groups[j] else group for group in groups]
    ids_by_group = {
        group: [
            row[0]
            for row, row_group in zip(rows, groups)
            if row_group == group and row[0] is not None
        ]
        for group in groups
    }
    return Counter(
        (row[0], fingerprint, min(ids_by_group[group], default=None))
        for row, fingerprint, group in zip(rows, fingerprints, groups)
    )


@pytest.mark.parametrize("radius", range(5))
def test_masks_cover_all_bit_differences_within_hamming_radius(radius):
    masks = np.array(covering_masks(radius)).view(np.uint64)
    differences = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], radius)],
        np.uint64,
    )
    assert len(masks) == 2 ** (radius + 1) - 1 and np.bitwise_count(masks).min() >= 32
    assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()


@pytest.mark.parametrize("per_cell", [3, 512])
def test_groups_match_brute_force(spark, per_cell):
    near_duplicates = [
        (
            doc_id,
            replace_random_words(generate_text(doc_id % 3, 300), doc_id, doc_id % 9),
        )
        for doc_id in range(150)
    ]
    rows = [
        *near_duplicates,
        *EDGE_CASE_DOCUMENTS,
        (200, "Two WORDS"),
        (201, "two\nwords"),
        (202, generate_text(9, 40_000)),
    ]
    actual = near_duplicate_groups(make_df(spark, rows), per_cell=per_cell).collect()
    expected = reference_duplicate_groups(rows)
    assert (
        Counter(
            (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
        )
        == expected
    )
    assert 10 < len({component for *_, component in expected}) < 100


def test_connected_components_merges_chains_and_stars_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "_LINKS_IN_MEMORY", 2)
    nodes = random.Random(0).sample(range(-500, 500), 160)
    chain, star = nodes[:100], nodes[100:]
    edges = [
        sorted(edge, reverse=True)
        for edge in [*pairwise(chain), *((star[0], leaf) for leaf in star[1:])]
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        actual = components.connected_components(
            spark.createDataFrame(edges, components.EDGE_SCHEMA)
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = [
        (node, min(group))
        for group in (chain, star)
        for node in group
        if node != min(group)
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_keeps_exactly_one_row_per_group(spark):
    docs_df = make_df(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            (7, generate_text(2, 60).upper()),
            (7, generate_text(2, 60).upper()),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [9001, None, 7, 9004, -5]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_groups(make_df(spark, [])).count()
        == drop_near_duplicates(make_df(spark, [])).count()
        == 0
    )


def test_query_matches_brute_force(spark, sample_dir):
    expected = reference_duplicate_groups(
        load_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    actual = queries.near_duplicates(spark, sample_dir).collect()
    assert set(map(tuple, actual)) == {
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in expected
    }
