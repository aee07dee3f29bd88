from __future__ import annotations

import random
from fractions import Fraction

import pytest

from spendloom.llm import queries
from spendloom.llm.line_dedup import dedup_lines, drop_duplicate_lines
from tests.llm.corpus import (
    replace_random_words,
    make_df,
    generate_text,
    load_sample_rows,
    words,
)


def reference_line_dedup(rows, threshold="0.8"):
    seen, results, threshold = set(), {}, Fraction(threshold)
    for doc_id, text in sorted(rows):
        kept_lines, removed_lines = [], []
        for line_number, line in enumerate((text or "").split("\n")):
            tokens = frozenset(words(line))
            if tokens and any(
                len(tokens & other) >= threshold * len(tokens | other) for other in seen
            ):
                removed_lines.append(line_number)
            else:
                kept_lines.append(line)
            seen.add(tokens)
        results[doc_id] = ("\n".join(kept_lines), removed_lines)
    return results


def collect_results(deduplicated_df):
    return {
        row.doc_id: (row.text, row.removed_lines) for row in deduplicated_df.collect()
    }


@pytest.mark.parametrize(
    ("threshold", "postings_per_cell", "words_per_block"),
    [("0.8", 2048, 10**6), ("0.8", 7, 400), ("0.55", 20, 10**6)],
)
def test_dense_corpus_matches_brute_force(
    spark, threshold, postings_per_cell, words_per_block
):
    rng = random.Random(postings_per_cell)
    vocabulary = [f"w{n}" for n in range(14)]
    base_lines = [generate_text(seed, 8 * seed) for seed in range(1, 8)]

    def generate_line():
        if rng.random() < 0.5:
            return rng.choice([" ", "\t", "  "]).join(
                rng.choices(vocabulary, k=rng.randrange(12))
            ) + rng.choice(" \r")
        return replace_random_words(
            rng.choice(base_lines), rng.randrange(60), rng.randrange(6)
        )

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randrange(9))))
        for doc_id in rng.sample(range(-99, 99), 120)
    ]
    result_df = dedup_lines(
        make_df(spark, rows), float(threshold), postings_per_cell, words_per_block
    )
    assert collect_results(result_df) == reference_line_dedup(rows, threshold)


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    rows = [
        (1, "a b c d"),
        (2, "a b c d e\n\nb c d e f g"),
        (3, "a b c d e f"),
        (4, "a b c"),
    ]
    expected = {
        1: ("a b c d", []),
        2: ("\nb c d e f g", [0]),
        3: ("", [0]),
        4: ("a b c", []),
    }
    assert collect_results(dedup_lines(make_df(spark, rows))) == expected


def test_handles_edge_case_rows_and_preserves_columns(spark):
    long_line = generate_text(5, 50_000)
    rows = [
        (1, None),
        (2, " \n"),
        (None, "one two\nthree"),
        (3, "one two\ntwo one"),
        (3, "one two\ntwo one"),
        (3, "four"),
        (4, long_line),
        (5, "five\n" + replace_random_words(long_line, 0, 500)),
    ]
    docs_df = make_df(spark, rows)
    deduplicated_df = drop_duplicate_lines(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [
        (row.doc_id, row.text)
        for row in deduplicated_df.orderBy("doc_id", "text").collect()
    ] == [
        (None, "three"),
        (1, ""),
        (2, " \n"),
        (3, "four"),
        (3, "one two"),
        (3, "one two"),
        (4, long_line),
        (5, "five"),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "\n")]])
def test_handles_corpus_without_words(spark, rows):
    assert collect_results(dedup_lines(make_df(spark, rows))) == reference_line_dedup(
        rows
    )


def test_query_matches_brute_force(spark, sample_dir):
    expected = reference_line_dedup(
        load_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert collect_results(queries.deduplicated_lines(spark, sample_dir)) == expected
