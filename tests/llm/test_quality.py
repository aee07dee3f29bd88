from __future__ import annotations

import base64
import random
import string
from collections import Counter

import pytest

from spendloom.llm import queries
from spendloom.llm.quality import (
    CompressionBand,
    QualityRules,
    fit_quality_rules,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    generate_text,
    load_sample_rows,
    words,
)


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text or ""),
        sum(line in lines[:line_number] for line_number, line in enumerate(lines)),
        len(repeated_positions),
        len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens),
    )


def test_word_statistics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "é😀 ", "\n", "\r\n", "<$> ", "\t", "a b a b a b "]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(60)))) for n in range(300)
    ] + EDGE_CASE_DOCUMENTS
    results = evaluate_quality(make_df(spark, rows)).collect()
    assert Counter(row[:7] for row in results) == Counter(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    assert not any(row.kept for row in results if row.base_failed)


def test_reports_rejection_reason_for_each_quality_failure(spark):
    def generate_spam(num_offers):
        return " ".join(
            f"Buy cheap watches online today offer {n}" for n in range(num_offers)
        )

    def generate_noise(num_bytes):
        return base64.encodebytes(random.Random(0).randbytes(num_bytes)).decode()

    cases = [
        (generate_text(0, 20), None),
        (generate_text(0, 200_000), None),
        (generate_text(0, 19), "too_short"),
        (f"{generate_text(0, 15)} {generate_text(1, 70)} {generate_text(0, 15)}", None),
        (
            f"{generate_text(0, 15)} {generate_text(1, 69)} {generate_text(0, 15)}",
            "repeated_words",
        ),
        (generate_spam(100), "repetitive"),
        (generate_noise(6000), "incompressible"),
        (generate_spam(150) + generate_noise(5000), "bad_chunks"),
        (generate_text(0, 100_000) + generate_spam(10_000), "bad_chunks"),
        (generate_text(0, 3000) + generate_noise(1500), None),
    ]
    results = (
        evaluate_quality(
            make_df(spark, [(n, text) for n, (text, _) in enumerate(cases)])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.reason, row.kept) for row in results] == [
        (reason, reason is None) for _, reason in cases
    ]


def test_compression_thresholds_are_interpolated_by_length():
    rules = QualityRules(
        bands=(CompressionBand(100, 0.5, 0.9), CompressionBand(10_000, 0.1, 0.7))
    )
    assert rules.band(1000) == pytest.approx((1000, 0.3, 0.8))
    assert (rules.band(0), rules.band(10**9)) == rules.bands


def test_fitted_thresholds_reject_padded_text_and_keep_held_out_prose(spark):
    clean_rows = [(n, generate_text(n, 500 + n)) for n in range(400)]
    padded_rows = [
        (1000 + n, generate_text(n, 400).replace(" ", " ||| ")) for n in range(50)
    ]
    docs_df = make_df(spark, [*clean_rows, *padded_rows, *EDGE_CASE_DOCUMENTS[:3]])
    assert filter_by_quality(docs_df).count() == 450
    filtered_df = filter_by_quality(
        docs_df,
        fit_quality_rules(
            docs_df, docs_df.where("doc_id < 400 AND doc_id % 2 = 0 OR doc_id > 9000")
        ),
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(400))


def fit_rules_on_generated_text(spark, num_docs):
    training_df = make_df(
        spark, [(n, generate_text(n, 100 + 379 * n % 1400)) for n in range(num_docs)]
    )
    return fit_quality_rules(training_df, training_df)


@pytest.mark.parametrize("count", [5, 49, 400])
def test_rejects_long_spam_and_keeps_long_prose_regardless_of_training_size(
    spark, count
):
    clean_rows = [
        (size, generate_text(size, size)) for size in (20, 200, 3000, 20_000, 200_000)
    ]
    # Synthetic spam: prose padded with symbols, longer than any training document.
    spam_rows = [
        (-size, generate_text(size, size).replace(" ", " | "))
        for size in (2000, 5000, 50_000)
    ]
    docs_df = make_df(spark, [*clean_rows, *spam_rows])
    assert filter_by_quality(docs_df).count() == 8
    filtered_df = filter_by_quality(docs_df, fit_rules_on_generated_text(spark, count))
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        doc_id for doc_id, _ in clean_rows
    ]


def test_fitted_thresholds_reject_random_words(spark):
    def generate_noise(alphabet, num_words):
        rng = random.Random(num_words)
        return " ".join("".join(rng.choices(alphabet, k=8)) for _ in range(num_words))

    # Synthetic noise; contains no real keys.
    texts = [
        *(
            generate_noise(f"{string.ascii_letters}{string.digits}+/", num_words)
            for num_words in (20, 40, 80)
        ),
        *(
            generate_noise(string.ascii_lowercase + digits, num_words)
            for digits in ("", string.digits)
            for num_words in (300, 1000)
        ),
    ]
    docs_df = make_df(spark, enumerate(texts))
    assert filter_by_quality(docs_df).count() == len(texts)
    results = evaluate_quality(
        docs_df, fit_rules_on_generated_text(spark, 100)
    ).collect()
    assert [row.reason for row in results] == ["incompressible"] * len(texts)


def test_thresholds_are_stable_when_one_training_document_is_added(spark):
    docs_df = make_df(spark, [(n, generate_text(n, 350 + 4 * n)) for n in range(50)])
    subset_rules = fit_quality_rules(docs_df, docs_df.where("doc_id < 49"))
    full_rules = fit_quality_rules(docs_df, docs_df)
    assert all(
        before == pytest.approx(after, abs=0.01)
        for before, after in zip(subset_rules.bands, full_rules.bands, strict=True)
    )


def test_fit_ignores_duplicates_and_returns_defaults_for_empty_input(spark):
    docs_df = make_df(spark, [(n, generate_text(n % 5, 500)) for n in range(200)])
    assert (
        fit_quality_rules(docs_df, docs_df)
        == fit_quality_rules(docs_df, docs_df.where("doc_id < 5"))
        != QualityRules()
    )
    assert fit_quality_rules(docs_df.limit(0), docs_df) == QualityRules()


def test_rejected_training_documents_do_not_affect_thresholds(spark):
    # Synthetic low-quality documents, each repeating a single passage.
    repetitive_rows = [(100 + n, f"{generate_text(n, 50)} " * 10) for n in range(20)]
    docs_df = make_df(
        spark,
        [
            *((n, generate_text(n, 500)) for n in range(60)),
            *repetitive_rows,
            *EDGE_CASE_DOCUMENTS[:3],
        ],
    )
    assert fit_quality_rules(docs_df, docs_df) == fit_quality_rules(
        docs_df, docs_df.where("doc_id < 60")
    )


def test_filter_preserves_passing_rows_and_columns(spark):
    docs_df = make_df(spark, EDGE_CASE_DOCUMENTS)
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {None: 1, 9004: 3}
    assert evaluate_quality(make_df(spark, [])).count() == 0


def test_compression_bands_accept_all_documents_labelled_good(spark, sample_dir):
    good_doc_ids = {
        doc_id
        for doc_id, quality in load_sample_rows(
            sample_dir, "labels", "doc_id", "quality"
        )
        if quality
    }
    results = [
        row
        for row in queries.document_quality(spark, sample_dir).collect()
        if row.doc_id in good_doc_ids
    ]
    assert results and all(row.kept != row.base_failed for row in results)
