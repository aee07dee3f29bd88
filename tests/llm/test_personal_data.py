"""Tests for personal data detection. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from spendloom.llm import queries
from spendloom.llm.personal_data import (
    DISCOVERED_KIND,
    SEED_KINDS,
    BootstrapConfig,
    find_personal_data,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    generate_text,
    load_sample_rows,
)


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(text)))
    )
    return 14 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_FORMATS = (
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    (r"[0-9]([\x20-]?[0-9])+", is_card),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 10 <= len(extract_digits(text)) <= 15),
)


def reference_seeds(text):
    matches = sorted(
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, is_valid) in enumerate(REFERENCE_FORMATS)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return tuple(
        (SEED_KINDS[kind_index], start, end) for start, kind_index, end in matches
    )


def get_seed_spans(row):
    return tuple(span[:3] for span in row.spans if span.kind != DISCOVERED_KIND)


def test_seed_spans_match_regex_reference(spark):
    rng = random.Random(0)
    fragments = "a é 😀 . - + @ ( ) _ 0 12 255 256 x.y a@b.c 1.2.3.4 +1 4111111111111111 5555555 0000000000001".split()
    rows = [
        (n, "".join(rng.choices([*fragments, " ", "\n"], k=rng.randrange(40))))
        for n in range(600)
    ]
    rows += [
        *EDGE_CASE_DOCUMENTS,
        (700, "a@b.c_d@e.f"),
        (700, "a@b.c_d@e.f"),
        (700, " a@b.c"),
        (None, "10.0.0.1"),
    ]
    results = find_personal_data(make_df(spark, rows)).collect()
    assert Counter((row.doc_id, get_seed_spans(row)) for row in results) == Counter(
        (i, reference_seeds(t)) for i, t in rows
    )
    assert {span.kind for row in results for span in row.spans} >= set(SEED_KINDS)


def test_long_character_runs_are_scanned_without_truncation(spark):
    prefixes = [
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 150_000,
        "a-" * 150_000,
        "+1" + " " * 299_998,
        "é " * 150_000,
    ]
    results = find_personal_data(
        make_df(spark, [(n, f"{prefix};a@b.c") for n, prefix in enumerate(prefixes)])
    ).collect()
    assert [get_seed_spans(row) for row in results] == [
        (("email", 300_001, 300_006),)
    ] * len(prefixes)


def collect_discovered_values(spark, texts, config=BootstrapConfig()):
    results = find_personal_data(
        make_df(spark, list(enumerate(texts))), config
    ).collect()
    return {
        texts[row.doc_id][s.start : s.end]
        for row in results
        for s in row.spans
        if s.kind == DISCOVERED_KIND
    }


def test_confidence_propagates_from_seeds_through_context_patterns(spark):
    identifiers = ["(030) 555 0101", "ana_1984", "KD-55501"]
    texts = [
        *(
            f"{generate_text(n, 9)} Reach me: user{n}@example.org. {generate_text(n + 50, 9)}"
            for n in range(20)
        ),
        *(
            f"{generate_text(n, 7)} reach me {identifier}, {generate_text(n + 80, 9)}"
            for n, identifier in enumerate(identifiers)
        ),
        *(
            f"{generate_text(n, 5)} member code {identifier}"
            for n, identifier in enumerate([*identifiers, "ZX-90210"])
        ),
        "The part number is PN-12345.",
    ]
    assert collect_discovered_values(spark, texts, BootstrapConfig(passes=1)) == set(
        identifiers
    )
    assert collect_discovered_values(spark, texts) == {*identifiers, "ZX-90210"}


def test_common_words_and_duplicates_do_not_produce_trusted_patterns(spark):
    texts = [
        *(f"{generate_text(n, 5)} the user{n}@example.org" for n in range(8)),
        *(f"the {generate_text(n, 5)}" for n in range(50)),
        *["write to only@example.org"] * 20,
        "see the model X-12345, or write to R2-D2-001",
    ]
    assert collect_discovered_values(spark, texts) == set()


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_df(spark, [])).count() == 0


def test_query_returns_seed_counts_and_span_hash(spark, sample_dir):
    expected = set()
    for doc_id, text in load_sample_rows(sample_dir, "documents", "doc_id", "text"):
        spans = reference_seeds(text)
        serialized, counts = ",".join(
            ":".join(map(str, span)) for span in spans
        ), Counter(span[0] for span in spans)
        expected.add(
            (
                doc_id,
                *(counts[kind] for kind in SEED_KINDS),
                hashlib.sha256(serialized.encode()).hexdigest(),
            )
        )
    assert {
        row[:6] for row in queries.personal_data_spans(spark, sample_dir).collect()
    } == expected
