"""Tests for secret scanning. All keys, tokens and passwords are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from spendloom.llm import queries
from spendloom.llm.secret_scan import (
    FORMAT_RULES,
    GENERIC_RULES,
    SecretRule,
    find_secrets,
)
from spendloom.llm.trigram_index import (
    MATCH_ALL,
    TrigramQuery,
    build_index,
    regex_to_query,
    search,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    generate_text,
    load_sample_rows,
)

RULES = GENERIC_RULES + FORMAT_RULES
SECRETS = [
    "PassWord = 'hunter22'",
    '"api_key":"abc/def+g="',
    "APIKEY=123456",
    "token: short",
    "to\u212aen=abcdefgh",
    "AKIA" + "A1" * 8,
    "AKIA" + "A" * 15,
    "0f" * 12,
    "f" * 23,
    "-----BEGIN RSA PRIVATE KEY-----",
    "ghp_" + "x" * 36,
    "xoxb-" + "1-" * 6,
    "AIza" + "z" * 35,
    "sk_live_" + "Z" * 16,
    "eyJ" + "x" * 9 + ".eyJ" + "y" * 9 + "." + "z" * 9,
    "Authorization: Bearer " + "t" * 16,
    "db://admin:letmein@localhost",
]


def reference_scan(text, rules=RULES):
    matches = sorted(
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.least_length
    )
    return tuple(
        (rules[rule_index].kind, start, end) for start, rule_index, end in matches
    )


def collect_spans(result_df):
    return Counter(
        (row.doc_id, tuple(map(tuple, row.spans))) for row in result_df.collect()
    )


def meets(text, term):
    if isinstance(term, TrigramQuery):
        return (all if term.needs_all else any)(
            meets(text, subterm) for subterm in term.terms
        )
    return term.to_bytes(3) in text.encode().lower()


def test_trigram_queries_have_no_false_negatives_for_random_patterns():
    rng, selective_matches = random.Random(0), 0

    def generate_pattern(depth):
        atoms = [
            "a",
            "b",
            "ab",
            "Ba",
            "é",
            "abc",
            "[ab]",
            "[a-c]",
            "[^a]",
            ".",
            r"\w",
            r"(?:\b)",
            "(?=a)",
            "(?!b)",
        ]
        atoms += (
            [
                f"({generate_pattern(depth - 1)}|{generate_pattern(depth - 1)})",
                f"(?i:{generate_pattern(depth - 1)})",
            ]
            * 2
            if depth
            else []
        )
        quantifiers = [""] * 8 + ["?", "*", "+", "{2}", "+?", "{0}"]
        return "".join(
            rng.choice(atoms) + rng.choice(quantifiers)
            for _ in range(rng.randint(1, 4))
        )

    texts = [
        "".join(rng.choices(["a", "b", "B", "c", "é", " ", "abc"], k=12))
        for _ in range(60)
    ]
    for pattern in (generate_pattern(1) for _ in range(1500)):
        query = regex_to_query(pattern)
        for text in filter(re.compile(pattern, re.ASCII).search, texts):
            assert meets(text, query), (pattern, text)
            selective_matches += query != MATCH_ALL
    assert selective_matches > 2000


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        rule.kind for rule in RULES if regex_to_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert regex_to_query("(secret)?[0-9]+") == regex_to_query("secret|ab") == MATCH_ALL


def test_postings_are_intersected_per_document(spark):
    rows = [
        (1, "tok"),
        (2, "oken"),
        (3, "TOKEN"),
        (4, "ken tok oke"),
        (5, "to"),
        (6, "ken oke"),
        (7, "secret"),
    ]
    candidates_df = search(
        build_index(make_df(spark, rows, partitions=1)),
        {0: regex_to_query("token"), 1: regex_to_query("token|secret")},
    )
    assert {row.doc_id: row.queries for row in candidates_df.collect()} == {
        3: [0, 1],
        4: [0, 1],
        7: [1],
    }


@pytest.mark.parametrize("whole_index", [False, True])
def test_indexed_search_matches_full_scan(spark, whole_index):
    rng = random.Random(1)
    rows = [
        (n, " ".join(rng.choices([*SECRETS, "é😀", generate_text(n, 5)], k=n % 5)))
        for n in range(200)
    ]
    rows += [
        *EDGE_CASE_DOCUMENTS,
        (None, SECRETS[0]),
        (9004, SECRETS[5]),
        (300, f"{generate_text(0, 250_000)} {SECRETS[1]}"),
    ]
    docs_df = make_df(spark, rows)
    actual = collect_spans(
        find_secrets(docs_df, index=build_index(docs_df) if whole_index else None)
    )
    assert actual == Counter((doc_id, reference_scan(text)) for doc_id, text in rows)
    assert {span[0] for _, spans in actual for span in spans} == {
        rule.kind for rule in RULES
    }


def test_ignores_values_below_minimum_length(spark):
    actual = collect_spans(
        find_secrets(make_df(spark, list(enumerate(SECRETS[:9]))), GENERIC_RULES)
    )
    assert {doc_id: spans for doc_id, spans in actual if spans} == {
        0: (("assign", 0, 20),),
        1: (("assign", 1, 21),),
        2: (("assign", 0, 13),),
        5: (("access", 0, 20),),
        7: (("hex", 0, 24),),
    }


@pytest.mark.parametrize("rules", [RULES, (), (SecretRule("pin", "[0-9]{4}"),)])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "a")]])
def test_handles_corpus_without_trigrams(spark, rules, rows):
    assert collect_spans(find_secrets(make_df(spark, rows), rules)) == Counter(
        (doc_id, ()) for doc_id, _ in rows
    )


def test_query_returns_all_spans(spark, sample_dir):
    rows = load_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = {
        doc_id: ",".join(":".join(map(str, span)) for span in reference_scan(text))
        for doc_id, text in rows
    }
    assert {
        row.doc_id: row.spans
        for row in queries.secret_spans(spark, sample_dir).collect()
    } == expected
