from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from spendloom.llm import url_filter
from spendloom.llm.url_filter import classify_urls
from tests.llm.corpus import make_df

PAGE_SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string()})


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://WWW.Example.ORG/en/15?a=/b#c",
            "www.example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("https://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("https://badexample.org/en/1", "badexample.org", "/en/1", "org/", "allow"),
        ("https://example.org?x=/en/1", "example.org", "", None, "block"),
        ("a://É.net/b://example.org/", "É.net", "/b://example.org/", None, "block"),
        (
            "x://" + "a." * 50_000 + "org" + "/" * 50_000,
            "a." * 50_000 + "org",
            "/" * 50_000,
            "org/",
            "allow",
        ),
        ("example.org/en/1", "", "", None, "block"),
        ("", "", "", None, "block"),
        (None, "", "", None, "block"),
    ]
    pages_df = make_df(spark, [(None, url) for url, *_ in cases * 2], PAGE_SCHEMA)
    classified_df = classify_urls(
        pages_df, ["org/", "example.org/en/1"], ["example.org/en/1"], default="block"
    )
    assert Counter(map(tuple, classified_df.collect())) == Counter(
        (None, *expected) for _, *expected in cases * 2
    )


def test_trie_lookup_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, "".join(["/", *rng.choices("ab/", k=6)][: rng.randrange(7)])

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(80)
    }
    url_parts = [generate_host_and_path() for _ in range(800)]
    rule_lists = [
        ["".join(rule) for rule in rules if rules[rule] == action]
        for action in ("allow", "block")
    ]
    pages_df = make_df(
        spark,
        [(n, f"http://{host}{path}") for n, (host, path) in enumerate(url_parts)],
        PAGE_SCHEMA,
    )
    for row in classify_urls(pages_df, *rule_lists).collect():
        matching_rules = [
            (h, p)
            for h, p in rules
            if f".{row.host}".endswith(f".{h}") and row.path.startswith(p)
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        assert row[1:] == (
            *url_parts[row.page_id],
            longest_match and "".join(longest_match),
            rules.get(longest_match, "allow"),
        )


def test_rejects_oversized_rules_before_broadcast(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MOST_RULE_BYTES", 10)
    assert classify_urls(make_df(spark, [], PAGE_SCHEMA), ["org/"], []).count() == 0
    with pytest.raises(ValueError, match="every executor"):
        classify_urls(make_df(spark, [], PAGE_SCHEMA), ["org/"], ["example.org/"])
