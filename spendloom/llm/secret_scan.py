"""Scan documents for secrets using a trigram index.

Each rule's regex is converted to a Boolean trigram query. Posting lists narrow the corpus to candidate documents, and
the regex runs only on those. A rule with no required trigrams runs on every document.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.frames import join_null_safe
from spendloom.llm.documents import select_with_doc_key, make_text_udf
from spendloom.llm.staging import materialize
from spendloom.llm.trigram_index import (
    MATCH_ALL,
    build_index,
    regex_to_query,
    search,
    trigrams_in,
)


class SecretRule(NamedTuple):
    """A regex rule whose capture `group` must match at least `least_length` characters.

    Character classes and case folding are ASCII-only.
    """

    kind: str
    pattern: str
    least_length: int = 1
    group: int = 0


# Credential assignments, cloud access key ids and long hexadecimal keys.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least_length=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of common keys and tokens.
FORMAT_RULES = (
    SecretRule("pem", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)authorization: bearer [\w.~+/=-]{16,}"),
    SecretRule("login", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)


def _verify_candidates(
    rules: Sequence[SecretRule], text: bytes, numbers: list[int]
) -> list[tuple[str, int, int]]:
    decoded_text = text.decode(errors="replace")
    spans = sorted(
        (match.start(), rule_id, match.end())
        for rule_id in numbers
        for match in re.finditer(rules[rule_id].pattern, decoded_text, re.ASCII)
        if len(match[rules[rule_id].group] or "") >= rules[rule_id].least_length
    )
    return [(rules[rule_id].kind, start, end) for start, rule_id, end in spans]


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = GENERIC_RULES + FORMAT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each row's `doc_id` and secret `spans` (kind, start, end), ordered by start and then by rule.

    Offsets are in code points and the end is exclusive. Each rule yields its leftmost non-overlapping matches. Pass a
    materialized `build_index(docs)` to try new rules on the same corpus; otherwise only the rules' trigrams are indexed.

    Null or empty texts have no spans, and long texts are not truncated. Duplicate rows and null ids are preserved.
    Other columns are ignored, and empty input produces empty output.
    """
    queries = {
        rule_id: regex_to_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    index_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    texts = select_with_doc_key(docs)
    rule_ids = F.lit(sorted(queries.keys() - index_queries.keys())).cast("array<int>")
    if index_queries:
        if index is None:
            index = build_index(
                docs, set().union(*map(trigrams_in, index_queries.values()))
            )
        texts = join_null_safe(
            texts,
            materialize(search(index, index_queries), "secret-candidates"),
            ["doc_id"],
            "left",
        )
        rule_ids = F.coalesce(F.concat("queries", rule_ids), rule_ids)
    verify_udf = make_text_udf(
        partial(_verify_candidates, tuple(rules)),
        "array<struct<kind: string, start: long, end: long>>",
    )
    return texts.select(
        "doc_id",
        verify_udf(F.when(F.size(rule_ids) > 0, F.col("text")), rule_ids).alias(
            "spans"
        ),
    )
