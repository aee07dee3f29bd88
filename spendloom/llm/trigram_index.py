"""An inverted index from byte trigrams to documents, searched with Boolean queries derived from regular expressions.

The index and the queries both lowercase A-Z, so one index supports case-sensitive and case-insensitive rules.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from functools import partial, reduce
from re import _parser as regex_syntax
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.frames import aggregate
from spendloom.llm.documents import select_with_doc_key
from spendloom.llm.word_exchange import (
    binary_parts,
    sizes_to_offsets,
    chunk_bounds_by_size,
)

_MAX_EXACT_STRINGS = 16
_BYTES_PER_SEGMENT = 2**20


class TrigramQuery(NamedTuple):
    """An AND of `terms` if `needs_all` is set, otherwise an OR. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset


MATCH_ALL = TrigramQuery(True, frozenset())


def _all_of(terms: Iterable[TrigramQuery | int]) -> TrigramQuery:
    return TrigramQuery(True, frozenset(terms) - {MATCH_ALL})


def _any_of(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(terms)
    return MATCH_ALL if MATCH_ALL in terms else TrigramQuery(False, terms)


def _as_query(known: set[bytes] | TrigramQuery) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        _all_of(int.from_bytes(text[i : i + 3]) for i in range(len(text) - 2))
        for text in known
    )


def _analyze_item(opcode: str, argument) -> set[bytes] | TrigramQuery:
    """Return the exact strings a regex node can match if there are few, otherwise a query every match satisfies."""
    if opcode == "LITERAL":
        return (
            {chr(argument).encode(errors="replace").lower()}
            if argument != 0xFFFD
            else MATCH_ALL
        )
    if opcode == "RANGE" and argument[1] - argument[0] < _MAX_EXACT_STRINGS:
        return _analyze_alternation(
            [
                _analyze_item("LITERAL", code)
                for code in range(argument[0], argument[1] + 1)
            ]
        )
    if opcode == "IN":
        return _analyze_alternation(
            [_analyze_item(kind.name, value) for kind, value in argument]
        )
    if opcode == "BRANCH":
        return _analyze_alternation(
            [_analyze_sequence(branch) for branch in argument[1]]
        )
    if opcode in ("SUBPATTERN", "ATOMIC_GROUP"):
        return _analyze_sequence(argument[-1] if opcode == "SUBPATTERN" else argument)
    if opcode in ("AT", "ASSERT", "ASSERT_NOT"):
        return {b""}
    if opcode.endswith("_REPEAT"):
        min_repeats, max_repeats, subpattern = argument
        analysis = _analyze_sequence(subpattern)
        if max_repeats == 1:
            return analysis if min_repeats else _analyze_alternation([analysis, {b""}])
        return _as_query(analysis) if min_repeats else MATCH_ALL
    return MATCH_ALL


def _analyze_alternation(
    branches: list[set[bytes] | TrigramQuery],
) -> set[bytes] | TrigramQuery:
    if not any(isinstance(branch, TrigramQuery) for branch in branches):
        exact_strings = set().union(*branches)
        if len(exact_strings) <= _MAX_EXACT_STRINGS:
            return exact_strings
    return _any_of(map(_as_query, branches))


def _analyze_sequence(items: Iterable) -> set[bytes] | TrigramQuery:
    exact_strings, required = {b""}, []
    for opcode, argument in items:
        analysis = _analyze_item(opcode.name, argument)
        if isinstance(analysis, TrigramQuery):
            exact_strings, required = {b""}, [*required, exact_strings, analysis]
        elif len(exact_strings) * len(analysis) > _MAX_EXACT_STRINGS:
            exact_strings, required = analysis, [*required, exact_strings]
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in analysis
            }
    return (
        _all_of(map(_as_query, [*required, exact_strings]))
        if required
        else exact_strings
    )


def regex_to_query(pattern: str) -> TrigramQuery:
    """Return a query that every text matching `pattern` satisfies, or `MATCH_ALL` if no trigrams are required."""
    return _as_query(_analyze_sequence(regex_syntax.parse(pattern, re.ASCII)))


def trigrams_in(term: TrigramQuery | int) -> set[int]:
    return (
        set().union(*map(trigrams_in, term.terms))
        if isinstance(term, TrigramQuery)
        else {term}
    )


def _build_postings(
    wanted: list[int] | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    is_indexed = np.full(2**24, wanted is None)
    is_indexed[wanted or []] = True
    for batch in batches:
        for start, stop in chunk_bounds_by_size(
            binary_parts(batch["text"])[1], _BYTES_PER_SEGMENT
        ):
            data, lengths = binary_parts(batch["text"][start:stop])
            lowered = np.frombuffer(data.tobytes().lower(), np.uint8).astype(np.int32)
            ends = sizes_to_offsets(lengths)[1:]
            trigrams = lowered[:-2] << 16 | lowered[1:-1] << 8 | lowered[2:]
            positions = np.flatnonzero(is_indexed[trigrams])
            rows = np.searchsorted(ends, positions, side="right")
            pairs = np.unique(
                (trigrams[positions].astype(np.int64) << 32 | rows)[
                    positions + 3 <= ends[rows]
                ]
            )
            unique_trigrams, offsets = np.unique(pairs >> 32, return_index=True)
            doc_ids = batch["doc_id"].take(start + (pairs & 0xFFFFFFFF))
            posting_lists = pa.ListArray.from_arrays(
                np.append(offsets, len(pairs)).astype(np.int32), doc_ids
            )
            yield pa.record_batch(
                {"trigram": unique_trigrams.astype(np.int32), "doc_ids": posting_lists}
            )


def build_index(docs: DataFrame, trigrams: Collection[int] | None = None) -> DataFrame:
    """Build an index of (`trigram`, `doc_ids`) rows for the given trigrams, or for all trigrams by default.

    Posting lists are split into segments that each cover about 1 MiB of text, so frequent trigrams do not produce
    oversized rows.
    """
    texts = select_with_doc_key(docs).select("doc_id", F.col("text").cast("binary"))
    trigram_filter = None if trigrams is None else sorted(trigrams)
    return texts.mapInArrow(
        partial(_build_postings, trigram_filter), "trigram int, doc_ids array<long>"
    )


def _term_to_predicate(term: TrigramQuery | int) -> Column:
    if not isinstance(term, TrigramQuery):
        return F.array_contains("trigrams", term)
    return reduce(
        operator.and_ if term.needs_all else operator.or_,
        map(_term_to_predicate, term.terms),
    )


def search(index: DataFrame, queries: Mapping[int, TrigramQuery]) -> DataFrame:
    """Return each `doc_id` that matches at least one query, with the matching query IDs in the `queries` column."""
    query_trigrams = sorted(set().union(*map(trigrams_in, queries.values())))
    postings = index.where(F.col("trigram").isin(query_trigrams)).selectExpr(
        "trigram", "explode(doc_ids) AS doc_id"
    )
    matched_ids = F.array_compact(
        F.array(
            *(
                F.when(_term_to_predicate(query), query_id)
                for query_id, query in queries.items()
            )
        )
    )
    doc_trigrams = aggregate(postings, ["doc_id"], trigrams="collect_set(trigram)")
    return doc_trigrams.select(
        "doc_id", matched_ids.cast("array<int>").alias("queries")
    ).where("size(queries) > 0")
