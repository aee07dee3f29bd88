from __future__ import annotations

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken

from spendloom.llm import byte_bpe, queries
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    generate_text,
    load_sample_rows,
)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


def build_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "whole",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@pytest.mark.parametrize(
    "vocabulary", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
@pytest.mark.parametrize("words_per_block", [300, 10**6])
def test_token_ids_match_tiktoken_per_document(spark, vocabulary, words_per_block):
    rng = random.Random(0)
    ranks = byte_bpe.read_ranks(vocabulary)
    alphabet = [
        *"ab Z9'\n\t .,é中😀\u00a0\u2028\x85\x1c\x1f\u0301\u180e½",
        "'s",
        "'ll",
        "  ",
        "<|endoftext|>",
    ]
    rows = [
        (doc_id, "".join(rng.choices(alphabet, k=rng.randrange(80))))
        for doc_id in range(150)
    ] + EDGE_CASE_DOCUMENTS
    encoded_rows = byte_bpe.encode(
        make_df(spark, rows), ranks, words_per_block=words_per_block
    ).collect()
    encoder = build_tiktoken_encoder(ranks)
    expected = Counter(
        (doc_id, tuple(encoder.encode_ordinary(text or ""))) for doc_id, text in rows
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in encoded_rows) == expected


def test_round_trip_preserves_long_texts_and_words(spark, ranks):
    rows = [
        (1, generate_text(4, 60_000)),
        (2, "ab" * 20_000),
        (3, " " * 30_000 + "x"),
        *EDGE_CASE_DOCUMENTS,
    ]
    decoded_rows = byte_bpe.decode(
        byte_bpe.encode(make_df(spark, rows), ranks), ranks
    ).collect()
    assert Counter(
        (row.doc_id, row.decoded.decode()) for row in decoded_rows
    ) == Counter((doc_id, text or "") for doc_id, text in rows)


def test_decode_preserves_other_columns_and_replaces_unknown_ids(spark, ranks):
    schema = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32())})
    encoded_df = make_df(
        spark, [(1, None), (2, []), (3, [ranks[b"a"], 10**7, None])], schema
    )
    decoded_df = byte_bpe.decode(encoded_df, ranks)
    expected = [(1, "extra", ""), (2, "extra", ""), (3, "extra", "a\ufffd\ufffd")]
    assert (
        sorted(
            (row.doc_id, row["head"], row.decoded.decode())
            for row in decoded_df.collect()
        )
        == expected
    )
    assert byte_bpe.decode(encoded_df.select("ids"), ranks).count() == 3


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_round_trip_handles_empty_and_null_input(spark, ranks, rows):
    decoded_rows = byte_bpe.decode(
        byte_bpe.encode(make_df(spark, rows), ranks), ranks
    ).collect()
    assert sorted(map(tuple, decoded_rows)) == [(doc_id, b"") for doc_id, _ in rows]


def test_encode_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        byte_bpe.encode(make_df(spark, []), {b"a": 0})


def test_token_round_trip_query_hashes_ids_and_decoded_bytes(spark, sample_dir, ranks):
    encoder = build_tiktoken_encoder(ranks)
    expected = set()
    for doc_id, text in load_sample_rows(sample_dir, "documents", "doc_id", "text"):
        token_ids = encoder.encode_ordinary(text)
        digests = (
            hashlib.sha256(content.encode()).hexdigest()
            for content in (" ".join(map(str, token_ids)), text)
        )
        expected.add((doc_id, len(token_ids), *digests))
    assert (
        set(map(tuple, queries.token_round_trip(spark, sample_dir).collect()))
        == expected
    )
