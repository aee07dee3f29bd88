"""Byte-level BPE tokenization using a global shuffle of distinct words.

Texts are split into pre-tokens with their positions. Each distinct pre-token in the corpus is BPE-encoded
exactly once, and its token IDs are joined back and ordered by position (see `word_exchange`). Decoding joins the
IDs with the vocabulary table.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.documents import select_with_doc_key
from spendloom.llm.word_exchange import (
    WORDS_PER_BLOCK,
    Page,
    Shard,
    binary_array,
    binary_parts,
    exchange_words,
    sizes_to_offsets,
)

# Pre-tokenization pattern of the public byte-level vocabularies: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_TOKENS = 1_000_000
_ID_BYTES = 4
_COMPRESSION_LEVEL = 9

Ranks = Mapping[bytes, int]


def read_ranks(
    filename: str = "byte_bpe_50k.tiktoken", directory: str | None = None
) -> dict[bytes, int]:
    """Read a file of `base64-token rank` lines. `directory` defaults to the TOKENIZER_DIR environment variable."""
    lines = (
        Path(directory or os.environ["TOKENIZER_DIR"], filename)
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in lines if line)
    }


def _validate_ranks(ranks: Ranks) -> None:
    if len(ranks) > MAX_TOKENS:
        raise ValueError(
            f"a vocabulary is sent to every executor, so it may hold {MAX_TOKENS} tokens at most"
        )
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )


def _pre_tokenize(
    pattern: str, batch: pa.RecordBatch
) -> tuple[pa.RecordBatch, pa.ListArray]:
    find_words = regex.compile(pattern).findall
    words = [
        find_words(text.decode(errors="replace"), concurrent=False)
        for text in batch["text"].to_pylist()
    ]
    return batch.select(["doc_id"]), pa.array(words, pa.list_(pa.string()))


def _encode_words(ranks: Broadcast, shard: Shard) -> pa.BinaryArray:
    # The words are already pre-tokenized, so the encoder treats each input as a single pre-token.
    encoder = tiktoken.Encoding(
        "word", pat_str=r"(?s).+", mergeable_ranks=ranks.value, special_tokens={}
    )
    ids, offsets = array("i"), [0]
    for word in shard.words.cast(pa.string()).to_numpy(zero_copy_only=False):
        ids.fromlist(encoder.encode_ordinary(word))
        offsets.append(len(ids))
    return binary_array(np.frombuffer(ids, np.uint8), np.diff(offsets) * _ID_BYTES)


def _assemble_token_ids(
    ids_of_slots: pa.BinaryArray, pages: Iterable[Page]
) -> Iterator[pa.RecordBatch]:
    for page in pages:
        data, lengths = binary_parts(ids_of_slots.take(page.slots))
        offsets = sizes_to_offsets(lengths)[sizes_to_offsets(page.sizes)] // _ID_BYTES
        yield page.keys.append_column(
            "ids",
            pa.ListArray.from_arrays(offsets.astype(np.int32), data.view(np.int32)),
        )


def encode(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    words_per_block: int = WORDS_PER_BLOCK,
) -> DataFrame:
    """Tokenize each row's full text without special tokens, returning `doc_id` and the token `ids`.

    Returns exactly one row per input row, including duplicates and rows with a null ID. Null or empty text yields
    no tokens, and invalid UTF-8 bytes are replaced with U+FFFD. Other columns are ignored.
    """
    _validate_ranks(ranks)
    texts = select_with_doc_key(docs).select("doc_id", F.col("text").cast("binary"))
    encode_fn = partial(
        _encode_words, docs.sparkSession.sparkContext.broadcast(dict(ranks))
    )
    split_fn = partial(_pre_tokenize, pattern)
    schema = "doc_id long, ids array<int>"
    return exchange_words(
        texts,
        split_fn,
        encode_fn,
        _assemble_token_ids,
        schema,
        words_per_block,
        _COMPRESSION_LEVEL,
    )


def _align_batches_to_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that no source row's tokens span batches. A non-null `head` marks the start of a source row."""
    buffer = []
    for batch in batches:
        row_starts = pc.indices_nonzero(batch["head"].is_valid())
        last_row_start = row_starts[-1].as_py() if len(row_starts) else 0
        if len(row_starts) and (buffer or last_row_start):
            yield pa.concat_batches([*buffer, batch[:last_row_start]])
            buffer = []
        buffer.append(batch[last_row_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _align_batches_to_rows(batches):
        passthrough, ids = batch["head"].drop_null().flatten()
        token_bytes = (
            batch["bytes"]
            .take(pc.index_in(ids.flatten(), batch["id"]))
            .fill_null("\ufffd".encode())
        )
        data, lengths = binary_parts(token_bytes)
        offsets = sizes_to_offsets(lengths)[
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        yield pa.record_batch(
            {"others": passthrough, "decoded": binary_array(data, np.diff(offsets))}
        )


def decode(encoded: DataFrame, ranks: Ranks, ids_col: str = "ids") -> DataFrame:
    """Replace the token IDs in `ids_col` with a binary `decoded` column, preserving all rows and other columns.

    Each row's distinct IDs are joined with the vocabulary, and the bytes are reassembled in token order. The
    vocabulary is broadcast, so a row's tokens stay contiguous without a shuffle.

    A null or empty list decodes to empty bytes, and a null or unknown ID to U+FFFD. An existing `decoded` column
    is overwritten.
    """
    _validate_ranks(ranks)
    vocab = pa.table(
        {
            "id": pa.array(ranks.values(), pa.int32()),
            "bytes": pa.array(ranks.keys(), pa.binary()),
        }
    )
    vocab_df = F.broadcast(encoded.sparkSession.createDataFrame(vocab))
    passthrough_df = encoded.drop(ids_col, "decoded")
    passthrough = (
        F.struct(passthrough_df["*"]) if passthrough_df.columns else F.lit(True)
    )
    rows = encoded.select(
        passthrough.alias("others"), F.col(ids_col).cast("array<int>").alias("ids")
    )
    tokens = rows.selectExpr(
        "struct(others, ids) AS head",
        "posexplode_outer(array_distinct(ids)) AS (number, id)",
    )
    joined = tokens.join(vocab_df, "id", "left").selectExpr(
        "IF(number > 0, NULL, head) AS head", "id", "bytes"
    )
    decoded = joined.mapInArrow(
        _decode_batches, rows.selectExpr("others", "binary(NULL) AS decoded").schema
    )
    return decoded.select(*(["others.*"] if passthrough_df.columns else []), "decoded")
