"""Replace every word in a corpus with a value computed once per distinct word.

Shuffling one row per occurrence would move many times the size of the corpus, and the most frequent word would skew
a single task. Occurrences are therefore pre-aggregated in blocks of bounded size:

1. Each block splits its texts into words and dictionary-encodes them, recording an index (slot) for every position.
   Blocks are materialized, so all later steps and their retries see the same encoding.
2. Each block's distinct words are hash-partitioned into shards. A word is shuffled once per block, regardless of
   its frequency.
3. Each shard resolves its distinct words once, with access to their corpus-wide counts.
4. The resolved values are joined back to their blocks, where the slots restore the original word order.

The numbers of blocks and shards both grow with the corpus, so all-to-all messaging would grow quadratically.
Step 2 therefore uses tree aggregation: a sender partitions its words into at most roughly `FAN_OUT` messages, and
relays merge the messages for one hash range and split them into narrower ranges. This also prevents a single task
from receiving the most frequent word once per block.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from spendloom.functions.frames import aggregate, with_columns
from spendloom.llm.staging import materialize

WORDS_PER_BLOCK = 8_000_000
WORDS_PER_SHARD = 250_000
FAN_OUT = 1024
_BYTES_PER_PAGE = 2**20
_SHORT_SLOT_LIMIT = 255
_RELAYS_PER_FILE = 8

_PAGE_TYPE = pa.struct(
    dict.fromkeys(["keys", "sizes", "short_slots", "long_slots"], pa.binary())
)
_BLOCK_SCHEMA = pa.schema(
    dict.fromkeys(["block", "data", "lengths", "counts"], pa.binary())
    | {"word_count": pa.int64(), "pages": pa.list_(_PAGE_TYPE)}
)
_MESSAGE_SCHEMA = "block binary, shard long, data binary, lengths binary"
# A relay sends requests like a block. Instead of pages, it stores the indices (`places`) of each sender's words.
_SENDER_TYPE = pa.struct(
    {"block": pa.binary(), "shard": pa.int64(), "places": pa.binary()}
)
_RELAY_SCHEMA = _BLOCK_SCHEMA.set(
    _BLOCK_SCHEMA.get_field_index("pages"), pa.field("senders", pa.list_(_SENDER_TYPE))
)


class Page(NamedTuple):
    """A batch of concatenated word sequences within a block, with each word encoded as its dictionary slot."""

    keys: pa.RecordBatch
    sizes: np.ndarray
    slots: np.ndarray


class Shard(NamedTuple):
    """A disjoint partition of the distinct words, with corpus-wide counts. Word order is stable across retries."""

    number: int
    shard_count: int
    words: pa.BinaryArray
    counts: np.ndarray


SplitFn = Callable[[pa.RecordBatch], tuple[pa.RecordBatch, pa.ListArray]]
ResolveFn = Callable[[Shard], pa.BinaryArray]
AssembleFn = Callable[[pa.BinaryArray, Iterable[Page]], Iterable[pa.RecordBatch]]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def equal_run_bounds(labels: np.ndarray) -> Iterable[tuple[int, int]]:
    """Return the (start, stop) bounds of each run of equal labels."""
    return pairwise(
        [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
        if len(labels)
        else []
    )


def chunk_bounds_by_size(sizes: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Return the (start, stop) bounds of consecutive chunks. A chunk exceeds `limit` by at most its last item."""
    return equal_run_bounds(sizes_to_offsets(sizes)[:-1] // limit)


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Split the bytes of `data` into a binary array with the given value lengths."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def binary_parts(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `values` and the length of each value."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


def _pack(numbers: np.ndarray, level: int, kind: type = np.int32) -> bytes:
    """Split numbers into byte planes (all first bytes, then all second bytes, and so on) and compress them."""
    planes = (
        np.ascontiguousarray(numbers, kind)
        .view(np.uint8)
        .reshape(-1, np.dtype(kind).itemsize)
        .T
    )
    stream = zstandard.ZstdCompressor(level).compressobj(planes.size)
    parts = [
        stream.compress(plane.copy()) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*parts, stream.flush()])


def _unpack(packed: bytes, kind: type = np.int32) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        np.dtype(kind).itemsize, -1
    )
    return np.stack(list(planes), axis=1).view(kind).ravel()


def _pack_values(values: pa.BinaryArray, level: int) -> dict[str, bytes]:
    data, lengths = binary_parts(values)
    return {"data": _pack(data, level, np.uint8), "lengths": _pack(lengths, level)}


def _unpack_values(parcel: dict) -> pa.BinaryArray:
    return binary_array(_unpack(parcel["data"], np.uint8), _unpack(parcel["lengths"]))


def _pack_page(page: Page, level: int) -> dict[str, bytes]:
    keys = pa.BufferOutputStream()
    with pa.ipc.new_stream(keys, page.keys.schema) as writer:
        writer.write_batch(page.keys)
    return {
        "keys": zstandard.compress(keys.getvalue(), level),
        "sizes": _pack(page.sizes, level),
        "short_slots": _pack(
            np.minimum(page.slots, _SHORT_SLOT_LIMIT), level, np.uint8
        ),
        "long_slots": _pack(
            page.slots.compress(page.slots >= _SHORT_SLOT_LIMIT), level
        ),
    }


def _unpack_page(packed: dict) -> Page:
    slots = _unpack(packed["short_slots"], np.uint8).astype(np.int32)
    slots[np.flatnonzero(slots == _SHORT_SLOT_LIMIT)] = _unpack(packed["long_slots"])
    keys = pa.ipc.open_stream(zstandard.decompress(packed["keys"])).read_next_batch()
    return Page(keys, _unpack(packed["sizes"]), slots)


def _hash_words(words: pa.BinaryArray) -> np.ndarray:
    chunks = (
        words[start : start + 2**14].to_numpy(False)
        for start in range(0, len(words), 2**14)
    )
    return np.fromiter(
        map(xxhash.xxh32_intdigest, chain.from_iterable(chunks)), np.int64, len(words)
    )


def _order_by_frequency(counts: np.ndarray) -> np.ndarray:
    """Return word indices by descending count. Slots are assigned in this order because small numbers compress best."""
    return np.argsort(-counts, kind="stable")


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield large rows one at a time, releasing unused memory after each because workers are reused across tasks."""
    for batch in batches:
        for row_index in range(len(batch)):
            yield batch.slice(row_index, 1).to_pylist()[0]
            pa.default_memory_pool().release_unused()


def _build_sender_row(words: pa.BinaryArray, counts: np.ndarray, level: int) -> dict:
    """Build the columns shared by block and relay rows."""
    row = {
        "block": uuid.uuid4().bytes,
        "word_count": len(words),
        "counts": _pack(counts, level, np.int64),
    }
    return row | _pack_values(words, level)


def _unpack_counts(row: dict) -> np.ndarray:
    return _unpack(row["counts"], np.int64)


def _build_block(
    pages: list[Page], page_dictionaries: list[pa.Array], level: int
) -> pa.RecordBatch:
    """Merge separately dictionary-encoded pages into one `_BLOCK_SCHEMA` row. Words are sorted by hash for sharding."""
    encoded = pa.chunked_array(page_dictionaries).dictionary_encode().combine_chunks()
    words = encoded.dictionary.cast(pa.binary())
    word_ids = np.split(
        encoded.indices.to_numpy(), np.cumsum(list(map(len, page_dictionaries)))[:-1]
    )
    counts = np.zeros(len(words), np.int64)
    for page, ids in zip(pages, word_ids):
        counts[ids] += np.bincount(page.slots, minlength=len(ids))

    hash_order = np.argsort(_hash_words(words))
    id_to_slot = np.empty(len(words), np.int32)
    id_to_slot[hash_order[_order_by_frequency(counts[hash_order])]] = np.arange(
        len(words)
    )
    remapped = (
        page._replace(slots=id_to_slot[ids].take(page.slots))
        for page, ids in zip(pages, word_ids)
    )
    row = _build_sender_row(words.take(hash_order), counts[hash_order], level)
    return pa.RecordBatch.from_pylist(
        [row | {"pages": [_pack_page(page, level) for page in remapped]}], _BLOCK_SCHEMA
    )


def _build_blocks(
    split: SplitFn, size: int, level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = []
    page_dictionaries = []
    buffered_size = 0
    for batch in batches:
        for start, stop in chunk_bounds_by_size(
            binary_parts(batch["text"])[1], min(_BYTES_PER_PAGE, size)
        ):
            keys, words = split(batch[start:stop])
            encoded = words.flatten().dictionary_encode()
            # Copy the keys so they do not keep the source batch's text in memory.
            pages.append(
                Page(
                    pa.concat_batches([keys]),
                    words.value_lengths().to_numpy(),
                    encoded.indices.to_numpy(),
                )
            )
            page_dictionaries.append(encoded.dictionary)
            buffered_size += len(encoded) + len(words)
            if buffered_size >= size:
                yield _build_block(pages, page_dictionaries, level)
                pages = []
                page_dictionaries = []
                buffered_size = 0
    if buffered_size:
        yield _build_block(pages, page_dictionaries, level)
    del pages, page_dictionaries
    pa.default_memory_pool().release_unused()


def _build_shard_requests(
    shard_count: int, level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        words, counts = _unpack_values(row), _unpack_counts(row)
        shard_ids = _hash_words(words) * shard_count >> 32
        messages = [
            {"block": row["block"], "shard": int(shard_ids[start])}
            | _pack_values(words[start:stop], level)
            | {"counts": _pack(counts[start:stop], level, np.int64)}
            for start, stop in equal_run_bounds(shard_ids)
        ]
        if messages:
            yield pa.RecordBatch.from_pylist(messages)


def _merge_word_counts(
    messages: list[dict],
) -> tuple[pa.BinaryArray, np.ndarray, list[np.ndarray]]:
    """Return the distinct words across messages, their summed counts, and each message's indices into those words."""
    requested_words = [_unpack_values(message) for message in messages]
    encoded = pa.concat_arrays(requested_words).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    counts = np.bincount(
        word_ids, np.concatenate([_unpack_counts(message) for message in messages])
    )
    return (
        encoded.dictionary,
        counts.astype(np.int64),
        np.split(word_ids, np.cumsum(list(map(len, requested_words)))[:-1]),
    )


def _routing_key(parcel: dict) -> dict:
    return {"block": parcel["block"], "shard": parcel["shard"]}


def _resolve_shard(
    resolve: ResolveFn, shard_count: int, level: int, requests: pa.Table
) -> pa.Table:
    messages = requests.sort_by("block").to_pylist()
    words, counts, word_ids = _merge_word_counts(messages)
    values = resolve(Shard(messages[0]["shard"], shard_count, words, counts))
    return pa.Table.from_pylist(
        [
            _routing_key(message) | _pack_values(values.take(ids), level)
            for message, ids in zip(messages, word_ids)
        ]
    )


def _build_relay(level: int, requests: pa.Table) -> pa.Table:
    messages = requests.to_pylist()
    words, counts, word_ids = _merge_word_counts(messages)
    hash_order = np.argsort(_hash_words(words))
    positions = np.argsort(hash_order)
    senders = [
        _routing_key(message) | {"places": _pack(positions[ids], level)}
        for message, ids in zip(messages, word_ids)
    ]
    row = _build_sender_row(words.take(hash_order), counts[hash_order], level)
    return pa.Table.from_pylist([row | {"senders": senders}], _RELAY_SCHEMA)


def _unpack_responses(row: dict) -> pa.BinaryArray:
    """Return the resolved values for a sender's words, in hash order."""
    return pa.concat_arrays(
        [pa.array([], pa.binary()), *map(_unpack_values, row["answers"] or [])]
    )


def _forward_relay_responses(
    level: int, relays: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(relays):
        values = _unpack_responses(row)
        yield pa.RecordBatch.from_pylist(
            [
                _routing_key(sender)
                | _pack_values(values.take(_unpack(sender["places"])), level)
                for sender in row["senders"]
            ]
        )


def _resolve_words(
    senders: DataFrame,
    resolve: ResolveFn,
    words_per_shard: int,
    level: int,
    max_ranges: int,
) -> DataFrame:
    """Return the `answers` for each materialized block or relay, using at most `max_ranges` hash ranges in this step."""
    total_words = senders.selectExpr("coalesce(sum(word_count), 0)").first()[0]
    shard_count = max(1, math.ceil(total_words / words_per_shard))
    range_count = min(shard_count, max_ranges)
    words = senders.select("block", "data", "lengths", "counts")
    requests = words.mapInArrow(
        partial(_build_shard_requests, range_count, level),
        f"{_MESSAGE_SCHEMA}, counts binary",
    )
    if range_count == shard_count:
        shards = requests.groupBy("shard")
        responses = shards.applyInArrow(
            lambda group: _resolve_shard(resolve, shard_count, level, group),
            _MESSAGE_SCHEMA,
        )
    else:
        salt = f"pmod(xxhash64(block), {math.ceil(shard_count / range_count)})"
        salted_groups = with_columns(requests, pool=salt).groupBy("shard", "pool")
        merged = salted_groups.applyInArrow(
            lambda group: _build_relay(level, group), from_arrow_schema(_RELAY_SCHEMA)
        )
        relays = materialize(
            merged,
            "word-relays",
            compression="none",
            maxRecordsPerFile=_RELAYS_PER_FILE,
        )
        relay_responses = _resolve_words(
            relays, resolve, words_per_shard, level, range_count * FAN_OUT
        )
        joined = relays.select("block", "senders").join(
            relay_responses.hint("merge"), "block"
        )
        responses = joined.mapInArrow(
            partial(_forward_relay_responses, level), _MESSAGE_SCHEMA
        )
    return aggregate(
        responses,
        ["block"],
        answers="sort_array(collect_list(struct(shard, data, lengths)))",
    )


def _reassemble(
    assemble: AssembleFn, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        values = _unpack_responses(row).take(_order_by_frequency(_unpack_counts(row)))
        yield from assemble(values, map(_unpack_page, row["pages"]))


def exchange_words(
    texts: DataFrame,
    split: SplitFn,
    resolve: ResolveFn,
    assemble: AssembleFn,
    schema: str,
    words_per_block: int = WORDS_PER_BLOCK,
    level: int = 1,
) -> DataFrame:
    """Run the exchange on a DataFrame with a non-null `text` column, compressing at the given zstandard `level`.

    `split` converts rows into word sequences and returns their keys and words. `resolve` returns one value per word
    in a shard. `assemble` converts a block's values (indexed by slot) and its pages into rows matching `schema`.
    """
    encoded = texts.mapInArrow(
        partial(_build_blocks, split, words_per_block, level),
        from_arrow_schema(_BLOCK_SCHEMA),
    )
    blocks = materialize(
        encoded, "word-blocks", compression="none", maxRecordsPerFile=1
    )
    responses = _resolve_words(
        blocks, resolve, min(WORDS_PER_SHARD, words_per_block), level, FAN_OUT
    )
    joined = blocks.select("block", "counts", "pages").join(
        responses.hint("merge"), "block", "left"
    )
    return joined.mapInArrow(partial(_reassemble, assemble), schema)
