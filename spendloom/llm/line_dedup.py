"""Line deduplication using an exact set-similarity join.

Each line is represented as a set of words. A line is removed if its Jaccard similarity to any earlier line in the
corpus, removed or not, meets the threshold. Lines are ordered by `doc_id`, then by line number.

1. Count word frequencies across the corpus and sort each line's words from rarest to most frequent.
2. Deduplicate identical sets, keeping the earliest line, so exact duplicates never reach the join.
3. Generate candidates by prefix filtering: matching sets must share one of their rarest words. Apply the length,
   positional and bitmap filters, which have no false negatives, then verify candidates against the original words.
4. One match is enough, so each set first checks only its best candidate per word, within one cell (a bounded-size
   partition of a posting list). This resolves a cluster of near-duplicates in linear time. Sets that remain
   unresolved are then checked against all their candidates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.frames import (
    aggregate,
    with_columns,
    select_columns,
    union_all,
)
from spendloom.llm.documents import (
    WORD_PATTERN,
    temp_column_name,
    text_or_empty,
    split_words,
)
from spendloom.llm.prefilter import approx_semi_join
from spendloom.llm.staging import materialize, materialize_with_cleanup
from spendloom.llm.word_exchange import (
    WORDS_PER_BLOCK,
    Page,
    Shard,
    binary_array,
    binary_parts,
    exchange_words,
    sizes_to_offsets,
    chunk_bounds_by_size,
)

POSTINGS_PER_CELL = 2048

# A token is an integer id for a distinct word: capped corpus frequency in the high bits, serial number in the low bits.
_SERIAL_BITS = 40
_MAX_TOKEN_COUNT = 2**23 - 1
_TOKEN_COUNT = f"shiftright(token, {_SERIAL_BITS})"

# `line` packs a text hash (high bits) and the line number (low bits). The hash distinguishes texts sharing a `doc_id`.
_LINE_KEY = ("doc_id", "line")
_LINE_NUMBER_BITS = 32
_TOKEN_SET_SCHEMA = "doc_id long, line long, sketch binary, words_left int, prefix array<long>, digest_0 long, digest_1 long"

# A sketch holds the set metadata that the filters need. It is attached to every posting as a single binary value.
_BITMAP_WORDS = 4
_SKETCH_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("line", "<i8"),
        ("size", "<i8"),
        ("bitmap", "<u8", _BITMAP_WORDS),
    ]
)
_ENTRY_DTYPE = np.dtype(
    [
        ("bucket", "<i8"),
        ("sketch", _SKETCH_DTYPE),
        ("words_left", "<i4"),
        ("roles", "<i4"),
    ]
)
_ENTRIES_PER_SHARD = 2**16

_PAIR_KEY = (*_LINE_KEY, "earlier_doc_id", "earlier_line")
_PAIR_SCHEMA = f"{', '.join(f'{name} long' for name in _PAIR_KEY)}, has_more boolean"
_PAIRS_PER_STEP = 2**17

# Flags for an entry's role in its bucket (probe side, index side), and expressions that assign its posting list cells.
_SEARCHES, _LISTED = 1, 2
_OWN_CELL = "pmod(xxhash64(token, doc_id, line), cells)"
_EVERY_CELL = "explode(sequence(0L, cells - 1))"


def _text_id_columns() -> tuple[Column, Column]:
    """Return the document id, with nulls mapped to sort last, and the `line` key of the text's first line."""
    text_hash = F.shiftright(F.xxhash64(text_or_empty()), _LINE_NUMBER_BITS)
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)), F.shiftleft(
        text_hash, _LINE_NUMBER_BITS
    )


def _split_lines(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.ListArray]:
    """Split texts into lines and return the keys and words of the non-blank lines."""
    lines_by_doc = pc.split_pattern(batch["text"], "\n")
    row_indices = pc.list_parent_indices(lines_by_doc).to_numpy()
    line_numbers = (
        np.arange(len(row_indices)) - lines_by_doc.offsets.to_numpy()[row_indices]
    )
    keys = pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "line": batch["line"].to_numpy()[row_indices] + line_numbers,
        }
    )
    lines = pc.ascii_trim_whitespace(lines_by_doc.flatten())
    has_word = pc.not_equal(lines, "")
    return keys.filter(has_word), pc.ascii_split_whitespace(lines.filter(has_word))


def _assign_tokens(shard: Shard) -> pa.BinaryArray:
    if len(shard.words) * shard.shard_count > 2**_SERIAL_BITS:
        raise OverflowError(
            "the corpus has too many distinct words to give each its own token"
        )
    serial_numbers = np.arange(len(shard.words)) * shard.shard_count + shard.number
    tokens = np.minimum(shard.counts, _MAX_TOKEN_COUNT) << _SERIAL_BITS | serial_numbers
    return binary_array(tokens.view(np.uint8), np.full(len(tokens), tokens.itemsize))


def _splitmix64(states: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator to each element."""
    mixed = states.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ mixed >> 31).view(np.int64)


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = sizes_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def _build_token_sets(
    threshold: Fraction, values: pa.BinaryArray, pages: Iterable[Page]
) -> Iterator[pa.RecordBatch]:
    """Yield `_TOKEN_SET_SCHEMA` batches for the lines in a block."""
    tokens, rank_by_slot = np.unique(
        binary_parts(values)[0].view(np.int64), return_inverse=True
    )
    # XORing the signatures of a set's tokens gives its bitmap and a 128-bit digest.
    signatures = np.zeros((len(tokens), _BITMAP_WORDS + 2), np.int64)
    signatures[:, -2] = hashes = _splitmix64(tokens)
    signatures[:, -1] = _splitmix64(hashes)
    signatures[np.arange(len(tokens)), (hashes >> 6) % _BITMAP_WORDS] = 1 << (
        hashes & 63
    )
    first_shared_rank = np.searchsorted(tokens, 2 << _SERIAL_BITS)

    for page in pages:
        row_keys = np.arange(len(page.sizes) + 1) << 32
        sorted_keys = np.sort(
            np.repeat(row_keys[:-1], page.sizes) | rank_by_slot[page.slots]
        )
        sorted_keys = sorted_keys[np.diff(sorted_keys, prepend=-1) != 0]
        offsets = np.searchsorted(sorted_keys, row_keys)
        ranks = sorted_keys & 0xFFFFFFFF
        starts, sizes = offsets[:-1], np.diff(offsets)
        set_signatures = np.bitwise_xor.reduceat(signatures.take(ranks, axis=0), starts)
        sketches = np.column_stack(
            [
                *(page.keys[name] for name in _LINE_KEY),
                sizes,
                set_signatures[:, :_BITMAP_WORDS],
            ]
        )

        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        prefix_ends = offsets[1:] - min_overlap + 1
        # A word that occurs once in the corpus cannot match, so the prefix is indexed from the first shared word.
        prefix_starts = np.minimum(
            np.searchsorted(sorted_keys, row_keys[:-1] | first_shared_rank), prefix_ends
        )
        prefix_lengths = prefix_ends - prefix_starts
        prefixes = tokens[ranks[_concat_ranges(prefix_starts, prefix_lengths)]]
        yield pa.record_batch(
            {
                **{name: page.keys[name] for name in _LINE_KEY},
                "sketch": binary_array(
                    sketches.ravel(), np.full(len(sizes), _SKETCH_DTYPE.itemsize)
                ),
                "words_left": (offsets[1:] - prefix_starts).astype(np.int32),
                "prefix": pa.ListArray.from_arrays(
                    sizes_to_offsets(prefix_lengths).astype(np.int32), prefixes
                ),
                "digest_0": set_signatures[:, -2],
                "digest_1": set_signatures[:, -1],
            }
        )


def _distinct_token_sets(
    texts: DataFrame, threshold: Fraction, words_per_block: int
) -> DataFrame:
    """Return the earliest line for each distinct token set."""
    token_sets = exchange_words(
        texts,
        _split_lines,
        _assign_tokens,
        partial(_build_token_sets, threshold),
        _TOKEN_SET_SCHEMA,
        words_per_block,
    )
    earliest_expr = "min(struct(doc_id, line, sketch, words_left, prefix))"
    return aggregate(
        token_sets, ["digest_0", "digest_1"], earliest=earliest_expr
    ).select("earliest.*")


def _pack_entries_by_shard(
    shard_count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode each row's `buckets` into entries and pack each batch's entries into one binary payload per shard."""
    for batch in batches:
        buckets = batch["buckets"].flatten().to_numpy()
        counts = batch["buckets"].value_lengths().to_numpy()
        positions = _concat_ranges(np.zeros_like(counts), counts)
        row_indices = np.repeat(np.arange(len(batch)), counts)
        shards = _splitmix64(buckets) % shard_count
        order = np.argsort(shards)
        entries = np.empty(len(order), _ENTRY_DTYPE)
        entries["bucket"] = buckets[order]
        entries["sketch"] = (
            binary_parts(batch["sketch"])[0]
            .view(_SKETCH_DTYPE)
            .take(row_indices[order])
        )
        entries["words_left"] = (
            batch["words_left"].to_numpy()[row_indices] - positions
        )[order]
        entries["roles"] = batch["roles"].to_numpy()[row_indices[order]]
        shard_ids, shard_sizes = np.unique(shards, return_counts=True)
        payloads = binary_array(
            entries.view(np.uint8), shard_sizes * _ENTRY_DTYPE.itemsize
        )
        yield pa.record_batch(
            {"shard": shard_ids.astype(np.int32), "entries": payloads}
        )


def _filter_candidate_pairs(
    entries: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the later index, earlier index and bitmap filter margin of same-bucket pairs that pass all filters.

    Two sets match if their overlap times `overlap_weight` is at least the sum of their `scaled_sizes`.
    """
    doc_id, line, sizes, bitmap = (
        entries["sketch"][name].T.copy() for name in _SKETCH_DTYPE.names
    )
    words_left = entries["words_left"].astype(np.int64)
    roles = entries["roles"]
    overlap_weight = threshold.numerator + threshold.denominator
    scaled_sizes = threshold.numerator * sizes

    # The length filter and the smaller set's positional filter limit each entry to a contiguous range of larger sets.
    bucket_keys = np.unique(entries["bucket"], return_inverse=True)[1] << 32
    size_order = np.argsort(bucket_keys | sizes)
    max_sizes = np.clip(
        (overlap_weight * words_left - scaled_sizes) // threshold.numerator, 0, 2**31
    )
    range_ends = np.searchsorted(
        (bucket_keys | sizes)[size_order],
        (bucket_keys | max_sizes)[size_order],
        side="right",
    )
    candidate_counts = np.maximum(range_ends - np.arange(len(range_ends)) - 1, 0)

    for start, end in chunk_bounds_by_size(candidate_counts, _PAIRS_PER_STEP):
        small = np.repeat(size_order[start:end], candidate_counts[start:end])
        large = size_order[
            _concat_ranges(np.arange(start, end) + 1, candidate_counts[start:end])
        ]
        mask = (
            overlap_weight * words_left[large]
            >= scaled_sizes[small] + scaled_sizes[large]
        )
        small, large = small[mask], large[mask]
        # Each bit that differs between the bitmaps implies at least one word in the sets' symmetric difference.
        hamming_distance = sum(
            np.bitwise_count(bits[small] ^ bits[large]).astype(np.int16)
            for bits in bitmap
        )
        margin = (
            overlap_weight * (sizes[small] + sizes[large] - hamming_distance >> 1)
            - scaled_sizes[small]
            - scaled_sizes[large]
        )
        small, large, margin = (
            values[margin >= 0] for values in (small, large, margin)
        )
        for later, earlier in ((small, large), (large, small)):
            same_doc = doc_id[earlier] == doc_id[later]
            mask = np.where(
                same_doc, line[earlier] < line[later], doc_id[earlier] < doc_id[later]
            )
            mask &= (roles[later] & _SEARCHES > 0) & (roles[earlier] & _LISTED > 0)
            yield later[mask], earlier[mask], margin[mask]


def _generate_candidates(
    entries: np.ndarray, threshold: Fraction, best_only: bool
) -> Iterator[pa.RecordBatch]:
    """Yield `_PAIR_SCHEMA` batches with the candidates for each probe entry.

    With `best_only`, yield only the best candidate and set `has_more` if there are others.
    """
    candidates = _filter_candidate_pairs(entries, threshold)
    best, counts = np.zeros((2, len(entries)), np.int64)
    if best_only:
        for later, earlier, margin in candidates:
            np.maximum.at(best, later, np.minimum(margin, 2**30) << 32 | earlier)
            np.add.at(counts, later, 1)
        candidates = [(np.flatnonzero(counts), best[counts > 0] & 0xFFFFFFFF)]
    for later, earlier, *_ in candidates:
        key_columns = [
            entries["sketch"][name][indices]
            for indices in (later, earlier)
            for name in _LINE_KEY
        ]
        yield pa.record_batch(
            [*key_columns, counts[later] > 1], [*_PAIR_KEY, "has_more"]
        )


def _build_postings(token_sets: DataFrame) -> DataFrame:
    """Explode each prefix into one row per `token`. `words_left` counts the set's words from that token onward."""
    exploded = token_sets.selectExpr(
        *_LINE_KEY, "sketch", "words_left", "posexplode(prefix) AS (place, token)"
    )
    return select_columns(
        exploded, *_LINE_KEY, "sketch", "token", words_left="words_left - place"
    )


@dataclass(frozen=True)
class _PostingCells:
    """Salting for skewed posting lists: lists with more than `size` entries are split into `cells` of about that size."""

    size: int
    cut: DataFrame

    @classmethod
    def of(cls, token_sets: DataFrame, size: int) -> _PostingCells:
        posting_lists = aggregate(
            _build_postings(token_sets).where(f"{_TOKEN_COUNT} > {size}"),
            ["token"],
            cells=f"ceil(count(*) / {size})",
            earliest="min(struct(doc_id, line, sketch, words_left))",
        )
        return cls(
            size, materialize(posting_lists.where("cells > 1"), "long-posting-lists")
        )

    def common_postings(self, token_sets: DataFrame) -> DataFrame:
        """Return the postings of tokens frequent enough that their posting lists may be split."""
        return _build_postings(token_sets).where(f"{_TOKEN_COUNT} > {self.size}")

    def in_whole_lists(self, token_sets: DataFrame, roles: int) -> DataFrame:
        """Bucket the postings of rare tokens, which come first in each prefix, by token alone."""
        rare_tokens = f"filter(prefix, token -> {_TOKEN_COUNT} <= {self.size})"
        return select_columns(
            token_sets, "sketch", "words_left", buckets=rare_tokens, roles=str(roles)
        )

    def in_cells(self, postings: DataFrame, cell_expr: str, roles: int) -> DataFrame:
        """Bucket postings by token, salted with the cell given by `cell_expr`."""
        salted = with_columns(
            postings.join(self.cut.drop("earliest"), "token", "left").fillna(
                {"cells": 1}
            ),
            cell=cell_expr,
        )
        bucket_expr = f"token ^ shiftleft(cell, {_SERIAL_BITS})"
        return select_columns(
            salted,
            "sketch",
            "words_left",
            buckets=f"array({bucket_expr})",
            roles=str(roles),
        )


def _search_candidate_pairs(
    bucketed: DataFrame, entry_count: int, threshold: Fraction, best_only: bool
) -> DataFrame:
    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = np.concatenate(
            [binary_parts(batch["entries"])[0] for batch in batches]
        ).view(_ENTRY_DTYPE)
        # Sort so that a retried task breaks ties deterministically, regardless of batch arrival order.
        sorted_entries = entries.take(
            np.lexsort([entries["sketch"][name] for name in _LINE_KEY])
        )
        yield from _generate_candidates(sorted_entries, threshold, best_only)

    sharded = bucketed.mapInArrow(
        partial(_pack_entries_by_shard, entry_count // _ENTRIES_PER_SHARD + 1),
        "shard int, entries binary",
    )
    # Shards are similar in size, so round-robin assignment balances tasks better than hash partitioning.
    partition_count = int(
        bucketed.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    pairs = (
        sharded.repartitionById(partition_count, "shard")
        .groupBy("shard")
        .applyInArrow(search_shard, _PAIR_SCHEMA)
    )
    return materialize(
        aggregate(pairs, _PAIR_KEY, has_more="max(has_more)"), "line-pairs"
    )


def _find_best_candidates(
    token_sets: DataFrame, cells: _PostingCells, threshold: Fraction
) -> DataFrame:
    """Find each set's best candidates by probing only the cells it is indexed in.

    The earliest set in a split posting list is replicated to all of that list's cells.
    """
    bucketed_dfs = [
        cells.in_whole_lists(token_sets, _SEARCHES | _LISTED),
        cells.in_cells(
            cells.common_postings(token_sets), _OWN_CELL, _SEARCHES | _LISTED
        ),
        cells.in_cells(cells.cut.select("token", "earliest.*"), _EVERY_CELL, _LISTED),
    ]
    entry_count = token_sets.selectExpr("coalesce(sum(size(prefix)), 0)").first()[0]
    return _search_candidate_pairs(
        union_all(bucketed_dfs), entry_count, threshold, best_only=True
    )


def _find_all_candidates(
    lines: DataFrame, token_sets: DataFrame, cells: _PostingCells, threshold: Fraction
) -> DataFrame:
    """Find all candidates for the given lines by probing every cell of their posting lists."""
    probe_sets = approx_semi_join(token_sets, lines, "doc_id").join(
        lines.hint("shuffle_hash"), list(_LINE_KEY), "left_semi"
    )
    probe_postings = materialize(_build_postings(probe_sets), "postings")
    index_postings = cells.in_cells(
        approx_semi_join(_build_postings(token_sets), probe_postings, "token"),
        _OWN_CELL,
        _LISTED,
    )
    bucketed = materialize(
        index_postings.union(cells.in_cells(probe_postings, _EVERY_CELL, _SEARCHES)),
        "postings",
    )
    return _search_candidate_pairs(
        bucketed, bucketed.count(), threshold, best_only=False
    )


def _collect_line_numbers(lines: DataFrame) -> DataFrame:
    first_line = (
        f"shiftleft(shiftright(line, {_LINE_NUMBER_BITS}), {_LINE_NUMBER_BITS})"
    )
    numbered = select_columns(
        lines, "doc_id", number=f"int(line - {first_line})", line=first_line
    )
    return aggregate(numbered, _LINE_KEY, numbers="sort_array(collect_set(number))")


def _verify_pairs(pairs: DataFrame, texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the later line of each pair whose exact Jaccard similarity meets the threshold."""
    if pairs.isEmpty():
        return pairs.select(*_LINE_KEY)
    candidate_lines = _collect_line_numbers(
        pairs.select(*_LINE_KEY).union(pairs.select("earlier_doc_id", "earlier_line"))
    )
    candidate_texts = approx_semi_join(texts, candidate_lines, "doc_id").join(
        candidate_lines.hint("shuffle_hash"), list(_LINE_KEY)
    )
    split_texts = candidate_texts.withColumn("lines", F.split("text", "\n"))
    lines = split_texts.selectExpr(
        "doc_id", "line", "lines", "explode(numbers) AS number"
    )
    words = F.array_distinct(split_words(F.get("lines", "number")))
    line_words = lines.select(
        "doc_id", F.expr("line + number AS line"), words.alias("words")
    )
    word_sets = with_columns(materialize(line_words, "line-words"), size="size(words)")
    with_later_words = pairs.join(word_sets.alias("later"), list(_LINE_KEY))
    join_condition = "earlier.doc_id = earlier_doc_id AND earlier.line = earlier_line"
    numerator, denominator = threshold.as_integer_ratio()
    overlap = "size(array_intersect(later.words, earlier.words))"
    meets_threshold = f"{overlap} * {numerator + denominator}L >= (later.size + earlier.size) * {numerator}L"
    matched = with_later_words.join(
        word_sets.alias("earlier"),
        F.expr(f"{join_condition} AND {meets_threshold}"),
        "left_semi",
    )
    return materialize(matched.select(*_LINE_KEY).distinct(), "matched-lines")


def _find_retained_lines(
    texts: DataFrame, threshold: Fraction, postings_per_cell: int, words_per_block: int
) -> DataFrame:
    token_sets = materialize_with_cleanup(
        texts.sparkSession,
        lambda: _distinct_token_sets(texts, threshold, words_per_block),
        "line-sets",
    )
    cells = _PostingCells.of(token_sets, postings_per_cell)
    best_candidates = _find_best_candidates(token_sets, cells, threshold)
    duplicates = _verify_pairs(best_candidates, texts, threshold)

    skewed_postings = cells.common_postings(token_sets).join(
        cells.cut, "token", "left_semi"
    )
    partially_searched = aggregate(
        union_all([best_candidates.where("has_more"), skewed_postings]), _LINE_KEY
    )
    unresolved = materialize(
        partially_searched.join(duplicates, list(_LINE_KEY), "left_anti"),
        "undecided-lines",
    )
    if not unresolved.isEmpty():
        duplicates = duplicates.union(
            _verify_pairs(
                _find_all_candidates(unresolved, token_sets, cells, threshold),
                texts,
                threshold,
            )
        )
    return _collect_line_numbers(
        token_sets.join(duplicates, list(_LINE_KEY), "left_anti")
    )


def _with_deduplicated_text(
    docs: DataFrame, threshold: float, postings_per_cell: int, words_per_block: int
) -> tuple[DataFrame, str]:
    """Add a struct of deduplicated `text`, `n_lines` and `removed_lines`, and return the DataFrame and column name."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    exact_threshold, (doc_id, first_line) = (
        Fraction(threshold).limit_denominator(10**6),
        _text_id_columns(),
    )
    texts = docs.select(
        doc_id.alias("doc_id"), first_line.alias("line"), text_or_empty().alias("text")
    )
    retained_lines = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_retained_lines(
            texts, exact_threshold, postings_per_cell, words_per_block
        ),
        "kept-lines",
    )

    struct_name = temp_column_name()
    struct_col = F.col(struct_name)
    retained_structs = retained_lines.select(F.struct("*").alias(struct_name)).hint(
        "shuffle_hash"
    )
    df = docs.join(
        retained_structs,
        (doc_id == struct_col.doc_id) & (first_line == struct_col.line),
        "left",
    )
    line_numbers = F.sequence(F.lit(0), F.size(struct_col.lines) - 1)
    removed = F.filter(
        F.array_except(line_numbers, struct_col.numbers),
        lambda i: struct_col.lines[i].rlike(WORD_PATTERN),
    )
    text = F.array_join(
        F.transform(
            F.array_except(line_numbers, struct_col.removed),
            lambda i: struct_col.lines[i],
        ),
        "\n",
    )
    for fields in (
        {
            "lines": F.split(text_or_empty(), "\n"),
            "numbers": F.coalesce(struct_col.numbers, F.array()),
        },
        {"lines": struct_col.lines, "removed": removed},
        {
            "text": text,
            "n_lines": F.size(struct_col.lines).cast("long"),
            "removed_lines": struct_col.removed,
        },
    ):
        # `explode` stops the optimizer from inlining a step into the next step's lambda and recomputing it per element.
        df = df.withColumn(
            struct_name,
            F.explode(F.array(F.struct(*(v.alias(k) for k, v in fields.items())))),
        )
    return df, struct_name


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    postings_per_cell: int = POSTINGS_PER_CELL,
    words_per_block: int = WORDS_PER_BLOCK,
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, original `n_lines` and zero-based `removed_lines` indices.

    Texts are split on line feeds, and blank lines are always kept. Null text is treated as empty, and long texts and
    lines are not truncated. Null ids sort last, and different texts with the same id are ordered by hash. Duplicate
    rows are treated as one document and get the same result. Other columns are ignored, and empty input returns an
    empty DataFrame. `postings_per_cell` and `words_per_block` limit the work per task and never affect the result.
    """
    df, struct_name = _with_deduplicated_text(
        docs, threshold, postings_per_cell, words_per_block
    )
    return df.select("doc_id", f"{struct_name}.*")


def drop_duplicate_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Replace `text` with the deduplicated text from `dedup_lines`, preserving all rows and other columns."""
    df, struct_name = _with_deduplicated_text(
        docs, threshold, POSTINGS_PER_CELL, WORDS_PER_BLOCK
    )
    return df.withColumn("text", F.col(struct_name).text).drop(struct_name)
