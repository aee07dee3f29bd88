"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh, 2016).

Each bit position is assigned a non-zero vector of radius + 1 bits. Every non-zero vector v defines a mask of the
positions whose vector has an odd dot product with v. The vectors of `radius` differing positions cannot span the whole
space, so some v is orthogonal to all of them, and its mask excludes every differing bit. This guarantees no false
negatives within the Hamming radius.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.frames import (
    aggregate,
    with_columns,
    join_null_safe,
    select_columns,
    hint_shuffle_join,
)
from spendloom.llm.components import EDGE_SCHEMA, connected_components, compact_edges
from spendloom.llm.documents import (
    KEY,
    join_doc_results,
    select_with_doc_key,
    make_text_udf,
)
from spendloom.llm.staging import materialize, materialize_with_cleanup

FINGERPRINTS_PER_CELL = 512
MAX_HAMMING_RADIUS = 8
_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLES_PER_STEP = 2**15


def fingerprint(shingle_words: int, text: bytes) -> int:
    """Return the text's SimHash as a signed integer. A bit is set if it is set in over half of the shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def covering_masks(radius: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `radius` are equal under at least one mask."""
    if not 0 <= radius <= MAX_HAMMING_RADIUS:
        raise ValueError(
            f"each further bit doubles the tables, so the radius must be from 0 to {MAX_HAMMING_RADIUS}"
        )
    vectors = np.arange(1, 2 ** (radius + 1))
    position_vectors = np.resize(
        np.random.RandomState(_SEED).permutation(vectors), _FINGERPRINT_BITS
    )
    is_odd = np.bitwise_count(vectors[:, None] & position_vectors) % 2
    return np.packbits(is_odd, axis=1).view(np.int64).ravel().tolist()


def _build_tiles(fingerprints: DataFrame, radius: int, per_cell: int) -> DataFrame:
    """Build pairs of short fingerprint lists that together cover every candidate pair in each LSH bucket.

    Each bucket is hash-partitioned into cells, and a tile is a pair of cells from the same bucket.
    """
    with_masks = fingerprints.select(
        "fingerprint", F.explode(F.lit(covering_masks(radius))).alias("mask")
    )
    bucketed_df = select_columns(
        with_masks, "fingerprint", bucket="xxhash64(mask, fingerprint & mask)"
    )
    candidate_buckets = aggregate(bucketed_df, ["bucket"], members="count(*)").where(
        "members > 1"
    )
    cell_counts = select_columns(
        candidate_buckets, "bucket", cells=f"ceil(members / {per_cell})"
    )
    with_cell_counts = join_null_safe(
        bucketed_df, hint_shuffle_join(cell_counts), ["bucket"]
    )
    with_cell_ids = with_columns(
        with_cell_counts, cell="pmod(xxhash64(fingerprint), cells)"
    )
    replicated_df = with_columns(
        with_cell_ids, other="explode(sequence(0L, cells - 1))"
    )
    return aggregate(
        replicated_df,
        ["bucket", "least(cell, other)", "greatest(cell, other)"],
        down="collect_list(IF(cell <= other, fingerprint, NULL))",
        across="collect_list(IF(cell >= other, fingerprint, NULL))",
    ).select("down", "across")


def _find_pairs_within_radius(
    radius: int, tiles: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    def iter_arrays(column: pa.ListArray) -> Iterator[np.ndarray]:
        values = column.values.to_numpy()
        return (values[start:end] for start, end in pairwise(column.offsets.to_numpy()))

    for batch in tiles:
        for left, right in zip(
            iter_arrays(batch["down"]), iter_arrays(batch["across"])
        ):
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            left_indices, right_indices = np.nonzero(
                (distances <= radius) & (distances > 0)
            )
            if len(left_indices):
                yield np.stack([left[left_indices], right[right_indices]])


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, radius: int, per_cell: int
) -> DataFrame:
    """Return each row's `KEY`, `fingerprint` and `root`, the smallest fingerprint in its connected component."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def build_clusters() -> DataFrame:
        fingerprint_col = make_text_udf(partial(fingerprint, shingle_words), "long")(
            "text"
        ).alias("fingerprint")
        doc_fingerprints = materialize(
            select_with_doc_key(docs).select(*KEY, fingerprint_col), "fingerprints"
        )
        distinct_fingerprints = doc_fingerprints.select("fingerprint").distinct()
        tiles = _build_tiles(distinct_fingerprints, radius, per_cell)
        components = connected_components(
            tiles.mapInArrow(
                lambda batches: compact_edges(
                    _find_pairs_within_radius(radius, batches)
                ),
                EDGE_SCHEMA,
            )
        )
        joined_df = doc_fingerprints.join(
            hint_shuffle_join(components), F.expr("fingerprint = node"), "left"
        )
        return select_columns(
            joined_df, *KEY, "fingerprint", root="coalesce(parent, fingerprint)"
        )

    return materialize_with_cleanup(
        docs.sparkSession, build_clusters, "near-duplicates"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    per_cell: int = FINGERPRINTS_PER_CELL,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints within Hamming distance `radius` are connected. Only ASCII letters are lowercased. A text shorter than
    one shingle is treated as a single shingle; null or blank texts have fingerprint 0 and are clustered as usual; long
    texts are not truncated. Duplicate rows are preserved. `component_id` is null only if every id in the component is
    null. Other columns are ignored, and empty input produces empty output. `per_cell` does not affect the result.
    """
    clusters = _cluster_fingerprints(docs, shingle_words, radius, per_cell)
    labelled_df = join_null_safe(
        clusters,
        hint_shuffle_join(aggregate(clusters, ["root"], component_id="min(doc_id)")),
        ["root"],
    )
    return labelled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row with the smallest id from each of the `near_duplicate_groups`, preserving all columns."""
    clusters = _cluster_fingerprints(docs, shingle_words, radius, FINGERPRINTS_PER_CELL)
    canonical_keys = aggregate(
        clusters, ["root"], first=f"min(struct(doc_id IS NULL, {', '.join(KEY)}))"
    )
    canonical_docs, temp_col = join_doc_results(
        docs,
        hint_shuffle_join(canonical_keys.select(*(f"first.{key}" for key in KEY))),
        "inner",
    )
    # Spark applies this window limit in each task before the shuffle, so heavily duplicated rows do not cause skew.
    window = Window.partitionBy(temp_col).orderBy(F.col(temp_col).text_hash)
    return (
        canonical_docs.withColumn(temp_col, F.row_number().over(window))
        .where(F.col(temp_col) == 1)
        .drop(temp_col)
    )
