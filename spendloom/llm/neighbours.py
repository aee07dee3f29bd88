"""Nearest neighbour search using randomly rotated one-bit quantization (RaBitQ; Gao and Long, 2024).

Each vector is centred, normalized, randomly rotated and quantized to one sign bit per coordinate. Two scalars are
stored with the code: the distance to the centroid, and the alignment between the code and the rotated vector. These
give an unbiased estimate of any inner product, with an error bound. A vector is reranked by exact distance only if the
bound cannot exclude it from the top k. Queries and vectors are compared in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from spendloom.functions.frames import aggregate, with_columns, over, select_columns
from spendloom.llm.staging import materialize
from spendloom.llm.word_exchange import binary_array, binary_parts

MAX_DIMENSIONS = 4096
ELEMENTS_PER_BLOCK = 2**19

_ELEMENTS_PER_STEP = 2**19
_CODE_SCHEMA = (
    "vec_id long, vector array<double>, code binary, radius double, alignment double"
)
_HIT_FIELDS = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
_ROUNDING_TOLERANCE = 1e-5

# The centroid and a rotation matrix with orthonormal rows. Extra columns are equivalent to zero-padding the vectors.
Quantizer = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class VectorIndex:
    """Materialized quantization codes for `size` vectors of the same dimension."""

    codes: DataFrame
    quantizer: Broadcast
    dimensions: int
    size: int


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = select_columns(
        df, vec_id="CAST(vec_id AS long)", vector="CAST(embedding AS array<double>)"
    )
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    return vectors.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _deduplicate_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    return aggregate(
        vectors.where(f"size(vector) = {dimensions}"), ["vec_id"], vector="min(vector)"
    )


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _rotate(quantizer: Quantizer, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the centred, normalized and rotated vectors, and their distances to the centroid."""
    centroid, rotation = quantizer
    radii = np.linalg.norm(vectors - centroid, axis=1)
    return ((vectors - centroid) / np.where(radii > 0, radii, 1)[:, None]).astype(
        np.float32
    ) @ rotation, radii


def _encode(
    quantizer: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        directions, radii = _rotate(quantizer.value, _to_matrix(batch["vector"]))
        packed_bits = np.packbits(directions > 0, axis=1)
        alignments = np.abs(directions).sum(axis=1, dtype=np.float64) / math.sqrt(
            directions.shape[1]
        )
        columns = {
            "code": binary_array(
                packed_bits.ravel(), np.full(len(packed_bits), packed_bits.shape[1])
            ),
            "radius": radii,
            "alignment": np.where(alignments > 0, np.minimum(alignments, 1), 1),
        }
        yield pa.record_batch(
            {"vec_id": batch["vec_id"], "vector": batch["vector"], **columns}
        )


def build_vector_index(
    embeddings: DataFrame, min_bits: int = 256, seed: int = 0
) -> VectorIndex:
    """Build an index from the `vec_id` and `embedding` columns, centred on the mean of all valid rows.

    Rows are dropped if the id is null, if the vector is null, zero or contains a null or non-finite value, or if its
    dimension is not the most common one. Rows are deduplicated by id, keeping the smallest vector. Other columns are
    ignored, and empty input produces an empty index.
    """
    valid_df = _filter_valid_vectors(embeddings)
    dimension_counts = aggregate(
        valid_df, ["size(vector) AS length"], vectors="count(*)"
    )
    dimensions = dimension_counts.selectExpr(
        "coalesce(max_by(length, struct(vectors, length)), 1)"
    ).first()[0]
    num_bits = 64 * math.ceil(max(dimensions, min_bits) / 64)
    if num_bits > MAX_DIMENSIONS:
        raise ValueError(
            f"the rotation goes to every executor, so a code may have {MAX_DIMENSIONS} bits at most"
        )

    vectors = _deduplicate_vectors(valid_df, dimensions)
    coordinates = valid_df.where(f"size(vector) = {dimensions}").selectExpr(
        "posexplode(vector) AS (axis, x)"
    )
    centroid = np.zeros(dimensions)
    for axis, mean in aggregate(coordinates, ["axis"], mean="avg(x)").collect():
        centroid[axis] = mean
    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((num_bits, dimensions))
    )[0].T
    quantizer = embeddings.sparkSession.sparkContext.broadcast(
        (centroid, rotation.astype(np.float32))
    )
    codes = materialize(
        vectors.mapInArrow(partial(_encode, quantizer), _CODE_SCHEMA), "vector-codes"
    )
    return VectorIndex(codes, quantizer, dimensions, codes.count())


def _search_block(
    quantizer: Quantizer, k: int, confidence: float, queries: pa.Table, block: pa.Table
) -> pa.Table:
    """Return each query's `k` nearest neighbours within one block of vectors."""
    if not len(queries) or not len(block):
        return pa.schema(_HIT_FIELDS).empty_table()
    ids, radii, alignments = (
        block[name].to_numpy() for name in ("vec_id", "radius", "alignment")
    )
    vectors, (codes, _) = _to_matrix(block["vector"].combine_chunks()), binary_parts(
        block["code"].combine_chunks()
    )
    signs = np.unpackbits(codes).reshape(len(block), -1).astype(np.float32) * 2 - 1
    num_bits = signs.shape[1]
    error_bounds = (
        confidence * np.sqrt(1 - alignments**2) / alignments / math.sqrt(num_bits - 1)
        + _ROUNDING_TOLERANCE
    )

    hits = []
    for batch in queries.to_batches(max(1, _ELEMENTS_PER_STEP // len(block))):
        query_vectors = _to_matrix(batch["vector"])
        directions, query_radii = _rotate(quantizer, query_vectors)
        cosines = directions @ signs.T / (alignments * math.sqrt(num_bits))
        for query_id, query, query_radius, cosine in zip(
            batch["vec_id"].to_numpy(), query_vectors, query_radii, cosines
        ):
            min_sq_dists = (
                radii**2
                + query_radius**2
                - 2 * query_radius * radii * (cosine + error_bounds)
            )
            candidates = np.flatnonzero(ids != query_id)
            if len(candidates) > k:
                # The exact distances of the k candidates with the smallest lower bounds set the pruning threshold.
                top_k = candidates[np.argpartition(min_sq_dists[candidates], k)[:k]]
                threshold = np.square(vectors[top_k] - query).sum(axis=1).max()
                threshold = max(
                    threshold * (1 + _ROUNDING_TOLERANCE), min_sq_dists[top_k].max()
                )
                candidates = candidates[~(min_sq_dists[candidates] > threshold)]
            distances = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1))
            nearest = np.lexsort((ids[candidates], distances))[:k]
            hits.append(
                (
                    np.full(len(nearest), query_id),
                    ids[candidates[nearest]],
                    distances[nearest],
                )
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*hits)], schema=pa.schema(_HIT_FIELDS)
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 2.5,
    numbers_per_block: int = ELEMENTS_PER_BLOCK,
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each query.

    The output has `query_id`, a 1-based `rank`, `vec_id` and the exact Euclidean distance as `score`.

    Queries use the same schema and validation as the indexed rows. A query never matches its own id. Ties are broken
    by the smaller id, and all candidates are returned if there are fewer than `k`. `confidence` is the width of the
    error bound in standard deviations: at 2.5, a borderline neighbour is missed about once in 160 times.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_df = materialize(
        _deduplicate_vectors(_filter_valid_vectors(queries), index.dimensions),
        "vector-queries",
    )
    rows_per_block = max(1, numbers_per_block // max(index.dimensions, 64))
    quantizer = index.quantizer
    counts = {"query_block": query_df.count(), "vector_block": index.size}
    counts = {
        name: max(1, math.ceil(num_rows / rows_per_block))
        for name, num_rows in counts.items()
    }

    def group_by_block_pair(df: DataFrame, block_col: str, other_col: str):
        blocked_df = with_columns(
            df, **{block_col: f"int(pmod(xxhash64(vec_id), {counts[block_col]}))"}
        )
        return with_columns(
            blocked_df, **{other_col: f"explode(sequence(0, {counts[other_col] - 1}))"}
        ).groupBy(*counts)

    block_pairs = group_by_block_pair(query_df, *counts).cogroup(
        group_by_block_pair(index.codes, *reversed(counts))
    )
    hits = block_pairs.applyInArrow(
        lambda query_block, vector_block: _search_block(
            quantizer.value, k, confidence, query_block, vector_block
        ),
        "query_id long, vec_id long, score double",
    )
    ranked_df = with_columns(
        hits, rank=f"row_number() {over(['query_id'], 'score, vec_id')}"
    )
    return ranked_df.where(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")
