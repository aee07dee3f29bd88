"""Distributed connected components using alternating star operations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendloom.functions.frames import (
    aggregate,
    join_null_safe,
    select_columns,
    hint_shuffle_join,
)
from spendloom.llm.staging import materialize

EDGE_SCHEMA = "node long, parent long"
_LINKS_IN_MEMORY = 500_000


def _local_star_edges(links: np.ndarray) -> np.ndarray:
    """Compute components in memory and return an edge from each non-root node to its component's minimum node."""
    nodes, endpoints = np.unique(links, return_inverse=True)
    endpoints = endpoints.reshape(links.shape)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        endpoints = roots[endpoints]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def compact_edges(links: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Compact 2-by-n edge arrays into `EDGE_SCHEMA` batches with the same connectivity, using a bounded buffer."""
    buffer, edge_count = [], 0
    for chunk in links:
        buffer.append(chunk)
        edge_count += chunk.shape[1]
        if edge_count >= _LINKS_IN_MEMORY:
            buffer = [_local_star_edges(np.hstack(buffer))]
            edge_count = buffer[0].shape[1]
            if 2 * edge_count >= _LINKS_IN_MEMORY:
                yield pa.record_batch(list(buffer[0]), ["node", "parent"])
                buffer, edge_count = [], 0
    if edge_count:
        yield pa.record_batch(
            list(_local_star_edges(np.hstack(buffer))), ["node", "parent"]
        )


def _compact_edge_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return compact_edges(
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = links.selectExpr("stack(2, node, 1, parent, 0) AS (node, parents)")
    degrees = aggregate(endpoints, ["node"], parents="sum(parents)", links="count(*)")
    return degrees.where("parents > 0 AND links > 1").count() == 0


def _star_contraction_step(links: DataFrame) -> DataFrame:
    """Connect each node's parents to its minimum parent, then repoint every edge to its parent's minimum parent."""
    min_parents = hint_shuffle_join(aggregate(links, ["node"], smallest="min(parent)"))
    with_min_parent = join_null_safe(links, min_parents, ["node"])
    star_edges = select_columns(
        with_min_parent, child="IF(parent = smallest, node, parent)", node="smallest"
    )
    with_grandparent = join_null_safe(star_edges, min_parents, ["node"], "left")
    return with_grandparent.selectExpr("child", "coalesce(smallest, node)").toDF(
        "node", "parent"
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node to the minimum node in its component, given edges from a `node` to a smaller `parent`.

    The minimum node itself has no output row. Only aggregations and joins that can split skewed keys process
    an entire component.
    """
    links = materialize(links, "links")
    while True:
        links = materialize(
            links.mapInArrow(_compact_edge_batches, EDGE_SCHEMA), "links"
        )
        if _is_star_forest(links):
            return links
        links = materialize(_star_contraction_step(links).distinct(), "links")
