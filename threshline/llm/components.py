"""Distributed connected components for graphs that do not fit on one machine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshline.llm.tasks import Columns, map_batches
from threshline.sources.scratch import Materializer

EDGES_SCHEMA = "node bigint, link bigint"

_MAX_EDGES_IN_MEMORY = 1_000_000


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node of an in-memory graph with its component's minimum ID. IDs start at 0."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    chunks = [[column.to_numpy() for column in batch.columns] for batch in batches]
    endpoints = np.hstack([np.zeros((2, 0), np.int64), *chunks])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[
        find_component_roots(len(nodes), *node_indices.reshape(endpoints.shape))
    ]
    yield nodes[nodes != roots], roots[nodes != roots]


def connected_components(
    edges: DataFrame, store: Materializer, edges_in_memory: int = _MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node ID in its component.

    Each iteration contracts partitions of about ``edges_in_memory`` edges to stars, then hooks each
    node to the minimum neighbour of its minimum neighbour, until every component is a star.
    High-degree nodes do not produce oversized tasks: minima are aggregated map-side, and both joins
    have a materialized side with one row per key, so adaptive query execution can split their
    skewed partitions.
    """
    while True:
        edges = store(edges)
        n_partitions = math.ceil(edges.count() / edges_in_memory)
        if n_partitions <= 1:
            return store(
                map_batches(edges.coalesce(1), _contract_to_stars, EDGES_SCHEMA)
            ).toDF("node", "root")
        stars = store(
            map_batches(
                edges.repartitionByRange(n_partitions, "node", "link"),
                _contract_to_stars,
                EDGES_SCHEMA,
            )
        )
        roots = store(stars.groupBy("node").agg(F.min("link").alias("root")))
        edges_with_roots = stars.join(roots, "node").join(
            roots.toDF("link", "beyond"), "link", "left"
        )
        is_root_edge = F.col("link") == F.col("root")
        if edges_with_roots.filter(~is_root_edge | F.isnotnull("beyond")).isEmpty():
            return roots
        edges = edges_with_roots.select(
            F.when(is_root_edge, F.col("node")).otherwise(F.col("root")).alias("node"),
            F.coalesce("beyond", "link").alias("link"),
        )
