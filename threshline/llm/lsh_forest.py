"""MinHash signatures and an LSH forest for approximate nearest neighbour search.

Each tree is a list of all signatures sorted from a different starting offset, so signatures with a
long common prefix are adjacent. The trees are range-partitioned with the node id as the last key,
which avoids skew even when many prefixes are identical.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshline.llm.arrays import mix64, run_offsets
from threshline.llm.components import EDGES_SCHEMA
from threshline.llm.tasks import Columns, to_byte_matrix, map_batches, map_slices
from threshline.sources.scratch import Materializer

MIN_DEPTH = 5
MAX_DEPTH = 15
LEAF_SIZE = 8

_MISS_PROBABILITY = 1e-5
_MIN_TREES = 16
_STANDARD_ERRORS = 4.5
_SHINGLES_PER_CHUNK = 2**16
_SCAN_SCHEMA = f"{EDGES_SCHEMA}, crowded boolean, label binary"


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest sized to find sets with a Jaccard similarity of at least ``similarity``."""

    similarity: float

    @property
    def n_trees(self) -> int:
        """The tree count at which a pair at the threshold almost certainly collides in one tree."""
        miss_prob = max(1 - self.similarity**MIN_DEPTH, _MISS_PROBABILITY)
        return max(math.ceil(math.log(_MISS_PROBABILITY, miss_prob)), _MIN_TREES)

    @property
    def n_hashes(self) -> int:
        """The signature length, sized so that the trees' ``MIN_DEPTH`` prefixes do not overlap."""
        return self.n_trees * MIN_DEPTH

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature, one byte for each of ``n_hashes`` permutations."""
        multipliers = (
            mix64(np.arange(1, self.n_hashes + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        min_hashes = np.zeros((self.n_hashes, len(offsets) - 1), np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        for start, end in pairwise(
            run_offsets(offsets[non_empty] // _SHINGLES_PER_CHUNK)
        ):
            set_ids = non_empty[start:end]
            values = shingles[offsets[set_ids[0]] : offsets[set_ids[-1] + 1]].astype(
                np.uint32
            )
            starts = offsets[set_ids] - offsets[set_ids[0]]
            min_hashes[:, set_ids] = [
                np.minimum.reduceat(values * m, starts) for m in multipliers
            ]
        return mix64(min_hashes.T.astype(np.uint64)).astype(np.uint8, order="C")

    def neighbours(
        self, signatures_df: DataFrame, materializer: Materializer
    ) -> DataFrame:
        """Return candidate edges between ``node, signature`` rows that may meet the threshold.

        A node has fewer than ``LEAF_SIZE + 2`` candidates per tree, regardless of bucket size.
        Similar entries can sort far apart in an oversized bucket, so its edges bypass the signature
        filter, and the edges between adjacent entries make the bucket one connected component.
        """
        doubled_signature = F.concat("signature", "signature")
        labels = [
            F.concat(
                F.lit(bytes([tree])),
                F.substring(doubled_signature, tree * MIN_DEPTH + 1, MAX_DEPTH),
            )
            for tree in range(self.n_trees)
        ]
        entries_df = signatures_df.select(
            F.explode(F.array(labels)).alias("label"), "node"
        )
        scanned_df = materializer(
            _scan_partitions(entries_df.repartitionByRange("label", "node"))
        )
        # A bucket can span partitions, so rescan the few boundary entries in a single partition.
        boundary_df = _scan_partitions(
            scanned_df.filter("label IS NOT NULL")
            .select("label", "node")
            .repartition(1)
        )
        pairs_df = materializer(
            scanned_df.union(boundary_df)
            .filter("label IS NULL")
            .groupBy("node", "link")
            .agg(F.bool_or("crowded").alias("crowded"))
        )
        sparse_pairs_df = pairs_df.filter("NOT crowded")
        joined_df = sparse_pairs_df.join(signatures_df, "node").join(
            signatures_df.toDF("link", "other"), "link"
        )
        similar_df = map_slices(
            joined_df.select("node", "link", "signature", "other"),
            self._agreeing,
            EDGES_SCHEMA,
        )
        return similar_df.union(pairs_df.filter("crowded").select("node", "link"))

    def _agreeing(
        self,
        nodes: pa.Array,
        links: pa.Array,
        node_signatures: pa.Array,
        link_signatures: pa.Array,
    ) -> Columns:
        """Drop pairs whose estimated similarity is significantly below the threshold."""
        std_error = math.sqrt(self.similarity * (1 - self.similarity) / self.n_hashes)
        min_similarity = (
            self.similarity - _STANDARD_ERRORS * std_error - 1 / self.n_hashes
        )
        is_similar = (
            to_byte_matrix(node_signatures) == to_byte_matrix(link_signatures)
        ).mean(axis=1) >= min_similarity
        return nodes.filter(is_similar), links.filter(is_similar)


def find_candidate_pairs(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of candidate pairs among sorted labels (tree index, then hash values).

    An entry's leaf is its shortest prefix of at least ``MIN_DEPTH`` values that is shared by at
    most ``LEAF_SIZE`` entries, so dense regions use longer prefixes than sparse ones. Two entries
    are candidates if they are in the same leaf, or are adjacent and share ``MIN_DEPTH`` values.
    """
    differs = labels[1:] != labels[:-1]
    adjacent_lengths = (
        np.where(differs.any(axis=1), differs.argmax(axis=1), labels.shape[1]) - 1
    )
    prefix_lengths = {1: adjacent_lengths}
    for gap in range(2, LEAF_SIZE + 1):
        prefix_lengths[gap] = np.minimum(
            prefix_lengths[gap - 1][:-1], adjacent_lengths[gap - 1 :]
        )

    overflow_depths = prefix_lengths.pop(LEAF_SIZE)
    leaf_depths = np.full(len(labels), MIN_DEPTH)
    for shift in range(LEAF_SIZE + 1):
        depths_view = leaf_depths[shift : shift + len(overflow_depths)]
        np.maximum(depths_view, overflow_depths + 1, out=depths_view)

    indices_by_gap = {
        gap: np.flatnonzero(
            lengths >= (MIN_DEPTH if gap == 1 else leaf_depths[: len(lengths)])
        )
        for gap, lengths in prefix_lengths.items()
    }
    left, right = np.hstack(
        [[indices, indices + gap] for gap, indices in indices_by_gap.items()]
    )
    return left, right


def _in_oversized_bucket(labels: np.ndarray) -> np.ndarray:
    """Flag sorted labels whose bucket (tree and ``MIN_DEPTH`` prefix) exceeds ``LEAF_SIZE``."""
    bucket_sizes = np.diff(run_offsets(*labels[:, : 1 + MIN_DEPTH].T))
    return np.repeat(bucket_sizes > LEAF_SIZE, bucket_sizes)


def _scan_partitions(entries_df: DataFrame) -> DataFrame:
    """Return each partition's candidate pairs, plus its boundary entries with their labels."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        head = tail = None
        for batch in filter(len, batches):
            combined = batch if tail is None else pa.concat_batches([tail, batch])
            if head is None or len(head) < LEAF_SIZE:
                head = combined[:LEAF_SIZE]
            tail = combined[-LEAF_SIZE:]
            nodes = combined["node"].to_numpy()
            labels = to_byte_matrix(combined["label"])
            left_idx, right_idx = find_candidate_pairs(labels)
            left = nodes[left_idx]
            right = nodes[right_idx]
            is_oversized = _in_oversized_bucket(labels)[left_idx]
            yield np.maximum(left, right), np.minimum(
                left, right
            ), is_oversized, pa.nulls(len(left))
        if head is not None:
            boundary = (
                pa.Table.from_batches([head, tail])
                .group_by(["node", "label"])
                .aggregate([])
            )
            nulls = pa.nulls(len(boundary))
            yield boundary["node"].combine_chunks(), nulls, nulls, boundary[
                "label"
            ].combine_chunks()

    return map_batches(
        entries_df.sortWithinPartitions("label", "node"), scan_partition, _SCAN_SCHEMA
    )
