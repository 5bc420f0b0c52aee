"""Near-duplicate document clustering with MinHash and an LSH forest.

1. Sketch every text in one pass. Documents with identical shingle sets collapse into one node.
2. Merge LSH candidate pairs into canopies: coarse groups that contain entire clusters. If a prefix
   exceeds the leaf capacity, all of its entries go into the same canopy.
3. Shuffle only the texts in canopies, and verify their similarity on the full shingle sets.

A large canopy is hash-partitioned into blocks twice, with different seeds, which connects a large
cluster of near duplicates in linear time. Outliers (members left outside the largest cluster) are
then compared with all other members, one tile (block pair) at a time, so no match within a canopy
is missed. If that would take many tiles, members with too many unique shingles to reach the
threshold, such as templated pages, are pruned first. If many still remain, the canopy is split by
prefix filtering on the rarest shingles. Tasks return spanning edges, never all similar pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshline.llm.arrays import mix64, parent_indices, row_sums, run_offsets
from threshline.llm.components import (
    EDGES_SCHEMA,
    connected_components,
    find_component_roots,
)
from threshline.llm.lsh_forest import LSHForest
from threshline.llm.tasks import Columns, to_binary_column, map_slices, make_text_udf
from threshline.llm.words import build_shingle_sets, split_on_whitespace
from threshline.operators.joins import broadcast_if_small
from threshline.operators.summaries import total
from threshline.sources.scratch import Materializer, materialize, temporary_tables

_SKETCH = "doc_id bigint, n_shingles bigint, digest binary, signature binary"
# Minimum weight per document, however short: a block's cost is quadratic in its document count.
_LEAST_WEIGHT = 1024
_MATRIX_COLUMNS = 4096
_STRAY_BLOCKS_UNFILTERED = 8

Sizes = TypeVar("Sizes", np.ndarray, Column)


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Settings for near-duplicate detection.

    Documents match if the Jaccard similarity of their shingle sets is at least ``similarity``.
    ``block_shingles`` is the approximate number of shingles per side of a comparison task. It
    affects memory and speed, not the result.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    block_shingles: int = 2**19

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0.6 <= self.similarity <= 1:
            raise ValueError(
                "shingle_words must be positive, and similarity from 0.6 to 1"
            )

    def reached_by(self, intersection: Sizes, union: Sizes) -> Sizes:
        """Check whether ``intersection / union`` meets the threshold, using integer arithmetic."""
        threshold = Fraction(self.similarity).limit_denominator(10**6)
        return threshold.denominator * intersection >= threshold.numerator * union


def cluster_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row of ``doc_id`` and ``text``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags that
    document. Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle
    counts as one shingle; a null or blank text matches nothing. Rows that share an id form one
    graph node, but each gets an output row. A row with a null id is never matched: its
    ``component_id`` is null and it is kept. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    with temporary_tables(docs.sparkSession) as store:
        sketches = store(
            map_slices(
                texts, lambda *columns: _compute_sketches(*columns, config), _SKETCH
            )
        )
        distinct_sketches = store(
            sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
            .groupBy("digest", "n_shingles", "signature")
            .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
        )
        candidate_pairs = LSHForest(config.similarity).neighbours(
            distinct_sketches["node", "signature"], store
        )
        canopies = store(
            connected_components(candidate_pairs, store)
            .select(
                F.explode(F.array("node", "root")).alias("node"),
                F.col("root").alias("canopy"),
            )
            .distinct()
            .join(
                distinct_sketches.groupBy("node").agg(
                    F.max("n_shingles").alias("n_shingles")
                ),
                "node",
            )
        )
        members = texts.toDF("node", "text").join(broadcast_if_small(canopies), "node")
        roots = _find_verified_components(store(members.distinct()), config, store)

        duplicate_digests = distinct_sketches.filter("copies > 1").select(
            "digest", "node"
        )
        node = F.when(F.isnotnull("doc_id"), F.coalesce("node", "doc_id"))
        return materialize(
            sketches.join(duplicate_digests, "digest", "left")
            .withColumn("node", node)
            .join(roots, "node", "left")
            .select(
                "doc_id", "n_shingles", F.coalesce("root", "node").alias("component_id")
            )
            .withColumn("kept", F.equal_null("doc_id", "component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, returning its rows unchanged.

    Rows are also deduplicated on id and text, with null ids treated as equal.
    """
    duplicate_ids = materialize(
        cluster_near_duplicates(docs, config)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows"))
        .filter("NOT kept OR n_rows > 1")
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select(F.col("doc_id").alias("listed")))
        return docs.join(ids, docs["doc_id"].eqNullSafe(ids["listed"]), how)

    unique_docs = filter_by_ids(duplicate_ids, "left_anti")
    repeated_ids = duplicate_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(repeated_ids, "left_semi").dropDuplicates(["doc_id", "text"])
    )


def _compute_sketches(
    ids: pa.Array, texts: pa.Array, config: NearDuplicateConfig
) -> Columns:
    shingles, offsets = build_shingle_sets(
        split_on_whitespace(texts), config.shingle_words
    )
    digests = np.column_stack(
        [row_sums(shingles, offsets), row_sums(mix64(shingles), offsets)]
    )
    signatures = LSHForest(config.similarity).signatures(shingles, offsets)
    binary_columns = [
        to_binary_column(matrix.ravel(), np.arange(len(ids) + 1) * matrix.shape[1])
        for matrix in (digests, signatures)
    ]
    return ids, np.diff(offsets), *binary_columns


def _block_count(where: Column, config: NearDuplicateConfig) -> Column:
    weight = F.greatest("n_shingles", F.lit(_LEAST_WEIGHT))
    return F.ceil(total(weight, where) / config.block_shingles)


def _find_verified_components(
    members: DataFrame, config: NearDuplicateConfig, store: Materializer
) -> DataFrame:
    """Find the connected components within each canopy using exact Jaccard similarity."""
    block_counts = members.groupBy("canopy").agg(
        _block_count(F.lit(True), config).alias("blocks")
    )
    large_canopies = store(block_counts.filter("blocks > 1"))
    block_keys = [
        F.xxhash64(
            "canopy", F.lit(seed), F.pmod(F.xxhash64(F.lit(seed), "node"), "blocks")
        )
        for seed in range(2)
    ]
    tiles = F.when(F.isnull("blocks"), F.array("canopy")).otherwise(F.array(block_keys))
    edges = _links_within(members.join(large_canopies, "canopy", "left"), tiles, config)
    roots = connected_components(edges, store)
    if large_canopies.isEmpty():
        return roots

    candidates = store(
        members.join(large_canopies, "canopy", "left_semi")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    candidates = _flag_outliers(candidates, store)
    unresolved = store(_find_unresolved_canopies(candidates, config))
    for prune in (_filter_by_similarity_bound, _split_by_rare_shingles):
        if unresolved.filter(F.col("strays") > _STRAY_BLOCKS_UNFILTERED).isEmpty():
            break
        candidates = _flag_outliers(store(prune(candidates, config, store)), store)
        unresolved = store(_find_unresolved_canopies(candidates, config))
    if unresolved.isEmpty():
        return roots
    edges = _links_within(
        candidates.join(unresolved, "canopy"), _outlier_block_pairs(), config
    )
    return connected_components(edges.union(roots), store)


def _flag_outliers(crowds: DataFrame, store: Materializer) -> DataFrame:
    """Set the ``stray`` flag on members outside the largest cluster of their canopy."""
    cluster_sizes = crowds.groupBy("canopy", "root").count()
    largest_root = F.max(F.struct("count", "root"))["root"]
    main_clusters = broadcast_if_small(
        store(cluster_sizes.groupBy("canopy").agg(largest_root.alias("main")))
    )
    return (
        crowds.join(main_clusters, "canopy")
        .withColumn("stray", F.expr("root != main"))
        .drop("main")
    )


def _find_unresolved_canopies(
    crowds: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return the canopies that have outliers, with their outlier and main-cluster block counts."""
    outlier_blocks, main_blocks = (
        _block_count(where, config) for where in (F.col("stray"), ~F.col("stray"))
    )
    block_counts = outlier_blocks.alias("strays"), F.greatest(
        main_blocks, F.lit(1)
    ).alias("mains")
    return crowds.groupBy("canopy").agg(*block_counts).filter("strays > 0")


def _filter_by_similarity_bound(
    crowds: DataFrame, config: NearDuplicateConfig, store: Materializer
) -> DataFrame:
    """Keep members that could meet the threshold with the smallest eligible member of their canopy.

    A shingle unique to one text is in no intersection, so the number of non-unique shingles is an
    upper bound on the text's overlap with any other.
    """

    def count_shingle_frequencies(keys: pa.Array, texts: pa.Array) -> Columns:
        shingles, offsets = build_shingle_sets(
            split_on_whitespace(texts), config.shingle_words
        )
        distinct, first_indices, counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        row_indices = parent_indices(np.diff(offsets))[first_indices]
        return distinct.view(np.int64), counts, keys.take(row_indices)

    def compute_set_sizes(texts: pa.Array) -> Columns:
        return [
            np.diff(
                build_shingle_sets(split_on_whitespace(texts), config.shingle_words)[1]
            )
        ]

    keyed = crowds.withColumn("key", F.xxhash64("text"))
    unique_counts = store(
        map_slices(
            keyed.select("key", "text"),
            count_shingle_frequencies,
            "shingle bigint, n bigint, key bigint",
        )
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"), F.min("key").alias("key"))
        .filter("n = 1")
        .groupBy("key")
        .count()
    )
    size = F.col("size")
    max_overlap = F.col("size") - F.zeroifnull("count")
    with_sizes = keyed.withColumn(
        "size", make_text_udf(compute_set_sizes, "n bigint")("text")["n"]
    )
    eligible = store(
        with_sizes.join(unique_counts, "key", "left").filter(
            config.reached_by(max_overlap, size)
        )
    )
    min_sizes = store(eligible.groupBy("canopy").agg(F.min("size").alias("smallest")))
    min_union = size + F.col("smallest") - max_overlap
    return eligible.join(min_sizes, "canopy").filter(
        config.reached_by(max_overlap, min_union)
    )


def _split_by_rare_shingles(
    crowds: DataFrame, config: NearDuplicateConfig, store: Materializer
) -> DataFrame:
    """Split canopies by prefix filtering, without dropping members or separating any match.

    With shingles sorted by ascending frequency, the intersection of two texts lies entirely at or
    after their first shared shingle. For a match, that suffix must be at least a ``similarity``
    fraction of each text, so matching texts share a shingle in a short prefix. Boilerplate common
    to many members rarely sorts that early.
    """

    def explode_shingles(nodes: pa.Array, keys: pa.Array, texts: pa.Array) -> Columns:
        shingles, offsets = build_shingle_sets(
            split_on_whitespace(texts), config.shingle_words
        )
        row_indices = parent_indices(np.diff(offsets))
        return nodes.take(row_indices), keys.take(row_indices), shingles.view(np.int64)

    texts = crowds.select("node", F.xxhash64("text").alias("key"), "text")
    doc_shingles = map_slices(
        texts, explode_shingles, "node bigint, key bigint, shingle bigint"
    )
    ranked = (
        doc_shingles.join(store(doc_shingles.groupBy("shingle").count()), "shingle")
        .groupBy("node", "key")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("shingles")
        )
    )
    size = F.size("shingles").cast("bigint")
    prefix = F.filter(
        "shingles", lambda _, index: config.reached_by(size - index, size)
    )
    prefix_shingles = store(ranked.select("node", F.inline(prefix)).filter("count > 1"))
    min_nodes = store(
        prefix_shingles.groupBy("shingle").agg(F.min("node").alias("link"))
    )
    edges = prefix_shingles.join(min_nodes, "shingle").select("node", "link").distinct()
    subcanopies = broadcast_if_small(
        connected_components(edges, store).toDF("node", "canopy")
    )
    reassigned = crowds.drop("canopy").join(subcanopies, "node", "left")
    return reassigned.withColumn("canopy", F.coalesce("canopy", "node"))


def _outlier_block_pairs() -> Column:
    """Build the tile keys that pair each outlier block with every other block in its canopy."""
    is_outlier = F.col("stray")
    outlier_blocks = F.col("strays")
    main_blocks = F.col("mains")
    node_hash = F.xxhash64("node")
    block = F.when(is_outlier, F.pmod(node_hash, outlier_blocks)).otherwise(
        outlier_blocks + F.pmod(node_hash, main_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_outlier, outlier_blocks + main_blocks).otherwise(outlier_blocks) - 1,
    )
    return F.transform(
        F.array_remove(paired_blocks, block),
        lambda other: F.xxhash64(
            "canopy", F.least(block, other), F.greatest(block, other)
        ),
    )


def _links_within(
    members: DataFrame, tiles: Column, config: NearDuplicateConfig
) -> DataFrame:
    """Group members by tile and return spanning edges of its exact-similarity components."""

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        words = split_on_whitespace(tile["text"].combine_chunks())
        shingles, offsets = build_shingle_sets(words, config.shingle_words)
        sizes = np.diff(offsets)
        overlaps = compute_intersection_sizes(shingles, offsets)
        is_similar = np.tril(
            config.reached_by(overlaps, sizes[:, None] + sizes - overlaps), -1
        )
        nodes = tile["node"].to_numpy()
        roots = nodes[
            find_component_roots(len(nodes), *np.nonzero(is_similar & (overlaps > 0)))
        ]
        return pa.table({"node": nodes[nodes != roots], "link": roots[nodes != roots]})

    tile_members = members.select(F.explode(tiles).alias("tile"), "node", "text")
    return tile_members.groupBy("tile").applyInArrow(find_spanning_edges, EDGES_SCHEMA)


def compute_intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of different sets by incidence matrix products."""
    n_sets = len(offsets) - 1
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_offsets(shingles[order]))
    set_indices = parent_indices(np.diff(offsets))[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    chunks, columns = np.divmod(
        parent_indices(doc_freqs[doc_freqs > 1]), _MATRIX_COLUMNS
    )
    overlaps = np.zeros((n_sets, n_sets), np.int64)
    for start, end in pairwise(run_offsets(chunks)):
        incidence = np.zeros((n_sets, columns[end - 1] + 1), np.float32)
        incidence[set_indices[start:end], columns[start:end]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
