"""Detect benchmark contamination using weighted shingle overlap in item-sized sliding windows.

A window cannot reach the similarity threshold without at least one of an item's highest-weighted
shingles, so those serve as the item's anchors. Each document shingle is looked up once, and every
window around an anchor is scored exactly. The result is the same as a brute-force comparison of
every item with every window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshline.config import MIB
from threshline.llm.arrays import (
    find_sorted,
    group_indices,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from threshline.llm.tasks import Columns, CachedBroadcast, map_slices
from threshline.llm.words import (
    Words,
    hash_ngrams,
    extract_alphanumeric_words,
    build_shingle_sets,
)
from threshline.operators.joins import broadcast_if_small
from threshline.sources.scratch import Materializer, materialize, temporary_tables

# Normalized weights are fixed-point integers, so cumulative sums do not accumulate rounding error.
_WEIGHT_SCALE = 2**60
_SIMILARITY_DECIMALS = 12
_FILTER_SLOTS_PER_SHINGLE = 16
_MATCHES_SCHEMA = "doc_id bigint, text_hash bigint, item_id bigint, similarity double, start bigint, end bigint"


@dataclass(frozen=True)
class DecontaminationConfig:
    """Settings for matching benchmark items against documents.

    A passage no longer than the item matches if it contains at least a ``similarity`` fraction of
    the item's total shingle weight. Shingles are weighted by inverse frequency across items, so a
    shared question template contributes little. The benchmark is broadcast in shards of about
    ``index_bytes`` of text, each requiring one pass over the corpus.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    index_bytes: int = 4 * MIB


def _weights_to_similarities(scaled_weights: np.ndarray) -> np.ndarray:
    return np.round(scaled_weights / _WEIGHT_SCALE, _SIMILARITY_DECIMALS)


class _ItemIndex:
    """An in-memory search index over one shard of the benchmark."""

    def __init__(self, items: pa.Table, config: DecontaminationConfig) -> None:
        self._config = config
        self._item_ids = items["item_id"].combine_chunks()
        weighted_shingles = items["weighted"].combine_chunks()
        self._bounds = weighted_shingles.offsets.to_numpy()
        self._shingles, weights = (
            field.to_numpy() for field in weighted_shingles.values.flatten()
        )
        n_words = np.diff(
            extract_alphanumeric_words(items["text"].combine_chunks()).bounds
        )
        self._widths = n_words - config.shingle_words + 1

        self._shares = np.zeros(len(weights), np.int64)
        is_anchor = np.zeros(len(weights), bool)
        for start, end in pairwise(self._bounds):
            order = start + np.argsort(weights[start:end], kind="stable")
            self._shares[order] = weights[order] / weights[order].sum() * _WEIGHT_SCALE
            is_anchor[order] = (
                _weights_to_similarities(self._shares[order].cumsum())
                >= config.similarity
            )
        self._anchors = self._shingles[is_anchor]
        self._anchor_items = parent_indices(np.diff(self._bounds))[is_anchor]

        self._mask = 2 ** (_FILTER_SLOTS_PER_SHINGLE * len(weights)).bit_length() - 1
        self._may_be_known = np.zeros(self._mask + 1, bool)
        self._may_be_known[self._shingles & self._mask] = True

    def _hits(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, first word index and hash of each shingle that may be in an item.

        The hash filter allows a few false positives but no false negatives.
        """
        shingle_size = self._config.shingle_words
        shingles = hash_ngrams(words.hashes, shingle_size).view(np.int64)
        starts = np.flatnonzero(self._may_be_known.take(shingles & self._mask))
        rows = np.searchsorted(words.bounds, starts, "right") - 1
        in_bounds = starts + shingle_size <= words.bounds[rows + 1]
        return rows[in_bounds], starts[in_bounds], shingles[starts[in_bounds]]

    def _candidates(
        self, positions: np.ndarray, shingles: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each item with a matched anchor, and the indices of hits within a window of one."""
        order = np.argsort(shingles)
        low, high = (
            shingles[order].searchsorted(self._anchors, s) for s in ("left", "right")
        )
        matched_anchors = np.flatnonzero(high > low)
        for item, indices in group_indices(self._anchor_items[matched_anchors]):
            anchors = matched_anchors[indices]
            anchor_positions = np.sort(
                positions[
                    order[concat_ranges(low[anchors], high[anchors] - low[anchors])]
                ]
            )
            starts = positions.searchsorted(
                anchor_positions - self._widths[item], "right"
            )
            ends = positions.searchsorted(anchor_positions + self._widths[item])
            starts[1:] = np.maximum(starts[1:], ends[:-1])
            yield item, concat_ranges(starts, ends - starts)

    def _weigh(
        self, item: int, positions: np.ndarray, shingles: np.ndarray
    ) -> np.ndarray:
        """Compute the similarity between the item and the window ending at each hit.

        A shingle contributes its weight from its position until it leaves the window or recurs.
        """
        item_slice = slice(*self._bounds[item : item + 2])
        indices = find_sorted(self._shingles[item_slice], shingles)
        matched = np.argsort(indices, kind="stable")[np.count_nonzero(indices < 0) :]
        expires_at = positions[matched] + self._widths[item]
        repeated = np.flatnonzero(np.diff(indices[matched]) == 0)
        expires_at[repeated] = np.minimum(
            expires_at[repeated], positions[matched[repeated + 1]]
        )
        weights = self._shares[item_slice][indices[matched]]
        deltas = np.zeros(len(positions) + 1, np.int64)
        deltas[matched] = weights
        np.subtract.at(deltas, positions.searchsorted(expires_at), weights)
        return _weights_to_similarities(deltas[:-1].cumsum())

    def matches(
        self, doc_ids: pa.Array, text_hashes: pa.Array, texts: pa.Array
    ) -> Columns:
        """Return the best match for each item in each text, breaking ties by earliest position."""
        words = extract_alphanumeric_words(texts)
        rows, starts, shingles = self._hits(words)
        # Add padding between texts so that no window spans two of them.
        positions = starts + rows * self._widths.max()
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for item, hits in self._candidates(positions, shingles):
            scores = self._weigh(item, positions[hits], shingles[hits])
            best = np.lexsort((-scores, rows[hits]))[run_offsets(rows[hits])[:-1]]
            best = best[scores[best] >= self._config.similarity]
            results.append((np.full(len(best), item), hits[best], scores[best]))
        items, last_hits, similarities = map(np.concatenate, zip(*results))
        rows = rows[last_hits]
        first_words = np.maximum(
            starts[last_hits] - self._widths[items] + 1, words.bounds[rows]
        )
        last_words = starts[last_hits] + self._config.shingle_words - 1
        spans = np.array([words.starts[first_words], words.ends[last_words]])
        return (
            doc_ids.take(rows),
            text_hashes.take(rows),
            self._item_ids.take(items),
            similarities,
            *words.characters_before(rows, spans),
        )


def _compute_shingle_weights(
    items: DataFrame, shingle_words: int, store: Materializer
) -> DataFrame:
    """Return the shingles for each text ``key``, weighted by inverse frequency across texts."""

    def extract_shingles(keys: pa.Array, texts: pa.Array) -> Columns:
        words = extract_alphanumeric_words(texts)
        shingles, offsets = build_shingle_sets(words, shingle_words)
        rows = parent_indices(np.diff(offsets))
        has_min_words = np.diff(words.bounds)[rows] >= shingle_words
        return keys.take(rows[has_min_words]), shingles[has_min_words].view(np.int64)

    distinct_texts = items.select("key", "text").distinct()
    shingles = store(
        map_slices(distinct_texts, extract_shingles, "key bigint, shingle bigint")
    )
    weights = store(shingles.groupBy("shingle").agg((1 / F.count("*")).alias("weight")))
    weighted_shingles = F.sort_array(F.collect_list(F.struct("shingle", "weight")))
    return (
        shingles.join(weights, "shingle")
        .groupBy("key")
        .agg(weighted_shingles.alias("weighted"))
    )


def _text_hash(docs: DataFrame) -> Column:
    return F.xxhash64(docs["text"])


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Find the ``benchmark`` items (``item_id, text``) contained in each row of ``docs``.

    Returns one ``doc_id, text_hash, item_id, similarity, start, end`` row per matching pair. The
    span locates the best match in code points, with ties broken by earliest position. Matching
    ignores case, punctuation and whitespace. Null or empty texts never match, nor do items shorter
    than one shingle, which are indistinguishable from ordinary prose. Items are deduplicated, null
    IDs are passed through, and other columns are ignored.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        "item_id", "text", F.xxhash64("text").alias("key")
    ).distinct()
    texts = docs.select("doc_id", _text_hash(docs).alias("text_hash"), "text")
    shard_matches = []
    with temporary_tables(spark) as store:
        items = store(
            items.join(
                _compute_shingle_weights(items, config.shingle_words, store), "key"
            )
        )
        n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        n_shards = math.ceil(n_bytes / config.index_bytes)
        for shard_id in range(n_shards):
            shard = items.filter(
                F.pmod(F.xxhash64("item_id", "key"), F.lit(n_shards)) == shard_id
            )
            if len(table := shard.toArrow()):
                shard_matches.append(
                    _search(texts, CachedBroadcast(spark, _ItemIndex(table, config)))
                )
    return (
        reduce(DataFrame.union, shard_matches)
        if shard_matches
        else spark.createDataFrame([], _MATCHES_SCHEMA)
    )


def _search(texts: DataFrame, index: CachedBroadcast[_ItemIndex]) -> DataFrame:
    return map_slices(
        texts, lambda *columns: index.value.matches(*columns), _MATCHES_SCHEMA
    )


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Report ``contaminated``, matched ``item_ids`` and maximum ``similarity`` per ``doc_id``."""
    matches = (
        find_benchmark_items(docs, benchmark, config)
        .groupBy(F.col("doc_id").alias("found_in"))
        .agg(
            F.collect_set("item_id").alias("item_ids"),
            F.max("similarity").alias("similarity"),
        )
    )
    return (
        docs.select("doc_id")
        .distinct()
        .join(matches, F.equal_null("doc_id", "found_in"), "left")
        .select(
            "doc_id",
            F.isnotnull("similarity").alias("contaminated"),
            F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
            F.zeroifnull("similarity").alias("similarity"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Clean rows with the same ID are kept."""
    matches = find_benchmark_items(docs, benchmark, config).select(
        "doc_id", "text_hash"
    )
    matches = broadcast_if_small(materialize(matches.distinct()))
    join_condition = docs["doc_id"].eqNullSafe(matches["doc_id"]) & (
        _text_hash(docs) == matches["text_hash"]
    )
    return docs.join(matches, join_condition, "left_anti")
