"""Exact top-k search by integer inner product, score-at-a-time over an impact-ordered index.

Each index shard has one posting segment per dimension and quantized impact. A search adds whole
segments to its accumulators in descending impact order. The unprocessed residual of a vector has a
known norm, so the Cauchy-Schwarz inequality bounds the gap between its accumulator and its true
score. A query terminates early once that bound prunes all but a few top-k candidates, which are
then rescored exactly.

Query blocks and shards are cogrouped on a grid, so neither side has to be broadcast or fully loaded
by a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from threshline.llm.arrays import parent_indices, concat_ranges, run_offsets
from threshline.llm.shared_files import serialize_arrays, deserialize_arrays
from threshline.sources.scratch import materialize

_IMPACT_LEVELS = 63
_MAX_SQUARED_NORM = 2.0**62
_QUERY_BATCH_SIZE = 128
_RESCORE_CANDIDATES_PER_RESULT = 12
_RESCORE_BATCH_SIZE = 2**20
_SHARDS_PER_CELL = 32
_CELLS_PER_CORE = 2
_MAX_TASKS = 2**17
_NO_SCORE = np.iinfo(np.int64).min
_HITS_SCHEMA = "query_id bigint, id bigint, score bigint"

Stage = tuple[range, np.ndarray]


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is non-finite or overflows."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(vector, quantize_component)


class ImpactShard(NamedTuple):
    """An index shard: vectors and their posting segments, sorted by descending absolute impact."""

    ids: np.ndarray
    components: np.ndarray
    dimensions: np.ndarray
    impacts: np.ndarray
    bounds: np.ndarray
    postings: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> ImpactShard:
        """Index a matrix of vectors. Impacts are components rounded towards 0 to a common step."""
        step = max(-(-int(np.abs(vectors).max(initial=0)) // _IMPACT_LEVELS), 1)
        quantized = np.sign(vectors) * (np.abs(vectors) // step * step)
        dimensions, rows = np.nonzero(quantized.T)
        impacts = quantized[rows, dimensions]
        levels = (2 * np.abs(impacts // step) + (impacts > 0)).astype(np.int8)
        order = np.argsort(-levels, kind="stable")
        offsets = run_offsets(impacts[order], dimensions[order])
        starts = order[offsets[:-1]]
        postings = rows[order].astype(np.int32)
        return cls(
            ids, vectors.ravel(), dimensions[starts], impacts[starts], offsets, postings
        )

    @property
    def vectors(self) -> np.ndarray:
        """The exact vectors, one per row."""
        return self.components.reshape(len(self.ids), -1)

    def stages(self) -> Iterator[Stage]:
        """Yield the segment range before each pruning check and the residual norms after it."""
        residuals = self.vectors.astype(np.float64)
        stage_start = 0
        threshold = np.square(residuals).sum() / 64
        for start, end in pairwise(run_offsets(np.abs(self.impacts))):
            sizes = np.diff(self.bounds[start : end + 1])
            rows = self.postings[self.bounds[start] : self.bounds[end]]
            columns = self.dimensions[start:end].repeat(sizes)
            residuals[rows, columns] -= self.impacts[start:end].repeat(sizes)
            squared_norms = np.einsum("ij,ij->i", residuals, residuals)
            if squared_norms.sum() <= threshold and end < len(self.impacts):
                yield range(stage_start, end), np.sqrt(squared_norms)
                stage_start = end
                threshold = squared_norms.sum() / 4
        yield range(stage_start, len(self.impacts)), np.linalg.norm(residuals, axis=1)

    def possible_members(
        self, queries: np.ndarray, k: int, thresholds: np.ndarray, stages: list[Stage]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, row) candidates covering all top-k hits that meet the query's threshold."""
        norms = np.linalg.norm(queries, axis=1)
        score_bound = (
            norms.max() * np.abs(self.components).max() * math.sqrt(queries.shape[1])
        )
        weights = queries.T.astype(
            np.int32 if score_bound < 2**30 else np.int64, order="C"
        )
        acc = np.zeros((len(self.ids), len(queries)), weights.dtype)
        active = np.arange(len(queries))
        thresholds = thresholds.copy()
        for segments, residual_norms in stages:
            for segment in segments:
                rows = self.postings[self.bounds[segment] : self.bounds[segment + 1]]
                acc[rows] += weights[self.dimensions[segment]] * int(
                    self.impacts[segment]
                )
            partial_scores = np.ascontiguousarray(acc.T)
            if len(self.ids) >= k:
                top_rows = np.argpartition(partial_scores, -k, axis=1)[:, -k:]
                exact_scores = np.einsum(
                    "qkd,qd->qk", self.vectors[top_rows], queries[active]
                )
                thresholds[active] = np.maximum(
                    thresholds[active], exact_scores.min(axis=1)
                )
            # The margin allows for floating-point error in the bound itself.
            cutoffs = thresholds[active] - 1e-9 * (score_bound + 1)
            is_candidate = (
                partial_scores + np.outer(norms[active], residual_norms)
                >= cutoffs[:, None]
            )
            is_done = is_candidate.sum(axis=1) <= _RESCORE_CANDIDATES_PER_RESULT * k
            is_done |= segments.stop == len(self.impacts)
            query_indices, rows = np.nonzero(is_candidate[is_done])
            yield active[is_done][query_indices], rows
            if is_done.all():
                return
            active = active[~is_done]
            weights = weights.compress(~is_done, axis=1)
            acc = acc.compress(~is_done, axis=1)


class _TopKCollector:
    """Tracks the running top k ids per query, breaking ties by the smaller id."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.scores = np.full((n_queries, k), _NO_SCORE)
        self.ids = np.zeros((n_queries, k), np.int64)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge the exact scores of (query, id) pairs into the top k."""
        affected = np.unique(query_indices)
        k = self.ids.shape[1]
        query_indices = np.concatenate([query_indices, affected.repeat(k)])
        ids = np.concatenate([ids, self.ids[affected].ravel()])
        scores = np.concatenate([scores, self.scores[affected].ravel()])
        order = np.lexsort((ids, ~scores, query_indices))
        top_indices = order[run_offsets(query_indices[order])[:-1, None] + np.arange(k)]
        self.ids[affected], self.scores[affected] = (
            ids[top_indices],
            scores[top_indices],
        )


def _search_cell(shard_table: pa.Table, query_table: pa.Table, k: int) -> pa.Table:
    """Search a cell's shards sequentially, pruning with the scores from earlier shards."""
    collector = _TopKCollector(len(query_table), k)
    for serialized in shard_table["shard"] if len(query_table) else []:
        shard = ImpactShard(*deserialize_arrays(serialized.as_buffer()))
        stages = list(shard.stages())
        width = shard.vectors.shape[1]
        queries = _to_matrix(query_table["vector"], width)
        step = max(_RESCORE_BATCH_SIZE // width, 1)
        for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(offset, offset + _QUERY_BATCH_SIZE)
            thresholds = collector.scores[batch, -1]
            for indices, rows in shard.possible_members(
                queries[batch], k, thresholds, stages
            ):
                for start in range(0, len(rows), step):
                    query_rows = offset + indices[start : start + step]
                    shard_rows = rows[start : start + step]
                    scores = np.einsum(
                        "ij,ij->i", queries[query_rows], shard.vectors[shard_rows]
                    )
                    collector.offer(query_rows, shard.ids[shard_rows], scores)
    is_hit = collector.scores != _NO_SCORE
    query_ids = query_table["id"].to_numpy()[is_hit.nonzero()[0]]
    ids = collector.ids[is_hit]
    scores = collector.scores[is_hit]
    return pa.table({"query_id": query_ids, "id": ids, "score": scores})


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to a common width."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=width or 1)), np.int64)
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = (
        lists.flatten().to_numpy()
    )
    return matrix[:, :width]


def _assign_blocks(
    vectors_df: DataFrame, block_components: int
) -> tuple[DataFrame, int]:
    """Return the valid vectors, deduplicated by id and given a ``block``, and the block count."""
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = vectors_df.filter(F.isnotnull("id") & (squared_norm < _MAX_SQUARED_NORM))
    n_components = valid_df.agg(F.sum(F.size("vector") + 1)).first()[0] or 1
    n_blocks = math.ceil(n_components / block_components)
    deduped_df = valid_df.groupBy(F.col("id").cast("bigint").alias("id")).agg(
        F.max("vector").alias("vector")
    )
    return (
        deduped_df.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks))),
        n_blocks,
    )


def build_impact_index(
    vectors_df: DataFrame, shard_components: int = 2**19
) -> DataFrame:
    """Build an index with one shard per row from the ``id`` and integer ``vector`` columns.

    A row is dropped if its id, its vector or a component is null, or if its norm is 2**31 or more,
    which could overflow the scores. Duplicate ids are deduplicated by keeping the greatest vector.
    Shorter vectors are zero-padded, and other columns are ignored.
    """

    def build_shard(group: pa.Table) -> pa.Table:
        shard = ImpactShard.build(group["id"].to_numpy(), _to_matrix(group["vector"]))
        return pa.table(
            {"number": group["block"][:1], "shard": [serialize_arrays(shard)]}
        )

    blocks_df, _ = _assign_blocks(vectors_df, shard_components)
    return materialize(
        blocks_df.groupBy("block").applyInArrow(
            build_shard, "number bigint, shard binary"
        )
    )


def top_k(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_components: int = 2**19,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id, rank, id, score``.

    Queries follow the schema and validation rules of :func:`build_impact_index`. Ranks start at 1
    and ties go to the smaller id. A query returns fewer than ``k`` rows only if the index has too
    few vectors.
    """
    spark = index_df.sparkSession
    queries_df, n_blocks = _assign_blocks(queries_df, block_components)
    n_shards = max(index_df.count(), 1)
    min_stripes = math.ceil(
        _CELLS_PER_CORE * spark.sparkContext.defaultParallelism / n_blocks
    )
    n_stripes = min(max(math.ceil(n_shards / _SHARDS_PER_CELL), min_stripes), n_shards)

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1)))

    def group_by_cell(df: DataFrame) -> GroupedData:
        """Group by grid cell. Cells are small but CPU-heavy, so partition them round-robin."""
        n_tasks = min(n_stripes * n_blocks, _MAX_TASKS)
        task_id = ((F.col("stripe") * n_blocks + F.col("block")) % n_tasks).cast("int")
        partitioned_df = df.withColumn("task", task_id).repartitionById(n_tasks, "task")
        return partitioned_df.groupBy("task", "stripe", "block")

    striped_df = index_df.withColumn("stripe", F.col("number") % n_stripes)
    shard_groups = group_by_cell(
        striped_df.withColumn("block", explode_range(n_blocks))
    )
    query_groups = group_by_cell(
        queries_df.withColumn("stripe", explode_range(n_stripes))
    )
    hits_df = shard_groups.cogroup(query_groups).applyInArrow(
        lambda left, right: _search_cell(left, right, k + exclude_self), _HITS_SCHEMA
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        (hits_df.filter("id != query_id") if exclude_self else hits_df)
        .select(
            "query_id", F.row_number().over(rank_window).alias("rank"), "id", "score"
        )
        .filter(F.col("rank") <= k)
    )
