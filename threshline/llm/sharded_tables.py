"""Lookup tables that are aggregated with Spark, stored as one file per shard, and joined to blocks.

A block is a list of arrays representing a slice of documents. Keys are shuffled between blocks and
shards as compressed arrays, with one row per (block, shard) pair, which is several times smaller
than one row per key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache, reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshline.llm.arrays import (
    lengths_to_offsets,
    group_indices,
    downcast_unsigned,
    row_sums,
    run_offsets,
)
from threshline.llm.shared_files import (
    read_buffer,
    serialize_arrays,
    deserialize_arrays,
    writing,
)
from threshline.llm.tasks import Columns, map_batches
from threshline.sources.scratch import (
    Materializer,
    temporary_shuffles,
    temporary_tables,
)

Arrays = list[np.ndarray]
Batches = Iterator[pa.RecordBatch]

_KEYS_BEFORE_MERGING = 2**21
_KEYS_PER_BUNDLE = 2**18
_BLOCKS_PER_TASK = 4
# Each wave of the join rereads the table, so the number of waves must not grow with the input.
_MAX_WAVES = 6
_NO_SHARD = -1
# One row group per block lets readers load one block at a time and skip blocks from other waves.
_ROW_GROUP_PER_BLOCK = {
    "parquet.block.row.count.limit": "1",
    "parquet.column.statistics.enabled#arrays": "false",
    "parquet.enable.dictionary": "false",
    "compression": "none",
}


class BlockSource(NamedTuple):
    """A DataFrame and the function that tasks use to read its rows as blocks."""

    rows: DataFrame
    read: Callable[[Batches], Iterator[Arrays]]


@dataclass(frozen=True)
class ShardedTable:
    """A hash-partitioned lookup table: its location and its key, hash and reader functions."""

    prefix: str
    n_shards: int
    keys_of: Callable[[Arrays], Arrays]
    hash_of: Callable[[Arrays], np.ndarray]
    reader: Callable[[Arrays], Callable[[Arrays], Arrays]]

    def by_shard(self, keys: Arrays) -> Iterator[tuple[int, np.ndarray]]:
        """Hash-partition the keys, yielding each non-empty shard with the indices of its keys."""
        return group_indices(self.hash_of(keys) % np.uint64(self.n_shards))

    def save(self, shard: int, arrays: Arrays) -> int:
        """Write a shard uncompressed to allow zero-copy reads, and return its size in bytes."""
        with writing(self._path(shard)) as stream:
            return stream.write(serialize_arrays(arrays, compression=None))

    def open(self, shard: int) -> Callable[[Arrays], Arrays]:
        """Memory-map a shard and return a function that looks up values by key."""
        return self.reader(deserialize_arrays(read_buffer(self._path(shard))))

    def _path(self, shard: int) -> str:
        return f"{self.prefix}-{shard:08d}.arrow"


def sum_counts_by_key(keys: Sequence[np.ndarray], counts: np.ndarray) -> Arrays:
    """Group by unsigned key columns and return the keys in ascending order, then summed counts."""
    composite_key = keys[0].astype(np.uint64)
    for column in keys[1:]:
        n_bits = int(column.max(initial=0)).bit_length()
        if int(composite_key.max(initial=0)).bit_length() + n_bits > 64:
            composite_key = np.unique(composite_key, return_inverse=True)[1].view(
                np.uint64
            )
        composite_key = composite_key << n_bits | column
    order = np.argsort(composite_key)
    runs = run_offsets(composite_key[order])
    first_indices = order[runs[:-1]]
    return [
        *(column[first_indices] for column in keys),
        downcast_unsigned(row_sums(counts[order], runs)),
    ]


def _merge_counts(partial_counts: Iterable[Arrays], n_key_columns: int) -> Arrays:
    """Merge partial counts incrementally, so memory scales with the number of distinct keys."""

    def merge(buffer: list[Arrays]) -> Arrays:
        *keys, counts = map(np.concatenate, zip(*buffer))
        buffer.clear()
        return sum_counts_by_key(keys, counts)

    buffer, n_unmerged = [[np.zeros(0, np.uint8)] * (n_key_columns + 1)], 0
    for partial in partial_counts:
        if n_unmerged > max(_KEYS_BEFORE_MERGING, len(buffer[0][0])):
            buffer, n_unmerged = [merge(buffer)], 0
        buffer.append(partial)
        n_unmerged += len(partial[0])
    return merge(buffer)


def _rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def aggregate_into_shards(
    blocks: BlockSource,
    table: ShardedTable,
    n_key_columns: int,
    count_block: Callable[[Arrays], Arrays],
    build_shard: Callable[[int, Arrays, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Sum per-block counts in one shuffle and return the ``build_shard`` output for each shard."""
    read_blocks = blocks.read

    def emit_partial_counts(batches: Batches) -> Iterator[Columns]:
        for block in read_blocks(batches):
            partial_counts = count_block(block)
            indices_by_shard = dict(table.by_shard(partial_counts[:-1]))
            yield [*indices_by_shard], [
                serialize_arrays(column[indices] for column in partial_counts)
                for indices in indices_by_shard.values()
            ]

    def reduce_shards(batches: Batches) -> Iterator[Columns]:
        for shard, rows in groupby(_rows(batches), lambda row: row[0]):
            *keys, counts = _merge_counts(
                (deserialize_arrays(payload) for _, payload in rows if payload),
                n_key_columns,
            )
            yield build_shard(shard, keys, counts.astype(np.int64))

    all_shards = blocks.rows.sparkSession.range(table.n_shards).toDF("shard")
    partials = map_batches(
        blocks.rows, emit_partial_counts, "shard bigint, tally binary"
    )
    partials = partials.unionByName(all_shards, allowMissingColumns=True)
    partitioned = partials.repartitionById(table.n_shards, F.col("shard").cast("int"))
    return map_batches(partitioned.sortWithinPartitions("shard"), reduce_shards, schema)


def _merge_lookup_results(results: list[Arrays]) -> Arrays:
    """Merge per-shard results into the original key order, given by each result's first array."""
    key_indices, *values = map(np.concatenate, zip(*results))
    order = np.empty(len(key_indices), np.intp)
    order[key_indices] = np.arange(len(key_indices))
    return [column[order] for column in values]


def join_map_side(blocks: BlockSource, table: ShardedTable) -> BlockSource:
    """Append the table's values to each block, with each task memory-mapping the shards it uses."""
    read_blocks = blocks.read

    def read_joined_blocks(batches: Batches) -> Iterator[Arrays]:
        open_shard = cache(table.open)
        for block in read_blocks(batches):
            keys = table.keys_of(block)
            results = [
                [indices, *open_shard(shard)([column[indices] for column in keys])]
                for shard, indices in table.by_shard(keys)
            ]
            yield block + _merge_lookup_results(results)

    return BlockSource(blocks.rows, read_joined_blocks)


def serialize_blocks(blocks: BlockSource) -> DataFrame:
    """Serialize each block to a single row for storage."""
    df, read_blocks = blocks
    return map_batches(
        df,
        lambda batches: ([[serialize_arrays(block)]] for block in read_blocks(batches)),
        "arrays binary",
    )


def deserialize_blocks(df: DataFrame) -> BlockSource:
    """Read blocks from rows produced by :func:`serialize_blocks`."""
    return BlockSource(
        df,
        lambda batches: (deserialize_arrays(payload) for (payload,) in _rows(batches)),
    )


def join_by_shuffle(
    blocks: BlockSource,
    table: ShardedTable,
    finalize: Callable[[BlockSource], DataFrame],
    store: Materializer,
) -> DataFrame:
    """Shuffle-join blocks to a table of any size, apply ``finalize``, and materialize the result.

    Keys and values are several times larger than their blocks, so blocks are processed in a few
    waves, each large enough to use every core. A wave's shuffle files are deleted once its output
    is materialized.
    """
    spark = blocks.rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    with temporary_tables(
        spark, options=_ROW_GROUP_PER_BLOCK
    ) as store_blocks, temporary_shuffles(spark):
        blocks_with_ids = serialize_blocks(blocks).withColumn(
            "number", F.monotonically_increasing_id()
        )
        staged_blocks = store_blocks(
            blocks_with_ids.withColumn("lot", F.pmod(F.xxhash64("number"), _MAX_WAVES))
        )
        n_blocks = max(staged_blocks.count(), 1)
        n_waves = min(math.ceil(n_blocks / n_cores), _MAX_WAVES)
        n_tasks = max(
            math.ceil(n_blocks / n_waves / _BLOCKS_PER_TASK), min(n_blocks, n_cores)
        )
        wave_buckets = (
            range(wave_index, _MAX_WAVES, n_waves) for wave_index in range(n_waves)
        )
        waves = (
            staged_blocks.filter(F.col("lot").isin(*buckets))
            for buckets in wave_buckets
        )
        results = [
            store(finalize(_shuffle_join_batch(wave, table, n_tasks))) for wave in waves
        ]
    return reduce(DataFrame.union, results)


def _batch_lookup_requests(batches: Batches) -> Iterator[tuple[int, dict[int, Arrays]]]:
    """Batch requests as ``(shard, keys_by_block)`` pairs, since bulk lookups are faster."""
    for shard, rows in groupby(_rows(batches), lambda row: row[1]):
        keys_by_block, n_keys = {}, 0
        for block_id, _, payload in rows:
            if n_keys >= _KEYS_PER_BUNDLE:
                yield shard, keys_by_block
                keys_by_block, n_keys = {}, 0
            keys_by_block[block_id] = deserialize_arrays(payload)
            n_keys += len(keys_by_block[block_id][0])
        yield shard, keys_by_block


def _shuffle_join_batch(
    blocks_with_ids: DataFrame, table: ShardedTable, n_tasks: int
) -> BlockSource:
    """Join like :func:`join_map_side`, but shuffle keys to shards and values back to their blocks.

    Any task can open any shard, so adaptive query execution can split a hot shard's requests.
    """

    def emit_requests(batches: Batches) -> Iterator[Columns]:
        for block_id, _, payload in _rows(batches):
            keys = table.keys_of(deserialize_arrays(payload))
            shards, key_indices = zip(*table.by_shard(keys))
            payloads = [
                serialize_arrays(column[indices] for column in keys)
                for indices in key_indices
            ]
            yield [block_id] * len(shards), shards, payloads

    def look_up_values(batches: Batches) -> Iterator[Columns]:
        open_shard = lru_cache(1)(table.open)
        for shard, keys_by_block in _batch_lookup_requests(batches):
            values = open_shard(shard)(
                [np.concatenate(column) for column in zip(*keys_by_block.values())]
            )
            spans = pairwise(
                lengths_to_offsets([len(keys[0]) for keys in keys_by_block.values()])
            )
            responses = [
                serialize_arrays(column[start:end] for column in values)
                for start, end in spans
            ]
            yield [*keys_by_block], [shard] * len(keys_by_block), responses

    def read_joined_blocks(batches: Batches) -> Iterator[Arrays]:
        for _, rows in groupby(_rows(batches), lambda row: row[0]):
            values = {shard: deserialize_arrays(payload) for _, shard, payload in rows}
            block = values.pop(_NO_SHARD)
            indices_by_shard = table.by_shard(table.keys_of(block))
            yield block + _merge_lookup_results(
                [[indices, *values[shard]] for shard, indices in indices_by_shard]
            )

    schema = "number bigint, shard bigint, arrays binary"
    blocks = blocks_with_ids.select("number", F.lit(_NO_SHARD).alias("shard"), "arrays")
    requests = map_batches(blocks, emit_requests, schema).hint("rebalance", "shard")
    responses = map_batches(
        requests.sortWithinPartitions("shard"), look_up_values, schema
    )
    partitioned = responses.unionByName(blocks).repartition(n_tasks, "number")
    return BlockSource(partitioned.sortWithinPartitions("number"), read_joined_blocks)
