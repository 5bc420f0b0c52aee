"""Global running totals and ranks, without a global sort or a single-partition window.

Rows are range-partitioned into a bounded number of blocks. One aggregation computes block totals,
and each row adds its block's starting offset to the result of a window function within the block.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threshline.config import SEED
from threshline.functions.columns import ColumnNames, as_sortable_long, as_list
from threshline.functions.hashing import digest_to_uint32, seeded_digest
from threshline.session import get_shuffle_partitions

# A running total collects and broadcasts the totals of about 2**12 blocks at most.
_FAN_OUT_BITS = 12

# Each window partition of a running total covers at most 2**20 distinct keys.
_WINDOW_BITS = 20

# A seeded shuffle partitions its rows into at most 2**18 blocks for numbering.
_MAX_SHUFFLE_BITS = 18


def _compute_block_offsets(totals: DataFrame) -> DataFrame:
    """Convert ``(_block, _total)`` rows to broadcast offsets. Callers must bound the row count."""
    table = totals.toArrow().sort_by("_block")
    sizes = table["_total"].to_numpy()
    block_offsets = pa.table(
        {"_block": table["_block"], "_start": sizes.cumsum() - sizes}
    )
    return F.broadcast(totals.sparkSession.createDataFrame(block_offsets))


def _with_offset(
    df: DataFrame, key: Column, size_col: str, output_col: str, key_range: int
) -> DataFrame:
    excess_bits = max(key_range.bit_length() - _FAN_OUT_BITS, 0)
    shift_bits = min(excess_bits, _WINDOW_BITS)
    rows = df.withColumn("_block", F.shiftright(key, shift_bits))
    totals = rows.groupBy("_block").agg(F.sum(size_col).alias("_total"))
    if shift_bits == excess_bits:
        block_offsets = _compute_block_offsets(totals)
    else:
        blocks = totals.toDF("_key", "_size")
        offsets = _with_offset(
            blocks, F.col("_key"), "_size", "_offset", key_range >> shift_bits
        )
        block_offsets = offsets.select("_key", "_offset").toDF("_block", "_start")

    running_window = (
        Window.partitionBy("_block")
        .orderBy(key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.withColumn(
            "_within", F.sum(size_col).over(running_window) - F.col(size_col)
        )
        .join(block_offsets, "_block")
        .select(*df.columns, (F.col("_start") + F.col("_within")).alias(output_col))
    )


def with_offset(
    df: DataFrame, order_by: str, size_col: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``size_col``, ordered by the unique ``order_by`` column.

    Keys are grouped into blocks by their high bits. Since keys are unique, a block's key range
    bounds its row count regardless of skew. If there are too many blocks to sum directly, the
    method recurses on their totals. ``df`` is read once per level, so it should be materialized.
    """
    key = as_sortable_long(df, order_by)
    min_key, max_key, n_null = df.agg(
        F.min(key), F.max(key), F.count_if(key.isNull())
    ).first()
    if n_null:
        raise ValueError(
            f"{n_null:,} rows have no place in the order: their key is null"
        )
    return _with_offset(
        df, key, size_col, output_col, 0 if min_key is None else max_key - min_key
    )


def seeded_shuffle(
    df: DataFrame, key: ColumnNames = "seq", seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``position`` in a pseudorandom order determined by the unique ``key``.

    Rows are ordered by the seeded digest of their key. Digests are uniform, so their high bits give
    evenly sized blocks. One pass over the key counts rows per block, and one shuffle numbers them.
    """
    block_bits = min(
        (32 * get_shuffle_partitions(df.sparkSession)).bit_length(), _MAX_SHUFFLE_BITS
    )
    rows = df.withColumn("_digest", seeded_digest(key, seed))
    rows = rows.withColumn(
        "_block", F.shiftright(digest_to_uint32("_digest"), 32 - block_bits)
    )
    block_offsets = _compute_block_offsets(
        rows.groupBy("_block").agg(F.count("*").alias("_total"))
    )
    rank_in_block = F.row_number().over(
        Window.partitionBy("_block").orderBy("_digest", *as_list(key))
    )
    position = F.col("_start") + rank_in_block - 1
    return rows.join(block_offsets, "_block").select(
        *df.columns, position.alias("position")
    )
