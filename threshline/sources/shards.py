"""Write a corpus as ordered JSON Lines shards of roughly equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshline.config import SHARD_BYTES
from threshline.operators.joins import fits_broadcast
from threshline.operators.ordering import with_offset
from threshline.session import get_shuffle_partitions
from threshline.sources import filesystem as fs
from threshline.sources.jsonl import create_jsonl_writer
from threshline.sources.publishing import publishing
from threshline.sources.scratch import Materializer, materialize, temporary_tables

SHARDS_DIR = "shards"
INDEX_DIR = "index"

# The range join that assigns shards uses bins of 2**16 consecutive positions as its join key.
_LOOKUP_BITS = 16


def build_shard_index(
    df: DataFrame,
    order_by: str = "seq",
    target_bytes: int = SHARD_BYTES,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Compute each record's JSON line size, byte offset and shard.

    The line contains every column except ``order_by``, which must be unique. Shard boundaries fall
    at multiples of ``target_bytes``, so every shard but the last is within one line of that size.
    """
    if target_bytes < 1:
        raise ValueError(f"the target size must be positive, got {target_bytes}")
    line = F.to_json(
        F.struct(*df.drop(order_by).columns), {"ignoreNullFields": "false"}
    )
    line_bytes = (F.octet_length(line) + 1).cast("bigint")
    sizes_df = materializer(df.select(order_by, line_bytes.alias("line_bytes")))
    shard = F.call_function("div", F.col("byte_offset"), F.lit(target_bytes))
    return with_offset(sizes_df, order_by, "line_bytes", "byte_offset").withColumn(
        "shard", shard
    )


def _with_shard(df: DataFrame, index_df: DataFrame, order_by: str) -> DataFrame:
    """Add a ``shard`` column, without shuffling ``df`` if the shard ranges can be broadcast."""
    bin_id = F.shiftright(order_by, _LOOKUP_BITS)
    ranges_df = index_df.groupBy(bin_id.alias("_block"), "shard").agg(
        F.min(order_by).alias("_first"), F.max(order_by).alias("_last")
    )
    if not fits_broadcast(ranges_df):
        return df.join(index_df.select(order_by, "shard"), order_by)
    join_condition = (bin_id == F.col("_block")) & F.col(order_by).between(
        F.col("_first"), F.col("_last")
    )
    return df.join(F.broadcast(ranges_df), join_condition).select(*df.columns, "shard")


def write_shards(
    df: DataFrame, root: str, order_by: str = "seq", target_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Publish ``shards`` and ``index`` under ``root``, and return the index.

    Each shard is a single file in ``shards/shard=<number>``. Reading shards in name order preserves
    row order. Offsets are computed from line sizes alone, so the text is shuffled only to reach the
    task that writes its shard. Shards are assigned to tasks round-robin.
    """
    spark = df.sparkSession
    with publishing(spark, root) as run, temporary_tables(spark) as materializer:
        index_df = build_shard_index(df, order_by, target_bytes, materializer)
        index_df.write.parquet(fs.join(run.folder, INDEX_DIR))
        stored_index_df = spark.read.schema(index_df.schema).parquet(
            fs.join(run.folder, INDEX_DIR)
        )
        sorted_df = (
            _with_shard(df, stored_index_df, order_by)
            .repartitionById(get_shuffle_partitions(spark), F.col("shard").cast("int"))
            .withColumn("shard", F.lpad(F.col("shard").cast("string"), 12, "0"))
            .sortWithinPartitions("shard", order_by)
            .drop(order_by)
        )
        writer = (
            create_jsonl_writer(sorted_df)
            .option("maxRecordsPerFile", 0)
            .partitionBy("shard")
        )
        writer.save(fs.join(run.folder, SHARDS_DIR))
    return spark.read.schema(index_df.schema).parquet(fs.join(run.folder, INDEX_DIR))
