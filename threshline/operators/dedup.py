"""Skew-resistant deduplication and per-key minimums.

Keys are compared with exact, null-safe equality. Every operator uses map-side aggregation or key
salting, so even a placeholder id on a third of all rows does not cause a skewed task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threshline.functions.columns import ColumnNames, as_list, nulls_last_sort_fields
from threshline.session import get_shuffle_partitions

# Sampling fraction for hot key detection, and the minimum sample count for a key to be hot.
SAMPLED_SHARE = 1 / 1024
_LEAST_SAMPLED = 64

_SALTS_PER_PARTITION = 8


def dedup_any(df: DataFrame, keys: ColumnNames = "id") -> DataFrame:
    """Deduplicate by ``keys``, keeping an arbitrary whole row per key."""
    return df.dropDuplicates(as_list(keys))


def dedup_first(
    df: DataFrame, keys: ColumnNames = "id", order_by: ColumnNames = "seq"
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row by ``order_by`` (ascending, nulls last)."""
    keys = as_list(keys)
    payload = F.struct(*[name for name in df.columns if name not in keys])
    first_row = F.min_by(payload, F.struct(*nulls_last_sort_fields(order_by))).alias(
        "_first"
    )
    return (
        df.groupBy(*keys).agg(first_row).select(*keys, "_first.*").select(*df.columns)
    )


def _key_hash(keys: ColumnNames) -> Column:
    return F.xxhash64(*as_list(keys))


def find_hot_key_hashes(df: DataFrame, keys: ColumnNames) -> list[int]:
    """Return the hashes of hot keys that could cause skew, sampling only the key columns.

    At most a few are returned per shuffle partition. Any other key is a small share of a partition.
    """
    sampled = df.select(_key_hash(keys).alias("hash")).sample(SAMPLED_SHARE, seed=0)
    counts = sampled.groupBy("hash").count().filter(F.col("count") >= _LEAST_SAMPLED)
    max_hot_keys = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    return [row["hash"] for row in counts.orderBy(F.desc("count")).head(max_hot_keys)]


def with_key_minimums(
    df: DataFrame, keys: ColumnNames, row_id: str, frequent: list[int], **values: Column
) -> DataFrame:
    """Add a column for each entry in ``values`` with its minimum non-null value per key.

    Computes ``min(value) over (partition by keys)`` in one shuffle, salting the hot keys in
    ``frequent`` by the unique ``row_id``. Only their per-salt minimums are shuffled again, and the
    result is joined back without moving the rows. If ``df`` has only the keys, the row id and the
    columns ``values`` references, both branches reuse the exchange and the source is scanned once.
    """

    def build_window_mins(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols)
        return {name: F.min(value).over(window) for name, value in values.items()}

    if not frequent:
        return df.withColumns(build_window_mins(*as_list(keys)))

    n_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    salt = F.when(
        _key_hash(keys).isin(frequent), F.pmod(F.xxhash64(row_id), F.lit(n_salts))
    )
    salted_key = F.struct(F.struct(*as_list(keys)).alias("key"), salt.alias("salt"))
    partitioned = (
        df.withColumn("_slot", salted_key).drop(*as_list(keys)).repartition("_slot")
    )

    # A filter on the salt itself would be pushed below the shuffle and prevent exchange reuse.
    min_aggs = [F.min(value).alias(name) for name, value in values.items()]
    partial_mins = partitioned.groupBy("_slot").agg(
        F.count("_slot.salt").alias("_salted"), *min_aggs
    )
    hot_key_mins = partial_mins.filter(F.col("_salted") > 0)
    final_mins = [
        F.min(name).over(Window.partitionBy("_slot.key")).alias(name) for name in values
    ]
    return (
        partitioned.withColumns(build_window_mins("_slot"))
        .join(
            hot_key_mins.select("_slot", F.struct(*final_mins).alias("_all")),
            "_slot",
            "left",
        )
        .select("*", "_slot.key.*")
        .select(
            *df.columns,
            *[F.coalesce(f"_all.{name}", name).alias(name) for name in values],
        )
    )
