"""Size-aware broadcast helpers for join inputs that grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshline.config import MIB

BROADCAST_LIMIT_BYTES = 256 * MIB

# Per-row and per-field memory overhead in the broadcast hash table.
_ROW_BYTES = 48
_FIELD_BYTES = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a DataFrame of scalar columns and return whether it is small enough to broadcast."""
    byte_lengths = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = sum(byte_lengths, F.lit(_ROW_BYTES + _FIELD_BYTES * len(df.columns)))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise leave it for a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df) else df


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` with a null-safe broadcast semi join on ``keys_df`` to reduce a later shuffle.

    If the keys are too large to broadcast, return all rows and leave the filtering to that shuffle.
    """
    if not fits_broadcast(keys_df):
        return df
    conditions = [
        F.col(f"rows.{name}").eqNullSafe(F.col(f"wanted.{name}"))
        for name in keys_df.columns
    ]
    return df.alias("rows").join(
        F.broadcast(keys_df).alias("wanted"), conditions, "left_semi"
    )


def with_membership_flag(df: DataFrame, lookup_df: DataFrame, name: str) -> DataFrame:
    """Add a flag for whether each row's unique key exists in the large ``lookup_df`` (null-safe).

    If the keys of ``df`` are small enough to broadcast, neither table is shuffled.
    """
    join_key = F.struct(*lookup_df.columns).alias("_key")
    lookup_keys = lookup_df.select(join_key)
    input_keys = df.select(*lookup_df.columns)
    if fits_broadcast(input_keys):
        lookup_keys = F.broadcast(
            lookup_keys.join(
                F.broadcast(input_keys.select(join_key)), "_key", "semi"
            ).distinct()
        )
    else:
        lookup_keys = lookup_keys.distinct()
    joined = df.select("*", join_key).join(
        lookup_keys.withColumn(name, F.lit(True)), "_key", "left"
    )
    return joined.select(*df.columns, F.isnotnull(name).alias(name))
