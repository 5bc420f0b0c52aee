"""Seeded hashes used as deterministic substitutes for random numbers.

They depend only on row values, so they are stable across repartitioning and task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threshline.functions.columns import ColumnNames, as_list

NUM_BUCKETS = 10_000


def seeded_digest(key: ColumnNames, seed: int) -> Column:
    """Return the MD5 hex digest of ``"<seed>:<key>"``.

    Nulls are treated as empty strings, and composite keys are joined with colons.
    """
    parts = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in as_list(key)]
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *parts))


def digest_to_uint32(digest: Column | str) -> Column:
    """Parse the first eight digits of a hex digest as an unsigned 32-bit integer."""
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def key_bucket(key: ColumnNames, seed: int) -> Column:
    """Hash the key to a bucket from 0 to 9,999, reproducible in any tool that supports MD5."""
    return (digest_to_uint32(seeded_digest(key, seed)) % NUM_BUCKETS).cast("int")


def uniform_draw(salt: str, seed: int, *columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1). Different salts give independent draws."""
    hash_value = F.xxhash64(F.lit(f"{salt}:{seed}"), *columns)
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)


def fingerprint(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest, used to compare texts without shuffling them."""
    return F.unhex(F.sha2(text, 256))
