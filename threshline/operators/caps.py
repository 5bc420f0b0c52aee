"""Select the first N rows of a table without a global sort or a single-partition shuffle.

The cutoff key is found by counting rows in progressively narrower key ranges. Rows are then
selected with a filter, which can be pushed down to file scans for data skipping.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshline.config import RECORD_CAP
from threshline.functions.columns import ColumnNames, as_sortable_long, as_list

# First-pass bucket boundaries grow by 1/256 each, giving at most 23,000 buckets for 64-bit keys.
_BUCKETS_PER_LOG_UNIT = 256

# Each later pass splits a range into about 2**12 buckets.
_FAN_OUT_BITS = 12


class _KeyRange(NamedTuple):
    low: int
    high: int
    n_rows: int


class Cutoff(NamedTuple):
    """The key at a given rank, with the counts of rows below and equal to it."""

    value: int
    n_below: int
    n_equal: int


def _count_ranges(df: DataFrame, key: Column, bucket_id: Column) -> list[_KeyRange]:
    """Return the key range and row count per ``bucket_id``, which must be non-decreasing in ``key``."""
    bucket_stats = (
        df.groupBy(bucket_id).agg(F.min(key), F.max(key), F.count("*")).collect()
    )
    ranges = [_KeyRange(*row[1:]) for row in bucket_stats]
    if n_null := sum(bucket.n_rows for bucket in ranges if bucket.low is None):
        raise ValueError(
            f"{n_null:,} rows have no place in the order: their key is null"
        )
    return sorted(ranges)


def _count_log_scale_ranges(df: DataFrame, key: Column) -> list[_KeyRange]:
    """Count rows in log-scale buckets, which need no bounds and are finest near 0, where positions start."""
    log_bucket = F.floor(F.log1p(F.abs(key.cast("double"))) * _BUCKETS_PER_LOG_UNIT)
    return _count_ranges(df, key, F.when(key < 0, -log_bucket).otherwise(log_bucket))


def _subdivide_ranges(
    df: DataFrame, key: Column, ranges: Iterable[_KeyRange]
) -> list[_KeyRange]:
    """Split disjoint key ranges into non-empty buckets, scanning only those ranges."""
    in_ranges, bucket_starts = F.lit(False), []
    for low, high, _ in ranges:
        bits = max((high - low).bit_length() - _FAN_OUT_BITS, 0)
        start = F.greatest(F.shiftleft(F.shiftright(key, bits), bits), F.lit(low))
        bucket_starts.append(F.when(key.between(low, high), start))
        in_ranges |= key.between(low, high)
    return _count_ranges(df.filter(in_ranges), key, F.coalesce(*bucket_starts))


def _refine_cutoffs(
    df: DataFrame, key: Column, ranges: list[_KeyRange], ranks: list[int]
) -> dict[int, Cutoff]:
    """Narrow the range containing each rank to a single key value, in at most five passes."""
    while True:
        offsets = accumulate((bucket.n_rows for bucket in ranges), initial=0)
        rank_buckets = {
            rank: (bucket, offset)
            for bucket, offset in zip(ranges, offsets)
            for rank in ranks
            if offset < rank <= offset + bucket.n_rows
        }
        unresolved = {
            bucket for bucket, _ in rank_buckets.values() if bucket.low < bucket.high
        }
        if not unresolved:
            return {
                rank: Cutoff(bucket.low, offset, bucket.n_rows)
                for rank, (bucket, offset) in rank_buckets.items()
            }
        ranges = sorted(
            [*(set(ranges) - unresolved), *_subdivide_ranges(df, key, unresolved)]
        )


def find_cutoffs(
    df: DataFrame, order_by: str, ranks: Iterable[int]
) -> dict[int, Cutoff]:
    """Find the exact key at each 1-based rank. Ranks beyond the row count are omitted."""
    key = as_sortable_long(df, order_by)
    return _refine_cutoffs(df, key, _count_log_scale_ranges(df, key), list(ranks))


def _find_filtered_cutoff(
    df: DataFrame, key: Column, n: int, where: Column
) -> Cutoff | None:
    """Find the cutoff for the n-th row matching ``where``, scanning only as much as needed.

    The predicate may read wide columns, so it is evaluated on a prefix of the key range that grows
    until it contains enough matches or covers the whole table.
    """
    ranges = _count_log_scale_ranges(df, key)
    cumulative_counts = list(accumulate(bucket.n_rows for bucket in ranges))
    if not ranges or cumulative_counts[-1] <= n:
        return None
    matches, rows_to_scan = df.filter(where), 2 * n
    for bucket, n_rows in zip(ranges, cumulative_counts):
        if n_rows >= min(rows_to_scan, cumulative_counts[-1]):
            subranges = _subdivide_ranges(
                matches, key, [_KeyRange(ranges[0].low, bucket.high, n_rows)]
            )
            if cutoff := _refine_cutoffs(matches, key, subranges, [n]).get(n):
                return cutoff
            rows_to_scan = 16 * n_rows
    return None


def take_first(
    df: DataFrame,
    n: int = RECORD_CAP,
    order_by: ColumnNames = "seq",
    where: Column | None = None,
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by`` among those matching ``where``.

    ``orderBy(...).limit(n)`` would shuffle up to ``n`` full rows from every partition to one task.
    Sort columns must be non-null integers, dates or timestamps. Ties on all sort columns are broken
    arbitrarily, so an empty ``order_by`` returns any ``n`` rows.
    """
    if n < 0:
        raise ValueError(f"the number of rows must not be negative, got {n}")
    filtered = df if where is None else df.filter(where)
    if n == 0 or not as_list(order_by):
        return filtered.limit(n)

    leading_col, *tie_breakers = as_list(order_by)
    key = as_sortable_long(df, leading_col)
    if where is None:
        cutoff = find_cutoffs(df, leading_col, [n]).get(n)
    else:
        cutoff = _find_filtered_cutoff(df, key, n, where)

    if cutoff is None:
        return filtered
    if cutoff.n_below + cutoff.n_equal == n:
        return filtered.filter(key <= cutoff.value)
    ties = take_first(
        filtered.filter(key == cutoff.value), n - cutoff.n_below, tie_breakers
    )
    return filtered.filter(key < cutoff.value).unionByName(ties)


def preview(
    df: DataFrame, n: int = 3, width: int = 80, order_by: str | None = None
) -> DataFrame:
    """Return up to ``n`` rows, the first by ``order_by`` if given, truncating strings to ``width``.

    Only the sort column is scanned in full. Rows with a null sort key are excluded.
    """
    if order_by:
        keys = df.select(order_by).dropna().orderBy(order_by).limit(n)
        df = df.filter(F.col(order_by) <= keys.agg(F.max(order_by)).scalar()).orderBy(
            order_by
        )
    truncated_cols = {
        name: F.substring(name, 1, width)
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    return df.limit(n).withColumns(truncated_cols)
