"""Length statistics for the ``total_tokens`` column.

Quantiles and histograms are computed from a frequency table of lengths. That table is tiny: it
takes about n*n/2 words to produce n distinct lengths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threshline.config import MAX_TOKENS, MIN_TOKENS, SPLITS
from threshline.operators.summaries import aggregate_by_label, total

HISTOGRAM_BINS = 50
UPPER_LIMITS = (128, 256, 512, 1024, 2048)
PERCENTILES = (1, 10, 25, 50, 75, 90, 99)


def compute_length_frequencies(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows as ``n_rows``, grouped by ``group_cols`` and non-null ``total_tokens``."""
    frequencies = df.groupBy(*group_cols, "total_tokens").agg(
        F.count("total_tokens").alias("n_rows")
    )
    # A filter on the length would be pushed below the aggregation and compute each length twice.
    return frequencies.filter(F.col("n_rows") > 0)


def token_stats(df: DataFrame) -> DataFrame:
    """Return a single row with the min, max and mean length; all null for empty input."""
    return df.agg(
        F.min("total_tokens").alias("min_tokens"),
        F.max("total_tokens").alias("max_tokens"),
        F.avg("total_tokens").alias("avg_tokens"),
    )


def length_stat_aggs(condition: Column | None = None) -> dict[str, Column]:
    """Return min, max, mean and median aggregates over frequency rows matching ``condition``."""
    tokens = (
        F.col("total_tokens")
        if condition is None
        else F.when(condition, F.col("total_tokens"))
    )
    return {
        "min_tokens": F.min(tokens),
        "max_tokens": F.max(tokens),
        "mean_tokens": F.try_divide(
            F.sum(tokens * F.col("n_rows")), total("n_rows", condition)
        ),
        "median_tokens": F.percentile(tokens, 0.5, F.col("n_rows")),
    }


def summarize_lengths(df: DataFrame) -> DataFrame:
    """Return a single row with the example count and the min, max, mean and exact median length."""
    aggs = {"n_examples": total("n_rows"), **length_stat_aggs()}
    return compute_length_frequencies(df).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )


def bin_frequencies(
    frequencies: DataFrame, bins: int, **global_aggs: Column
) -> DataFrame:
    """Build a :func:`token_histogram` from a frequency table of lengths in a bounded range.

    The range bounds the number of distinct lengths, which are collected into a single row. The
    results of ``global_aggs`` are repeated on every bin's row.
    """
    collected = frequencies.agg(
        F.min("total_tokens").cast("bigint").alias("low"),
        (F.max("total_tokens") - F.min("total_tokens")).cast("bigint").alias("width"),
        F.collect_list(F.struct("total_tokens", "n_rows")).alias("lengths"),
        *[expr.alias(name) for name, expr in global_aggs.items()],
    )
    low = F.col("low")
    width = F.col("width")
    bin_index = F.col("bin")

    def add_if_in_bin(acc: Column, entry: Column) -> Column:
        scaled = (entry["total_tokens"] - low) * bins
        entry_bin = F.least(
            F.call_function("div", scaled, F.greatest(width, F.lit(1))), F.lit(bins - 1)
        )
        return acc + F.when(entry_bin == bin_index, entry["n_rows"]).otherwise(0)

    return collected.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        "bin",
        (low + bin_index * width / bins).alias("lower_edge"),
        (low + (bin_index + 1) * width / bins).alias("upper_edge"),
        F.aggregate("lengths", F.lit(0).cast("bigint"), add_if_in_bin).alias("n_rows"),
        *global_aggs,
    )


def token_histogram(
    df: DataFrame,
    bins: int = HISTOGRAM_BINS,
    clip: tuple[int, int] = (MIN_TOKENS, MAX_TOKENS),
) -> DataFrame:
    """Clamp lengths to ``clip`` and count them in equal-width bins between their min and max.

    Every bin gets a row, and the last bin includes the maximum length.
    """
    clamped = F.least(F.greatest("total_tokens", F.lit(clip[0])), F.lit(clip[1]))
    frequencies = compute_length_frequencies(df).groupBy(clamped.alias("total_tokens"))
    return bin_frequencies(frequencies.agg(F.sum("n_rows").alias("n_rows")), bins)


def length_limit_sweep(
    df: DataFrame,
    upper_limits: Sequence[int] = UPPER_LIMITS,
    min_tokens: int = MIN_TOKENS,
) -> DataFrame:
    """Count too-short, too-long and retained rows, and retained tokens, for each upper limit."""
    tokens = F.col("total_tokens")

    def build_limit_aggs(limit: int) -> dict[str, Column]:
        return {
            "too_short": F.count_if(tokens < min_tokens),
            "too_long": F.count_if((tokens >= min_tokens) & (tokens > limit)),
            "kept": F.count_if(tokens.between(min_tokens, limit)),
            "kept_tokens": total(tokens, tokens.between(min_tokens, limit)),
        }

    return aggregate_by_label(df, "max_tokens", upper_limits, build_limit_aggs)


def compute_token_quantiles(
    df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return the length at each percentile, using the nearest-rank method.

    Counting is exact, and cheaper than a quantile sketch, which merges all partials in one task.
    """
    cumulative_counts = compute_length_frequencies(df).withColumns(
        {
            "up_to": F.sum("n_rows").over(Window.orderBy("total_tokens")),
            "in_all": F.sum("n_rows").over(Window.partitionBy()),
        }
    )

    def build_quantile_aggs(percentile: int) -> dict[str, Column]:
        reaches_percentile = 100 * F.col("up_to") >= percentile * F.col("in_all")
        return {"tokens": F.min(F.when(reaches_percentile, F.col("total_tokens")))}

    return aggregate_by_label(
        cumulative_counts, "pct", percentiles, build_quantile_aggs
    )


def profile_split_lengths(
    df: DataFrame, limits: tuple[int, int] = (MIN_TOKENS, MAX_TOKENS)
) -> DataFrame:
    """Return each split's example count, count outside ``limits``, and unfiltered length stats."""

    def build_split_aggs(split: str) -> dict[str, Column]:
        in_split = F.col("split") == split
        return {
            "n_examples": total("n_rows", in_split),
            "n_out_of_range": total(
                "n_rows", in_split & ~F.col("total_tokens").between(*limits)
            ),
            **length_stat_aggs(in_split),
        }

    return aggregate_by_label(
        compute_length_frequencies(df, "split"), "split", SPLITS, build_split_aggs
    )
