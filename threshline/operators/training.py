"""Select training texts and assign them to batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshline.config import (
    BATCH_SIZE,
    BATCHES_PER_STEP,
    FEED_MIN_CHARS_EXCLUSIVE,
    FEED_MAX_CHARS,
    RECORD_CAP,
    SEED,
)
from threshline.functions.columns import ColumnNames
from threshline.functions.text import is_longer_than
from threshline.operators.caps import take_first
from threshline.operators.cleaning import filter_min_chars, truncate_chars
from threshline.operators.ordering import seeded_shuffle


def select_training_texts(
    df: DataFrame,
    cap: int | None = RECORD_CAP,
    order_by: ColumnNames = "seq",
    min_chars_exclusive: int = FEED_MIN_CHARS_EXCLUSIVE,
    max_chars: int = FEED_MAX_CHARS,
) -> DataFrame:
    """Drop short texts, keep the first ``cap`` (all if ``None``), and truncate to ``max_chars``.

    The cap applies after the length filter. Duplicates are kept and no template is applied.
    """
    if cap is None:
        selected = filter_min_chars(df, min_chars_exclusive)
    else:
        selected = take_first(
            df, cap, order_by, where=is_longer_than("text", min_chars_exclusive)
        )
    return truncate_chars(selected, max_chars)


def compute_truncation_loss(
    df: DataFrame,
    group_col: str,
    min_chars_exclusive: int = FEED_MIN_CHARS_EXCLUSIVE,
    max_chars: int = FEED_MAX_CHARS,
) -> DataFrame:
    """Count eligible training texts and the characters kept after truncation, per ``group_col``."""
    return (
        filter_min_chars(df, min_chars_exclusive)
        .select(group_col, F.length("text").alias("chars"))
        .groupBy(group_col)
        .agg(
            F.count("*").alias("n_texts"),
            F.count_if(F.col("chars") > max_chars).alias("n_cut"),
            F.sum("chars").alias("chars_in"),
            F.sum(F.least("chars", F.lit(max_chars))).alias("chars_kept"),
        )
        .withColumn("kept_share", F.try_divide("chars_kept", "chars_in"))
    )


def assign_batches(
    feed: DataFrame,
    key: ColumnNames = "seq",
    batch_size: int = BATCH_SIZE,
    batches_per_step: int = BATCHES_PER_STEP,
    seed: int = SEED,
) -> DataFrame:
    """Shuffle a training feed for one epoch and add ``position``, ``batch`` and ``step``.

    ``key`` must be unique. All three columns are zero-based. The last batch and the last step may
    be partial.
    """
    if min(batch_size, batches_per_step) < 1:
        raise ValueError("batch_size and batches_per_step must be positive")
    sizes = {"batch": batch_size, "step": batch_size * batches_per_step}
    return seeded_shuffle(feed, key, seed).withColumns(
        {
            name: F.call_function("div", "position", F.lit(size))
            for name, size in sizes.items()
        }
    )


def compute_step_costs(batched_feed: DataFrame) -> DataFrame:
    """Compute text counts, token counts and padding overhead per ``step`` of a tokenized feed.

    Each batch is padded to its longest sequence, so ``padded_tokens`` is the number of tokens the
    step actually processes.
    """
    batch_stats = (
        batched_feed.repartition("step")
        .groupBy("step", "batch")
        .agg(
            F.count("*").alias("n_texts"),
            F.sum("n_tokens").alias("n_tokens"),
            (F.count("*") * F.max("n_tokens")).alias("padded_tokens"),
        )
    )
    sum_aggs = [
        F.sum(name).alias(name) for name in ("n_texts", "n_tokens", "padded_tokens")
    ]
    padding_share = 1 - F.try_divide("n_tokens", "padded_tokens")
    return (
        batch_stats.groupBy("step")
        .agg(*sum_aggs)
        .withColumn("padding_share", padding_share)
    )
