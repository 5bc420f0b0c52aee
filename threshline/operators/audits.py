"""Distribution and leakage checks for splits. Rows outside train, val and test are ignored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshline.config import FEED_MAX_CHARS, SPLITS
from threshline.functions.columns import ColumnNames, as_list
from threshline.functions.hashing import fingerprint
from threshline.operators.cleaning import (
    drop_blank_text,
    drop_null_text,
    truncate_chars,
)
from threshline.operators.joins import prefilter_by_keys
from threshline.operators.summaries import aggregate_by_label, total
from threshline.sources.scratch import Materializer, materialize

HOLDOUT_SPLITS = ("val", "test")


def _count_split_rows(split: str) -> Column:
    return F.count_if(F.col("split") == split)


def split_distribution(examples: DataFrame) -> DataFrame:
    """Return each split's example count and percentage. Percentages are null if all are empty."""
    total_count = F.count_if(F.col("split").isin(*SPLITS))

    def build_size_aggs(split: str) -> dict[str, Column]:
        percent = F.try_divide(100 * _count_split_rows(split), total_count)
        return {"n_examples": _count_split_rows(split), "percent": percent}

    return aggregate_by_label(examples, "split", SPLITS, build_size_aggs)


def find_split_leakage(
    examples: DataFrame, on: ColumnNames = "id", *extra_aggs: Column
) -> DataFrame:
    """Find non-null values of ``on`` that occur in multiple splits, with row counts per split."""
    return find_split_overlap(examples.dropna(subset=as_list(on)), on, *extra_aggs)


def find_split_overlap(
    examples: DataFrame, on: ColumnNames, *extra_aggs: Column
) -> DataFrame:
    """Find keys that occur in multiple splits. Unlike :func:`find_split_leakage`, include nulls."""
    n_splits = sum((F.col(f"n_{split}") > 0).cast("int") for split in SPLITS)
    return (
        examples.filter(F.col("split").isin(*SPLITS))
        .groupBy(*as_list(on))
        .agg(
            *[_count_split_rows(split).alias(f"n_{split}") for split in SPLITS],
            *extra_aggs,
        )
        .filter(n_splits > 1)
    )


def find_text_leakage(
    examples: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Find texts that occur in multiple splits, with row counts per split and a distinct id count.

    Detection shuffles fingerprints instead of text. Every leaked text occurs in a holdout split, so
    the full text is looked up there and training texts are never shuffled.
    """
    # A struct is never null, so Spark does not rehash each text to null-check the key.
    key = F.struct(fingerprint("text").alias("hash"))
    fingerprinted = drop_null_text(examples).withColumn("_text", key)
    leaks = materializer(
        find_split_leakage(
            fingerprinted, "_text", F.count_distinct("id").alias("n_ids")
        )
    )
    holdout = fingerprinted.filter(F.col("split").isin(*HOLDOUT_SPLITS)).select(
        "_text", "text"
    )
    text_lookup = prefilter_by_keys(holdout, leaks.select("_text")).dropDuplicates(
        ["_text"]
    )
    return text_lookup.join(leaks, "_text").drop("_text")


def holdout_seen_in_training(
    examples: DataFrame, feed: DataFrame, max_chars: int = FEED_MAX_CHARS
) -> DataFrame:
    """Count each holdout split's texts that occur in ``feed`` after the trainer's truncation.

    Both inputs are unioned and grouped by fingerprint to avoid join skew from duplicate texts.
    """
    holdout = drop_null_text(examples.filter(F.col("split").isin(*HOLDOUT_SPLITS)))
    combined = (
        truncate_chars(holdout, max_chars)
        .select("split", "text")
        .unionByName(feed.select(F.lit("feed").alias("split"), "text"))
    )
    text_counts = combined.groupBy(fingerprint("text")).agg(
        *[
            _count_split_rows(source).alias(source)
            for source in (*HOLDOUT_SPLITS, "feed")
        ]
    )

    def build_overlap_aggs(split: str) -> dict[str, Column]:
        return {"n_examples": total(split), "n_seen": total(split, F.col("feed") > 0)}

    counts = aggregate_by_label(
        text_counts, "split", HOLDOUT_SPLITS, build_overlap_aggs
    )
    return counts.withColumn("seen_share", F.try_divide("n_seen", "n_examples"))


def one_split_per_id(examples: DataFrame, keys: ColumnNames = "id") -> DataFrame:
    """Deduplicate to one non-blank example per id, without reassigning splits.

    Split priority is test, then val, then train, which removes leakage while keeping scores
    comparable. Ties within a split go to the smallest text. ``keys`` are the id columns.
    """
    other_cols = [
        name for name in examples.columns if name not in (*as_list(keys), "text")
    ]
    split_priority = F.array_position(F.lit(list(reversed(SPLITS))), F.col("split"))
    return (
        drop_blank_text(examples.filter(F.col("split").isin(*SPLITS)))
        .groupBy(*as_list(keys))
        .agg(
            F.min(
                F.struct(split_priority.alias("_preference"), "text", *other_cols)
            ).alias("_kept")
        )
        .select(*as_list(keys), "_kept.*")
        .select(*examples.columns)
    )
