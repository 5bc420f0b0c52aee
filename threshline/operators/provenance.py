"""Data lineage: trace examples to their source posts and diff dataset versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshline.config import SPLITS
from threshline.functions.columns import ColumnNames, as_list
from threshline.functions.hashing import fingerprint
from threshline.functions.text import strip
from threshline.operators.joins import prefilter_by_keys
from threshline.sources.scratch import materialize, temporary_tables


def diff_versions(
    old_df: DataFrame, new_df: DataFrame, keys: ColumnNames = "id"
) -> DataFrame:
    """Return ``old_splits``, ``new_split`` and ``text_changed`` for each key in either version.

    ``new_df`` must have one row per key. ``text_changed`` is true if none of the key's old texts
    equals the new one, and null unless the key is in both versions. The versions are unioned and
    aggregated by fingerprint, so no text is shuffled and a hot key cannot cause join skew.
    """
    keys, splits = as_list(keys), sorted(SPLITS)

    def fingerprint_version(df: DataFrame, split_alias: str) -> DataFrame:
        return df.select(
            *keys, fingerprint("text").alias("_text"), F.col("split").alias(split_alias)
        )

    per_text = (
        fingerprint_version(old_df, "_old")
        .unionByName(fingerprint_version(new_df, "_new"), allowMissingColumns=True)
        .groupBy(*keys, "_text")
        .agg(
            F.max("_new").alias("_new"),
            F.count("_old").alias("_n_old"),
            *[
                F.count_if(F.col("_old") == split).alias(f"_{split}")
                for split in splits
            ],
        )
    )
    old_splits = F.array([F.when(F.sum(f"_{split}") > 0, split) for split in splits])
    is_new_text = F.max(F.when(F.isnotnull("_new"), F.col("_n_old") == 0))
    return per_text.groupBy(*keys).agg(
        F.array_compact(old_splits).alias("old_splits"),
        F.max("_new").alias("new_split"),
        F.when(F.sum("_n_old") > 0, is_new_text).alias("text_changed"),
    )


def _id_text_join_key() -> Column:
    """Build a null-safe join key from the id and the fingerprint of the stripped text."""
    return F.struct("id", fingerprint(strip("text", "unicode")).alias("text")).alias(
        "_key"
    )


def trace_to_posts(examples: DataFrame, posts: DataFrame) -> DataFrame:
    """Add ``matched_by``, the matching post count and the first match's origin to each example.

    Matches on ``id_and_text`` take precedence over matches on ``text`` alone. An id-only match or a
    blank text yields ``none``. Texts are compared without leading or trailing whitespace. Posts are
    shuffled only as fingerprints, aggregated to one row per key. Every join has one such side
    materialized, so adaptive query execution can split partitions skewed by boilerplate text.
    """

    def aggregate_matches(matches: DataFrame, group_key: Column | str) -> DataFrame:
        aggs = F.sum("found.n_posts").alias("n_posts"), F.min("found.first").alias(
            "first"
        )
        return matches.groupBy(group_key).agg(F.struct(*aggs).alias("found"))

    origin = F.struct("seq", "metadata.site", "metadata.url").alias("first")
    text_hash = F.col("_key.text").alias("_text")
    with temporary_tables(examples.sparkSession) as store:
        example_keys = store(examples.select(_id_text_join_key()).distinct()).select(
            "_key", text_hash
        )
        single_match = F.struct(F.lit(1).alias("n_posts"), origin).alias("found")
        by_id_text = store(
            aggregate_matches(posts.select(_id_text_join_key(), single_match), "_key")
        ).select("*", text_hash)
        by_id_text = by_id_text.filter(F.col("_text") != fingerprint(F.lit("")))
        by_text = store(
            aggregate_matches(
                prefilter_by_keys(by_id_text, example_keys.select("_text")), "_text"
            )
        )
        lineage = materialize(
            example_keys.join(by_text.toDF("_text", "_by_text"), "_text", "left").join(
                by_id_text.select("_key", F.col("found").alias("_by_both")),
                "_key",
                "left",
            )
        )
    best_match = F.coalesce("_by_both", "_by_text")
    match_type = F.when(F.isnotnull("_by_both"), "id_and_text").when(
        F.isnotnull("_by_text"), "text"
    )
    return (
        examples.select("*", _id_text_join_key())
        .join(lineage, "_key", "left")
        .select(
            *examples.columns,
            match_type.otherwise("none").alias("matched_by"),
            F.zeroifnull(best_match["n_posts"]).alias("n_posts"),
            *[best_match["first"][name].alias(name) for name in ("seq", "site", "url")],
        )
    )
