"""Data profiling for a raw corpus, before preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshline.functions.text import has_content
from threshline.operators.cleaning import drop_blank_text
from threshline.operators.summaries import total

# A sketch is exact up to 2**14 distinct values, with a standard error of 0.8% above that.
_SKETCH_BITS = 14

# Each site's per-task sketches are pre-aggregated in this many groups before the final merge.
_MERGE_GROUPS = 256


def with_site(posts: DataFrame) -> DataFrame:
    """Add ``site``, the source community of a published post; null if unknown."""
    return posts.withColumn("site", F.col("metadata.site"))


def profile_dataset(records: DataFrame) -> DataFrame:
    """Return a single row of exact dataset statistics.

    Includes record, null and blank counts, distinct ids and sites, date range and text bytes.
    """
    projected = records.select(
        "id",
        "site",
        "created",
        F.octet_length("text").alias("n_bytes"),
        has_content("text").alias("has_content"),
    )
    return projected.agg(
        F.count("*").alias("total_records"),
        F.count_if(F.isnull("id")).alias("null_ids"),
        F.count_if(F.isnull("n_bytes")).alias("null_texts"),
        F.count_if(~F.col("has_content")).alias("blank_texts"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_distinct("site").alias("distinct_sites"),
        F.min("created").alias("first_created"),
        F.max("created").alias("last_created"),
        total("n_bytes").alias("text_bytes"),
    )


def approx_distinct_counts(records: DataFrame) -> DataFrame:
    """Estimate distinct id and text counts among non-blank records, per ``site`` and overall.

    Theta sketches keep the smallest hashes, so an estimate depends only on the set of values, not
    on their order or duplicates. The overall row merges the per-site sketches.
    """
    sketches = (
        drop_blank_text(records)
        .select(
            "site",
            (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
            F.xxhash64("id").alias("id_hash"),
            F.xxhash64("text").alias("text_hash"),
        )
        .groupBy("site", "merge_group")
        .agg(
            F.count("*").alias("n_rows"),
            F.theta_sketch_agg("id_hash", _SKETCH_BITS).alias("ids"),
            F.theta_sketch_agg("text_hash", _SKETCH_BITS).alias("texts"),
        )
        .withColumn("scope", F.explode(F.array(F.lit("site"), F.lit("all"))))
        .withColumn("site", F.when(F.col("scope") == "site", F.col("site")))
    )
    overall_placeholder = records.sparkSession.range(0, 1, 1, 1).select(
        F.lit("all").alias("scope")
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS)).alias(
            f"approx_{name}"
        )
        for name in ("ids", "texts")
    ]
    return (
        sketches.unionByName(overall_placeholder, allowMissingColumns=True)
        .groupBy("scope", "site")
        .agg(total("n_rows").alias("n_rows"), *estimates)
    )
