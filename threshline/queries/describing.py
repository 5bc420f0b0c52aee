"""Profiling and token length queries for the upstream corpus."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from threshline.operators import lengths, profiling
from threshline.operators.caps import preview
from threshline.operators.cleaning import (
    estimate_tokens,
    filter_token_range,
    project_raw,
)
from threshline.operators.preparation import get_deduplicated_lengths
from threshline.queries import sql
from threshline.sources.tables import read_table

log = logging.getLogger(__name__)


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.with_site(read_table(spark, data_dir, "upstream_posts"))


def preview_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log the raw schema and return the first three posts with long values truncated."""
    records = project_raw(_read_posts(spark, sf_dir), keep="seq")
    log.info("Schema of the raw records\n%s", records.schema.treeString())
    return preview(records, order_by="seq")


PREVIEW_RECORDS_SQL = f"""
SELECT seq, left(id, 80) AS id, left(text, 80) AS text, {sql.CREATED}
FROM upstream_posts
ORDER BY seq
LIMIT 3
"""


def dataset_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the dataset: record counts, distinct ids and sites, date range and text size."""
    return profiling.profile_dataset(_read_posts(spark, sf_dir))


DATASET_PROFILE_SQL = f"""
SELECT count(*) AS total_records,
       count(*) - count(id) AS null_ids,
       count(*) - count(text) AS null_texts,
       count(*) FILTER ({sql.TRIMMED} = '') AS blank_texts,
       count(DISTINCT id) AS distinct_ids,
       count(DISTINCT metadata.site) AS distinct_sites,
       min(created) AS first_created,
       max(created) AS last_created,
       CAST(coalesce(sum(strlen(text)), 0) AS BIGINT) AS text_bytes
FROM upstream_posts
"""


def approx_distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct id and text counts per site and overall, before deduplication."""
    return profiling.approx_distinct_counts(_read_posts(spark, sf_dir))


def approx_token_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute token count percentiles of non-blank posts to help choose the token limits."""
    return lengths.compute_token_quantiles(estimate_tokens(_read_posts(spark, sf_dir)))


def token_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report min, max and mean token counts after deduplication, before the length filter."""
    return lengths.token_stats(get_deduplicated_lengths(_read_posts(spark, sf_dir)))


TOKEN_STATS_SQL = f"""
SELECT min(total_tokens) AS min_tokens, max(total_tokens) AS max_tokens,
       avg(total_tokens) AS avg_tokens
FROM {sql.DEDUPLICATED_POSTS}
"""


def token_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a 50-bin histogram of deduplicated post lengths, clamped to the token limits."""
    return lengths.token_histogram(get_deduplicated_lengths(_read_posts(spark, sf_dir)))


TOKEN_HISTOGRAM_SQL = f"""
WITH clamped AS (SELECT least(greatest(total_tokens, 10), 512) AS n FROM {sql.DEDUPLICATED_POSTS}),
bins AS (SELECT unnest(range(50)) AS bin, min(n) AS low, max(n) - min(n) AS width FROM clamped)
SELECT CAST(bin AS INTEGER) AS bin, low + bin * width / 50 AS lower_edge,
       low + (bin + 1) * width / 50 AS upper_edge, count(n) AS n_rows
FROM bins LEFT JOIN clamped ON bin = least(50 * (n - low) // greatest(width, 1), 49)
GROUP BY ALL
"""


def length_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the range, mean and exact median of the prepared examples' token counts."""
    return lengths.summarize_lengths(
        filter_token_range(get_deduplicated_lengths(_read_posts(spark, sf_dir)))
    )


LENGTH_SUMMARY_SQL = f"""
SELECT count(*) AS n_examples, min(total_tokens) AS min_tokens, max(total_tokens) AS max_tokens,
       avg(total_tokens) AS mean_tokens, median(total_tokens) AS median_tokens
FROM {sql.DEDUPLICATED_POSTS}
WHERE {sql.IN_TOKEN_RANGE}
"""


def length_limit_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the examples and tokens retained under each of five maximum token limits."""
    return lengths.length_limit_sweep(
        get_deduplicated_lengths(_read_posts(spark, sf_dir))
    )


LENGTH_LIMIT_SWEEP_SQL = f"""
SELECT max_tokens,
       count(*) FILTER (total_tokens < 10) AS too_short,
       count(*) FILTER (total_tokens > max_tokens) AS too_long,
       count(*) FILTER (total_tokens BETWEEN 10 AND max_tokens) AS kept,
       CAST(coalesce(sum(total_tokens) FILTER (total_tokens BETWEEN 10 AND max_tokens), 0)
            AS BIGINT) AS kept_tokens
FROM (VALUES (128), (256), (512), (1024), (2048)) AS limits(max_tokens)
LEFT JOIN {sql.DEDUPLICATED_POSTS} AS survivors ON true
GROUP BY max_tokens
"""
