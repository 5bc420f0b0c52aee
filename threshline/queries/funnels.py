"""Funnel metrics for a preparation run, computed without writing any examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threshline.operators import funnel
from threshline.operators.profiling import with_site
from threshline.plans.report import write_corpus_report
from threshline.queries import sql
from threshline.sources.jsonl import write_stats
from threshline.sources.scratch import create_scratch_path
from threshline.sources.tables import read_table


def funnel_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the seven stage and split counts for the reproducible pipeline."""
    stats = funnel.compute_funnel_stats(read_table(spark, sf_dir, "upstream_posts"))
    return write_stats(stats, create_scratch_path(spark, "stats"))


FUNNEL_STATS_SQL = f"""
WITH kept AS (SELECT {sql.split_of("id")} AS split FROM {sql.DEDUPLICATED_POSTS} WHERE {sql.IN_TOKEN_RANGE})
SELECT unnest(['01_total_raw', '02_after_null_removal', '03_after_deduplication',
               '04_after_length_filter']) AS metric,
       unnest([n_raw, n_non_blank, n_first, n_kept]) AS value
FROM {sql.STAGE_COUNTS}
UNION ALL SELECT '05_train_samples', count(*) FROM kept WHERE split = 'train'
UNION ALL SELECT '06_val_samples', count(*) FROM kept WHERE split = 'val'
UNION ALL SELECT '07_test_samples', count(*) FROM kept WHERE split = 'test'
"""


def run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the ten-field run summary, using Unicode whitespace and exact splits."""
    summary = funnel.summarize_run(read_table(spark, sf_dir, "upstream_posts"))
    return write_stats(summary, create_scratch_path(spark, "stats"))


RUN_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM upstream_posts) AS total_raw,
       (SELECT count(*) FROM upstream_posts WHERE {sql.WORD_COUNT} > 0) AS after_null_removal,
       count(*) AS after_deduplication,
       count(*) FILTER ({sql.IN_TOKEN_RANGE}) AS after_token_filter,
       after_token_filter * 8 // 10 AS train_samples,
       after_token_filter * 9 // 10 - train_samples AS val_samples,
       after_token_filter - train_samples - val_samples AS test_samples,
       CAST(sum(total_tokens) // nullif(count(*), 0) AS BIGINT) AS mean_tokens,
       min(total_tokens) AS min_tokens,
       max(total_tokens) AS max_tokens
FROM {sql.first_records_unicode()}
"""


def stage_attrition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the posts retained and dropped at each cleaning stage."""
    return funnel.stage_attrition(read_table(spark, sf_dir, "upstream_posts"))


STAGE_ATTRITION_SQL = f"""
SELECT metric AS stage, value AS rows_left,
       lag(value) OVER (ORDER BY metric) - value AS rows_removed
FROM ({FUNNEL_STATS_SQL})
WHERE metric < '05'
"""

_FLAGGED_POSTS_SQL = f"""(
    SELECT post.metadata.site AS site, row_number() OVER (ORDER BY seq) AS place,
           trim(post.text, ' ') <> '' AS non_blank, total_tokens
    FROM upstream_posts AS post LEFT JOIN {sql.DEDUPLICATED_POSTS} AS survivor USING (seq)
)"""
_STAGE_COUNTS_SQL = f"""
    count(place) AS total_raw,
    count(*) FILTER (non_blank) AS after_null_removal,
    count(total_tokens) AS after_deduplication,
    count(*) FILTER ({sql.IN_TOKEN_RANGE}) AS after_token_filter
"""


def funnel_by_site(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the posts remaining after each stage, grouped by site."""
    return funnel.compute_funnel_by_group(
        with_site(read_table(spark, sf_dir, "upstream_posts")), "site"
    )


FUNNEL_BY_SITE_SQL = f"""
SELECT site, {_STAGE_COUNTS_SQL}, avg(total_tokens) FILTER ({sql.IN_TOKEN_RANGE}) AS mean_tokens
FROM {_FLAGGED_POSTS_SQL}
GROUP BY site
"""


def funnel_by_cap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare runs capped at the first N posts with the full run to measure sampling bias."""
    return funnel.funnel_by_cap(read_table(spark, sf_dir, "upstream_posts"))


FUNNEL_BY_CAP_SQL = f"""
SELECT coalesce(CAST(n AS VARCHAR), 'all') AS cap, {_STAGE_COUNTS_SQL},
       after_token_filter / nullif(total_raw, 0) AS kept_share
FROM (VALUES (1000), (10000), (100000), (500000), (NULL)) AS caps(n)
LEFT JOIN {_FLAGGED_POSTS_SQL} AS posts ON place <= coalesce(n, place)
GROUP BY n
"""


def sampled_funnel_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate a full run's funnel counts from a 10% random sample of ids."""
    return funnel.estimate_funnel_from_sample(
        read_table(spark, sf_dir, "upstream_posts")
    )


def corpus_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the stage, split and length report tables and return their values."""
    posts = read_table(spark, sf_dir, "upstream_posts")
    return write_corpus_report(posts, create_scratch_path(spark, "report")).values()


CORPUS_REPORT_SQL = f"""
WITH counts AS {sql.STAGE_COUNTS},
kept AS (
    SELECT total_tokens AS n, min(total_tokens) OVER () AS low, max(total_tokens) OVER () AS high
    FROM {sql.DEDUPLICATED_POSTS}
    WHERE {sql.IN_TOKEN_RANGE}
),
sizes AS (
    SELECT unnest(['train', 'val', 'test']) AS split, n_kept,
           unnest([n_kept * 8 // 10, n_kept * 9 // 10 - n_kept * 8 // 10,
                   n_kept - n_kept * 9 // 10]) AS size
    FROM counts
)
SELECT 'stages' AS figure, unnest(['raw', 'non_blank', 'deduplicated', 'in_range']) AS label,
       CAST(unnest([n_raw, n_non_blank, n_first, n_kept]) AS DOUBLE) AS value
FROM counts
UNION ALL SELECT 'splits', split, size FROM sizes
UNION ALL SELECT 'split_percent', split, 100 * size / nullif(n_kept, 0) FROM sizes
UNION ALL SELECT 'lengths', 'mean', avg(n) FROM kept
UNION ALL SELECT 'lengths', 'median', median(n) FROM kept
UNION ALL
SELECT 'lengths', CAST(bin AS VARCHAR), count(n)
FROM range(50) AS bins(bin)
LEFT JOIN kept ON bin = least(50 * (n - low) // greatest(high - low, 1), 49)
GROUP BY bin
"""
