"""Queries that audit which posts are dropped during preparation and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threshline.operators import disposition
from threshline.operators.profiling import with_site
from threshline.queries import sql
from threshline.sources.tables import read_table


def _disposition_sql(non_blank: str, tokens: str) -> str:
    """A subquery with each post's outcome under one white space rule."""
    return f"""(
        SELECT seq, text, CASE WHEN {non_blank} THEN {tokens} END AS total_tokens,
               min(CASE WHEN {non_blank} THEN seq END) OVER (PARTITION BY id) AS first_seq,
               CASE WHEN total_tokens IS NULL THEN 'blank'
                    WHEN seq > first_seq THEN 'duplicate'
                    WHEN total_tokens < 10 THEN 'too_short'
                    WHEN total_tokens > 512 THEN 'too_long'
                    ELSE 'kept' END AS fate
        FROM upstream_posts
    )"""


def record_disposition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each post is retained and, if not, which preparation stage drops it."""
    return disposition.record_disposition(read_table(spark, sf_dir, "upstream_posts"))


RECORD_DISPOSITION_SQL = f"""
SELECT seq, CASE WHEN text IS NULL THEN 'null_text' ELSE fate END AS outcome, total_tokens,
       CASE WHEN fate = 'duplicate' THEN first_seq END AS first_seq
FROM {_disposition_sql(sql.NON_BLANK, sql.TOKENS)}
"""


def whitespace_rule_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare post outcomes under the ASCII space and Unicode whitespace rules."""
    return disposition.whitespace_rule_differences(
        read_table(spark, sf_dir, "upstream_posts")
    )


WHITESPACE_RULE_DIFFERENCES_SQL = f"""
SELECT plain.fate AS space_outcome, wide.fate AS unicode_outcome, count(*) AS n_rows,
       count(*) FILTER (plain.total_tokens <> wide.total_tokens) AS n_tokens_differ
FROM {_disposition_sql(sql.NON_BLANK, sql.TOKENS)} AS plain
JOIN {_disposition_sql(f"{sql.WORD_COUNT} > 0", sql.UNICODE_TOKENS)} AS wide USING (seq)
GROUP BY ALL
"""


def id_collision_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List repeated ids, with counts that distinguish true duplicates from id collisions."""
    return disposition.id_collision_report(
        with_site(read_table(spark, sf_dir, "upstream_posts"))
    )


ID_COLLISION_REPORT_SQL = f"""
SELECT id, count(*) AS n_rows, count(DISTINCT text) AS n_texts,
       count(DISTINCT metadata.site) AS n_sites, min(seq) AS first_seq
FROM upstream_posts
WHERE {sql.NON_BLANK}
GROUP BY id
HAVING count(*) > 1
"""


def dedup_loss_by_site(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count posts dropped by deduplication per site, separating duplicates from id collisions."""
    return disposition.dedup_loss_by_site(
        with_site(read_table(spark, sf_dir, "upstream_posts"))
    )


DEDUP_LOSS_BY_SITE_SQL = f"""
WITH judged AS (
    SELECT metadata.site AS site,
           CASE WHEN seq = first_value(seq) OVER same_id THEN 'kept'
                WHEN text = first_value(text) OVER same_id THEN 'text'
                WHEN metadata.site IS NOT DISTINCT FROM first_value(metadata.site) OVER same_id
                THEN 'site'
                ELSE 'other' END AS fate
    FROM upstream_posts
    WHERE {sql.NON_BLANK}
    WINDOW same_id AS (PARTITION BY id ORDER BY seq)
)
SELECT site, count(*) FILTER (fate = 'kept') AS kept,
       count(*) FILTER (fate = 'text') AS lost_same_text,
       count(*) FILTER (fate = 'site') AS lost_same_site,
       count(*) FILTER (fate = 'other') AS lost_other_site
FROM judged
GROUP BY site
"""
