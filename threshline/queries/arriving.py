"""Streaming queries that replay the ``arriving_posts`` table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from threshline.queries import sql
from threshline.sources.scratch import create_scratch_path
from threshline.sources.tables import read_table
from threshline.streaming import feed, ingest, prepare
from threshline.streaming.arrivals import backfill

_FIRST_ARRIVALS_SQL = sql.first_records("arriving_posts", order="arrived_at, record_no")


def _run_stream_with_restarts(
    spark: SparkSession, data_dir: str, job: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Replay ``arriving_posts`` in several batches, restarting the job between batches."""
    posts = read_table(spark, data_dir, "arriving_posts")
    input_path = create_scratch_path(spark, "inbox")
    output_path = create_scratch_path(spark, "streamed")
    return backfill(posts, input_path, lambda stream_df: job(stream_df, output_path))


def ingest_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest incoming posts as raw JSON Lines in micro-batches and read the output back."""
    return _run_stream_with_restarts(spark, sf_dir, ingest.ingest_stream)


INGEST_STREAM_SQL = f"SELECT id, text, {sql.CREATED} FROM arriving_posts"


def ingest_progress_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track record and byte counts per arrival date, with a running total of records."""
    return _run_stream_with_restarts(spark, sf_dir, ingest.ingest_progress_stream)


INGEST_PROGRESS_STREAM_SQL = """
SELECT CAST(make_timestamp(epoch_us(arrived_at)) AS DATE) AS arrival_day, count(*) AS n_records,
       CAST(coalesce(sum(strlen(text)), 0) AS BIGINT) AS text_bytes,
       CAST(sum(count(*)) OVER (ORDER BY arrival_day) AS BIGINT) AS records_so_far
FROM arriving_posts
GROUP BY arrival_day
"""


def prepare_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepare incoming posts, deduplicating by id and assigning splits as the batch job does."""
    return _run_stream_with_restarts(spark, sf_dir, prepare.prepare_stream)


PREPARE_STREAM_SQL = f"""
SELECT id, text, {sql.FORMATTED}, total_tokens, {sql.split_of("id")} AS split
FROM {_FIRST_ARRIVALS_SQL}
WHERE {sql.IN_TOKEN_RANGE}
"""


def funnel_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update per-stage row counts and token statistics as posts arrive."""
    return _run_stream_with_restarts(spark, sf_dir, prepare.funnel_stream)


FUNNEL_STREAM_SQL = f"""
SELECT (SELECT count(*) FROM arriving_posts) AS total_raw,
       (SELECT count(*) FROM arriving_posts WHERE {sql.NON_BLANK}) AS after_null_removal,
       count(*) AS after_deduplication,
       count(*) FILTER ({sql.IN_TOKEN_RANGE}) AS after_token_filter,
       min(total_tokens) AS min_tokens, max(total_tokens) AS max_tokens,
       avg(total_tokens) AS avg_tokens
FROM {_FIRST_ARRIVALS_SQL}
"""


def training_texts_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select training texts from incoming posts, up to a limit of 31,077."""
    return _run_stream_with_restarts(spark, sf_dir, feed.training_texts_stream)


TRAINING_TEXTS_STREAM_SQL = f"""
SELECT record_no, left(text, 600) AS text
FROM (
    SELECT * FROM arriving_posts WHERE {sql.EXCEEDS_MIN_CHARS} ORDER BY arrived_at, record_no LIMIT 31077
)
"""
