"""Queries that shuffle the corpus and split it into train, val and test sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threshline.config import PrepareConfig
from threshline.operators import ordering, splits
from threshline.operators.cleaning import drop_blank_text
from threshline.operators.dedup import dedup_first
from threshline.operators.preparation import prepare_corpus
from threshline.queries import sql
from threshline.sources.tables import read_table


def seeded_shuffle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each post a position in a reproducible random order for training."""
    posts = read_table(spark, sf_dir, "upstream_posts")
    return ordering.seeded_shuffle(posts.select("seq", "id", "text"), key="seq")


SEEDED_SHUFFLE_SQL = (
    f"SELECT seq, id, text, {sql.position('seq')} AS position FROM upstream_posts"
)


def split_random(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Randomly assign posts to train, val and test in an approximate 80/10/10 ratio."""
    posts = read_table(spark, sf_dir, "upstream_posts")
    return splits.split_random(posts.select("seq", "id"), key="seq")


def split_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle the deduplicated posts and split them at exact 80% and 90% boundaries."""
    posts = drop_blank_text(read_table(spark, sf_dir, "upstream_posts"))
    return splits.split_exact(dedup_first(posts.select("id", "seq")), key="id")


SPLIT_EXACT_SQL = f"""
SELECT id, seq, {sql.position("id")} AS position, {sql.exact_split_of("id")} AS split
FROM {sql.DEDUPLICATED_POSTS}
"""


def split_by_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split by id hash, so equal ids share a split and any engine can reproduce the result."""
    posts = read_table(spark, sf_dir, "upstream_posts")
    return splits.split_by_key(posts.select("seq", "id"), key="id")


SPLIT_BY_ID_SQL = f"""
SELECT seq, id, {sql.bucket("id")} AS bucket, {sql.split_of("id")} AS split FROM upstream_posts
"""


def split_by_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split prepared examples by text so identical questions cannot leak across splits."""
    posts = read_table(spark, sf_dir, "upstream_posts")
    return prepare_corpus(posts, PrepareConfig(split_on=("text",))).drop(
        "formatted_text"
    )


SPLIT_BY_TEXT_SQL = f"""
SELECT id, text, total_tokens, {sql.split_of("text")} AS split
FROM {sql.DEDUPLICATED_POSTS}
WHERE {sql.IN_TOKEN_RANGE}
"""
