"""Write the input datasets for model training."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from threshline.config import FEED_QUOTA, MAX_TOKENS, RECORD_CAP
from threshline.operators.tokenization import Tokenizer, tokenize_corpus
from threshline.operators.training import select_training_texts
from threshline.sources.jsonl import read_jsonl_output
from threshline.sources.publishing import publishing
from threshline.sources.split_folders import resolve_split_paths
from threshline.sources.tables import read_parquet, read_upstream, save_parquet

log = logging.getLogger(__name__)


def _publish(feed: DataFrame, destination: str) -> DataFrame:
    spark = feed.sparkSession
    with publishing(spark, destination) as run:
        n_texts = save_parquet(feed, run.folder)
    log.info("Selected %d texts into %s", n_texts, destination)
    return read_parquet(spark, [run.folder], feed.schema)


def write_training_texts(
    spark: SparkSession,
    source: str,
    destination: str,
    cap: int = RECORD_CAP,
    file_format: str = "parquet",
) -> DataFrame:
    """Truncate the first ``cap`` source texts that pass the length filter and write to Parquet."""
    posts = read_upstream(spark, source, file_format).select("seq", "text")
    return _publish(select_training_texts(posts, cap), destination)


def write_training_feed(
    spark: SparkSession,
    source: str,
    destination: str,
    tokenizer: Tokenizer,
    cap: int = FEED_QUOTA,
    max_length: int = MAX_TOKENS,
    file_format: str = "parquet",
) -> DataFrame:
    """Write texts like :func:`write_training_texts`, adding ``input_ids`` and ``n_tokens``."""
    posts = read_upstream(spark, source, file_format).select("seq", "text")
    feed = tokenize_corpus(
        select_training_texts(posts, cap), tokenizer, max_length=max_length
    )
    return _publish(feed.drop("truncated"), destination)


def write_train_split_feed(
    spark: SparkSession,
    dataset_path: str,
    destination: str,
    tokenizer: Tokenizer,
    max_length: int = MAX_TOKENS,
) -> DataFrame:
    """Write a feed from a prepared dataset's full train split, keeping val and test held out."""
    train = read_jsonl_output(
        spark,
        resolve_split_paths(spark, dataset_path)["train"],
        "id string, text string",
    )
    feed = tokenize_corpus(
        select_training_texts(train, cap=None), tokenizer, max_length=max_length
    )
    return _publish(feed.drop("truncated"), destination)
