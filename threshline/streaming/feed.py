"""Ingest training texts from a stream until a quota is reached."""

from __future__ import annotations

from pyspark.sql import DataFrame

from threshline.config import ARRIVAL_ORDER, FEED_QUOTA
from threshline.operators.caps import take_first
from threshline.operators.training import select_training_texts
from threshline.sources.scratch import temporary_tables
from threshline.sources.tables import read_parquet, save_parquet
from threshline.streaming.batches import Batch, Progress, list_batch_paths, run_batches


def _save_first_n_texts(batch: Batch, limit: int) -> int:
    """Write the first ``limit`` texts of a batch and return the number written.

    Each scan of a micro-batch rereads all its columns, so the truncated texts are materialized once
    before the limit is applied.
    """
    with temporary_tables(batch.rows.sparkSession, batch.folder) as materializer:
        batch_df = materializer(batch.rows)
        selected_df = (
            batch_df
            if batch_df.count() <= limit
            else take_first(batch_df, limit, ARRIVAL_ORDER)
        )
        return save_parquet(selected_df, batch.folder)


def training_texts_stream(
    arrivals: DataFrame,
    destination: str,
    quota: int = FEED_QUOTA,
    every: str | None = None,
) -> DataFrame:
    """Filter texts by minimum length, truncate them, and append up to ``quota`` in arrival order.

    The quota applies across all batches and restarts. Once it is reached, batches are no longer read.
    Returns the ``record_no`` and ``text`` of all rows written to Parquet so far.
    """
    spark = arrivals.sparkSession
    texts_df = select_training_texts(arrivals.select(*ARRIVAL_ORDER, "text"), cap=None)

    def process_batch(batch: Batch) -> Progress:
        n_written = batch.progress_before.get("n_texts", 0)
        return {
            "n_texts": n_written
            + (
                _save_first_n_texts(batch, quota - n_written)
                if n_written < quota
                else 0
            )
        }

    run_batches(texts_df, destination, process_batch, every)
    return read_parquet(
        spark, list_batch_paths(spark, destination), "record_no bigint, text string"
    )
