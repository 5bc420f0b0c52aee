"""Ingest streaming records and track daily ingestion metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threshline.operators.cleaning import project_raw
from threshline.operators.summaries import total
from threshline.sources import schemas
from threshline.sources.jsonl import read_jsonl_output, save_jsonl
from threshline.sources.publishing import APPENDS
from threshline.streaming.batches import Batch, Progress, list_batch_paths, run_batches

_DAILY_PROGRESS_SCHEMA = (
    "arrival_day date, n_records bigint, text_bytes bigint, records_so_far bigint"
)
_SECONDS_PER_DAY = 86_400


def ingest_stream(
    arrivals: DataFrame, destination: str, every: str | None = None
) -> DataFrame:
    """Append incoming records as raw JSON Lines and return all records ingested so far."""
    spark = arrivals.sparkSession

    def write_batch(batch: Batch) -> Progress:
        n_written = save_jsonl(batch.rows, batch.folder)
        return {"n_records": batch.progress_before.get("n_records", 0) + n_written}

    run_batches(project_raw(arrivals), destination, write_batch, every)
    return read_jsonl_output(spark, list_batch_paths(spark, destination), schemas.RAW)


def ingest_progress_stream(
    arrivals: DataFrame, destination: str, every: str | None = None
) -> DataFrame:
    """Save the record count, text bytes and running total per UTC arrival day after every batch.

    Each batch is merged into the saved aggregates, so late records always count toward their
    arrival day. The single-partition window only processes one row per day. Returns the latest
    metrics.
    """
    epoch_day = F.floor(F.unix_seconds("arrived_at") / _SECONDS_PER_DAY).cast("int")
    record_metrics_df = arrivals.select(
        F.date_from_unix_date(epoch_day).alias("arrival_day"),
        F.lit(1).alias("n_records"),
        F.octet_length("text").alias("text_bytes"),
    )

    def update_daily_totals(batch: Batch) -> Progress:
        previous_paths = [batch.folder_of(batch.number - 1)] if batch.number else []
        daily_totals_df = (
            read_jsonl_output(
                batch.rows.sparkSession, previous_paths, _DAILY_PROGRESS_SCHEMA
            )
            .unionByName(batch.rows, allowMissingColumns=True)
            .groupBy("arrival_day")
            .agg(*[total(name).alias(name) for name in ("n_records", "text_bytes")])
            .withColumn(
                "records_so_far", F.sum("n_records").over(Window.orderBy("arrival_day"))
            )
        )
        return {"n_days": save_jsonl(daily_totals_df, batch.folder)}

    spark = arrivals.sparkSession
    run_batches(
        record_metrics_df, destination, update_daily_totals, every, {APPENDS: False}
    )
    return read_jsonl_output(
        spark, list_batch_paths(spark, destination), _DAILY_PROGRESS_SCHEMA
    )
