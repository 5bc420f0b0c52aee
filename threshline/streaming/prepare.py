"""Prepare streaming records incrementally, matching the result of a single batch run.

Spark's streaming deduplication keeps an arbitrary record within a batch and shuffles every record
of a hot key to one task. Instead, each micro-batch is read once and reduced to one row per key, as
in a batch job, and only those keys are checked against the keys of earlier batches. Seen keys are
committed with their batch. They never expire, and no record is dropped for arriving late.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshline.config import ARRIVING, PrepareConfig
from threshline.operators.funnel import STAGE_METRICS, stage_count_aggs
from threshline.operators.joins import with_membership_flag
from threshline.operators.preparation import prepare_corpus, dedup_with_counts
from threshline.plans.counters import RunCounters
from threshline.plans.prepare import stage_examples
from threshline.sources import filesystem as fs
from threshline.sources.commits import CommitLog
from threshline.sources.scratch import temporary_tables
from threshline.sources.split_folders import get_run_split_paths, read_splits
from threshline.sources.tables import read_parquet
from threshline.streaming.batches import (
    Batch,
    Progress,
    list_batch_paths,
    read_progress,
    run_batches,
)

_SEEN_KEYS_DIR = "_seen/keys"


def _get_seen_key_batch_ids(n_batches: int) -> list[int]:
    """Return the IDs of the batches that together store all keys from the first ``n_batches``.

    Keys are compacted like a binary counter: the m-th batch stores the keys of the last k batches,
    where k is the value of the lowest set bit of m. The full history therefore spans O(log m)
    directories.
    """
    set_bits = [bit for bit in range(n_batches.bit_length()) if n_batches >> bit & 1]
    return [(n_batches >> bit << bit) - 1 for bit in set_bits]


def _deduplicate_across_batches(
    deduped_df: DataFrame, batch: Batch, config: PrepareConfig
) -> DataFrame:
    """Save the batch's keys and null out ``total_tokens`` for keys seen in earlier batches."""
    keys_df = deduped_df.filter(F.isnotnull("total_tokens")).select(*config.keys)

    def read_seen_keys(batch_ids: list[int]) -> DataFrame:
        paths = [
            fs.join(batch.folder_of(batch_id), _SEEN_KEYS_DIR) for batch_id in batch_ids
        ]
        return read_parquet(deduped_df.sparkSession, paths, keys_df.schema)

    previous_ids = _get_seen_key_batch_ids(batch.number)
    ids_to_compact = [
        batch_id
        for batch_id in previous_ids
        if batch_id not in _get_seen_key_batch_ids(batch.number + 1)
    ]
    compacted_keys_df = (
        keys_df.union(read_seen_keys(ids_to_compact)).distinct()
        if ids_to_compact
        else keys_df
    )
    compacted_keys_df.write.parquet(fs.join(batch.folder, _SEEN_KEYS_DIR))
    if not previous_ids:
        return deduped_df
    flagged_df = with_membership_flag(deduped_df, read_seen_keys(previous_ids), "_seen")
    return flagged_df.withColumn(
        "total_tokens", F.when(~F.col("_seen"), F.col("total_tokens"))
    )


def _process_stream(
    arrivals: DataFrame,
    destination: str,
    config: PrepareConfig,
    every: str | None,
    with_text: bool,
    process: Callable[[DataFrame, str], RunCounters],
) -> None:
    """Run ``process`` on each batch's deduplicated rows and run folder, and save the counters."""

    def process_batch(batch: Batch) -> Progress:
        with temporary_tables(batch.rows.sparkSession, batch.folder) as materialize:
            deduped_df = materialize(
                dedup_with_counts(batch.rows, config, with_text=with_text)
            )
            batch_counters = process(
                _deduplicate_across_batches(deduped_df, batch, config), batch.folder
            )
        return asdict(RunCounters(**batch.progress_before) + batch_counters)

    first_commit = CommitLog(arrivals.sparkSession, destination).get(0)
    if (
        first_commit
        and PrepareConfig.from_json(first_commit.facts["settings"]) != config
    ):
        raise ValueError(
            f"{destination} was begun with other settings: {first_commit.facts['settings']}"
        )
    run_batches(
        arrivals, destination, process_batch, every, {"settings": asdict(config)}
    )


def prepare_stream(
    arrivals: DataFrame,
    destination: str,
    config: PrepareConfig = ARRIVING,
    every: str | None = None,
) -> DataFrame:
    """Append one example per new key to train, val or test, and return all examples so far."""
    if config.split_method == "exact":
        raise ValueError(
            "exact split sizes need the whole corpus; a stream has no last record"
        )

    def write_examples(deduped_df: DataFrame, folder: str) -> RunCounters:
        return stage_examples(deduped_df, folder, config).counters

    _process_stream(arrivals, destination, config, every, True, write_examples)
    split_paths = get_run_split_paths(
        list_batch_paths(arrivals.sparkSession, destination)
    )
    schema = prepare_corpus(arrivals, config, split=False).schema
    return read_splits(arrivals.sparkSession, split_paths, schema)


def funnel_stream(
    arrivals: DataFrame,
    destination: str,
    config: PrepareConfig = ARRIVING,
    every: str | None = None,
) -> DataFrame:
    """Save stage counts and token length statistics after every batch, without writing examples.

    Returns one row with the latest metrics.
    """

    def compute_stage_counts(deduped_df: DataFrame, _folder: str) -> RunCounters:
        return RunCounters(**deduped_df.agg(*stage_count_aggs(config)).first().asDict())

    _process_stream(arrivals, destination, config, every, False, compute_stage_counts)
    counters = RunCounters(**read_progress(arrivals.sparkSession, destination))
    n_texts = counters.after_deduplication
    metrics = {
        **{
            name: pa.array([getattr(counters, name)], pa.int64())
            for name in STAGE_METRICS
        },
        "min_tokens": pa.array([counters.min_tokens], pa.int32()),
        "max_tokens": pa.array([counters.max_tokens], pa.int32()),
        "avg_tokens": pa.array(
            [counters.sum_tokens / n_texts if n_texts else None], pa.float64()
        ),
    }
    return arrivals.sparkSession.createDataFrame(pa.table(metrics))
