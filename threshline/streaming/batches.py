"""Exactly-once output for streaming jobs.

A job's runs, commit log and checkpoint are all stored under its destination to keep them in sync.
Each micro-batch is one run, committed under its batch ID along with the job's progress. When Spark
replays the last batch after a restart, it is skipped if already committed and reprocessed otherwise.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from threshline.sources import filesystem as fs
from threshline.sources.commits import CommitLog
from threshline.sources.publishing import APPENDS, list_published_runs

log = logging.getLogger(__name__)

Progress = dict[str, Any]


@dataclass(frozen=True)
class Batch:
    """A micro-batch, its output run directory, and the progress as of the previous batch."""

    rows: DataFrame
    number: int
    folder: str
    progress_before: Progress
    commits: CommitLog

    def folder_of(self, batch_id: int) -> str:
        """Return the run directory of a previously committed batch."""
        return self.commits.get(batch_id).folder


def run_batches(
    stream_df: DataFrame,
    destination: str,
    process_batch: Callable[[Batch], Progress],
    every: str | None = None,
    metadata: Mapping[str, Any] | None = None,
) -> None:
    """Call ``process_batch`` on each new batch to write its output and return cumulative progress.

    Returns once all available data is processed. If ``every`` is a trigger interval such as
    ``"1 minute"``, the query keeps polling for new data. ``metadata`` is stored with every commit.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_log = CommitLog(batch_df.sparkSession, destination)
        if commit_log.get(batch_id):
            return
        with commit_log.committing(batch_id) as run:
            previous_progress = (
                commit_log.get(batch_id - 1).facts["progress"] if batch_id else {}
            )
            progress = process_batch(
                Batch(batch_df, batch_id, run.folder, previous_progress, commit_log)
            )
            run.facts.update({APPENDS: True, **(metadata or {}), "progress": progress})
        log.info("After batch %d of %s: %s", batch_id, destination, progress)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.trigger(**trigger).foreachBatch(commit_batch)
    query = writer.start(
        checkpointLocation=_checkpoint(stream_df.sparkSession, destination)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _checkpoint(spark: SparkSession, destination: str) -> str:
    """Return the checkpoint path, raising if the destination has commits but no checkpoint.

    Without a checkpoint, batch IDs restart at 0 and new batches would be skipped as committed.
    """
    checkpoint_dir = fs.join(destination, "_checkpoint")
    if not fs.exists(spark, checkpoint_dir) and CommitLog(spark, destination).get(0):
        raise ValueError(f"{destination} has output but no checkpoint of a stream")
    return checkpoint_dir


def read_progress(spark: SparkSession, destination: str) -> Progress:
    """Return the progress saved with the last committed batch, or an empty dict if there is none."""
    latest_run = CommitLog(spark, destination).latest()
    return latest_run.facts["progress"] if latest_run else {}


def list_batch_paths(spark: SparkSession, destination: str) -> list[str]:
    """Return the run directories that make up a job's current output."""
    return [run.folder for run in list_published_runs(spark, destination)]
