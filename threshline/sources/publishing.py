"""Atomically overwrite or append to an output without renaming, copying or deleting data.

A job writes to a new run directory under its destination and then commits it. Readers resolve paths
through the commit log, so they see the complete previous version before the commit and the complete
new version after it, even if the job is interrupted. A job can therefore read the output it replaces.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrameWriter, SparkSession

from threshline.sources import filesystem as fs
from threshline.sources.commits import RUNS_FOLDER, CommitLog, OutputRun

# Commit metadata key that marks a run as an append rather than an overwrite.
APPENDS = "appends"


@contextmanager
def publishing(spark: SparkSession, destination: str) -> Iterator[OutputRun]:
    """Yield a run that becomes the destination's output if the block succeeds."""
    commit_log = CommitLog(spark, destination)
    with commit_log.committing(commit_log.size()) as run:
        yield run


def list_published_runs(spark: SparkSession, destination: str) -> list[OutputRun]:
    """Return the runs that make up a destination's current output, oldest first."""
    commit_log = CommitLog(spark, destination)
    runs = []
    for commit_id in reversed(range(commit_log.size())):
        runs.append(commit_log.get(commit_id))
        if not runs[-1].facts.get(APPENDS):
            break
    return runs[::-1]


def is_destination(spark: SparkSession, path: str) -> bool:
    """Return whether any job has started a run under a path."""
    return fs.exists(spark, fs.join(path, RUNS_FOLDER))


def resolve_input_paths(spark: SparkSession, source: str | list[str]) -> list[str]:
    """Resolve a destination to its published run directories, passing other paths through."""
    if not isinstance(source, str):
        return source
    if not is_destination(spark, source):
        return [source]
    return [run.folder for run in list_published_runs(spark, source)]


def list_superseded_run_paths(
    spark: SparkSession, destination: str, keep: int = 1
) -> list[str]:
    """Return the run directories that can be expired while retaining the last ``keep`` versions.

    Includes directories orphaned by interrupted runs, but none newer than the oldest retained run.
    """
    if keep < 1:
        raise ValueError(f"the published version must be kept, got keep={keep}")
    runs = list(CommitLog(spark, destination).runs())
    versions = [run for run in runs if not run.facts.get(APPENDS)]
    if not versions:
        return []
    oldest_retained_path = min(
        run.folder for run in runs[runs.index(versions[-keep:][0]) :]
    )
    root = fs.join(destination, RUNS_FOLDER)
    run_paths = (fs.join(root, name) for name in fs.list_directory(spark, root))
    return [path for path in run_paths if path < oldest_retained_path]


def get_partition_path(root: str, partition_col: str, value: str) -> str:
    """Return the directory that :func:`write_partitioned` uses for a partition value."""
    return fs.join(root, f"{partition_col}={value}")


def write_partitioned(
    spark: SparkSession,
    writer: DataFrameWriter,
    partition_col: str,
    values: Sequence[str],
    root: str,
) -> None:
    """Write partitioned output in one pass, with a directory for each of ``values``, even if empty."""
    writer.partitionBy(partition_col).save(root, mode="append")
    prefix = f"{partition_col}="
    entries = fs.list_directory(spark, root)
    written_values = {
        entry.removeprefix(prefix) for entry in entries if entry.startswith(prefix)
    }
    if not written_values <= set(values):
        raise ValueError(
            f"{partition_col} must be one of {values}, not {sorted(written_values - set(values))}"
        )
    for value in set(values) - written_values:
        fs.create_directory(spark, get_partition_path(root, partition_col, value))
