"""Scratch storage for intermediate data that survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from threshline.session import is_local_mode
from threshline.sources import filesystem as fs

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_OWN_FOLDER_SETTING = "threshline.local.scratch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get(_OWN_FOLDER_SETTING, None)
    )
    if configured_dir:
        return configured_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="threshline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.conf.set(_OWN_FOLDER_SETTING, Path(temp_dir).as_uri())
    return spark.conf.get(_OWN_FOLDER_SETTING)


def create_workspace(spark: SparkSession, purpose: str) -> str:
    """Create a directory in shared storage that is deleted when the application exits."""
    return fs.create_session_directory(spark, shared_folder(spark), purpose)


def create_scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path inside a newly created workspace."""
    return fs.join(create_workspace(spark, name), name)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and return a DataFrame that reads it back.

    Later scans benefit from column pruning, and executor loss does not trigger recomputation.
    """
    return _materialize(df, create_scratch_path(df.sparkSession, "table"))


@contextmanager
def temporary_tables(
    spark: SparkSession,
    parent: str | None = None,
    options: Mapping[str, str] | None = None,
) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted when the block exits.

    Each table gets a hidden staging directory under ``parent``, which defaults to
    :func:`shared_folder`. ``options`` are passed to the Parquet writer.
    """

    def materialize_temp_table(df: DataFrame) -> DataFrame:
        staging_dir = stack.enter_context(
            fs.staging_folder(spark, parent or shared_folder(spark))
        )
        return _materialize(df, fs.join(staging_dir, "table"), options)

    with ExitStack() as stack:
        yield materialize_temp_table


@contextmanager
def temporary_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in the block.

    Otherwise, shuffle files remain until the JVM garbage-collects the plan that wrote them.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _materialize(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
