"""File system helpers that use the session's Hadoop configuration.

Paths are strings with any URI scheme the cluster supports. Only markers, settings and counters
are read or written here; data records always go through Spark tasks.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from datetime import datetime, timezone
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

join = posixpath.join


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not hadoop_fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not hadoop_fs.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in hadoop_fs.listStatus(hadoop_path)
    )


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at or under a path."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.getContentSummary(hadoop_path).getLength()


def write_json(
    spark: SparkSession, path: str, objects: Iterable[Mapping[str, Any]]
) -> None:
    """Write a small number of JSON objects to a new file, one per line."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(hadoop_fs.create(hadoop_path, False)) as stream:
        stream.write("".join(json.dumps(item) + "\n" for item in objects).encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(hadoop_fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a file containing a single JSON object."""
    return json.loads(read_text(spark, path))


def generate_unique_name() -> str:
    """Generate a unique name that sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def create_session_directory(spark: SparkSession, parent: str, purpose: str) -> str:
    """Create a directory under ``parent`` that is deleted when the application exits."""
    path = join(parent, f"{purpose}-{generate_unique_name()}")
    create_directory(spark, path)
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def folder_kept_on_success(spark: SparkSession, new_path: str) -> Iterator[None]:
    """Create a directory, which must not already exist, and delete it if the block fails."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, new_path)
    if hadoop_fs.exists(hadoop_path):
        raise FileExistsError(new_path)
    create_directory(spark, new_path)
    try:
        yield
    except BaseException:
        hadoop_fs.delete(hadoop_path, True)
        raise


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden staging directory under ``parent`` and delete it when the block exits."""
    path = join(parent, f"_staging-{generate_unique_name()}")
    create_directory(spark, path)
    try:
        yield path
    finally:
        hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
        hadoop_fs.delete(hadoop_path, True)
