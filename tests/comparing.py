"""Test helpers for reading query results and output files and comparing them to expected values."""

from __future__ import annotations

import json
import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "VARCHAR[]": "array<string>", "INTEGER": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read the rows of a Parquet table without Spark."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def read_commit_records(destination: Path) -> list[dict]:
    """Return a destination's completed commit records, oldest first."""
    first_completed = {}
    for path in sorted(destination.glob("_commits/[0-9]*.json")):
        if (text := path.read_text()).endswith("\n"):
            first_completed.setdefault(path.name.partition(".")[0], json.loads(text))
    return list(first_completed.values())


def published(output_dir: Path) -> list[Path]:
    """Resolve a destination, or one of its partitions, to data directories via the commit log."""
    for destination in (output_dir, output_dir.parent):
        runs = []
        for record in read_commit_records(destination):
            previous_runs = runs if record["facts"].get("appends") else []
            runs = [*previous_runs, destination / "_runs" / record["run"]]
        if runs and destination == output_dir:
            return runs
        partitions = [path for run in runs for path in run.iterdir()]
        if matches := [
            path
            for path in partitions
            if path.name.rpartition("=")[2] == output_dir.name
        ]:
            return matches
    return [output_dir]


def list_data_files(output_dir: Path) -> list[Path]:
    """List the published, non-hidden files in ``output_dir``, sorted by path."""
    return sorted(
        path
        for root in published(output_dir)
        for path in root.rglob("*")
        if path.is_file()
        and not any(part[0] in "._" for part in path.relative_to(root).parts)
    )


def read_json_objects(output_dir: Path) -> list[dict]:
    """Read all objects from a directory of JSON Lines files without Spark."""
    lines = [
        line
        for path in list_data_files(output_dir)
        for line in path.read_bytes().splitlines()
    ]
    return [json.loads(line) for line in lines]


def assert_near_80_10_10(splits: list[str]) -> None:
    """Assert that each split's size is within five standard deviations of its expected size."""
    sizes, n = Counter(splits), len(splits)
    assert set(sizes) <= {"train", "val", "test"}
    for split, fraction in {"train": 0.8, "val": 0.1, "test": 0.1}.items():
        assert abs(sizes[split] - fraction * n) <= 2 * math.sqrt(n) + 1


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    relation = connect_duckdb(data_dir).sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    assert df.dtypes == list(zip(relation.columns, expected_types))
    actual = collect_sorted_rows(df)
    expected = sort_rows(relation.fetchall())
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        approx_row = [
            pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert list(actual_row) == approx_row


def get_executed_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
