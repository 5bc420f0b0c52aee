"""Derive an ordering column from each record's file path and position within the file."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshline.operators.joins import fits_broadcast

# Spark lists a local file as file:///name, but its tasks report it as file:/name.
_EMPTY_HOST_PATTERN = r"^([^:/]+):///"


def _natural_sort_key(path: str) -> tuple[list[str | int], str]:
    """Return a natural sort key that orders ``part-9`` before ``part-10``."""
    parts = re.split(r"([0-9]+)", path)
    return [int(part) if i % 2 else part for i, part in enumerate(parts)], path


def _compute_file_offsets(scan_df: DataFrame) -> DataFrame:
    """Assign each input ``_file`` an equal-sized range of positions beginning at ``_start``."""
    paths = sorted(scan_df.inputFiles(), key=_natural_sort_key)
    stride = 2**62 // max(len(paths), 1)
    offsets = {
        "_file": pa.array(
            [re.sub(_EMPTY_HOST_PATTERN, r"\1:/", path) for path in paths], pa.string()
        ),
        "_start": pa.array(range(0, stride * len(paths), stride), pa.int64()),
    }
    offsets_df = scan_df.sparkSession.createDataFrame(pa.table(offsets))
    return F.broadcast(offsets_df) if fits_broadcast(offsets_df) else offsets_df


def _position_in_file() -> Column:
    """Return the block's byte offset plus the row index, assuming at least one byte per row."""
    block, row_index = F.col("_block"), F.col("_row")
    start = block["file_block_start"]
    length = block["file_block_length"]
    in_bounds = (row_index < length) | (start + length == block["file_size"])
    error_message = (
        "a block has more rows than bytes; raise spark.sql.files.openCostInBytes"
    )
    return F.when(in_bounds, start + row_index).otherwise(F.raise_error(error_message))


def with_file_order(scan_df: DataFrame, output_col: str = "seq") -> DataFrame:
    """Add a unique position that orders rows by file path, then by position within the file.

    ``scan_df`` must come directly from a file reader. Each task numbers the rows it reads, so
    even a single large file is numbered in parallel, and task retries produce the same values.
    Positions are not consecutive. Their order is deterministic, but their values depend on how
    Spark splits the files, so materialize them before using them in more than one job.
    """
    block_cols = [
        "_metadata.file_block_start",
        "_metadata.file_block_length",
        "_metadata.file_size",
    ]
    annotated_df = scan_df.select(
        "*",
        F.regexp_replace("_metadata.file_path", _EMPTY_HOST_PATTERN, "$1:/").alias(
            "_file"
        ),
        F.struct(*block_cols).alias("_block"),
        # The lower 33 bits hold the row index within the partition.
        (F.monotonically_increasing_id() % 2**33).alias("_row"),
    )
    file_offset = F.coalesce(
        "_start", F.raise_error(F.concat(F.lit("unlisted file "), "_file"))
    )
    position = (file_offset + _position_in_file()).alias(output_col)
    return annotated_df.join(_compute_file_offsets(scan_df), "_file", "left").select(
        position, *scan_df.columns
    )
