"""Assign sequence numbers to downloaded records for row caps and keep-first deduplication."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threshline.functions.running import progress_counter, exclusive_running_sum
from threshline.operators.joins import broadcast_if_small
from threshline.operators.raw_lines import with_parsed_record
from threshline.operators.summaries import total
from threshline.sources import schemas
from threshline.sources.file_order import with_file_order
from threshline.sources.jsonl import read_lines
from threshline.sources.publishing import publishing
from threshline.sources.scratch import temporary_tables
from threshline.sources.tables import read_parquet, save_parquet

log = logging.getLogger(__name__)

_FILE_BLOCK_COLUMNS = ["file_path", "file_block_start"]


def import_corpus(
    spark: SparkSession, source: str, destination: str, file_format: str = "json"
) -> int:
    """Import well-formed shards of full posts and their metadata as a source for other jobs.

    Records get non-consecutive sequence numbers in sequential read order and are written to
    Parquet in one pass. A malformed record fails the job. Returns the record count.
    """
    reader = spark.read.options(mode="FAILFAST", recursiveFileLookup=True)
    posts = with_file_order(reader.load(source, file_format, schemas.DOWNLOADED))
    with publishing(spark, destination) as run:
        n_records = save_parquet(posts, run.folder)
    log.info("Imported %d records into %s", n_records, destination)
    return n_records


def import_raw_shards(
    spark: SparkSession,
    source: str,
    destination: str,
    file_name_fn: Callable[[str], Column] | None = None,
) -> DataFrame:
    """Publish the valid records of plain or compressed JSON Lines shards, numbered from 0.

    Records are ordered by file name (in code point order), then by line. The file name is the path
    relative to the common parent directory, without ``.gz``, unless ``file_name_fn`` derives it
    from the full path. Texts are parsed once, and are not shuffled if the file list can be
    broadcast.

    Returns the written table: ``seq, file_name, file_line, id, text, created``.
    """
    lines = read_lines(spark, source)
    file_name = (
        file_name_fn("file_path")
        if file_name_fn
        else _relative_name(lines.inputFiles())
    )
    progress = progress_counter(spark, "Read %d lines so far")
    with_metadata = lines.select(
        "line", *[f"_metadata.{field}" for field in _FILE_BLOCK_COLUMNS]
    )
    indexed_lines = with_parsed_record(with_metadata).select(
        *_FILE_BLOCK_COLUMNS,
        "record",
        F.monotonically_increasing_id().alias("nth_line"),
        exclusive_running_sum(F.isnotnull("record").cast("int"), progress).alias(
            "nth_record"
        ),
    )
    with publishing(spark, destination) as run, temporary_tables(spark) as materialize:
        indexed_lines = materialize(indexed_lines)
        blocks = materialize(_compute_block_offsets(indexed_lines, file_name))
        records = (
            indexed_lines.filter("record IS NOT NULL")
            .join(broadcast_if_small(blocks), _FILE_BLOCK_COLUMNS)
            .select(
                (F.col("nth_record") + F.col("record_offset")).alias("seq"),
                "file_name",
                (F.col("nth_line") + F.col("line_offset")).alias("file_line"),
                "record.*",
            )
        )
        n_records = save_parquet(records, run.folder)
        n_skipped = blocks.agg(total("n_lines")).first()[0] - n_records
        run.facts.update(n_records=n_records, n_skipped=n_skipped)
    log.info(
        "Imported %d records into %s and skipped %d lines",
        n_records,
        destination,
        n_skipped,
    )
    return read_parquet(spark, [run.folder], records.schema)


def _relative_name(paths: list[str]) -> Column:
    common_dir = posixpath.commonpath(
        [posixpath.dirname(path) for path in paths] or [""]
    )
    relative_path = F.regexp_replace(
        "file_path", f"^(?:[^/]+/+){{{common_dir.count('/') + 1}}}|\\.gz$", ""
    )
    return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))


def _compute_block_offsets(indexed_lines: DataFrame, file_name: Column) -> DataFrame:
    """Compute per-block offsets that map task-local indexes to ``file_line`` and global ``seq``."""

    def sum_preceding(count_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            "file_name", *_FILE_BLOCK_COLUMNS
        )
        return F.sum(count_col).over(window) - F.col(count_col)

    blocks = indexed_lines.groupBy(_FILE_BLOCK_COLUMNS).agg(
        F.count("*").alias("n_lines"),
        F.count("record").alias("n_records"),
        F.min("nth_line").alias("first_line"),
        F.min("nth_record").alias("first_record"),
    )
    return blocks.withColumn("file_name", file_name).withColumns(
        {
            "line_offset": sum_preceding("n_lines", "file_path")
            - F.col("first_line")
            + 1,
            "record_offset": sum_preceding("n_records") - F.col("first_record"),
        }
    )
