"""Read and write directories of JSON Lines files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import Accumulator
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threshline.functions.running import exclusive_running_sum
from threshline.operators.raw_lines import UNLIMITED_JSON_OPTIONS, parse_lines
from threshline.operators.summaries import write_and_count
from threshline.sources import filesystem as fs
from threshline.sources import schemas
from threshline.sources.file_order import with_file_order
from threshline.sources.publishing import resolve_input_paths, publishing


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the files under a path as unparsed text into a ``line`` column."""
    return spark.read.schema("line string").text(
        resolve_input_paths(spark, path), recursiveFileLookup=True
    )


def read_jsonl(
    spark: SparkSession, path: str | list[str], schema: str | None = schemas.RAW
) -> DataFrame:
    """Read JSON Lines permissively, returning a row of nulls for each malformed line.

    If ``schema`` is None, Spark's JSON reader infers it, which requires an extra pass.
    """
    paths = resolve_input_paths(spark, path)
    if schema is None:
        return spark.read.options(
            recursiveFileLookup=True, **UNLIMITED_JSON_OPTIONS
        ).json(paths)
    return parse_lines(read_lines(spark, paths), schema)


def read_jsonl_in_order(
    spark: SparkSession, path: str, schema: str = schemas.RAW
) -> DataFrame:
    """Read like :func:`read_jsonl`, adding a ``seq`` column ordered by file path and line."""
    return parse_lines(with_file_order(read_lines(spark, path)), schema, keep="seq")


def read_jsonl_output(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read a job's JSON Lines output. It should be well-formed, so malformed lines fail fast."""
    reader = spark.read.options(
        mode="FAILFAST", recursiveFileLookup=True, **UNLIMITED_JSON_OPTIONS
    )
    return reader.json(resolve_input_paths(spark, path), schema)


def create_jsonl_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer for uncompressed UTF-8 JSON Lines that preserves null fields."""
    return df.write.format("json").options(
        ignoreNullFields=False,
        compression="none",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    )


def save_jsonl(df: DataFrame, run_folder: str) -> int:
    """Write JSON Lines to a run directory and return the row count."""
    return write_and_count(
        df,
        lambda output_df: create_jsonl_writer(output_df).save(
            run_folder, mode="append"
        ),
    )


def save_jsonl_chunks(
    df: DataFrame, run_folder: str, chunk_bytes: int, progress: Accumulator
) -> int:
    """Write like :func:`save_jsonl`, in files that exceed ``chunk_bytes`` by at most one line.

    Each task starts a new chunk when its running byte count crosses a multiple of that size.
    """
    if chunk_bytes < 1:
        raise ValueError(f"the size of a piece must be positive, got {chunk_bytes}")
    lines_df = df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("line")
    )
    offset = exclusive_running_sum(F.octet_length("line") + 1, progress)
    chunked_df = lines_df.withColumn(
        "piece", F.call_function("div", offset, F.lit(chunk_bytes))
    )

    def write_chunks(output_df: DataFrame) -> None:
        writer = (
            output_df.write.mode("append")
            .option("maxRecordsPerFile", 0)
            .partitionBy("piece")
        )
        writer.text(run_folder, compression="none", lineSep="\n")

    return write_and_count(chunked_df, write_chunks)


def write_jsonl(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as JSON Lines, replacing any previous output, and return the written rows."""
    with publishing(df.sparkSession, path) as run:
        create_jsonl_writer(df).save(run.folder, mode="append")
    return read_jsonl_output(df.sparkSession, [run.folder], df.schema)


def write_stats(stats_df: DataFrame, path: str) -> DataFrame:
    """Publish a report with a fixed row count as a single file using :func:`write_jsonl`."""
    return write_jsonl(stats_df.coalesce(1), path)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], root: str
) -> dict[str, DataFrame]:
    """Atomically publish one directory per table under ``root`` and return the written tables."""
    with publishing(spark, root) as run:
        table_paths = {name: fs.join(run.folder, name) for name in tables}
        for name, table_df in tables.items():
            create_jsonl_writer(table_df).save(table_paths[name])
    return {
        name: read_jsonl_output(spark, [table_paths[name]], df.schema)
        for name, df in tables.items()
    }
