"""Reconstruct text files from a DataFrame of lines and build output file manifests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threshline.config import MIB
from threshline.sources.publishing import resolve_input_paths, publishing


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Publish the ``line`` column without a shuffle. Order and file layout are not guaranteed."""
    with publishing(lines_df.sparkSession, path) as run:
        lines_df.select("line").write.mode("append").text(
            run.folder, compression="none", lineSep="\n"
        )


def write_named_files(
    lines_df: DataFrame, path: str, compression: str = "none"
) -> None:
    """Publish exactly one file per ``file_name``, with its lines in ``line_no`` order.

    Each file is written by a single task, whose sort spills to disk if the file is large. Spark
    controls output file names, so each file goes in a ``file=<name>.lines`` partition directory.
    Names come from the data, so they are URL-encoded to prevent path traversal outside ``path``.
    """
    partition_value = F.concat(F.url_encode("file_name"), F.lit(".lines"))
    sorted_df = (
        lines_df.select(partition_value.alias("file"), "line_no", "line")
        .repartition("file")
        .sortWithinPartitions("file", "line_no")
        .drop("line_no")
    )
    with publishing(lines_df.sparkSession, path) as run:
        writer = (
            sorted_df.write.mode("append")
            .option("maxRecordsPerFile", 0)
            .partitionBy("file")
        )
        writer.text(run.folder, compression=compression, lineSep="\n")


def original_name(file_path: Column | str) -> Column:
    """Extract the original ``file_name`` from a path written by :func:`write_named_files`."""
    encoded_name = F.regexp_extract(file_path, r"/file=([^/]*)\.lines/[^/]+$", 1)
    # The name was encoded three times: by write_named_files, as a partition value and in the URI.
    return F.url_decode(F.url_decode(F.url_decode(encoded_name)))


def build_output_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return the line count and size of each non-empty file, excluding markers and checksums."""
    return (
        spark.read.text(
            resolve_input_paths(spark, path), lineSep="\n", recursiveFileLookup=True
        )
        .select("_metadata.file_path", F.col("_metadata.file_size").alias("n_bytes"))
        .groupBy("file_path", "n_bytes")
        .agg(F.count("*").alias("n_lines"))
        .select(
            "file_path",
            "n_lines",
            "n_bytes",
            (F.col("n_bytes") / MIB).alias("size_mib"),
        )
    )


def build_named_file_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Build a manifest of :func:`write_named_files` output, keyed by original file name."""
    file_name = original_name("file_path").alias("file_name")
    return build_output_manifest(spark, path).select(
        file_name, "n_lines", "n_bytes", "size_mib"
    )
