"""Parquet I/O for the published corpus, named tables in a data directory, and job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from threshline.operators.summaries import write_and_count
from threshline.sources import filesystem as fs
from threshline.sources import schemas
from threshline.sources.publishing import resolve_input_paths

_SCHEMAS = {
    "upstream_posts": schemas.UPSTREAM,
    "arriving_posts": schemas.ARRIVING,
    "raw_lines": schemas.RAW_LINES,
    "stored_examples": schemas.STORED_EXAMPLES,
    "documents": schemas.DOCUMENTS,
    "eval_questions": schemas.QUESTIONS,
    "model_outputs": schemas.MODEL_OUTPUTS,
    "tokenizer_vocab": schemas.VOCABULARY,
    "tokenizer_merges": schemas.MERGES,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a named table in a data directory."""
    return fs.join(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a named table from a data directory using its declared schema."""
    return spark.read.schema(_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_upstream(
    spark: SparkSession, source: str | list[str], file_format: str = "parquet"
) -> DataFrame:
    """Read a published corpus, failing on malformed records instead of silently dropping them."""
    paths = resolve_input_paths(spark, source)
    return spark.read.load(
        paths, format=file_format, schema=schemas.UPSTREAM, mode="FAILFAST"
    )


def save_parquet(df: DataFrame, run_folder: str) -> int:
    """Write Parquet to a run directory and return the row count."""
    return write_and_count(
        df, lambda output_df: output_df.write.parquet(run_folder, mode="append")
    )


def read_parquet(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read a job's Parquet output, returning an empty DataFrame if it has no files."""
    return spark.read.schema(schema).parquet(
        *resolve_input_paths(spark, path), recursiveFileLookup=True
    )
