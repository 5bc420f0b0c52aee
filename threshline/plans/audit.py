"""Run a read-only audit of a dataset's split folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threshline.config import REPRODUCIBLE, PrepareConfig
from threshline.operators.audits import (
    split_distribution,
    find_split_leakage,
    find_text_leakage,
)
from threshline.operators.lengths import profile_split_lengths
from threshline.operators.preparation import estimate_record_tokens
from threshline.sources.jsonl import write_tables
from threshline.sources.scratch import temporary_tables
from threshline.sources.split_folders import read_splits


def audit_split_folders(
    spark: SparkSession,
    root: str,
    destination: str,
    config: PrepareConfig = REPRODUCIBLE,
) -> dict[str, DataFrame]:
    """Publish ``sizes``, ``lengths``, ``leaked_ids`` and ``leaked_texts`` under ``destination``.

    The last two are empty if there is no leakage between splits. The JSON is parsed once for all
    four tables.
    """
    schema = ", ".join(
        f"{name} string" for name in sorted({"id", "text", *config.keys})
    )
    with temporary_tables(spark) as materialize:
        examples = materialize(read_splits(spark, root, schema))
        with_lengths = examples.withColumn(
            "total_tokens", estimate_record_tokens(config)
        )
        tables = {
            "sizes": split_distribution(examples),
            "lengths": profile_split_lengths(
                with_lengths, (config.min_tokens, config.max_tokens)
            ),
            "leaked_ids": find_split_leakage(examples, config.keys),
            "leaked_texts": find_text_leakage(examples, materialize),
        }
        return write_tables(spark, tables, destination)
