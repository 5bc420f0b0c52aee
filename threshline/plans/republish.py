"""Rebuild a published dataset and report the changes from the previous version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threshline.config import REPRODUCIBLE, PrepareConfig
from threshline.operators.provenance import diff_versions
from threshline.plans.prepare import prepare_upstream
from threshline.sources.split_folders import read_splits, resolve_split_paths


def republish_splits(
    spark: SparkSession,
    source: str,
    destination: str,
    config: PrepareConfig = REPRODUCIBLE,
    file_format: str = "parquet",
) -> DataFrame:
    """Rebuild the splits at ``destination`` from ``source`` and diff the two stored versions.

    The previous version's files are retained, so active readers are unaffected.
    """
    old_paths = resolve_split_paths(spark, destination)
    new_examples = prepare_upstream(
        spark, source, destination, config, file_format
    ).examples
    old_examples = read_splits(
        spark, old_paths, new_examples.select(*config.keys, "text").schema
    )
    return diff_versions(old_examples, new_examples, config.keys)
