"""Read and write a dataset's train, val and test splits as JSON Lines directories.

Jobs write all splits in one pass, as partitions such as ``split=train`` within a run. External
datasets with plain ``train``, ``val`` and ``test`` directories can also be read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threshline.config import SPLITS
from threshline.sources import filesystem as fs
from threshline.sources import schemas
from threshline.sources.jsonl import create_jsonl_writer, read_jsonl_output
from threshline.sources.publishing import (
    list_published_runs,
    publishing,
    get_partition_path,
    write_partitioned,
)

SplitPaths = Mapping[str, list[str]]


def get_run_split_paths(run_folders: Sequence[str]) -> SplitPaths:
    """Return each split's partition paths in the given run directories."""
    return {
        split: [get_partition_path(run, "split", split) for run in run_folders]
        for split in SPLITS
    }


def resolve_split_paths(spark: SparkSession, root: str) -> SplitPaths:
    """Return each split's published paths under ``root``, falling back to ``<root>/<split>``."""
    if runs := list_published_runs(spark, root):
        return get_run_split_paths([run.folder for run in runs])
    return {split: [fs.join(root, split)] for split in SPLITS}


def read_splits(
    spark: SparkSession,
    dataset: str | SplitPaths,
    schema: StructType | str = schemas.EXAMPLE,
) -> DataFrame:
    """Read all three splits and add a ``split`` column. Filtering on it prunes the other scans."""
    split_paths = (
        resolve_split_paths(spark, dataset) if isinstance(dataset, str) else dataset
    )
    split_dfs = [
        read_jsonl_output(spark, split_paths[split], schema).withColumn(
            "split", F.lit(split)
        )
        for split in SPLITS
    ]
    return reduce(DataFrame.unionByName, split_dfs)


def stage_splits(examples: DataFrame, run_folder: str) -> None:
    """Write all three split partitions, including empty ones, to a run directory in one pass."""
    write_partitioned(
        examples.sparkSession,
        create_jsonl_writer(examples),
        "split",
        SPLITS,
        run_folder,
    )


def write_splits(examples: DataFrame, root: str) -> DataFrame:
    """Publish the splits under ``root``, replacing previous output, and return the written rows."""
    spark = examples.sparkSession
    with publishing(spark, root) as run:
        stage_splits(examples, run.folder)
    return read_splits(
        spark, get_run_split_paths([run.folder]), examples.drop("split").schema
    )
