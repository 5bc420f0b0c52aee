"""Repair split folders that contain duplicate ids."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from threshline.functions.columns import ColumnNames
from threshline.operators.audits import one_split_per_id, find_split_overlap
from threshline.sources.jsonl import read_jsonl
from threshline.sources.publishing import publishing
from threshline.sources.split_folders import (
    get_run_split_paths,
    read_splits,
    resolve_split_paths,
    stage_splits,
)

log = logging.getLogger(__name__)


def repair_split_folders(
    spark: SparkSession,
    root: str,
    schema: StructType | str | None = None,
    keys: ColumnNames = "id",
) -> DataFrame:
    """Republish the splits under ``root`` with one example per id and return the examples.

    ``schema`` lists the fields to keep. If omitted, the full schema is inferred in an extra pass.
    The new splits are validated before they replace the old ones.
    """
    split_paths = resolve_split_paths(spark, root)
    schema = schema or read_jsonl(spark, sum(split_paths.values(), []), None).schema
    with publishing(spark, root) as run:
        stage_splits(
            one_split_per_id(read_splits(spark, split_paths, schema), keys), run.folder
        )
        repaired = read_splits(spark, get_run_split_paths([run.folder]), schema)
        if not find_split_overlap(repaired, keys).isEmpty():
            raise RuntimeError(
                f"the repaired folders still share ids, so {root} is left as it was"
            )
    log.info("Repaired %s into %s: no id is in two folders", root, run.folder)
    return repaired
