"""Maintain a prepared table through incremental, insert-only merges.

The table is a series of Parquet increments, each a committed run: one for the initial load and one
per merge. An increment has one row per new key. Records that fail the length filter are stored
with null text, so a later record cannot reuse their key. The first commit stores the config, so
every merge applies the same rules. Concurrent writers are not supported.
"""

from __future__ import annotations

import logging
import re
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threshline.config import ARRIVAL_ORDER, REPRODUCIBLE, PrepareConfig
from threshline.functions.columns import ColumnNames, as_list
from threshline.functions.text import strip
from threshline.operators.cleaning import apply_template, drop_null_text, project_output
from threshline.operators.joins import prefilter_by_keys
from threshline.operators.preparation import in_token_range, dedup_with_counts
from threshline.sources import filesystem as fs
from threshline.sources import schemas
from threshline.sources.commits import OutputRun
from threshline.sources.publishing import APPENDS, list_published_runs, publishing
from threshline.sources.tables import read_parquet, save_parquet

log = logging.getLogger(__name__)

# Path of the source file manifest, relative to its increment.
_MERGED_FILES = "_merged/files"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def _write_increment(deduped: DataFrame, path: str, config: PrepareConfig) -> int:
    """Write the non-blank rows of a :func:`dedup_with_counts` result and return the row count."""
    text = F.when(in_token_range(config), strip("text", config.whitespace))
    rows = (
        deduped.filter(F.isnotnull("total_tokens"))
        .withColumn("text", text)
        .transform(apply_template, config.template)
        .transform(project_output, [*config.keys, *config.carry])
    )
    return save_parquet(rows, path)


def create_prepared_table(
    records: DataFrame, table_path: str, config: PrepareConfig = REPRODUCIBLE
) -> int:
    """Create or replace a prepared table from a corpus and return the number of keys written."""
    spark = records.sparkSession
    deduped = dedup_with_counts(records, config)
    with publishing(spark, table_path) as run:
        n_keys = _write_increment(deduped, run.folder, config)
        run.facts.update(settings=asdict(config))
    log.info("Created %s with %d keys", table_path, n_keys)
    return n_keys


def _dedup_new_records(
    incoming: DataFrame, existing: DataFrame, config: PrepareConfig
) -> DataFrame:
    """Deduplicate incoming records and drop keys that already exist in the table.

    Existing keys are unioned in as marker rows before grouping, so texts are shuffled only once.
    """
    existing_keys = prefilter_by_keys(
        existing.select(*config.keys), incoming.select(*config.keys).distinct()
    )
    with_markers = incoming.unionByName(
        existing_keys.withColumn("_seen", F.lit(True)), allowMissingColumns=True
    )
    deduped = dedup_with_counts(
        with_markers, config, also=[F.count("_seen").alias("_marks")]
    )
    return deduped.filter(F.col("_marks") == 0)


def _list_increments(spark: SparkSession, table_path: str) -> list[OutputRun]:
    if runs := list_published_runs(spark, table_path):
        return runs
    raise FileNotFoundError(f"there is no prepared table at {table_path}")


def merge_delivery(
    incoming: DataFrame,
    table_path: str,
    order_by: ColumnNames = ARRIVAL_ORDER,
    files: DataFrame | None = None,
) -> int:
    """Insert incoming records whose keys are not in the table and return the number of new keys.

    Existing rows are never updated, so the merge is idempotent and safe to retry. Only the table's
    key columns are read, and they are not shuffled if the incoming keys can be broadcast. The
    ``files`` manifest is committed with the increment.
    """
    spark = incoming.sparkSession
    runs = _list_increments(spark, table_path)
    config = PrepareConfig.from_json(runs[0].facts["settings"])
    config = replace(config, order_by=tuple(as_list(order_by)))
    new_records = _dedup_new_records(
        incoming, spark.read.parquet(*[run.folder for run in runs]), config
    )
    with publishing(spark, table_path) as run:
        n_keys = _write_increment(new_records, run.folder, config)
        run.facts.update({APPENDS: True, "lists_files": files is not None})
        if files is not None:
            files.write.parquet(fs.join(run.folder, _MERGED_FILES))
    log.info("Merged %d new keys into %s", n_keys, table_path)
    return n_keys


def merge_inbox(
    spark: SparkSession, inbox: str, table_path: str, file_format: str = "parquet"
) -> int:
    """Run :func:`merge_delivery` on the files under ``inbox`` that have not been merged yet."""
    listing = spark.read.load(inbox, "binaryFile", recursiveFileLookup=True).drop(
        "content"
    )
    manifest_paths = [
        fs.join(run.folder, _MERGED_FILES)
        for run in _list_increments(spark, table_path)
        if run.facts.get("lists_files")
    ]
    new_files = listing.subtract(
        read_parquet(spark, manifest_paths, listing.schema)
    ).toArrow()
    if not len(new_files):
        log.info("All files of %s are merged into %s", inbox, table_path)
        return 0
    paths = [
        _GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in new_files["path"].to_pylist()
    ]
    incoming = spark.read.load(paths, file_format, schemas.ARRIVING, mode="FAILFAST")
    return merge_delivery(incoming, table_path, files=spark.createDataFrame(new_files))


def read_prepared_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table's examples, with an ``added`` flag marking rows inserted by a merge."""
    initial_path, *merge_paths = [
        run.folder for run in _list_increments(spark, table_path)
    ]
    initial = spark.read.parquet(initial_path)
    merged = read_parquet(spark, merge_paths, initial.schema).withColumn(
        "added", F.lit(True)
    )
    return drop_null_text(initial.withColumn("added", F.lit(False)).union(merged))
