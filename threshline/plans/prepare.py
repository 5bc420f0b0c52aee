"""Jobs that write train, val and test splits along with run counters."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from threshline.config import (
    LANDED,
    ORDERED,
    RECORD_CAP,
    REPRODUCIBLE,
    UNORDERED,
    PrepareConfig,
)
from threshline.operators.caps import preview, take_first
from threshline.operators.cleaning import project_raw
from threshline.operators.funnel import split_count_aggs, stage_count_aggs
from threshline.operators.preparation import dedup_with_counts, to_examples
from threshline.operators.profiling import with_site
from threshline.plans.counters import RunCounters
from threshline.plans.ingest import find_landing, ingest_corpus
from threshline.sources import filesystem as fs
from threshline.sources.jsonl import read_jsonl, read_jsonl_in_order
from threshline.sources.publishing import publishing
from threshline.sources.scratch import temporary_tables
from threshline.sources.split_folders import (
    get_run_split_paths,
    read_splits,
    stage_splits,
)
from threshline.sources.tables import read_upstream

log = logging.getLogger(__name__)

STATS = "stats"


@dataclass(frozen=True)
class PreparedDataset:
    """The examples written by a preparation run and the run's counters."""

    examples: DataFrame
    counters: RunCounters


def stage_examples(
    deduped: DataFrame, folder: str, config: PrepareConfig
) -> PreparedDataset:
    """Write examples from a :func:`dedup_with_counts` result to a run folder and collect counters.

    Per-key counts are carried through the shuffle and summed by the write tasks. Spark records
    metrics from a job's final stage once per partition, so the counters stay consistent with the
    rows despite task retries or executor loss, and no separate counting pass is needed.
    """
    stage_counts = Observation()
    split_counts = Observation()
    with temporary_tables(deduped.sparkSession) as materialize:
        observed = deduped.observe(stage_counts, *stage_count_aggs(config))
        examples = to_examples(observed, config, store=materialize)
        stage_splits(examples.observe(split_counts, *split_count_aggs(config)), folder)
    return PreparedDataset(
        examples, RunCounters(**stage_counts.get, **split_counts.get)
    )


def write_prepared(
    records: DataFrame,
    destination: str,
    config: PrepareConfig = REPRODUCIBLE,
    stats_fn: Callable[
        [RunCounters], Iterable[Mapping[str, Any]]
    ] = RunCounters.metrics,
) -> PreparedDataset:
    """Prepare any DataFrame with a ``text`` column and write it to ``destination``.

    The three splits and the ``stats`` folder are published atomically. ``stats_fn`` formats
    the counters for output.
    """
    spark = records.sparkSession
    with publishing(spark, destination) as run:
        staged = stage_examples(dedup_with_counts(records, config), run.folder, config)
        fs.write_json(
            spark, fs.join(run.folder, STATS, "stats.json"), stats_fn(staged.counters)
        )
    log.info("Prepared %s\n%s", destination, staged.counters.describe())
    schema = staged.examples.drop("split").schema
    examples = read_splits(spark, get_run_split_paths([run.folder]), schema)
    return PreparedDataset(examples, staged.counters)


def log_preview(records: DataFrame) -> None:
    """Log the schema and three records with truncated values."""
    rows = "\n".join(str(row.asDict()) for row in preview(records).collect())
    log.info("Input schema and first records\n%s%s", records.schema.treeString(), rows)


def _read_posts(spark: SparkSession, source: str, file_format: str) -> DataFrame:
    """Read upstream posts in the raw schema, plus columns a config may deduplicate or sort by."""
    posts = with_site(read_upstream(spark, source, file_format))
    return project_raw(posts, keep=["seq", "source", "site"])


def prepare_raw_jsonl(
    spark: SparkSession, raw: str, destination: str, config: PrepareConfig = UNORDERED
) -> PreparedDataset:
    """Prepare a folder of raw JSON Lines. A malformed line counts as a record with null text.

    If the config orders by ``seq``, records are ordered by file and then by line.
    """
    read_fn = read_jsonl_in_order if "seq" in config.order_by else read_jsonl
    records = read_fn(spark, raw)
    log_preview(records)
    return write_prepared(records, destination, config)


def prepare_upstream(
    spark: SparkSession,
    source: str,
    destination: str,
    config: PrepareConfig = REPRODUCIBLE,
    file_format: str = "parquet",
) -> PreparedDataset:
    """Prepare a full published corpus directly from its source files."""
    return write_prepared(_read_posts(spark, source, file_format), destination, config)


def prepare_capped(
    spark: SparkSession,
    source: str,
    destination: str,
    cap: int = RECORD_CAP,
    config: PrepareConfig = ORDERED,
    file_format: str = "parquet",
) -> PreparedDataset:
    """Prepare the first ``cap`` records, counted before any cleaning, and save a summary."""
    records = take_first(_read_posts(spark, source, file_format), cap)
    return write_prepared(records, destination, config, RunCounters.summary)


def ingest_and_prepare(
    spark: SparkSession,
    source: str,
    raw: str,
    destination: str,
    config: PrepareConfig = LANDED,
    file_format: str = "parquet",
) -> PreparedDataset:
    """Ingest a published corpus into ``raw``, then prepare it and write to ``destination``.

    A rerun after an interruption reuses the landing if it is complete, and re-ingests otherwise.
    """
    try:
        landing = find_landing(spark, source, raw)
        if landing:
            log.info("Reusing the %d records landed in %s", landing.n_records, raw)
        else:
            landing = ingest_corpus(spark, source, raw, file_format=file_format)
        dataset = write_prepared(landing.read(spark), destination, config)
    except Exception:
        log.error(
            "Ingest and preparation of %s failed; run the job again to resume", source
        )
        raise
    log.info("Ingest and preparation of %s succeeded", source)
    return dataset
