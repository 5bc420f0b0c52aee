"""Atomically ingest a published corpus into a landing directory as raw JSON Lines."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threshline.config import MIB, SHARD_BYTES
from threshline.functions.running import progress_counter
from threshline.operators.caps import take_first
from threshline.operators.cleaning import project_raw
from threshline.sources import filesystem as fs
from threshline.sources import schemas
from threshline.sources.commits import CommitLog
from threshline.sources.jsonl import read_jsonl_output, save_jsonl_chunks
from threshline.sources.publishing import resolve_input_paths, publishing
from threshline.sources.tables import read_upstream

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Landing:
    """A fully written landing directory of raw JSON Lines."""

    path: str
    n_records: int
    n_bytes: int

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the ``id``, ``text`` and ``created`` columns of the ingested records."""
        return read_jsonl_output(spark, [self.path], schemas.RAW)


def _get_source_signature(
    spark: SparkSession, source: str, cap: int | None
) -> dict[str, int | None]:
    """Return a signature that changes with ``cap`` or any added, removed or rewritten file."""
    listing = (
        spark.read.format("binaryFile")
        .load(resolve_input_paths(spark, source))
        .drop("content")
    )
    (checksum,) = listing.agg(F.bit_xor(F.xxhash64(*listing.columns))).first()
    return {"source_listing": checksum, "cap": cap}


def ingest_corpus(
    spark: SparkSession,
    source: str,
    destination: str,
    cap: int | None = None,
    file_format: str = "parquet",
    piece_bytes: int = SHARD_BYTES,
) -> Landing:
    """Ingest ``source``, or its first ``cap`` records by ``seq``, replacing any existing landing.

    There is no cleaning or shuffle: each task writes the rows it reads and rolls over to a new
    file every ``piece_bytes``. On failure, nothing is published and the error is re-raised.
    """
    try:
        signature = _get_source_signature(spark, source, cap)
        upstream = read_upstream(spark, source, file_format)
        records = project_raw(upstream if cap is None else take_first(upstream, cap))
        progress = progress_counter(spark, "Landing: %d records so far")
        with publishing(spark, destination) as run:
            n_records = save_jsonl_chunks(records, run.folder, piece_bytes, progress)
            landing = Landing(
                run.folder, n_records, fs.get_total_bytes(spark, run.folder)
            )
            run.facts.update(
                origin=signature, n_records=n_records, n_bytes=landing.n_bytes
            )
    except Exception as error:
        log.error("Ingest failed and left %s as it was: %s", destination, error)
        raise
    log.info(
        "Landed %d records, %.2f MiB, in %s",
        landing.n_records,
        landing.n_bytes / MIB,
        destination,
    )
    return landing


def find_landing(
    spark: SparkSession, source: str, destination: str, cap: int | None = None
) -> Landing | None:
    """Return the landing at ``destination`` if it is complete and its source signature matches."""
    run = CommitLog(spark, destination).latest()
    if not run or run.facts.get("origin") != _get_source_signature(spark, source, cap):
        return None
    landing = Landing(
        run.folder, run.facts["n_records"], fs.get_total_bytes(spark, run.folder)
    )
    return landing if landing.n_bytes == run.facts["n_bytes"] else None
