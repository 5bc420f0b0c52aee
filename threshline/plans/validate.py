"""Validate raw lines and quarantine the invalid ones."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from threshline.operators.raw_lines import validate_lines
from threshline.sources.jsonl import read_jsonl_output
from threshline.sources.publishing import (
    publishing,
    get_partition_path,
    write_partitioned,
)

log = logging.getLogger(__name__)

ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def quarantine_bad_lines(lines: DataFrame, destination: str) -> DataFrame:
    """Publish ``accepted`` and ``quarantine`` under ``destination``; return the quarantined rows.

    Valid lines are written unchanged. Each invalid line is written as a JSON object with its
    ``reason`` and all input columns. Both partitions are written in a single pass, so every line
    is in exactly one of them.
    """
    spark = lines.sparkSession
    counts = Observation()
    validated = validate_lines(lines).observe(
        counts, F.count("*").alias("n_lines"), F.count("reason").alias("n_rejected")
    )
    is_valid = F.isnull("reason")
    error_json = F.to_json(F.struct(*validated.columns), {"ignoreNullFields": "false"})
    routed = validated.select(
        F.when(is_valid, ACCEPTED).otherwise(QUARANTINE).alias("lines"),
        F.when(is_valid, F.col("line")).otherwise(error_json).alias("line"),
    )
    with publishing(spark, destination) as run:
        writer = routed.write.format("text").option("compression", "none")
        write_partitioned(spark, writer, "lines", [ACCEPTED, QUARANTINE], run.folder)
    log.info("Validated lines into %s: %s", destination, counts.get)
    return read_jsonl_output(
        spark, [get_partition_path(run.folder, "lines", QUARANTINE)], validated.schema
    )
