"""Incrementally maintained token totals by source, language and tokenizer version.

Totals are additive, so each change is applied as a signed delta without recounting the corpus.
A change row has ``source``, ``lang``, ``tokenizer_version``, ``n_tokens`` and ``change``:

=========  ==========  ==================================
change     documents   tokens
=========  ==========  ==================================
insert     +1          +n_tokens
delete     -1          -n_tokens
revise     0           n_tokens - previous_tokens
=========  ==========  ==================================

Moving a document between groups is a delete from the old group and an insert into the new one.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threshline.llm.encoding import SLICE_BYTES, TextEncoder
from threshline.llm.tasks import CachedBroadcast, map_slices
from threshline.sources import filesystem as fs
from threshline.sources.commits import CommitLog

INSERT = "insert"
DELETE = "delete"
REVISE = "revise"
GROUP = ["source", "lang", "tokenizer_version"]

_COUNTS_SCHEMA = "doc_id bigint, source string, lang string, n_tokens bigint"
_TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, n_docs bigint, n_tokens bigint"
_TOTALS_FOLDER = "totals"


def count_tokens(docs: DataFrame, tokenizers: Mapping[str, str]) -> DataFrame:
    """Return ``doc_id, source, lang, n_tokens, tokenizer_version`` for each row and tokenizer.

    ``tokenizers`` maps each version name to its ``tokenizer.json``. Counts cover the full text and
    exclude special tokens; a null text has 0 tokens. Other input columns are ignored.
    """

    def count_for_version(version: str) -> DataFrame:
        encoder = CachedBroadcast(docs.sparkSession, TextEncoder(tokenizers[version]))
        return map_slices(
            docs.select("text", "doc_id", "source", "lang"),
            lambda texts, *metadata: (*metadata, encoder.value.count(texts)),
            _COUNTS_SCHEMA,
            SLICE_BYTES,
        ).withColumn("tokenizer_version", F.lit(version))

    return reduce(DataFrame.union, map(count_for_version, tokenizers))


def compute_signed_deltas(changes: DataFrame) -> DataFrame:
    """Convert each change to signed ``n_docs`` and ``n_tokens`` deltas for its group.

    Null counts are treated as 0, null keys form their own group, and rows are not deduplicated.
    Rows with a null ``change`` are ignored; an unknown change type fails the batch.
    """
    change_type = F.col("change")
    tokens = F.zeroifnull("n_tokens").cast("bigint")
    previous_tokens = (
        F.zeroifnull("previous_tokens")
        if "previous_tokens" in changes.columns
        else F.lit(0)
    )
    sign = (
        F.when(change_type == INSERT, 1)
        .when(change_type == DELETE, -1)
        .when(change_type == REVISE, 0)
        .otherwise(F.raise_error(F.concat(F.lit("unknown change: "), change_type)))
    )
    return changes.filter(change_type.isNotNull()).select(
        *GROUP,
        sign.alias("n_docs"),
        F.when(change_type == REVISE, tokens - previous_tokens)
        .otherwise(sign * tokens)
        .alias("n_tokens"),
    )


class TokenLedger:
    """Token totals stored in a folder, with one snapshot per batch. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._log = CommitLog(spark, folder)

    def commit(self, changes: DataFrame, batch_id: int) -> bool:
        """Apply a batch exactly once, and return whether this call applied it.

        Batch ids are consecutive from 0, as in Structured Streaming, so this method can be passed
        to ``foreachBatch``. Retries are idempotent: a committed batch is skipped without being
        read, and a failed batch leaves no partial state.
        """
        if self._log.get(batch_id):
            return False
        with self._log.committing(batch_id) as run:
            (
                compute_signed_deltas(changes)
                .unionByName(self.totals())
                .groupBy(GROUP)
                .agg(
                    F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
                )
                .filter("n_docs != 0 OR n_tokens != 0")
                .write.parquet(fs.join(run.folder, _TOTALS_FOLDER))
            )
        return True

    def totals(self, as_of: int | None = None) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per group as of a batch, by default the latest.

        Groups whose changes net to zero are omitted. If deletes arrive before their inserts, the
        group's totals are negative until the inserts arrive.
        """
        run = self._log.latest() if as_of is None else self._log.get(as_of)
        if as_of is not None and not run:
            raise ValueError(f"batch {as_of} has not been committed")
        paths = [fs.join(run.folder, _TOTALS_FOLDER)] if run else []
        return self._log.spark.read.schema(_TOTALS_SCHEMA).parquet(*paths)

    def rollup(self) -> DataFrame:
        """Return group totals plus each tokenizer's source and language subtotals and grand total.

        ``all_sources`` and ``all_langs`` distinguish subtotals from groups with a null key.
        """
        grouping_sets = [
            [*cols, "tokenizer_version"]
            for cols in (GROUP[:2], ["source"], ["lang"], [])
        ]
        return (
            self.totals()
            .groupingSets(grouping_sets, *GROUP)
            .agg(
                (F.grouping("source") == 1).alias("all_sources"),
                (F.grouping("lang") == 1).alias("all_langs"),
                F.sum("n_docs").alias("n_docs"),
                F.sum("n_tokens").alias("n_tokens"),
            )
        )
