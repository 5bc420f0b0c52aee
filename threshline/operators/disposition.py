"""Reports on why records are dropped during preparation."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshline.config import REPRODUCIBLE, PrepareConfig
from threshline.functions.hashing import fingerprint
from threshline.operators.cleaning import drop_blank_text
from threshline.operators.dedup import find_hot_key_hashes, with_key_minimums
from threshline.operators.preparation import estimate_record_tokens


def _dedup_priority(tokens_col: str, config: PrepareConfig) -> Column:
    """Return the record's position as its deduplication priority, or null if its text is blank."""
    return F.when(F.isnotnull(tokens_col), F.col(config.position))


def _with_first_positions(
    measured: DataFrame, records: DataFrame, config: PrepareConfig, **claims: Column
) -> DataFrame:
    hot_key_hashes = find_hot_key_hashes(records, config.keys)
    return with_key_minimums(
        measured, config.keys, config.position, hot_key_hashes, **claims
    )


def _outcome(tokens_col: str, first_position_col: str, config: PrepareConfig) -> Column:
    return (
        F.when(F.isnull(tokens_col), "blank")
        .when(F.col(config.position) > F.col(first_position_col), "duplicate")
        .when(F.col(tokens_col) < config.min_tokens, "too_short")
        .when(F.col(tokens_col) > config.max_tokens, "too_long")
        .otherwise("kept")
    )


def record_disposition(
    records: DataFrame, config: PrepareConfig = REPRODUCIBLE
) -> DataFrame:
    """Return each record's ``outcome``, token count and, for duplicates, its key's first position.

    The outcome is null_text, blank, duplicate, too_short, too_long or kept.
    """
    token_counts = records.select(
        *config.keys,
        config.position,
        F.isnull("text").alias("_no_text"),
        estimate_record_tokens(config).alias("total_tokens"),
    )
    # The priority references every derived column so that the texts are scanned only once.
    priority = F.when(~F.col("_no_text"), _dedup_priority("total_tokens", config))
    outcome = _outcome("total_tokens", "_first", config)
    classified = _with_first_positions(
        token_counts, records, config, _first=priority
    ).withColumn("outcome", F.when(F.col("_no_text"), "null_text").otherwise(outcome))
    duplicate_of = F.when(F.col("outcome") == "duplicate", F.col("_first"))
    return classified.select(
        config.position,
        "outcome",
        "total_tokens",
        duplicate_of.alias(f"first_{config.position}"),
    )


def whitespace_rule_differences(
    records: DataFrame, config: PrepareConfig = REPRODUCIBLE
) -> DataFrame:
    """Count records by their outcomes under the two white space rules.

    ``n_tokens_differ`` counts those that both rules measure, but to different lengths.
    """
    rules = ("space", "unicode")
    token_cols = [
        estimate_record_tokens(replace(config, whitespace=rule)).alias(rule)
        for rule in rules
    ]
    priorities = {f"_first_{rule}": _dedup_priority(rule, config) for rule in rules}
    outcomes = [
        _outcome(rule, f"_first_{rule}", config).alias(f"{rule}_outcome")
        for rule in rules
    ]
    token_counts = records.select(*config.keys, config.position, *token_cols)
    return (
        _with_first_positions(token_counts, records, config, **priorities)
        .groupBy(*outcomes)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("space") != F.col("unicode")).alias("n_tokens_differ"),
        )
    )


def _fingerprint_records(records: DataFrame, config: PrepareConfig) -> DataFrame:
    return drop_blank_text(records, whitespace=config.whitespace).select(
        *config.keys, config.position, "site", fingerprint("text").alias("_text")
    )


def id_collision_report(
    records: DataFrame, config: PrepareConfig = REPRODUCIBLE
) -> DataFrame:
    """Count the rows, distinct texts and distinct sites for each duplicate key.

    One text indicates exact duplicates. Multiple texts and sites indicate an id collision.
    """
    return (
        _fingerprint_records(records, config)
        .groupBy(*config.keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("_text").alias("n_texts"),
            F.count_distinct("site").alias("n_sites"),
            F.min(config.position).alias(f"first_{config.position}"),
        )
        .filter(F.col("n_rows") > 1)
    )


def dedup_loss_by_site(
    records: DataFrame, config: PrepareConfig = REPRODUCIBLE
) -> DataFrame:
    """Count the records kept and dropped by deduplication for each ``site``.

    Drops are classified by whether the kept record has the same text, different text from the same
    site, or different text from another site. Only the first is a duplicate; the rest is data loss.
    """
    record = F.struct(config.position, "_text", "site")
    first_record = F.col("_first")
    outcome = (
        F.when(F.col(config.position) == first_record[config.position], "kept")
        .when(F.col("_text") == first_record["_text"], "lost_same_text")
        .when(F.col("site").eqNullSafe(first_record["site"]), "lost_same_site")
        .otherwise("lost_other_site")
    )
    outcomes = ("kept", "lost_same_text", "lost_same_site", "lost_other_site")
    return (
        _fingerprint_records(records, config)
        .transform(_with_first_positions, records, config, _first=record)
        .select("site", outcome.alias("fate"))
        .groupBy("site")
        .agg(*[F.count_if(F.col("fate") == name).alias(name) for name in outcomes])
    )
