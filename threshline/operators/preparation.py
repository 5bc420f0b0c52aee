"""Transform raw records into examples in one scan and one shuffle.

The stages are: drop blank texts, deduplicate by key, filter by length, trim, split, apply the
prompt template. Order matters: a blank record never displaces a later record with the same key
during deduplication, but a record outside the token range does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshline.config import REPRODUCIBLE, PrepareConfig
from threshline.functions.columns import nulls_last_sort_fields
from threshline.functions.text import estimated_tokens
from threshline.operators.cleaning import (
    apply_template,
    filter_token_range,
    normalize_text,
    project_output,
)
from threshline.operators.splits import assign_splits
from threshline.sources.scratch import Materializer, materialize


def estimate_record_tokens(config: PrepareConfig) -> Column:
    """Estimate the token count of a record's text; null if the text is null or blank."""
    return estimated_tokens("text", config.whitespace, config.token_factor)


def in_token_range(config: PrepareConfig, tokens: str = "total_tokens") -> Column:
    """Return whether the token count is within the configured range; null for a null count."""
    return F.col(tokens).between(config.min_tokens, config.max_tokens)


def dedup_struct_agg(config: PrepareConfig, columns: Sequence[str]) -> Column:
    """Return an aggregate that selects one record per key, as a struct containing ``columns``.

    The input must have ``total_tokens``; records where it is null are ignored.
    """
    is_non_blank = F.isnotnull("total_tokens")
    if list(columns) == ["total_tokens"] and len(config.order_by) == 1:
        # Spark uses hash aggregation for numeric buffers, but sort aggregation for a struct.
        first_length = F.min_by(
            "total_tokens", F.when(is_non_blank, F.col(config.position))
        )
        return F.struct(
            F.coalesce(first_length, F.min("total_tokens")).alias("total_tokens")
        )
    payload = [name for name in columns if name not in config.order_by]
    candidate = F.when(
        is_non_blank, F.struct(*nulls_last_sort_fields(config.order_by), *payload)
    )
    return F.min(candidate) if config.order_by else F.first(candidate, ignorenulls=True)


def dedup_with_counts(
    records: DataFrame,
    config: PrepareConfig = REPRODUCIBLE,
    *,
    with_text: bool = True,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Deduplicate records to one row per key, with the counts needed for per-stage metrics.

    Each row has ``n_records``, ``n_non_blank``, the aggregates in ``also``, and the retained
    record's ``total_tokens``, which is null if all of the key's records are blank. ``with_text``
    adds that record's passthrough columns and, if its length is in range, its untrimmed ``text``.

    With map-side aggregation, a hot key shuffles one row per task. An out-of-range record is only
    needed for deduplication, so its text is set to null before the shuffle, unless the text is
    part of the sort order.
    """
    with_tokens = records.withColumn("total_tokens", estimate_record_tokens(config))
    columns = [*config.carry, "text", "total_tokens"] if with_text else ["total_tokens"]
    if "text" not in config.order_by:
        with_tokens = with_tokens.withColumn(
            "text", F.when(in_token_range(config), F.col("text"))
        )
    if config.keys_are_unique and not also:
        return with_tokens.select(
            *config.keys,
            F.lit(1).cast("bigint").alias("n_records"),
            F.isnotnull("total_tokens").cast("bigint").alias("n_non_blank"),
            *columns,
        )
    return (
        with_tokens.groupBy(*config.keys)
        .agg(
            F.count("*").alias("n_records"),
            F.count("total_tokens").alias("n_non_blank"),
            dedup_struct_agg(config, columns).alias("_survivor"),
            *also,
        )
        .withColumns({name: F.col("_survivor")[name] for name in columns})
        .drop("_survivor")
    )


def get_deduplicated_lengths(
    records: DataFrame, config: PrepareConfig = REPRODUCIBLE
) -> DataFrame:
    """Return ``total_tokens`` of the deduplicated records, before the length filter."""
    return (
        dedup_with_counts(records, config, with_text=False)
        .select("total_tokens")
        .dropna()
    )


def filter_deduplicated_by_length(
    deduped: DataFrame, config: PrepareConfig
) -> DataFrame:
    """Filter the output of :func:`dedup_with_counts` by length and trim the text."""
    return (
        deduped.select(*config.keys, *config.carry, "text", "total_tokens")
        .transform(filter_token_range, config.min_tokens, config.max_tokens)
        .transform(normalize_text, whitespace=config.whitespace)
    )


def to_examples(
    deduped: DataFrame,
    config: PrepareConfig,
    *,
    split: bool = True,
    store: Materializer = materialize,
) -> DataFrame:
    """Convert the output of :func:`dedup_with_counts` to examples.

    The template is applied last because it doubles row size and an exact split materializes rows.
    """
    filtered = filter_deduplicated_by_length(deduped, config)
    if split:
        filtered = assign_splits(filtered, config, store)
    return project_output(
        apply_template(filtered, config.template), [*config.keys, *config.carry]
    )


def prepare_corpus(
    records: DataFrame, config: PrepareConfig = REPRODUCIBLE, *, split: bool = True
) -> DataFrame:
    """Clean, deduplicate, filter, split and template raw records."""
    return to_examples(dedup_with_counts(records, config), config, split=split)
