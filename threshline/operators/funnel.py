"""Record counts after each preparation stage. No report shuffles text just to count it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshline.config import ORDERED, RECORD_CAP, REPRODUCIBLE, SPLITS, PrepareConfig
from threshline.functions.hashing import uniform_draw
from threshline.operators.caps import find_cutoffs
from threshline.operators.cleaning import normalize_text
from threshline.operators.preparation import (
    in_token_range,
    estimate_record_tokens,
    dedup_struct_agg,
    dedup_with_counts,
)
from threshline.operators.splits import assign_splits, exact_split_sizes
from threshline.operators.summaries import aggregate_by_label, total

# Map each run counter's column name to its row label in the metrics table.
STAGE_METRICS = {
    "total_raw": "01_total_raw",
    "after_null_removal": "02_after_null_removal",
    "after_deduplication": "03_after_deduplication",
    "after_token_filter": "04_after_length_filter",
}
SPLIT_METRICS = {
    "train_samples": "05_train_samples",
    "val_samples": "06_val_samples",
    "test_samples": "07_test_samples",
}
METRICS = STAGE_METRICS | SPLIT_METRICS

TRIAL_CAPS = (1_000, 10_000, 100_000, RECORD_CAP)


def stage_count_aggs(config: PrepareConfig) -> list[Column]:
    """Return stage count and pre-filter length aggregates for :func:`dedup_with_counts` output."""
    return [
        total("n_records").alias("total_raw"),
        total("n_non_blank").alias("after_null_removal"),
        F.count("total_tokens").alias("after_deduplication"),
        F.count_if(in_token_range(config)).alias("after_token_filter"),
        F.min("total_tokens").alias("min_tokens"),
        F.max("total_tokens").alias("max_tokens"),
        total("total_tokens").alias("sum_tokens"),
    ]


def split_count_aggs(config: PrepareConfig) -> list[Column]:
    """Return aggregates that count each split's rows within the token range."""
    return [
        F.count_if(in_token_range(config) & (F.col("split") == split)).alias(
            f"{split}_samples"
        )
        for split in SPLITS
    ]


def count_records(df: DataFrame) -> DataFrame:
    """Return a single row with the record count as ``n_records``."""
    return df.agg(F.count("*").alias("n_records"))


def _compute_run_counters(records: DataFrame, config: PrepareConfig) -> DataFrame:
    """Return a single row with every counter that a run with ``config`` would report."""
    if config.split_method == "exact":
        stage_counts = dedup_with_counts(records, config, with_text=False).agg(
            *stage_count_aggs(config)
        )
        sizes = exact_split_sizes(F.col("after_token_filter"), config.weights)
        return stage_counts.withColumns(
            {f"{split}_samples": size for split, size in sizes.items()}
        )

    if set(config.split_key) <= set(config.keys):
        deduped = dedup_with_counts(records, config, with_text=False)
    else:
        deduped = normalize_text(
            dedup_with_counts(records, config), whitespace=config.whitespace
        )
    return assign_splits(deduped, config).agg(
        *stage_count_aggs(config), *split_count_aggs(config)
    )


def compute_funnel_stats(
    records: DataFrame, config: PrepareConfig = REPRODUCIBLE
) -> DataFrame:
    """Return the seven run counters as ``(metric, value)`` rows, without writing any examples."""
    counters = [F.col(name).alias(metric) for name, metric in METRICS.items()]
    return _compute_run_counters(records, config).unpivot(
        [], counters, "metric", "value"
    )


def summarize_run(records: DataFrame, config: PrepareConfig = ORDERED) -> DataFrame:
    """Return one row with the seven counters and the pre-filter min, max and integer mean length."""
    n_lengths = F.nullif(F.col("after_deduplication"), F.lit(0))
    mean = F.call_function("div", F.col("sum_tokens"), n_lengths).alias("mean_tokens")
    return _compute_run_counters(records, config).select(
        *METRICS, mean, "min_tokens", "max_tokens"
    )


def stage_attrition(
    records: DataFrame, config: PrepareConfig = REPRODUCIBLE
) -> DataFrame:
    """Count remaining and removed rows per stage. ``rows_removed`` is null for the first stage."""
    stage_counts = [F.col(name) for name in STAGE_METRICS]
    stage_structs = [
        F.struct(
            F.lit(stage).alias("stage"),
            after.alias("rows_left"),
            (before - after).alias("rows_removed"),
        )
        for stage, before, after in zip(
            STAGE_METRICS.values(), [F.lit(None), *stage_counts], stage_counts
        )
    ]
    counters = dedup_with_counts(records, config, with_text=False).agg(
        *stage_count_aggs(config)
    )
    return counters.select(F.inline(F.array(*stage_structs)))


def compute_funnel_by_group(
    records: DataFrame, group_col: str, config: PrepareConfig = REPRODUCIBLE
) -> DataFrame:
    """Compute stage counts and the mean length of retained records per ``group_col`` value.

    Deduplication applies across groups. One scan feeds two grouping sets: by group for the first
    two counts, and by key to select the retained record, which counts toward its original group.
    """
    with_tokens = records.withColumns(
        {"total_tokens": estimate_record_tokens(config), "_group": F.col(group_col)}
    )
    is_key_grouping = F.grouping("_group") == 1
    retained = dedup_struct_agg(config, [group_col, "total_tokens"])
    partial_aggs = with_tokens.groupingSets(
        [["_group"], config.keys], "_group", *config.keys
    ).agg(
        F.when(is_key_grouping, retained[group_col])
        .otherwise(F.col("_group"))
        .alias("_counts_for"),
        F.when(is_key_grouping, retained["total_tokens"]).alias("_tokens"),
        F.when(~is_key_grouping, F.count("*")).alias("n_records"),
        F.when(~is_key_grouping, F.count("total_tokens")).alias("n_non_blank"),
    )
    mean = F.avg(F.when(in_token_range(config), F.col("total_tokens"))).alias(
        "mean_tokens"
    )
    return (
        partial_aggs.withColumnRenamed("_tokens", "total_tokens")
        .groupBy(F.col("_counts_for").alias(group_col))
        .agg(*stage_count_aggs(config), mean)
        # Keys with only blank records fall into the null group, which may have no input records.
        .filter(F.col("total_raw") > 0)
        .select(group_col, *STAGE_METRICS, "mean_tokens")
    )


def funnel_by_cap(
    records: DataFrame,
    caps: Sequence[int] = TRIAL_CAPS,
    config: PrepareConfig = REPRODUCIBLE,
) -> DataFrame:
    """Compute stage counts for trial runs capped at the first N records, and for the full run.

    A capped run retains the same record per key as the full run, provided it is within the cap. One
    pass therefore covers all caps: records are grouped by the smallest cap that includes them.
    """
    if min(caps, default=1) < 1:
        raise ValueError(f"caps must be positive, got {caps}")
    caps = sorted(set(caps))
    cutoffs = find_cutoffs(records, config.position, caps)
    exceeds_cutoff = [
        (F.col(config.position) > cutoff.value).cast("int")
        for cutoff in cutoffs.values()
    ]
    tiers = compute_funnel_by_group(
        records.withColumn("tier", sum(exceeds_cutoff, F.lit(0))), "tier", config
    )

    labels = [*map(str, caps), "all"]

    def build_count_aggs(label: str) -> dict[str, Column]:
        return {
            name: total(name, F.col("tier") <= labels.index(label))
            for name in STAGE_METRICS
        }

    cap_counts = aggregate_by_label(tiers, "cap", labels, build_count_aggs)
    return cap_counts.withColumn(
        "kept_share", F.try_divide("after_token_filter", "total_raw")
    )


def estimate_funnel_from_sample(
    records: DataFrame, fraction: float = 0.1, config: PrepareConfig = REPRODUCIBLE
) -> DataFrame:
    """Estimate the counts after deduplication and length filtering from a sample of the keys.

    All records of a sampled key are included, so deduplication retains the same record as a full
    run and the estimate is unbiased. Taking the first N records or sampling rows would bias it.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, got {fraction}")
    sampled = records.filter(
        uniform_draw("sample", config.seed, *config.keys) < fraction
    )
    sample_counts = {
        METRICS["after_deduplication"]: F.count("total_tokens"),
        METRICS["after_token_filter"]: F.count_if(in_token_range(config)),
    }

    def build_estimate_aggs(metric: str) -> dict[str, Column]:
        estimate = F.round(sample_counts[metric] / fraction).cast("bigint")
        return {"n_sampled": sample_counts[metric], "estimate": estimate}

    return aggregate_by_label(
        dedup_with_counts(sampled, config, with_text=False),
        "metric",
        sample_counts,
        build_estimate_aggs,
    )
