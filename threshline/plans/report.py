"""Build the summary tables for a dataset's three standard charts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshline.config import REPRODUCIBLE, SPLITS, PrepareConfig
from threshline.operators.lengths import (
    HISTOGRAM_BINS,
    bin_frequencies,
    length_stat_aggs,
)
from threshline.operators.preparation import in_token_range, dedup_with_counts
from threshline.operators.splits import exact_split_sizes
from threshline.operators.summaries import aggregate_by_label, total
from threshline.sources.jsonl import write_tables
from threshline.sources.scratch import Materializer, temporary_tables


@dataclass(frozen=True)
class CorpusReport:
    """Row counts per stage, example counts per split, and a length histogram with mean/median."""

    stages: DataFrame
    splits: DataFrame
    lengths: DataFrame

    def values(self) -> DataFrame:
        """Return all report metrics in long format as ``(figure, label, value)`` rows."""

        def to_long_format(
            df: DataFrame, figure: str, label: Column, value_col: str
        ) -> DataFrame:
            return df.select(
                F.lit(figure).alias("figure"),
                label.cast("string").alias("label"),
                F.col(value_col).cast("double").alias("value"),
            )

        first_bin = self.lengths.filter(F.col("bin") == 0)
        metric_dfs = [
            to_long_format(self.stages, "stages", F.col("stage"), "n_rows"),
            to_long_format(self.splits, "splits", F.col("split"), "n_examples"),
            to_long_format(self.splits, "split_percent", F.col("split"), "percent"),
            to_long_format(self.lengths, "lengths", F.col("bin"), "n_rows"),
            to_long_format(first_bin, "lengths", F.lit("mean"), "mean_tokens"),
            to_long_format(first_bin, "lengths", F.lit("median"), "median_tokens"),
        ]
        return reduce(DataFrame.unionByName, metric_dfs)


def _build_report_tables(
    records: DataFrame, config: PrepareConfig, bins: int, materialize: Materializer
) -> dict[str, DataFrame]:
    """Build all tables in one corpus scan by aggregating deduplicated records by token count."""
    length_counts = materialize(
        dedup_with_counts(records, config, with_text=False)
        .groupBy("total_tokens")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.sum("n_non_blank").alias("n_non_blank"),
            F.count("total_tokens").alias("n_rows"),
        )
    )
    n_in_range = total("n_rows", in_token_range(config))
    stages = {
        "raw": total("n_records"),
        "non_blank": total("n_non_blank"),
        "deduplicated": total("n_rows"),
        "in_range": n_in_range,
    }
    sizes = exact_split_sizes(n_in_range, config.weights)

    def build_split_aggs(split: str) -> dict[str, Column]:
        return {
            "n_examples": sizes[split],
            "percent": F.try_divide(100 * sizes[split], n_in_range),
        }

    averages = {
        name: length_stat_aggs()[name] for name in ("mean_tokens", "median_tokens")
    }
    return {
        "stages": aggregate_by_label(
            length_counts, "stage", stages, lambda stage: {"n_rows": stages[stage]}
        ),
        "splits": aggregate_by_label(length_counts, "split", SPLITS, build_split_aggs),
        "lengths": bin_frequencies(
            length_counts.filter(in_token_range(config)), bins, **averages
        ),
    }


def write_corpus_report(
    records: DataFrame,
    destination: str,
    config: PrepareConfig = REPRODUCIBLE,
    bins: int = HISTOGRAM_BINS,
) -> CorpusReport:
    """Publish ``stages``, ``splits`` and ``lengths`` under ``destination`` and return them.

    The reported split sizes assume exact splitting.
    """
    with temporary_tables(records.sparkSession) as materialize:
        tables = _build_report_tables(records, config, bins, materialize)
        return CorpusReport(**write_tables(records.sparkSession, tables, destination))
