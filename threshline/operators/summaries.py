"""Aggregation helpers for counters and reports."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from threshline.functions.columns import as_column

Label = TypeVar("Label")


def total(column: Column | str, condition: Column | None = None) -> Column:
    """Sum ``column`` over rows matching ``condition``, returning 0 instead of null."""
    values = column if condition is None else F.when(condition, as_column(column))
    return F.coalesce(F.sum(values), F.lit(0))


def write_and_count(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Run ``write`` on ``df`` and return the row count observed by the write tasks."""
    observation = Observation()
    write(df.observe(observation, F.count("*").alias("n_rows")))
    # Spark drops the observation from a plan that it knows to be empty.
    return observation.get.get("n_rows", 0)


def aggregate_by_label(
    df: DataFrame,
    label_col: str,
    labels: Iterable[Label],
    build_aggs: Callable[[Label], dict[str, Column]],
) -> DataFrame:
    """Aggregate ``df`` once and return one row per label, even for a label without data."""
    label_structs = [
        F.struct(
            F.lit(label).alias(label_col),
            *[expr.alias(name) for name, expr in build_aggs(label).items()],
        )
        for label in labels
    ]
    return df.agg(F.array(*label_structs).alias("rows")).select(F.inline("rows"))
