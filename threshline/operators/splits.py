"""Key-based, random and exact strategies for adding a train/val/test ``split`` column."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshline.config import (
    SEED,
    SPLIT_WEIGHTS,
    SPLITS,
    PrepareConfig,
    split_boundaries,
)
from threshline.functions.columns import ColumnNames, as_list
from threshline.functions.hashing import (
    NUM_BUCKETS,
    key_bucket,
    seeded_digest,
    uniform_draw,
)
from threshline.operators.ordering import seeded_shuffle
from threshline.sources.scratch import Materializer, materialize


def _assign_split(value: Column, train_end: float, val_end: float) -> Column:
    return (
        F.when(value < train_end, "train")
        .when(value < val_end, "val")
        .otherwise("test")
    )


def split_by_key(
    df: DataFrame,
    key: ColumnNames = "id",
    weights: Sequence[float] = SPLIT_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Add the key's hash ``bucket`` and its ``split``, without a shuffle.

    Equal keys always get the same split, and adding or removing rows never reassigns other rows.
    """
    boundaries = [
        math.floor(fraction * NUM_BUCKETS) for fraction in split_boundaries(weights)
    ]
    bucketed = df.withColumn("bucket", key_bucket(key, seed))
    return bucketed.withColumn("split", _assign_split(F.col("bucket"), *boundaries))


def split_random(
    df: DataFrame,
    key: ColumnNames = "seq",
    weights: Sequence[float] = SPLIT_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Assign each row a random ``split`` independently, without a shuffle. Sizes are approximate.

    Unlike ``randomSplit``, the assignment is seeded by the row's unique ``key`` rather than its
    position in a partition, so recomputing a partition cannot put a row in two splits or in none.
    """
    boundaries = [float(fraction) for fraction in split_boundaries(weights)]
    return df.withColumn(
        "split", _assign_split(uniform_draw("split", seed, *as_list(key)), *boundaries)
    )


def split_exact(
    df: DataFrame,
    key: ColumnNames = "id",
    weights: Sequence[float] = SPLIT_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Shuffle by the unique ``key``, add ``position`` and assign splits of exact sizes.

    Each boundary is its cumulative fraction of the row count, rounded down; test gets the rest.
    """
    rows = materialize(df)
    boundaries = _exact_split_boundaries(rows, weights)
    return seeded_shuffle(rows, key, seed).withColumn(
        "split", _assign_split(F.col("position"), *boundaries)
    )


def _exact_split_boundaries(rows: DataFrame, weights: Sequence[float]) -> list[int]:
    n_rows = rows.count()
    return [math.floor(fraction * n_rows) for fraction in split_boundaries(weights)]


def split_at_cut_points(
    rows: DataFrame,
    key: ColumnNames = "id",
    weights: Sequence[float] = SPLIT_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Assign the splits of :func:`split_exact` without adding positions or shuffling full rows.

    ``rows`` should be materialized. Only the keys are ranked, to find the first key of val and of
    test. Each row is then compared with those two cut points.
    """
    boundaries = _exact_split_boundaries(rows, weights)
    sort_key = F.struct(seeded_digest(key, seed).alias("_digest"), *as_list(key))
    ranked = seeded_shuffle(rows.select(*as_list(key)), key, seed)
    cut_points = ranked.filter(F.col("position").isin(boundaries)).select(
        "position", sort_key
    )
    keys_by_position = dict(cut_points.collect())
    sort_key_type = cut_points.schema[1].dataType
    before_val, before_test = (
        (
            sort_key
            < F.struct(*map(F.lit, keys_by_position[boundary])).cast(sort_key_type)
            if boundary in keys_by_position
            else F.lit(True)
        )
        for boundary in boundaries
    )
    return rows.withColumn(
        "split", F.when(before_val, "train").when(before_test, "val").otherwise("test")
    )


def exact_split_sizes(
    n_rows: Column, weights: Sequence[float] = SPLIT_WEIGHTS
) -> dict[str, Column]:
    """Return the size of each split that :func:`split_exact` produces for ``n_rows`` rows."""
    train_end, val_end = (
        F.call_function("div", n_rows * fraction.numerator, F.lit(fraction.denominator))
        for fraction in split_boundaries(weights)
    )
    return dict(zip(SPLITS, (train_end, val_end - train_end, n_rows - val_end)))


def assign_splits(
    df: DataFrame, config: PrepareConfig, store: Materializer = materialize
) -> DataFrame:
    """Add only the ``split`` column, using the configured split method."""
    methods = {
        "key": split_by_key,
        "random": split_random,
        "exact": split_at_cut_points,
    }
    rows = store(df) if config.split_method == "exact" else df
    with_split = methods[config.split_method](
        rows, config.split_key, config.weights, config.seed
    )
    return with_split.select(*df.columns, "split")
