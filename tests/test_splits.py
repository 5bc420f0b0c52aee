"""Tests for assigning rows to train, validation and test splits."""

import pytest

from tests.comparing import (
    assert_near_80_10_10,
    sort_rows,
    collect_sorted_rows,
    read_table_rows,
)
from threshline.operators.audits import find_split_leakage, find_text_leakage
from threshline.operators.splits import (
    split_at_cut_points,
    split_by_key,
    split_exact,
    split_random,
)
from threshline.queries import splitting


def sizes(df) -> tuple[int, ...]:
    counts = dict(df.groupBy("split").count().collect())
    return tuple(counts.get(split, 0) for split in ("train", "val", "test"))


@pytest.mark.parametrize(
    ("n", "expected"),
    [
        (1, (0, 0, 1)),
        (5, (4, 0, 1)),
        (10, (8, 1, 1)),
        (232_521, (186_016, 23_252, 23_253)),
    ],
)
def test_exact_split_sizes(spark, n, expected):
    assert sizes(split_exact(spark.range(n))) == expected
    assert sizes(split_at_cut_points(spark.range(n))) == expected


@pytest.mark.parametrize("n_train", range(4))
def test_cut_point_split_matches_exact_split_on_hash_collisions(frame, n_train):
    keys_df = frame(
        [(None, "x"), ("", "x"), ("a:", "b"), ("a", ":b")], "site string, id string"
    )
    split_args = ["site", "id"], (n_train, 1, 3 - n_train)
    expected = collect_sorted_rows(split_exact(keys_df, *split_args).drop("position"))
    assert collect_sorted_rows(split_at_cut_points(keys_df, *split_args)) == expected


def test_floating_point_error_does_not_shift_split_boundaries(spark):
    assert 0.7 + 0.1 < 0.8
    assert sizes(split_exact(spark.range(10), weights=(0.7, 0.1, 0.2))) == (7, 1, 2)


@pytest.mark.parametrize(
    "split", [split_by_key, split_random, split_exact, split_at_cut_points]
)
def test_zero_weight_split_is_empty(spark, split):
    assert sizes(split(spark.range(3000), "id", (0, 5, 0))) == (0, 3000, 0)


def test_hash_buckets_are_portable_and_null_hashes_as_empty_string(frame):
    actual = collect_sorted_rows(
        split_by_key(frame([(None,), ("",), ("219",)], "id string"))
    )
    assert actual[0][1:] == actual[1][1:]
    assert actual[2] == ("219", 7462, "train")


def test_random_split_assigns_rows_independently(spark, data_dir):
    rows = collect_sorted_rows(splitting.split_random(spark, data_dir))
    posts = read_table_rows(data_dir, "upstream_posts")
    assert [row[:2] for row in rows] == sort_rows(
        (post["seq"], post["id"]) for post in posts
    )
    assert_near_80_10_10([split for _, _, split in rows])
    assert_near_80_10_10([split for _, key, split in rows if key == "0"])
    assert_near_80_10_10([split for _, _, split in rows[: len(rows) // 2]])


def test_splitting_by_column_prevents_leakage_on_that_column(spark, sample_dir):
    text_split_df = splitting.split_by_text(spark, sample_dir)
    assert find_text_leakage(text_split_df).isEmpty()
    assert_near_80_10_10(
        list(dict(collect_sorted_rows(text_split_df, "text", "split")).values())
    )
    assert find_split_leakage(splitting.split_by_id(spark, sample_dir)).isEmpty()
    assert not find_split_leakage(splitting.split_random(spark, sample_dir)).isEmpty()
