"""Tests for row caps, running totals and the seeded shuffle."""

import random
from itertools import accumulate
from statistics import correlation

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from threshline.operators.caps import find_cutoffs, preview, take_first
from threshline.operators.ordering import seeded_shuffle, with_offset

# Covers dense ranges, wide gaps and both bounds of the 64-bit range.
POSITIONS = sorted(
    {-(2**63), 2**63 - 1, *range(-50, 9000, 2), *(2**40 + n**3 for n in range(500))}
)


@pytest.fixture(scope="module")
def positions(frame):
    shuffled = random.Random(1).sample(POSITIONS, len(POSITIONS))
    return frame([(seq, seq % 7) for seq in shuffled], "seq bigint, size bigint")


def test_cutoffs_are_exact_at_any_rank(positions):
    ranks = [1, 2, 3, 1000, 4526, 4527, len(POSITIONS)]
    cutoffs = find_cutoffs(positions, "seq", [*ranks, len(POSITIONS) + 1])
    assert cutoffs == {rank: (POSITIONS[rank - 1], rank - 1, 1) for rank in ranks}


@pytest.mark.parametrize("n", [0, 1, 4600, len(POSITIONS), 10**6])
def test_take_first_returns_first_n_rows(positions, n):
    assert collect_sorted_rows(take_first(positions, n), "seq") == [
        (seq,) for seq in POSITIONS[:n]
    ]


@pytest.mark.parametrize(
    ("n", "after"), [(5, -100), (5, 8000), (3000, 0), (5, 2**63 - 1)]
)
def test_take_first_finds_matching_rows_at_any_position(positions, n, after):
    result_df = take_first(
        positions, n, where=(F.col("seq") > after) & (F.col("size") > 2)
    )
    expected = [(seq,) for seq in POSITIONS if seq > after and seq % 7 > 2][:n]
    assert collect_sorted_rows(result_df, "seq") == expected


@pytest.mark.parametrize("n", [2, 3, 4, 6])
def test_cap_is_exact_with_duplicate_rows(frame, n):
    rows = [(1, 9), (2, 1), (2, 5), (2, 5), (2, 5), (2, 7), (3, 0)]
    assert (
        collect_sorted_rows(
            take_first(frame(rows[::-1], "a int, b int"), n, ["a", "b"])
        )
        == rows[:n]
    )


def test_rejects_invalid_caps_and_sort_keys(frame):
    df = frame([(1, "a"), (None, "b")], "seq bigint, id string")
    with pytest.raises(ValueError, match="null"):
        take_first(df, 1)
    with pytest.raises(ValueError, match="null"):
        with_offset(df, "seq", "seq", "offset")
    with pytest.raises(TypeError, match="integer"):
        take_first(df, 1, "id")
    with pytest.raises(ValueError, match="negative"):
        take_first(df, -1)


def test_preview_truncates_only_strings(edge_records):
    actual = collect_sorted_rows(preview(edge_records, n=2, width=3, order_by="seq"))
    assert actual == [(1, "1", "w w"), (2, "2", "w w")]


def test_offsets_with_unevenly_distributed_keys(positions):
    expected = zip(POSITIONS, accumulate((seq % 7 for seq in POSITIONS), initial=0))
    result_df = with_offset(positions, "seq", "size", "offset")
    assert collect_sorted_rows(result_df, "seq", "offset") == list(expected)


def test_shuffle_is_uncorrelated_permutation_determined_by_seed(positions):
    def get_permutation(df, seed):
        return [
            pos
            for _, pos in collect_sorted_rows(
                seeded_shuffle(df, seed=seed), "seq", "position"
            )
        ]

    ranks = list(range(len(POSITIONS)))
    shuffled = get_permutation(positions, 42)
    assert sorted(shuffled) == ranks
    assert abs(correlation(ranks, shuffled)) < 5 / len(ranks) ** 0.5
    assert get_permutation(positions.repartition(3), 42) == shuffled
    assert get_permutation(positions, 43) != shuffled
