"""Check estimates against exact counts and reports against hand-computed results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.comparing import collect_sorted_rows, read_table_rows
from tests.made_up import words
from threshline import PrepareConfig
from threshline.operators import funnel, joins, lengths
from threshline.operators.preparation import prepare_corpus
from threshline.operators.profiling import approx_distinct_counts
from threshline.queries import auditing, describing, funnels
from threshline.sources.tables import read_table


@pytest.fixture
def measured(frame):
    return lambda *values: frame([(value,) for value in values], "total_tokens int")


def test_histogram_clamps_outliers_and_includes_upper_edge(measured):
    bins = collect_sorted_rows(
        lengths.token_histogram(measured(5, 10, 261, 512, 600, None)), "bin", "n_rows"
    )
    assert len(bins) == 50
    assert {bin_index: n for bin_index, n in bins if n} == {0: 2, 25: 1, 49: 2}


def test_histogram_matches_numpy(measured):
    counts, edges = np.histogram(range(10, 513), 50)
    actual = collect_sorted_rows(lengths.token_histogram(measured(*range(10, 513))))
    assert [row[3] for row in actual] == list(counts)
    assert [row[1] for row in actual] == pytest.approx(edges[:-1])


def test_equal_lengths_all_fall_in_the_first_bin(measured):
    actual = collect_sorted_rows(lengths.token_histogram(measured(20, 20), bins=2))
    assert actual == [(0, 20, 20, 2), (1, 20, 20, 0)]


def test_median_averages_the_two_middle_values(measured):
    assert collect_sorted_rows(lengths.summarize_lengths(measured(10, 10, 11, 49))) == [
        (4, 10, 49, 20, 10.5)
    ]


def test_summary_floors_the_mean(frame):
    records_df = frame(
        [(1, "a", words(8)), (2, "b", words(9))], "seq bigint, id string, text string"
    )
    assert collect_sorted_rows(funnel.summarize_run(records_df)) == [
        (2, 2, 2, 2, 1, 0, 1, 10, 10, 11)
    ]
    assert collect_sorted_rows(funnel.count_records(records_df)) == [(2,)]


@pytest.mark.parametrize(
    "changes",
    [{"split_method": "random"}, {"split_method": "exact"}, {"split_on": ("text",)}],
)
def test_funnel_stats_match_prepared_split_sizes(spark, sample_dir, changes):
    posts_df = read_table(spark, sample_dir, "upstream_posts")
    config = PrepareConfig(**changes)
    split_counts = Counter(
        split
        for (split,) in collect_sorted_rows(prepare_corpus(posts_df, config), "split")
    )
    funnel_counts = [
        value
        for _, value in collect_sorted_rows(
            funnel.compute_funnel_stats(posts_df, config)
        )
    ]
    assert funnel_counts[4:] == [
        split_counts["train"],
        split_counts["val"],
        split_counts["test"],
    ]


def test_funnel_by_cap_matches_separate_capped_runs(spark, awkward_dir):
    posts = sorted(
        read_table_rows(awkward_dir, "upstream_posts"), key=lambda post: post["seq"]
    )
    caps = [1, 7, 300, len(posts), 5000]
    funnel_df = funnel.funnel_by_cap(
        read_table(spark, awkward_dir, "upstream_posts"), caps
    )
    counts_by_cap = {row[0]: row[1:5] for row in funnel_df.collect()}
    for label, cap in {**{str(cap): cap for cap in caps}, "all": None}.items():
        capped_posts = posts[:cap]
        texts = by_hand.first_text_by_id(capped_posts).values()
        n_non_blank = sum(
            by_hand.tokens(post["text"]) is not None for post in capped_posts
        )
        assert counts_by_cap[label] == (
            len(capped_posts),
            n_non_blank,
            len(texts),
            sum(map(by_hand.in_range, texts)),
        )


def test_fully_filtered_key_adds_no_spurious_group(frame):
    records_df = frame(
        [(1, "a", None, "s")], "seq bigint, id string, text string, site string"
    )
    assert collect_sorted_rows(funnel.compute_funnel_by_group(records_df, "site")) == [
        ("s", 1, 0, 0, 0, None)
    ]


def test_sampled_funnel_estimate_is_close_to_exact_counts(spark, data_dir):
    texts = by_hand.first_text_by_id(
        read_table_rows(data_dir, "upstream_posts")
    ).values()
    actual = collect_sorted_rows(funnels.sampled_funnel_estimate(spark, data_dir))
    assert [row[0] for row in actual] == [
        "03_after_deduplication",
        "04_after_length_filter",
    ]
    exact_counts = [len(texts), sum(map(by_hand.in_range, texts))]
    for (_, sample_count, estimate), exact_count in zip(actual, exact_counts):
        assert estimate == 10 * sample_count
        assert abs(estimate - exact_count) <= 15 * math.sqrt(exact_count) + 10


def test_sampling_every_key_returns_exact_counts(edge_records):
    assert collect_sorted_rows(
        funnel.estimate_funnel_from_sample(edge_records, 1.0), "estimate"
    ) == [(7,), (12,)]


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    texts = [post["text"] for post in read_table_rows(data_dir, "upstream_posts")]
    values = list(filter(None, map(by_hand.tokens, texts)))
    quantiles = dict(
        collect_sorted_rows(describing.approx_token_quantiles(spark, data_dir))
    )
    assert list(quantiles) == [1, 10, 25, 50, 75, 90, 99]
    assert set(quantiles.values()) <= (set(values) or {None})
    for pct, quantile in quantiles.items():
        assert (
            sum(value < quantile for value in values)
            <= (pct / 100 + 0.001) * len(values) + 1
        )
        assert (
            sum(value <= quantile for value in values)
            >= (pct / 100 - 0.001) * len(values) - 1
        )


def test_distinct_counts_are_exact_for_small_sites(spark, data_dir):
    groups = defaultdict(list, {("all", None): []})
    for post in read_table_rows(data_dir, "upstream_posts"):
        if by_hand.tokens(post["text"]):
            groups["all", None].append(post)
            groups["site", (post["metadata"] or {}).get("site")].append(post)
    actual = collect_sorted_rows(describing.approx_distinct_counts(spark, data_dir))
    assert {row[:2]: row[2:] for row in actual} == {
        group: (
            len(posts),
            len({p["id"] for p in posts}),
            len({p["text"] for p in posts}),
        )
        for group, posts in groups.items()
    }


def test_large_site_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    def make_posts(n_partitions):
        return spark.range(200_000, numPartitions=n_partitions).select(
            F.lit("s").alias("site"),
            (F.col("id") % 25_000).cast("string").alias("id"),
            F.col("id").cast("string").alias("text"),
        )

    baseline = collect_sorted_rows(
        approx_distinct_counts(make_posts(1)), "approx_ids", "approx_texts"
    )
    with_duplicates = collect_sorted_rows(
        approx_distinct_counts(make_posts(3).union(make_posts(5))),
        "approx_ids",
        "approx_texts",
    )
    assert (
        baseline == with_duplicates == [pytest.approx((25_000, 200_000), rel=0.05)] * 2
    )


def test_text_leakage_is_unchanged_above_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    expected = collect_sorted_rows(auditing.split_leakage_texts(spark, awkward_dir))
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    assert (
        expected
        and collect_sorted_rows(auditing.split_leakage_texts(spark, awkward_dir))
        == expected
    )
