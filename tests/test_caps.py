"""Tests for the default row caps, using tables just large enough to reach them."""

from datetime import timedelta

import pytest

from tests.made_up import MIDNIGHT, words, write_tables
from threshline.queries import available_queries

QUERIES = available_queries()
RECORD_CAP, FEED_QUOTA = 500_000, 31_077

# Every hundredth text is too short for any job, so capping before and after the filter differ.
RECORD_NUMBERS = range(505_200)
VALID_RECORD_NUMBERS = [n for n in RECORD_NUMBERS if n % 100]


def make_text(record_no: int) -> str:
    return f"{record_no:06} {words(23)}" if record_no % 100 else "short"


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Provide a function that runs a query and returns its row count and an expression's maximum."""
    boundary_numbers = VALID_RECORD_NUMBERS[RECORD_CAP - 1 : RECORD_CAP + 1]
    data_dir = write_tables(
        tmp_path_factory.mktemp("caps"),
        upstream_posts=[
            (3 * n, f"{n:06}", make_text(n), None, None, None)
            for n in RECORD_NUMBERS[::-1]
        ],
        arriving_posts=[
            (n, MIDNIGHT + timedelta(seconds=n // 7), "0", make_text(n), None)
            for n in range(31_500)
        ],
        stored_examples=[
            ("0", make_text(n), split, "a")
            for n, split in zip(boundary_numbers, ["val", "test"])
        ],
    )

    def summarize_query(query_name, expression):
        result_df = QUERIES[query_name](spark, data_dir)
        return tuple(result_df.selectExpr("count(*)", f"max({expression})").first())

    return summarize_query


def test_ingest_takes_first_records_without_filtering(run):
    assert run("ingest_capped_corpus", "id") == (RECORD_CAP, "499999")


def test_preparation_applies_cap_before_filter(run):
    assert run("prepare_capped_corpus", "id") == (495_000, "499999")


@pytest.mark.parametrize(
    ("name", "number", "cap"),
    [
        ("select_training_texts", "seq div 3", RECORD_CAP),
        ("build_training_feed", "seq div 3", FEED_QUOTA),
        ("training_texts_stream", "record_no", FEED_QUOTA),
    ],
)
def test_feed_applies_cap_after_filter(run, name, number, cap):
    assert run(name, number) == (cap, VALID_RECORD_NUMBERS[cap - 1])


def test_only_texts_within_cap_count_as_seen_in_training(run):
    assert run("holdout_seen_in_training", "n_seen != int(split = 'val')") == (2, False)
