"""Tests for the corpus preparation stages and their configuration."""

import json
from collections import defaultdict
from dataclasses import asdict

import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.comparing import assert_near_80_10_10, collect_sorted_rows, read_table_rows
from tests.made_up import words
from threshline import LANDED, ORDERED, PrepareConfig
from threshline.operators import dedup
from threshline.operators.dedup import (
    dedup_first,
    find_hot_key_hashes,
    with_key_minimums,
)
from threshline.operators.disposition import record_disposition
from threshline.operators.funnel import stage_attrition
from threshline.operators.preparation import prepare_corpus
from threshline.queries import preparing
from threshline.sources.tables import read_table


@pytest.mark.parametrize(
    ("whitespace", "funnel", "kept"),
    [
        (
            "space",
            [17, 14, 12, 7],
            {1: 10, 3: 512, 6: 13, 12: 11, 13: 11, 15: 10, 17: 10},
        ),
        (
            "unicode",
            [17, 13, 11, 8],
            {1: 10, 3: 512, 6: 13, 11: 10, 13: 10, 14: 10, 15: 10, 17: 10},
        ),
    ],
)
def test_edge_case_token_and_funnel_counts(edge_records, whitespace, funnel, kept):
    config = PrepareConfig(whitespace=whitespace, carry=("seq",))
    assert (
        dict(
            collect_sorted_rows(
                prepare_corpus(edge_records, config), "seq", "total_tokens"
            )
        )
        == kept
    )
    assert [
        row[1] for row in collect_sorted_rows(stage_attrition(edge_records, config))
    ] == funnel


def test_dedup_runs_after_blank_filter_and_before_length_filter(edge_records):
    dispositions = {
        row[0]: row[1:] for row in collect_sorted_rows(record_disposition(edge_records))
    }
    assert [dispositions[5], dispositions[6]] == [
        ("null_text", None, None),
        ("kept", 13, None),
    ]
    assert [dispositions[2], dispositions[10]] == [
        ("too_short", 9, None),
        ("duplicate", 26, 2),
    ]
    assert dispositions[16] == ("duplicate", 11, 15)


def test_dedup_without_seq_orders_by_created_then_text(frame):
    rows = [
        ("1", "a " + words(9), None),
        ("1", "c " + words(9), "2020-01-01"),
        ("1", " d " + words(9), "2020-01-01"),
        ("2", "a too short", "2020-01-01"),
        ("2", "b " + words(9), "2020-01-01"),
    ]
    examples_df = prepare_corpus(
        frame(rows, "id string, text string, created string"), LANDED
    )
    assert collect_sorted_rows(examples_df, "id", "text") == [("1", "d " + words(9))]


@pytest.mark.parametrize("method", ["key", "random", "exact"])
def test_output_is_independent_of_partitioning(spark, sample_dir, set_conf, method):
    posts_df = read_table(spark, sample_dir, "upstream_posts")
    config = PrepareConfig(split_method=method)
    expected = collect_sorted_rows(prepare_corpus(posts_df, config))
    set_conf("spark.sql.shuffle.partitions", "13")
    assert (
        collect_sorted_rows(prepare_corpus(posts_df.repartition(7, "text"), config))
        == expected
    )


def test_prepare_raw_jsonl_keeps_one_valid_record_per_id(spark, data_dir):
    candidates = defaultdict(list)
    for row in read_table_rows(data_dir, "raw_lines"):
        record = by_hand.json_object(row["line"]) or {}
        key, text = (
            (
                value
                if isinstance(value, str | None)
                else json.dumps(value, separators=(",", ":"))
            )
            for value in (record.get("id"), record.get("text"))
        )
        if by_hand.tokens(text):
            candidates[key].append(text.strip(" "))

    examples = preparing.prepare_raw_jsonl(spark, data_dir).collect()
    ids = {example.id for example in examples}
    assert len(ids) == len(examples)
    assert ids >= {
        key for key, texts in candidates.items() if all(map(by_hand.in_range, texts))
    }
    for example in examples:
        assert example.text in candidates[example.id] and by_hand.in_range(example.text)
        assert example.total_tokens == by_hand.tokens(example.text)
        assert example.formatted_text == by_hand.PREFIX + example.text + by_hand.SUFFIX
    assert_near_80_10_10([example.split for example in examples])


def test_dedup_any_keeps_one_intact_record_per_id(spark, data_dir):
    posts = read_table_rows(data_dir, "arriving_posts")
    deduped = collect_sorted_rows(preparing.dedup_any_by_id(spark, data_dir))
    assert (
        len(deduped)
        == len({row[0] for row in deduped})
        == len({post["id"] for post in posts})
    )
    assert set(deduped) <= {
        (p["id"], p["record_no"], p["text"], p["created"]) for p in posts
    }


def test_dedup_first_orders_nulls_last_and_preserves_map_columns(frame):
    rows = [("a", None, {"k": 1}), ("a", 5, {"k": 2}), (None, None, None)]
    deduped_df = dedup_first(
        frame(rows, "id string, seq bigint, extra map<string, int>")
    )
    assert collect_sorted_rows(deduped_df) == [(None, None, None), ("a", 5, {"k": 2})]


@pytest.mark.parametrize("sampled_share", [0.0, 1.0])
def test_key_minimums_are_added_to_all_hot_key_rows(spark, monkeypatch, sampled_share):
    monkeypatch.setattr(dedup, "SAMPLED_SHARE", sampled_share)
    key = F.when(F.col("n") % 3 == 0, "hot").when(
        F.col("n") % 3 == 1, F.col("n").cast("string")
    )
    skewed_df = spark.range(900).toDF("n").withColumn("key", key)
    hot_key_hashes = find_hot_key_hashes(skewed_df, "key")
    assert len(hot_key_hashes) == 2 * sampled_share
    result_df = with_key_minimums(
        skewed_df, "key", "n", hot_key_hashes, least=F.when(F.col("n") > 3, F.col("n"))
    )
    expected = [(n, (6, n if n > 3 else None, 5)[n % 3]) for n in range(900)]
    assert collect_sorted_rows(result_df, "n", "least") == expected


@pytest.mark.parametrize(
    "wrong",
    [
        {"keys": ()},
        {"keys": ("text",)},
        {"carry": ("id",)},
        {"split_on": ("seq",)},
        {"split_on": ("text",), "split_method": "exact"},
        {"whitespace": "tabs"},
        {"split_method": "alphabet"},
        {"token_factor": 0},
        {"min_tokens": 600},
        {"weights": (1, -1, 1)},
        {"weights": (0, 0, 0)},
    ],
)
def test_invalid_config_is_rejected(wrong):
    with pytest.raises(ValueError):
        PrepareConfig(**wrong)


def test_config_round_trips_through_json():
    assert PrepareConfig.from_json(json.loads(json.dumps(asdict(ORDERED)))) == ORDERED


def test_config_accepts_columns_as_string_or_list():
    assert PrepareConfig(keys="id", order_by=["created", "text"]) == LANDED
