"""Tests for the physical plan properties that the library relies on at scale."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, get_executed_plan, collect_sorted_rows
from threshline import PrepareConfig
from threshline.operators import dedup
from threshline.operators.caps import take_first
from threshline.operators.evaluation import get_latest_responses
from threshline.operators.preparation import (
    prepare_corpus,
    dedup_with_counts,
    to_examples,
)
from threshline.plans import prepare
from threshline.queries import available_queries, losses
from threshline.sources.scratch import materialize
from threshline.sources.tables import read_table

QUERIES = available_queries()


def count(plan: str, operator: str) -> int:
    return len(re.findall(rf"(?<![A-Za-z]){operator}", plan))


@pytest.fixture
def plan_of(spark, sample_dir, set_conf):
    """Provide a function that returns a query's physical plan with auto-broadcast joins disabled."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    return lambda name: get_executed_plan(QUERIES[name](spark, sample_dir))


@pytest.fixture
def posts(spark, sample_dir):
    return read_table(spark, sample_dir, "upstream_posts")


def test_preparation_uses_one_scan_one_shuffle_and_no_python_udfs(posts):
    plan = get_executed_plan(prepare_corpus(posts))
    assert count(plan, "FileScan") == count(plan, "Exchange") == 1
    assert "partial_min" in plan and "Python" not in plan and "Window" not in plan
    assert "ReadSchema: struct<seq:bigint,id:string,text:string>" in plan


def test_texts_over_token_limit_are_not_shuffled(posts):
    too_long_df = dedup_with_counts(posts).filter(F.col("total_tokens") > 512)
    assert {row.text for row in too_long_df.collect()} == {None}


def test_cap_filter_is_pushed_down_to_scan(posts):
    plan = get_executed_plan(take_first(posts, 100))
    assert re.search(r"PushedFilters: \[.*LessThanOrEqual\(seq", plan)
    assert count(plan, "Exchange") == 0


@pytest.mark.parametrize(
    "name",
    [
        "clean_texts",
        "split_by_id",
        "split_random",
        "tokenize_corpus",
        "select_train_split_texts",
    ],
)
def test_row_wise_queries_do_not_shuffle(plan_of, name):
    assert count(plan_of(name), "Exchange") == 0


@pytest.mark.parametrize(
    "name",
    [
        "record_disposition",
        "whitespace_rule_differences",
        "dedup_loss_by_site",
        "funnel_by_site",
        "funnel_by_cap",
        "token_histogram",
        "approx_distinct_counts",
    ],
)
def test_reports_use_one_scan_and_no_broadcast(plan_of, name):
    plan = plan_of(name)
    assert count(plan, "FileScan") == 1
    assert "Broadcast" not in plan and "Cartesian" not in plan
    assert "url:string" not in plan


@pytest.mark.parametrize(
    "name", ["record_disposition", "whitespace_rule_differences", "dedup_loss_by_site"]
)
def test_salting_hot_key_preserves_results_without_extra_scan(
    spark, sample_dir, plan_of, monkeypatch, name
):
    monkeypatch.setattr(dedup, "SAMPLED_SHARE", 1.0)
    plan = plan_of(name)
    assert count(plan, "FileScan") == count(plan, "ReusedExchange") == 1
    reference_sql = getattr(losses, f"{name.upper()}_SQL")
    assert_matches_sql(QUERIES[name](spark, sample_dir), reference_sql, sample_dir)


def test_record_disposition_without_hot_keys_uses_one_shuffle_and_one_sort(plan_of):
    plan = plan_of("record_disposition")
    assert count(plan, "Exchange") == count(plan, "Sort") == 1


def test_hot_key_does_not_cause_partition_skew(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", "32")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(600_000).selectExpr("id AS seq", "if(id % 3 = 0, 0, id) AS id")
    hot_key_hashes = dedup.find_hot_key_hashes(df, "id")
    result_df = dedup.with_key_minimums(df, "id", "seq", hot_key_hashes, least=df.seq)
    partition_counts = (
        result_df.groupBy(F.spark_partition_id()).agg(F.count("least")).collect()
    )
    assert max(n_rows for _, n_rows in partition_counts) < 2 * 600_000 / 32


def test_exact_split_shuffles_texts_once(posts):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    config = PrepareConfig(split_method="exact")
    plans.append(
        get_executed_plan(
            to_examples(
                dedup_with_counts(posts, config),
                config,
                store=capture_plan_and_materialize,
            )
        )
    )
    assert [count(plan, "Exchange") for plan in plans] == [1, 0]


@pytest.mark.parametrize("name", ["read_raw_jsonl", "infer_raw_schema"])
def test_each_line_is_parsed_once(plan_of, name):
    assert count(plan_of(name), "from_json") == 1


@pytest.mark.parametrize(
    "name",
    [
        "tokenize_corpus",
        "tokenize_prepared_examples",
        "token_estimate_error",
        "fit_token_factor",
    ],
)
def test_each_text_is_tokenized_once(plan_of, name):
    assert count(plan_of(name), r"encode_subwords\(") == 1


def test_seeded_shuffle_uses_one_exchange_and_avoids_single_partition(plan_of):
    plan = plan_of("seeded_shuffle")
    assert count(plan, "Exchange") == 1 and "SinglePartition" not in plan


@pytest.mark.parametrize(
    "name", ["token_stats", "stage_attrition", "length_limit_sweep"]
)
def test_counting_retained_records_does_not_sort(plan_of, name):
    assert count(plan_of(name), "Sort") == 0


@pytest.mark.parametrize("name", ["clean_texts_unicode", "whitespace_rule_differences"])
def test_unicode_words_are_counted_once(plan_of, name):
    assert count(plan_of(name), r"count_words_in_slices\(") == 1


def test_unicode_preparation_counts_words_once(posts):
    plan = get_executed_plan(prepare_corpus(posts, PrepareConfig(whitespace="unicode")))
    assert count(plan, r"count_words_in_slices\(") == count(plan, "Exchange") == 1


def test_preparation_with_unique_keys_does_not_shuffle(posts, tmp_path, monkeypatch):
    config = PrepareConfig(keys=("seq",), whitespace="unicode")
    expected = prepare.write_prepared(posts, str(tmp_path / "grouped"), config)
    plans, stage_splits = [], prepare.stage_splits

    def stage_and_capture_plan(examples_df, staging_dir):
        stage_splits(examples_df, staging_dir)
        plans.append(get_executed_plan(examples_df))

    monkeypatch.setattr(prepare, "stage_splits", stage_and_capture_plan)
    config = replace(config, keys_are_unique=True)
    actual = prepare.write_prepared(posts, str(tmp_path / "direct"), config)
    assert (
        count(plans[0], "Exchange") == 0
        and count(plans[0], r"count_words_in_slices\(") == 1
    )
    assert actual.counters == expected.counters
    assert collect_sorted_rows(actual.examples) == collect_sorted_rows(
        expected.examples
    )


def test_joining_responses_to_questions_shuffles_each_side_once(
    spark, sample_dir, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    responses_df = get_latest_responses(read_table(spark, sample_dir, "model_outputs"))
    matched_df = responses_df.join(
        read_table(spark, sample_dir, "eval_questions"), "question_id", "semi"
    )
    assert count(get_executed_plan(matched_df), "Exchange") == 2
