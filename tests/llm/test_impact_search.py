"""Tests that top-k search matches brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from tests.comparing import assert_matches_sql, collect_sorted_rows
from threshline.llm.impact_search import (
    ImpactShard,
    build_impact_index,
    quantize,
    top_k,
)
from threshline.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings

VECTORS_SCHEMA = "id bigint, vector array<bigint>"


def brute_force_top_k(rows, queries, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vector_id)
            for vector_id, vector in rows
        ]
        top_matches = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        results += [
            (query_id, rank, vector_id, -neg_score)
            for rank, (neg_score, vector_id) in enumerate(top_matches, 1)
        ]
    return sorted(results)


def test_nearest_embeddings_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        nearest_embeddings(spark, sample_dir), NEAREST_EMBEDDINGS_SQL, sample_dir
    )


@pytest.mark.parametrize("spread", [0.6, 8, 5e7])
def test_sharded_search_matches_brute_force_with_ties_and_coarse_impacts(docs, spread):
    vectors = np.random.default_rng(1).normal(0, spread, (1500, 12)).astype(int)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index_df = build_impact_index(docs(rows, VECTORS_SCHEMA), shard_components=2000)
    top_k_df = top_k(
        index_df, docs(rows[::50], VECTORS_SCHEMA), 5, block_components=200
    )
    assert index_df.count() == 10
    assert collect_sorted_rows(top_k_df) == brute_force_top_k(rows, rows[::50], 5)


def test_search_terminates_early_without_scanning_all_postings():
    vectors = np.random.default_rng(2).normal(0, 8, (5000, 64)).astype(int)
    shard = ImpactShard.build(np.arange(5000), vectors)
    assert (np.diff(np.abs(shard.impacts)) <= 0).all()
    first_stage, *remaining_stages = shard.stages()
    lower_bounds = np.full(20, -(2**62))
    ((query_indices, row_indices),) = shard.possible_members(
        vectors[:20], 1, lower_bounds, [first_stage]
    )
    assert remaining_stages and len(row_indices) < 100
    assert set(enumerate((vectors[:20] @ vectors.T).argmax(axis=1))) <= set(
        zip(query_indices, row_indices)
    )


def test_handles_edge_case_vectors(docs):
    valid_rows = [
        (1, [1, 2, 3]),
        (2, [-4]),
        (3, []),
        (4, [0, 0, 0, 9]),
        (-5, [-1, -2, -3]),
    ]
    ignored_rows = [
        (1, [1, 2, 3]),
        (2, [-5]),
        (6, None),
        (7, [1, None]),
        (None, [1]),
        (8, [2**40]),
    ]
    vectors_df = docs(valid_rows + ignored_rows, VECTORS_SCHEMA)
    top_k_df = top_k(build_impact_index(vectors_df), vectors_df, 20)
    assert collect_sorted_rows(top_k_df) == brute_force_top_k(
        valid_rows, valid_rows, 20
    )


def test_handles_empty_tables(docs):
    empty_df = docs([], VECTORS_SCHEMA)
    single_row_df = docs([(1, [2])], VECTORS_SCHEMA)
    assert (
        collect_sorted_rows(top_k(build_impact_index(empty_df), single_row_df, 3)) == []
    )
    assert (
        collect_sorted_rows(top_k(build_impact_index(single_row_df), empty_df, 3)) == []
    )
    assert collect_sorted_rows(
        top_k(build_impact_index(single_row_df), single_row_df, 3, exclude_self=False)
    ) == [(1, 1, 1, 4)]


def test_quantize_rounds_down_and_nulls_non_finite_or_overflowing_values(frame):
    vectors_df = frame(
        [([0.02, -0.001, None, math.nan, -math.inf, 1e38],), (None,)], "v array<float>"
    )
    assert collect_sorted_rows(vectors_df.select(quantize("v", 64))) == [
        (None,),
        ([1, -1, None, None, None, None],),
    ]
