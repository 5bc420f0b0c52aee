"""Test near-duplicate clustering against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import sort_rows, collect_sorted_rows, read_table_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_text,
    words_of,
)
from threshline.llm import near_duplicates
from threshline.llm.components import EDGES_SCHEMA, connected_components
from threshline.llm.lsh_forest import LEAF_SIZE, MIN_DEPTH, find_candidate_pairs
from threshline.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from threshline.llm.queries import near_duplicate_documents
from threshline.sources.scratch import materialize


def reference_components(ids, edges):
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force_near_duplicates(rows, shingle_size=3, threshold_pct=85):
    shingles = {}
    for doc_id, text in rows:
        words = words_of(text)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {hash(tuple(words[i : i + shingle_size])) for i in starts}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 100 * min(len(shingles[a]), len(shingles[b]))
        >= threshold_pct * max(len(shingles[a]), len(shingles[b]), 1)
        and 100 * (n := len(shingles[a] & shingles[b]))
        >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    roots = reference_components(shingles, edges)
    return sort_rows(
        (doc_id, len(shingles[doc_id]), roots[doc_id], doc_id == roots[doc_id])
        for doc_id, _ in rows
    )


def test_near_duplicate_documents_on_sample_corpus(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert collect_sorted_rows(
        near_duplicate_documents(spark, sample_dir)
    ) == brute_force_near_duplicates(rows)


def test_edge_cases_transitive_matches_and_threshold_boundary(docs):
    words = random_text("edge", 200).split()
    long_text = random_text("long", 150_000)
    at_threshold = [" ".join(words[:22]), " ".join(words[:19])]
    below_threshold = [" ".join(words[30:52]), " ".join(words[30:48])]
    chain = [" ".join(words[start : start + 60]) for start in range(60, 140, 4)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two\nwords",
        *at_threshold,
        *below_threshold,
        *chain,
    ]
    rows = [
        (50 - n, text)
        for n, text in enumerate(
            [*texts, long_text, replace_random_words(long_text, 1, 500)]
        )
    ]
    rows += rows[3:6]
    clusters = cluster_near_duplicates(
        docs([*rows, (None, "x")]), NearDuplicateConfig(3, 0.85)
    )
    assert collect_sorted_rows(clusters) == [
        (None, 1, None, True),
        *brute_force_near_duplicates(rows),
    ]


@pytest.mark.parametrize("block_docs", [40, 6])
def test_splitting_large_canopy_into_blocks_preserves_matches(docs, block_docs):
    """Most variants meet the threshold only with the original, and some match nothing."""
    original = random_text("crowd", 150)
    rows = [(n, replace_random_words(original, n, 2 + n % 5)) for n in range(300)] + [
        (300, original)
    ]
    config = NearDuplicateConfig(3, 0.85, block_shingles=block_docs * 1024)
    expected = brute_force_near_duplicates(rows)
    assert 50 < len({root for _, _, root, _ in expected}) < 150
    assert collect_sorted_rows(cluster_near_duplicates(docs(rows), config)) == expected


def test_templated_pages_avoid_all_pairs_comparison(docs, monkeypatch):
    template = random_text("template", 170)
    member_counts = []
    links_within = near_duplicates._links_within
    rows = [(n, f"{template} {random_text(n, 20)}") for n in range(200)]
    rows += [(200, replace_random_words(rows[7][1], 1, 1)), *[rows[0]] * 500]

    def record_member_count(members, *args):
        member_counts.append(members.count())
        return links_within(members, *args)

    monkeypatch.setattr(near_duplicates, "_links_within", record_member_count)
    clusters = cluster_near_duplicates(
        docs(rows), NearDuplicateConfig(3, 0.85, 10 * 1024)
    )
    assert collect_sorted_rows(clusters) == brute_force_near_duplicates(rows)
    assert member_counts[0] == 201 and sum(member_counts[1:]) <= 2


@pytest.mark.parametrize(
    ("size", "percent", "n_shared", "n_own", "seeds"),
    [(3, 85, 104, 9, (388, 197)), (5, 80, 100, 12, (343, 238))],
)
def test_finds_pair_at_threshold_despite_shared_boilerplate(
    docs, size, percent, n_shared, n_own, seeds
):
    """With these seeds, the distractors prevent the pair from sharing a leaf in any LSH tree."""
    passage = random_text("passage", n_shared)
    pair = list(
        enumerate(f"{passage} {random_text(('own', seed), n_own)}" for seed in seeds)
    )
    distractors = [(n + 2, f"{passage} {random_text(n, 80)}") for n in range(1500)]
    clusters = cluster_near_duplicates(
        docs(pair + distractors), NearDuplicateConfig(size, percent / 100)
    )
    assert (
        collect_sorted_rows(clusters.filter("NOT kept"))
        == brute_force_near_duplicates(pair, size, percent)[1:]
    )


def test_large_canopy_is_split_into_candidate_pairs(docs, monkeypatch):
    passage = random_text("passage", 80)
    max_canopy_sizes = []
    links_within = near_duplicates._links_within
    rows = [(n, f"{passage} {random_text(n, 60)}") for n in range(150)]
    rows += [(n + 150, replace_random_words(text, n, 1 + n % 4)) for n, text in rows]

    def record_max_canopy_size(members, *args):
        max_canopy_sizes.append(
            max(row["count"] for row in members.groupBy("canopy").count().collect())
        )
        return links_within(members, *args)

    monkeypatch.setattr(near_duplicates, "_links_within", record_max_canopy_size)
    clusters = cluster_near_duplicates(
        docs(rows), NearDuplicateConfig(3, 0.85, 10 * 1024)
    )
    assert collect_sorted_rows(clusters) == brute_force_near_duplicates(rows)
    assert max_canopy_sizes[0] > 100 and max_canopy_sizes[1:] == [2]


def test_finds_near_duplicates_across_partitions(docs, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "41")
    rows = [
        (1, random_text(1, 100)),
        (2, replace_random_words(random_text(1, 100), 2, 2)),
    ]
    clusters = cluster_near_duplicates(docs(rows), NearDuplicateConfig(3, 0.85))
    assert collect_sorted_rows(clusters, "component_id") == [(1,), (1,)]


def test_keeps_one_unmodified_row_per_cluster(docs):
    text = random_text("kept", 200)
    rows = [
        (3, text),
        (3, text),
        (4, replace_random_words(text, 1, 2)),
        (5, None),
        (6, ""),
    ]
    rows += [(None, "a"), (None, "b")]
    assert collect_sorted_rows(drop_near_duplicates(docs(rows))) == collect_sorted_rows(
        docs([rows[0], *rows[3:]])
    )


def test_empty_input(docs):
    assert collect_sorted_rows(drop_near_duplicates(docs([]))) == []


def test_dense_lsh_buckets_use_longer_prefixes():
    def get_pairs(suffixes):
        labels = np.array(
            [[0] * (1 + MIN_DEPTH) + list(suffix) for suffix in suffixes], np.uint8
        )
        return set(zip(*map(np.ndarray.tolist, find_candidate_pairs(labels))))

    assert get_pairs([(n, 0) for n in range(LEAF_SIZE)]) == set(
        combinations(range(LEAF_SIZE), 2)
    )
    expected = {
        (a, b) for a, b in combinations(range(30), 2) if a // 3 == b // 3 or b == a + 1
    }
    assert get_pairs([divmod(n, 3) for n in range(30)]) == expected


def test_components_of_path_and_star_graphs_exceeding_in_memory_limit(frame):
    nodes = random.Random(1).sample(range(-500, 500), 160)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[-1], node) for node in nodes[70:-1]),
    ]
    components = connected_components(
        frame(edges, EDGES_SCHEMA), materialize, edges_in_memory=20
    )
    expected = reference_components(nodes, edges)
    assert collect_sorted_rows(components) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
