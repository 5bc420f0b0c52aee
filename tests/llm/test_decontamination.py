"""Tests for benchmark decontamination, using synthetic benchmark items."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import collect_sorted_rows, read_table_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, replace_random_words, random_text
from threshline.llm.decontamination import (
    DecontaminationConfig,
    contamination_report,
    drop_contaminated,
    find_benchmark_items,
)
from threshline.llm.queries import contaminated_documents
from threshline.llm.simhash import HammingIndex, SimHashPrefixSums
from threshline.llm.words import extract_alphanumeric_words

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 50, np.uint64)
    noise = np.packbits(rng.random((3000, 64)) < (radius + 1) / 64).view(np.uint64)
    queries = rng.choice(indexed, 3000) ^ noise
    actual = {
        pair
        for pairs in HammingIndex(indexed, radius).search(queries)
        for pair in zip(*pairs)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ indexed) <= radius))
    )


@pytest.mark.parametrize("size", [5, 31, 32, 300])
def test_prefix_sums_compute_simhash_for_every_window(size):
    text = random_text(1, 400) + " repetitive" * 400
    words = extract_alphanumeric_words(pa.array([text]))
    weights = np.array([min(len(word) // 2, 4) for word in text.split()])
    bit_signs = (
        2 * np.unpackbits(words.hashes.view(np.uint8)).astype(int) - 1
    ).reshape(-1, 64)
    window_sums = [
        weights[start : start + size] @ bit_signs[start : start + size]
        for start in range(801 - size)
    ]
    expected = np.packbits(np.array(window_sums) > 0).view(np.uint64)
    assert (
        SimHashPrefixSums(words, 0, 800, size).fingerprints(size).tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize("index_bytes", [2**20, 9_000])
def test_finds_item_spans_for_any_length_and_position(docs, index_bytes):
    items = [(n, random_text(n, n)) for n in [*range(5, 70), 400]]
    prefixes = {
        n: "é🎉 " * (n % 3) + random_text(-n, n % 3 * 7 * n) + " " * (n % 3)
        for n, _ in items
    }
    rows = [
        (n, prefixes[n] + text + (" " + random_text(n + 0.5, 30)) * (n % 2))
        for n, text in items
    ]
    config = DecontaminationConfig(index_bytes=index_bytes)
    matches_df = find_benchmark_items(
        docs(rows), docs(items, ITEMS_SCHEMA), config
    ).drop("text_hash")
    assert collect_sorted_rows(matches_df) == [
        (n, n, 1, len(prefixes[n]), len(prefixes[n] + text)) for n, text in items
    ]


def test_flags_minor_edits_but_not_low_similarity_text(docs):
    item = random_text("item", 100)
    words = item.split()
    positives = [
        item.upper(),
        ",\n“".join(words),
        *(replace_random_words(item, n, 1) for n in range(20)),
    ]
    negatives = [
        *map(" ".join, [words[::-1], words[:50], words[50:]]),
        replace_random_words(item, 0, 20),
    ]
    docs_df = docs(enumerate(positives + negatives))
    report_rows = collect_sorted_rows(
        contamination_report(docs_df, docs([(1, item)], ITEMS_SCHEMA))
    )
    assert [row[1] for row in report_rows] == [True] * len(positives) + [False] * len(
        negatives
    )
    assert min(row[3] for row in report_rows if row[1]) == pytest.approx(91 / 96)


def brute_force_matches(rows, items):
    def extract_shingles(text):
        return list(zip(*(text.split()[shift:] for shift in range(5))))

    item_frequency = Counter(
        shingle for _, text in items for shingle in set(extract_shingles(text))
    )
    shingled_docs = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    expected = {}
    for item_id, item in items:
        item_shingles, window_size = set(extract_shingles(item)), len(
            extract_shingles(item)
        )
        for doc_id, doc_shingles in shingled_docs:
            if not item_shingles.isdisjoint(doc_shingles):
                overlaps = (
                    item_shingles.intersection(
                        doc_shingles[start : start + window_size]
                    )
                    for start in range(len(doc_shingles))
                )
                best_score = max(
                    sum(1 / item_frequency[shingle] for shingle in overlap)
                    for overlap in overlaps
                )
                if (
                    similarity := round(
                        best_score
                        / sum(1 / item_frequency[shingle] for shingle in item_shingles),
                        12,
                    )
                ) >= 0.8:
                    expected[doc_id, item_id] = similarity
    return expected


def test_finds_all_edited_or_truncated_copies_meeting_similarity_threshold(docs):
    items = [(n, random_text(n, n)) for n in range(15, 61)]
    items += [
        (100 + n, f"{random_text('template', 20)} {random_text(-n, 10 + n)}")
        for n in range(4)
    ]
    items += [(200 + n, " ".join([random_text(n + 0.5, 6 + n)] * 4)) for n in range(4)]
    copies = []
    for n, item in items:
        words = item.split()
        copies += [
            replace_random_words(item, (n, trial), 1 + trial % 2) for trial in range(6)
        ]
        copies.append(" ".join([*words[:9], "inserted", *words[9:]]))
        for n_removed in range(1, len(words) // 5 + 2):
            copies += [" ".join(words[n_removed:]), " ".join(words[:-n_removed])]
    copies += [
        f"{random_text('lead', 15)} {copy} {random_text('tail', 15)}" for copy in copies
    ]
    rows = list(enumerate([*copies, *(f"{copy} {copy}" for copy in copies[::7])]))
    expected = brute_force_matches(rows, items)
    assert len(rows) / 2 < len(expected) < len(rows)
    matches = find_benchmark_items(docs(rows), docs(items, ITEMS_SCHEMA)).collect()
    assert len(matches) == len(expected)
    assert {
        (row.doc_id, row.item_id): row.similarity for row in matches
    } == pytest.approx(expected)


def test_matches_document_shorter_than_item(docs):
    item = random_text("item", 24)
    text = " ".join(item.split()[:20])
    matches_df = find_benchmark_items(
        docs([(1, text)]), docs([(7, item)], ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(matches_df.drop("text_hash")) == [
        (1, 7, 0.8, 0, len(text))
    ]


def test_downweights_template_shared_by_many_items(docs):
    template = random_text("template", 60)
    items = [(n, f"{template} {random_text(n, 6)}") for n in range(20)]
    docs_df = docs([(1, f"{template} {random_text('other', 6)}"), (2, items[3][1])])
    assert collect_sorted_rows(
        contamination_report(docs_df, docs(items, ITEMS_SCHEMA))
    ) == [
        (1, False, [], 0),
        (2, True, [3], 1),
    ]


def test_keeps_edge_case_rows_unless_contaminated(docs):
    item = random_text("item", 20)
    items_df = docs(
        [(None, item), (1, item), (1, item), (2, None), (3, ""), (4, "two words")],
        ITEMS_SCHEMA,
    )
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "fine"),
        (50, "fine"),
        (50, "fine"),
    ]
    contaminated_rows = [
        (None, item),
        (50, item),
        (50, item),
        (51, f"{random_text(1, 400_000)} {item}"),
    ]
    assert collect_sorted_rows(
        drop_contaminated(docs(clean_rows + contaminated_rows), items_df)
    ) == collect_sorted_rows(docs(clean_rows))


def test_handles_empty_tables(docs):
    assert (
        collect_sorted_rows(
            contamination_report(docs([]), docs([(1, random_text(1, 9))], ITEMS_SCHEMA))
        )
        == []
    )
    assert collect_sorted_rows(
        contamination_report(docs([(1, "a")]), docs([], ITEMS_SCHEMA))
    ) == [(1, False, [], 0)]


def test_detects_contamination_in_sample_corpus(spark, sample_dir):
    items = read_table_rows(sample_dir, "benchmark")
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    report_rows = collect_sorted_rows(
        contaminated_documents(spark, sample_dir), "doc_id", "item_ids"
    )
    assert len(report_rows) == len(texts) and any(
        item_ids for _, item_ids in report_rows
    )
    for doc_id, item_ids in report_rows:
        for item in items:
            if item["text"] in texts[doc_id]:
                assert item["item_id"] in item_ids
            elif item["item_id"] in item_ids:
                words = [word.strip(".,") for word in item["text"].lower().split()]
                assert np.mean([word in texts[doc_id].lower() for word in words]) > 0.8
