"""Test sequence packing against exhaustive search, naive best fit and direct tokenization."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import sort_rows, collect_sorted_rows, read_table_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, random_text
from threshline.llm.bin_packing import (
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from threshline.llm.encoding import read_tokenizer
from threshline.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from threshline.llm.queries import PACKING_TOKENIZER, packed_documents

CHUNKS_SCHEMA = "doc_id bigint, piece int, length bigint"


def count_bins(patterns):
    return sum(pattern.repeats for pattern in patterns)


def optimal_bin_count(sizes, capacity, free_space=()):
    if not sizes:
        return len(free_space)
    next_states = {
        tuple(sorted((*free_space[:i], free - sizes[0], *free_space[i + 1 :])))
        for i, free in enumerate((*free_space, capacity))
        if free >= sizes[0]
    }
    return min(optimal_bin_count(sizes[1:], capacity, state) for state in next_states)


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_str(read_tokenizer(PACKING_TOKENIZER))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def validated_sequence_lengths(packed_rows):
    """Return the length of each sequence, asserting that it has no gaps or overlaps."""
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


@given(st.lists(st.integers(3, 20), max_size=8))
@settings(deadline=None, max_examples=400)
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed, remaining = reduce_by_dominance(Counter(sizes), 20)
    assert count_bins(fixed) + optimal_bin_count(
        [*Counter(remaining).elements()], 20
    ) == optimal_bin_count(sizes, 20)


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
@settings(deadline=None)
def test_patterns_match_naive_best_fit_decreasing(histogram):
    free_space = []
    for size in sorted(Counter(histogram).elements(), reverse=True):
        free_space = (
            sorted(free_space)
            if any(free >= size for free in free_space)
            else [*free_space, 30]
        )
        free_space[next(i for i, free in enumerate(free_space) if free >= size)] -= size
    patterns = best_fit_decreasing(histogram, 30)
    assert [
        pattern.room for pattern in patterns for _ in range(pattern.repeats)
    ] == sorted(free_space)


def test_dominance_reduction_fixes_only_provably_optimal_bins():
    fixed, remaining = reduce_by_dominance(
        {70: 5, 30: 5, 95: 2, 50: 1, 26: 1, 23: 1, 22: 9}, 100
    )
    assert {(pattern.content, pattern.repeats) for pattern in fixed} == {
        (((95, 1),), 2),
        (((70, 1), (30, 1)), 5),
        (((50, 1), (26, 1), (23, 1)), 1),
    }
    assert remaining == {22: 9}


def test_plan_for_billions_of_chunks_is_compact_and_near_optimal():
    histogram = {size: 10**12 // (size + 50) ** 2 for size in range(1, 2049)}
    patterns = plan_bins(histogram, 2048)
    packed_counts = Counter()
    for pattern in patterns:
        assert (
            sum(size * copies for size, copies in pattern.content)
            == 2048 - pattern.room
            <= 2048
        )
        packed_counts.update(
            {size: copies * pattern.repeats for size, copies in pattern.content}
        )
    assert packed_counts == histogram and len(patterns) < 4 * 2048
    assert count_bins(patterns) * 2048 < 1.001 * sum(
        size * n for size, n in histogram.items()
    )


def test_edge_case_texts_round_trip_through_packing(docs):
    texts = [*EDGE_CASE_TEXTS, "a " * 15, "a " * 16, "a " * 31, random_text(1, 3000)]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    chunks = tokenize_and_chunk(
        docs(rows), read_tokenizer(PACKING_TOKENIZER), capacity=16
    )
    packed = pack_pieces(chunks, 16)
    expected = sort_rows(reference_chunks(rows, 16))
    assert collect_sorted_rows(packed, *chunks.columns) == expected
    assert max(validated_sequence_lengths(packed.collect())) == 16

    unpacked = [
        (doc_id, bytes(row.ids[4 * start : 4 * end]))
        for row in assemble_sequences(packed).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 16])
    ]
    assert sort_rows(unpacked) == sort_rows((chunk[0], chunk[-1]) for chunk in expected)


def test_skewed_lengths_and_passthrough_columns(docs):
    df = docs([(n, 0, 7 if n % 2 else 1 + n % 50) for n in range(3000)], CHUNKS_SCHEMA)
    packed = pack_pieces(df.selectExpr("*", "'old' AS offset"), 50)
    assert collect_sorted_rows(packed, *df.columns) == collect_sorted_rows(df)
    assert collect_sorted_rows(packed) == collect_sorted_rows(
        pack_pieces(df.repartition(7), 50)
    )
    lengths = validated_sequence_lengths(packed.collect())
    assert max(lengths) == 50 and len(lengths) < 1.02 * sum(lengths) / 50


def test_empty_input_and_oversized_chunks(docs):
    assert (
        collect_sorted_rows(
            pack_pieces(tokenize_and_chunk(docs([]), read_tokenizer(PACKING_TOKENIZER)))
        )
        == []
    )
    with pytest.raises(ValueError, match="from 1 to 50"):
        pack_pieces(docs([(1, 0, 51)], CHUNKS_SCHEMA), 50)


def test_packed_documents_on_sample_corpus(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    packed_rows = packed_documents(spark, sample_dir).collect()
    expected = [
        (*chunk[:-1], zlib.crc32(chunk[-1])) for chunk in reference_chunks(rows, 2048)
    ]
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(expected)
    lengths = validated_sequence_lengths(packed_rows)
    assert max(lengths) == 2048 and len(lengths) <= sum(lengths) / 2048 + 2
