"""Test word hashing and shingling against pure-Python reference implementations."""

import pyarrow as pa
import regex
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.made_up import EDGE_CASE_TEXTS, words_of
from threshline.llm.tasks import iter_slices
from threshline.llm.words import (
    extract_alphanumeric_words,
    build_shingle_sets,
    split_on_whitespace,
)

TEXTS = st.lists(st.none() | st.text("aAbé \n\x00\u00a0.“", max_size=40), max_size=6)


def make_sliced_array(texts):
    return pa.array(["ahead", *texts], pa.string())[1:]


def assert_same_words(actual, expected):
    assert list(actual.bounds[1:] - actual.bounds[:-1]) == [
        len(words) for words in expected
    ]
    all_words = sum(expected, [])
    assert (
        len(set(zip(all_words, actual.hashes)))
        == len(set(all_words))
        == len(set(actual.hashes))
    )


@given(TEXTS)
@example([*EDGE_CASE_TEXTS, "12345678abcdefghABCDEFGI 12345678abcdefgiabcdefgh"])
@settings(deadline=None)
def test_hashes_match_iff_words_match(texts):
    assert_same_words(
        split_on_whitespace(make_sliced_array(texts)),
        [words_of(text) for text in texts],
    )


@given(TEXTS)
@settings(deadline=None)
def test_alphanumeric_words_exclude_punctuation(texts):
    expected = [regex.findall(r"[\pL\pN\pM]+", (text or "").lower()) for text in texts]
    assert_same_words(extract_alphanumeric_words(make_sliced_array(texts)), expected)


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_shingle_set_sizes_match_reference(texts, size):
    _, bounds = build_shingle_sets(split_on_whitespace(make_sliced_array(texts)), size)
    expected = [
        len(
            {
                tuple(words[i : i + size])
                for i in range(max(len(words) - size + 1, bool(words)))
            }
        )
        for words in map(words_of, texts)
    ]
    assert list(bounds[1:] - bounds[:-1]) == expected


def test_batches_are_sliced_by_row_size():
    batch = pa.record_batch({"text": ["x" * 5000] * 3 + [None] * 10})
    assert [len(texts) for (texts,) in iter_slices([batch], 4000)] == [1, 1, 1, 10]
