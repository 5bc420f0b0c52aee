"""Tests for language identification: exact code lengths, held-out accuracy and edge cases."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import get_executed_plan, collect_sorted_rows, read_table_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, random_text
from threshline.llm.language_id import (
    fit_language_identifier,
    identify_languages,
    filter_by_language,
)
from threshline.llm.queries import document_languages

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
ALPHABETS = {"aa": "abcde", "bb": "cdxyzé"}
ORDER = 2
TRAINING = [
    (n, random_text(n, 60, ALPHABETS[lang]), lang)
    for n, lang in enumerate(["aa", "bb"] * 3)
]


@pytest.fixture(scope="module")
def identifier(docs):
    invalid_rows = [(7, "qqq", None), (8, None, "cc"), (None, "", "cc")]
    return fit_language_identifier(
        docs(TRAINING * 2 + invalid_rows, LABELLED_SCHEMA), ORDER
    )


def context_byte_pairs(text):
    data = b"\xff" * ORDER + text.encode().lower()
    return [(data[pos - ORDER : pos], data[pos]) for pos in range(ORDER, len(data))]


def reference_code_length(training_texts, text):
    """Compute the PPM code length (method C with exclusion), one byte and one escape at a time."""
    tree = defaultdict(Counter)
    for context, byte in (
        pair
        for training_text in training_texts
        for pair in context_byte_pairs(training_text)
    ):
        for start in range(ORDER + 1):
            tree[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in context_byte_pairs(text):
        excluded = set()
        for counts in filter(
            None, (tree[context[start:]] for start in range(ORDER + 1))
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference(identifier):
    texts = [*EDGE_CASE_TEXTS[:-1], random_text("new", 30, "abcdexé")]
    code_lengths = identifier.code_lengths(pa.array(texts))
    for column, lang in zip(code_lengths.T, ["aa", "bb"], strict=True):
        training_texts = [text for _, text, label in TRAINING if label == lang]
        assert list(column) == pytest.approx(
            [reference_code_length(training_texts, text or "") for text in texts]
        )


def test_pruned_tree_respects_max_grams_and_probabilities_sum_to_one(docs):
    pruned_identifier = fit_language_identifier(
        docs(TRAINING, LABELLED_SCHEMA), ORDER, max_grams=120
    )
    for tree in pruned_identifier.trees.values():
        assert 50 <= sum(len(level.grams) for level in tree.levels) <= 60
        for context in (b"cd", b"a ", b"??"):
            ngrams = np.arange(256, dtype=np.uint64) << 16 | int.from_bytes(
                context, "little"
            )
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_handles_edge_case_rows_and_scores_long_text_without_truncation(
    docs, identifier
):
    long_text = random_text(1, 100_000, ALPHABETS["aa"]) + random_text(
        2, 300_000, ALPHABETS["bb"]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !"),
        (None, "abe bad"),
        *[(5, "xyzzy")] * 2,
        (6, long_text),
    ]
    predictions = collect_sorted_rows(identify_languages(docs(rows), identifier))
    assert [row[1] for row in predictions] == [
        "aa",
        "und",
        "und",
        "und",
        "bb",
        "bb",
        "bb",
    ]
    assert [round(row[2], 2) for row in predictions] == [1, 0, 0, 0, 1, 1, 1]


def test_breaks_ties_alphabetically_by_language(docs):
    same_text_df = docs([(1, "same", "zz"), (2, "same", "aa")], LABELLED_SCHEMA)
    predictions_df = identify_languages(
        same_text_df, fit_language_identifier(same_text_df)
    )
    assert (
        collect_sorted_rows(predictions_df, "lang_pred", "score") == [("aa", 0.5)] * 2
    )


def test_predicts_undetermined_when_training_data_is_empty(docs):
    empty_identifier = fit_language_identifier(docs([], LABELLED_SCHEMA))
    assert collect_sorted_rows(
        identify_languages(docs([(1, "text")]), empty_identifier)
    ) == [(1, "und", 0, None)]
    assert collect_sorted_rows(identify_languages(docs([]), empty_identifier)) == []


def test_filter_scores_once_and_leaves_rows_unchanged(docs, identifier):
    docs_df = docs([(1, "abe bad"), (2, "xyzzy"), (3, "1234"), (4, None)])
    filtered_df = filter_by_language(docs_df, identifier)
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs_df.filter("doc_id < 3")
    )
    assert get_executed_plan(filtered_df).count("apply(") == 1
    assert collect_sorted_rows(
        filter_by_language(docs_df, identifier, languages=["bb"]), "doc_id"
    ) == [(2,)]


def test_held_out_accuracy(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    predictions_df = document_languages(spark, sample_dir)
    held_out = collect_sorted_rows(
        predictions_df.filter("held_out"), "doc_id", "lang_pred"
    )
    assert 0.15 < len(held_out) / len(true_labels) < 0.25
    assert np.mean([true_labels[doc_id] == lang for doc_id, lang in held_out]) > 0.97
