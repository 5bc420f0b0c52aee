"""Tests for whitespace handling, word counts, truncation and prompt templates."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import by_hand
from tests.comparing import collect_sorted_rows
from threshline import Template
from threshline.functions import text
from threshline.functions.words import UNICODE_WHITESPACE, count_words, split_words
from threshline.operators import cleaning
from threshline.operators.evaluation import extract_completion

ZERO_WIDTH_CHARS = (
    "\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NO-BREAK SPACE}\N{MONGOLIAN VOWEL SEPARATOR}"
)
TEXTS = st.text(
    st.sampled_from(UNICODE_WHITESPACE + ZERO_WIDTH_CHARS + "   aaabé🎉\x00")
)


def test_unicode_whitespace_matches_str_isspace():
    python_whitespace = "".join(filter(str.isspace, map(chr, range(0x110000))))
    assert UNICODE_WHITESPACE == python_whitespace
    assert len(python_whitespace) == 29


def test_word_separators_match_unicode_whitespace(frame):
    rows = [(code, f"a{chr(code)}b") for code in [*range(0x3100), 0xFEFF, 0x1F389]]
    separators_df = frame(rows, "code int, text string").filter(
        text.word_count("text", "unicode") == 2
    )
    assert [
        chr(code) for (code,) in collect_sorted_rows(separators_df, "code")
    ] == list(UNICODE_WHITESPACE)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=30, max_size=60))
def test_column_expressions_match_python_string_methods(frame, texts):
    result_df = frame([(value,) for value in texts], "text string").select(
        "text",
        text.strip("text"),
        text.estimated_tokens("text"),
        text.strip("text", "unicode"),
        text.estimated_tokens("text", "unicode"),
        text.is_longer_than("text", 3),
    )
    for value, *actual in result_df.collect():
        assert actual == [
            value.strip(" "),
            by_hand.tokens(value),
            value.strip(),
            len(value.split()) * 13 // 10 or None,
            len(value.strip()) > 3,
        ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(TEXTS | st.text() | st.none(), max_size=6), st.integers(0, 2))
def test_arrow_word_splits_and_counts_match_str_split(texts, offset):
    batch, texts = pa.array(texts, pa.string())[offset:], texts[offset:]
    actual = [
        [word.rstrip() for word in words] for words in split_words(batch).to_pylist()
    ]
    assert actual == [(value or "").split() for value in texts]
    assert count_words(batch).to_pylist() == [
        None if t is None else len(t.split()) for t in texts
    ]


@pytest.mark.parametrize("whitespace", ["space", "unicode"])
def test_cleaning_is_idempotent(edge_records, whitespace):
    cleaned_df = cleaning.clean_texts(edge_records, whitespace)
    assert collect_sorted_rows(
        cleaning.clean_texts(cleaned_df, whitespace)
    ) == collect_sorted_rows(cleaned_df)


def test_unknown_whitespace_rule_is_rejected(edge_records):
    with pytest.raises(ValueError, match="white space rule"):
        cleaning.normalize_text(edge_records, whitespace="ascii")


def test_drop_null_text_keeps_blank_strings(edge_records):
    assert cleaning.drop_null_text(edge_records).count() == 16


def test_min_chars_is_exclusive_and_ignores_surrounding_whitespace(frame):
    texts_df = frame(
        [("a" * 50,), ("a" * 51,), (f" \n{'a' * 50}\t ",), (None,)], "text string"
    )
    assert collect_sorted_rows(cleaning.filter_min_chars(texts_df)) == [("a" * 51,)]


def test_truncation_counts_code_points_and_leading_spaces(frame):
    texts_df = frame([("  " + "a" * 700,), ("🎉" * 601,)], "text string")
    assert collect_sorted_rows(cleaning.truncate_chars(texts_df)) == [
        ("  " + "a" * 598,),
        ("🎉" * 600,),
    ]


def test_template_inserts_text_verbatim(frame):
    texts_df = frame([("{text} %s",), (None,)], "text string")
    formatted_df = cleaning.apply_template(texts_df, Template.parse("{Q}: {text}\nA:"))
    assert collect_sorted_rows(formatted_df, "formatted_text") == [
        (None,),
        ("{Q}: {text} %s\nA:",),
    ]


@pytest.mark.parametrize("pattern", ["no place", "{text} {text}"])
def test_template_requires_exactly_one_placeholder(pattern):
    with pytest.raises(ValueError, match="exactly once"):
        Template.parse(pattern)


def test_completion_skips_the_prompt_by_length(frame):
    # Synthetic prompts and responses.
    rows = [
        (1, "🎉:", "🎉:" + "a" * 250),
        (2, "Q:", "Q:"),
        (3, "Q:", "other"),
        (4, None, "a"),
    ]
    completions_df = extract_completion(
        frame(rows, "n int, prompt string, response string")
    )
    assert collect_sorted_rows(completions_df, "n", "completion") == [
        (1, "a" * 200),
        (2, ""),
        (3, "her"),
        (4, None),
    ]
