"""Tests that word-by-word encoding matches full-text tokenization."""

from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.comparing import read_table_rows
from tests.llm.made_up import EDGE_CASE_TEXTS
from threshline.llm.encoding import (
    TextEncoder,
    read_tokenizer,
    supports_pretokenization,
)

ALPHABET = "asT'l1.,! \n\t\r\x1c\x85\u00a0\u2003\u0301éΣ日"
TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


@cache
def both(name):
    tokenizer_json = read_tokenizer(name)
    return Tokenizer.from_str(tokenizer_json), TextEncoder(
        tokenizer_json, remembered_bytes=5_000
    )


def assert_same_ids(tokenizer, encoder, texts):
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        token_ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == expected
    assert encoder.count(pa.array(texts, pa.string())).tolist() == list(
        map(len, expected)
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@given(st.lists(st.none() | st.text(ALPHABET, max_size=25)))
@example(EDGE_CASE_TEXTS)
@settings(deadline=None, max_examples=200)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert_same_ids(*both(name), texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_common_tokenizers_support_pretokenization(name):
    assert supports_pretokenization(both(name)[0])


def test_context_dependent_tokenizers_fall_back_to_full_text_encoding(sample_dir):
    prefix_space_tokenizer = Tokenizer.from_str(read_tokenizer(TOKENIZER_FILES[1]))
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    full_text_tokenizer = Tokenizer.from_str(
        read_table_rows(sample_dir, "model_tokenizer")[0]["content"]
    )
    for tokenizer in (prefix_space_tokenizer, full_text_tokenizer):
        assert not supports_pretokenization(tokenizer)
        assert_same_ids(tokenizer, TextEncoder(tokenizer.to_str()), EDGE_CASE_TEXTS)
