"""Check tokenization against a brute-force reference tokenizer."""

import math
import subprocess
import sys
from collections import defaultdict
from hashlib import md5
from pathlib import Path
from statistics import mean
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from tokenizers import Tokenizer

from tests import by_hand
from tests.comparing import sort_rows, collect_sorted_rows, read_table_rows
from tests.made_up import MERGES, TEXTS, VOCABULARY
from threshline.functions import subwords
from threshline.functions.subwords import BatchEncoder
from threshline.functions.text import word_count
from threshline.operators import tokenization
from threshline.operators.tokenization import (
    PretrainedTokenizer,
    SubwordTokenizer,
    fit_token_factor,
    tokenize_corpus,
)
from threshline.queries import feeding

PIECES = st.text("aab🎉 \t", max_size=2)


@settings(max_examples=300, deadline=None, database=None)
@given(
    merges=st.lists(st.tuples(PIECES, PIECES), max_size=40),
    vocabulary=st.dictionaries(PIECES, st.integers(0, 2**40)),
    texts=st.lists(st.text("aaab🎉? \n\t\x1c", max_size=60), min_size=1, max_size=8),
)
def test_encoder_matches_reference_for_any_merge_table(merges, vocabulary, texts):
    reference = by_hand.ReferenceTokenizer(merges, vocabulary)
    actual = BatchEncoder(merges, vocabulary).encode(pa.array(texts), 7).to_pylist()
    for text, row in zip(texts, actual, strict=True):
        ids = reference.ids(text)
        assert row == {
            "n_words": len(text.split()),
            "n_pieces": len(ids),
            "input_ids": ids[:7],
        }


def test_duplicate_merge_pair_keeps_earliest_rank():
    encoder = BatchEncoder([("a", "b"), ("b", "c"), ("a", "b")], VOCABULARY)
    assert encoder.encode(pa.array(["abc"]), 7).field("input_ids").tolist() == [[5, 3]]


def test_encoder_splits_only_on_whitespace():
    characters = [chr(code) for code in range(0x11000) if not 0xD800 <= code < 0xE000]
    encoded = BatchEncoder([], {}).encode(pa.array([f"a{c}b" for c in characters]), 0)
    assert encoded.field("n_words").to_pylist() == [1 + c.isspace() for c in characters]


@pytest.mark.parametrize("memory", [0, 40, 2**20])
def test_encoder_cache_does_not_affect_later_batches(monkeypatch, memory):
    monkeypatch.setattr(subwords, "_REMEMBERED_BYTES", memory)
    encoder = BatchEncoder(MERGES, VOCABULARY)
    reference = by_hand.ReferenceTokenizer(MERGES, VOCABULARY)
    batches = [
        ["abc aa"],
        [],
        [None, " "],
        ["aa\nbc abc", "b"],
        TEXTS,
        ["c bc aa"],
        TEXTS[::-1],
    ]
    for batch in batches:
        actual = (
            encoder.encode(pa.array(batch, pa.string()), 10**6)
            .field("input_ids")
            .tolist()
        )
        assert actual == [reference.ids(text or "") for text in batch]


def test_encoder_ignores_buffer_bytes_past_end_of_slice():
    # The second value is deliberately invalid UTF-8; it only fills the buffer after the slice.
    texts = pa.array([b"a b\n", b"\xff\xff"]).slice(0, 1).view(pa.string())
    encoded = BatchEncoder([], {"a": 1, "b": 2}).encode(texts, 7)
    assert encoded.field("input_ids").tolist() == [[1, 2]]


def test_pickled_encoder_works_without_package_installed():
    script = (
        "import pickle, sys, pyarrow; sys.modules['threshline'] = None;"
        "print(pickle.load(sys.stdin.buffer)().encode(pyarrow.array(['a b']), 9)[0]['n_pieces'])"
    )
    pickled_factory = cloudpickle.dumps(
        SubwordTokenizer(MERGES, VOCABULARY).encoder_factory()
    )
    assert (
        int(
            subprocess.check_output(
                [sys.executable, "-c", script], input=pickled_factory
            )
        )
        == 2
    )


def test_max_length_can_truncate_mid_word(frame):
    texts_df = frame([("aaa ?? abc",), ("aaa ??",), (" \n",), (None,)], "text string")
    tokenized_df = tokenize_corpus(
        texts_df, SubwordTokenizer(MERGES, VOCABULARY), max_length=5
    )
    assert collect_sorted_rows(tokenized_df) == [
        (" \n", [], 0, False),
        ("aaa ??", [4, 1, 0, 0], 4, False),
        ("aaa ?? abc", [4, 1, 0, 0, 1], 5, True),
    ]


def test_batch_of_large_texts_preserves_row_alignment(spark):
    texts_df = spark.range(1, 8, numPartitions=1).selectExpr(
        "id", "repeat(concat(repeat('b', 99), ' '), CAST(id * 10000 AS INT)) AS text"
    )
    n_pieces = SubwordTokenizer(MERGES, VOCABULARY).measure("text")["n_pieces"]
    counts_df = texts_df.select("id", word_count("text", "unicode"), n_pieces)
    assert collect_sorted_rows(counts_df) == [
        (n, n * 10_000, n * 990_000) for n in range(1, 8)
    ]


def test_oversized_tokenizer_is_rejected(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(tokenization, "MAX_TOKENIZER_ROWS", 100)
    with pytest.raises(ValueError, match="at most 100 rows"):
        feeding.load_tokenizer(spark, sample_dir)


@pytest.mark.parametrize("max_length", [3, 12, 512])
def test_pretrained_tokenizer_ids_match_tokenizers_library(
    spark, frame, tokenizer_file, max_length
):
    texts = [text for text in TEXTS if text is not None]
    reference = Tokenizer.from_file(tokenizer_file)
    truncating_reference = Tokenizer.from_file(tokenizer_file)
    truncating_reference.enable_truncation(max_length)
    expected = [
        (t, truncating_reference.encode(t).ids, len(reference.encode(t)) > max_length)
        for t in texts
    ]

    texts_df = frame([(text,) for text in TEXTS], "text string")
    tokenizer = PretrainedTokenizer.from_file(spark, tokenizer_file)
    tokenized_df = tokenize_corpus(texts_df, tokenizer, max_length=max_length)
    assert collect_sorted_rows(tokenized_df.drop("n_tokens")) == sort_rows(expected)


def test_oversized_tokenizer_file_is_rejected(spark, tokenizer_file, monkeypatch):
    monkeypatch.setattr(tokenization, "MAX_TOKENIZER_BYTES", 100)
    with pytest.raises(ValueError, match="at most 100 bytes"):
        PretrainedTokenizer.from_file(spark, tokenizer_file)


@pytest.fixture
def ids(data_dir):
    return by_hand.ReferenceTokenizer.of(data_dir).ids


@pytest.fixture
def texts(data_dir):
    posts = read_table_rows(data_dir, "upstream_posts")
    return {post["seq"]: post["text"] for post in posts if post["text"] is not None}


def test_tokenized_corpus_matches_reference(spark, data_dir, ids, texts):
    expected = [
        (seq, ids(text)[:512], len(ids(text)[:512])) for seq, text in texts.items()
    ]
    assert collect_sorted_rows(feeding.tokenize_corpus(spark, data_dir)) == sort_rows(
        expected
    )


def test_training_feed_matches_reference(spark, data_dir, ids, texts):
    truncated = {
        seq: text[:600] for seq, text in texts.items() if len(text.strip()) > 50
    }
    expected = [
        (seq, text, ids(text)[:512], len(ids(text)[:512]))
        for seq, text in truncated.items()
    ]
    assert collect_sorted_rows(
        feeding.build_training_feed(spark, data_dir)
    ) == sort_rows(expected)


def test_training_steps_match_reference(spark, data_dir, ids, texts):
    eligible_seqs = [seq for seq, text in texts.items() if len(text.strip()) > 50]
    eligible_seqs.sort(key=lambda seq: md5(f"42:{seq}".encode()).digest())
    lengths = [len(ids(texts[seq][:600])[:512]) for seq in eligible_seqs]
    expected = []
    for start in range(0, len(lengths), 16):
        step = lengths[start : start + 16]
        batches = [step[offset : offset + 4] for offset in range(0, len(step), 4)]
        padded_tokens = sum(len(batch) * max(batch) for batch in batches)
        expected.append(
            (
                start // 16,
                len(step),
                sum(step),
                padded_tokens,
                1 - sum(step) / padded_tokens,
            )
        )
    assert collect_sorted_rows(feeding.training_steps(spark, data_dir)) == expected


def test_tokenized_prepared_examples_match_reference(spark, data_dir, ids):
    expected = []
    for key, text in by_hand.first_text_by_id(
        read_table_rows(data_dir, "upstream_posts")
    ).items():
        if by_hand.in_range(text):
            token_ids = ids(by_hand.PREFIX + text + by_hand.SUFFIX)
            expected.append(
                (key, by_hand.tokens(text), token_ids[:512], len(token_ids) > 512)
            )
    assert collect_sorted_rows(
        feeding.tokenize_prepared_examples(spark, data_dir)
    ) == sort_rows(expected)


def test_token_estimate_error_matches_reference(spark, data_dir, ids, texts):
    def get_length_band(n):
        return "short" if n < 10 else "long" if n > 512 else "in_range"

    groups = defaultdict(list)
    for text in filter(by_hand.tokens, texts.values()):
        estimate, actual = by_hand.tokens(text), len(ids(text))
        groups[get_length_band(estimate), get_length_band(actual)].append(
            (estimate, actual)
        )
    error_stats = {
        row[:2]: row[2:]
        for row in feeding.token_estimate_error(spark, data_dir).collect()
    }
    assert error_stats.keys() == groups.keys()
    for bands, pairs in groups.items():
        mean_abs_error = mean(abs(estimate - actual) for estimate, actual in pairs)
        assert error_stats[bands] == (
            len(pairs),
            *map(sum, zip(*pairs)),
            pytest.approx(mean_abs_error),
        )


def test_token_factor_matches_least_squares_fit(spark, data_dir, ids, texts):
    pairs = [
        (len(text.split()), len(ids(text))) for text in texts.values() if text.split()
    ]
    expected = (0, None, None, None)
    if pairs:
        factor = sum(w * t for w, t in pairs) / sum(w * w for w, _ in pairs)
        rmse_values = [
            math.sqrt(mean((t - f * w) ** 2 for w, t in pairs)) for f in (factor, 1.3)
        ]
        expected = pytest.approx((len(pairs), factor, *rmse_values), rel=1e-10)
    assert collect_sorted_rows(feeding.fit_token_factor(spark, data_dir)) == [expected]


def test_perfect_fit_has_zero_rmse(frame):
    records_df = frame([("x y zz " * n,) for n in range(1, 40)], "text string")
    fit = fit_token_factor(records_df, SubwordTokenizer([], {})).first()
    assert (fit.factor, fit.rmse_fitted) == pytest.approx((4 / 3, 0), abs=1e-9)


def test_pretrained_encoder_encodes_batch_in_single_call(tokenizer_file):
    encoder = subwords.PretrainedEncoder(Path(tokenizer_file).read_text())
    encoder._model = Mock(wraps=encoder._model)
    assert len(encoder.encode(pa.array(["w w w"] * 500), 4)) == 500
    assert (
        encoder._model.encode_batch_fast.call_count == 1
        and not encoder._model.encode.called
    )
