"""Test the n-gram model against a dictionary-based reference implementation."""

import math
import random
import time
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import (
    list_data_files,
    get_executed_plan,
    collect_sorted_rows,
    read_table_rows,
)
from tests.llm.made_up import DOCS_SCHEMA, EDGE_CASE_TEXTS, random_text, words_of
from threshline.llm.elias_fano import EliasFano
from threshline.llm.language_model import (
    fit_ngram_model,
    load_ngram_model,
    score_documents,
)
from threshline.llm.queries import document_likelihoods
from threshline.sources import scratch
from threshline.sources.scratch import materialize

END = " "


def generate_markov_text(seed, n_words):
    """Generate text in which most words are determined by the previous two."""
    rng, words = random.Random(seed), [0, 1]
    for _ in range(n_words):
        words.append(
            (words[-1] + words[-2]) % 12 if rng.random() < 0.7 else rng.randrange(40)
        )
    return " ".join(f"W{word}" for word in words[2:])


TRAINING = [
    *enumerate(EDGE_CASE_TEXTS * 2),
    *((None, generate_markov_text(n, n * 7 % 200)) for n in range(60)),
]
SCORING_DOCS = list(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            generate_markov_text(3, 21),
            generate_markov_text(-1, 300),
            "w1 unseen w1 w2",
            "x x",
        ]
    )
)


def reference_scores(training, texts, order, discount=0.9, min_count=2):
    def extract_ngrams(text):
        tokens = [END, *words_of(text), END]
        positions = range(1, len(tokens))
        return [
            (tuple(tokens[max(i - order + 1, 0) : i]), tokens[i]) for i in positions
        ]

    counts = defaultdict(Counter)
    for context, token in (
        ngram for text in training for ngram in extract_ngrams(text)
    ):
        for start in range(len(context) + 1):
            counts[context[start:]][token] += 1

    def probability(context, token):
        total = counts[context].total()
        if not context:
            return (counts[()][token] + 1) / (total + len(counts[()]) + 1)
        probs = {
            w: (n - discount) / total
            for w, n in counts[context].items()
            if n >= min_count
        }
        return probs.get(token, 0) + (1 - sum(probs.values())) * probability(
            context[1:], token
        )

    return [
        (
            len(extract_ngrams(text)),
            sum(token in counts[()] for _, token in extract_ngrams(text)),
            pytest.approx(
                sum(
                    math.log10(probability((), token))
                    for _, token in extract_ngrams(text)
                )
            ),
            pytest.approx(
                sum(math.log10(probability(*ngram)) for ngram in extract_ngrams(text)),
                abs=0.002 * (order - 1) * len(extract_ngrams(text)),
            ),
        )
        for text in texts
    ]


@given(
    st.lists(st.integers(0, 300) | st.integers(0, 2**45), min_size=1, max_size=300),
    st.data(),
)
@settings(deadline=None)
def test_elias_fano_access_and_successor(integers, data):
    values = np.sort(integers)
    sequence = EliasFano(*EliasFano.encode(values))
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    targets = np.concatenate(
        [values, values + 1, [0, data.draw(st.integers(0, 2**50))]]
    )
    positions, is_equal = sequence.successor(targets)
    assert positions.tolist() == np.searchsorted(values, targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_is_compact():
    values = np.arange(100_000) * 16
    assert 8 * sum(part.nbytes for part in EliasFano.encode(values)) < 6.1 * len(values)


@pytest.mark.parametrize(("order", "min_count"), [(2, 2), (3, 2), (4, 1)])
def test_scores_match_reference(docs, tmp_path, order, min_count):
    model = fit_ngram_model(
        docs(TRAINING), str(tmp_path / "a model"), order, min_count=min_count
    )
    actual = [
        row[1:]
        for row in collect_sorted_rows(score_documents(docs(SCORING_DOCS), model))
    ]
    texts = [[text for _, text in rows] for rows in (TRAINING, SCORING_DOCS)]
    assert actual == reference_scores(*texts, order, min_count=min_count)


def test_sharding_and_shuffle_join_preserve_scores(spark, docs, frame, tmp_path):
    unsharded = fit_ngram_model(docs(TRAINING), str(tmp_path / "whole"))
    fit_ngram_model(
        docs(TRAINING), str(tmp_path / "sharded"), shard_entries=400, mapped_bytes=0
    )
    sharded = load_ngram_model(spark, str(tmp_path / "sharded"))
    assert sharded.word_shards > 1 and sharded.trie_shards > 10 and sharded.frequent

    rows = [
        *SCORING_DOCS,
        *SCORING_DOCS[-2:],
        (None, "x"),
        (99, generate_markov_text(5, 1_200_000)),
    ]
    map_side_scores = score_documents(frame(rows, DOCS_SCHEMA), unsharded)
    assert "Exchange" not in get_executed_plan(map_side_scores)
    expected = [pytest.approx(row) for row in collect_sorted_rows(map_side_scores)]
    assert collect_sorted_rows(score_documents(docs(rows), sharded)) == expected
    assert (
        collect_sorted_rows(score_documents(docs(rows), sharded, mapped_bytes=0))
        == expected
    )


def track_shuffle_files(spark):
    """Return a function that lists the shuffle files written since this call."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files():
        return {
            path for root in local_dirs for path in Path(root).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    return lambda: list_shuffle_files() - existing_files


def test_shuffle_join_cleans_up_intermediate_files(spark, docs, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "scratch"))
    shuffle_files = track_shuffle_files(spark)
    model = fit_ngram_model(
        docs(TRAINING), str(tmp_path / "model"), min_count=1, mapped_bytes=0
    )
    scores = score_documents(docs(SCORING_DOCS), model, mapped_bytes=0)
    assert len(scores.collect()) == len(SCORING_DOCS)

    # Spark removes shuffle files in the background.
    deadline = time.monotonic() + 10
    while shuffle_files() and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffle_files()
    scratch_files = {path.name for path in (tmp_path / "scratch").rglob("*.parquet")}
    assert scratch_files == {Path(uri).name for uri in scores.inputFiles()}


def test_many_blocks_are_scored_in_batches(spark, frame, tmp_path):
    rows = [
        (n, f"{generate_markov_text(n, 30)} {random_text(n % 40, 10)}")
        for n in range(96)
    ]
    texts = [text for _, text in rows]
    df = frame(rows, DOCS_SCHEMA).repartition(12, "doc_id")
    train_df = df.filter("doc_id < 70")
    model = fit_ngram_model(
        train_df, str(tmp_path), min_count=1, shard_entries=999, mapped_bytes=0
    )
    scores = score_documents(df, model)
    assert [row[1:] for row in collect_sorted_rows(scores)] == reference_scores(
        texts[:70], texts, 3, min_count=1
    )

    batch_dirs = {uri.rpartition("/")[0] for uri in scores.inputFiles()}
    row_counts = [spark.read.parquet(batch_dir).count() for batch_dir in batch_dirs]
    assert sum(row_counts) == len(rows) and max(row_counts) <= len(rows) / 2


def test_frequent_phrase_does_not_skew_trie_shards(docs, tmp_path):
    rows = [
        (n, " ".join(f"one of the w{(7 * n + k) % 900}" for k in range(40)))
        for n in range(90)
    ]
    unsharded, sharded = (
        fit_ngram_model(docs(rows), str(tmp_path), order=4, shard_entries=n)
        for n in (10**6, 400)
    )
    assert [len(level.keys) for level in sharded.frequent] == [4, 2, 1]
    sizes = [
        path.stat().st_size for path in list_data_files(tmp_path) if "trie" in path.name
    ]
    assert max(sizes) < 1.2 * min(sizes)

    df = docs([*rows[:3], (-1, "one of the unseen of the one of")])
    assert collect_sorted_rows(score_documents(df, sharded)) == collect_sorted_rows(
        score_documents(df, unsharded)
    )


def test_unseen_text_scores_higher_in_original_word_order(docs, tmp_path):
    model = fit_ngram_model(docs(TRAINING), str(tmp_path / "model"))
    text = generate_markov_text("new", 500)
    rows = [(1, text), (2, " ".join(random.Random(1).sample(text.split(), 500)))]
    (*_, base_score, ordered_score), (*_, shuffled_score) = collect_sorted_rows(
        score_documents(docs(rows), model)
    )
    assert ordered_score > base_score > shuffled_score


def test_empty_input(docs, tmp_path):
    model = fit_ngram_model(docs([]), str(tmp_path / "model"))
    assert collect_sorted_rows(score_documents(docs([(1, "two words")]), model)) == [
        (1, 3, 0, 0, 0)
    ]
    assert collect_sorted_rows(score_documents(docs([]), model, mapped_bytes=0)) == []


def test_document_likelihoods_keeps_singleton_ngrams(spark, frame, tmp_path):
    rows = [(n, generate_markov_text(n, 40)) for n in range(20)]
    frame(rows, DOCS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    training = [
        text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    scores = document_likelihoods(spark, str(tmp_path)).drop("held_out", "train_tokens")
    expected = reference_scores(training, [text for _, text in rows], 3, min_count=1)
    assert [row[1:] for row in collect_sorted_rows(scores)] == expected


def test_document_likelihoods_on_sample_corpus(spark, sample_dir):
    scores = materialize(document_likelihoods(spark, sample_dir))
    rows = read_table_rows(sample_dir, "documents")
    tokens = {row["doc_id"]: [*words_of(row["text"]), END] for row in rows}
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token for doc_id in set(tokens) - held_out for token in tokens[doc_id]
    )
    n_train_tokens, expected = counts.total(), []
    for doc_id, doc_tokens in sorted(tokens.items()):
        freqs = np.array([counts[token] for token in doc_tokens])
        base_score = pytest.approx(
            np.log10((freqs + 1) / (n_train_tokens + len(counts) + 1)).sum(), rel=1e-12
        )
        expected.append(
            (
                doc_id,
                doc_id in held_out,
                len(doc_tokens),
                np.count_nonzero(freqs),
                n_train_tokens,
                base_score,
            )
        )
    assert collect_sorted_rows(scores.drop("score")) == expected
    assert (
        scores.filter("held_out").selectExpr("sum(score) > sum(base_score)").first()[0]
    )
    assert scores.filter("NOT score < 0").isEmpty()
