"""Test the pipeline end to end, from synthetic documents to packed sequences."""

import pytest

import corpus_pipeline
from tests.comparing import published, collect_sorted_rows
from tests.llm.made_up import replace_random_words, random_text
from threshline.sources.scratch import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = random_text("item", 25, "abcdef")


@pytest.fixture
def data_dir(frame, tmp_path):
    benchmark_df = frame(
        [(1, BENCHMARK_ITEM), (2, None)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_the_rest(spark, docs, data_dir):
    first_text = random_text(1, 200, "abcdef")
    second_text = random_text(2, 200, "uvwxyz")
    texts = {
        1: (first_text, "aa"),
        2: (second_text, "bb"),
        3: (random_text(3, 30_000, "uvwxyz"), None),
        None: (random_text(4, 50, "abcdef"), "aa"),
        10: (None, "aa"),
        11: ("", None),
        12: ("123 !!!", "bb"),
        20: (first_text, "aa"),
        21: (replace_random_words(second_text, 1, 2), "bb"),
        30: (f"{random_text(5, 80, 'abcdef')} {BENCHMARK_ITEM}", "aa"),
    }
    rows = [(doc_id, text, lang, None, None) for doc_id, (text, lang) in texts.items()]
    df = docs([*rows, rows[1]], DOCUMENTS_SCHEMA)
    expected_ids_by_stage = [
        [None, 1, 2, 2, 3, 20, 21, 30],
        [None, 1, 2, 3, 30],
        [None, 1, 2, 3],
    ]
    rows_by_id = {row[0]: row for row in collect_sorted_rows(df)}
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        df = materialize(stage(spark, df, data_dir))
        assert collect_sorted_rows(df) == [
            rows_by_id[doc_id] for doc_id in expected_ids
        ]

    chunks = corpus_pipeline.STAGES[-1][1](spark, df, data_dir).collect()
    assert {chunk.doc_id for chunk in chunks} == set(expected_ids_by_stage[-1])
    assert max(chunk.offset + chunk.length for chunk in chunks) == 2048


def test_empty_input(spark, docs, data_dir):
    docs([], DOCUMENTS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    assert collect_sorted_rows(corpus_pipeline.run(spark, data_dir)) == []


def test_cli_publishes_sequences(spark, docs, data_dir, tmp_path):
    rows = [(None,) * 5, (7, "some words", "aa", None, None)]
    docs(rows, DOCUMENTS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    corpus_pipeline.main([data_dir, str(tmp_path / "out")])
    sequences = spark.read.parquet(*map(str, published(tmp_path / "out")))
    assert collect_sorted_rows(sequences, "sequence_id", "doc_ids", "offsets") == [
        (0, [7], [0])
    ]
