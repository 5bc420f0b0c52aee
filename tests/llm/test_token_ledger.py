"""Test token totals across inserts, deletes, revisions, replays and interrupted commits."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, random_text
from threshline.llm.encoding import read_tokenizer
from threshline.llm.token_ledger import TokenLedger, count_tokens
from threshline.sources import filesystem as fs

LABELLED_SCHEMA = "doc_id bigint, text string, source string, lang string"
CHANGES_SCHEMA = (
    "change string, source string, lang string, tokenizer_version string, n_tokens bigint, "
    "previous_tokens bigint"
)
INSERTS = [
    ("insert", "web", "en", "v1", 10, None),
    ("insert", "web", "en", "v1", 10, None),
    ("insert", "web", "fr", "v1", 7, None),
    ("insert", None, None, "v1", None, None),
    ("insert", "web", "en", "v2", 12, None),
]
LATER_CHANGES = [
    ("delete", "web", "fr", "v1", 7, None),
    ("revise", "web", "en", "v1", 4, 10),
    ("revise", None, None, "v1", 3, None),
    (None, "web", "en", "v1", 99, None),
]
EXPECTED_TOTALS = [
    (None, None, "v1", 1, 3),
    ("web", "en", "v1", 2, 14),
    ("web", "en", "v2", 1, 12),
]


@pytest.fixture
def ledger(spark, docs, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    assert collect_sorted_rows(ledger.totals()) == []
    ledger.commit(docs(INSERTS, CHANGES_SCHEMA), 0)
    return ledger


def test_counts_untruncated_tokens_per_tokenizer(docs):
    tokenizer_jsons = {
        name: read_tokenizer(f"{name}.json")
        for name in ("byte_bpe_50k", "word_bpe_49k")
    }
    texts = [*EDGE_CASE_TEXTS, "x", random_text(1, 200) * 300]
    rows = [(len(text or "") or None, text, None, "en") for text in texts]
    expected = [
        (
            doc_id,
            source,
            lang,
            len(tokenizer.encode(text or "", add_special_tokens=False)),
            name,
        )
        for name, tokenizer in zip(
            tokenizer_jsons, map(Tokenizer.from_str, tokenizer_jsons.values())
        )
        for doc_id, text, source, lang in rows
    ]
    assert collect_sorted_rows(
        count_tokens(docs(rows, LABELLED_SCHEMA), tokenizer_jsons)
    ) == sort_rows(expected)
    assert (
        collect_sorted_rows(count_tokens(docs([], LABELLED_SCHEMA), tokenizer_jsons))
        == []
    )


def test_replayed_batches_are_applied_exactly_once(ledger, docs):
    initial_totals = collect_sorted_rows(ledger.totals())
    batches = [(LATER_CHANGES, 1), (INSERTS, 0), (LATER_CHANGES, 1), ([], 2)]
    applied = [
        ledger.commit(docs(rows, CHANGES_SCHEMA), batch_id)
        for rows, batch_id in batches
    ]
    assert applied == [True, False, False, True]
    assert collect_sorted_rows(ledger.totals()) == EXPECTED_TOTALS
    assert collect_sorted_rows(ledger.totals(as_of=0)) == initial_totals


def test_interrupted_commit_can_be_retried(ledger, docs, monkeypatch):
    def fail_mid_write(_spark, path, _records):
        with open(path, "w") as commit_file:
            commit_file.write('{"run": "20')
        raise OSError("power cut")

    initial_totals = collect_sorted_rows(ledger.totals())
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(fs, "write_json", fail_mid_write)
        ledger.commit(docs(LATER_CHANGES, CHANGES_SCHEMA), 1)
    assert collect_sorted_rows(ledger.totals()) == initial_totals
    assert ledger.commit(docs(LATER_CHANGES, CHANGES_SCHEMA), 1)
    assert collect_sorted_rows(ledger.totals()) == EXPECTED_TOTALS


def test_rejects_invalid_batch_ids_and_unknown_change_types(ledger, docs):
    with pytest.raises(ValueError, match="must come before"):
        ledger.commit(docs(LATER_CHANGES, CHANGES_SCHEMA), 2)
    with pytest.raises(PySparkException, match="unknown change: upsert"):
        ledger.commit(
            docs(LATER_CHANGES, CHANGES_SCHEMA).withColumn("change", F.lit("upsert")), 1
        )
    with pytest.raises(ValueError, match="not been committed"):
        ledger.totals(as_of=1)


def test_rollup_distinguishes_subtotals_from_null_labels(ledger):
    null_label_df = ledger.rollup().filter(
        "coalesce(source, lang) IS NULL AND tokenizer_version = 'v1'"
    )
    assert collect_sorted_rows(
        null_label_df, "all_sources", "all_langs", "n_docs", "n_tokens"
    ) == [
        (False, False, 1, 0),
        (False, True, 1, 0),
        (True, False, 1, 0),
        (True, True, 4, 27),
    ]


def test_commit_works_as_foreach_batch_sink(spark, frame, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path / "ledger"))
    input_dir = str(tmp_path / "inbox")
    for rows in (INSERTS, LATER_CHANGES):
        frame(rows, CHANGES_SCHEMA).write.parquet(input_dir, mode="append")
        writer = spark.readStream.schema(CHANGES_SCHEMA).parquet(input_dir).writeStream
        writer = writer.foreachBatch(ledger.commit).trigger(availableNow=True)
        writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert collect_sorted_rows(ledger.totals()) == EXPECTED_TOTALS
