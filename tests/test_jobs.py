"""Tests for batch job outputs, logging and failure handling."""

import logging
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext

from tests.comparing import (
    list_data_files,
    read_json_objects,
    published,
    collect_sorted_rows,
)
from tests.made_up import EDGE_RECORDS, MIDNIGHT, words, write_posts, write_table
from threshline import PrepareConfig, Template
from threshline.functions import running
from threshline.operators import joins
from threshline.plans import merge, prepare, repair
from threshline.plans.audit import audit_split_folders
from threshline.plans.compare import compare_model_responses
from threshline.plans.feed import write_training_texts
from threshline.plans.ingest import find_landing, ingest_corpus
from threshline.plans.report import write_corpus_report
from threshline.sources import filesystem as fs
from threshline.sources import schemas
from threshline.sources.split_folders import write_splits

SPLITS = ("train", "val", "test")


def stop(*_args, **_options):
    raise InterruptedError("stopped by the test")


@pytest.fixture(autouse=True)
def job_log(caplog):
    caplog.set_level(logging.INFO, "threshline")
    return caplog


@pytest.fixture
def source(tmp_path):
    write_posts(tmp_path / "source" / "a.parquet", EDGE_RECORDS[::-1])
    return str(tmp_path / "source")


def test_capped_ingest_takes_first_records_without_cleaning(
    spark, source, tmp_path, job_log
):
    raw_dir = tmp_path / "landing" / "raw"
    landing = ingest_corpus(spark, source, str(raw_dir), cap=7)
    expected = [
        {"id": key, "text": text, "created": "2024-12-31"}
        for _, key, text in EDGE_RECORDS
    ]
    assert read_json_objects(raw_dir)[::-1] == expected[:7]
    assert landing.n_bytes == sum(
        path.stat().st_size for path in list_data_files(raw_dir)
    )
    assert "Landed 7 records, 0.00 MiB" in job_log.text
    assert list((raw_dir / "_runs").iterdir()) == published(raw_dir)


def test_output_files_are_near_target_size(spark, tmp_path):
    for part in range(40):
        records = [(part * 50 + n, str(n), words(50 + n * 37 % 100)) for n in range(50)]
        write_posts(tmp_path / "many files" / f"{part}.parquet", records)
    ingest_corpus(
        spark, str(tmp_path / "many files"), str(tmp_path / "raw"), piece_bytes=20_000
    )
    sizes = [path.stat().st_size for path in list_data_files(tmp_path / "raw")]
    undersized = [size for size in sizes if size != pytest.approx(20_000, rel=0.1)]
    assert (
        max(sizes) < 22_000 and len(undersized) <= spark.sparkContext.defaultParallelism
    )


def test_files_exceed_target_by_at_most_one_line_with_skewed_post_lengths(
    spark, tmp_path
):
    for part in range(40):
        records = [
            (part * 50 + n, str(n), words(5 if part < 37 else 2000)) for n in range(50)
        ]
        write_posts(tmp_path / "source" / f"{part:02}.parquet", records)
    ingest_corpus(
        spark, str(tmp_path / "source"), str(tmp_path / "raw"), piece_bytes=20_000
    )
    lines_by_file = [
        path.read_bytes().splitlines(keepends=True)
        for path in list_data_files(tmp_path / "raw")
    ]
    assert sum(map(len, lines_by_file)) == 2000
    assert all(len(b"".join(lines[:-1])) < 20_000 for lines in lines_by_file)
    assert len(lines_by_file) <= 36 + spark.sparkContext.defaultParallelism


def test_ingest_logs_progress_while_running(spark, tmp_path, monkeypatch, job_log):
    monkeypatch.setattr(running, "REPORT_EVERY", 17)
    for part in range(3):
        write_posts(tmp_path / "source" / f"{part}.parquet", EDGE_RECORDS)
    ingest_corpus(spark, str(tmp_path / "source"), str(tmp_path / "raw"))
    assert job_log.messages[:-1] == [
        f"Landing: {n} records so far" for n in (17, 34, 51)
    ]


def test_failed_ingest_preserves_previous_landing(spark, source, tmp_path, job_log):
    raw_dir = tmp_path / "landing" / "raw"
    ingest_corpus(spark, source, str(raw_dir))
    original_rows = read_json_objects(raw_dir)
    # A deliberately malformed source file.
    (tmp_path / "bad.json").write_text('{"seq": 1, "id": "1"}\n{"seq": 2, "id": "cut')
    with pytest.raises(Py4JJavaError):
        ingest_corpus(
            spark, str(tmp_path / "bad.json"), str(raw_dir), file_format="json"
        )
    assert read_json_objects(raw_dir) == original_rows and list(
        (raw_dir / "_runs").iterdir()
    ) == published(raw_dir)
    assert "Ingest failed" in job_log.text


def test_restart_reuses_complete_landing(spark, source, tmp_path, monkeypatch, job_log):
    def run_pipeline(run_name):
        raw_dir = str(tmp_path / run_name / "raw")
        output_dir = str(tmp_path / run_name / "out")
        return collect_sorted_rows(
            prepare.ingest_and_prepare(spark, source, raw_dir, output_dir).examples
        )

    expected = run_pipeline("unbroken")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(prepare, "write_prepared", stop)
        run_pipeline("broken")
    monkeypatch.setattr(prepare, "ingest_corpus", stop)
    assert run_pipeline("broken") == expected
    assert all(word in job_log.text for word in ("failed", "Reusing", "succeeded"))


def test_partial_capped_or_stale_landing_is_not_reused(spark, source, tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "part-0.json").write_text('{"id": "1"}\n')
    assert find_landing(spark, source, str(raw_dir)) is None

    ingest_corpus(spark, source, str(raw_dir), cap=3)
    assert find_landing(spark, source, str(raw_dir)) is None
    assert find_landing(spark, source, str(raw_dir), cap=3).n_records == 3
    list_data_files(raw_dir)[0].write_text("")
    assert find_landing(spark, source, str(raw_dir), cap=3) is None

    ingest_corpus(spark, source, str(raw_dir))
    write_posts(tmp_path / "source" / "b.parquet", [(99, "99", "new")])
    assert find_landing(spark, source, str(raw_dir)) is None


def test_source_mtime_change_invalidates_landing(spark, source, tmp_path):
    source_glob = f"{source}/*.parquet"
    raw_dir = str(tmp_path / "raw")
    ingest_corpus(spark, source_glob, raw_dir)
    assert find_landing(spark, source_glob, raw_dir).n_records == 17
    os.utime(f"{source}/a.parquet", (10**9, 10**9))
    assert find_landing(spark, source_glob, raw_dir) is None


def test_raw_job_logs_every_stage(spark, source, tmp_path, job_log):
    ingest_corpus(spark, source, str(tmp_path / "raw"), cap=9)
    prepare.prepare_raw_jsonl(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    assert "|-- created: string" in job_log.text
    assert "after_null_removal: 6 (3 removed)" in job_log.text
    assert "after_token_filter: 3 (3 removed)" in job_log.text
    assert "min 1, max 513, mean 176.33" in job_log.text


def test_preview_logs_three_records_truncated_to_80_characters(frame, job_log):
    prepare.log_preview(frame([("x" * 100,)] * 5, "text string"))
    assert job_log.text.count(repr("x" * 80)) == 3


def test_capped_job_writes_summary_stats(spark, source, tmp_path):
    prepare.prepare_capped(spark, source, str(tmp_path / "out"), cap=13)
    assert [len(read_json_objects(tmp_path / "out" / split)) for split in SPLITS] == [
        4,
        0,
        1,
    ]
    assert read_json_objects(tmp_path / "out" / "stats") == [
        {
            "total_raw": 13,
            "after_null_removal": 9,
            "after_deduplication": 8,
            "after_token_filter": 5,
            "train_samples": 4,
            "val_samples": 0,
            "test_samples": 1,
            "mean_tokens": 135,
            "min_tokens": 6,
            "max_tokens": 513,
        }
    ]


def test_counters_match_row_counts_after_task_retries(
    edge_records, tmp_path, monkeypatch
):
    marker_file = tmp_path / "a task failed"

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            marker_file.touch()
            raise OSError("the executor went away")

    def inject_failure(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    stage_splits = prepare.stage_splits
    monkeypatch.setattr(
        prepare, "stage_splits", lambda df, path: stage_splits(inject_failure(df), path)
    )
    prepare.write_prepared(inject_failure(edge_records), str(tmp_path))
    split_counts = [len(read_json_objects(tmp_path / split)) for split in SPLITS]
    assert marker_file.exists() and sum(split_counts) == 7
    assert [row["value"] for row in read_json_objects(tmp_path / "stats")] == [
        17,
        14,
        12,
        7,
        *split_counts,
    ]


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_merge_inserts_new_ids_once(
    spark, frame, edge_records, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    table_path = str(tmp_path / "table")
    merge.create_prepared_table(
        edge_records, table_path, PrepareConfig(template=Template("<", ">"))
    )
    # Each id's status in the initial load: kept, too short, null id, blank text only, and absent.
    keys = ["1", "2", None, "6", "x"]
    arrivals = [(n, MIDNIGHT, key, words(9), None) for n, key in enumerate(keys)]
    incoming_df = frame(arrivals, schemas.ARRIVING)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(fs, "write_json", stop)
        merge.merge_delivery(incoming_df, table_path)
    assert [merge.merge_delivery(incoming_df, table_path) for _ in range(2)] == [2, 0]
    examples_df = merge.read_prepared_table(spark, table_path)
    assert examples_df.count() == 9
    inserted_rows = collect_sorted_rows(
        examples_df.filter("added"), "id", "formatted_text"
    )
    assert inserted_rows == [("6", f"<{words(9)}>"), ("x", f"<{words(9)}>")]


def test_merge_reads_each_input_file_once(spark, edge_records, tmp_path):
    def write_inbox_file(file_name, key):
        rows = [(1, MIDNIGHT, key, words(9), None)]
        return write_table(tmp_path / "inbox" / file_name, "arriving_posts", rows)

    inbox_dir = str(tmp_path / "inbox")
    table_path = str(tmp_path / "table")
    merge.create_prepared_table(edge_records, table_path)
    first_file = write_inbox_file("day 1%20[a].parquet", "x")
    assert merge.merge_inbox(spark, inbox_dir, table_path) == 1

    # Corrupt the file but preserve its size and mtime, so that reading it again would fail.
    original_stat = os.stat(first_file)
    with open(first_file, "wb") as file:
        file.write(bytes(original_stat.st_size))
    os.utime(first_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_inbox_file("later/day 2.parquet", "y")
    assert [merge.merge_inbox(spark, inbox_dir, table_path) for _ in range(2)] == [1, 0]
    assert collect_sorted_rows(
        merge.read_prepared_table(spark, table_path).filter("added"), "id"
    ) == [("x",), ("y",)]


@pytest.fixture
def leaky_splits(frame, tmp_path):
    rows = [
        ("1", "b", 1, "train"),
        ("1", "c", 2, "val"),
        ("1", " ", 3, "test"),
        ("2", "c", 4, "train"),
    ]
    write_splits(
        frame(rows, "id string, text string, n int, split string"), str(tmp_path)
    )
    return str(tmp_path)


def test_audit_detects_leaked_ids_and_texts(spark, leaky_splits, tmp_path):
    tables = audit_split_folders(spark, leaky_splits, str(tmp_path / "audit"))
    assert collect_sorted_rows(tables["sizes"]) == [
        ("test", 1, 25),
        ("train", 2, 50),
        ("val", 1, 25),
    ]
    assert collect_sorted_rows(tables["lengths"], "n_out_of_range") == [
        (0,),
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(tables["leaked_ids"]) == [("1", 1, 1, 1)]
    assert collect_sorted_rows(tables["leaked_texts"]) == [("c", 1, 1, 0, 2)]


def test_repair_is_idempotent(spark, leaky_splits):
    for _ in range(2):
        repaired_df = repair.repair_split_folders(
            spark, leaky_splits, "id string, text string, n int"
        )
        assert collect_sorted_rows(repaired_df) == [
            ("1", "c", 2, "val"),
            ("2", "c", 4, "train"),
        ]


def test_repair_preserves_all_columns_and_supports_composite_key(
    spark, frame, tmp_path
):
    rows = [("a", "1", "x", "train"), ("b", "1", "y", "train"), ("b", "1", "z", "val")]
    write_splits(
        frame(rows, "site string, id string, text string, split string"), str(tmp_path)
    )
    repaired_df = repair.repair_split_folders(spark, str(tmp_path), keys=["site", "id"])
    assert collect_sorted_rows(repaired_df, "site", "id", "text", "split") == [
        rows[0],
        rows[2],
    ]


def test_repair_is_not_published_if_leakage_remains(
    spark, leaky_splits, tmp_path, monkeypatch
):
    original_rows = read_json_objects(tmp_path)
    monkeypatch.setattr(
        repair, "one_split_per_id", lambda df, keys: df.filter("split != 'test'")
    )
    with pytest.raises(RuntimeError, match="still share ids"):
        repair.repair_split_folders(spark, leaky_splits)
    assert read_json_objects(tmp_path) == original_rows


def test_repair_validation_detects_leaked_null_ids(spark, frame, tmp_path, monkeypatch):
    rows = [(None, "a", "train"), (None, "b", "val")]
    write_splits(frame(rows, "id string, text string, split string"), str(tmp_path))
    monkeypatch.setattr(repair, "one_split_per_id", lambda df, keys: df)
    with pytest.raises(RuntimeError, match="still share ids"):
        repair.repair_split_folders(spark, str(tmp_path))


def test_repair_supports_externally_written_splits(spark, tmp_path):
    for split in SPLITS:
        (tmp_path / split).mkdir()
        (tmp_path / split / "data.jsonl").write_text('{"id": "1", "text": "same"}\n')
    assert collect_sorted_rows(repair.repair_split_folders(spark, str(tmp_path))) == [
        ("1", "same", "test")
    ]
    assert [len(read_json_objects(tmp_path / split)) for split in SPLITS] == [0, 0, 1]


def test_report_writes_one_table_per_figure(edge_records, tmp_path):
    write_corpus_report(edge_records, str(tmp_path))
    row_counts = {
        path.name: len(read_json_objects(path))
        for path in published(tmp_path)[0].iterdir()
    }
    assert row_counts == {"stages": 4, "splits": 3, "lengths": 50}


def test_training_texts_are_capped_after_filter(spark, source, tmp_path, job_log):
    texts_df = write_training_texts(spark, source, str(tmp_path / "texts"), cap=1)
    assert collect_sorted_rows(texts_df) == [(3, words(394)[:600])]
    assert "Selected 1 texts" in job_log.text


def test_full_responses_are_saved_per_model(frame, tmp_path):
    # Synthetic model outputs; the last one has no matching question.
    outputs = [
        (1, 1, "base", "Q", "Q" + "a" * 300, MIDNIGHT),
        (2, 1, "base", "Q", "Q undated", None),
        (3, 9, "tuned", "Q", "Q stray", MIDNIGHT),
    ]
    questions_df = frame([(1, "why")], schemas.QUESTIONS)
    result_df = compare_model_responses(
        questions_df, frame(outputs, schemas.MODEL_OUTPUTS), str(tmp_path)
    )
    assert collect_sorted_rows(result_df) == [(1, "why", "a" * 200, None)]
    assert [row["response"] for row in read_json_objects(tmp_path / "base")] == [
        "Q" + "a" * 300
    ]
    assert read_json_objects(tmp_path / "tuned") == []
