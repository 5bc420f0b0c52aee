"""Tests for streaming jobs across micro-batches, restarts and crashes, using synthetic input."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import read_commit_records, read_json_objects, collect_sorted_rows
from tests.made_up import MIDNIGHT, words, write_table
from threshline import ARRIVING, PrepareConfig
from threshline.operators import joins
from threshline.sources import filesystem as fs
from threshline.sources.jsonl import write_jsonl
from threshline.streaming import arrivals
from threshline.streaming.arrivals import read_arrivals
from threshline.streaming.batches import read_progress
from threshline.streaming.feed import training_texts_stream
from threshline.streaming.ingest import ingest_progress_stream, ingest_stream
from threshline.streaming.prepare import funnel_stream, prepare_stream

# (record_no, hours after midnight, id, text)
FIRST_BATCH = [
    (1, 2, "a", words(30)),
    (2, 1, "a", words(40)),
    (3, 1, "short", words(2)),
    (4, 1, "blank", " "),
    (5, 1, None, words(8)),
]
SECOND_BATCH = [
    (6, 30, "a", words(50)),
    (6, 30, "a", words(50)),
    (7, 30, "short", words(60)),
    (8, 30, "blank", words(20)),
    (9, 30, None, words(9)),
]


class StreamHarness:
    """Run one streaming job against temporary input and output directories."""

    def __init__(self, spark, folder, monkeypatch):
        self.spark, self.monkeypatch = spark, monkeypatch
        self.inbox = folder / "inbox"
        self.out = folder / "out"

    def deliver(self, rows):
        posts = [
            (n, MIDNIGHT + timedelta(hours=h), key, text, None)
            for n, h, key, text in rows
        ]
        return write_table(
            self.inbox / f"{rows[0][0]}.parquet", "arriving_posts", posts
        )

    def run(self, job, **options):
        stream_df = read_arrivals(self.spark, str(self.inbox), max_files_per_batch=1)
        return job(stream_df, str(self.out), **options)

    def crash(self, job, after, **options):
        """Run the job and inject a failure after a batch's ``"data"`` or ``"commit"`` write."""
        original_write_json = fs.write_json

        def inject_failure(*args):
            if after == "commit":
                original_write_json(*args)
            raise OSError("power cut")

        with self.monkeypatch.context() as patch:
            patch.setattr(fs, "write_json", inject_failure)
            with pytest.raises(StreamingQueryException, match="power cut"):
                self.run(job, **options)

    def run_with_crash(self, job, after, **options):
        self.deliver(FIRST_BATCH)
        self.run(job, **options)
        self.deliver(SECOND_BATCH)
        self.crash(job, after, **options)
        return self.run(job, **options)

    def progress(self, *names):
        return [read_progress(self.spark, str(self.out))[name] for name in names]

    def saved(self, name):
        return [
            commit["facts"]["progress"][name]
            for commit in read_commit_records(self.out)
        ]


@pytest.fixture
def pipe(spark, tmp_path, monkeypatch):
    return StreamHarness(spark, tmp_path, monkeypatch)


@pytest.mark.parametrize("after", ["data", "commit"])
def test_ingest_writes_exactly_once_after_crash(pipe, after):
    assert pipe.run_with_crash(ingest_stream, after).count() == 10
    ingested = read_json_objects(pipe.out)
    assert [list(record) for record in ingested] == [["id", "text", "created"]] * 10
    assert pipe.progress("n_records") == [10]


@pytest.mark.parametrize("after", ["data", "commit"])
def test_prepare_restores_dedup_state_and_writes_exactly_once(pipe, after):
    examples_df = pipe.run_with_crash(prepare_stream, after)
    assert collect_sorted_rows(examples_df, "id", "total_tokens") == [
        (None, 10),
        ("a", 52),
        ("blank", 26),
    ]
    assert pipe.progress("total_raw", "after_token_filter") == [10, 3]


def test_counters_are_committed_per_batch_without_double_counting(pipe):
    assert collect_sorted_rows(pipe.run_with_crash(funnel_stream, "commit")) == [
        (10, 9, 4, 3, 2, 52, 22.5)
    ]
    assert pipe.saved("total_raw") == [5, 10]


def test_late_record_in_old_file_is_counted_by_event_date(pipe):
    pipe.run_with_crash(ingest_progress_stream, "commit")
    os.utime(pipe.deliver([(10, -1, "late", "é")]), (10**9, 10**9))
    assert collect_sorted_rows(pipe.run(ingest_progress_stream)) == [
        (date(2025, 1, 31), 1, 2, 1),
        (date(2025, 2, 1), 5, 157, 6),
        (date(2025, 2, 2), 5, 373, 11),
    ]


def test_quota_spans_batches_and_can_end_between_duplicate_rows(pipe):
    pipe.run_with_crash(training_texts_stream, "data", quota=3)
    pipe.deliver([(10, 40, "b", words(70))])
    texts_df = pipe.run(training_texts_stream, quota=3)
    assert collect_sorted_rows(texts_df) == [
        (1, words(30)),
        (2, words(40)),
        (6, words(50)),
    ]
    assert pipe.progress("n_texts") == [3]


def test_single_run_processes_pending_files_oldest_first(pipe):
    pipe.deliver(SECOND_BATCH)
    os.utime(pipe.deliver(FIRST_BATCH), (10**9, 10**9))
    examples_df = pipe.run(prepare_stream)
    assert collect_sorted_rows(examples_df, "id", "total_tokens") == [
        (None, 10),
        ("a", 52),
        ("blank", 26),
    ]
    assert len(read_commit_records(pipe.out)) == 2


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_backlog_is_deduplicated_across_multiple_batches(
    spark, pipe, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(arrivals, "BATCH_BYTES_PER_CORE", 100)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    for n in range(7):
        rows = [(10 * n + key, n, str(key), words(10 * n + 10)) for key in range(n + 1)]
        os.utime(pipe.deliver(rows), (10**9 + n, 10**9 + n))
    examples_df = prepare_stream(read_arrivals(spark, str(pipe.inbox)), str(pipe.out))
    assert collect_sorted_rows(examples_df, "id", "total_tokens") == [
        (str(n), 13 * n + 13) for n in range(7)
    ]
    assert pipe.saved("total_raw") == [1, 3, 6, 10, 15, 21, 28]


@pytest.mark.parametrize("job", [prepare_stream, funnel_stream, training_texts_stream])
def test_each_batch_is_read_once(spark, pipe, job):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    pipe.deliver(FIRST_BATCH)
    pipe.deliver(SECOND_BATCH)
    pipe.run(
        lambda df, output_dir: job(df.mapInArrow(count_rows, df.schema), output_dir)
    )
    assert rows_read.value == 10


def test_stream_rejects_existing_output_without_checkpoint(spark, pipe):
    write_jsonl(spark.range(1), str(pipe.out))
    pipe.deliver(FIRST_BATCH)
    with pytest.raises(ValueError, match="no checkpoint"):
        pipe.run(ingest_stream)


def test_running_job_picks_up_new_files_until_stopped(spark, pipe):
    def wait_for_batches(n):
        deadline = time.monotonic() + 120
        while len(read_commit_records(pipe.out)) < n:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    os.rename(pipe.deliver(SECOND_BATCH), pipe.inbox / "_uploading")
    pipe.deliver(FIRST_BATCH)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(pipe.run, ingest_stream, every="200 milliseconds")
        try:
            wait_for_batches(1)
            os.rename(pipe.inbox / "_uploading", pipe.inbox / "second.parquet")
            wait_for_batches(2)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().count() == 10


def test_stream_restart_rejects_changed_config(pipe):
    config = replace(ARRIVING, whitespace="unicode")
    pipe.deliver([(1, 1, "a", words(8, "\n"))])
    assert collect_sorted_rows(
        pipe.run(prepare_stream, config=config), "total_tokens"
    ) == [(10,)]
    with pytest.raises(ValueError, match="other settings"):
        pipe.run(prepare_stream, config=replace(config, seed=1))


def test_stream_rejects_exact_split_method(pipe):
    pipe.deliver(FIRST_BATCH)
    with pytest.raises(ValueError, match="whole corpus"):
        pipe.run(prepare_stream, config=PrepareConfig(split_method="exact"))


@pytest.mark.parametrize("job", [funnel_stream, ingest_progress_stream])
def test_job_leaves_session_config_unchanged(spark, pipe, job):
    original_conf = spark.conf.getAll
    pipe.deliver(FIRST_BATCH)
    pipe.run(job)
    assert spark.conf.getAll == original_conf
