"""Test operators that write files or assign row numbers when each task's first attempt fails."""

import pytest
from pyspark import TaskContext

from tests.comparing import collect_sorted_rows
from tests.llm.made_up import DOCS_SCHEMA, replace_random_words, random_text
from threshline.llm import archives, near_duplicates, sharded_tables, tasks
from threshline.llm.encoding import read_tokenizer
from threshline.llm.language_model import fit_ngram_model, score_documents
from threshline.llm.packing import tokenize_and_chunk, pack_pieces

TEXTS = [(n, replace_random_words(random_text(n % 5, 150), n, 1)) for n in range(20)]
# Synthetic ARC file with two captures of the same page.
CRAWL = [
    ("a.arc", b"http://a/ 1.1.1.1 19990101000000 text/html 15\nHTTP/1.0 200\n\nx\n" * 2)
]


def convert(frame, folder):
    report = archives.convert_arc_to_warc(
        frame(CRAWL, "path string, content binary"), folder
    )
    files = archives.read_archive_files(report.sparkSession, folder)
    return archives.read_warc_records(files).drop("path")


def score(frame, folder):
    return score_documents(
        frame(TEXTS, DOCS_SCHEMA), fit_ngram_model(frame(TEXTS, DOCS_SCHEMA), folder), 0
    )


def pack(frame, _folder):
    return pack_pieces(
        tokenize_and_chunk(
            frame(TEXTS, DOCS_SCHEMA), read_tokenizer("word_bpe_49k.json")
        )
    )


def deduplicate(frame, _folder):
    return near_duplicates.cluster_near_duplicates(frame(TEXTS, DOCS_SCHEMA))


@pytest.mark.parametrize("job", [convert, score, pack, deduplicate])
def test_task_retries_are_idempotent(frame, tmp_path, monkeypatch, job):
    expected = collect_sorted_rows(job(frame, str(tmp_path / "calm")))
    failure_marker = tmp_path / "a task died"
    map_batches = tasks.map_batches

    def flaky_map_batches(df, work, schema):
        def fail_first_attempt(batches):
            yield from work(batches)
            if TaskContext.get().attemptNumber() == 0:
                failure_marker.touch()
                raise OSError("the executor went away")

        return map_batches(df, fail_first_attempt, schema)

    for module in (tasks, archives, sharded_tables):
        monkeypatch.setattr(module, "map_batches", flaky_map_batches)
    assert (
        collect_sorted_rows(job(frame, str(tmp_path / "stormy"))) == expected
        and failure_marker.exists()
    )
