"""Tests for sequence numbers derived from file and line order."""

import gzip
import logging

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.comparing import get_executed_plan, collect_sorted_rows
from threshline.operators import joins
from threshline.plans.importing import import_raw_shards
from threshline.sources.file_order import with_file_order
from threshline.sources.jsonl import read_lines
from threshline.sources.tables import read_parquet

FILE_NAMES = [
    "a b/é%20.jsonl.gz",
    "b/part-9.jsonl",
    "b/part-10.jsonl",
    "b/part-11.jsonl",
    "c+.jsonl",
]
SIZES = [300, 500, 0, 1, 40]


@pytest.fixture
def lines(tmp_path):
    """Write several files of different sizes and return their lines in order."""
    all_lines = []
    for name, n_lines in zip(FILE_NAMES, SIZES):
        file_lines = ["" if n % 3 else f"{name} {n}" for n in range(n_lines)]
        content = "".join(line + "\n" for line in file_lines).encode()
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
        all_lines += file_lines
    return all_lines


@pytest.mark.parametrize(
    ("block_bytes", "broadcast_limit"),
    [
        ("128m", joins.BROADCAST_LIMIT_BYTES),
        ("700", joins.BROADCAST_LIMIT_BYTES),
        ("700", 0),
    ],
)
def test_sequence_numbers_follow_file_and_line_order(
    spark, lines, tmp_path, set_conf, monkeypatch, block_bytes, broadcast_limit
):
    set_conf("spark.sql.files.maxPartitionBytes", block_bytes)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    actual = collect_sorted_rows(with_file_order(read_lines(spark, str(tmp_path))))
    assert [line for _, line in actual] == lines
    assert len({seq for seq, _ in actual}) == len(lines)


def test_numbering_does_not_shuffle(spark, lines, tmp_path):
    assert "hashpartitioning" not in get_executed_plan(
        with_file_order(read_lines(spark, str(tmp_path)))
    )


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert collect_sorted_rows(with_file_order(read_lines(spark, str(tmp_path)))) == []


def test_raises_when_sequence_numbers_could_overlap(spark, tmp_path, set_conf):
    spark.range(50_000, numPartitions=1).selectExpr("0 AS n").write.parquet(
        str(tmp_path / "dense")
    )
    set_conf("spark.sql.files.maxPartitionBytes", "200")
    with pytest.raises(PySparkException, match="more rows than bytes"):
        with_file_order(spark.read.parquet(str(tmp_path / "dense"))).collect()


@pytest.mark.parametrize("block_bytes", ["128m", "700"])
def test_import_numbers_all_records_by_file_name_and_line(
    spark, tmp_path, set_conf, caplog, block_bytes
):
    caplog.set_level(logging.INFO, "threshline")
    set_conf("spark.sql.files.maxPartitionBytes", block_bytes)
    download_dir, valid_records = tmp_path / "the download", []
    for name, n_lines in zip([*FILE_NAMES, "c.gz"], [*SIZES, 4]):
        content = b"".join(
            b'{"id": %d}\n' % n if n % 3 else b"cut off\n" for n in range(n_lines)
        )
        (download_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (download_dir / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
        valid_records += [
            (name.removesuffix(".gz"), n + 1, str(n)) for n in range(n_lines) if n % 3
        ]
    expected = [
        (seq, *record, None, None) for seq, record in enumerate(sorted(valid_records))
    ]

    imported_df = import_raw_shards(spark, str(download_dir), str(tmp_path / "table"))
    assert collect_sorted_rows(imported_df) == expected
    assert (
        "lines so far" in caplog.messages[0]
        and "skipped 284 lines" in caplog.messages[-1]
    )

    # A deliberately corrupted shard.
    (download_dir / "c.gz").write_bytes(b"no gzip")
    with pytest.raises((PySparkException, Py4JJavaError)):
        import_raw_shards(spark, str(download_dir), str(tmp_path / "table"))
    assert (
        collect_sorted_rows(
            read_parquet(spark, str(tmp_path / "table"), imported_df.schema)
        )
        == expected
    )
