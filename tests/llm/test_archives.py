"""Tests for converting ARC to WARC and reading it back, using synthetic valid and corrupt files."""

import gzip
import re

import pytest
from pyspark.sql import functions as F

from tests.comparing import list_data_files, collect_sorted_rows
from threshline.llm.archive_records import (
    CorruptSpan,
    read_arc,
    read_warc,
    encode_warc_member,
)
from threshline.llm.archives import (
    read_archive_files,
    convert_arc_to_warc,
    read_warc_records,
    resolve_revisits,
)

FILES_SCHEMA = "path string, content binary"
HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: old\r\n\r\n"
ADVERSARIAL_PAYLOAD = (
    b"\xff\x00\nhttp://fake/ 1.1.1.1 19990101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n"
    * 50_000
)


def record(header_prefix: str, block: bytes, v2_fields: str = "") -> bytes:
    return f"{header_prefix}{v2_fields} {len(block)}\n".encode() + block + b"\n"


ARC_V1_RECORDS = [
    record(
        "filedesc://one.arc 0.0.0.0 19960923142103 text/plain", b"1 0 Test\nURL ...\n"
    ),
    record(
        "http://a/ b c 10.0.0.1 19961104142103 text/html; charset=x",
        HTTP_HEADERS + b"abc",
    ),
    record(
        "http://a/tricky 10.0.0.1 199611041422 no-type",
        HTTP_HEADERS + ADVERSARIAL_PAYLOAD,
    ),
    record("ftp://a/file 0.0.0.0 19961104142300 text/plain", b"abc"),
    record("http://a/empty 10.0.0.1 19961104142400 text/html", HTTP_HEADERS),
]
ARC_V2_RECORDS = [
    record(
        "filedesc://two.arc 0.0.0.0 19970101000000 text/plain",
        b"2 0 Test\n",
        " 200 - - 0 two",
    ),
    record(
        "http://b/ 10.0.0.2 19970102030405 text/html",
        b"HTTP/1.0 200\n\nabc",
        " 200 f - 9 two",
    ),
    record(
        "http://b/empty 10.0.0.2 19970102030406 text/html",
        HTTP_HEADERS,
        " 200 - - 99 two",
    ),
]


@pytest.fixture
def convert(spark, docs, tmp_path):
    """Convert ARC files (by default one uncompressed, one gzipped) and read back the WARC output."""

    def run_conversion(files=None, **options):
        default_files = [
            ("one.arc", b"".join(ARC_V1_RECORDS)),
            ("x/two.arc.gz", b"".join(map(gzip.compress, ARC_V2_RECORDS))),
        ]
        files_df = docs(default_files if files is None else files, FILES_SCHEMA)
        output_dir = str(tmp_path / "new warc")
        report_df = convert_arc_to_warc(files_df, output_dir, **options)
        return report_df, read_warc_records(read_archive_files(spark, output_dir))

    return run_conversion


def test_round_trip_preserves_all_captures(convert):
    report_df, records_df = convert()
    assert collect_sorted_rows(report_df.drop("warc_path")) == [
        ("one.arc", 5, 0, 0),
        ("x/two.arc.gz", 3, 2, 0),
    ]
    resolved_df = resolve_revisits(
        records_df.filter("record_type != 'warcinfo'"), ["url", "payload"]
    )
    payload = F.coalesce("payload", "original.payload")
    assert collect_sorted_rows(
        resolved_df, "date", "url", "record_type", "original.url", payload, "problem"
    ) == [
        ("1996-11-04T14:21:03Z", "http://a/%20b%20c", "response", None, b"abc", None),
        (
            "1996-11-04T14:22:00Z",
            "http://a/tricky",
            "response",
            None,
            ADVERSARIAL_PAYLOAD,
            None,
        ),
        ("1996-11-04T14:23:00Z", "ftp://a/file", "resource", None, b"abc", None),
        ("1996-11-04T14:24:00Z", "http://a/empty", "response", None, b"", None),
        (
            "1997-01-02T03:04:05Z",
            "http://b/",
            "revisit",
            "http://a/%20b%20c",
            b"abc",
            None,
        ),
        (
            "1997-01-02T03:04:06Z",
            "http://b/empty",
            "revisit",
            "http://a/empty",
            b"",
            None,
        ),
    ]


def test_output_is_valid_warc_and_deterministic(convert, tmp_path):
    convert()
    first_run_files = {
        path.name: path.read_bytes() for path in list_data_files(tmp_path / "new warc")
    }
    convert()
    assert {
        path.name: path.read_bytes() for path in list_data_files(tmp_path / "new warc")
    } == first_run_files
    assert all(name.endswith(".warc.gz") for name in first_run_files)
    warcinfo, revisit, _ = gzip.decompress([*first_run_files.values()][1]).split(
        b"WARC/1.1\r\n"
    )[1:]
    assert warcinfo.startswith(b"WARC-Type: warcinfo\r\n")
    assert re.search(rb"WARC-Record-ID: <urn:uuid:[-0-9a-f]{36}>\r\n", revisit)
    assert b"WARC-Payload-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5\r\n" in revisit
    assert b"WARC-IP-Address: 10.0.0.2\r\n" in revisit
    assert revisit.endswith(b"Content-Length: 14\r\n\r\nHTTP/1.0 200\n\n\r\n\r\n")


def test_respects_precedence_and_min_revisit_bytes(convert):
    _, records_df = convert(precedence=F.col("date"), min_revisit_bytes=1)
    assert collect_sorted_rows(records_df.filter("record_type = 'revisit'"), "url") == [
        ("http://a/%20b%20c",)
    ]


def test_handles_tied_captures_duplicate_files_and_nulls(convert):
    duplicate_file = ("twins.arc", ARC_V1_RECORDS[1] * 3)
    _, records_df = convert(
        [
            duplicate_file,
            duplicate_file,
            (None, ARC_V1_RECORDS[3]),
            ("null.arc", None),
            ("empty.arc", b""),
        ]
    )
    record_types = [
        record_type for (record_type,) in collect_sorted_rows(records_df, "record_type")
    ]
    assert record_types == ["resource", "response", "revisit", "revisit"]


def test_empty_input_produces_empty_output(convert):
    assert [collect_sorted_rows(df) for df in convert([])] == [[], []]


def test_version_block_determines_header_format():
    media_types = [
        arc_record.media_type
        for arc_record in read_arc(b"".join([*ARC_V2_RECORDS[:2], *ARC_V1_RECORDS[:2]]))
    ]
    assert media_types == [
        "text/plain",
        "text/html",
        "text/plain",
        "text/html; charset=x",
    ]
    assert isinstance(
        list(read_arc(ARC_V2_RECORDS[0] + ARC_V1_RECORDS[1]))[1], CorruptSpan
    )


@pytest.mark.parametrize(
    "damaged",
    [
        b"stray\nlines\n",
        b"http://x/ 1.1.1.1 19961104142103 text/html 2\nlonger\n",
        b"http://x/ 1.1.1.1 19961104142103 text/html 99999999999999\nshorter\n",
        b"http://x/ 1.1.1.1 19961399000000 text/html 3\nabc\n",
    ],
)
def test_reports_corrupt_span_once_without_losing_valid_records(damaged):
    _, corrupt_span, next_record = read_arc(
        gzip.compress(ARC_V1_RECORDS[0] + damaged + ARC_V1_RECORDS[3])
    )
    assert isinstance(corrupt_span, CorruptSpan) and corrupt_span.offset == len(
        ARC_V1_RECORDS[0]
    )
    assert next_record.block == b"abc"


def test_detects_truncated_gzip_and_block_digest_mismatch(frame):
    member = encode_warc_member({"WARC-Type": "resource"}, b"abc", 1)
    assert [type(entry) for entry in read_warc(member + member[:-12])][1:] == [
        CorruptSpan
    ]
    corrupt_df = frame(
        [("a", gzip.decompress(member).replace(b"abc", b"abd"))], FILES_SCHEMA
    )
    assert collect_sorted_rows(read_warc_records(corrupt_df), "problem") == [
        ("wrong block digest",)
    ]
