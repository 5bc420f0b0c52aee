"""Convert legacy ARC files to WARC, deduplicating payloads by digest.

The first pass lists every capture with its payload digest, and Spark selects one original per
digest from that metadata. The second pass rewrites each ARC file as one WARC file, preserving
record order and writing duplicates as revisit records. Payloads are never shuffled by digest, so
even a page captured a billion times does not produce an oversized task. Each task holds one archive
file in memory at a time, in its on-disk encoding.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threshline.llm.archive_records import (
    ArcRecord,
    CorruptSpan,
    digest,
    read_arc,
    read_warc,
    split_http,
    encode_warc_member,
)
from threshline.llm.shared_files import writing
from threshline.llm.tasks import SLICE_BYTES, Columns, map_batches
from threshline.operators.joins import fits_broadcast
from threshline.sources import filesystem as fs
from threshline.sources.publishing import resolve_input_paths, publishing
from threshline.sources.scratch import Materializer, materialize, temporary_tables

_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = (
    "path string, offset bigint, record_id string, record_type string, url string, date string, "
    "http_headers string, payload_bytes bigint, payload_digest string, refers_to string, "
    "payload binary, problem string"
)
_CONVERTED = "path string, warc_path string, n_records bigint, n_revisits bigint, n_damaged bigint"
_ROW_BYTES = 512

Row = dict[str, Any]


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Load the ``path`` and ``content`` of each file in a directory. Spark caps files at 2 GiB."""
    return spark.read.load(resolve_input_paths(spark, path), "binaryFile").select(
        "path", "content"
    )


def list_arc_records(files: DataFrame) -> DataFrame:
    """List ARC records using the schema of :func:`read_warc_records`, without payloads."""

    def parse_file(path: str, content: bytes) -> Iterator[Row]:
        for record in read_arc(content):
            if isinstance(record, CorruptSpan):
                yield record._asdict()
                continue
            headers, payload = split_http(record.block)
            yield {
                **record._asdict(),
                "record_id": _record_id(path, record),
                "record_type": record.warc_type,
                "http_headers": headers.decode("latin-1"),
                "payload_bytes": len(payload),
                "payload_digest": digest(payload),
            }

    return _flat_map_files(files.select("path", "content"), parse_file, _RECORDS)


def convert_arc_to_warc(
    files: DataFrame,
    destination: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
    gzip_level: int = 1,
) -> DataFrame:
    """Publish a ``.warc.gz`` file for each ARC file (``path, content``) and return per-file stats.

    Among responses with identical payloads of at least ``min_revisit_bytes``, the one with the
    highest ``precedence`` keeps its payload and the rest become revisit records. ``precedence`` is
    an expression over the columns of :func:`list_arc_records`; the default prefers the earliest
    capture. Ties are broken by record ID. IDs and file names are derived from the source, so
    duplicate rows and task retries rewrite the same file. A null path or content is treated as
    empty. Corrupt spans are counted and skipped.

    Returns ``path, warc_path, n_records, n_revisits, n_damaged``.
    """
    spark = files.sparkSession
    files = files.select(F.ifnull("path", F.lit("")).alias("path"), "content")
    if precedence is None:
        precedence = -F.regexp_replace("date", r"\D", "").cast("bigint")
    with publishing(spark, destination) as run, temporary_tables(spark) as store:
        responses = list_arc_records(files).filter(
            (F.col("record_type") == "response")
            & (F.col("payload_bytes") >= min_revisit_bytes)
        )
        revisits = store(_find_revisits(responses, precedence, store))
        agg_expr = F.collect_list(F.struct("offset", "record_id", "url", "date")).alias(
            "revisits"
        )
        revisits_by_file = revisits.groupBy("path").agg(agg_expr)
        revisits_by_file = (
            F.broadcast(revisits_by_file)
            if fits_broadcast(revisits)
            else revisits_by_file
        )
        convert_file = partial(
            _convert_arc_file, fs.qualify_path(spark, run.folder), gzip_level
        )
        return materialize(
            _flat_map_files(
                files.join(revisits_by_file, "path", "left"), convert_file, _CONVERTED
            )
        )


def _convert_arc_file(
    folder: str, gzip_level: int, path: str, content: bytes, revisits: list[Row] | None
) -> Iterator[Row]:
    originals = {revisit["offset"]: revisit for revisit in revisits or []}
    stem = (
        posixpath.basename(path).removesuffix(".gz").removesuffix(".arc").lstrip("._")
    )
    name = f"{stem}-{uuid.uuid5(uuid.NAMESPACE_URL, path).hex[-12:]}.warc.gz"
    counts = {"n_records": 0, "n_revisits": len(originals), "n_damaged": 0}
    with writing(f"{folder}/{name}") as stream:
        for record in read_arc(content):
            if isinstance(record, CorruptSpan):
                counts["n_damaged"] += 1
            else:
                converted = _to_warc_record(
                    path, name, record, originals.get(record.offset)
                )
                stream.write(encode_warc_member(*converted, gzip_level))
                counts["n_records"] += 1
    yield {"warc_path": f"{folder}/{name}", **counts}


def _find_revisits(
    responses: DataFrame, precedence: Column, store: Materializer
) -> DataFrame:
    """Return each duplicate response's path and offset, with its original's ID, URL and date."""
    capture = F.struct(
        precedence.alias("precedence"), "record_id", "url", "date"
    ).alias("capture")
    captures = store(responses.select("path", "offset", "payload_digest", capture))
    originals = store(
        captures.groupBy("payload_digest")
        .agg(F.max("capture").alias("original"), F.count("*").alias("n_captures"))
        .filter("n_captures > 1")
    )
    return (
        captures.join(originals, "payload_digest")
        .filter("capture.record_id != original.record_id")
        .select("path", "offset", "original.record_id", "original.url", "original.date")
    )


def _record_id(path: str, record: ArcRecord) -> str:
    name = f"{path} {record.offset} {record.url} {record.date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _to_warc_record(
    path: str, name: str, record: ArcRecord, original: Row | None
) -> tuple[Row, bytes]:
    """Convert an ARC record to the header fields and content block of a WARC record."""
    fields = {
        "WARC-Type": record.warc_type,
        "WARC-Record-ID": _record_id(path, record),
        "WARC-Date": record.date,
    }
    if record.warc_type == "warcinfo":
        origin = record.block.partition(b"\n")[0].strip().decode("latin-1")
        warcinfo = f"format: WARC File Format 1.1\r\ndescription: from {record.url} ({origin})\r\n"
        fields |= {"WARC-Filename": name, "Content-Type": "application/warc-fields"}
        return fields, warcinfo.encode()

    headers, payload = split_http(record.block)
    fields |= {
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": None if record.ip in ("-", "0.0.0.0") else record.ip,
        "WARC-Payload-Digest": digest(payload),
        "Content-Type": (
            "application/http;msgtype=response" if headers else record.media_type
        ),
    }
    if not original:
        return fields, record.block
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return fields, headers


def read_warc_records(files: DataFrame, include_payloads: bool = True) -> DataFrame:
    """Parse WARC files (``path, content``) into one row per record or corrupt span.

    Payload size and digest are computed from the payload bytes; revisit records only have their
    declared digest. ``problem`` describes corruption or a digest mismatch and is otherwise null.
    """

    def parse_file(_: str, content: bytes) -> Iterator[Row]:
        for record in read_warc(content):
            if isinstance(record, CorruptSpan):
                yield record._asdict()
                continue
            get_field = record.fields.get
            headers, payload = split_http(record.block)
            declared = get_field("warc-block-digest", "")
            digest_mismatch = declared.startswith("sha1:") and declared != digest(
                record.block
            )
            has_payload = get_field("warc-type") != "revisit"
            yield {
                "offset": record.offset,
                "record_id": get_field("warc-record-id"),
                "record_type": get_field("warc-type"),
                "url": get_field("warc-target-uri"),
                "date": get_field("warc-date"),
                "http_headers": headers.decode("latin-1"),
                "payload_bytes": len(payload) if has_payload else None,
                "payload_digest": (
                    digest(payload) if has_payload else get_field("warc-payload-digest")
                ),
                "refers_to": get_field("warc-refers-to"),
                "payload": payload if has_payload and include_payloads else None,
                "problem": "wrong block digest" if digest_mismatch else None,
            }

    return _flat_map_files(files.select("path", "content"), parse_file, _RECORDS)


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record a revisit refers to, or null.

    The records are materialized first so that the archives are read only once and adaptive query
    execution can split the skewed join partitions of heavily revisited records.
    """
    records = materialize(records.drop("original"))
    originals = records.filter("record_type != 'revisit'").select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    originals = materialize(originals.dropDuplicates(["refers_to"]))
    revisits = records.filter("refers_to IS NOT NULL").join(
        originals, "refers_to", "left"
    )
    return records.filter("refers_to IS NULL").unionByName(
        revisits, allowMissingColumns=True
    )


def _flat_map_files(
    files: DataFrame, process_file: Callable[..., Iterable[Row]], schema: str
) -> DataFrame:
    """Apply ``process_file`` to each file's columns and emit its rows in small batches."""
    column_names = StructType.fromDDL(schema).names

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, n_bytes = [], 0
        for batch in batches:
            for file in zip(*batch.columns):
                path, content, *extra_args = (value.as_py() for value in file)
                for row in process_file(path or "", content or b"", *extra_args):
                    buffer.append([path, *map(row.get, column_names[1:])])
                    n_bytes += _ROW_BYTES + len(row.get("payload") or b"")
                    if n_bytes >= SLICE_BYTES:
                        yield list(zip(*buffer))
                        buffer, n_bytes = [], 0
        if buffer:
            yield list(zip(*buffer))

    return map_batches(files, process_partition, schema)
