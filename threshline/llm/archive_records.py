"""Record-level I/O for web archives: an ARC (v1 and v2) reader and a WARC reader and writer."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from datetime import datetime
from typing import BinaryIO, NamedTuple, TypeVar
from urllib.parse import quote

_MAX_LINE_BYTES = 2**20
_READ_BYTES = 2**24
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 31
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="

# ARC header line patterns by version. Old crawlers left unescaped spaces in URLs and media types.
_ARC_START = (
    rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{14}|\d{12}) (?P<media_type>.{0,255})"
)
_ARC_END = rb" (?P<length>\d{1,15})\r?\n"
_ARC_HEADERS = {
    b"2": re.compile(_ARC_START + rb" (?:\d{1,3}|-) \S+ \S+ \d+ \S+" + _ARC_END),
    b"1": re.compile(_ARC_START + _ARC_END),
}
_VERSION_BLOCK = b"filedesc:"
_HTTP_HEADER_TERMINATOR = re.compile(rb"\n\r?\n")

Record = TypeVar("Record")


class CorruptSpan(NamedTuple):
    """A byte range that cannot be parsed as a record. Offsets are in uncompressed bytes."""

    offset: int
    problem: str


class ArcRecord(NamedTuple):
    """A capture or the version block of an ARC file. The date is in WARC format."""

    offset: int
    url: str
    ip: str
    date: str
    media_type: str
    block: bytes

    @property
    def warc_type(self) -> str:
        """The equivalent WARC record type."""
        if self.url.startswith(_VERSION_BLOCK.decode()):
            return "warcinfo"
        is_response = self.block.startswith(b"HTTP/") or self.url.startswith("dns:")
        return "response" if is_response else "resource"


class WarcRecord(NamedTuple):
    """A WARC record with lowercased header field names."""

    offset: int
    fields: dict[str, str]
    block: bytes


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest with the ``sha1:`` prefix used by WARC."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the trailing blank line) and payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    blank_line = _HTTP_HEADER_TERMINATOR.search(block)
    end = blank_line.end() if blank_line else len(block)
    return block[:end], block[end:]


def read_arc(content: bytes) -> Iterator[ArcRecord | CorruptSpan]:
    """Read a plain or gzipped ARC file, resuming at the next header after a corrupt span."""
    return _read_records(content, _parse_arc_records)


def read_warc(content: bytes) -> Iterator[WarcRecord | CorruptSpan]:
    """Read a plain or gzipped WARC file, resuming at the next header after a corrupt span."""
    return _read_records(content, _parse_warc_records)


def encode_warc_member(
    fields: Mapping[str, str | None], block: bytes, gzip_level: int
) -> bytes:
    """Encode a WARC 1.1 record as a separate gzip member so that readers can seek to it."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in all_fields.items() if value
    )
    record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)
    compressor = zlib.compressobj(gzip_level, wbits=_GZIP_WINDOW)
    return compressor.compress(record) + compressor.flush()


def _read_records(
    content: bytes, parse_records: Callable[[BinaryIO], Iterator[Record | CorruptSpan]]
) -> Iterator[Record | CorruptSpan]:
    """Yield a file's records, reporting consecutive parse errors as one corrupt span."""
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    in_corrupt_span = False
    try:
        for record in parse_records(stream):
            if not (in_corrupt_span and isinstance(record, CorruptSpan)):
                yield record
            in_corrupt_span = isinstance(record, CorruptSpan)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield CorruptSpan(stream.tell(), "broken compression")


def _iter_nonblank_lines(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.isspace():
            yield stream.tell() - len(line), line


def _read_block(stream: BinaryIO, length: int, separator: bytes) -> bytes | None:
    """Read ``length`` bytes followed by the separator or EOF; otherwise rewind and return None."""
    start = stream.tell()
    block = b""
    while len(block) < length and (
        chunk := stream.read(min(length - len(block), _READ_BYTES))
    ):
        block += chunk
    if len(block) == length and stream.read(len(separator)) in (separator, b""):
        return block
    stream.seek(start)
    return None


def _to_warc_date(digits: bytes) -> str | None:
    parts = [
        int(digits[:4]),
        *(int(digits[i : i + 2]) for i in range(4, len(digits), 2)),
    ]
    try:
        return datetime(*parts).isoformat() + "Z"
    except ValueError:
        return None


def _parse_arc_records(stream: BinaryIO) -> Iterator[ArcRecord | CorruptSpan]:
    header_re = None
    for offset, line in _iter_nonblank_lines(stream):
        is_version_block = line.startswith(_VERSION_BLOCK)
        patterns = (
            [header_re] if header_re and not is_version_block else _ARC_HEADERS.values()
        )
        header = next(
            filter(None, (pattern.fullmatch(line) for pattern in patterns)), None
        )
        if not header or not (date := _to_warc_date(header["date"])):
            yield CorruptSpan(offset, "not a header line")
            continue
        # ARC writers differ on whether the version block's length includes its blank line.
        block = _read_block(
            stream, int(header["length"]), b"" if is_version_block else b"\n"
        )
        if block is None:
            yield CorruptSpan(offset, "wrong declared length")
            continue
        if is_version_block:
            header_re = _ARC_HEADERS.get(block.partition(b" ")[0])
        url, ip = (quote(header[name], _URL_PUNCTUATION) for name in ("url", "ip"))
        yield ArcRecord(
            offset, url, ip, date, quote(header["media_type"], ' /;=+"'), block
        )


def _parse_warc_records(stream: BinaryIO) -> Iterator[WarcRecord | CorruptSpan]:
    for offset, line in _iter_nonblank_lines(stream):
        if not line.startswith(b"WARC/"):
            yield CorruptSpan(offset, "not a header line")
            continue
        fields = {}
        while field := stream.readline().rstrip():
            name, _, value = field.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        length = fields.get("content-length", "")
        block = (
            _read_block(stream, int(length), b"\r\n\r\n")
            if length.isdecimal()
            else None
        )
        if block is None:
            yield CorruptSpan(offset, "wrong declared length")
        else:
            yield WarcRecord(offset, fields, block)
