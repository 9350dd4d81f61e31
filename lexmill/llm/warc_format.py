"""Encode and parse web archive records (WARC 1.0 and 1.1), uncompressed or gzipped.

Each record is written as a separate gzip member that stores its length in the ``sl`` extra field,
as common crawlers do. A reader can then seek past an unwanted record without decompressing it.
"""

from __future__ import annotations

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header whose only option is an extra field with the compressed and uncompressed sizes.
_MEMBER_HEADER = "<4s6s6sII"
_HEADER_BYTES = struct.calcsize(_MEMBER_HEADER)
_WITH_EXTRA = b"\x1f\x8b\x08\x04"
_NO_TIME = b"\0\0\0\0\0\xff"
_SKIP_FIELD = b"\x0c\0sl\x08\0"

_MAX_HEADER_LINE = 2**24
_READ_AHEAD = 1024
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x1f\x7f]|\A | \Z")


class Record(NamedTuple):
    """A WARC record with headers keyed by lowercase name.

    ``read_block`` is only valid until the next record is read.
    """

    headers: dict[str, str]
    read_block: Callable[[], bytes]


def encode_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting null headers and percent-encoding unsafe header characters."""
    lines = [
        f"{name}: {_UNSAFE_IN_HEADER.sub(lambda match: f'%{ord(match[0]):02X}', value)}"
        for name, value in headers.items()
        if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return b"".join([header.encode(), block, b"\r\n\r\n"])


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member that stores its own length in the header."""
    body = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    size = _HEADER_BYTES + len(body) + len(trailer)
    header = struct.pack(
        _MEMBER_HEADER, _WITH_EXTRA, _NO_TIME, _SKIP_FIELD, size, len(record)
    )
    return b"".join([header, body, trailer])


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    line = b"\n"
    while line.isspace():
        line = stream.readline(_MAX_HEADER_LINE)
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"expected the start of a record, found {line[:40]!r}")
    headers, name = {}, ""
    while (
        text := stream.readline(_MAX_HEADER_LINE)
        .decode(errors="replace")
        .rstrip("\r\n")
    ):
        if text[0] in " \t" and name:
            headers[name] += " " + text.strip(" \t")
        else:
            name, _, value = text.partition(":")
            headers[name := name.lower()] = value.strip(" \t")
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record has no valid Content-Length")
    return headers


def _read_uncompressed_records(stream: BinaryIO) -> Iterator[Record]:
    while (headers := _read_headers(stream)) is not None:
        length = int(headers["content-length"])
        end = stream.tell() + length
        yield Record(headers, lambda length=length: _read_exactly(stream, length))
        if stream.tell() < end:
            stream.seek(end - 1)
            _read_exactly(stream, 1)


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    data = stream.read(length)
    if len(data) < length:
        raise ValueError("the file ends inside a record")
    return data


class _GzipMemberReader(io.RawIOBase):
    """Reader that lazily decompresses the gzip member at the current stream position."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._zlib = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self._zlib.eof:
            compressed = self._zlib.unconsumed_tail or self._stream.read(len(buffer))
            data = self._zlib.decompress(compressed, len(buffer))
            if not data and not compressed:
                raise ValueError("the file ends inside a record")
        buffer[: len(data)] = data
        return len(data)


def _read_gzip_record(stream: BinaryIO) -> Record:
    reader = io.BufferedReader(_GzipMemberReader(stream), _READ_AHEAD)
    headers = _read_headers(reader)
    if headers is None:
        raise ValueError("a gzip member holds no record")

    def read_block() -> bytes:
        block = _read_exactly(reader, int(headers["content-length"]))
        # Read to the end of the member to verify its checksum.
        reader.read()
        return block

    return Record(headers, read_block)


def _parse_member_size(header: bytes) -> int | None:
    if len(header) == _HEADER_BYTES:
        flags, _, field, size, _ = struct.unpack(_MEMBER_HEADER, header)
        if (flags, field) == (_WITH_EXTRA, _SKIP_FIELD) and size > _HEADER_BYTES:
            return size
    return None


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable file, reading each block only on demand.

    Gzip members without a stored length must be decompressed to find their end.
    """
    position = 0
    while header := stream.read(_HEADER_BYTES):
        stream.seek(position)
        size = _parse_member_size(header)
        if size is None:
            if header.startswith(_GZIP_MAGIC):
                stream = gzip.GzipFile("", "rb", fileobj=stream)
            yield from _read_uncompressed_records(stream)
            return
        yield _read_gzip_record(stream)
        position += size
        stream.seek(position - 1)
        _read_exactly(stream, 1)


def extract_payload(headers: Mapping[str, str], block: bytes) -> bytes:
    """Return a block's payload, stripping the headers and chunked encoding of an HTTP message."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return block
    sep = re.search(rb"\r?\n\r?\n", block)
    http_header, body = (
        (block[: sep.start()], block[sep.end() :]) if sep else (block, b"")
    )
    return (
        _decode_chunked(body)
        if re.search(rb"(?im)^transfer-encoding:.*chunked", http_header)
        else body
    )


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, or return it unchanged if it is not validly chunked.

    Some crawlers decode the body but keep the ``Transfer-Encoding`` header.
    """
    chunks, position = [], 0
    size_pattern = re.compile(rb"(?:\r\n)?([0-9a-fA-F]{1,8})(?:;[^\r\n]*)?\r\n")
    while match := size_pattern.match(body, position):
        position = match.end() + int(match[1], 16)
        if position == match.end():
            return b"".join(chunks)
        chunks.append(body[match.end() : position])
    return body
