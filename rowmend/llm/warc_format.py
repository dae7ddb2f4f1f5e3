"""Streaming reader and writer for WARC 1.1 records (ISO 28500), processed one chunk at a time."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow.fs

VERSION_LINE = b"WARC/1.1\r\n"
RECORD_END = b"\r\n\r\n"
MAX_HEADER_BYTES = 64 * 2**20

_GZIP_MAGIC = b"\x1f\x8b"
_BUFFER_BYTES = 2**20


class DamagedArchiveError(ValueError):
    """Raised when an archive is truncated or is not a valid WARC file."""


class RecordHead(NamedTuple):
    """Record metadata without the payload. ``http_head`` is empty unless the record contains an HTTP message."""

    headers: dict[str, str]
    http_head: bytes
    payload_bytes: int


def resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified Hadoop path, which is not percent-encoded."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@")
    )


class ArchiveWriter:
    """Writes each record as a separate gzip member, so a reader can seek to any record."""

    def __init__(self, path: str, level: int):
        fs, fs_path = resolve_filesystem(path)
        self._stream = fs.open_output_stream(
            fs_path, compression=None, buffer_size=_BUFFER_BYTES
        )
        self._level = level
        self.path, self.records, self.size = path, 0, 0

    def begin(self, record: RecordHead) -> None:
        """Start a record and write its headers, percent-encoding control characters to prevent header injection."""
        lines = [
            f"{name}: {value}"
            for name, value in record.headers.items()
            if name.lower() != "content-length"
        ]
        lines = [
            re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), line)
            for line in lines
        ]
        header_block = "\r\n".join(
            [
                *lines,
                f"Content-Length: {len(record.http_head) + record.payload_bytes}",
                "",
                "",
            ]
        )
        self._member = zlib.compressobj(self._level, wbits=zlib.MAX_WBITS | 16)
        self._put(
            self._member.compress(
                VERSION_LINE + header_block.encode() + record.http_head
            )
        )
        self.missing = record.payload_bytes

    def write(self, data: bytes) -> None:
        self._put(self._member.compress(data))
        self.missing -= len(data)

    def end(self) -> None:
        if self.missing:
            raise DamagedArchiveError(
                "the chunks of a record do not add up to its length"
            )
        self._put(self._member.compress(RECORD_END) + self._member.flush())
        self.records += 1

    def close(self) -> None:
        self._stream.close()

    def _put(self, compressed: bytes) -> None:
        self._stream.write(compressed)
        self.size += len(compressed)


def read_records(
    path: str, chunk_bytes: int
) -> Iterator[tuple[RecordHead, Iterator[bytes]]]:
    """Yield each record of a plain or gzipped file with an iterator over its payload chunks.

    An empty payload yields one empty chunk. A record's chunks must be consumed before reading the next record.
    """
    fs, fs_path = resolve_filesystem(path)
    with io.BufferedReader(
        fs.open_input_stream(fs_path, compression=None), _BUFFER_BYTES
    ) as raw_stream:
        stream = (
            gzip.GzipFile(fileobj=raw_stream)
            if raw_stream.peek(2).startswith(_GZIP_MAGIC)
            else raw_stream
        )
        while (headers := _read_headers(stream, path)) is not None:
            length = header(headers, "Content-Length") or ""
            if not length.isdecimal():
                raise DamagedArchiveError(f"a record in {path} has no length")
            is_http = (header(headers, "Content-Type") or "").startswith(
                "application/http"
            )
            http_head = _read_http_head(stream, int(length)) if is_http else b""
            record = RecordHead(headers, http_head, int(length) - len(http_head))
            yield record, _read_payload(stream, record.payload_bytes, chunk_bytes, path)


def header(headers: Mapping[str, str], name: str) -> str | None:
    """Return a header's value, matching its name case-insensitively."""
    return headers.get(name) or next(
        (value for key, value in headers.items() if key.lower() == name.lower()), None
    )


def _read_headers(stream: BinaryIO, path: str) -> dict[str, str] | None:
    """Parse the next record's headers, joining folded lines and repeated headers. Return None at EOF."""
    while (line := stream.readline(len(VERSION_LINE) + 1)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise DamagedArchiveError(f"{path} holds something other than a WARC record")
    headers = {}
    name = ""
    remaining_bytes = MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) not in (b"\r\n", b"\n"):
        remaining_bytes -= len(line)
        if not line.endswith(b"\n"):
            raise DamagedArchiveError(f"the headers of a record in {path} do not end")
        text = line.decode(errors="replace").rstrip("\r\n")
        if name and text.startswith((" ", "\t")):
            headers[name] += " " + text.strip(" \t")
        else:
            name, _, value = (part.strip(" \t") for part in text.partition(":"))
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _read_http_head(stream: BinaryIO, block_bytes: int) -> bytes:
    """Read a block's HTTP start line and headers, up to and including the first blank line."""
    head = bytearray()
    while line := stream.readline(min(block_bytes, MAX_HEADER_BYTES) - len(head)):
        head += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(head)


def _read_payload(
    stream: BinaryIO, length: int, chunk_bytes: int, path: str
) -> Iterator[bytes]:
    for start in range(0, max(length, 1), chunk_bytes):
        expected_bytes = min(chunk_bytes, length - start)
        if len(data := stream.read(expected_bytes)) < expected_bytes:
            raise DamagedArchiveError(f"a record in {path} is cut off")
        yield data
