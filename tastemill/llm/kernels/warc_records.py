"""Streaming WARC (ISO 28500) reader and writer. Only one payload chunk is held in memory."""

import gzip
import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from itertools import count
from typing import BinaryIO, NamedTuple

VERSION = b"WARC/1.1"
CRLF = b"\r\n"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_LEVEL = 3
MAX_HEADER_BYTES = 2**20


class Chunk(NamedTuple):
    """A chunk of a record's payload. The first and last chunks also carry the record's headers."""

    record_id: str
    chunk_number: int
    is_last: bool
    data: bytes
    headers: list[tuple[str, str]] | None
    http_head: bytes | None


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple[Chunk, int, str]]:
    """Yield each chunk of a plain or gzipped WARC with its payload's running length and digest."""
    if stream.peek(2).startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    while line := stream.readline(MAX_HEADER_BYTES):
        if line.startswith(b"WARC/"):
            yield from _read_record(stream, chunk_bytes)
        elif line.strip():
            raise ValueError(f"expected a record, but found {line[:40]!r}")


def _read_record(
    stream: BinaryIO, chunk_bytes: int
) -> Iterator[tuple[Chunk, int, str]]:
    headers = _parse_fields(_read_header_block(stream, MAX_HEADER_BYTES))
    fields = {name.lower(): value for name, value in headers}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no length")
    record_id = fields.get("warc-record-id")
    content_length = int(fields["content-length"])
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http_head = (
        _read_header_block(stream, min(content_length, MAX_HEADER_BYTES))
        if is_http
        else b""
    )
    payload_length = content_length - len(http_head)
    bytes_read = 0
    digest = hashlib.sha1()
    for chunk_number in count():
        read_size = min(chunk_bytes, payload_length - bytes_read)
        if len(data := stream.read(read_size)) < read_size:
            raise EOFError(f"record {record_id} is cut off")
        bytes_read += read_size
        digest.update(data)
        chunk_headers = (
            (headers, http_head)
            if chunk_number == 0 or bytes_read == payload_length
            else (None, None)
        )
        yield Chunk(
            record_id, chunk_number, bytes_read == payload_length, data, *chunk_headers
        ), bytes_read, _base32(digest)
        if bytes_read == payload_length:
            return


def _read_header_block(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first empty line, consuming at most ``max_bytes`` bytes."""
    header_block = bytearray()
    while line := stream.readline(max_bytes - len(header_block)):
        header_block += line
        if line in (CRLF, b"\n"):
            break
    return bytes(header_block)


def _parse_fields(header_block: bytes) -> list[tuple[str, str]]:
    fields = []
    for line in header_block.decode(errors="replace").split("\n"):
        if fields and line.startswith((" ", "\t")):
            name, value = fields.pop()
            fields.append((name, f"{value} {line.strip()}"))
        elif ":" in line:
            name, value = line.split(":", 1)
            fields.append((name.strip(), value.strip()))
    return fields


def _base32(digest) -> str:
    return b32encode(digest.digest()).decode()


def write_chunks(stream: BinaryIO, chunks: Iterable[Chunk]) -> int:
    """Write ordered chunks as WARC records, one gzip member each, and return the record count."""
    record_count, expected_next = 0, None
    for chunk in chunks:
        if (chunk.record_id, chunk.chunk_number) != (
            expected_next or (chunk.record_id, 0)
        ):
            raise ValueError(
                f"a chunk is missing before {chunk.record_id} {chunk.chunk_number}"
            )
        if chunk.chunk_number == 0:
            compressor = zlib.compressobj(GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS)
            header_lines = [
                f"{name}: {value}".encode() for name, value in chunk.headers
            ]
            stream.write(
                compressor.compress(
                    CRLF.join([VERSION, *header_lines, b"", chunk.http_head])
                )
            )
            content_length = {name.lower(): value for name, value in chunk.headers}[
                "content-length"
            ]
            remaining = int(content_length) - len(chunk.http_head)
        stream.write(compressor.compress(chunk.data))
        remaining -= len(chunk.data)
        expected_next = (
            None if chunk.is_last else (chunk.record_id, chunk.chunk_number + 1)
        )
        if chunk.is_last:
            if remaining:
                raise ValueError(
                    f"record {chunk.record_id} does not have the length it declares"
                )
            stream.write(compressor.compress(2 * CRLF) + compressor.flush())
            record_count += 1
    if expected_next:
        raise ValueError(f"the last chunk of {expected_next[0]} is missing")
    return record_count
