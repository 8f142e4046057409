"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MAX_LINE_BYTES = 1 << 24
BYTES_PER_READ = 1 << 22

_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the convention for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _fields(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse header lines into a dict keyed by lowercase name, unfolding continuation lines."""
    fields, name = {}, ""
    for line in (raw_line.decode(errors="replace") for raw_line in lines):
        if line[:1] in (" ", "\t") and name:
            fields[name] += f" {line.strip()}"
        else:
            raw_name, _, value = line.partition(":")
            fields[name := raw_name.strip().lower()] = value.strip()
    return fields


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return CRLF.join([header.encode(), b"", block, b"", b""])


def parse_number(value: str) -> int:
    """Parse an integer header value. Raises ValueError if it is invalid or overflows 64 bits."""
    number = int(value)
    if not -(1 << 63) <= number < 1 << 63:
        raise ValueError("a number is out of range")
    return number


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read a block in chunks, so a corrupt length cannot allocate more than the file's size."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, BYTES_PER_READ))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise ValueError("a record does not have its stated length")
    return b"".join(chunks)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and block of each record. Raises ValueError on corrupt input."""
    while version_line := stream.readline(MAX_LINE_BYTES):
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        fields = _fields(
            iter(lambda: stream.readline(MAX_LINE_BYTES).rstrip(CRLF), b"")
        )
        yield fields, _read_block(
            stream, parse_number(fields.get("content-length", ""))
        )


def build_http_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build an HTML response with chunked transfer encoding; headers only if payload is None."""
    lines = [
        b"HTTP/1.1 200 OK",
        b"Content-Type: text/html; charset=utf-8",
        b"Transfer-Encoding: chunked",
        b"",
    ]
    if payload is not None:
        for offset in range(0, len(payload), chunk_bytes):
            chunk = payload[offset : offset + chunk_bytes]
            lines += b"%x" % len(chunk), chunk
        lines += b"0", b""
    return CRLF.join([*lines, b""])


def http_payload(response: bytes) -> bytes:
    """Return the body with chunked transfer encoding removed. Raises ValueError if malformed.

    Chunk extensions and trailers are skipped. Content encoding is part of the payload and is kept.
    """
    header, _, body = response.partition(CRLF + CRLF)
    if (
        not _fields(header.split(CRLF)[1:])
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    ):
        return body
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEADER.match(body, offset):
        end = chunk_header.end() + int(chunk_header[1], 16)
        if end == chunk_header.end():
            return b"".join(chunks)
        if body[end : end + 2] != CRLF:
            break
        chunks.append(body[chunk_header.end() : end])
        offset = end + 2
    raise ValueError("the chunked framing is broken")
