"""WARC record framing (ISO 28500): a version line, header fields, a content block and two CRLFs."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
_MAX_LINE_BYTES = 2**20


def payload_digest(payload: bytes) -> str:
    """Return the payload's base32-encoded SHA-1 digest, the usual format in web archives."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, adding its ``Content-Length``. ``fields`` must not contain line breaks."""
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its block from a plain or gzip stream.

    Only one record is held in memory at a time. Raises ``ValueError`` for a malformed or truncated record.
    """
    stream = io.BufferedReader(stream)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while version := stream.readline(_MAX_LINE_BYTES):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {version[:40]!r}")
        fields = _parse_fields(stream)
        length = fields.get("content-length", [""])[0]
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError("a record is cut off or does not state its length")
        yield fields, block


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its raw head and body."""
    head, separator, body = block.partition(b"\r\n\r\n")
    if not separator or b"\n\n" in head:
        head, _, body = block.partition(b"\n\n")
    return head.decode("latin-1"), body


def _parse_fields(stream: BinaryIO) -> dict[str, list[str]]:
    fields, values = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and values:
            values[-1] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            values = fields.setdefault(name.lower(), [])
            values.append(value.strip())
    return fields
