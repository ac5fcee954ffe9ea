"""Serialization and parsing of WARC 1.1 records, each compressed as a separate gzip member."""

from __future__ import annotations

import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

VERSION_LINE = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
PAGE_ID = "X-Page-ID"
REFERS_TO_PAGE_ID = "X-Refers-To-Page-ID"


def digest(content: bytes) -> str:
    """Return the SHA-256 digest in the ``algorithm:value`` format used by WARC headers."""
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def record_id(name: str) -> str:
    """Return a deterministic record id derived from ``name``."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def target_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a header. The field is mandatory, so a missing URL becomes ``about:blank``."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def build_http_header(payload_bytes: int) -> bytes:
    """Build the HTTP status line and headers for a payload of the given size."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def build_gzip_member(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Build a compressed record, adding its content length and block digest. Headers set to ``None`` are omitted."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header_bytes = "\r\n".join(
        f"{name}: {value}" for name, value in all_headers.items() if value is not None
    ).encode()
    return gzip.compress(
        b"".join((VERSION_LINE, header_bytes, BLANK_LINE, block, BLANK_LINE)),
        level,
        mtime=0,
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and block from a decompressed ``stream``. Corrupt records raise ``ValueError``."""
    while first_line := stream.readline():
        if first_line != VERSION_LINE:
            raise ValueError(f"expected a WARC record but found {first_line[:40]!r}")
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        headers = parse_fields(lines)
        block = stream.read(int(headers.get("Content-Length", 0)))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE or digest(block) != headers.get(
            "WARC-Block-Digest"
        ):
            raise ValueError(f"the record {headers.get('WARC-Record-ID')} is damaged")
        yield headers, block


def parse_fields(lines: list[bytes]) -> dict[str, str]:
    """Parse ``Name: value`` lines into a dict."""
    return {
        name: value.strip()
        for name, _, value in (line.decode().partition(":") for line in lines)
    }
