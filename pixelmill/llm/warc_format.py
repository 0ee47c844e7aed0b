"""Serialise and parse WARC 1.1 records (ISO 28500), each an independently readable gzip member."""

import base64
import hashlib
import re
import zlib
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
# Standard profile URI for revisits whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"
GZIP_WINDOW = 31
GZIP_LEVEL = 3

_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


class Record(NamedTuple):
    """An archived page. A revisit omits ``payload`` and stores only its size and digest."""

    page_id: int | None
    url: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def build_record(
    page_id: int | None, url: str | None, payload: bytes, refers_to: int | None
) -> Record:
    """Build a response record, or a revisit if ``refers_to`` is set, with a header-safe URL."""
    target_uri = _UNSAFE_IN_HEADER.sub(
        lambda match: quote(match[0]), url or PLACEHOLDER_URL
    )
    record_type, body = (RESPONSE, payload) if refers_to is None else (REVISIT, None)
    digest = hashlib.sha1(payload).hexdigest()
    return Record(
        page_id, target_uri, record_type, refers_to, len(payload), digest, body
    )


def serialise(record: Record, date: str) -> bytes:
    """Serialise a record as a gzip member."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (record.payload or b"")
    digest = base64.b32encode(bytes.fromhex(record.payload_digest)).decode()
    warc_headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _format_record_id(record.page_id, record.payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": record.url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if record.record_type == REVISIT:
        warc_headers["WARC-Profile"] = REVISIT_PROFILE
        warc_headers["WARC-Refers-To"] = _format_record_id(
            record.refers_to, record.payload_digest
        )
    return zlib.compress(
        _encode_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE,
        GZIP_LEVEL,
        GZIP_WINDOW,
    )


def parse_record(member: bytes) -> Record:
    """Parse a record from a gzip member, raising on a checksum, length or digest mismatch."""
    warc_headers, body = _split_headers(zlib.decompress(member, GZIP_WINDOW))
    block_bytes = int(warc_headers["Content-Length"])
    http_headers, payload = _split_headers(body[:block_bytes])
    record_type = warc_headers["WARC-Type"]
    payload_bytes = int(http_headers["Content-Length"])
    digest = base64.b32decode(
        warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    ).hex()
    actual = (len(payload), hashlib.sha1(payload).hexdigest())
    is_payload_valid = record_type == REVISIT or actual == (payload_bytes, digest)
    if body[block_bytes:] != _BLANK_LINE or not is_payload_valid:
        raise ValueError(
            f"record {warc_headers['WARC-Record-ID']} does not match its header"
        )
    return Record(
        _parse_page_id(warc_headers["WARC-Record-ID"]),
        warc_headers["WARC-Target-URI"],
        record_type,
        (
            _parse_page_id(warc_headers["WARC-Refers-To"])
            if record_type == REVISIT
            else None
        ),
        payload_bytes,
        digest,
        payload if record_type == RESPONSE else None,
    )


def _encode_headers(start_line, headers):
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _split_headers(content):
    header_bytes, _, body = content.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]),
        body,
    )


def _format_record_id(page_id, digest):
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def _parse_page_id(record_id):
    raw_page_id = record_id.split(":")[2]
    return int(raw_page_id) if raw_page_id else None
