"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator, Mapping
from typing import Any
from urllib.parse import quote

RESPONSE = "response"
REVISIT = "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension header field that stores the page id.
PAGE_ID = "WARC-Page-ID"
BLANK_LINE = b"\r\n\r\n"

_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="


class DamagedArchiveError(ValueError):
    """Raised when a record is truncated, is malformed or does not match its digest."""


def encode_base32(sha1: bytes) -> str:
    """Base32-encode a digest for a WARC header, without the algorithm prefix."""
    return base64.b32encode(sha1).decode()


def build_record(
    capture: Mapping[str, Any],
    payload: bytes,
    original: Mapping[str, Any] | None,
    date: str,
) -> bytes:
    """Serialize a response record, or a revisit with only HTTP headers if ``original`` is given.

    ``capture`` must contain ``key``, ``page_id``, ``url``, ``sha1`` and ``bytes``.
    """
    block = _HTTP_HEAD % capture["bytes"] + BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(capture),
        "WARC-Date": date,
        "WARC-Target-URI": _uri(capture),
        PAGE_ID: capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{encode_base32(capture['sha1'])}",
        "WARC-Block-Digest": f"sha1:{encode_base32(hashlib.sha1(block).digest())}",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original),
            "WARC-Refers-To-Target-URI": _uri(original),
            "WARC-Refers-To-Date": date,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE


def parse_records(chunks: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (lowercase names) and content block from a byte stream."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        while (header_end := buffer.find(BLANK_LINE)) >= 0:
            fields = _parse_fields(buffer[:header_end])
            start = header_end + len(BLANK_LINE)
            stop = start + int(fields["content-length"])
            if len(buffer) < stop + len(BLANK_LINE):
                break
            if not buffer.startswith(BLANK_LINE, stop):
                raise DamagedArchiveError(
                    f"{fields.get('warc-record-id')} has a wrong length"
                )
            yield fields, bytes(buffer[start:stop])
            del buffer[: stop + len(BLANK_LINE)]
    if buffer:
        raise DamagedArchiveError("the last record is cut short")


def record_to_row(fields: Mapping[str, str], block: bytes) -> dict[str, Any]:
    """Convert a response or revisit record to a row, verifying the payload digest for responses."""
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    digest = declared_digest.upper() if algorithm.lower() == "sha1" else None
    payload = None
    if fields["warc-type"] == RESPONSE:
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = block.partition(BLANK_LINE)[2] if is_http else block
        actual_digest = encode_base32(hashlib.sha1(payload).digest())
        if digest not in (None, actual_digest):
            raise DamagedArchiveError(
                f"{fields.get('warc-record-id')} does not match its digest"
            )
        digest = actual_digest
    page_id = fields.get(PAGE_ID.lower())
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "page_id": page_id and int(page_id),
        "url": fields.get("warc-target-uri"),
        "payload_digest": digest,
        "payload_bytes": None if payload is None else len(payload),
        "payload": payload,
    }


def _parse_fields(header: bytes) -> dict[str, str]:
    version, *lines = header.decode(errors="replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    fields = {name.strip().lower(): value.strip() for name, _, value in pairs}
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise DamagedArchiveError(f"not the start of a record: {bytes(header[:60])!r}")
    return fields


def _record_id(capture: Mapping[str, Any]) -> str:
    return f"<{uuid.UUID(bytes=capture['key'], version=3).urn}>"


def _uri(capture: Mapping[str, Any]) -> str:
    return quote(capture["url"] or "about:blank", safe=_URI_PUNCTUATION)
