"""Encoding and parsing of WARC 1.1 records (ISO 28500), with one gzip member per record."""

import gzip
import hashlib
import json
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


def compute_digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def record_id(name: bytes, occurrence: int = 0) -> str:
    """Return a deterministic record ID derived from the name and occurrence index."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{name.hex()}/{occurrence}').urn}>"


def escape_target_uri(url: str | None) -> str:
    """Percent-encode the characters of a URL that are not allowed in a header."""
    return quote(url, string.punctuation) if url else "about:blank"


def _encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    all_headers = {
        **headers,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        f"{name}: {value}" for name, value in all_headers.items() if value is not None
    )
    return gzip.compress(
        _VERSION + header_text.encode() + _BLANK_LINE + block + _BLANK_LINE, 6, mtime=0
    )


def encode_warcinfo_record(name: str, date: str) -> bytes:
    """Encode the warcinfo record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(name.encode()),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _encode_record(
        headers, b"software: stitchwork\r\nformat: WARC File Format 1.1\r\n"
    )


def encode_page_record(
    record_id: str,
    date: str,
    page: Mapping[str, object],
    original: tuple[str, str | None] | None,
) -> bytes:
    """Encode a response record, or a revisit record if ``original`` (record ID, URL) is given.

    Two extension headers make the round trip lossless: ``Page-ID`` stores the page ID, and
    ``Page-URL`` stores the raw URL if escaping changed it.
    """
    url, payload = page["url"], page["payload"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": escape_target_uri(url),
        "WARC-Payload-Digest": compute_digest(payload),
        "Page-ID": page["page_id"],
        "Page-URL": None if url == escape_target_uri(url) else json.dumps(url),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = original[0]
        headers["WARC-Refers-To-Target-URI"] = escape_target_uri(original[1])
        headers["WARC-Refers-To-Date"] = date
    body = b"" if original else payload
    return _encode_record(
        headers, _HTTP_HEADER_TEMPLATE % len(payload) + _BLANK_LINE + body
    )


def read_page_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records of a decompressed file, raising on corrupt records."""
    while version := stream.readline():
        if version != _VERSION:
            raise ValueError("a record does not begin as WARC 1.1")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if (
            compute_digest(block) != headers["WARC-Block-Digest"]
            or stream.read(4) != _BLANK_LINE
        ):
            raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
        if headers["WARC-Type"] != "warcinfo":
            is_escaped = "Page-URL" in headers
            yield {
                "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
                "url": (
                    json.loads(headers["Page-URL"])
                    if is_escaped
                    else headers["WARC-Target-URI"]
                ),
                "record_type": headers["WARC-Type"],
                "record_id": headers["WARC-Record-ID"],
                "original_id": headers.get("WARC-Refers-To"),
                "payload": block.partition(_BLANK_LINE)[2],
            }
