"""Parse and serialize WARC records (ISO 28500): version line, named fields, block and two CRLFs."""

import base64
import hashlib
import re
from collections.abc import Mapping
from typing import NamedTuple

RESPONSE, REVISIT = "response", "revisit"
# Header field that stores an archived page's id.
PAGE_ID_FIELD = "Page-ID"

# Requirements from the WARC standard, for all records and per record type.
SUPPORTED_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
REQUIRED_BY_TYPE = {
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
    "conversion": ("warc-target-uri",),
    "continuation": ("warc-target-uri",),
}
FIELD_FORMATS = {
    "content-length": re.compile(r"[0-9]{1,18}"),
    "warc-record-id": re.compile(r"<[A-Za-z][^\s:<>]*:[^\s<>]+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"),
}

_BLANK_LINE = b"\r\n\r\n"
_LINE_FOLDING_PATTERN = re.compile(r"\r\n[ \t]+")
_FIELD_NAME_PATTERN = re.compile(r"[\w!#$%&'*+.^`|~-]+")


class InvalidRecordError(Exception):
    """Raised when a record violates the WARC format."""


class Record(NamedTuple):
    """A record's fields, keyed by lowercase name, and its block with any HTTP header removed."""

    fields: dict[str, str]
    payload: bytes


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest in the conventional WARC form, `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(digest).decode()


def serialize(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the block's digest and length to the given fields."""
    digest = format_sha1_digest(hashlib.sha1(block).digest())
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse(content: bytes) -> Record:
    """Parse bytes containing exactly one record, validating its fields, length and digests."""
    header, _, body = content.partition(_BLANK_LINE)
    version, _, lines = header.partition(b"\r\n")
    if version not in SUPPORTED_VERSIONS:
        raise InvalidRecordError("the record does not start with a known WARC version")
    fields = _parse_fields(lines.decode(errors="replace"))

    length = int(fields["content-length"])
    if body[length:] != _BLANK_LINE:
        raise InvalidRecordError(
            f"content-length is {length}, but the record does not end there"
        )
    block = payload = body[:length]
    _check_digest(fields, "warc-block-digest", block)

    http_header = b""
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    is_partial = fields.keys() & {"warc-truncated", "warc-segment-number"}
    # Crawlers disagree on whether the digest of a chunked payload includes the chunk framing.
    is_chunked = b"\r\ntransfer-encoding:" in http_header.lower()
    if fields["warc-type"] != REVISIT and not is_partial and not is_chunked:
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(fields, payload)


def _parse_fields(lines: str) -> dict[str, str]:
    fields: dict[str, str] = {}
    for line in _LINE_FOLDING_PATTERN.sub(" ", lines).split("\r\n"):
        name, colon, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        if not colon or not _FIELD_NAME_PATTERN.fullmatch(name):
            raise InvalidRecordError("a header line is not a named field")
        if name in fields and name in REQUIRED_FIELDS:
            raise InvalidRecordError(f"{name} is given twice")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    for name in (*REQUIRED_FIELDS, *REQUIRED_BY_TYPE.get(fields.get("warc-type"), ())):
        if not fields.get(name):
            raise InvalidRecordError(f"{name} is missing")
    for name, pattern in FIELD_FORMATS.items():
        if not pattern.fullmatch(fields[name]):
            raise InvalidRecordError(f"{name} is malformed")
    return fields


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
        if expected.rstrip("=") not in (digest.hex(), base32_digest):
            raise InvalidRecordError(f"{name} does not match the content")
