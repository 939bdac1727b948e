"""Serialization and parsing of individual WARC records (ISO 28500)."""

import base64
import hashlib
import re
import string
from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import quote

VERSION_PREFIX = b"WARC/1."
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n|\Z")
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f<>]")
# Length of the hex-encoded digest for each hash algorithm.
_HEX_DIGEST_LENGTHS = {"md5": 32, "sha1": 40, "sha256": 64, "sha512": 128}


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [VERSION_PREFIX, b"1", lines.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def parse_records(chunks: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (keyed by lowercase name) and block of each record in a byte stream.

    Blocks are delimited by Content-Length, regardless of their content. Only one record is
    buffered at a time.
    """
    buffer = bytearray()
    fields = None
    start = 0
    stop = 0
    for chunk in chunks:
        buffer += chunk
        while fields or _BLANK_LINE in buffer:
            if not fields:
                start = buffer.index(_BLANK_LINE) + len(_BLANK_LINE)
                fields = _fields(bytes(buffer[:start]))
                stop = start + int(fields["content-length"])
            if len(buffer) < stop + len(_BLANK_LINE):
                break
            if not buffer.startswith(_BLANK_LINE, stop):
                raise ValueError("a record does not end where its length says")
            yield fields, _verify_block(
                bytes(buffer[start:stop]), fields.get("warc-block-digest", "")
            )
            del buffer[: stop + len(_BLANK_LINE)]
            fields = None
    if buffer.strip():
        raise ValueError("the last record is cut off")


def split_block(fields: Mapping[str, str], block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP headers (including the trailing blank line) and payload.

    The headers are empty for non-HTTP blocks.
    """
    if not fields.get("content-type", "").startswith("application/http"):
        return b"", block
    header_end = _HTTP_HEAD_END.search(block).end()
    return block[:header_end], block[header_end:]


def compute_digest(content: bytes) -> str:
    return format_sha1_digest(hashlib.sha1(content).digest())


def format_sha1_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def normalize_digest(declared_digest: str) -> str:
    """Normalize a digest to the format used by ``format_sha1_digest``.

    WARC tools differ in the algorithm label, letter case and encoding (hex or base32) they write.
    """
    label, _, value = declared_digest.rpartition(":")
    algorithm = label.lower().replace("-", "") or "sha1"
    if len(value) == _HEX_DIGEST_LENGTHS.get(algorithm) and not value.strip(
        string.hexdigits
    ):
        value = base64.b32encode(bytes.fromhex(value)).decode()
    return f"{algorithm}:{value.upper().rstrip('=')}"


def sanitize_uri(url: str | None) -> str:
    """Percent-encode unsafe characters in a URL to prevent header injection.

    Falls back to ``about:blank`` for a missing URL, because every record needs one.
    """
    return (
        _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def _verify_block(block: bytes, declared_digest: str) -> bytes:
    digest = normalize_digest(declared_digest)
    if re.fullmatch("sha1:[A-Z2-7]{32}", digest) and digest != compute_digest(block):
        raise ValueError("a block does not have the digest that its record declares")
    return block


def _fields(header: bytes) -> dict[str, str]:
    version, *lines = re.sub(rb"\r\n[ \t]+", b" ", header.strip()).split(b"\r\n")
    pairs = (line.decode(errors="replace").partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    if (
        not version.startswith(VERSION_PREFIX)
        or not fields.get("content-length", "").isdecimal()
    ):
        raise ValueError("a record has no version or no length")
    return fields
