"""WARC records (ISO 28500) as gzip members: the framing that `warc` uses inside its tasks."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

MAX_RECORD_BYTES = 256 * 2**20

_CHUNK_BYTES = 2**16
_GZIP_START, _GZIP_WINDOW = b"\x1f\x8b\x08", 31
_BLANK_LINE = b"\r\n\r\n"
_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """What one gzip member held. Header names are lower-cased, and `problem` is None if every check passed."""

    offset: int
    headers: dict[str, str] | None = None
    http_headers: dict[str, str] | None = None
    payload: bytes | None = None
    problem: str | None = None


class _CorruptRecordError(Exception):
    """A member or record that cannot be read."""


def labelled_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def encode_record(headers: Mapping[str, str], block: bytes, level: int = 6) -> bytes:
    """One record as one gzip member. The block's length and digest are added to `headers`."""
    framing = {
        "WARC-Block-Digest": labelled_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    head = "\r\n".join(
        [
            "WARC/1.1",
            *(f"{name}: {value}" for name, value in {**headers, **framing}.items()),
        ]
    )
    return zlib.compress(
        b"".join([head.encode(), _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WINDOW
    )


def read_records(
    archive: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record]:
    """Read a seekable archive from start to end, holding one record at a time.

    A stretch that cannot be read gives one record with its `problem`, and reading goes on at the next sound member.
    """
    offset, pending, damaged = 0, b"", False
    while pending := pending or archive.read(_CHUNK_BYTES):
        try:
            content, pending = _inflate_member(archive, pending, max_record_bytes)
        except (zlib.error, _CorruptRecordError) as damage:
            if not damaged:
                yield Record(offset, problem=f"unreadable gzip member: {damage}")
            pending, damaged = _seek_member(archive, offset + 1), True
        else:
            yield _parse_record(offset, content)
            damaged = False
        offset = archive.tell() - len(pending)


def _inflate_member(
    archive: BinaryIO, pending: bytes, limit: int
) -> tuple[bytes, bytes]:
    """Inflate the member that starts with `pending`, chunk by chunk. Returns it and the bytes read beyond it."""
    inflater = zlib.decompressobj(_GZIP_WINDOW)
    content = bytearray()
    while pending:
        content += inflater.decompress(pending, limit + 1 - len(content))
        if len(content) > limit:
            raise _CorruptRecordError(f"larger than {limit} bytes")
        if inflater.eof:
            return bytes(content), inflater.unused_data
        pending = archive.read(_CHUNK_BYTES)
    raise _CorruptRecordError("the archive ends inside it")


def _seek_member(archive: BinaryIO, start: int) -> bytes:
    """Go to the next gzip header from `start` on and return the bytes read from there, or none at the end."""
    archive.seek(start)
    window = b""
    while chunk := archive.read(_CHUNK_BYTES):
        window = window[1 - len(_GZIP_START) :] + chunk
        if (found := window.find(_GZIP_START)) >= 0:
            return window[found:]
    return b""


def _parse_record(offset: int, content: bytes) -> Record:
    head, _, rest = content.partition(_BLANK_LINE)
    if not head.startswith(b"WARC/"):
        return Record(offset, problem="not a WARC record")
    headers = _parse_headers(head)
    block = rest[: -len(_BLANK_LINE)]
    ending = rest[-len(_BLANK_LINE) :]
    declared = headers.get("content-length")
    if (
        not declared
        or declared != str(len(block)).zfill(len(declared))
        or ending != _BLANK_LINE
    ):
        return Record(
            offset,
            headers,
            problem="Content-Length does not frame the member as one record",
        )
    http_headers, payload = None, block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
        http_headers = _parse_headers(http_head)
    return Record(
        offset, headers, http_headers, payload, _verify_digests(headers, block, payload)
    )


def _verify_digests(
    headers: dict[str, str], block: bytes, payload: bytes
) -> str | None:
    """Check the digests that are stated, in base 32 or 16. Some records state that of a payload they do not hold."""
    is_partial = (
        headers.get("warc-type") == "revisit"
        or {"warc-truncated", "warc-segment-number"} & headers.keys()
    )
    for part, data in {
        "block": block,
        **({} if is_partial else {"payload": payload}),
    }.items():
        if stated := headers.get(f"warc-{part}-digest"):
            algorithm, _, value = stated.lower().replace("-", "").partition(":")
            if algorithm not in _ALGORITHMS:
                return f"the {part} digest uses an unknown algorithm"
            digest = hashlib.new(algorithm, data).digest()
            if value.rstrip("=") not in (
                digest.hex(),
                base64.b32encode(digest).decode().lower().rstrip("="),
            ):
                return f"the {part} digest does not match"
    return None


def _parse_headers(head: bytes) -> dict[str, str]:
    """The `Name: value` lines after the first line. An indented line continues the one before it."""
    lines = (
        head.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    return {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
