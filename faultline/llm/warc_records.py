"""Build WARC records (ISO 28500) as bytes and recover valid records from corrupt files.

An archive is any sequence of uncompressed records and gzip members. A valid record has a version
line, well-formed and complete headers, the declared length, a terminator and, if it declares one,
a matching block digest; a member must pass its CRC. After a validation failure, the scan resumes
at the next gzip signature or version line and reports the skipped bytes as a corrupt range.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

BLANK_LINE = b"\r\n\r\n"
GZIP_WINDOW = zlib.MAX_WBITS | 16

_GZIP_SIGNATURE = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_BYTES = len(b"WARC/1.1\r\n")
_RECORD_OR_MEMBER_START = re.compile(_GZIP_SIGNATURE + b"|" + _VERSION_LINE.pattern)
_HEADER_LINE = re.compile(r"([\w-]+):([^\r\n]*)", re.ASCII)
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_SUPPORTED_DIGESTS = ("md5", "sha1", "sha256", "sha512")
_MAX_HEADER_BYTES = 1 << 24
_READ_BYTES = 1 << 20
# Deflate expands by at most about 1000x, so this bounds the output of one decompression step.
_INFLATE_BYTES = 1 << 13


class WarcRecord(NamedTuple):
    """A valid record with lowercase header names. It or its gzip member starts at ``offset``."""

    offset: int
    headers: dict[str, str]
    block: bytes


class CorruptRange(NamedTuple):
    """The corrupt byte range ``[offset, end)`` and its first validation failure."""

    offset: int
    end: int
    reason: str


class _BadRecordError(Exception):
    """A record failed validation."""


class _BadMemberError(Exception):
    """A gzip member is truncated or corrupt and cannot be read further."""


def sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest in WARC header format, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def build_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record with its content length and block digest, omitting headers set to None."""
    headers = {
        **headers,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])


def recover_records(
    file: pa.NativeFile, max_record_bytes: int
) -> Iterator[WarcRecord | CorruptRange]:
    """Yield an archive's valid records and corrupt ranges, merging consecutive ranges."""
    pending_range = None
    for item in _scan_file(file, max_record_bytes):
        if isinstance(item, CorruptRange):
            pending_range = (
                pending_range._replace(end=item.end) if pending_range else item
            )
        else:
            yield from (pending_range, item) if pending_range else (item,)
            pending_range = None
    if pending_range:
        yield pending_range


class _Cursor:
    """A position in a stream of chunks, with a lookahead buffer that is filled on demand."""

    def __init__(self, chunks: Iterator[bytes], offset: int = 0) -> None:
        self._chunks = chunks
        self.ahead = bytearray()
        self.offset = offset

    def has(self, num_bytes: int) -> bool:
        while (
            len(self.ahead) < num_bytes
            and (chunk := next(self._chunks, None)) is not None
        ):
            self.ahead += chunk
        return len(self.ahead) >= num_bytes

    def skip(self, num_bytes: int) -> None:
        del self.ahead[:num_bytes]
        self.offset += num_bytes

    def skip_to_next(self, pattern: re.Pattern) -> None:
        """Advance at least one byte, to the next match of ``pattern`` or the end of the stream."""
        self.skip(1 if self.has(1) else 0)
        while not (match := pattern.search(self.ahead)):
            self.skip(max(0, len(self.ahead) - _VERSION_BYTES))
            if not self.has(len(self.ahead) + 1):
                break
        self.skip(match.start() if match else len(self.ahead))


def _cursor_at(file: pa.NativeFile, offset: int) -> _Cursor:
    starts = range(offset, file.size(), _READ_BYTES)
    return _Cursor((file.read_at(_READ_BYTES, start) for start in starts), offset)


def _scan_file(
    file: pa.NativeFile, max_bytes: int
) -> Iterator[WarcRecord | CorruptRange]:
    cursor = _cursor_at(file, 0)
    while cursor.has(1):
        start = cursor.offset
        try:
            if cursor.has(len(_GZIP_SIGNATURE)) and cursor.ahead.startswith(
                _GZIP_SIGNATURE
            ):
                yield from _scan_member(cursor, max_bytes)
            else:
                yield WarcRecord(start, *_parse_record(cursor, max_bytes))
        except (_BadRecordError, _BadMemberError) as error:
            # Rewind, since decompressing a corrupt member may have read into later valid ones.
            if cursor.offset != start:
                cursor = _cursor_at(file, start)
            cursor.skip_to_next(_RECORD_OR_MEMBER_START)
            yield CorruptRange(start, cursor.offset, str(error))


def _scan_member(
    cursor: _Cursor, max_bytes: int
) -> Iterator[WarcRecord | CorruptRange]:
    """Yield a member's valid records, then report it as corrupt if it contains anything else."""
    start = cursor.offset
    content = _Cursor(_inflate(cursor))
    reason = None
    while content.has(1):
        try:
            record = WarcRecord(start, *_parse_record(content, max_bytes))
        except _BadRecordError as error:
            reason = reason or str(error)
            content.skip_to_next(_VERSION_LINE)
        else:
            # Read ahead so that the member's CRC is verified before its last record is yielded.
            content.has(1)
            yield record
    if reason:
        yield CorruptRange(start, cursor.offset, reason)


def _inflate(cursor: _Cursor) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(GZIP_WINDOW)
    while not decompressor.eof:
        if not cursor.has(1):
            raise _BadMemberError("gzip member cut off")
        compressed = cursor.ahead[:_INFLATE_BYTES]
        try:
            chunk = decompressor.decompress(compressed)
        except zlib.error as error:
            raise _BadMemberError("corrupt gzip member") from error
        cursor.skip(len(compressed) - len(decompressor.unused_data))
        yield chunk


def _parse_record(cursor: _Cursor, max_bytes: int) -> tuple[dict[str, str], bytes]:
    """Parse the record at the cursor, advancing past it only if it is valid."""
    if not (cursor.has(_VERSION_BYTES) and _VERSION_LINE.match(cursor.ahead)):
        raise _BadRecordError("no version line")
    while (header_end := cursor.ahead.find(BLANK_LINE, 0, _MAX_HEADER_BYTES)) < 0:
        if len(cursor.ahead) >= _MAX_HEADER_BYTES or not cursor.has(
            len(cursor.ahead) + 1
        ):
            raise _BadRecordError("headers without an end")
    headers = _parse_headers(
        cursor.ahead[_VERSION_BYTES:header_end].decode(errors="replace")
    )

    start = header_end + len(BLANK_LINE)
    end = start + int(headers["content-length"])
    if end > max_bytes:
        raise _BadRecordError("record too long")
    if not cursor.has(end + len(BLANK_LINE)):
        raise _BadRecordError("record cut off")
    if not cursor.ahead.startswith(BLANK_LINE, end):
        raise _BadRecordError("wrong content length")
    block = bytes(cursor.ahead[start:end])
    if not _digest_matches(headers.get("warc-block-digest", ""), block):
        raise _BadRecordError("wrong block digest")
    cursor.skip(end + len(BLANK_LINE))
    return headers, block


def _parse_headers(text: str) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", text)
    matches = [_HEADER_LINE.fullmatch(line) for line in unfolded.split("\r\n")]
    if not all(matches):
        raise _BadRecordError("malformed header")
    names = [match[1].lower() for match in matches]
    # A record truncated within its headers runs into the next one, producing duplicate headers.
    if any(names.count(name) != 1 for name in _REQUIRED_HEADERS):
        raise _BadRecordError("missing or repeated header")
    headers = {name: match[2].strip(" \t") for name, match in zip(names, matches)}
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise _BadRecordError("malformed header")
    return headers


def _digest_matches(declared_digest: str, block: bytes) -> bool:
    """Return whether a base32 or hex digest matches. Unsupported algorithms pass unverified."""
    algorithm, _, value = declared_digest.lower().rstrip("=").partition(":")
    if algorithm not in _SUPPORTED_DIGESTS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
