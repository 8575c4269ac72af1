"""Serialization and fault-tolerant parsing of WARC 1.0 and 1.1 files (ISO 28500).

The reader validates all input. A gzip member must decompress fully and pass its checksum. A record
must have a version line, the required fields, a matching length and digest, and its trailing line
breaks. When validation fails, the reader scans byte by byte for the next member or version line
that passes every check, and reports the skipped byte range as a gap.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

END_OF_HEADER = END_OF_RECORD = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_MAX_MARKER_BYTES = len(_VERSION_LINES[0])
_RESYNC_PATTERN = re.compile(b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES))))
_BLANK_LINE = re.compile(END_OF_HEADER)
_LINE_FOLDING_PATTERN = re.compile(r"\r\n[ \t]+")
_REQUIRED_FIELDS = frozenset(
    {"warc-record-id", "warc-type", "warc-date", "content-length"}
)
_DIGEST_ALGORITHMS = frozenset({"md5", "sha1", "sha256", "sha512"})
_MAX_HEADER_BYTES = 4 << 20
_BUFFER_BYTES = 1 << 20
_STEP_BYTES = 1 << 13


class Entry(NamedTuple):
    """A byte range of a file: either a valid record or a gap with its error in ``damage``.

    Field names are lowercased. Entries decompressed from a gzip member have that member's
    ``offset`` and ``length``.
    """

    offset: int
    length: int
    damage: str | None = None
    fields: Mapping[str, str] = {}
    block: bytes = b""


def serialize_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting null fields and adding the content length and block digest."""
    digest = format_sha1_digest(hashlib.sha1(block).digest())
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [_VERSION_LINES[-1], header.encode(), END_OF_HEADER, block, END_OF_RECORD]
    )


def format_sha1_digest(digest: bytes) -> str:
    """Format a digest in the conventional WARC form, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def gzip_member(content: bytes) -> bytes:
    """Compress ``content`` into a single, deterministic gzip member."""
    return zlib.compress(content, wbits=_GZIP_WINDOW)


def scan_entries(file: pa.NativeFile, max_record_bytes: int) -> Iterator[Entry]:
    """Yield valid records and maximal gaps in file order, loading one record at a time.

    Records larger than ``max_record_bytes`` are reported as gaps without being loaded. Gzip members
    may be of any size, for example when an entire archive is compressed as one member.
    """
    return _Scanner(file, max_record_bytes, inflate=True).entries()


class _CorruptRecordError(Exception):
    """Raised when validation fails. The message is reported as the reason for the gap."""


class _SlidingWindowReader:
    """A reader over a stream of chunks that retains ``lookback`` bytes before the read offset."""

    def __init__(self, chunks: Iterator[bytes], size: int, lookback: int) -> None:
        self._pieces = chunks
        self._size = size
        self._reach = lookback
        self._kept, self._kept_from = bytearray(), 0

    def size(self) -> int:
        """Return the total size of the stream in bytes."""
        return self._size

    def read_at(self, length: int, offset: int) -> bytes:
        """Read ``length`` bytes at ``offset``, at most ``lookback`` before any previous read."""
        while self._kept_from + len(self._kept) < offset + length:
            self._kept += next(self._pieces)
        bytes_to_evict = max(offset - self._reach - self._kept_from, 0)
        del self._kept[:bytes_to_evict]
        self._kept_from += bytes_to_evict
        start = offset - self._kept_from
        return bytes(self._kept[start : start + length])


class _Scanner:
    def __init__(
        self,
        file: pa.NativeFile | _SlidingWindowReader,
        max_record_bytes: int,
        inflate: bool,
    ) -> None:
        self._file, self._size = file, file.size()
        self._limit = max_record_bytes
        self._inflate = inflate
        self._buffer, self._buffer_start = b"", 0

    def entries(self) -> Iterator[Entry]:
        """Yield all records and gaps in file order."""
        offset, last_valid_end, first_error = 0, 0, None
        while offset < self._size:
            is_gzip = (
                self._inflate and self._read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC
            )
            try:
                parsed, end = self._member(offset) if is_gzip else self._record(offset)
            except _CorruptRecordError as error:
                first_error = first_error or str(error)
                offset = self._search(_RESYNC_PATTERN, offset + 1, self._size)
                continue
            if first_error:
                yield Entry(last_valid_end, offset - last_valid_end, first_error)
            yield from parsed
            offset = end
            last_valid_end = end
            first_error = None
        if first_error:
            yield Entry(last_valid_end, self._size - last_valid_end, first_error)

    def _member(self, offset: int) -> tuple[Iterator[Entry], int]:
        """Return the entries of a gzip member and its end offset.

        A member too large to buffer is decompressed twice: once to validate and once to parse.
        """
        content, size = bytearray(), 0
        for chunk, end in self._inflated(offset):
            size += len(chunk)
            if size <= self._limit:
                content += chunk
        if size <= self._limit:
            file = pa.BufferReader(content)
        else:
            # Resyncing after a validation failure seeks back to the start of the record.
            lookback = _MAX_HEADER_BYTES + self._limit + _BUFFER_BYTES
            file = _SlidingWindowReader(
                (chunk for chunk, _ in self._inflated(offset)), size, lookback
            )
        entries = _Scanner(file, self._limit, inflate=False).entries()
        return (
            entry._replace(offset=offset, length=end - offset) for entry in entries
        ), end

    def _inflated(self, offset: int) -> Iterator[tuple[bytes, int]]:
        """Yield each decompressed chunk of a gzip member with the file offset reached so far."""
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        while not decompressor.eof:
            compressed = self._read(offset, _STEP_BYTES)
            if not compressed:
                raise _CorruptRecordError("truncated gzip member")
            try:
                chunk = decompressor.decompress(compressed)
            except zlib.error as error:
                raise _CorruptRecordError("corrupt gzip member") from error
            offset += len(compressed) - len(decompressor.unused_data)
            yield chunk, offset

    def _record(self, offset: int) -> tuple[list[Entry], int]:
        if self._read(offset, _MAX_MARKER_BYTES) not in _VERSION_LINES:
            raise _CorruptRecordError("no version line")
        fields_start = offset + _MAX_MARKER_BYTES
        search_limit = min(offset + _MAX_HEADER_BYTES, self._size)
        fields_end = self._search(_BLANK_LINE, fields_start, search_limit)
        if fields_end == search_limit:
            raise _CorruptRecordError("unterminated header")
        fields = _parse_fields(self._read(fields_start, fields_end - fields_start))

        block_start = fields_end + len(END_OF_HEADER)
        length = int(fields["content-length"])
        end = block_start + length + len(END_OF_RECORD)
        if end > self._size:
            raise _CorruptRecordError("truncated record")
        if length > self._limit:
            raise _CorruptRecordError("oversized record")
        block = self._read(block_start, length)
        if self._read(block_start + length, len(END_OF_RECORD)) != END_OF_RECORD:
            raise _CorruptRecordError("wrong content length")
        if not _digest_matches(fields.get("warc-block-digest", ""), block):
            raise _CorruptRecordError("wrong block digest")
        return [Entry(offset, end - offset, None, fields, block)], end

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        if length <= 0:
            return b""
        if (
            not self._buffer_start
            <= offset
            <= self._buffer_start + len(self._buffer) - length
        ):
            read_size = min(max(length, _BUFFER_BYTES), self._size - offset)
            self._buffer, self._buffer_start = (
                self._file.read_at(read_size, offset),
                offset,
            )
        start = offset - self._buffer_start
        return self._buffer[start : start + length]

    def _search(self, pattern: re.Pattern, start: int, stop: int) -> int:
        """Return the offset of the next match, or ``stop`` if there is none before it."""
        for offset in range(start, stop, _STEP_BYTES):
            match = pattern.search(self._read(offset, _STEP_BYTES + _MAX_MARKER_BYTES))
            if match:
                return min(offset + match.start(), stop)
        return stop


def _parse_fields(header: bytes) -> dict[str, str]:
    fields = {}
    for line in _LINE_FOLDING_PATTERN.sub(" ", header.decode(errors="replace")).split(
        "\r\n"
    ):
        name, colon, value = line.partition(":")
        # A duplicate required field indicates a truncated header running into the next one.
        if not colon or name.lower() in _REQUIRED_FIELDS & fields.keys():
            raise _CorruptRecordError("malformed header")
        fields[name.lower()] = value.strip(" \t")
    if not _REQUIRED_FIELDS <= fields.keys():
        raise _CorruptRecordError("mandatory field missing")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("malformed header")
    return fields


def _digest_matches(expected: str, block: bytes) -> bool:
    """Verify the block digest. Missing digests and unknown algorithms pass unchecked."""
    algorithm, _, value = expected.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return value == digest.hex() or value.rstrip("=") == base32_digest.rstrip("=")
