"""Encode and parse individual WARC (ISO 28500) records, either uncompressed or as one gzip member each."""

import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_PATTERN = re.compile(
    rb"WARC/1\.[01]\r\n((?:(?:[!-9;-~]++:|[ \t])[^\r\n]*+\r\n)*+)"
)
_FIELD_PATTERN = re.compile(r"([^:\s]+):([^\r\n]*)\r\n")
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_CONTENT_LENGTH_PATTERN = re.compile("[0-9]{1,18}")
_STEP_BYTES, _BUFFER_BYTES = 2**13, 2**22

# Takes (offset, length) and returns up to ``length`` bytes starting at ``offset``.
ReadFunction = Callable[[int, int], bytes]


class WarcRecord(NamedTuple):
    """A parsed record: header fields keyed by lowercase name, the content block, and the offset after the record."""

    fields: dict[str, str]
    block: bytes
    successor: int

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header removed. Transfer and content encodings are not decoded."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def encode_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record, omitting ``fields`` whose value is None. Values must not contain line breaks."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join([header, _BLANK_LINE, block, _BLANK_LINE])
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


class WarcReader:
    """Random-access reader that parses a candidate record at any offset in a file."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0
        self._is_gzip = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC

    def magic_offsets(self, start: int, end: int) -> Iterator[int]:
        """Return the offsets in ``[start, end)`` where a record's magic bytes occur."""
        magic = _GZIP_MAGIC if self._is_gzip else _PLAIN_MAGIC
        data = self._read(start, end - start + len(magic) - 1)
        return (start + match.start() for match in re.finditer(re.escape(magic), data))

    def successor(self, offset: int) -> int | None:
        """Return the offset after the record at ``offset``, or None if no well-formed record starts there."""
        if self._is_gzip:
            record = self._inflated_record(offset)
            return record and record.successor
        frame = _parse_record_frame(self._read, offset)
        return frame and frame[1].stop + len(_BLANK_LINE)

    def record(self, offset: int) -> WarcRecord:
        """Read the record at ``offset``. Requires that ``successor(offset)`` is not None."""
        return (
            self._inflated_record(offset)
            if self._is_gzip
            else _read_uncompressed_record(self._read, offset)
        )

    def _inflated_record(self, offset: int) -> WarcRecord | None:
        decompressor, content = zlib.decompressobj(_GZIP_WBITS), bytearray()
        while not decompressor.eof:
            chunk = self._read(offset, _STEP_BYTES)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not _PLAIN_MAGIC.startswith(content[: len(_PLAIN_MAGIC)]):
                return None
            offset += len(chunk) - len(decompressor.unused_data)
        content = bytes(content)
        record = _read_uncompressed_record(
            lambda start, length: content[start : start + length], 0
        )
        return (
            record._replace(successor=offset)
            if record and record.successor == len(content)
            else None
        )

    def _read(self, offset: int, length: int) -> bytes:
        end = min(offset + length, self._size)
        if end <= offset:
            return b""
        if offset < self._buffer_start or end > self._buffer_start + len(self._buffer):
            read_size = min(max(length, _BUFFER_BYTES), self._size - offset)
            self._buffer, self._buffer_start = (
                self._file.read_at(read_size, offset),
                offset,
            )
        return self._buffer[offset - self._buffer_start : end - self._buffer_start]


def _read_uncompressed_record(read: ReadFunction, offset: int) -> WarcRecord | None:
    if not (frame := _parse_record_frame(read, offset)):
        return None
    fields, block_range = frame
    return WarcRecord(
        fields,
        read(block_range.start, len(block_range)),
        block_range.stop + len(_BLANK_LINE),
    )


def _parse_record_frame(
    read: ReadFunction, offset: int
) -> tuple[dict[str, str], range] | None:
    """Parse the header fields of an uncompressed record and the byte range of its content block.

    Return None if the header, content length or terminator is malformed.
    """
    read_size = _STEP_BYTES
    while True:
        prefix = read(offset, read_size)
        if not (match := _HEADER_PATTERN.match(prefix)):
            return None
        if len(prefix) < read_size or prefix.find(b"\n", match.end()) >= 0:
            break
        read_size *= 4
    header = _LINE_FOLD_PATTERN.sub(" ", match[1].decode(errors="replace"))
    fields = {
        name.lower(): value.strip() for name, value in _FIELD_PATTERN.findall(header)
    }
    if not prefix.startswith(
        b"\r\n", match.end()
    ) or not _CONTENT_LENGTH_PATTERN.fullmatch(fields.get("content-length", "")):
        return None
    start = offset + match.end() + 2
    block_range = range(start, start + int(fields["content-length"]))
    return (
        (fields, block_range)
        if read(block_range.stop, len(_BLANK_LINE)) == _BLANK_LINE
        else None
    )
