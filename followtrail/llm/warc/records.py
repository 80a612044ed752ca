"""Encode and parse WARC records: a version line, header fields, a content block and two CRLFs.

In a compressed archive, each record is a separate gzip member.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header with the "sl" (skip length) extra field that the standard suggests for skipping
# records. It is followed by the member size and record size as little-endian 32-bit integers.
_GZIP_HEADER = _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff" + b"\x0c\x00sl\x08\x00"
_GZIP_OVERHEAD = len(_GZIP_HEADER) + 16

_INITIAL_READ_BYTES = 768
_READ_CHUNK_BYTES = 1 << 16
_MAX_HEADER_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when an archive contains a malformed or truncated record."""


def encode_record(
    fields: Iterable[tuple[str, str]], block: bytes, level: int | None
) -> bytes:
    """Serialize a record, escaping line breaks in fields. Gzip it unless `level` is None."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields)]
    lines = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join([header, _BLANK_LINE, block, _BLANK_LINE])
    if level is None:
        return record
    deflated = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    sizes = struct.pack("<II", len(deflated) + _GZIP_OVERHEAD, len(record))
    return (
        _GZIP_HEADER
        + sizes
        + deflated
        + struct.pack("<II", zlib.crc32(record), len(record))
    )


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after a header's first line into a dict keyed by lowercase name.

    Values of repeated fields are joined with commas.
    """
    fields: dict[str, str] = {}
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    for line in unfolded.split("\r\n")[1:]:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


class Record:
    """A WARC record at `offset` in a file. Header `fields` are read eagerly, the block lazily."""

    def __init__(self, file: BinaryIO, offset: int) -> None:
        self.offset, self._file = offset, file
        file.seek(offset)
        self._lead = file.read(_INITIAL_READ_BYTES)
        is_compressed = self._lead.startswith(_GZIP_MAGIC)
        self._inflater = (
            zlib.decompressobj(16 + zlib.MAX_WBITS) if is_compressed else None
        )
        self._bytes = bytearray(self._decoded(self._lead))
        while (end := self._bytes.find(_BLANK_LINE)) < 0 and len(
            self._bytes
        ) < _MAX_HEADER_BYTES:
            self._bytes += self._more(_INITIAL_READ_BYTES)
        self.fields = parse_fields(self._bytes[:end])
        content_length = self.fields.get("content-length", "")
        if (
            end < 0
            or not self._bytes.startswith(b"WARC/")
            or not content_length.isdecimal()
        ):
            raise CorruptArchiveError(f"no record header at byte {offset}")
        self._start = end + len(_BLANK_LINE)
        self._stop = self._start + int(content_length)

    def _decoded(self, raw: bytes) -> bytes:
        try:
            return self._inflater.decompress(raw) if self._inflater else raw
        except zlib.error as error:
            raise CorruptArchiveError(
                f"{error} in the record at byte {self.offset}"
            ) from error

    def _more(self, size: int) -> bytes:
        if (self._inflater and self._inflater.eof) or not (
            raw := self._file.read(size)
        ):
            raise CorruptArchiveError(f"the record at byte {self.offset} is cut short")
        return self._decoded(raw)

    def _stated_size(self) -> int | None:
        """Return the record's on-disk size in bytes, or None if that requires decompressing it."""
        if not self._inflater:
            return self._stop + len(_BLANK_LINE)
        if self._lead[3] & 4 and self._lead[10:16] == _GZIP_HEADER[10:]:
            return struct.unpack_from("<I", self._lead, len(_GZIP_HEADER))[0] or None
        return None

    def block(self) -> bytes:
        """Read and return the content block that follows the header."""
        while len(self._bytes) < self._stop or (
            self._inflater and not self._inflater.eof
        ):
            self._bytes += self._more(
                min(self._stated_size() or _READ_CHUNK_BYTES, _READ_CHUNK_BYTES)
            )
        return bytes(self._bytes[self._start : self._stop])

    def end(self) -> int:
        """Return the byte offset of the next record."""
        if size := self._stated_size():
            return self.offset + size
        while not self._inflater.eof:
            self._more(_READ_CHUNK_BYTES)
        return self._file.tell() - len(self._inflater.unused_data)


def scan_records(file: BinaryIO, start: int, stop: int) -> Iterator[Record]:
    """Yield the records between two record boundaries. Each is valid until iteration advances."""
    while start < stop:
        yield (record := Record(file, start))
        if (start := record.end()) > stop:
            raise CorruptArchiveError(
                f"the record at byte {record.offset} is cut short"
            )
