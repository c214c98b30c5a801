"""Encode and parse individual WARC records (ISO 28500), either uncompressed or as one gzip member per record."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
PLAIN_MAGIC = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"
GZIP_WBITS = zlib.MAX_WBITS | 16
READ_BYTES = 8192
# Matches the version line and the header fields after it. A line starting with a space or tab continues a field.
HEADER_PATTERN = re.compile(rb"WARC/1\.[01]\r\n((?:(?:[!-9;-~]+:|[ \t])[^\r\n]*\r\n)*)")


class Record(NamedTuple):
    """A parsed WARC record. ``fields`` has lowercase keys, and ``end`` is the offset where the next record starts."""

    fields: dict[str, str]
    block: bytes | None
    end: int


def encode_record(
    fields: Mapping[str, str], block: bytes, gzip_level: int | None
) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    record = b"".join(
        [
            f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            BLANK_LINE,
        ]
    )
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, GZIP_WBITS)
    )


class ByteRange:
    """An archive byte range, buffered in one request. Records that start in it are read in full, even past its end."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._size = file.size()
        self._start = start
        self._end = end
        self._held = file.read_at(min(end + READ_BYTES, self._size) - start, start)

    def magic_offsets(self) -> list[int]:
        """Return the offsets of all gzip and WARC magic bytes in the range, including matches inside payloads."""
        return sorted(
            offset
            for magic in (GZIP_MAGIC, PLAIN_MAGIC)
            for offset in self._find_all(magic)
        )

    def record_at(self, offset: int, with_block: bool = True) -> Record | None:
        """Parse the record at ``offset``, or return ``None`` if no well-formed record starts there."""
        if self._read(offset, len(GZIP_MAGIC)) == GZIP_MAGIC:
            return self._compressed_record(offset, with_block)
        if not (header := _parse_header(self._pieces(offset))):
            return None
        fields, header_size, block_size = header
        end = offset + header_size + block_size
        if self._read(end, len(BLANK_LINE)) != BLANK_LINE:
            return None
        return Record(
            fields,
            self._read(end - block_size, block_size) if with_block else None,
            end + len(BLANK_LINE),
        )

    def _compressed_record(self, offset: int, with_block: bool) -> Record | None:
        decompressor, content, end = zlib.decompressobj(GZIP_WBITS), bytearray(), offset

        def decompress_chunks() -> Iterator[bytes]:
            nonlocal end
            for chunk in self._pieces(offset):
                content.extend(decompressed := decompressor.decompress(chunk))
                end += len(chunk) - len(decompressor.unused_data)
                yield decompressed
                if decompressor.eof:
                    return

        try:
            if not (header := _parse_header(chunks := decompress_chunks())):
                return None
            fields, header_size, block_size = header
            record_size = header_size + block_size + len(BLANK_LINE)
            if any(len(content) > record_size for _ in chunks):
                return None
        except zlib.error:
            return None
        if (
            not decompressor.eof
            or len(content) != record_size
            or not content.endswith(BLANK_LINE)
        ):
            return None
        return Record(
            fields,
            (
                bytes(content[header_size : header_size + block_size])
                if with_block
                else None
            ),
            end,
        )

    def _find_all(self, magic: bytes) -> Iterator[int]:
        pos = self._held.find(magic)
        while 0 <= pos < self._end - self._start:
            yield self._start + pos
            pos = self._held.find(magic, pos + 1)

    def _pieces(self, offset: int) -> Iterator[bytes]:
        return (
            self._read(pos, READ_BYTES) for pos in range(offset, self._size, READ_BYTES)
        )

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._size - offset)
        pos = offset - self._start
        if size <= 0:
            return b""
        return (
            self._held[pos : pos + size]
            if pos + size <= len(self._held)
            else self._file.read_at(size, offset)
        )


def _parse_header(chunks: Iterator[bytes]) -> tuple[dict[str, str], int, int] | None:
    """Return the fields, header size and block size, or ``None`` if malformed. Consumes only the chunks it needs."""
    buffer = b""
    for chunk in chunks:
        buffer += chunk
        if not PLAIN_MAGIC.startswith(buffer[: len(PLAIN_MAGIC)]):
            return None
        match = HEADER_PATTERN.match(buffer)
        if buffer.find(b"\n", match.end() if match else 0) >= 0:
            break
    else:
        return None
    if not match or not buffer.startswith(b"\r\n", match.end()):
        return None
    lines = (
        match[1]
        .decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines[:-1])
    }
    length = fields.get("content-length", "")
    return (
        (fields, match.end() + 2, int(length))
        if re.fullmatch("[0-9]{1,18}", length)
        else None
    )
