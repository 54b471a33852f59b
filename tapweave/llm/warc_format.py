"""Low-level I/O for plain or gzipped WARC files (ISO 28500). Record headers are parsed without reading the block."""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

# A gzip header with the extra field "sl", which stores the member's compressed and uncompressed sizes.
_SIZED_HEADER = "<4s6xH2sHII"
_GZIP_WITH_EXTRA = b"\x1f\x8b\x08\x04"
_MAX_LINE_BYTES = 1 << 20
_CHUNK_BYTES = 1 << 14


def format_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialise the start line, header fields and terminating blank line, omitting fields whose value is None."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "".join(f"{line}\r\n" for line in [*lines, ""]).encode()


def compress_gzip_member(data: bytes, level: int) -> bytes:
    """Compress one record into a gzip member that stores its size, so readers can skip it without decompressing."""
    compressed = zlib.compress(data, level, wbits=-zlib.MAX_WBITS)
    member_size = struct.calcsize(_SIZED_HEADER) + len(compressed) + 8
    header = struct.pack(
        _SIZED_HEADER, _GZIP_WITH_EXTRA, 12, b"sl", 8, member_size, len(data)
    )
    return header + compressed + struct.pack("<II", zlib.crc32(data), len(data))


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses one gzip member. At EOF, the underlying file is positioned just after the member."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._position = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(_CHUNK_BYTES)
            data = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not data and not compressed:
                raise ValueError("the file ends within a gzip member")
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


class Block:
    """A record's content block, read lazily from the underlying stream."""

    def __init__(self, stream: BinaryIO, length: int) -> None:
        self._stream, self.unread = stream, length

    def readline(self, limit: int = _MAX_LINE_BYTES) -> bytes:
        line = self._stream.readline(min(limit, self.unread))
        self.unread -= len(line)
        return line

    def read(self, size: int) -> bytes:
        size = min(size, self.unread)
        if len(data := self._stream.read(size)) < size:
            raise ValueError("the file ends within a record")
        self.unread -= size
        return data

    def skip(self) -> None:
        if self._stream.seekable() and self.unread:
            self._stream.seek(self.unread - 1, io.SEEK_CUR)
            self.unread = 1
        while self.unread:
            self.read(_CHUNK_BYTES)


def read_headers(stream: BinaryIO | Block) -> dict[str, str]:
    """Parse headers up to the first blank line. Names are lowercased, and repeated headers are joined with commas."""
    fields, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if line[0] in " \t" and name:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
    return fields


def decode_chunked_body(body: bytes) -> bytes:
    """Decode HTTP chunked transfer encoding. Bodies that the crawler has already decoded are returned unchanged."""
    stream, chunks = io.BytesIO(body), []
    try:
        while (size := int(stream.readline().partition(b";")[0], 16)) > 0:
            chunks.append(stream.read(size))
            stream.readline()
    except (ValueError, OverflowError):
        return body
    return b"".join(chunks)


def _next_record(stream: BinaryIO) -> tuple[dict[str, str], Block] | None:
    while (line := stream.readline(_MAX_LINE_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    headers = read_headers(stream) if line.startswith(b"WARC/") else {}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("there is no WARC header with a length")
    return headers, Block(stream, int(headers["content-length"]))


def _read_member_records(
    file: BinaryIO, offset: int
) -> Iterator[tuple[int, dict[str, str], Block]]:
    header_size = struct.calcsize(_SIZED_HEADER)
    magic, _, field_id, field_size, member_size, raw_size = struct.unpack(
        _SIZED_HEADER, file.read(header_size).ljust(header_size)
    )
    has_size_field = (magic, field_id, field_size) == (
        _GZIP_WITH_EXTRA,
        b"sl",
        8,
    ) and member_size > header_size
    file.seek(offset)
    stream = io.BufferedReader(_GzipMemberReader(file), 1024)
    while record := _next_record(stream):
        headers, block = record
        yield offset, headers, block
        if (
            has_size_field
            and block.unread
            and stream.tell() + block.unread + len(b"\r\n\r\n") == raw_size
        ):
            file.seek(offset + member_size)
            return
        block.skip()


def read_records(
    file: io.BufferedReader, start: int, end: int
) -> Iterator[tuple[int, dict[str, str], Block]]:
    """Yield ``(offset, headers, block)`` for each record from ``start``, which must be a record boundary, to ``end``.

    In a gzip file, the offset is that of the record's member. A block is readable only until the iterator advances.
    """
    file.seek(start)
    while (offset := file.tell()) < end and (first_byte := file.peek(1)[:1]):
        if first_byte == _GZIP_WITH_EXTRA[:1]:
            yield from _read_member_records(file, offset)
        elif first_byte in b"\r\n":
            file.read(1)
        else:
            headers, block = _next_record(file)
            yield offset, headers, block
            block.skip()
