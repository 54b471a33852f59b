"""Find record boundaries in pcap, pcapng and gzip-compressed capture files.

This is the only step that Spark SQL cannot express, because each record's offset depends on the previous
record. Frames are returned without being decoded.
"""

from __future__ import annotations

import gzip
import io
import struct
import tempfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from tapweave.storage import task_filesystem

FILE_HEADER_LEN = 24
RECORD_HEADER_LEN = 16

# Maps each pcap magic number to its byte order and timestamp resolution in nanoseconds.
_PCAP_MAGIC = {
    b"\xa1\xb2\xc3\xd4": (">", 1000),
    b"\xd4\xc3\xb2\xa1": ("<", 1000),
    b"\xa1\xb2\x3c\x4d": (">", 1),
    b"\x4d\x3c\xb2\xa1": ("<", 1),
}
_SECTION_BLOCK = b"\x0a\x0d\x0d\x0a"
MAGIC = {
    "pcap": tuple(_PCAP_MAGIC),
    "pcapng": (_SECTION_BLOCK,),
    "gzip": (b"\x1f\x8b",),
}

_SECTION_BYTE_ORDER = {b"\x1a\x2b\x3c\x4d": ">", b"\x4d\x3c\x2b\x1a": "<"}
_INTERFACE_BLOCK, _PACKET_BLOCK = 1, 6
_END_OF_OPTIONS, _TICK_OPTION = 0, 9

_MAX_DIRECT_READ_BYTES = 1 << 20

# ts_ns, link_type, orig_len, frame
Packet = tuple[int, int, int, bytes]

# A file's content, its URI, or a stream positioned at the start of the file.
Source = bytes | memoryview | str | BinaryIO | None


class InvalidCaptureError(Exception):
    """Raised when a file cannot be read as a complete capture. The message is the user-facing reason."""


class PcapHeader(NamedTuple):
    byte_order: str
    fraction_ns: int
    link_type: int


def open_file(source: Source) -> BinaryIO:
    """Open in-memory content or a URI as a binary stream. An existing stream is returned unchanged."""
    if source is None:
        raise InvalidCaptureError("unreadable")
    if isinstance(source, bytes | memoryview):
        return io.BytesIO(source)
    if not isinstance(source, str):
        return source
    filesystem, path = task_filesystem(source)
    try:
        return io.BufferedReader(
            filesystem.open_input_file(path), _MAX_DIRECT_READ_BYTES
        )
    except (FileNotFoundError, PermissionError) as error:
        raise InvalidCaptureError("unreadable") from error


def detect_format(prefix: bytes) -> str:
    """Return ``pcap``, ``pcapng``, ``gzip`` or ``other`` based on a file's magic bytes."""
    return next(
        (
            file_format
            for file_format, magics in MAGIC.items()
            if prefix.startswith(magics)
        ),
        "other",
    )


def _read(stream: BinaryIO, length: int) -> bytes:
    """Read an untrusted number of bytes. On early EOF, the result is short and should be discarded.

    A corrupt length field can span the rest of the file, and a compressed stream's remaining size is unknown.
    Large reads are therefore spilled to a temporary file and loaded into memory only once complete.
    """
    if length <= _MAX_DIRECT_READ_BYTES:
        return stream.read(length)
    with tempfile.TemporaryFile() as spill_file:
        while remaining := length - spill_file.tell():
            if not (chunk := stream.read(min(remaining, _MAX_DIRECT_READ_BYTES))):
                return b""
            spill_file.write(chunk)
        spill_file.seek(0)
        return spill_file.read()


def read_pcap_header(stream: BinaryIO) -> PcapHeader:
    header = stream.read(FILE_HEADER_LEN)
    if header[:4] not in _PCAP_MAGIC:
        raise InvalidCaptureError("not a pcap file")
    if len(header) < FILE_HEADER_LEN:
        raise InvalidCaptureError("file header is cut")
    byte_order, fraction_ns = _PCAP_MAGIC[header[:4]]
    return PcapHeader(
        byte_order,
        fraction_ns,
        struct.unpack_from(f"{byte_order}I", header, 20)[0] & 0xFFFF,
    )


def read_pcap_records(
    stream: BinaryIO, header: PcapHeader, raw: bool = False
) -> Iterator[Packet]:
    """Yield records from the current stream position. With ``raw``, each frame is prefixed with its record header."""
    byte_order, fraction_ns, link_type = header
    unpack = struct.Struct(f"{byte_order}4I").unpack
    read = stream.read
    while record_header := read(RECORD_HEADER_LEN):
        if len(record_header) < RECORD_HEADER_LEN:
            raise InvalidCaptureError("a record overruns the file")
        seconds, fraction, cap_len, orig_len = unpack(record_header)
        frame = (
            read(cap_len)
            if cap_len <= _MAX_DIRECT_READ_BYTES
            else _read(stream, cap_len)
        )
        if len(frame) < cap_len:
            raise InvalidCaptureError("a record overruns the file")
        yield seconds * 1_000_000_000 + fraction * fraction_ns, link_type, orig_len, (
            record_header + frame if raw else frame
        )


def skip_records(
    stream: BinaryIO, header: PcapHeader, start: int, stop: int, file_len: int
) -> tuple[int, int]:
    """Skip the complete records that begin in ``[start, stop)`` and return their count and end offset.

    An end offset before ``stop`` means that the record at that offset extends past EOF.
    """
    unpack = struct.Struct(f"{header.byte_order}8xI4x").unpack
    count = 0
    while start < stop and start + RECORD_HEADER_LEN <= file_len:
        stream.seek(start)
        end = start + RECORD_HEADER_LEN + unpack(stream.read(RECORD_HEADER_LEN))[0]
        if end > file_len:
            break
        start, count = end, count + 1
    return count, start


def _read_pcapng_blocks(stream: BinaryIO) -> Iterator[tuple[int | None, str, bytes]]:
    """Yield each block's type (None for a section header), byte order and body."""
    byte_order = None
    while prefix := stream.read(12):
        if len(prefix) < 12:
            raise InvalidCaptureError("a block is cut")
        is_section_header = prefix.startswith(_SECTION_BLOCK)
        if is_section_header and not (
            byte_order := _SECTION_BYTE_ORDER.get(prefix[8:])
        ):
            raise InvalidCaptureError("a section lacks its byte-order mark")
        block_type, block_len = struct.unpack_from(f"{byte_order}2I", prefix)
        if block_len < (16 if is_section_header else 12):
            raise InvalidCaptureError("a block is too short for its contents")
        block = prefix + _read(stream, block_len - 12)
        if len(block) < block_len:
            raise InvalidCaptureError("a block is cut")
        if block[-4:] != block[4:8]:
            raise InvalidCaptureError("a block has two different lengths")
        yield None if is_section_header else block_type, byte_order, block[8:-4]


def _parse_interface_block(byte_order: str, body: bytes) -> tuple[int, int]:
    """Return an interface's link type and timestamp resolution in ticks per second."""
    offset, resolution = 8, 6
    while offset + 4 <= len(body):
        code, length = struct.unpack_from(f"{byte_order}2H", body, offset)
        if code == _END_OF_OPTIONS:
            break
        if code == _TICK_OPTION and length and offset + 4 < len(body):
            resolution = body[offset + 4]
        offset += 4 + (length + 3) // 4 * 4
    if offset > len(body):
        raise InvalidCaptureError("a block is too short for its contents")
    return struct.unpack_from(f"{byte_order}H", body)[0], (
        2 ** (resolution - 128) if resolution >= 128 else 10**resolution
    )


def _read_pcapng_packets(stream: BinaryIO) -> Iterator[Packet]:
    interfaces: list[tuple[int, int]] = []
    for block_type, byte_order, body in _read_pcapng_blocks(stream):
        if block_type is None:
            interfaces = []
        elif block_type == _INTERFACE_BLOCK:
            interfaces.append(_parse_interface_block(byte_order, body))
        elif block_type == _PACKET_BLOCK:
            interface_id, ts_high, ts_low, cap_len, orig_len = struct.unpack_from(
                f"{byte_order}5I", body.ljust(20, b"\0")
            )
            if 20 + cap_len > len(body):
                raise InvalidCaptureError("a block is too short for its contents")
            if interface_id >= len(interfaces):
                raise InvalidCaptureError("a packet's interface is undeclared")
            link_type, ticks_per_second = interfaces[interface_id]
            ts_ns = (ts_high << 32 | ts_low) * 1_000_000_000 // ticks_per_second
            if ts_ns >= 2**63:
                raise InvalidCaptureError("a packet's time is out of range")
            yield ts_ns, link_type, orig_len, body[20 : 20 + cap_len]


def _read_gzip_packets(stream: BinaryIO) -> Iterator[Packet]:
    try:
        with io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16) as decompressed:
            yield from read_pcap_records(decompressed, read_pcap_header(decompressed))
    except (gzip.BadGzipFile, EOFError, zlib.error) as error:
        raise InvalidCaptureError("the archive does not unpack to its end") from error


def read_packets(
    stream: BinaryIO, formats: tuple[str, ...], raw: bool = False
) -> Iterator[Packet]:
    """Read packets from the start of a file. The detected format must be one of ``formats``."""
    stream.seek(0)
    magic = stream.read(4)
    stream.seek(0)
    file_format = detect_format(magic)
    if file_format == "other":
        raise InvalidCaptureError("not a capture file" if magic else "empty file")
    if file_format not in formats:
        raise InvalidCaptureError(f"format {file_format} is not accepted")
    if file_format == "pcap":
        return read_pcap_records(stream, read_pcap_header(stream), raw)
    return (
        _read_pcapng_packets(stream)
        if file_format == "pcapng"
        else _read_gzip_packets(stream)
    )
