"""Byte-by-byte reference implementation of TCP stream reassembly and TLS hello and DNS message extraction."""

from __future__ import annotations

from contextlib import suppress
from itertools import count, takewhile

from tests.brute_force import group_by
from tests.brute_force.frames import Cursor, Packet, decode_uint


def split_connections(packets: list[Packet]):
    for flow in group_by(
        (p for p in packets if p.transport), lambda p: (p.feed, p.path, p.connection)
    ).values():
        current, last_syn = [], None
        for p in flow:
            if (
                p.transport == "tcp"
                and p.flags & 0x12 == 0x02
                and (p.src, p.seq) != last_syn
            ):
                yield from filter(None, [current])
                current, last_syn = [], (p.src, p.seq)
            current.append(p)
        yield current


def reassemble_byte_streams(packets: list[Packet]):
    """Yield each stream's (segment, offset) pairs and a mapping from captured offset to (byte, source packet)."""
    for connection in split_connections(packets):
        with_payload = (p for p in connection if p.transport == "tcp" and p.payload)
        for segments in group_by(with_payload, lambda p: p.src).values():
            seq_numbers, offsets = [p.seq + bool(p.flags & 0x02) for p in segments], [0]
            for prev_seq, seq in zip(seq_numbers, seq_numbers[1:]):
                offsets.append(offsets[-1] + (seq - prev_seq + 2**31) % 2**32 - 2**31)
            min_offset = min(offsets)
            segment_offsets = [
                (p, offset - min_offset) for p, offset in zip(segments, offsets)
            ]
            yield segment_offsets, {
                i: (byte, p)
                for p, start in reversed(segment_offsets)
                for i, byte in enumerate(p.payload, start)
            }


def _read_contiguous_bytes(buffer: dict, offsets) -> bytes:
    return bytes(
        buffer[offset][0] for offset in takewhile(buffer.__contains__, offsets)
    )


def complete_client_hellos(packets: list[Packet]):
    for segment_offsets, buffer in reassemble_byte_streams(packets):
        for p, start in (
            (p, start)
            for p, start in segment_offsets
            if p.opens_handshake and p.payload[5] == 1
        ):
            length = 9 + decode_uint(p.payload[6:9])
            hello = p.payload[:length] + _read_contiguous_bytes(
                buffer, range(start + len(p.payload), start + length)
            )
            if len(hello) == length:
                yield p, hello


def _parse_dns_name(cursor: Cursor, message: bytes, pointer_limit: int) -> list[bytes]:
    labels = []
    while 0 < (length := cursor.take(1)[0]) < 64:
        labels.append(cursor.take(length))
    if length:
        pointer = (length - 192) * 256 + cursor.take(1)[0]
        if not 0 <= pointer < pointer_limit:
            raise IndexError
        labels += _parse_dns_name(Cursor(message[pointer:]), message, pointer)
    if len(b".".join(labels)) > 253:
        raise IndexError
    return labels


def _parse_dns_message(message: bytes) -> tuple[bool, list[str], list[tuple]]:
    cursor = Cursor(message)
    header = bytes(12)
    questions = []
    answers = []
    with suppress(IndexError):
        header = cursor.take(12)
        for _ in range(decode_uint(header[4:6])):
            labels, _ = _parse_dns_name(
                cursor, message, len(message) - len(cursor.rest)
            ), cursor.take(4)
            questions.append(b".".join(labels).lower().decode("latin-1"))
        for _ in range(decode_uint(header[6:8])):
            _, record_header = _parse_dns_name(
                cursor, message, len(message) - len(cursor.rest)
            ), cursor.take(8)
            answers.append(
                (
                    decode_uint(record_header[:2]),
                    decode_uint(record_header[4:]),
                    cursor.field(2).rest,
                )
            )
    return header[2] >= 128, questions, answers


def dns_messages(packets: list[Packet]):
    """Yield (packet, is_response, question names, answers) for each DNS message."""
    yield from (
        (p, *_parse_dns_message(p.payload))
        for p in packets
        if p.is_dns and p.transport == "udp"
    )
    for _, buffer in reassemble_byte_streams([p for p in packets if p.is_dns]):
        cursor = Cursor(data := _read_contiguous_bytes(buffer, count()))
        with suppress(IndexError):
            while True:
                message = cursor.field(2).rest
                yield buffer[len(data) - len(cursor.rest) - 1][1], *_parse_dns_message(
                    message
                )
