"""Builders for the synthetic frames, TLS hello messages and capture files used in tests."""

from __future__ import annotations

import struct
from ipaddress import ip_address

CLIENT_MAC = bytes.fromhex("02000a00001f")
SERVER_MAC = bytes.fromhex("0200c6120001")


def length_prefixed(data: bytes, width: int) -> bytes:
    return len(data).to_bytes(width, "big") + data


def tcp(payload=b"", sport=40000, dport=443, seq=1, options=b"", flags=0x18) -> bytes:
    data_offset = (20 + len(options)) // 4 << 4
    return (
        struct.pack(
            ">HHIIBBHHH",
            sport,
            dport,
            seq % 2**32,
            1,
            data_offset,
            flags,
            100,
            0xABCD,
            0,
        )
        + options
        + payload
    )


def udp(payload=b"", sport=40000, dport=7777) -> bytes:
    return struct.pack(">HHHH", sport, dport, 8 + len(payload), 0xCAFE) + payload


def ipv4(
    body: bytes,
    protocol=6,
    src="10.0.0.1",
    dst="10.0.0.2",
    options=b"",
    fragment=0,
    length=None,
) -> bytes:
    length = 20 + len(options) + len(body) if length is None else length
    header = struct.pack(
        ">BBHHHBBH",
        0x45 + len(options) // 4,
        0,
        length,
        1,
        fragment,
        64,
        protocol,
        0xBEEF,
    )
    return header + ip_address(src).packed + ip_address(dst).packed + options + body


def ipv6(
    body: bytes, protocol=6, src="2001:db8::1", dst="2001:db8::2", extensions=()
) -> bytes:
    """Build an IPv6 packet. ``extensions`` holds (header type, bytes after the Next Header field) pairs."""
    for header_type, header_data in reversed(extensions):
        body = bytes([protocol]) + header_data + body
        protocol = header_type
    header = struct.pack(">IHBB", 6 << 28, len(body), protocol, 64)
    return header + ip_address(src).packed + ip_address(dst).packed + body


def ethernet(body: bytes, ether_type=None, tags=(), reply=False, padding=0) -> bytes:
    ether_type = ether_type or (0x86DD if body[0] >> 4 == 6 else 0x0800)
    addresses = CLIENT_MAC + SERVER_MAC if reply else SERVER_MAC + CLIENT_MAC
    vlan_headers = b"".join(struct.pack(">HH", tag, 7) for tag in tags)
    return (
        addresses + vlan_headers + struct.pack(">H", ether_type) + body + bytes(padding)
    )


def tcp_frame(payload=b"", reply=False, seq=1, port=40000, flags=0x18) -> bytes:
    """Build an Ethernet/IPv4/TCP frame from client to server, or from server to client if ``reply`` is set."""
    if reply:
        return ethernet(
            ipv4(
                tcp(payload, 443, port, seq, flags=flags),
                src="10.0.0.2",
                dst="10.0.0.1",
            ),
            reply=True,
        )
    return ethernet(ipv4(tcp(payload, port, 443, seq, flags=flags)))


def extension(kind: int, content: bytes) -> bytes:
    return struct.pack(">H", kind) + length_prefixed(content, 2)


def alpn(*names: bytes) -> bytes:
    return extension(
        16, length_prefixed(b"".join(length_prefixed(name, 1) for name in names), 2)
    )


def server_name(name: bytes, kind=b"\0") -> bytes:
    return extension(0, length_prefixed(kind + length_prefixed(name, 2), 2))


def dns_query(*labels: bytes, flags=0x0100, questions=1) -> bytes:
    return (
        struct.pack(">6H", 7, flags, questions, 0, 0, 0)
        + b"".join(length_prefixed(label, 1) for label in labels)
        + bytes(5)
    )


def dns_response(name: bytes, *answers: tuple[int, int, bytes]) -> bytes:
    """Build a DNS response from (type, TTL, data) ``answers``, each with a compression pointer to the question name."""
    records = (
        struct.pack(">3HI", 0xC00C, record_type, 1, ttl) + length_prefixed(data, 2)
        for record_type, ttl, data in answers
    )
    return (
        struct.pack(">6H", 7, 0x8180, 1, len(answers), 0, 0)
        + length_prefixed(name, 1)
        + bytes(5)
        + b"".join(records)
    )


def hello(extensions: bytes | None, server=True, session_id=b"") -> bytes:
    cipher_and_compression = (
        b"\x13\x01\x00"
        if server
        else length_prefixed(b"\x13\x01\x13\x02", 2) + length_prefixed(b"\x00", 1)
    )
    body = (
        b"\x03\x03"
        + bytes(range(32))
        + length_prefixed(session_id, 1)
        + cipher_and_compression
    )
    body += b"" if extensions is None else length_prefixed(extensions, 2)
    return b"\x16\x03\x03" + length_prefixed(
        (b"\x02" if server else b"\x01") + length_prefixed(body, 3), 2
    )


def pcap(frames, timestamps=None, link_type=1, order="<", nanoseconds=False) -> bytes:
    timestamps = timestamps or [
        1_741_000_000 * 10**9 + 1_000_000 * i * i for i in range(len(frames))
    ]
    chunks = [
        struct.pack(
            f"{order}IHHiIII",
            0xA1B23C4D if nanoseconds else 0xA1B2C3D4,
            2,
            4,
            0,
            0,
            65535,
            link_type,
        )
    ]
    for frame, ts_ns in zip(frames, timestamps):
        fraction = ts_ns % 10**9 if nanoseconds else ts_ns % 10**9 // 1000
        chunks += [
            struct.pack(f"{order}4I", ts_ns // 10**9, fraction, len(frame), len(frame)),
            frame,
        ]
    return b"".join(chunks)


def conversation(length: int) -> list[bytes]:
    return [tcp_frame(b"x" * (i % 700), reply=i % 3 == 1) for i in range(length)]


def block(kind: int, body: bytes, order="<") -> bytes:
    body += bytes(-len(body) % 4)
    total_length = struct.pack(f"{order}I", len(body) + 12)
    return struct.pack(f"{order}I", kind) + total_length + body + total_length


def section(order="<") -> bytes:
    return block(0x0A0D0D0A, struct.pack(f"{order}IHHq", 0x1A2B3C4D, 1, 0, -1), order)


def interface(link_type=1, resolution=None, order="<") -> bytes:
    options = struct.pack(f"{order}HH", 2, 3) + b"eth\0"
    if resolution is not None:
        options += struct.pack(f"{order}HHB3x", 9, 1, resolution)
    return block(
        1, struct.pack(f"{order}HHI", link_type, 0, 65535) + options + bytes(4), order
    )


def packet_block(frame: bytes, ticks: int, interface_id=0, order="<") -> bytes:
    header = struct.pack(
        f"{order}5I",
        interface_id,
        ticks >> 32,
        ticks % 2**32,
        len(frame),
        len(frame) + 4,
    )
    return block(6, header + frame, order)
