"""Reference packet decoder that parses one frame at a time."""

from __future__ import annotations

from contextlib import suppress


def decode_uint(data: bytes) -> int:
    return int.from_bytes(data, "big")


def address_text(address: bytes) -> str:
    if len(address) == 4:
        return ".".join(map(str, address))
    return address.hex(":", 1 if len(address) == 6 else 2)


class Cursor:
    def __init__(self, data: bytes) -> None:
        self.rest = data

    def take(self, length: int) -> bytes:
        if length > len(self.rest):
            raise IndexError
        chunk, self.rest = self.rest[:length], self.rest[length:]
        return chunk

    def field(self, width: int) -> Cursor:
        return Cursor(self.take(decode_uint(self.take(width))))


def _parse_extensions(hello: bytes):
    body = Cursor(hello[6:]).field(3)
    body.take(34)
    body.field(1)
    if hello[5] == 1:
        body.field(2)
        body.field(1)
    else:
        body.take(3)
    extensions = body.field(2)
    while extensions.rest:
        yield decode_uint(extensions.take(2)), extensions.field(2)


def parse_alpn(hello: bytes) -> list[str]:
    names = []
    with suppress(IndexError):
        for extension_type, content in _parse_extensions(hello):
            protocol_list = content.field(2) if extension_type == 16 else Cursor(b"")
            while protocol_list.rest:
                names.append(protocol_list.field(1).rest.decode("latin-1"))
    return names


def parse_server_name(hello: bytes) -> str | None:
    with suppress(IndexError, StopIteration):
        sni_list = next(
            content
            for extension_type, content in _parse_extensions(hello)
            if extension_type == 0
        ).field(2)
        if sni_list.take(1) == b"\0":
            return sni_list.field(2).rest.decode("latin-1")
    return None


def parse_server_names(hello: bytes) -> list[str]:
    names = []
    with suppress(IndexError):
        for extension_type, content in _parse_extensions(hello):
            sni_list = content.field(2) if extension_type == 0 else Cursor(b"")
            while sni_list.rest:
                names.append((sni_list.take(1), sni_list.field(2).rest))
    return [
        name.lower().decode("latin-1")
        for name_type, name in names
        if name and name_type == b"\0"
    ]


class Packet:
    version = ip_offset = header_len = protocol = src_ip = dst_ip = outer_src = (
        outer_dst
    ) = None
    transport = src_port = dst_port = payload = src = dst = side = feed = None

    def __init__(
        self, frame: bytes, link_type: int, all_link_types: bool = False, **columns
    ) -> None:
        vars(self).update(columns, frame=frame, link_type=link_type, size=0)
        if link_type == 101:
            self._read_ip(0, (4, 6))
            if self.version:
                self.size, self.outer_src, self.outer_dst = (
                    len(frame) - self.header_len,
                    self.src_ip,
                    self.dst_ip,
                )
        elif link_type == 1 and len(frame) >= 14:
            self.size = len(frame) - 14
            self.outer_src = address_text(frame[6:12])
            self.outer_dst = address_text(frame[:6])
            offset = 12
            while frame[offset : offset + 2].hex() in ("8100", "88a8"):
                offset += 4
            self._read_ip(
                offset + 2,
                {"0800": (4,), "86dd": (6,)}.get(frame[offset : offset + 2].hex(), ()),
            )
        elif all_link_types and link_type in (0, 113, 228, 229, 276):
            self._read_host_frame()
        payload = self.payload or b""
        self.is_dns = 53 in (self.src_port, self.dst_port)
        self.is_empty_tcp = self.transport == "tcp" and not payload
        self.is_relevant = (
            bool(self.version) and not self.is_dns and not self.is_empty_tcp
        )
        self.is_tls = (
            self.transport == "tcp"
            and len(payload) >= 5
            and 20 <= payload[0] <= 23
            and payload[1] == 3
        )
        self.opens_handshake = self.is_tls and len(payload) >= 9 and payload[0] == 22
        if self.opens_handshake and 9 + decode_uint(payload[6:9]) <= len(payload):
            self.side = {1: "client", 2: "server"}.get(payload[5])
        self.alpn = parse_alpn(payload) if self.side else []
        self.has_h1 = self.side == "server" and any(
            name.startswith("http/1") for name in self.alpn
        )
        self.has_h2 = self.side == "server" and any("h2" in name for name in self.alpn)
        self.heading = (self.outer_src, self.outer_dst, self.src_port, self.dst_port)
        self.connection = self.transport and (
            self.transport,
            *sorted([self.src, self.dst]),
        )

    def _read_host_frame(self) -> None:
        frame = self.frame
        link_header_len = offset = {0: 4, 113: 16, 276: 20}.get(self.link_type, 0)
        if self.link_type == 0:
            address_family = min(
                int.from_bytes(frame[:4], byte_order)
                for byte_order in ("big", "little")
            )
            version = {2: 4, 24: 6, 28: 6, 30: 6}.get(address_family)
        elif link_header_len:
            ethertype = frame[14:16] if self.link_type == 113 else frame[:2]
            while ethertype.hex() in ("8100", "88a8"):
                ethertype = frame[offset + 2 : offset + 4]
                offset = offset + 4
            version = {"0800": 4, "86dd": 6}.get(ethertype.hex())
        else:
            version = 4 if self.link_type == 228 else 6
        self._read_ip(offset, (version,))
        self.size = max(
            len(frame) - (link_header_len or self.header_len or len(frame)), 0
        )
        self.outer_src, self.outer_dst = self.src_ip, self.dst_ip

    def _read_ip(self, offset: int, expected_versions: tuple[int, ...]) -> None:
        data = self.frame[offset:]
        if not data or data[0] >> 4 not in expected_versions:
            return
        version = data[0] >> 4
        header_len = 4 * (data[0] & 15) if version == 4 else 40
        if not 20 <= header_len <= len(data):
            return
        declared_len = (
            decode_uint(data[2:4]) if version == 4 else 40 + decode_uint(data[4:6])
        )
        self.datagram = data = (
            data if declared_len < header_len else data[:declared_len]
        )
        self.version, self.ip_offset, self.header_len, self.inner_at = (
            version,
            offset,
            header_len,
            header_len,
        )
        if version == 4:
            addresses, self.protocol, frag_offset = (
                (data[12:16], data[16:20]),
                data[9],
                decode_uint(data[6:8]) % 8192,
            )
        else:
            addresses, self.protocol, frag_offset = (
                (data[8:24], data[24:40]),
                data[6],
                0,
            )
            while self.protocol in (0, 43, 44, 60) and not frag_offset:
                header = data[self.inner_at :]
                length = 8 if self.protocol == 44 else 8 + 8 * decode_uint(header[1:2])
                if length > len(header):
                    break
                frag_offset = self.protocol == 44 and decode_uint(header[2:4]) // 8
                self.protocol, self.inner_at = header[0], self.inner_at + length
        self.src_ip, self.dst_ip = map(address_text, addresses)
        segment = data[self.inner_at :]
        length, min_length = {
            17: (8, 8),
            6: (decode_uint(segment[12:13]) // 16 * 4, 20),
        }.get(self.protocol, (0, 1))
        if not frag_offset and min_length <= length <= len(segment):
            self.transport = "tcp" if self.protocol == 6 else "udp"
            self.payload, self.seq, self.flags = (
                segment[length:],
                decode_uint(segment[4:8]),
                decode_uint(segment[13:14]),
            )
            self.src_port, self.dst_port = decode_uint(segment[:2]), decode_uint(
                segment[2:4]
            )
            self.src, self.dst = (
                f"{self.src_ip}:{self.src_port}",
                f"{self.dst_ip}:{self.dst_port}",
            )

    def masked_datagram(self, mask_ip=True, mask_port=True) -> bytes:
        data = bytearray(self.datagram)
        if mask_ip and self.version == 4:
            data[12:20] = bytes(8)
        elif mask_ip:
            data[8:40] = (bytes(15) + b"\x01") * 2
        if mask_port and self.transport:
            data[self.inner_at : self.inner_at + 4] = bytes(4)
        return bytes(data)

    def full_vector(self, mask_ip=True, mask_port=True) -> bytes:
        data = self.masked_datagram(mask_ip, mask_port)
        if self.transport == "udp":
            return (
                data[: self.header_len]
                + data[self.inner_at : self.inner_at + 8]
                + bytes(12)
                + self.payload
            )
        return data

    def vector(self, mask_ip=True, mask_port=True) -> bytes:
        return self.full_vector(mask_ip, mask_port)[:1500].ljust(1500, b"\0")


def directions(flow: list[Packet]) -> list[int]:
    return [1 if packet.heading == flow[0].heading else -1 for packet in flow]


def gaps_ns(flow: list[Packet]) -> list[int]:
    return [current.ts_ns - previous.ts_ns for previous, current in zip(flow, flow[1:])]


def num_bytes(packets) -> int:
    return sum(len(packet.frame) for packet in packets)


def pad_or_truncate(values: list, length: int) -> list:
    return (values + [0] * length)[:length]


def flow_row(flow: list[Packet]) -> tuple:
    """Return a flow's features in column order: d, http2, https, label, num_bytes, num_packets, p, t, tls."""
    return (
        pad_or_truncate(directions(flow), 30),
        int(any(packet.has_h2 for packet in flow)),
        int(any(packet.has_h1 for packet in flow)),
        flow[0].label,
        num_bytes(flow),
        len(flow),
        pad_or_truncate([packet.size for packet in flow], 30),
        pad_or_truncate([gap / 1e9 for gap in gaps_ns(flow)], 30),
        int(any(packet.is_tls for packet in flow)),
    )
