"""Generate a small test dataset of edge-case rows. All data, including the corrupt records, is synthetic."""

from __future__ import annotations

import gzip
import math
import random
import struct
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapweave.schemas import flow_columns
from tapweave.sources.tables import TABLES
from tests import wire

CLASSES = {
    0: "chat",
    1: "vpn_mail",
    2: "mail",
    3: "a_b",
    4: "5%",
    7: "it's\\",
    8: "vpn_chat",
    300: "prüf",
}
STEMS = [
    "chat",
    "vpn_mail",
    "mail/chat",
    "aXb",
    "a_b",
    "5% + x",
    "it's\\",
    "vpn_chat",
    "prüf",
    "Chat",
    "_chat",
    ".mail",
]
START = datetime(2025, 3, 3)
START_NS = 1_740_960_000 * 10**9


def _make_hello(rng: random.Random, is_server: bool) -> bytes:
    protocol_choices = [
        b"h2",
        b"h2c",
        b"H2",
        b"http/1.1",
        b"http/1",
        b"xhttp/1",
        b"",
        b"\xe9 ,",
        b"imap",
    ]
    protocols = rng.choices(protocol_choices, k=rng.randrange(4))
    extension_choices = [
        wire.alpn(*protocols),
        wire.alpn(*protocols),
        wire.alpn(b"spdy"),
        wire.extension(0, wire.alpn(b"h2")),
        wire.extension(21, bytes(rng.randrange(1500))),
        wire.extension(16, b""),
        wire.extension(16, b"\x00\x20\x02h2"),
        wire.extension(16, wire.length_prefixed(b"\x02ok\x09h2", 2)),
        wire.extension(16, wire.length_prefixed(b"\x02h2", 2) + b"\x01x"),
        b"\x00\x10\x7f\xff\x00\x03\x02h2",
        b"\x00",
    ]
    extensions = (
        None
        if rng.random() < 0.1
        else b"".join(rng.choices(extension_choices, k=rng.randrange(4)))
    )
    return wire.hello(
        extensions, is_server, rng.randbytes(rng.choice([0, 32]))
    ) + rng.choice([b"", wire.alpn(b"h2")])


def _make_frame(rng: random.Random, link_type: int, hosts: tuple[int, int]) -> bytes:
    is_reply = rng.random() < 0.45
    src, dst = hosts[::-1] if is_reply else hosts
    ports = rng.choice([(40000, 443)] * 6 + [(9, 10), (53, 999), (5353, 5353)])[
        :: -1 if is_reply else 1
    ]
    payload = rng.choice(
        [
            b"",
            rng.randbytes(rng.randrange(60)),
            rng.randbytes(rng.randrange(1440, 1600)),
            b"\x17\x03\x03\x00\x01x",
        ]
        + [
            b"\x16\x03\x03\x00",
            _make_hello(rng, is_reply),
            _make_hello(rng, is_reply),
            b"\x16\x03\x03\x00\x28\x02" + rng.randbytes(9),
        ]
    )
    protocol = rng.choice([6, 6, 6, 6, 17, 17, 1])
    ip_payload = wire.udp(payload, *ports)
    if protocol == 6:
        ip_payload = wire.tcp(
            payload, *ports, rng.randrange(-300, 300), bytes(rng.choice([0, 0, 12]))
        )
    if hosts[0] % 3:
        options = bytes(rng.choice([0, 0, 8]))
        fragment = rng.choice([0] * 9 + [0x2000, 0x4000, 185])
        length = rng.choice([None] * 12 + [0, 19, 24, 60000])
        frame = wire.ipv4(
            ip_payload,
            protocol,
            f"10.0.0.{src}",
            f"10.0.0.{dst}",
            options,
            fragment,
            length,
        )
    else:
        headers = [
            (0, bytes(7)),
            (60, b"\x01" + bytes(14)),
            (43, b"\xc8" + bytes(6)),
            (44, b"\x09\x00\x01" + bytes(4)),
        ]
        headers.append((44, b"\x00\x00\x08" + bytes(4)))
        header_chain = rng.choices(
            headers, [3, 3, 1, 2, 1], k=rng.choice([0, 0, 0, 1, 2, 12])
        )
        frame = wire.ipv6(
            ip_payload,
            protocol,
            f"2001:db8::a{src:x}",
            f"2001:db8::a{dst:x}",
            header_chain,
        )
    if link_type != 101:
        vlan_tags = rng.choices([0x8100, 0x88A8], k=rng.choice([0] * 6 + [1, 2, 40]))
        ethertype_override = rng.choice([None] * 20 + [0x0806, 0x0800, 0x86DD])
        frame = wire.ethernet(
            frame, ethertype_override, vlan_tags, is_reply, rng.choice([0, 0, 6])
        )
    corruption_sample = rng.random()
    if corruption_sample < 0.1:
        return frame[: rng.randrange(min(len(frame), 120))]
    if corruption_sample < 0.2:
        offset = rng.randrange(min(len(frame), 140))
        return frame[:offset] + rng.randbytes(1) + frame[offset + 1 :]
    return frame


def _make_flow(
    rng: random.Random, num_packets: int, link_type: int
) -> tuple[list[bytes], list[int]]:
    first_host = rng.randrange(1, 120)
    hosts = (first_host, first_host + rng.choice([0, 1, 1, 3]))
    timestamps = []
    ts_ns = START_NS + rng.randrange(2 * 86_400) * 10**9
    for _ in range(num_packets):
        ts_ns += rng.choice(
            [0, 1, -5000, 10**6, 10**6, 60 * 10**9, 60 * 10**9 + 1, 200 * 10**9]
        )
        timestamps.append(rng.randrange(999) if rng.random() < 0.01 else ts_ns)
    return [_make_frame(rng, link_type, hosts) for _ in range(num_packets)], timestamps


def _make_segmented_hellos(rng: random.Random) -> list[bytes]:
    """Build ServerHello segments with reordering, conflicting retransmissions, loss and 32-bit sequence wraparound."""
    frames = []
    for port in range(50_000, 50_024):
        hello = wire.hello(
            wire.extension(21, bytes(rng.choice([5, 900, 3000])))
            + wire.alpn(b"h2", b"x")
        )
        seq = rng.choice([-20, 65_500, 1000, 512 - len(hello)])
        boundaries = [0, *sorted(rng.sample(range(9, len(hello)), 3)), len(hello)]
        segments = [
            (start, hello[start:end])
            for start, end in zip(boundaries, boundaries[1:])
            if rng.random() < 0.9
        ]
        segments += rng.choices(
            [(len(hello) - 4, b"H3\x01y!"), (0, hello[:12]), (3, hello[3:40])],
            k=rng.randrange(3),
        )
        rng.shuffle(segments)
        frames += [
            wire.tcp_frame(data, True, seq + start, port) for start, data in segments
        ]
    return frames


def _make_hostname_and_flag_frames() -> list[bytes]:
    """Build TLS hellos and DNS messages with valid and malformed hostnames, plus TCP connections in every state."""
    sni = wire.server_name(b"a.example")
    hello_extensions = [
        sni,
        wire.alpn(b"h2") + sni + wire.server_name(b"b"),
        wire.server_name(b"\xe9"),
        sni[:-1],
    ]
    hello_extensions += [
        wire.server_name(b"c", kind=b"\1"),
        wire.extension(0, b""),
        wire.server_name(b""),
    ]
    query = wire.dns_query(b"a", b"example")
    messages = [query, query[:17], query[:22], query[:14] + b"\xc0\x0c"]
    messages += [wire.dns_query(), wire.dns_query(*[b"x"] * 127)]
    messages += [
        wire.dns_query(b"b", flags=0x8180),
        wire.dns_query(b"c", questions=0),
        wire.dns_query(b"d" * 64),
    ]
    segments = [
        wire.tcp(wire.hello(extensions, server=False))
        for extensions in hello_extensions
    ]
    long_hello = wire.hello(
        wire.extension(21, bytes(1800)) + sni + wire.alpn(b"h2"), server=False
    )
    segments += [
        wire.tcp(long_hello[start : start + 700], sport=77, seq=start)
        for start in (1400, 0, 700)
    ]
    segments += [
        wire.tcp(wire.length_prefixed(message, 2), dport=53) for message in messages
    ]
    for port, flag_sequence in enumerate(
        [(0x02, 0x02, 0x12, 0x11), (0x02,), (0x12, 0x04), (0x10,)]
    ):
        segments += [wire.tcp(sport=port, flags=flags) for flags in flag_sequence]
    datagrams = [
        *map(wire.ipv4, segments),
        *(wire.ipv4(wire.udp(message, dport=53), 17) for message in messages),
    ]
    return list(map(wire.ethernet, datagrams))


def _convert_link_type(rng: random.Random, link_type: int, frame: bytes) -> bytes:
    """Replace a frame's Ethernet header with the header for the given link type."""
    address_family = rng.choice([2, 2, 24, 28, 30, 7]).to_bytes(
        4, rng.choice(["big", "little"])
    )
    headers = {
        0: address_family,
        1: frame[:14],
        113: bytes(2) + frame[:14],
        276: frame[12:14] + bytes(18),
    }
    return headers.get(link_type, b"") + frame[14:]


def _make_dns_and_client_hello_frames(rng: random.Random) -> list[bytes]:
    """Build DNS responses over UDP and TCP, and ClientHellos on reused ports with valid and malformed extensions."""
    extension_choices = [
        wire.extension(10, wire.length_prefixed(b"\x0a\x0a\x00\x1d", 2)),
        wire.extension(11, b"\x02\x00\x0a"),
        b"",
    ]
    extension_choices += [
        wire.extension(0xFAFA, b""),
        wire.extension(10, b"\0\0x"),
        wire.extension(10, b"\0\1x"),
        b"\0",
    ]
    frames = []
    for client_port in range(150):
        answers = [
            (
                rng.choice([1, 1, 5, 28]),
                rng.choice([0, 1, 2**32 - 1]),
                bytes([10, 0, 0, 2]),
            )
        ] * rng.randrange(3)
        message = wire.dns_response(rng.choice([b"a", b"B", b"\xc9"]), *answers)[
            : rng.choice([None] * 3 + [-1, 11])
        ]
        tcp_stream = wire.length_prefixed(message, 2) * 2
        ip_payloads = [
            (
                wire.tcp(
                    tcp_stream[offset : offset + 30], 53, client_port, offset - 20
                ),
                6,
            )
            for offset in range(0, len(tcp_stream), 25)
        ]
        ip_payloads = rng.choice(
            [
                [(wire.udp(message, 53, 999), 17)],
                rng.choices(ip_payloads, k=2 * len(ip_payloads)),
            ]
        )
        frames += [
            wire.ethernet(wire.ipv4(*payload_and_protocol, "10.0.0.9", "10.0.0.1"))
            for payload_and_protocol in ip_payloads
        ]
        hello = wire.hello(
            rng.choice([None, *[b"".join(rng.choices(extension_choices, k=3))] * 5]),
            server=False,
        )
        port = rng.randrange(1, 4)
        seq = rng.choice([-9, 65_500])
        frames.append(wire.tcp_frame(hello[:20], seq=seq, port=port, flags=0x02))
        frames += [wire.tcp_frame(hello[20:], seq=seq + 21, port=port)] * rng.choice(
            [0, 1, 1, 2]
        )
    return frames


def _make_host_packets(rng: random.Random) -> list[dict]:
    packets = []
    for i in range(30):
        path = f"tap/{rng.choice(STEMS)}{i}.pcap"
        link_types = rng.sample([0, 1, 113, 228, 229, 276, -1, 2**16], 2)
        for idx, (frame, ts_ns) in enumerate(
            zip(*_make_flow(rng, rng.choice([9, 40]), 1))
        ):
            link_type = rng.choice(link_types)
            packets.append(
                (
                    path,
                    idx,
                    rng.choice([ts_ns] * 30 + [-1]),
                    link_type,
                    _convert_link_type(rng, link_type, frame),
                )
            )
    indexed_frames = enumerate(_make_dns_and_client_hello_frames(rng))
    packets += [
        (
            "tap/named_chat.pcap",
            700 * position,
            START_NS + position // 9 * 3 * 10**9,
            1,
            frame,
        )
        for position, frame in indexed_frames
    ]
    metadata_choices = [
        {"orig_len": orig_len, "exported_at": START}
        for orig_len in (None, -1, 60, 2**32)
    ]
    rows = [
        dict(zip(("path", "idx", "ts_ns", "link_type", "frame"), packet))
        | rng.choice(metadata_choices)
        for packet in packets
    ]
    return rng.sample(rows + rows[::7], len(rows) + len(rows[::7]))


def _packets(rng: random.Random) -> list[dict]:
    flows = [("gateway/vpn_chat.pcap", 1, *_make_flow(rng, 900, 1))]
    for i in range(70):
        link_type = rng.choice([1, 1, 1, 101, 101, 147])
        num_packets = rng.choice([1, 9, 10, 11, 29, 30, 31, 32, 45, 102])
        flows.append(
            (
                f"tap/{rng.choice(STEMS)}{i}.pcap",
                link_type,
                *_make_flow(rng, num_packets, link_type),
            )
        )
    hello_frames = _make_segmented_hellos(rng)
    flows.append(
        ("tap/split_mail.pcap", 1, hello_frames, [START_NS] * len(hello_frames))
    )
    hostname_frames = _make_hostname_and_flag_frames()
    flows += [
        (
            f"tap/named_{stem}.pcap",
            1,
            hostname_frames,
            range(START_NS, START_NS + len(hostname_frames)),
        )
        for stem in ("chat", "none")
    ]
    attr_entries = [
        None,
        (None, "x"),
        ("size", "old"),
        ("a", "1"),
        ("a", None),
        ("a", "2"),
        ("A ", "3"),
        ("", ""),
    ]
    rows = []
    for path, link_type, frames, timestamps in flows:
        idx = rng.choice([-1, -1, 4090, 2**22 - 5])
        for frame, ts_ns in zip(frames, timestamps):
            idx += rng.choice([1] * 12 + [2, 3000, 2**22])
            row = {
                "path": path,
                "idx": idx,
                "ts_ns": ts_ns,
                "link_type": link_type if rng.random() < 0.98 else 101,
                "orig_len": rng.choice([None, len(frame), len(frame), len(frame) + 1]),
                "frame": frame,
                "exported_at": datetime(1970, 1, 1)
                + timedelta(0, 600, ts_ns // 1000 + rng.choice([-9, 0, 1])),
                "attrs": rng.choice(
                    [None, rng.choices(attr_entries, k=rng.randrange(6))]
                ),
            }
            rows += [row] * rng.choice([1] * 8 + [2, 3])
    rows += [rows[5]] * 200
    rng.shuffle(rows)
    return rows


def _make_pcapng(rng: random.Random) -> bytes:
    blocks = []
    for byte_order in rng.choices("<>", k=rng.choice([1, 2])):
        blocks += [
            wire.section(byte_order),
            wire.interface(1, rng.choice([None, 9, 12]), byte_order),
        ]
        blocks += [
            wire.block(5, b"stats", byte_order),
            wire.interface(101, rng.choice([3, 128 + 10]), byte_order),
        ]
        for frame in _make_flow(rng, rng.randrange(6), 1)[0]:
            blocks.append(
                wire.packet_block(
                    frame, rng.randrange(2**40), rng.randrange(2), byte_order
                )
            )
    malformed_blocks = [
        wire.packet_block(b"x", 1, 5, byte_order),
        wire.packet_block(b"x", 2**63, 1, byte_order),
        wire.packet_block(b"x", 1, 0, byte_order)[:-2],
        wire.packet_block(b"x", 1, 0, byte_order)[:-4] + b"\x09\x00\x00\x09",
        wire.block(6, struct.pack(f"{byte_order}5I", 0, 0, 0, 50, 50), byte_order),
        wire.block(1, b"", byte_order),
        wire.block(1, bytes(8) + struct.pack(f"{byte_order}HH", 2, 50), byte_order),
        wire.block(0x0A0D0D0A, bytes(16)),
    ]
    return b"".join(blocks) + rng.choice([b""] * 7 + malformed_blocks)


def _make_capture_content(rng: random.Random) -> bytes | None:
    link_type = rng.choice([1, 1, 1, 101, 147, 0x1000_0001])
    frames, timestamps = _make_flow(
        rng, rng.choice([0, 1, 9, 10, 12, 30, 31, 40]), link_type
    )
    valid_pcap = wire.pcap(
        frames, timestamps, link_type, rng.choice("<>"), rng.random() < 0.5
    )
    if rng.random() < 0.55:
        return valid_pcap
    compressed = gzip.compress(valid_pcap)
    multi_member_gzip = gzip.compress(valid_pcap[:30]) + gzip.compress(valid_pcap[30:])
    return rng.choice(
        [
            None,
            b"",
            b"no",
            valid_pcap[:20],
            valid_pcap[:-1],
            valid_pcap + b"\0" * 7,
            valid_pcap + b"\xff" * 20,
            compressed,
            compressed,
            multi_member_gzip,
        ]
        + [
            compressed[:-3],
            compressed + b"junk",
            compressed[:-8] + bytes(8),
            gzip.compress(valid_pcap[:-1]),
            gzip.compress(b"text"),
        ]
        + [_make_pcapng(rng) for _ in range(8)]
    )


def _make_captures(rng: random.Random) -> list[dict]:
    suffixes = [".pcap"] * 8 + [
        ".PCAP",
        "",
        ".",
        ".txt",
        ".TXT",
        ".json",
        ".csv",
        ".data",
        ".pcap.gz",
    ]
    return [
        {
            "path": f"{rng.choice(['', 'lab.1/', 'lab 2/_old/'])}{rng.choice(STEMS)}{i}{rng.choice(suffixes)}",
            "modified_at": START + timedelta(hours=1),
            "content": _make_capture_content(rng),
        }
        for i in range(160)
    ]


def _make_capture_changes(rng: random.Random, captures: list[dict]) -> list[dict]:
    paths = [row["path"] for row in captures[:40]] + [
        f"new/chat{i}.pcap" for i in range(8)
    ]
    rows = []
    for change_id in range(-3, 110):
        deleted = rng.random() < 0.25
        row = {
            "change_id": change_id,
            "path": rng.choice(paths),
            "changed_at": START + timedelta(hours=rng.randrange(3)),
            "deleted": deleted,
            "content": (
                None if deleted and rng.random() < 0.7 else _make_capture_content(rng)
            ),
        }
        rows += [row] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def _make_fragments(rng: random.Random) -> list[dict]:
    feature_entries = [
        None,
        (None, 1.0),
        ("rtt", 1.5),
        ("rtt", None),
        ("rtt", -2.0),
        ("RTT", math.inf),
        ("", 0.0),
    ]
    rows = [
        {
            "fragment_id": fragment_id,
            "path": f"tap/chat{rng.choice([0, 0, *range(15)])}.pcap",
            "extractor": rng.choice([None, "a", "b"]),
            "produced_at": rng.choice([None, START, START + timedelta(1)]),
            "features": rng.choice(
                [
                    None,
                    *(rng.choices(feature_entries, k=length) for length in (0, 2, 6)),
                ]
            ),
        }
        for fragment_id in range(80)
    ]
    return rows + rng.sample(rows, 20)


def _make_flow_values(rng: random.Random) -> dict:
    label = rng.choice([0, 0, 0, 1, 2, 8, 99, None])
    num_packets = rng.choice([10, 17, 30, 31, 80])
    row = {
        "label": label,
        "num_packets": num_packets,
        "num_bytes": 99 * num_packets,
        "tls": rng.randrange(2),
        "https": 0,
    }
    row["http2"] = rng.choice([0, 0, 1, 1, 2])
    for position in range(1, 31):
        has_packet = position <= num_packets
        row[f"d_{position:05d}"] = has_packet * (
            1 if position == 1 else rng.choice([1, -1])
        )
        row[f"p_{position:05d}"] = has_packet * (
            60 * (label or 0) % 1400 + rng.randrange(40, 40 + 9 * position)
        )
        row[f"t_{position:05d}"] = (position < num_packets) * rng.choice(
            [0.02, -0.001, rng.random(), rng.random()]
        )
    return row


def _make_flow_dataset(rng: random.Random) -> list[dict]:
    rows = [_make_flow_values(rng) for _ in range(260)]
    for row in rows[:90]:
        column = rng.choice(list(row))
        row[column] = (
            rng.choice([math.nan, math.inf, -math.inf, None])
            if column.startswith("t_")
            else None
        )
    rows += (
        [rows[100]] * 130
        + [rows[101]] * 3
        + [dict.fromkeys(rows[0])] * 2
        + [{**rows[0], "label": -5}]
    )
    rng.shuffle(rows)
    return [{"flow_id": 3 * i - 40, **row} for i, row in enumerate(rows)]


def _make_dataset_lines(rng: random.Random) -> list[dict]:
    edge_case_values = [
        "",
        "NaN",
        "-Infinity",
        "1e999",
        "1.5",
        " 1",
        "+1",
        "1.",
        "x",
        "007",
    ]
    edge_case_values += ["9" * 19, "3000000000", "1\r", "٣"]
    columns = list(flow_columns())
    headers = {
        "plain.csv": columns,
        "sub dir/shuffled.csv": rng.sample(columns, len(columns)),
        "extra.csv": ["note", *columns, "TLS", "tls", ""],
        "lacking.csv": columns[:-1],
    }
    rows = [
        {"file_name": "only_header.csv", "line_no": 1, "line": "lonely,tls"},
        *(
            {"file_name": "blank.csv", "line_no": 1 + i, "line": line}
            for i, line in enumerate(["", "1", "1,2", ""])
        ),
    ]
    for file_name, header in headers.items():
        lines = [",".join(header)]
        for _ in range(50):
            values = _make_flow_values(rng)
            fields = [str(values.get(column) or 0) for column in header]
            for _ in range(rng.choice([0, 0, 0, 1, 3])):
                fields[
                    rng.choice([rng.randrange(len(fields)), header.index("http2")])
                ] = rng.choice(edge_case_values)
            line = ",".join(fields)
            lines.append(
                rng.choice(
                    [line] * 12
                    + ["", lines[0], lines[-1], line[:70], line + ",", line + line]
                )
            )
        first_line_no = rng.choice([1, 4090])
        rows += [
            {"file_name": file_name, "line_no": first_line_no + i, "line": line}
            for i, line in enumerate(lines)
        ]
    rng.shuffle(rows)
    return rows


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table to a Parquet file in the output directory. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    captures = _make_captures(rng)
    return {
        "class_names": [
            {"label_id": label, "name": name}
            for label, name in reversed(CLASSES.items())
        ],
        "captures": captures,
        "capture_changes": _make_capture_changes(rng, captures),
        "packets": _packets(rng),
        "feature_fragments": _make_fragments(rng),
        "flow_dataset": _make_flow_dataset(rng),
        "dataset_lines": _make_dataset_lines(rng),
        "host_packets": _make_host_packets(rng),
    }
