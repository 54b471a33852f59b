"""Tests for connections, byte streams and hostname extraction, using synthetic packets and hand-computed results."""

from __future__ import annotations

import pytest

from tapweave import schemas
from tapweave.jobs import feeds
from tapweave.operators import connections, dns, names
from tapweave.operators.decode import decode
from tapweave.settings import Settings
from tests import wire
from tests.compare import assert_same_rows
from tests.rows import packet_table, read_csv, read_folder, table
from tests.test_scale import get_query_plan

NS_PER_SECOND = 10**9
SYN, SYN_ACK, FIN = 0x02, 0x12, 0x11


def udp_frame(
    payload: bytes, sport: int, dport: int, src: str = "10.0.0.1", dst: str = "10.0.0.9"
) -> bytes:
    return wire.ethernet(wire.ipv4(wire.udp(payload, sport, dport), 17, src, dst))


def dns_response_frame(name: bytes, ttl: int) -> bytes:
    return udp_frame(
        wire.dns_response(name, (1, ttl, bytes([10, 0, 0, 2]))),
        53,
        999,
        "10.0.0.9",
        "10.0.0.1",
    )


def test_sni_is_extracted_from_segmented_client_hello_and_lowercased(spark, classes):
    split_hello = wire.hello(
        wire.server_name(b"www.example.org") + wire.extension(21, bytes(1600)),
        server=False,
    )
    whole_hello = wire.hello(
        wire.server_name(b"WWW.Example.org") + wire.server_name(b"second"), server=False
    )
    chat = packet_table(
        spark,
        [
            wire.tcp_frame(split_hello[1400:], seq=1401),
            wire.tcp_frame(split_hello[:1400], seq=1),
        ],
    )
    result = names.server_names(
        chat.union(packet_table(spark, [wire.tcp_frame(whole_hello)], "mail.pcap")),
        classes,
    )
    shared_name_rows = [(label, "www.example.org", 1, 1, 0.5) for label in (0, 1)]
    assert_same_rows(result, [*shared_name_rows, (1, "second", 1, 1, 1.0)])


def test_dns_names_are_case_insensitive(spark, classes):
    tcp_query = wire.length_prefixed(wire.dns_query(b"WWW", b"Example", b"org"), 2)
    segments = [
        wire.tcp(tcp_query[start : start + 9], dport=53, seq=start)
        for start in range(0, len(tcp_query), 9)
    ]
    chat = packet_table(
        spark, [udp_frame(wire.dns_query(b"www", b"example", b"org"), 999, 53)]
    )
    mail = packet_table(
        spark, [wire.ethernet(wire.ipv4(segment)) for segment in segments], "mail.pcap"
    )
    assert_same_rows(
        names.dns_names(chat.union(mail), classes),
        [(n, "www.example.org", 1, 1, 0.5) for n in (0, 1)],
    )


def test_reused_port_pair_yields_two_connections(spark):
    without_syn = [
        wire.tcp_frame(reply=True, flags=SYN_ACK),
        wire.tcp_frame(b"x"),
        wire.tcp_frame(flags=FIN),
    ]
    without_fin = [
        *[wire.tcp_frame(seq=500, flags=SYN)] * 2,
        without_syn[0],
        *[wire.tcp_frame(b"x")] * 2,
    ]
    assert_same_rows(
        connections.tcp_states(packet_table(spark, without_syn + without_fin)),
        [
            ("chat.pcap", 0, 3, False, True, None, 0),
            ("chat.pcap", 3, 5, True, False, 2 * NS_PER_SECOND, 1),
        ],
    )


def test_stream_over_4_gib_is_written_with_gaps_preserved(spark, tmp_path):
    segments = [
        (b"cdef", 2),
        (b"abXX", 0),
        (b"1234", 65534),
        *((b"far", step * (2**31 - 10)) for step in (1, 2, 3)),
    ]
    frames = [wire.tcp_frame(data, seq=offset - 3) for data, offset in segments]
    feeds.write_byte_streams(packet_table(spark, frames), f"{tmp_path}/pieces")
    expected = [
        (0, b"abcdef"),
        (65534, b"12"),
        (65536, b"34"),
        *((offset, data) for data, offset in segments[3:]),
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/pieces").select("stream_offset", "data"),
        expected,
    )


def test_connection_name_comes_from_latest_preceding_dns_response(spark):
    frames = [
        wire.tcp_frame(port=1),
        dns_response_frame(b"Old", 1),
        wire.tcp_frame(port=2),
        wire.tcp_frame(port=3),
    ]
    result = dns.name_connections(
        packet_table(
            spark, [*frames, dns_response_frame(b"new", 9), wire.tcp_frame(port=4)]
        )
    )
    assert_same_rows(
        result.select("first_idx", "name", "age_ns", "expired"),
        [
            (0, None, None, None),
            (2, "old", NS_PER_SECOND, False),
            (3, "old", 2 * NS_PER_SECOND, True),
            (5, "new", NS_PER_SECOND, False),
        ],
    )


def test_name_connections_scans_feed_once_and_tracks_only_start_packets(
    spark, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    tcp_packet_dfs = []

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        dns,
        "tcp_packets",
        lambda df: tcp_packet_dfs.append(connections.tcp_packets(df))
        or tcp_packet_dfs[-1],
    )
    syn_frame = wire.tcp_frame(seq=500, flags=SYN)
    traffic = wire.conversation(5000)
    frames = [
        *traffic,
        dns_response_frame(b"name", 1),
        syn_frame,
        *traffic,
        syn_frame,
        wire.tcp_frame(seq=900, flags=SYN),
        *traffic,
    ]
    result = dns.name_connections(
        packet_table(spark, frames).mapInArrow(count_rows, schemas.PACKETS)
    )
    assert_same_rows(
        result.select("first_idx", "name"),
        [(0, None), (5001, "name"), (10_003, "name")],
    )
    assert rows_read.value == len(frames)
    first_idx_per_direction = [0, 1]
    syn_indices = [5001, 10_002, 10_003]
    assert_same_rows(
        tcp_packet_dfs[0].select("idx"), zip(first_idx_per_direction + syn_indices)
    )


def test_connection_starts_are_found_without_sorting_feed(spark, monkeypatch):
    monkeypatch.setattr(dns, "materialize_by", lambda df, *_: df)
    assert "Sort" not in get_query_plan(
        dns._materialize_start_and_dns_packets(
            decode(packet_table(spark, wire.conversation(3)))
        )
    )


def test_name_connections_handles_duplicates_and_nulls(spark):
    response = wire.length_prefixed(
        wire.dns_response(b"split", (1, 9, bytes([10, 0, 0, 2]))), 2
    )
    segments = [
        wire.tcp(response[:9], 53, 999, seq=0),
        wire.tcp(response[9:], 53, 999, seq=9),
    ]
    rows = [
        *(
            ("a", i, i, wire.ethernet(wire.ipv4(segment, 6, "10.0.0.9", "10.0.0.1")))
            for i, segment in enumerate(segments)
        ),
        ("a", 2, 30, wire.tcp_frame(port=1)),
        ("a", 2, 20, wire.tcp_frame(port=1)),
        ("a", 2, 25, wire.tcp_frame(port=1)),
        ("a", 10, -5, wire.tcp_frame(port=1)),
        ("a", 3, 10, wire.tcp_frame(port=1, reply=True)),
        ("a", None, 40, wire.tcp_frame(port=2)),
        ("a", -2, 50, wire.tcp_frame(port=2)),
        ("a", -1, 60, wire.tcp_frame(port=2, flags=SYN)),
        ("a", 4, None, wire.tcp_frame(port=3)),
        ("a", 5, 70, wire.tcp_frame(port=3)),
        ("a", 2**63 - 1, 2**63 - 1, wire.tcp_frame(port=3)),
        ("a", 6, 70, None),
        ("a", 7, 70, b""),
        (None, 8, 80, wire.tcp_frame(port=4)),
        (None, 9, 90, udp_frame(b"", 5, 6, dst="10.0.0.2")),
        ("b", None, 99, udp_frame(b"", 5, 6, dst="10.0.0.2")),
        ("b", 0, 0, udp_frame(b"", 5, 6, dst="10.0.0.2")),
    ]
    packets = table(
        spark,
        [(path, idx, ts_ns, 1, None, frame) for path, idx, ts_ns, frame in rows] * 2,
        schemas.PACKETS,
    )
    expected_ages = [
        ("a", 2, 19),
        ("a", -2, 49),
        ("a", None, 39),
        (None, 9, 89),
        ("b", None, 98),
    ]
    assert_same_rows(
        dns.name_connections(packets).select("path", "first_idx", "age_ns", "name"),
        [*((*row, "split") for row in expected_ages), ("a", 4, None, None)],
    )


def test_write_captures_writes_pcap_and_reports_rejects_and_renames(spark, tmp_path):
    rows = [
        ("a", 7, 5, 1, None, b"late"),
        ("a", 2, NS_PER_SECOND + 1, 1, -1, b"first"),
        ("a", 3, -1, 1, 0, b""),
    ] * 2
    packets = table(
        spark,
        [*rows, ("b", 0, 0, 70_000, 0, b""), ("c" * 300, 0, 0, 0, 0, b"")],
        schemas.PACKETS,
    )
    feeds.write_captures(packets, f"{tmp_path}/out")
    written, [renamed] = read_folder(tmp_path / "out"), read_csv(
        tmp_path / "out.renamed.csv"
    )
    assert (
        written["a/link-1.pcap"][20:]
        == wire.pcap([b"first", b"late"], [NS_PER_SECOND + 1, 5], 1, ">", True)[20:]
    )
    assert (
        set(written) == {"a/link-1.pcap", renamed["file_name"]}
        and renamed["path"] == "c" * 300
    )
    assert sorted(
        tuple(row.values()) for row in read_csv(tmp_path / "out.rejected.csv")
    ) == [
        ("a", "3", "pcap cannot hold this time"),
        ("b", "0", "pcap cannot hold this link type"),
    ]


@pytest.mark.parametrize(
    ("all_link_types", "size", "unreadable"),
    [(False, 0, ["113", "147"]), (True, 41, ["147"])],
)
def test_additional_link_types_are_opt_in(
    spark, classes, tmp_path, all_link_types, size, unreadable
):
    sll_frame = bytes(2) + wire.tcp_frame(b"x")
    packets = table(
        spark,
        [("chat", idx, 0, 113 if idx else 147, None, sll_frame) for idx in range(10)],
        schemas.PACKETS,
    )
    flows = feeds.write_feed_flows(
        packets, f"{tmp_path}/flows", classes, Settings(all_link_types=all_link_types)
    )
    assert flows.first().p[:2] == [0, size]
    assert (
        sorted(row["link_type"] for row in read_csv(tmp_path / "flows.unreadable.csv"))
        == unreadable
    )
