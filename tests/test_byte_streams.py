"""Tests that byte stream reassembly shuffles payloads only once. All traffic is synthetic."""

from __future__ import annotations

import random
import re

from tapweave.operators import byte_streams, connections
from tapweave.operators.byte_streams import UNIT_BYTES
from tapweave.operators.decode import decode
from tests import wire
from tests.compare import assert_same_rows
from tests.rows import packet_table
from tests.test_scale import get_query_plan


def test_payloads_are_shuffled_once_and_units_are_not_split_at_zone_boundaries(spark):
    payload = random.Random(1).randbytes(3 * UNIT_BYTES)
    zone_boundary = 1 << byte_streams._ZONE_BITS - 1
    shifts = (0, 1, 30_000, UNIT_BYTES - 1, UNIT_BYTES, UNIT_BYTES + 1)
    start_seqs = [*(zone_boundary - shift for shift in shifts), 2**32 - 70_000]
    frames = []
    for port, start_seq in enumerate(start_seqs, 1000):
        frames.append(
            wire.tcp_frame(payload[:1], seq=start_seq - 1, port=port, flags=0x02)
        )
        for offset in [UNIT_BYTES - 1, *reversed(range(1, len(payload), 9000))]:
            frames.append(
                wire.tcp_frame(
                    payload[offset : offset + 9500], seq=start_seq + offset, port=port
                )
            )
        frames.append(wire.tcp_frame(bytes(50_000), seq=start_seq + 20_000, port=port))
    packets = packet_table(spark, frames)
    decoded = decode(packets.union(packets))
    chunks = byte_streams.reassemble_streams(
        byte_streams.assign_stream_offsets(decoded), decoded
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", get_query_plan(chunks))
    assert (
        sum(
            bool(re.search("payload#|data#|first#", columns))
            for columns in exchange_inputs
        )
        == 1
    )
    expected_units = [
        (offset, payload[offset : offset + UNIT_BYTES])
        for offset in range(0, len(payload), UNIT_BYTES)
    ]
    assert_same_rows(
        chunks.select("stream_offset", "data"), expected_units * len(start_seqs)
    )


def test_tcp_header_aggregation_excludes_frame_column(spark, monkeypatch):
    monkeypatch.setattr(connections, "materialize", lambda df, purpose: df)
    plan = get_query_plan(
        connections.tcp_packets(decode(packet_table(spark, wire.conversation(3))))
    )
    aggregate_inputs = re.findall(r"\) ObjectHashAggregate\nInput .*", plan)
    assert aggregate_inputs and not any(
        "frame#" in columns for columns in aggregate_inputs
    )


def test_packets_are_deduplicated_before_shuffle(spark):
    duplicates = packet_table(spark, [wire.tcp_frame(b"x")]).selectExpr(
        "*", "explode(sequence(1, 5000)) AS copy"
    )
    assert byte_streams._explode_payloads_by_zone(decode(duplicates)).count() == 1
