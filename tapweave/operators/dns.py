"""Parse DNS messages (RFC 1035) over UDP and TCP, and use them to resolve the server names of connections."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from contextlib import suppress
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, expr, inline

from tapweave.arrays import map_rows
from tapweave.functions import extend, frames, times
from tapweave.functions.addresses import format_address, endpoint_address
from tapweave.functions.binary import slice_range
from tapweave.operators.byte_streams import (
    assign_stream_offsets,
    reassemble_streams,
    stream_keys,
)
from tapweave.operators.connections import IS_OPENER, capture_keys, tcp_packets
from tapweave.operators.decode import decode, with_connection_key
from tapweave.operators.ordering import scan
from tapweave.settings import DEFAULTS, Settings
from tapweave.storage import materialize, materialize_by

# (record type, data length) of A and AAAA answers.
_ADDRESS_ANSWERS = ((1, 4), (28, 16))
_MAX_NAME_LENGTH = 253

# Lookups and connections are sorted within time buckets of 2 ** 36 nanoseconds, about a minute.
_PERIOD_BITS = 36

_MESSAGE_SCHEMA = "is_response boolean, questions array<string>, answers array<struct<address: binary, ttl: bigint>>"
_ARROW_MESSAGE_TYPE = pa.struct(
    {
        "is_response": pa.bool_(),
        "questions": pa.list_(pa.string()),
        "answers": pa.list_(pa.struct({"address": pa.binary(), "ttl": pa.int64()})),
    }
)


def _read_name(message: bytes, start: int) -> tuple[str, int]:
    """Return an ASCII-lowercased name and its end offset. Compression pointers must point backward to prevent loops."""
    labels = []
    offset = start
    min_offset = start
    end = None
    while length := message[offset]:
        if length < 0x40:
            labels.append(message[offset + 1 : offset + 1 + length])
            offset += 1 + length
        elif (
            length >= 0xC0
            and (target := (length & 0x3F) << 8 | message[offset + 1]) < min_offset
        ):
            end = end or offset + 2
            offset = target
            min_offset = target
        else:
            raise ValueError("a malformed name")
    if len(name := b".".join(labels)) > _MAX_NAME_LENGTH:
        raise ValueError("an overlong name")
    return name.lower().decode("latin-1"), end or offset + 1


def read_message(message: bytes) -> dict:
    """Parse the question names and address answers, stopping at the first truncated or malformed entry."""
    parsed = {"is_response": False, "questions": [], "answers": []}
    with suppress(IndexError, ValueError, struct.error):
        flags, num_questions, num_answers = struct.unpack_from(">2x3H4x", message)
        parsed["is_response"], offset = flags >= 0x8000, 12
        for _ in range(num_questions):
            name, offset = _read_name(message, offset)
            offset += len(struct.unpack_from("4s", message, offset)[0])
            parsed["questions"].append(name)
        for _ in range(num_answers):
            _, offset = _read_name(message, offset)
            record_type, ttl, length = struct.unpack_from(">H2xIH", message, offset)
            [data] = struct.unpack_from(f"{length}s", message, offset + 10)
            offset += 10 + length
            if (record_type, length) in _ADDRESS_ANSWERS:
                parsed["answers"].append((data, ttl))
    return parsed


def _split_tcp_messages(pieces: Iterator[dict], keys: list[str]) -> Iterator[dict]:
    """Split each TCP stream into length-prefixed messages, reading in order and stopping at the first missing byte."""
    for _, stream in groupby(pieces, itemgetter(*keys)):
        offset, buffer = 0, b""
        for chunk in stream:
            if (chunk_start := chunk["stream_offset"]) != offset:
                break
            for packet in chunk["suppliers"]:
                buffer = (
                    buffer
                    + chunk["data"][offset - chunk_start : packet["end"] - chunk_start]
                )
                offset = packet["end"]
                while len(buffer) >= (end := 2 + int.from_bytes(buffer[:2], "big")):
                    yield chunk | packet | {"message": buffer[2:end]}
                    buffer = buffer[end:]


def messages(decoded: DataFrame) -> DataFrame:
    """Parse each DNS message into ``is_response``, ``questions`` and ``answers``, with the packet that completes it."""
    dns = decoded.filter("is_dns")
    stream_columns = stream_keys(decoded)
    packet_columns = [*capture_keys(decoded), "idx", "ts_ns", "dst_endpoint"]
    udp_messages = (
        dns.filter("transport = 'udp'")
        .selectExpr(*packet_columns, "payload AS message")
        .distinct()
    )
    chunks = (
        reassemble_streams(assign_stream_offsets(dns), dns)
        .repartition(*stream_columns)
        .sortWithinPartitions(*stream_columns, "stream_offset")
    )
    tcp_messages = map_rows(
        chunks, partial(_split_tcp_messages, keys=stream_columns), udp_messages.schema
    )

    @arrow_udf(_MESSAGE_SCHEMA)
    def parse_messages(batch: pa.Array) -> pa.Array:
        return pa.array(list(map(read_message, batch.to_pylist())), _ARROW_MESSAGE_TYPE)

    return udp_messages.union(tcp_messages).select(
        *packet_columns, inline(array(parse_messages("message")))
    )


def _materialize_start_and_dns_packets(decoded: DataFrame) -> DataFrame:
    """Materialize DNS packets and possible connection starts, trimming each ``frame`` to its transport header.

    A connection starts with a TCP opener or the first packet between its endpoints. All openers, DNS packets and
    packets without a valid index and timestamp are kept. Of the rest, only the first in each direction is kept.
    """
    protocol_columns = ["is_dns", "transport"]
    direction_keys = [*capture_keys(decoded), "src_endpoint", "dst_endpoint"]
    # Rank by index, then timestamp. Use a numeric key because min over a struct would make Spark sort all packets.
    rank = f"if(ts_ns >= 0, idx * {2**63}BD + ts_ns, NULL)"
    header = slice_range("frame", "transport_offset", "payload_offset")
    details = f"struct(idx, ts_ns, {header} AS frame, payload_len, if(is_dns, payload, NULL) AS payload)"
    always_keep = f"is_dns OR rank IS NULL OR (transport = 'tcp' AND {IS_OPENER})"
    candidates = (
        extend(
            decoded.filter("transport IS NOT NULL"),
            {"flags": frames.TCP_FLAGS, "rank": rank},
        )
        .groupBy(
            *direction_keys,
            *protocol_columns,
            expr(f"if({always_keep}, {details}, NULL) AS details"),
        )
        .agg(
            F.min("idx").alias("idx"), expr("min_by(ts_ns, coalesce(rank, 0)) AS ts_ns")
        )
        .select(
            *direction_keys,
            *protocol_columns,
            "idx",
            "ts_ns",
            "details.frame",
            "details.payload_len",
            "details.payload",
        )
    )
    return extend(
        materialize_by(candidates, "starts-and-dns", *protocol_columns),
        {"transport_offset": "0"},
    )


def _connection_starts(decoded: DataFrame) -> DataFrame:
    keys = [*capture_keys(decoded), "connection"]
    packet_struct = "struct(idx, ts_ns, src_endpoint, dst_endpoint) AS first"
    non_dns = decoded.filter("NOT is_dns")
    udp = with_connection_key(non_dns.filter("transport = 'udp'")).selectExpr(
        *keys, "0L AS reuse", packet_struct
    )
    packets = udp.union(tcp_packets(non_dns).selectExpr(*keys, "reuse", packet_struct))
    return (
        packets.groupBy(*keys, "reuse")
        .agg(F.min("first").alias("first"))
        .selectExpr(
            *capture_keys(decoded),
            "first.idx AS first_idx",
            "first.ts_ns",
            f"{endpoint_address('first.src_endpoint')} AS client",
            f"{endpoint_address('first.dst_endpoint')} AS server",
        )
    )


def _extract_lookups(decoded: DataFrame) -> DataFrame:
    """Return one lookup per timestamp, client and server, keeping the name that sorts first and its longest TTL."""
    return (
        messages(decoded)
        .filter("is_response AND size(questions) > 0")
        .selectExpr(
            "ts_ns",
            f"{endpoint_address('dst_endpoint')} AS client",
            "questions[0] AS name",
            "inline(answers)",
        )
        .groupBy("ts_ns", "client", col("address").alias("server"))
        .agg(expr("min(struct(name, -ttl AS order, ttl)) AS lookup"))
    )


def name_connections(packets: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each non-DNS connection with the ``name`` its client most recently resolved to the server's address.

    The lookup may be in any capture. ``age_ns`` is the time from the DNS response to the connection start, and
    ``expired`` is whether that exceeds the TTL. This as-of join uses one time-ordered scan to avoid a pairwise join.
    """
    decoded = _materialize_start_and_dns_packets(decode(packets, settings))
    events = materialize(
        _connection_starts(decoded).unionByName(
            _extract_lookups(decoded), allowMissingColumns=True
        ),
        "events",
    )
    timeline = extend(
        events,
        {
            "idx": "struct(ts_ns, lookup IS NULL)",
            "block": f"shiftright(ts_ns, {_PERIOD_BITS})",
        },
    )
    timeline = timeline.withColumn(
        "lookup", col("lookup").withField("ts_ns", col("ts_ns"))
    )
    age_ns = "ts_ns - previous_lookup.ts_ns"
    return (
        scan(timeline, ["client", "server"], previous=["lookup"])
        .filter("lookup IS NULL")
        .selectExpr(
            *capture_keys(decoded),
            "first_idx",
            f"{format_address('client')} AS client_ip",
            f"{format_address('server')} AS server_ip",
            "previous_lookup.name",
            f"{age_ns} AS age_ns",
            f"{age_ns} > previous_lookup.ttl * {times.SECOND_NS} AS expired",
        )
    )
