"""Detect TCP connection boundaries and report how completely each connection was captured.

An endpoint pair can be reused by multiple connections. A new connection starts at each *opener* (a SYN without ACK),
unless it is a retransmission of the previous opener. Timeouts, FIN and RST do not end a connection, since late
segments may still arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, count, expr

from tapweave.functions import extend, frames
from tapweave.operators.decode import decode, with_connection_key
from tapweave.operators.ordering import deduplicate_packets, scan
from tapweave.settings import DEFAULTS, Settings
from tapweave.storage import materialize

# Bits of the TCP flags byte.
FIN, SYN, RST, ACK = 0x01, 0x02, 0x04, 0x10
IS_OPENER, _IS_ANSWER = (f"flags & {SYN | ACK} = {flags}" for flags in (SYN, SYN | ACK))


def capture_keys(packets: DataFrame) -> list[str]:
    """Return the key columns of a capture. ``feed`` is included if present, since paths may repeat across feeds."""
    return [name for name in ("feed", "path") if name in packets.columns]


def tcp_packets(decoded: DataFrame) -> DataFrame:
    """Materialize the header fields of each distinct TCP packet. ``connection`` and ``reuse`` identify its connection."""
    keys = [*capture_keys(decoded), "connection"]
    columns = ["ts_ns", "src_endpoint", "dst_endpoint", "payload_len"]
    # Extract the fields first, since a sort-based aggregate would otherwise sort whole frames.
    fields = {"seq": frames.TCP_SEQUENCE, "flags": frames.TCP_FLAGS}
    headers = extend(with_connection_key(decoded.filter("transport = 'tcp'")), fields)
    # Filter null connections up front so the joins below infer no extra filter and can reuse one scan and shuffle.
    packets = deduplicate_packets(
        headers.filter("connection IS NOT NULL"), [*columns, *fields], keys
    )
    with_opener = extend(
        packets, {"opener": f"if({IS_OPENER}, struct(src_endpoint, seq), NULL)"}
    )
    is_new_connection = "int(opener IS NOT NULL AND NOT opener <=> previous_opener)"
    with_start_flag = extend(
        scan(with_opener, keys, previous=["opener"]), {"opens": is_new_connection}
    )
    with_reuse_count = scan(with_start_flag.drop("position"), keys, running=["opens"])
    return materialize(
        with_reuse_count.selectExpr(*packets.columns, "running_opens AS reuse"),
        "tcp-packets",
    )


def tcp_states(packets: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Report whether each TCP connection's setup and teardown were captured, and count its retransmissions.

    Flow features describe a flow's first packets, so they are misleading when a capture starts mid-connection or
    retransmissions shift packet positions. ``handshake_ns`` is the time from the initial SYN to the first SYN-ACK
    captured after it. A segment with payload is a retransmission if another has the same sender, sequence number and
    length.
    """
    keys = [*capture_keys(packets), "connection", "reuse"]
    segment_cols = ["src_endpoint", "seq", "payload_len"]
    return (
        tcp_packets(decode(packets, settings))
        .groupBy(*keys, *segment_cols)
        .agg(
            F.min("idx").alias("idx"),
            count("*").alias("times_sent"),
            bit_or("flags").alias("any_flags"),
            expr(f"min(struct(idx, ts_ns)) FILTER (WHERE {IS_OPENER}) AS opener"),
            expr(f"min(struct(idx, ts_ns)) FILTER (WHERE {_IS_ANSWER}) AS answer"),
        )
        .groupBy(*keys)
        .agg(
            F.min("idx").alias("first_idx"),
            F.sum("times_sent").alias("num_packets"),
            expr("count(opener) > 0 AS opened"),
            expr(f"bit_or(any_flags) & {FIN | RST} != 0 AS closed"),
            expr("min(answer).ts_ns - min(opener).ts_ns AS handshake_ns"),
            expr("sum(if(payload_len > 0, times_sent - 1, 0)) AS num_resent"),
        )
        .drop("connection", "reuse")
    )
