"""Queries that return one row per distinct packet of a feed.

Rows with the same path and ``idx`` are duplicates. Frames are decoded first, so that deduplication shuffles
only a few fields and never the raw frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tapweave.functions import frames
from tapweave.operators.decode import decode, with_http_flags
from tapweave.operators.relevance import keep_relevant
from tapweave.settings import DEFAULTS, Settings


def header_fields(packets: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the network and transport fields of every packet, null where a layer is missing or truncated."""
    leading_cols = (
        "path",
        "idx",
        "size",
        "ip_version",
        "ip_offset",
        "ip_header_len",
        "protocol",
    )
    trailing_cols = ("transport", "src_port", "dst_port", "payload_len", "is_dns")
    fields = (
        decode(packets, settings)
        .select(*leading_cols, "src_address", "dst_address", *trailing_cols)
        .distinct()
    )
    return fields.selectExpr(
        *leading_cols,
        f"{frames.SRC_IP} AS src_ip",
        f"{frames.DST_IP} AS dst_ip",
        *trailing_cols,
    )


def application_packets(packets: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the packets that pass the relevance filters."""
    relevant = keep_relevant(decode(packets, settings), settings)
    return relevant.selectExpr(
        "path", "idx", "ts_ns", "size", "coalesce(transport, 'other') AS transport"
    ).distinct()


def tls_flags(packets: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Flag whether each packet contains TLS, and whether a server negotiates HTTP/1 or HTTP/2 in it."""
    return (
        with_http_flags(decode(packets, settings))
        .select("path", "idx", "has_tls", "has_h1", "has_h2")
        .distinct()
    )


def fingerprint_packets(packets: DataFrame) -> DataFrame:
    """Replace each frame with its length and MD5 hash, to compare packet tables without shuffling raw frames."""
    return packets.selectExpr(
        "path",
        "idx",
        "ts_ns",
        "link_type",
        "bigint(length(frame)) AS cap_len",
        "orig_len",
        "md5(frame) AS frame_md5",
    )
