"""Decode frames into typed columns. Decoding runs entirely in the JVM, and Spark prunes unused fields."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tapweave.functions import optimizer_barrier, extend, frames, tls
from tapweave.settings import DEFAULTS, Settings

CONNECTION_KEY = "concat(binary(transport), least(src_endpoint, dst_endpoint), greatest(src_endpoint, dst_endpoint))"


def decode(packets: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the header layout and fields from ``functions.frames``, plus ``is_dns`` and ``has_tls``, to packets.

    ``packets`` must have ``frame`` and ``link_type`` columns and may be a streaming DataFrame.
    """
    # Predicate pushdown would inline each step once per column reference, growing the filter exponentially.
    # Optimizer barriers prevent this. The step with a lambda has no barrier, since it would then not be compiled.
    with_offsets = packets
    for step in frames.ip_steps(settings.all_link_types):
        with_offsets = with_offsets.selectExpr("*", optimizer_barrier(step))
    with_offsets = extend(with_offsets, frames.EXTENSION_STEP).selectExpr(
        "*", optimizer_barrier(frames.TRANSPORT_STEP)
    )
    on_tls_port = frames.uses_port(settings.tls_ports) if settings.tls_ports else "true"
    return extend(
        with_offsets.selectExpr(
            *(f"`{name}`" for name in packets.columns), optimizer_barrier(frames.LAYOUT)
        ),
        {
            **(
                frames.ALL_LINK_TYPE_FIELDS
                if settings.all_link_types
                else frames.FIELDS
            ),
            "is_dns": frames.uses_port(settings.dns_ports),
            "has_tls": f"{tls.IS_TLS} AND {on_tls_port}",
        },
    )


def with_http_flags(decoded: DataFrame) -> DataFrame:
    """Add ``has_h1`` and ``has_h2``: whether the packet is a ServerHello that selects that HTTP version via ALPN."""
    with_alpn = extend(
        decoded,
        {
            "_chosen": f"if({tls.HELLO_SIDE} = 'server', {tls.alpn_names(frames.PAYLOAD)}, NULL)"
        },
    )
    flags = {
        "has_h1": tls.has_http1_alpn("_chosen"),
        "has_h2": tls.has_http2_alpn("_chosen"),
    }
    return extend(with_alpn, flags).drop("_chosen")


def with_direction_key(decoded: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``heading``, a key that two packets share if and only if they travel in the same direction."""
    return extend(decoded, {"heading": frames.heading(settings.direction_by)})


def with_connection_key(decoded: DataFrame) -> DataFrame:
    """Filter to TCP and UDP packets and add ``connection``, a direction-independent key of transport and endpoints."""
    return extend(
        decoded.filter("transport IS NOT NULL"), {"connection": CONNECTION_KEY}
    )
