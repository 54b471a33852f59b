"""Extract and reassemble TLS hellos, and match their ALPN negotiations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_list, expr, sort_array

from tapweave.functions import extend, frames, tls
from tapweave.functions.binary import slice_range, literal
from tapweave.joins import is_broadcastable, apply_bloom_filter, materialize_with_size
from tapweave.operators.decode import decode
from tapweave.operators.ordering import scan, with_block
from tapweave.settings import DEFAULTS, Settings
from tapweave.storage import materialize

# TCP sequence space is reassembled in 512-byte pages, which are joined to hellos by 64 KiB span.
_PAGE_BITS, _SPAN_BITS, _SEQUENCE_BITS = 9, 16, 32
_PAGE_LEN = 1 << _PAGE_BITS
_SPAN_LEN = 1 << _SPAN_BITS
_STREAM_KEY = "concat(src_endpoint, dst_endpoint) AS stream"
_PROTOCOLS = f"array_join({tls.alpn_names('hello')}, ',')"


def hellos(packets: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """List the packets containing a complete hello, with its ``side``, ALPN ``names`` and ``peers`` (client first)."""
    hello_packets = extend(decode(packets, settings), {"side": tls.HELLO_SIDE}).filter(
        "side IS NOT NULL AND path IS NOT NULL"
    )
    peers = "if(side = 'client', concat(src_endpoint, dst_endpoint), concat(dst_endpoint, src_endpoint))"
    return hello_packets.selectExpr(
        "path",
        "idx",
        "ts_ns",
        "side",
        f"coalesce({peers}, x'') AS peers",
        f"{tls.alpn_names('payload')} AS names",
    ).distinct()


def protocol_names(packets: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per ALPN protocol name in each hello."""
    names = hellos(packets, settings).selectExpr(
        "path", "idx", "side", "posexplode_outer(names) AS (at, name)"
    )
    return names.filter("at IS NOT NULL").selectExpr(
        "path", "idx", "at + 1 AS position", "side", "name"
    )


def match_alpn_negotiations(
    packets: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each client hello to the next server hello between the same peers, and compare their ALPN names.

    This as-of join uses one backward scan to avoid a pairwise join on connections with many hellos.
    """
    hello_packets = extend(
        hellos(packets, settings),
        {"answer": "if(side = 'server', struct(idx, ts_ns, names), NULL)"},
    )
    keys = ["path", "peers"]
    blocks = with_block(hello_packets).repartition(*keys, "block")
    return (
        scan(blocks, keys, previous=["answer"], backward=True)
        .filter("side = 'client'")
        .selectExpr(
            "path",
            "idx AS client_idx",
            "previous_answer.idx AS server_idx",
            "array_join(names, ',') AS offered",
            "array_join(previous_answer.names, ',') AS chosen",
            "previous_answer.ts_ns - ts_ns AS delay_ns",
            """CASE
                WHEN previous_answer IS NULL THEN 'no_answer'
                WHEN size(previous_answer.names) = 0 THEN 'none'
                WHEN array_contains(names, get(previous_answer.names, 0)) THEN 'agreed'
                ELSE 'not_offered'
            END AS outcome""",
        )
    )


def _split_at_boundaries(df: DataFrame, start: str, end: str, bits: int) -> DataFrame:
    """Split a range of sequence numbers at multiples of ``2 ** bits``.

    Each output row has its bucket's start offset before wraparound (``origin``), the bucket number after
    wraparound (``unit``), and its bounds within the bucket (``lo`` and ``hi``).
    """
    buckets = f"explode(sequence(shiftright({start}, {bits}), shiftright({end} - 1, {bits}))) AS number"
    return df.selectExpr("*", buckets).selectExpr(
        "*",
        f"shiftleft(number, {bits}) AS origin",
        f"number & {(1 << _SEQUENCE_BITS - bits) - 1} AS unit",
        f"int(greatest({start} - shiftleft(number, {bits}), 0)) AS lo",
        f"int(least({end} - shiftleft(number, {bits}), {1 << bits})) AS hi",
    )


def _near(segments: DataFrame, extents: DataFrame) -> DataFrame:
    """Materialize segments in the spans of ``extents``. A Bloom filter avoids a shuffle but allows false positives."""
    span_segments = _split_at_boundaries(
        segments, "seq", "seq + payload_len", _SPAN_BITS
    ).withColumnRenamed("unit", "span")
    candidates = apply_bloom_filter(span_segments, extents, ["path", "stream", "span"])
    return materialize(
        candidates.select("path", "idx", "stream", "seq", "payload_len", "payload"),
        "segments",
    )


def _reassemble_stream_pages(
    segments: DataFrame, required_ranges: DataFrame
) -> DataFrame:
    """Reassemble the required TCP stream pages into ``bytes`` and a ``known`` mask with a 1 for each captured byte.

    Where segments overlap, the lowest ``idx`` takes precedence. Retransmissions are deduplicated before the
    shuffle, and the number of distinct fragments per page is bounded regardless of traffic volume.
    """
    extents, num_bytes = materialize_with_size(
        required_ranges.groupBy("path", "stream", "span").agg(
            F.min("lo").alias("lo"), F.max("hi").alias("hi")
        )
    )
    if is_broadcastable(num_bytes):
        extents = broadcast(extents)
    else:
        segments = _near(segments, extents)
    fragments = _split_at_boundaries(
        segments, "seq", "seq + payload_len", _PAGE_BITS
    ).selectExpr(
        "path",
        "stream",
        f"shiftright(unit, {_SPAN_BITS - _PAGE_BITS}) AS span",
        f"int(shiftleft(unit, {_PAGE_BITS}) & {_SPAN_LEN - 1}) AS page_at",
        "lo",
        "hi",
        f"struct(idx, lo, {slice_range('payload', 'int(origin + lo - seq)', 'int(origin + hi - seq)')} AS data) AS piece",
    )
    overlaps_extent = expr(
        f"""pieces.path = extents.path AND pieces.stream = extents.stream AND pieces.span = extents.span
        AND page_at < extents.hi AND page_at + {_PAGE_LEN} > extents.lo"""
    )

    def overlay_fragments_sql(empty_page: bytes, replacement: str) -> str:
        return f"aggregate(pieces, {literal(empty_page)}, (page, piece) -> overlay(page PLACING {replacement} FROM piece.lo + 1))"

    fragment_mask = f"substring({literal(b'1' * _PAGE_LEN)}, 1, length(piece.data))"
    return (
        fragments.alias("pieces")
        .join(extents.alias("extents"), overlaps_extent, "left_semi")
        .groupBy("path", "stream", "span", "page_at", "lo", "hi")
        .agg(F.min("piece").alias("piece"))
        .groupBy("path", "stream", "span", "page_at")
        .agg(sort_array(collect_list("piece"), asc=False).alias("pieces"))
        .selectExpr(
            "* EXCEPT (pieces)",
            f"{overlay_fragments_sql(bytes(_PAGE_LEN), 'piece.data')} AS bytes",
            f"string({overlay_fragments_sql(b'0' * _PAGE_LEN, fragment_mask)}) AS known",
        )
    )


def _reassemble_hellos(
    packets: DataFrame, kind: str, settings: Settings, **column_exprs: str
) -> DataFrame:
    """Extract every hello of type ``kind``, reassembling those that are split across TCP segments.

    ``column_exprs`` defines extra columns as SQL over the ``hello`` bytes. They are null unless it is ``complete``.

    Stream pages are reassembled independently of individual hellos, which are then joined to them. This avoids
    a pairwise join of segments and hellos, and keeps only the bytes near a split hello.
    """
    segments = (
        decode(packets, settings)
        .filter("transport = 'tcp' AND payload_len > 0")
        .selectExpr("*", _STREAM_KEY, f"{frames.TCP_SEQUENCE} AS seq")
    )
    hello_starts = materialize(
        segments.filter(f"{tls.HANDSHAKE_TYPE} = {kind}")
        .selectExpr(
            "path",
            "idx",
            "stream",
            "seq",
            "payload",
            f"{tls.HANDSHAKE_LEN} AS hello_len",
        )
        .selectExpr("* EXCEPT (payload)", "substring(payload, 1, hello_len) AS opening")
        .distinct()
        .selectExpr("*", "length(opening) < hello_len AS split"),
        "hellos",
    )
    required_ranges = _split_at_boundaries(
        hello_starts.filter("split"),
        "seq + length(opening)",
        "seq + hello_len",
        _SPAN_BITS,
    ).selectExpr("path", "idx", "stream", "unit AS span", "origin", "lo", "hi")
    bounds = ("greatest(lo - page_at, 0)", "hi - page_at")
    continuations = (
        required_ranges.join(
            _reassemble_stream_pages(segments, required_ranges),
            ["path", "stream", "span"],
        )
        .filter(
            f"page_at < hi AND page_at + {_PAGE_LEN} > lo AND NOT contains({slice_range('known', *bounds)}, '0')"
        )
        .groupBy("path", "idx")
        .agg(
            expr(
                f"listagg({slice_range('bytes', *bounds)}) WITHIN GROUP (ORDER BY origin + page_at) AS rest"
            )
        )
    )
    reassembled = hello_starts.join(continuations, ["path", "idx"], "left").selectExpr(
        "*", "concat(opening, coalesce(rest, x'')) AS hello"
    )
    return reassembled.selectExpr(
        "path",
        "idx",
        "bigint(hello_len) AS hello_len",
        "split",
        "length(hello) = hello_len AS complete",
        *(
            f"if(length(hello) = hello_len, {sql}, NULL) AS {name}"
            for name, sql in column_exprs.items()
        ),
    )


def reassemble_server_hellos(
    packets: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the protocols ``chosen`` in every server hello, including those ``split`` across segments."""
    return _reassemble_hellos(packets, tls.SERVER_HELLO, settings, chosen=_PROTOCOLS)


def reassemble_client_hellos(
    packets: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the protocols ``offered`` and the ``server_name`` in every client hello, including split ones."""
    return _reassemble_hellos(
        packets,
        tls.CLIENT_HELLO,
        settings,
        offered=_PROTOCOLS,
        server_name=tls.server_name("hello"),
    )
