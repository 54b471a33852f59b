"""Reassemble each direction of a TCP connection from retransmitted, overlapping and out-of-order segments.

Segments are first assigned offsets in their *byte stream* using only their headers. Payloads are then fetched and
merged into independent 64 KiB *units* of the stream, so stream length is unbounded.

Payloads are shuffled once. Each unit is assembled in the *zone* (sequence number range) containing its first byte, and
the zones that may need a packet can be derived from its header alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, min_by
from pyspark.sql.types import StructType

from tapweave.arrays import map_rows
from tapweave.functions import extend, frames, tls
from tapweave.functions.binary import slice_range
from tapweave.joins import apply_bloom_filter, with_group_aggregates
from tapweave.operators.connections import SYN, capture_keys, tcp_packets
from tapweave.operators.decode import with_connection_key
from tapweave.operators.ordering import scan
from tapweave.storage import materialize

UNIT_BYTES = 1 << 16
_ZONE_BITS = 22

# Target segment bytes per task, including per-segment key overhead, so that both of a task's sorts fit in memory.
_TASK_BYTES = 64 << 20
_KEY_BYTES = 400

_PIECE_SCHEMA = "stream_offset bigint, data binary, suppliers array<struct<end: bigint, idx: bigint, ts_ns: bigint>>"


def stream_keys(df: DataFrame) -> list[str]:
    """Return the key columns of a byte stream. ``stream_idx`` is the lowest ``idx`` among its segments."""
    return [*capture_keys(df), "stream_idx", "src_endpoint", "dst_endpoint"]


def _payload_seq_sql(seq: str, flags: str) -> str:
    """Return SQL for the sequence number of a segment's first payload byte."""
    return f"{seq} + int({flags} & {SYN} != 0)"


def assign_stream_offsets(decoded: DataFrame) -> DataFrame:
    """Return each TCP segment's stream keys, ``idx``, ``ts_ns``, ``payload_len``, sequence ``number`` and ``stream_offset``.

    To handle sequence number wraparound, each segment is assumed to be within 2 GiB of the previous one.
    """
    keys = [*capture_keys(decoded), "connection", "reuse", "src_endpoint"]
    segments = (
        tcp_packets(decoded).filter("payload_len > 0").repartition(*keys, "block")
    )
    with_seq = scan(
        extend(segments, {"number": _payload_seq_sql("seq", "flags")}),
        keys,
        previous=["number"],
    )
    seq_delta_sql = (
        f"coalesce(pmod(number - previous_number + {2**31}, {2**32}) - {2**31}, 0)"
    )
    with_running_sum = scan(
        extend(with_seq, {"step": seq_delta_sql}).drop("position"),
        keys,
        running=["step"],
    )
    fields = ["idx", "ts_ns", "payload_len", "number"]
    relative_offsets = materialize(
        with_running_sum.select(*keys, "dst_endpoint", *fields, "running_step"),
        "placed",
    )
    origin_aggs = ["min(idx) AS stream_idx", "min(running_step) AS origin"]
    return with_group_aggregates(
        relative_offsets, keys, origin_aggs, "shiftright(idx, 12)"
    ).selectExpr(
        *stream_keys(decoded), *fields, "running_step - origin AS stream_offset"
    )


def _split_into_units(df: DataFrame, start: str, end: str) -> DataFrame:
    """Explode a stream offset range into one row per overlapping ``unit``, with clipped bounds ``lo`` and ``hi``."""
    units = df.selectExpr(
        "*",
        f"explode(sequence(({start}) div {UNIT_BYTES}, ({end} - 1) div {UNIT_BYTES})) AS unit",
    )
    unit_start = f"unit * {UNIT_BYTES}"
    return extend(
        units,
        {
            "lo": f"greatest({start}, {unit_start})",
            "hi": f"least({end}, {unit_start} + {UNIT_BYTES})",
        },
    )


def _zone_sql(seq: str) -> str:
    """Return SQL for a sequence number's zone. Boundaries avoid 0, where all streams with relative numbering start."""
    return f"shiftright({seq} + {1 << _ZONE_BITS - 1}, {_ZONE_BITS})"


def _zone_join_key_sql(zone: str) -> str:
    """Return SQL for the join key shared by all packets in one direction and zone. Zones wrap like sequence numbers."""
    return f"hash(src_endpoint, dst_endpoint, pmod({zone}, {1 << 32 - _ZONE_BITS}))"


def _deduplicate_batches(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Keep the first row per key in each batch, without sorting, to prevent skew from heavily duplicated packets."""
    for batch in filter(len, batches):
        indexed = pa.table(
            {**{key: batch[key] for key in keys}, "row": np.arange(len(batch))}
        )
        first_rows = indexed.group_by(keys, use_threads=False).aggregate(
            [("row", "min")]
        )
        yield batch.take(first_rows["row_min"].to_numpy())


def _explode_payloads_by_zone(decoded: DataFrame) -> DataFrame:
    """Replicate each TCP ``payload`` to every zone where an overlapping unit can start, with join key ``place``."""
    packet_cols = [*capture_keys(decoded), "idx"]
    seq_sql = _payload_seq_sql(frames.TCP_SEQUENCE, frames.TCP_FLAGS)
    min_unit_start = f"number - {UNIT_BYTES - 1}"
    max_unit_start = "number + length(payload) - 1"
    payloads = (
        decoded.filter("transport = 'tcp' AND payload_len > 0 AND idx IS NOT NULL")
        .selectExpr(
            *packet_cols,
            "src_endpoint",
            "dst_endpoint",
            "payload",
            f"{seq_sql} AS number",
        )
        .selectExpr(
            "*",
            f"explode(sequence({_zone_sql(min_unit_start)}, {_zone_sql(max_unit_start)})) AS zone",
        )
        .selectExpr(*packet_cols, f"{_zone_join_key_sql('zone')} AS place", "payload")
    )
    return payloads.mapInArrow(
        partial(_deduplicate_batches, keys=[*packet_cols, "place"]), payloads.schema
    )


def _estimate_num_tasks(parts: DataFrame) -> int:
    """Estimate the task count from the uncompressed payload size.

    Spark sizes tasks by compressed bytes, but payloads may be many times larger when they are sorted.
    """
    num_bytes = parts.selectExpr(f"sum(payload_len + {_KEY_BYTES})").first()[0] or 0
    return max(
        parts.sparkSession.sparkContext.defaultParallelism, 1 + num_bytes // _TASK_BYTES
    )


def _with_payloads(parts: DataFrame, decoded: DataFrame) -> DataFrame:
    """Add the packet's ``payload`` to each materialized segment part, co-locating a unit's parts in one partition."""
    capture_cols = capture_keys(decoded)
    packet_cols = [*capture_cols, "idx"]
    zone = _zone_sql(f"number - stream_offset + unit * {UNIT_BYTES}")
    part_fields = (
        "stream_idx, src_endpoint, dst_endpoint, ts_ns, stream_offset, unit, lo, hi"
    )
    keyed_parts = parts.selectExpr(
        *packet_cols,
        f"{_zone_join_key_sql(zone)} AS place",
        f"struct({part_fields}) AS part",
    )
    # Use a union and a window, since a join would shuffle by packet and split units across partitions.
    unioned = keyed_parts.unionByName(
        _explode_payloads_by_zone(decoded), allowMissingColumns=True
    )
    colocated = unioned.repartition(_estimate_num_tasks(parts), "place", *capture_cols)
    payload_sql = f"first(payload, true) OVER (PARTITION BY place, {', '.join(packet_cols)}) AS payload"
    matched = colocated.selectExpr(*packet_cols, "part", payload_sql).filter(
        "part IS NOT NULL AND payload IS NOT NULL"
    )
    return matched.select(*packet_cols, "part.*", "payload")


def _merge_overlapping_parts(parts: Iterator[dict], keys: list[str]) -> Iterator[dict]:
    """Write each unit's parts to a buffer, lowest ``idx`` last, and yield the contiguous byte ranges they cover."""
    data = bytearray(UNIT_BYTES)
    covered = np.zeros(UNIT_BYTES + 2, bool)
    sources = np.zeros((2, UNIT_BYTES), np.int64)
    for (*stream_key, unit), unit_parts in groupby(parts, itemgetter(*keys, "unit")):
        unit_start = unit * UNIT_BYTES
        covered[:] = False
        for part in unit_parts:
            lo, hi = part["lo"] - unit_start, part["hi"] - unit_start
            data[lo:hi], covered[lo + 1 : hi + 1] = part["data"], True
            sources[0, lo:hi], sources[1, lo:hi] = part["idx"], part["ts_ns"]
        for lo, hi in (
            np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2).tolist()
        ):
            boundaries = (
                lo
                + 1
                + np.flatnonzero(sources[0, lo + 1 : hi] != sources[0, lo : hi - 1])
            )
            suppliers = [
                (unit_start + end, *sources[:, start].tolist())
                for start, end in pairwise([lo, *boundaries, hi])
            ]
            yield dict(
                zip(keys, stream_key),
                stream_offset=unit_start + lo,
                data=bytes(data[lo:hi]),
                suppliers=suppliers,
            )


def reassemble_streams(segments: DataFrame, decoded: DataFrame) -> DataFrame:
    """Reassemble segments with assigned stream offsets into contiguous *pieces*, split at gaps and unit boundaries.

    Each piece has its stream keys, ``stream_offset`` and ``data``. Where segments overlap, the lowest ``idx`` takes
    precedence. ``suppliers`` records the source packet of the bytes up to each stream offset ``end``. Retransmissions
    of the same range are deduplicated.
    """
    keys = stream_keys(decoded)
    deduplicated = segments.groupBy(*keys, "stream_offset", "payload_len").agg(
        F.min("idx").alias("idx"),
        min_by("ts_ns", "idx").alias("ts_ns"),
        F.min("number").alias("number"),
    )
    parts = _split_into_units(
        materialize(deduplicated, "segments"),
        "stream_offset",
        "stream_offset + payload_len",
    )
    data_sql = slice_range(
        "payload", "int(lo - stream_offset)", "int(hi - stream_offset)"
    )
    payload_parts = _with_payloads(parts, decoded).selectExpr(
        *keys, "unit", "lo", "hi", "idx", "ts_ns", f"{data_sql} AS data"
    )
    sorted_parts = payload_parts.sortWithinPartitions(*keys, "unit", desc("idx"))
    schema = StructType(
        [*sorted_parts.select(keys).schema, *StructType.fromDDL(_PIECE_SCHEMA)]
    )
    return map_rows(
        sorted_parts,
        partial(_merge_overlapping_parts, keys=keys),
        schema,
        rows_per_batch=256,
    )


def extract_client_hellos(decoded: DataFrame) -> DataFrame:
    """Return the capture keys, ``idx``, ``src_endpoint`` and ``hello`` bytes of every complete TLS ClientHello.

    A ClientHello that spans multiple packets is reassembled from its byte stream. Stream offsets are computed only for
    the affected connections, and only the continuation payloads are fetched.
    """
    capture_cols = capture_keys(decoded)
    stream_cols = stream_keys(decoded)
    packet_cols = [*capture_cols, "idx"]
    packets = with_connection_key(decoded)
    hello_starts = (
        packets.filter(f"{tls.HANDSHAKE_TYPE} = {tls.CLIENT_HELLO}")
        .selectExpr(
            *packet_cols,
            "connection",
            "src_endpoint",
            "payload",
            f"{tls.HANDSHAKE_LEN} AS hello_len",
        )
        .selectExpr("* EXCEPT (payload)", "substring(payload, 1, hello_len) AS opening")
    )
    hello_starts = materialize(hello_starts.distinct(), "hellos")
    incomplete = hello_starts.filter("length(opening) < hello_len")
    segments = assign_stream_offsets(
        apply_bloom_filter(packets, incomplete, [*capture_cols, "connection"]).drop(
            "connection"
        )
    )
    first_segments = segments.join(
        incomplete.select(*packet_cols, "hello_len"), packet_cols
    )
    missing_ranges = _split_into_units(
        first_segments, "stream_offset + payload_len", "stream_offset + hello_len"
    )
    missing_ranges = materialize(
        missing_ranges.select(*stream_cols, "idx", "unit", "lo", "hi"), "wanted"
    )
    bounds = missing_ranges.groupBy(*stream_cols, "unit").agg(
        F.min("lo").alias("least"), F.max("hi").alias("most")
    )
    candidates = _split_into_units(
        segments, "stream_offset", "stream_offset + payload_len"
    ).join(bounds, [*stream_cols, "unit"])
    candidates = materialize(
        candidates.filter("lo < most AND hi > least").select(segments.columns), "near"
    )
    pieces = extend(
        reassemble_streams(
            candidates, apply_bloom_filter(decoded, candidates, packet_cols)
        ),
        {"unit": f"stream_offset div {UNIT_BYTES}"},
    )
    slice_sql = slice_range(
        "data", "int(lo - stream_offset)", "int(hi - stream_offset)"
    )
    continuations = (
        missing_ranges.join(pieces, [*stream_cols, "unit"])
        .filter("stream_offset <= lo AND hi <= stream_offset + length(data)")
        .groupBy(*packet_cols)
        .agg(expr(f"listagg({slice_sql}) WITHIN GROUP (ORDER BY lo) AS rest"))
    )
    hellos = extend(
        hello_starts.join(continuations, packet_cols, "left"),
        {"hello": "concat(opening, coalesce(rest, x''))"},
    )
    return hellos.filter("length(hello) = hello_len").select(
        *packet_cols, "src_endpoint", "hello"
    )
