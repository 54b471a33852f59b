"""Flow features: the sizes, directions and inter-arrival times of a flow's first packets, its totals and TLS flags.

Each flow is first aggregated into a bounded-size *summary* of its totals, flags and first packets (``head``).
Summaries of disjoint packet sets can be merged, which is how long flows and streaming input are handled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tapweave.functions import optimizer_barrier, extend
from tapweave.operators.decode import (
    decode,
    with_connection_key,
    with_direction_key,
    with_http_flags,
)
from tapweave.operators.labels import Classes
from tapweave.operators.ordering import packet_blocks
from tapweave.schemas import FLOW_FIELDS, SEQUENCES, flow_columns, sequence_columns
from tapweave.settings import DEFAULTS, Settings
from tapweave.sources.captures import read_records

TOTALS_SCHEMA = "num_packets bigint, num_bytes bigint, tls int, https int, http2 int"
HEAD_SCHEMA = (
    "head array<struct<idx: bigint, ts_ns: bigint, size: bigint, heading: binary>>"
)
MERGE_TOTALS_AGGS = (
    "sum(num_packets) AS num_packets",
    "sum(num_bytes) AS num_bytes",
    "max(tls) AS tls",
    "max(https) AS https",
    "max(http2) AS http2",
)
PACKET_TOTALS_AGGS = (
    "count(idx) AS num_packets",
    "coalesce(sum(frame_len), 0) AS num_bytes",
    "int(bool_or(has_tls)) AS tls",
    "int(bool_or(has_h1)) AS https",
    "int(bool_or(has_h2)) AS http2",
)
PACKET_FEATURE_COLUMNS = (
    "ts_ns",
    "size",
    "heading",
    "frame_len",
    "has_tls",
    "has_h1",
    "has_h2",
)

# Each block group (the ``stretch`` column) covers 4096 consecutive blocks.
_BLOCK_GROUP_BITS = 12


def pad_or_truncate_sql(values: str, length: int, pad: str = "0") -> str:
    """Build SQL that truncates or right-pads an array to ``length``."""
    return f"slice(concat({values}, array_repeat({pad}, {length})), 1, {length})"


def extract_packet_features(
    packets: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decode packets and add the ``PACKET_FEATURE_COLUMNS`` needed to compute flow features."""
    return with_direction_key(with_http_flags(decode(packets, settings)), settings)


def _head_length(settings: Settings) -> int:
    # The last inter-arrival time needs one packet beyond the end of the sequence.
    return settings.sequence_length + 1


def merge_summaries(
    summaries: DataFrame, keys: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge summaries of disjoint packet sets by ``keys``. The number of summaries per key must be bounded."""
    head = f"slice(sort_array(flatten(collect_list(head))), 1, {_head_length(settings)}) AS head"
    return summaries.groupBy(*keys).agg(*map(expr, (*MERGE_TOTALS_AGGS, head)))


def summarise_blocks(
    blocks: DataFrame, keys: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate blocks of distinct ``packets`` per flow and block group, keeping group sizes bounded for long flows."""
    head = f"""transform(
        slice(packets, 1, {_head_length(settings)}),
        packet -> struct(packet.idx, packet.ts_ns, packet.size, packet.heading))"""
    summaries = blocks.selectExpr(
        *keys,
        f"shiftright(block, {_BLOCK_GROUP_BITS}) AS stretch",
        "bigint(size(packets)) AS num_packets",
        "aggregate(packets.frame_len, 0L, (total, frame_len) -> total + frame_len) AS num_bytes",
        "int(array_max(packets.has_tls)) AS tls",
        "int(array_max(packets.has_h1)) AS https",
        "int(array_max(packets.has_h2)) AS http2",
        f"{head} AS head",
    )
    return merge_summaries(summaries, [*keys, "stretch"], settings).drop("stretch")


def with_sequences(summaries: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add arrays ``p`` (sizes), ``d`` (1 in the first packet's direction, else -1) and ``t`` (inter-arrival seconds)."""
    length = settings.sequence_length
    directions = (
        "transform(head, packet -> if(packet.heading = head[0].heading, 1, -1))"
    )
    inter_arrival_times = f"transform(slice(head.ts_ns, 2, {length}), (next_ns, at) -> (next_ns - head[at].ts_ns) / 1e9)"
    sequences = {"p": "head.size", "d": directions, "t": inter_arrival_times}
    return extend(
        summaries,
        {
            name: pad_or_truncate_sql(values, length)
            for name, values in sequences.items()
        },
    )


def drop_short_flows(flows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return flows.filter(f"num_packets >= {settings.min_packets}")


def _flows(
    packet_features: DataFrame, keys: Sequence[str], settings: Settings
) -> DataFrame:
    partial_summaries = summarise_blocks(
        packet_blocks(packet_features, PACKET_FEATURE_COLUMNS, keys), keys, settings
    )
    return with_sequences(
        drop_short_flows(merge_summaries(partial_summaries, keys, settings), settings),
        settings,
    )


def flow_features(
    packets: DataFrame,
    classes: Classes,
    settings: Settings = DEFAULTS,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Compute a flow row per capture from packets that may be duplicated, out of order or missing.

    ``split_by`` lists additional input or decoded columns that split a capture into multiple flows.
    """
    keys = ["path", *split_by]
    return classes.label(
        _flows(extract_packet_features(packets, settings), keys, settings)
    ).select(*keys, *FLOW_FIELDS)


def connection_features(
    packets: DataFrame, classes: Classes, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a flow row per TCP or UDP connection, identified by the index of its first packet (``first_idx``)."""
    flows = _flows(
        with_connection_key(extract_packet_features(packets, settings)),
        ["path", "connection"],
        settings,
    )
    return classes.label(flows).selectExpr(
        "path", "head[0].idx AS first_idx", *FLOW_FIELDS
    )


def flow_sequences(packets: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Explode each flow's fixed-length sequences into one row per position."""
    # Sequences do not need TLS flags, so skip parsing the hellos.
    packet_features = extend(
        with_direction_key(decode(packets, settings), settings),
        {"has_h1": "false", "has_h2": "false"},
    )
    return (
        _flows(packet_features, ["path"], settings)
        .selectExpr("path", "posexplode(arrays_zip(p, d, t)) AS (at, step)")
        .selectExpr(
            "path",
            "at + 1 AS position",
            "step.p AS size",
            "step.d AS direction",
            "step.t AS gap",
        )
    )


def summarise_files(
    files: DataFrame, settings: Settings = DEFAULTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one summary per capture file, with its ``problem`` and the columns in ``keep``.

    Packet indices within a file are contiguous, so the head is known before any shuffle, and each task emits
    one bounded-size row per file.
    """
    head = f"""sort_array(
        collect_list(struct(idx, ts_ns, size, heading)) FILTER (WHERE idx < {_head_length(settings)})) AS head"""
    packet_features = extract_packet_features(
        read_records(files, settings, keep=keep), settings
    )
    return packet_features.groupBy("path", *keep, "problem").agg(
        *map(expr, (*PACKET_TOTALS_AGGS, head))
    )


def check_flows(flows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Pass flow rows through, raising an error with the path and column if a value is null or not finite."""
    values = ", ".join(
        (
            f"cast({pad_or_truncate_sql(f'coalesce({name}, array())', settings.sequence_length, 'NULL')} AS array<double>)"
            if name in SEQUENCES
            else f"array(double({name}))"
        )
        for name in FLOW_FIELDS
    )
    names = ", ".join(f"'{name}'" for name in flow_columns(settings.sequence_length))
    invalid_position = f"int(array_position(transform(concat({values}), value -> value - value <=> 0), false))"
    message = f"concat(path, ': ', element_at(array({names}), {invalid_position}), ' is null or not a finite number')"
    return flows.filter(f"if({invalid_position} = 0, true, raise_error({message}))")


def to_wide(
    flows: DataFrame, settings: Settings = DEFAULTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten flow rows to one column per value, in name order, after the columns in ``keep``."""
    columns = list(keep)
    for name in FLOW_FIELDS:
        if name in SEQUENCES:
            names = sequence_columns(name, settings.sequence_length)
            columns.append(
                optimizer_barrier(
                    {column: f"get({name}, {i})" for i, column in enumerate(names)}
                )
            )
        else:
            columns.append(name)
    return flows.selectExpr(*columns)
