"""Features and metrics computed over the full packet sequence of each flow."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, min_by

from tapweave.functions import extend
from tapweave.functions.times import floor_div
from tapweave.operators.decode import decode, with_direction_key
from tapweave.operators.ordering import (
    deduplicate_packets,
    first_packets,
    packet_blocks,
    scan,
)
from tapweave.settings import DEFAULTS, Settings
from tapweave.storage import materialize

# A feature group maps feature names to aggregates (Columns or SQL strings) over the output of ``sequence_packets``.
FeatureGroup = Mapping[str, Column | str]

VOLUME_FEATURES: FeatureGroup = {
    "forward_packets": "count_if(direction = 1)",
    "forward_bytes": "sum(if(direction = 1, frame_len, 0))",
    "other_packets": "count_if(direction = -1)",
    "other_bytes": "sum(if(direction = -1, frame_len, 0))",
}
SIZE_FEATURES: FeatureGroup = {
    "min_size": "min(size)",
    "max_size": "max(size)",
    "mean_size": "avg(size)",
    "std_size": "stddev_pop(size)",
    # Spark keeps one counter per distinct size, so the aggregation state is bounded by the maximum frame size.
    "median_size": "bigint(percentile_disc(0.5) WITHIN GROUP (ORDER BY size))",
}
TIMING_FEATURES: FeatureGroup = {
    "duration_ns": "max(ts_ns) - min(ts_ns)",
    "max_gap_ns": "max(gap_ns)",
}


def sequence_packets(
    packets: DataFrame, settings: Settings = DEFAULTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate packets and compute each packet's position within its flow.

    Returns ``position``, ``ts_ns``, ``size``, ``frame_len``, ``direction``, ``gap_ns`` and ``bytes_so_far``, plus
    the decoded columns in ``keep``. Packets are ordered by ``idx``, never by timestamp, so gaps can be negative.
    """
    decoded = with_direction_key(decode(packets, settings), settings)
    deduped = deduplicate_packets(
        decoded, ["ts_ns", "size", "frame_len", "heading", *keep]
    )
    return scan(
        deduped, first=["heading"], previous=["ts_ns"], running=["frame_len"]
    ).selectExpr(
        "path",
        "idx",
        "position",
        "ts_ns",
        "size",
        "frame_len",
        "if(heading = first_heading, 1, -1) AS direction",
        "ts_ns - previous_ts_ns AS gap_ns",
        "running_frame_len AS bytes_so_far",
        *keep,
    )


def aggregate_feature_groups(
    packets: DataFrame,
    groups: Sequence[FeatureGroup] = (VOLUME_FEATURES, SIZE_FEATURES, TIMING_FEATURES),
    settings: Settings = DEFAULTS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute feature groups for each flow with at least ``min_packets`` packets.

    A later feature overrides an earlier one with the same name. All groups share one aggregation, so adding a group
    needs no extra pass or shuffle. ``keep`` lists decoded columns that the groups need beyond those returned by
    ``sequence_packets``.
    """
    features = {name: value for group in groups for name, value in group.items()}
    columns = [
        (expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in features.items()
    ]
    flows = (
        sequence_packets(packets, settings, keep)
        .groupBy("path")
        .agg(F.count("*").alias("_num_packets"), *columns)
    )
    return flows.filter(f"_num_packets >= {settings.min_packets}").drop("_num_packets")


def _compute_partial_bursts(packets: DataFrame, settings: Settings) -> DataFrame:
    """Compute partial burst aggregates per block. ``opened`` is the running count of bursts started in the block."""
    decoded = with_direction_key(decode(packets, settings), settings)
    ordered = scan(
        deduplicate_packets(decoded, ["ts_ns", "size", "heading"]),
        first=["heading"],
        previous=["heading"],
    )
    is_burst_start = (
        "NOT ((heading = first_heading) <=> (previous_heading = first_heading))"
    )
    burst_count = f"count_if({is_burst_start}) OVER (PARTITION BY path, block ORDER BY idx ROWS UNBOUNDED PRECEDING)"
    return (
        extend(ordered, {"opened": burst_count})
        .groupBy("path", "block", "opened")
        .agg(
            F.min("idx").alias("first_idx"),
            F.max("idx").alias("last_idx"),
            F.count("*").alias("num_packets"),
            F.sum("size").alias("total_size"),
            min_by("ts_ns", "idx").alias("first_ns"),
            max_by("ts_ns", "idx").alias("last_ns"),
        )
    )


def compute_bursts(packets: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Split each flow into bursts (maximal runs of packets in the same direction) and compute their statistics."""
    partial_bursts = materialize(_compute_partial_bursts(packets, settings), "bursts")
    burst_offsets = (
        partial_bursts.groupBy("path", "block")
        .agg(F.max("opened").alias("opened"))
        .selectExpr(
            "path",
            "block",
            "sum(opened) OVER (PARTITION BY path ORDER BY block) - opened AS opened_before",
        )
        .filter("opened_before > 0")
    )
    return (
        partial_bursts.join(burst_offsets, ["path", "block"], "left")
        .groupBy("path", expr("opened + coalesce(opened_before, 0) AS burst_no"))
        .agg(
            F.min("first_idx").alias("first_idx"),
            F.max("last_idx").alias("last_idx"),
            F.sum("num_packets").alias("num_packets"),
            F.sum("total_size").alias("total_size"),
            expr("max_by(last_ns, block) - min_by(first_ns, block) AS duration_ns"),
        )
        .selectExpr(
            "path",
            "burst_no",
            "if(burst_no & 1 = 1, 1, -1) AS direction",
            "* EXCEPT (path, burst_no)",
        )
    )


def payload_lengths(
    packets: DataFrame, count: int = 784, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the TCP or UDP payload lengths of each flow's first ``count`` packets."""
    lengths = deduplicate_packets(
        decode(packets, settings), ["coalesce(payload_len, 0) AS payload_len"]
    )
    return first_packets(lengths, count).select(
        "path", "position", "idx", "payload_len"
    )


def audit_feed(packets: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Count a feed's duplicate, missing, out-of-order, truncated and late packets per capture."""
    exported_us = (
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', exported_at)"
    )
    captured_us = floor_div("ts_ns", 1000)
    audit_exprs = [
        "ts_ns",
        "coalesce(orig_len > length(frame), false) AS is_cut",
        f"{exported_us} - {captured_us} > {late_after_seconds * 1_000_000} AS is_late",
    ]
    previous_block_end_ns = (
        "lag(element_at(times, -1)) OVER (PARTITION BY path ORDER BY block)"
    )
    blocks = packet_blocks(packets, audit_exprs).selectExpr(
        "path",
        "block",
        "num_rows",
        "size(packets) AS num_packets",
        "packets[0].idx AS first_idx",
        "element_at(packets, -1).idx AS last_idx",
        "array(packets[0].ts_ns, element_at(packets, -1).ts_ns) AS times",
        "size(filter(packets, (packet, at) -> packet.ts_ns < get(packets, at - 1).ts_ns)) AS num_backward",
        "size(array_remove(packets.is_cut, false)) AS num_cut",
        "size(array_remove(packets.is_late, false)) AS num_late",
    )
    return (
        extend(blocks, {"starts_backward": f"times[0] < {previous_block_end_ns}"})
        .groupBy("path")
        .agg(
            F.sum("num_rows").alias("num_rows"),
            F.sum("num_packets").alias("num_packets"),
            F.min("first_idx").alias("first_idx"),
            F.max("last_idx").alias("last_idx"),
            expr(
                "max(last_idx) - min(first_idx) - sum(num_packets) + 1 AS num_missing"
            ),
            expr("sum(num_backward) + count_if(starts_backward) AS num_backward"),
            F.sum("num_cut").alias("num_cut"),
            F.sum("num_late").alias("num_late"),
        )
    )
