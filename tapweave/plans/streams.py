"""Queries that backfill a live table from a stored feed, in several micro-batches, and read the stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapweave import schemas
from tapweave.plans import read_classes
from tapweave.sources.tables import read_table, table_path
from tapweave.storage import scratch_folder
from tapweave.streaming.captures import (
    ArrivingFlows,
    FlowMirror,
    FolderMirror,
    LiveClassSummary,
)
from tapweave.streaming.feeds import backfill
from tapweave.streaming.flows import LiveFlows, LiveTlsMix
from tapweave.streaming.live import LiveTable
from tapweave.streaming.packets import LiveSamples, LiveSizeHistogram, LiveTraffic
from tapweave.streaming.sessions import LiveSessions


def _backfill_table(
    sink: LiveTable,
    data_dir: str,
    table: str = "packets",
    schema: str = schemas.PACKETS,
) -> DataFrame:
    return sink.catch_up(
        backfill(sink.spark, table_path(data_dir, table), schema, sink.location)
    )


def _backfill_mirror(mirror: FolderMirror, data_dir: str) -> DataFrame:
    mirror.load(read_table(mirror.spark, data_dir, "captures"))
    return _backfill_table(mirror, data_dir, "capture_changes", schemas.CAPTURE_CHANGES)


def stream_capture_flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a row of flow features for each capture file as it arrives."""
    sink = ArrivingFlows(
        spark, scratch_folder(spark, "arriving-flows"), read_classes(spark, data_dir)
    )
    return _backfill_table(sink, data_dir, "captures", schemas.CAPTURES)


def flow_features_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flow table after applying all inserts, updates and deletes from the capture change feed."""
    return _backfill_mirror(
        FlowMirror(
            spark, scratch_folder(spark, "flow-mirror"), read_classes(spark, data_dir)
        ),
        data_dir,
    )


def stream_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the class summary from the capture change feed."""
    summary = LiveClassSummary(
        spark, scratch_folder(spark, "class-summary"), read_classes(spark, data_dir)
    )
    return _backfill_mirror(summary, data_dir)


def stream_flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each flow's features as its packets arrive."""
    sink = LiveFlows(
        spark, scratch_folder(spark, "live-flows"), read_classes(spark, data_dir)
    )
    return _backfill_table(sink, data_dir)


def stream_tls_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the TLS report as flows receive packets and move between groups."""
    return _backfill_table(
        LiveTlsMix(spark, scratch_folder(spark, "tls-mix")), data_dir
    )


def stream_packet_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write packet samples from the feed and return the label and MD5 of each stored sample."""
    sink = LiveSamples(
        spark, scratch_folder(spark, "live-samples"), read_classes(spark, data_dir)
    )
    return _backfill_table(sink, data_dir).selectExpr(
        "path", "idx", "label", "md5(vector) AS vector_md5"
    )


def stream_class_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running histogram of packet sizes per class."""
    sink = LiveSizeHistogram(
        spark, scratch_folder(spark, "live-histogram"), read_classes(spark, data_dir)
    )
    return _backfill_table(sink, data_dir)


def stream_class_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count packets, bytes and active flows per class in five-minute event-time windows."""
    sink = LiveTraffic(
        spark, scratch_folder(spark, "traffic"), read_classes(spark, data_dir)
    )
    return _backfill_table(sink, data_dir)


def stream_connection_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise connections into flow records using a one-minute idle timeout."""
    return _backfill_table(
        LiveSessions(spark, scratch_folder(spark, "sessions")), data_dir
    )
