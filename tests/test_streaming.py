"""Test that live tables recover from failures and handle late or duplicate rows correctly."""

from __future__ import annotations

import re
import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tapweave import joins, schemas
from tapweave.plans import read_classes
from tapweave.sinks import tables
from tapweave.sinks.tables import BatchTable
from tapweave.sinks.upserts import Batch, KeyedTable
from tapweave.sources.tables import read_table, table_path
from tapweave.streaming.captures import (
    ArrivingFlows,
    FlowMirror,
    FolderMirror,
    LiveClassSummary,
)
from tapweave.streaming.feeds import backfill, read_feed
from tapweave.streaming.flows import LiveFlows, LiveTlsMix
from tapweave.streaming.ledger import PacketLedger
from tapweave.streaming.packets import LiveSamples, LiveSizeHistogram, LiveTraffic
from tapweave.streaming.sessions import LiveSessions
from tests import wire
from tests.brute_force import captures, packets
from tests.compare import assert_same_rows, collect_rows
from tests.faults import Stopped, fail_before_commit
from tests.rows import arrow_table, read_folder, table

NS_PER_SECOND = 10**9
FEED_SCHEMAS = {
    "packets": schemas.PACKETS,
    "captures": schemas.CAPTURES,
    "capture_changes": schemas.CAPTURE_CHANGES,
}


def stored_samples(data):
    return [
        (p.path, p.idx, p.label, p.vector())
        for p in data.packets
        if p.is_relevant and p.label is not None
    ]


# Each case: live table class, feed, expected-rows function, and the commit to fail (midway through the second batch).
RESUME_CASES = [
    (ArrivingFlows, "captures", captures.flow_features_job, 2),
    (FlowMirror, "capture_changes", captures.flow_features_upsert_job, 3),
    (LiveClassSummary, "capture_changes", captures.stream_class_summary, 6),
    (LiveFlows, "packets", packets.flow_features_from_packets, 5),
    (LiveTlsMix, "packets", packets.stream_tls_mix, 8),
    (LiveSamples, "packets", stored_samples, 5),
    (LiveSizeHistogram, "packets", packets.stream_class_size_histogram, 4),
    (LiveTraffic, "packets", packets.stream_class_traffic, 8),
    (LiveSessions, "packets", packets.stream_connection_sessions, 6),
]


@pytest.mark.parametrize(
    ("kind", "feed", "expected", "commit"),
    RESUME_CASES,
    ids=[case[0].__name__ for case in RESUME_CASES],
)
def test_restart_after_mid_batch_failure_is_exactly_once(
    spark, odd, tmp_path, monkeypatch, kind, feed, expected, commit
):
    """Simulate large tables by compacting after every batch and disabling broadcast lookups."""
    monkeypatch.setattr(tables, "COMPACT_AT", 2)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    extra_args = (
        [] if kind in (LiveTlsMix, LiveSessions) else [read_classes(spark, odd.folder)]
    )
    live_table = kind(spark, str(tmp_path), *extra_args)
    if isinstance(live_table, FolderMirror):
        live_table.load(read_table(spark, odd.folder, "captures"))

    def run_backfill():
        stream = backfill(
            spark, table_path(odd.folder, feed), FEED_SCHEMAS[feed], str(tmp_path)
        )
        return kind(spark, str(tmp_path), *extra_args).catch_up(stream)

    with fail_before_commit(commit), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_backfill()
    assert_same_rows(run_backfill(), expected(odd))
    snapshot = read_folder(tmp_path)
    run_backfill()
    assert read_folder(tmp_path) == snapshot


def test_backfill_streams_multi_file_table_in_place(spark, odd, tmp_path):
    read_table(spark, odd.folder, "packets").repartition(4).write.parquet(
        f"{tmp_path}/feed"
    )
    live_table = LiveSizeHistogram(
        spark, f"{tmp_path}/live", read_classes(spark, odd.folder)
    )
    query = live_table.start(
        backfill(spark, f"{tmp_path}/feed", schemas.PACKETS, live_table.location)
    )
    query.awaitTermination()
    assert (
        len(query.recentProgress) >= 3
        and f"{tmp_path}/feed" in query.lastProgress.sources[0].description
    )
    assert_same_rows(live_table.read(), packets.stream_class_size_histogram(odd))


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that sends rows to a live table as a new micro-batch and returns the table's contents."""
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()

    def send_batch(live_table, rows, schema=schemas.PACKETS):
        pq.write_table(
            arrow_table(rows, schema),
            feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet",
        )
        return live_table.catch_up(read_feed(live_table.spark, str(feed_dir), schema))

    return send_batch


def packet(
    idx: int, ts_ns: int = 0, payload: bytes = b"x", path: str = "chat.pcap"
) -> tuple:
    return path, idx, ts_ns, 1, None, wire.tcp_frame(payload)


def test_late_packet_merges_two_sessions(spark, tmp_path, deliver):
    live_table = LiveSessions(spark, f"{tmp_path}/live")
    columns = ["start_ns", "end_ns", "num_packets"]
    initial_df = deliver(live_table, [packet(0, 0), packet(2, 120 * NS_PER_SECOND)])
    assert_same_rows(
        initial_df.select(columns),
        [(0, 0, 1), (120 * NS_PER_SECOND, 120 * NS_PER_SECOND, 1)],
    )
    merged_df = deliver(live_table, [packet(1, 60 * NS_PER_SECOND), packet(0, 0)])
    assert_same_rows(merged_df.select(columns), [(0, 120 * NS_PER_SECOND, 3)])


def test_session_spans_day_boundary(spark, tmp_path, deliver):
    rows = [
        packet(idx, seconds * NS_PER_SECOND)
        for idx, seconds in enumerate([-200, -30, 30, 91])
    ]
    sessions_df = deliver(LiveSessions(spark, f"{tmp_path}/live"), rows)
    assert_same_rows(
        sessions_df.selectExpr("start_ns div 1000000000", "num_packets"),
        [(-200, 1), (-30, 2), (91, 1)],
    )


def test_late_hello_retracts_flow_from_previous_tls_group(spark, tmp_path, deliver):
    live_table = LiveTlsMix(spark, f"{tmp_path}/live")
    assert_same_rows(
        deliver(live_table, list(map(packet, range(1, 11)))).drop("total_bytes"),
        [(0, 0, 0, 1, 10)],
    )
    late_hello = packet(0, payload=wire.hello(wire.alpn(b"h2")))
    assert_same_rows(
        deliver(live_table, [late_hello]).drop("total_bytes"), [(1, 0, 1, 1, 11)]
    )


def test_lists_unlabelled_paths_and_handles_batch_without_samples(
    spark, classes, tmp_path, deliver
):
    live_table = LiveSamples(spark, f"{tmp_path}/live", classes)
    deliver(
        live_table,
        [packet(0), packet(0, path="other.pcap"), packet(1, path="other.pcap")],
    )
    assert_same_rows(
        deliver(live_table, [packet(1, payload=b"")]).select("path", "idx"),
        [("chat.pcap", 0)],
    )
    assert_same_rows(live_table.unlabelled_paths(), [("other.pcap", 2)])


class SampleWriteListener:
    """Query execution listener that captures a session's physical plans for writes to a samples table."""

    class Java:
        implements = ("org.apache.spark.sql.util.QueryExecutionListener",)

    def __init__(self, session) -> None:
        self._events = session.sparkContext._jsc.sc().listenerBus()
        self._plans = []
        self.onSuccess = self.onFailure = lambda _, query, __: self._plans.append(
            query.executedPlan().toString()
        )
        session._jsparkSession.listenerManager().register(self)

    def plans(self) -> list[str]:
        self._events.waitUntilEmpty()
        return [
            plan for plan in self._plans if "WriteFiles" in plan and "vector#" in plan
        ]


def test_samples_are_written_without_sorting(spark, classes, tmp_path, deliver):
    listener = SampleWriteListener(session := spark.newSession())
    deliver(
        LiveSamples(session, f"{tmp_path}/live", classes),
        [packet(0), packet(0, path="other.pcap")],
    )
    [plan] = listener.plans()
    assert "Sort [" not in plan
    assert session.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize(
    ("limit", "join"),
    [(10_000, "BroadcastHash"), (200, "BroadcastHash"), (0, "SortMerge")],
)
def test_sample_deduplication_uses_broadcast_join_when_keys_fit(
    spark, classes, tmp_path, deliver, monkeypatch, limit, join
):
    """The thresholds allow broadcasting all batch keys, only previously seen keys, and no keys, respectively."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    listener = SampleWriteListener(session := spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    live_table = LiveSamples(session, f"{tmp_path}/live", classes)
    indices = range(0, 640, 32)
    deliver(live_table, [packet(0)])
    assert_same_rows(
        deliver(live_table, list(map(packet, indices))).select("idx"), zip(indices)
    )
    plan = listener.plans()[-1]
    assert re.search(f"{join}Join .*LeftOuter", plan) and ("SortMergeJoin" in plan) == (
        join == "SortMerge"
    )


def test_deduplicates_samples_from_complete_and_incomplete_rows(
    spark, classes, tmp_path, deliver
):
    live_table = LiveSamples(spark, f"{tmp_path}/live", classes)
    complete_rows = [packet(0), packet(0, path="other.pcap"), packet(64)]
    incomplete_rows = [
        packet(None),
        packet(1, ts_ns=None),
        packet(2, path=None),
        (*packet(3)[:-1], None),
    ]
    deliver(live_table, (complete_rows + incomplete_rows) * 2)
    samples_df = deliver(live_table, [*complete_rows, *incomplete_rows, packet(4)])
    # Packets with a null path, index or timestamp cannot be deduplicated across batches.
    assert_same_rows(
        samples_df.select("idx"), [(idx,) for idx in (0, 4, 64, None, None, 1, 1)]
    )
    assert_same_rows(live_table.unlabelled_paths(), [("other.pcap", 1), (None, 2)])


def test_table_rejects_new_batches_when_checkpoint_is_missing(
    spark, classes, tmp_path, deliver
):
    deliver(LiveSizeHistogram(spark, f"{tmp_path}/live", classes), [packet(0)])
    shutil.copytree(
        tmp_path / "live",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("checkpoint"),
    )
    with pytest.raises(FileNotFoundError, match="checkpoint is gone"):
        deliver(LiveSizeHistogram(spark, f"{tmp_path}/copy", classes), [packet(1)])


def test_late_upload_does_not_restore_deleted_file(
    spark, files, contents, classes, tmp_path, deliver
):
    mirror = FlowMirror(spark, f"{tmp_path}/live", classes)
    path = "mail/a b%20+.pcap"
    mirror.load(files)
    deliver(
        mirror, [(2, path, datetime(2025, 3, 5), True, None)], schemas.CAPTURE_CHANGES
    )
    late_changes = [
        (3, path, datetime(2025, 3, 4), False, contents[path]),
        (1, path, datetime(2025, 3, 4), False, b""),
    ]
    assert_same_rows(
        deliver(mirror, late_changes, schemas.CAPTURE_CHANGES).select("path"),
        [("deep/er/still/_chat",)],
    )
    expected_rejected = [("chat_cut.pcap", None), ("nameless.pcap", None), (path, 1)]
    assert_same_rows(mirror.rejected().select("path", "change_id"), expected_rejected)


def test_append_is_idempotent_and_visible_only_after_commit(spark, tmp_path):
    writer, reader = (BatchTable(spark, str(tmp_path), "id bigint") for _ in range(2))
    writer.append(0, spark.range(2))
    writer.append(0, spark.range(9))
    with fail_before_commit(1), pytest.raises(Stopped):
        writer.append(1, spark.range(9))
    assert sorted(collect_rows(reader.read())) == [(0,), (1,)]
    writer.append(1, spark.range(2, 3))
    assert reader.read().count() == 3
    assert len(reader.unused_folders()) == 1


def test_writer_expires_only_its_own_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "KEPT_COPIES", 2)
    BatchTable(spark, str(tmp_path), "id bigint").replace(0, spark.range(1))
    second_writer = BatchTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(1, 5):
        second_writer.replace(batch_id, spark.range(batch_id))
    assert sorted(
        int(folder.name.split("-")[0]) for folder in (tmp_path / "data").iterdir()
    ) == [0, 3, 4]
    assert (second_writer.read(before=4).count(), second_writer.read().count()) == (
        3,
        4,
    )


def test_compaction_preserves_rows_and_replayed_batch_lookups(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AT", 3)
    keyed_table = KeyedTable(spark, str(tmp_path), "key string, value int", ["key"])
    batches = [
        [("a", 1, False), (None, 1, False), ("b", 1, False)],
        [("b", 0, True)],
        [(None, 2, False)],
    ]
    for batch_id, rows in enumerate(batches):
        keyed_table.upsert(
            batch_id, table(spark, rows, "key string, value int, removed boolean")
        )
    assert (
        len(keyed_table.versions.read().inputFiles()) == 1
        and not keyed_table.versions.unused_folders()
    )
    assert_same_rows(keyed_table.read(), [("a", 1), (None, 2)])
    assert_same_rows(
        keyed_table.lookup(Batch.of_stored(2, keyed_table.upserted(2), ["key"])),
        [(None, 1)],
    )


def test_ledger_prunes_day_partitions_and_keeps_storage_bounded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AT", 8)
    monkeypatch.setattr(tables, "KEPT_COPIES", 3)
    ledger = PacketLedger(spark, str(tmp_path))

    def ingest_batch(batch_id: int, *days: int) -> Batch:
        packets_df = table(
            spark,
            [packet(batch_id, day * 86_400 * NS_PER_SECOND) for day in days],
            schemas.PACKETS,
        )
        ledger.admit(
            batch := Batch(batch_id, ledger.blocks_of(packets_df), {"day": days})
        )
        return batch

    def list_other_partition_files() -> set[str]:
        return {
            path
            for path in read_folder(tmp_path)
            if "section=" in path and "section=3/" not in path
        }

    for batch_id in range(40):
        ingest_batch(batch_id, batch_id // 8, batch_id // 8 + 1)
    files_before = list_other_partition_files()
    for batch_id in range(40, 48):
        input_files = ledger.lookup(ingest_batch(batch_id, 3)).inputFiles()
        assert input_files and all("/section=3/" in path for path in input_files)
    assert list_other_partition_files() <= files_before
    assert (
        len(list(tmp_path.glob("commits/[!.]*"))) == 3
        and len(list(tmp_path.glob("data/*/section=*"))) <= 24
    )
    assert ledger.read().selectExpr("sum(bit_count(bits))").first()[0] == 2 * 40 + 8


def test_compaction_skips_large_base_layer_and_preserves_tombstones(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AT", 3)
    keyed_table = KeyedTable(
        spark, str(tmp_path), "day int, key bigint", ["day", "key"]
    )
    keyed_table.upsert(0, spark.range(50_000).selectExpr("0 AS day", "id AS key"))
    base_files = set(keyed_table.versions.read().inputFiles())
    for batch_id in range(1, 6):
        keyed_table.upsert(
            batch_id, spark.sql(f"SELECT 0 AS day, {batch_id}L AS key, true AS removed")
        )
    assert len(
        set(keyed_table.versions.read().inputFiles()) - base_files
    ) == 1 and base_files < set(keyed_table.versions.read().inputFiles())
    assert keyed_table.read().count() == 50_000 - 5


def test_append_only_table_compaction_preserves_rejected_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AT", 3)
    batch_table = BatchTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(7):
        batch_table.append(
            batch_id,
            spark.range(2 * batch_id, 2 * batch_id + 2, 1, 1),
            aside="id % 2 = 1",
        )
        batch_table.compact(batch_id)
    assert (
        len({path.rpartition("/")[0] for path in batch_table.read().inputFiles()}) < 3
    )
    assert_same_rows(batch_table.read(), spark.range(0, 14, 2))
    assert_same_rows(batch_table.read_aside("id bigint"), spark.range(1, 14, 2))
