"""Tests that captures of any size in a binary column reach Python in small Arrow batches. All traffic is synthetic."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from tapweave.jobs.rewrite import split_by_connection
from tapweave.jobs.sql import write_sql_report
from tapweave.settings import CHOICES, Settings
from tapweave.sources.captures import count_records
from tapweave.streaming.captures import LiveClassSummary
from tests import wire
from tests.compare import assert_same_rows
from tests.rows import capture_table

FRAME = wire.tcp_frame(bytes(range(250)) * 100)
NUM_PACKETS = 1000
MAX_BATCH_BYTES = 16 << 20


@pytest.fixture(scope="module")
def large() -> bytes:
    return wire.pcap([FRAME] * NUM_PACKETS)


@pytest.fixture(autouse=True)
def refuse_large_batches(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_size(batch):
        if "source" in batch.schema.names and batch.nbytes > MAX_BATCH_BYTES:
            raise MemoryError(
                f"Python was given {batch.nbytes} bytes of captures at once"
            )
        return batch

    def map_with_size_check(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_with_size_check)


@pytest.mark.parametrize("rows_per_batch", [1, 4])
def test_files_are_reassembled_across_batch_boundaries(spark, rows_per_batch):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    valid_pcap = wire.pcap([bytes(700)] * 10)
    cases = {
        "sound": (valid_pcap, None, 10, 7000),
        "null": (None, "unreadable", 0, 0),
        "cut": (valid_pcap[:-1], "a record overruns the file", 0, 0),
        "empty": (b"", "empty file", 0, 0),
        "packed": (gzip.compress(valid_pcap, 0), None, 10, 7000),
        **{
            f"of_{size}": (wire.pcap([bytes(size - 40)]), None, 1, size - 40)
            for size in (1023, 1024, 1025, 2048)
        },
    }
    files = capture_table(
        session, {path: case[0] for path, case in cases.items()}
    ).coalesce(1)
    counts = count_records(files, Settings(formats=CHOICES["formats"]))
    assert_same_rows(counts, [(path, *case[1:]) for path, case in cases.items()])


def test_live_summary_reads_large_capture_in_small_batches(
    spark, large, classes, tmp_path
):
    summary = LiveClassSummary(spark, str(tmp_path), classes)
    summary.load(capture_table(spark, {"chat.pcap": large}))
    assert_same_rows(
        summary.read(), [(0, "chat", 1, NUM_PACKETS * len(FRAME), NUM_PACKETS)]
    )


def test_split_by_connection_reads_large_capture_in_small_batches(
    spark, large, tmp_path
):
    manifest = split_by_connection(
        capture_table(spark, {"chat.pcap": large}), f"{tmp_path}/out"
    )
    assert_same_rows(
        manifest.select("num_packets", "file_md5"),
        [(NUM_PACKETS, hashlib.md5(large).hexdigest())],
    )


def test_sql_views_read_large_capture_in_small_batches(spark, large, classes, tmp_path):
    files = capture_table(spark, {"chat.pcap": large})
    statement = "SELECT num_packets FROM flows UNION ALL SELECT count(*) FROM psizes"
    result = write_sql_report(
        files, spark.range(0), statement, f"{tmp_path}/out.csv", classes
    )
    assert_same_rows(result, [(NUM_PACKETS,)] * 2)
