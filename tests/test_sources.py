"""Tests for reading folders, capture files of any size, and CSV exports."""

from __future__ import annotations

import gzip
import io
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapweave.settings import Settings
from tapweave.sources import formats
from tapweave.sources.captures import audit_captures, count_records, read_records
from tapweave.sources.csv_exports import read_lines
from tapweave.sources.folders import describe_captures, list_files
from tests import wire
from tests.compare import assert_same_rows, collect_rows
from tests.rows import capture_table, write_folder

FRAMES = st.lists(st.binary(max_size=40), max_size=6)


@settings(database=None)
@given(FRAMES, st.sampled_from("<>"), st.booleans(), st.booleans())
def test_frames_round_trip_through_all_pcap_variants(
    frames, byte_order, nanoseconds, compressed
):
    timestamps = [(2**32 - 1) * 10**9 + 1000 * i for i in range(len(frames))]
    content = wire.pcap(frames, timestamps, 101, byte_order, nanoseconds)
    packets = formats.read_packets(
        io.BytesIO(gzip.compress(content) if compressed else content), ("pcap", "gzip")
    )
    assert list(packets) == [
        (ts_ns, 101, len(frame), frame) for ts_ns, frame in zip(timestamps, frames)
    ]


@settings(database=None)
@given(FRAMES, st.data())
def test_truncated_file_is_valid_only_at_record_boundary(frames, data):
    content = wire.pcap(frames)
    length = data.draw(st.integers(0, len(content)))
    boundaries = list(accumulate((16 + len(frame) for frame in frames), initial=24))
    if length in boundaries:
        assert len(
            list(formats.read_packets(io.BytesIO(content[:length]), ("pcap",)))
        ) == boundaries.index(length)
    else:
        with pytest.raises(formats.InvalidCaptureError):
            list(formats.read_packets(io.BytesIO(content[:length]), ("pcap",)))


@pytest.mark.parametrize(
    "read", [describe_captures, audit_captures, read_records, count_records]
)
def test_folder_and_table_sources_return_same_rows(spark, odd, tmp_path, read):
    contents = {
        row.path: row.content for row in odd.rows("captures") if row.content is not None
    }
    listing_df = list_files(spark, write_folder(tmp_path / "in [1] 5%", contents))
    assert_same_rows(read(listing_df), read(capture_table(spark, contents)))


def test_empty_folder_returns_no_rows_and_missing_folder_raises(spark, tmp_path):
    assert read_records(list_files(spark, str(tmp_path))).count() == 0
    with pytest.raises(FileNotFoundError):
        list_files(spark, f"{tmp_path}/missing")


def test_split_reads_match_whole_file_reads(spark, tmp_path):
    # Synthetic edge cases for record boundary detection: captures nested in frames, empty frames and very long frames.
    nested_records = wire.pcap(wire.conversation(30))[24:]
    frames = [
        *wire.conversation(200),
        nested_records,
        b"",
        b"",
        nested_records * 9,
        bytes(20_000),
        *wire.conversation(50),
    ]
    contents = {
        "plain.pcap": wire.pcap(wire.conversation(600)),
        "misleading.pcap": wire.pcap(frames),
        "cut.pcap": wire.pcap(frames)[:-3],
        "first record cut.pcap": wire.pcap([bytes(20_000)])[:-1],
        "packed.pcap.gz": gzip.compress(wire.pcap(frames), compresslevel=0),
        "junk.pcap": bytes(30_000),
    }
    listing_df = list_files(spark, write_folder(tmp_path, contents))
    captures_df = capture_table(spark, contents)
    split_settings = Settings(split_bytes=4096, formats=("pcap", "gzip"))
    records_df = read_records(listing_df, split_settings)
    assert_same_rows(records_df, read_records(captures_df, split_settings))
    assert_same_rows(
        count_records(listing_df, split_settings),
        count_records(captures_df, split_settings),
    )
    assert_same_rows(
        audit_captures(listing_df, split_settings), audit_captures(captures_df)
    )
    assert (
        records_df.filter("path = 'plain.pcap'")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )


def test_every_rejected_file_has_a_reason_and_no_packets(spark):
    valid_pcap = wire.pcap(wire.conversation(3))
    contents = {
        "unreadable": None,
        "empty file": b"",
        "not a capture file": b"hello",
        "file header is cut": valid_pcap[:23],
        "a record overruns the file": valid_pcap[:-1],
        "the archive does not unpack to its end": gzip.compress(valid_pcap)[:-2],
        "a packet's interface is undeclared": wire.section()
        + wire.packet_block(b"x", 1),
    }
    records_df = read_records(
        capture_table(spark, contents), Settings(formats=("pcap", "pcapng", "gzip"))
    )
    assert_same_rows(
        records_df.select("path", "idx", "problem"),
        [(reason, None, reason) for reason in contents],
    )


def test_packets_can_be_repartitioned_after_reading(spark):
    files_df = capture_table(spark, {"long.pcap": wire.pcap(wire.conversation(3000))})
    partition_ids_df = (
        read_records(files_df, Settings(partitions=4))
        .selectExpr("spark_partition_id()")
        .distinct()
    )
    assert len(collect_rows(partition_ids_df)) > 1


def test_lines_are_numbered_across_splits(spark, tmp_path):
    lines_by_file = {
        "a b+%41.csv": [f"line {number}" for number in range(3000)],
        "sub/é.csv": ["x", "", "y"],
    }
    root = write_folder(
        tmp_path,
        {name: "\n".join(lines).encode() for name, lines in lines_by_file.items()},
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    expected = [
        (name, number, line)
        for name, lines in lines_by_file.items()
        for number, line in enumerate(lines, 1)
    ]
    assert_same_rows(read_lines(session, root), expected)
    assert_same_rows(
        read_lines(spark, f"{root}/sub/é.csv"),
        [("é.csv", 1, "x"), ("é.csv", 2, ""), ("é.csv", 3, "y")],
    )
