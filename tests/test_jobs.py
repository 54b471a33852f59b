"""Tests for batch job outputs, rejected inputs, failure recovery and reruns."""

from __future__ import annotations

import logging
import math
from collections import Counter
from hashlib import md5

import numpy as np
import pytest

from tapweave.jobs import exports, flows, rewrite, sql
from tapweave.jobs.ingest import PacketTable
from tapweave.operators.flows import to_wide
from tapweave.operators.labels import Classes
from tapweave.plans.captures import packet_matrix_job
from tapweave.schemas import flow_columns
from tapweave.settings import Settings
from tapweave.sinks import csv
from tapweave.sources.csv_exports import read_flow_csv, read_lines
from tapweave.sources.folders import list_files
from tapweave.sources.tables import read_table
from tests.brute_force import captures as expected_of_captures
from tests.brute_force import datasets as expected_of_datasets
from tests.compare import assert_same_rows, collect_rows
from tests.faults import Stopped, fail_before_commit
from tests.rows import capture_table, read_csv, read_folder, read_rejection_reasons

STRICT_SETTINGS = Settings(strict=True)
INVALID_CAPTURES = {"chat_cut.pcap": "a record overruns the file"}
REJECTED_CAPTURES = {**INVALID_CAPTURES, "nameless.pcap": "no class name in the path"}

# Each of the three valid, labelled files starts with one empty segment, which yields no sample.
NUM_SAMPLES = 39 + 9 + 8


def test_flow_dataset_is_single_csv_with_96_columns(
    spark, files, classes, tmp_path, caplog
):
    output = f"{tmp_path}/output.csv"
    flows_df = flows.write_flow_dataset(files, output, classes)
    rows = read_csv(output)
    assert sorted((row["label"], row["num_packets"]) for row in rows) == [
        ("0", "10"),
        ("1", "40"),
    ]
    assert list(rows[0]) == sorted(rows[0]) and len(rows[0]) == 96
    assert_same_rows(read_flow_csv(spark, output), to_wide(flows_df))
    assert_same_rows(read_flow_csv(spark, output, infer=True), to_wide(flows_df))
    assert read_rejection_reasons(f"{output}.rejected.csv") == REJECTED_CAPTURES
    assert "2 inputs were left out" in caplog.text
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "output.csv",
        "output.csv.rejected.csv",
    ]


def test_existing_output_is_not_overwritten(files, classes, tmp_path):
    (tmp_path / "output.csv").write_text("mine")
    with pytest.raises(FileExistsError):
        flows.write_flow_dataset(files, f"{tmp_path}/output.csv", classes)
    assert read_folder(tmp_path) == {"output.csv": b"mine"}


def test_standalone_reports_match_combined_reports(files, classes, tmp_path):
    flows.write_flow_reports(files, f"{tmp_path}/both", classes)
    flows.write_class_summary(files, f"{tmp_path}/alone", classes)
    flows.write_tls_mix(files, f"{tmp_path}/alone", classes)
    summary = read_csv(tmp_path / "both-1.csv")
    assert [
        (row["class_id"], row["name"], row["total_packets"]) for row in summary
    ] == [
        ("0", "chat", "10"),
        ("1", "mail", "40"),
    ]
    assert summary == read_csv(tmp_path / "alone-1.csv")
    assert read_csv(tmp_path / "both-2.csv") == read_csv(tmp_path / "alone-2.csv")
    assert (
        read_rejection_reasons(tmp_path / "alone.rejected.csv")
        == read_rejection_reasons(tmp_path / "alone.rejected.2.csv")
        == REJECTED_CAPTURES
    )


def test_tasks_concatenate_large_csv_parts_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv, "SMALL_FILE_BYTES", 0)
    csv.write_csv(
        spark.range(5000, numPartitions=13).selectExpr("id", """' a,"b' AS text"""),
        f"{tmp_path}/out.csv",
    )
    assert read_csv(tmp_path / "out.csv") == [
        {"id": str(row_id), "text": ' a,"b'} for row_id in range(5000)
    ]
    assert list(read_folder(tmp_path)) == ["out.csv"]


def test_filesystem_without_concat_gets_same_single_file_at_any_size(
    spark, odd, tmp_path, monkeypatch
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.store.link./out", tmp_path.as_uri()
    )
    dataset = (
        read_table(spark, odd.folder, "flow_dataset")
        .repartition(5, "flow_id")
        .drop("flow_id")
    )
    multiline_df = spark.range(5000, numPartitions=13).selectExpr(
        "id", "repeat(' \\r\\n\\n,', int(id) div 700) AS `a,b`"
    )
    for size, threshold in (("small", csv.SMALL_FILE_BYTES), ("large", 0)):
        monkeypatch.setattr(csv, "SMALL_FILE_BYTES", threshold)
        csv.write_csv(dataset, f"viewfs://store/out/{size}.csv")
        csv.write_csv(multiline_df, f"viewfs://store/out/{size}.txt")
    written = read_folder(tmp_path)
    assert (written["small.csv"], written["small.txt"]) == (
        written["large.csv"],
        written["large.txt"],
    )
    assert read_csv(tmp_path / "large.txt") == [
        {"id": str(n), "a,b": " \r\n\n," * (n // 700)} for n in range(5000)
    ]
    assert_same_rows(read_flow_csv(spark, "viewfs://store/out/large.csv"), dataset)
    small_lines, large_lines = (
        read_lines(spark, f"viewfs://store/out/{size}.csv")
        for size in ("small", "large")
    )
    assert_same_rows(
        exports.log_tls_counts(large_lines),
        dataset.groupBy("tls", "https", "http2").count(),
    )
    merged_counts = [
        exports.merge_datasets(lines, f"{tmp_path}/{name}").count()
        for name, lines in zip("ab", (small_lines, large_lines))
    ]
    assert merged_counts[0] == merged_counts[1] > 0


def test_csv_write_runs_single_job_on_filesystem_without_concat(
    spark, tmp_path, monkeypatch
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.plain.link./out", tmp_path.as_uri()
    )
    monkeypatch.setattr(csv, "SMALL_FILE_BYTES", 0)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        csv.write_csv(
            spark.range(100_000, numPartitions=13), "viewfs://plain/out/ids.csv"
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert (tmp_path / "ids.csv").read_text().split("\n") == [
        "id",
        *map(str, range(100_000)),
        "",
    ]
    assert len(sc.statusTracker().getJobIdsForGroup(tmp_path.name)) == 1


def test_sql_report_can_query_all_four_views(spark, files, classes, tmp_path):
    statement = """
        SELECT name, name, array(p_00002, d_00002),
            (SELECT count(*) FROM psizes) sizes, (FROM dataset SELECT max(id)) id
        FROM flows JOIN names ON label = label_id ORDER BY num_packets DESC"""
    sql.write_sql_report(
        files, spark.range(4), statement, f"{tmp_path}/out.csv", classes
    )
    assert (tmp_path / "out.csv").read_text().splitlines() == [
        'name,name,"array(p_00002, d_00002)",sizes,id',
        *(
            f'{name},{name},"[41, -1]",{NUM_SAMPLES + 11},3'
            for name in ("mail", "chat")
        ),
    ]


def test_all_samples_are_distributed_uniformly_across_shards(spark, tables):
    samples = packet_matrix_job(spark, tables.folder)
    assert_same_rows(samples.drop("shard"), expected_of_captures.sample_digests(tables))
    rows = sorted(collect_rows(samples))
    bucket_counts = Counter(row[4] // 1024 for row in rows)
    assert set(bucket_counts) <= set(range(16))
    assert all(
        abs(bucket_counts[bucket] - len(rows) / 16) <= 1.5 * math.sqrt(len(rows)) + 5
        for bucket in range(16)
    )
    assert (
        sum((a[0], a[4]) == (b[0], b[4]) for a, b in zip(rows, rows[1:]))
        <= 2 + len(rows) / 100
    )


def test_resumed_ingest_skips_committed_files(spark, contents, files, tmp_path):
    with fail_before_commit(number=3), pytest.raises(Stopped):
        PacketTable(spark, f"{tmp_path}/resumed").add(files, waves=3)
    resumed = PacketTable(spark, f"{tmp_path}/resumed")
    baseline = PacketTable(spark, f"{tmp_path}/direct")
    committed_files = dict(collect_rows(resumed.verdicts()))
    assert 0 < len(committed_files) < 5
    resumed.add(
        capture_table(
            spark,
            {**contents, **dict.fromkeys(committed_files, b"must not be read again")},
        )
    )
    baseline.add(files)
    assert_same_rows(resumed.read(), baseline.read())
    assert dict(collect_rows(resumed.rejected())) == INVALID_CAPTURES


def test_retrying_rejected_files_is_opt_in(spark, contents, tmp_path):
    truncated_df, valid_df = (
        capture_table(spark, {"a.pcap": contents[name]})
        for name in ("chat_cut.pcap", "nameless.pcap")
    )
    table = PacketTable(spark, str(tmp_path))
    table.add(truncated_df)
    table.add(valid_df)
    assert (table.read().count(), table.rejected().count()) == (0, 1)
    PacketTable(spark, str(tmp_path), Settings(retry_rejected=True)).add(valid_df)
    assert (table.read().count(), table.rejected().count()) == (12, 0)


def test_failed_strict_ingest_stores_nothing(spark, files, tmp_path):
    table = PacketTable(spark, str(tmp_path), STRICT_SETTINGS)
    with pytest.raises(Exception, match="chat_cut.pcap"):
        table.add(files)
    assert table.read().isEmpty()


def test_masking_is_idempotent(spark, contents, folder, tmp_path):
    manifest = rewrite.export_masked(list_files(spark, folder), f"{tmp_path}/once")
    rewrite.export_masked(list_files(spark, f"{tmp_path}/once"), f"{tmp_path}/twice")
    masked_files = read_folder(tmp_path / "once")
    assert masked_files == read_folder(tmp_path / "twice")
    assert set(masked_files) == set(contents) - {"chat_cut.pcap", "chat_notes.txt"}
    assert all(
        len(data) == len(contents[path]) and data != contents[path]
        for path, data in masked_files.items()
    )
    digests = [(path, md5(data).hexdigest()) for path, data in masked_files.items()]
    assert_same_rows(manifest.select("path", "file_md5"), digests)
    assert read_rejection_reasons(tmp_path / "once.rejected.csv") == INVALID_CAPTURES


@pytest.mark.parametrize("job", [rewrite.export_masked, rewrite.split_by_connection])
def test_chunked_rewrite_matches_whole_file_rewrite(
    spark, folder, files, tmp_path, monkeypatch, job
):
    baseline = job(files, f"{tmp_path}/whole")
    monkeypatch.setattr(rewrite, "_PART_BITS", 2)
    assert_same_rows(
        job(list_files(spark, folder), f"{tmp_path}/parts", Settings(split_bytes=1024)),
        baseline,
    )
    assert read_folder(tmp_path / "parts") == read_folder(tmp_path / "whole")
    monkeypatch.setattr("tapweave.sources.captures._PACKETS_PER_PART", 7)
    assert_same_rows(job(files, f"{tmp_path}/spread", Settings(partitions=5)), baseline)
    assert read_folder(tmp_path / "spread") == read_folder(tmp_path / "whole")


def test_masked_files_stay_inside_output_folder(spark, contents, tmp_path):
    # Synthetic paths that would escape the output folder, collide once normalized, or be rejected by the filesystem.
    paths = [
        "../escape.pcap",
        "/rooted.pcap",
        "a/./b.pcap",
        "a//b.pcap",
        "a/b.pcap",
        "é" * 200 + "1",
        "é" * 200 + "2",
    ]
    paths += ["", "both", "both/file/and/folder", "nul\0"]
    rewrite.export_masked(
        capture_table(spark, dict.fromkeys(paths, contents["nameless.pcap"])),
        f"{tmp_path}/out",
    )
    assert len(read_folder(tmp_path / "out")) == len(paths)
    renamed = {
        row["path"]: row["file_name"]
        for row in read_csv(tmp_path / "out.renamed.csv")
        if row["reason"]
    }
    assert set(read_folder(tmp_path / "out")) == {
        renamed.get(path, path) for path in paths
    }


@pytest.mark.parametrize("job", [rewrite.export_masked, rewrite.split_by_connection])
def test_strict_rewrite_fails_on_invalid_file_name(spark, contents, tmp_path, job):
    with pytest.raises(Exception, match="n{300}.*would refuse"):
        job(
            capture_table(spark, {"n" * 300: contents["nameless.pcap"]}),
            f"{tmp_path}/out",
            STRICT_SETTINGS,
        )
    assert not read_folder(tmp_path)


def test_masked_export_does_not_overwrite_existing_file(files, tmp_path):
    (tmp_path / "nameless.pcap").write_text("mine")
    with pytest.raises(Exception, match="already exists with other content"):
        rewrite.export_masked(files, str(tmp_path))
    assert (tmp_path / "nameless.pcap").read_text() == "mine"


def test_split_by_connection_is_idempotent(files, contents, tmp_path):
    rewrite.split_by_connection(files, f"{tmp_path}/out")
    first_output = read_folder(tmp_path / "out")
    rewrite.split_by_connection(files, f"{tmp_path}/out")
    assert read_folder(tmp_path / "out") == first_output
    assert (
        first_output["nameless.pcap/tcp-0000000000.pcap"] == contents["nameless.pcap"]
    )
    assert read_rejection_reasons(tmp_path / "out.rejected.csv") == INVALID_CAPTURES


def test_merged_exports_round_trip_and_account_for_every_line(spark, odd, tmp_path):
    output = f"{tmp_path}/merged.csv"
    accepted = exports.merge_datasets(
        read_table(spark, odd.folder, "dataset_lines"), output
    )
    assert list(read_csv(output)[0]) == list(flow_columns())
    assert_same_rows(read_flow_csv(spark, output), to_wide(accepted))
    rejected = read_csv(f"{output}.rejected.csv")
    assert all(row["reason"] for row in rejected)
    line_keys = [(row["file_name"], int(row["line_no"])) for row in rejected] + [
        row[:2] for row in collect_rows(accepted)
    ]
    assert sorted(line_keys) == sorted(
        row[:2] for row in expected_of_datasets.dataset_validation(odd)
    )
    assert len(list(tmp_path.iterdir())) == 2


def test_invalid_lines_are_quarantined_with_their_text(spark, odd, tmp_path):
    lines = read_table(spark, odd.folder, "dataset_lines")
    exports.validate_dataset(lines, f"{tmp_path}/invalid.csv")
    text_by_key = {
        (row.file_name, row.line_no): row.line for row in odd.rows("dataset_lines")
    }
    invalid = {
        row[:2]: text_by_key[row[:2]]
        for row in expected_of_datasets.dataset_validation(odd)
        if not row[2]
    }
    quarantined = read_csv(tmp_path / "invalid.csv")
    assert {
        (row["file_name"], int(row["line_no"])): row["line"] for row in quarantined
    } == invalid
    with pytest.raises(Exception, match=r"lacking.csv: \d+: \w+ is "):
        exports.validate_dataset(
            lines.filter("file_name = 'lacking.csv'"),
            f"{tmp_path}/strict.csv",
            STRICT_SETTINGS,
        )


def test_tls_counts_are_logged(spark, odd, caplog):
    with caplog.at_level(logging.INFO, "tapweave"):
        exports.log_tls_counts(read_table(spark, odd.folder, "dataset_lines"))
    expected = {
        "tls={} https={} http2={}: {} flows".format(*row)
        for row in expected_of_datasets.tls_stats_job(odd)
    }
    assert expected <= set(caplog.messages)


def test_all_invalid_flag_groups_are_logged(spark, caplog):
    lines = spark.range(151).selectExpr(
        "'a' file_name", "id + 1 line_no", "if(id = 0, 'tls', string(id)) line"
    )
    with caplog.at_level(logging.INFO, "tapweave"):
        exports.log_tls_counts(lines)
    assert caplog.messages == [
        f"tls={flag} https=None http2=None: 1 flows" for flag in range(1, 151)
    ]
