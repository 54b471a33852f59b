"""End-to-end tests for the CLI commands, from input directory to written output."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tapweave import schemas
from tapweave.cli import main
from tapweave.jobs.ingest import PacketTable
from tapweave.streaming.captures import ArrivingFlows, LiveClassSummary
from tests import wire
from tests.compare import assert_same_rows
from tests.rows import arrow_table, read_csv, read_rejection_reasons, write_folder


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs a command in a fresh working directory with the classes ``chat`` and ``mail``."""
    monkeypatch.chdir(tmp_path)
    (tmp_path / "classes.txt").write_text("chat\nmail\n")
    return lambda *args: main([*args, "--classes", "classes.txt"])


def test_tls_stats_requires_path():
    with pytest.raises(SystemExit) as exc_info:
        main(["tls-stats"])
    assert exc_info.value.code != 0


@pytest.mark.parametrize("command", ["flows", "tls-stats"])
def test_missing_input_returns_error_exit_code(run, tmp_path, command):
    assert run(command, f"{tmp_path}/missing") == 1


def test_pipeline_builds_dataset_trains_model_and_predicts(
    run, folder, tmp_path, caplog
):
    options = ("--sequence-length", "12", "--min-packets", "9")
    assert run("flows", folder, f"{tmp_path}/flows.csv", *options) == 0
    assert [len(row) for row in read_csv(tmp_path / "flows.csv")] == [42] * 3
    assert run("tls-stats", f"{tmp_path}/flows.csv") == 0
    assert "tls=0 https=0 http2=0: 3 flows" in caplog.messages
    assert (
        run("merge", f"{tmp_path}/flows.csv", f"{tmp_path}/merged.csv", *options) == 0
    )
    assert (
        run(
            "validate",
            f"{tmp_path}/merged.csv",
            f"{tmp_path}/invalid.csv",
            "--strict",
            *options,
        )
        == 0
    )
    assert run("train", f"{tmp_path}/merged.csv", f"{tmp_path}/model", *options) == 0
    assert (
        run("classify", folder, f"{tmp_path}/model", f"{tmp_path}/predicted.csv") == 0
    )
    predictions = {
        row["path"]: row["predicted_name"]
        for row in read_csv(tmp_path / "predicted.csv")
    }
    assert (predictions["mail/a b%20+.pcap"], predictions["deep/er/still/_chat"]) == (
        "mail",
        "chat",
    )
    assert predictions["nameless.pcap"] in ("mail", "chat")
    assert list(read_rejection_reasons(tmp_path / "predicted.csv.rejected.csv")) == [
        "chat_cut.pcap"
    ]


@pytest.mark.parametrize(
    ("command", "written", "num_rows"),
    [
        ("discover", "out", 5),
        ("audit", "out", 5),
        ("reports", "out-2.csv", 1),
        ("class-summary", "out-1.csv", 2),
        ("tls-mix", "out-2.csv", 1),
        ("size-histogram", "out/hist-1.csv", 39),
        ("sample-csv", "out", 56),
        ("sample-shards", "out/rejected.csv", 2),
        ("payload-samples", "out/rejected.csv", 2),
        ("mask", "out.rejected.csv", 1),
        ("split", "out.rejected.csv", 1),
    ],
)
def test_folder_commands_write_their_output(
    run, folder, tmp_path, command, written, num_rows
):
    assert run(command, folder, f"{tmp_path}/out") == 0
    assert len(read_csv(tmp_path / written)) == num_rows


def test_labelling_from_input_folder_name_is_opt_in(run, contents, tmp_path):
    root = write_folder(tmp_path / "mail", {"a.pcap": contents["nameless.pcap"]})
    assert (
        run("flows", root, f"{tmp_path}/a")
        == run("flows", root, f"{tmp_path}/b", "--label-from", "full")
        == 0
    )
    assert read_csv(tmp_path / "a") == [] and [
        row["label"] for row in read_csv(tmp_path / "b")
    ] == ["1"]
    assert (
        run(
            "sql",
            root,
            f"{tmp_path}/b",
            "SELECT num_packets FROM dataset",
            f"{tmp_path}/c",
        )
        == 0
    )
    assert read_csv(tmp_path / "c") == [{"num_packets": "12"}]


def test_incremental_runs_add_only_new_files(spark, run, contents, classes, tmp_path):
    for new_files in (
        {},
        contents,
        {"chat_new.pcap": wire.pcap(wire.conversation(11))},
    ):
        (tmp_path / "in").mkdir(exist_ok=True)
        root = write_folder(tmp_path / "in", new_files)
        assert (
            run("ingest", root, f"{tmp_path}/packets")
            == run("watch", root, f"{tmp_path}/flows")
            == 0
        )
    assert (
        PacketTable(spark, f"{tmp_path}/packets").read().count()
        == 40 + 10 + 9 + 12 + 11
    )
    flow_table = ArrivingFlows(spark, f"{tmp_path}/flows", classes)
    assert_same_rows(flow_table.read().select("num_packets"), [(10,), (11,), (40,)])
    assert flow_table.rejected().count() == 2


def test_feed_commands_write_their_output(spark, run, folder, classes, tmp_path):
    (tmp_path / "packets").mkdir()
    (tmp_path / "changes").mkdir()
    rows = [("mail.pcap", 0, 0, 1, None, wire.tcp_frame(b"x"))] * 2
    pq.write_table(arrow_table(rows, schemas.PACKETS), tmp_path / "packets/0.parquet")
    assert (
        run(
            "follow-size-histogram",
            f"{tmp_path}/packets",
            f"{tmp_path}/sizes",
            f"{tmp_path}/snapshot",
        )
        == 0
    )
    assert pq.read_table(tmp_path / "snapshot").to_pylist() == [
        {"label": 1, "size": 41, "cnt": 1}
    ]
    for command in ("feed-flows", "reassemble", "rebuild"):
        assert (
            run(command, f"{tmp_path}/packets", f"{tmp_path}/{command}") == 0
            and (tmp_path / command).is_dir()
        )
    assert (
        run(
            "mirror-class-summary", folder, f"{tmp_path}/changes", f"{tmp_path}/summary"
        )
        == 0
    )
    summary = LiveClassSummary(spark, f"{tmp_path}/summary", classes).read()
    assert_same_rows(
        summary.select("name", "total_packets"), [("chat", 10), ("mail", 40)]
    )


def test_query_command_runs_query_by_name(run, recorded, tmp_path):
    assert run("query", "class_name_coverage", recorded.folder, f"{tmp_path}/out") == 0
    assert pq.read_table(tmp_path / "out").num_rows == len(recorded.names)
    assert run("query", "no_such_query", recorded.folder, f"{tmp_path}/other") == 1
