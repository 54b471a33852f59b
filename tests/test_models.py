"""Test model accuracy on held-out rows and check for data leakage."""

from __future__ import annotations

import logging
from collections import Counter
from hashlib import md5
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tapweave.jobs import models as jobs
from tapweave.learning import autoencoder, evaluation
from tapweave.learning.flow_models import FlowModel
from tapweave.plans import models, read_classes
from tapweave.settings import Settings
from tapweave.sources.tables import read_table
from tests.brute_force import group_by
from tests.brute_force.captures import parse_valid_captures
from tests.compare import assert_same_rows, collect_rows
from tests.rows import capture_table, table


def held_out_accuracy(rows) -> float:
    return fmean(
        row.label == row.predicted
        for row in rows
        if row.held_out and row.label is not None
    )


def area_under_curve(rows, label_col: str) -> float:
    positive_scores, negative_scores = (
        np.array(
            [row.score for row in rows if row.held_out and row[label_col] == value]
        )
        for value in (1, 0)
    )
    assert all(0 <= row.score <= 1 for row in rows)
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_flow_classifier_meets_min_accuracy_and_logs_metrics(
    spark, recorded_large, caplog
):
    with caplog.at_level(logging.INFO, "tapweave"):
        rows = models.flow_classifier(spark, recorded_large.folder).collect()
    assert held_out_accuracy(rows) >= 0.33
    assert all(
        0 <= row.confidence <= 1 and row.held_out == (row.flow_id % 5 == 0)
        for row in rows
    )
    assert any(
        "precision=" in message and "recall=" in message for message in caplog.messages
    )


def test_flow_classifier_beats_majority_baseline_on_small_dataset(spark, recorded):
    rows = models.flow_classifier(spark, recorded.folder).collect()
    [(majority_label, _)] = Counter(
        row.label for row in rows if not row.held_out and row.label is not None
    ).most_common(1)
    baseline_accuracy = fmean(
        row.label == majority_label
        for row in rows
        if row.held_out and row.label is not None
    )
    assert held_out_accuracy(rows) > baseline_accuracy


def parse_logged_rows(caplog, title: str) -> list[dict[str, str]]:
    lines = (
        message.removeprefix(f"{title}: ")
        for message in caplog.messages
        if message.startswith(title)
    )
    return [dict(field.split("=") for field in line.split()) for line in lines]


def test_early_flow_classifier_meets_min_accuracy_at_each_length(
    spark, recorded_large, caplog
):
    caplog.set_level(logging.INFO, "tapweave")
    by_length = group_by(
        models.early_flow_classifier(spark, recorded_large.folder).collect(),
        lambda row: row.first_n,
    )
    assert sorted(by_length) == [5, 10, 20, 30]
    assert all(held_out_accuracy(rows) >= 0.22 for rows in by_length.values())
    logged_accuracy = {
        int(row["first_n"]): float(row["accuracy"])
        for row in parse_logged_rows(caplog, "held-out flows")
    }
    assert logged_accuracy == pytest.approx(
        {length: held_out_accuracy(rows) for length, rows in by_length.items()}
    )


def test_vpn_detector_meets_min_auc(spark, recorded_large):
    assert (
        area_under_curve(
            models.vpn_flow_detector(spark, recorded_large.folder).collect(), "is_vpn"
        )
        >= 0.8
    )


def test_http2_detector_meets_min_auc(spark, recorded_large):
    assert (
        area_under_curve(
            models.http2_from_shape(spark, recorded_large.folder).collect(), "http2"
        )
        >= 0.75
    )


def test_classifies_captures_with_model_trained_on_stored_flows(spark, recorded_large):
    rows = models.classify_captures(spark, recorded_large.folder).collect()
    expected_flows = [
        (row.path, flow[0].label)
        for row, flow in parse_valid_captures(recorded_large)
        if len(flow) >= 10
    ]
    assert sorted((row.path, row.label) for row in rows) == sorted(expected_flows)
    assert all(
        row.predicted_name == recorded_large.names[row.predicted] for row in rows
    )
    assert (
        fmean(row.label == row.predicted for row in rows if row.label is not None)
        >= 0.3
    )


@pytest.mark.parametrize(
    ("data", "least"), [("recorded", 0.2), ("recorded_large", 0.35), ("odd", 0)]
)
def test_packet_classifier_uses_only_packet_bytes(spark, request, caplog, data, least):
    caplog.set_level(logging.INFO, "tapweave")
    tables = request.getfixturevalue(data)
    vectors = {
        (packet.path, packet.idx): packet.vector()
        for packet in tables.packets
        if packet.is_relevant
    }
    rows = models.packet_byte_classifier(spark, tables.folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(vectors)
    assert len({(vectors[row[:2]], row.predicted) for row in rows}) == len(
        set(vectors.values())
    )
    assert all(
        row.held_out == (md5(row.path.encode()).hexdigest()[0] in "012") for row in rows
    )
    held_out_by_path = group_by(
        (row for row in rows if row.held_out and row.label is not None),
        lambda row: row.path,
    )
    assert fmean(map(held_out_accuracy, held_out_by_path.values())) >= least
    by_label = group_by(
        (row for group in held_out_by_path.values() for row in group),
        lambda row: str(row.label),
    )
    recalls = {
        row["label"]: row["recall"]
        for row in parse_logged_rows(caplog, "held-out packets")
    }
    assert all(
        float(recalls[label]) == pytest.approx(held_out_accuracy(group))
        for label, group in by_label.items()
    )


def test_embedding_reconstruction_error_beats_mean_baseline(spark, recorded):
    vectors = {
        (packet.path, packet.idx): packet.vector()
        for packet in recorded.packets
        if packet.is_relevant
    }
    rows = collect_rows(models.packet_byte_embedding(spark, recorded.folder))
    assert sorted(row[:2] for row in rows) == sorted(vectors)
    embeddings = np.array([row[2] for row in rows])
    assert embeddings.shape[1] == 16 and np.isfinite(embeddings).all()
    variance = (
        (np.frombuffer(b"".join(vectors.values()), np.uint8).reshape(-1, 1500) / 255)
        .var(axis=0)
        .mean()
    )
    assert fmean(row[3] for row in rows) < 0.6 * variance


@pytest.fixture
def dataset(spark, odd):
    return read_table(spark, odd.folder, "flow_dataset")


def test_held_out_labels_do_not_affect_predictions(spark, odd, dataset):
    classes = read_classes(spark, odd.folder)
    relabelled_df = dataset.withColumn(
        "label", expr("if(flow_id % 5 = 0, 1, label)")
    ).repartition(3)
    assert_same_rows(
        *(jobs.classify_flows(df).drop("label") for df in (dataset, relabelled_df))
    )
    assert_same_rows(
        *(
            jobs.detect_tunnels(df, classes).drop("is_vpn")
            for df in (dataset, relabelled_df)
        )
    )


def test_early_models_ignore_later_packets_and_flow_totals(dataset):
    masked_df = dataset.withColumns(
        {name: lit(7) for name in ("p_00006", "d_00006", "t_00005", "num_bytes", "tls")}
    )
    assert_same_rows(
        *(jobs.classify_flows_early(df, lengths=[5]) for df in (dataset, masked_df))
    )


def test_http2_model_uses_only_flow_shape_features(dataset):
    masked_http2 = expr("if(flow_id % 5 = 0, 0, http2)")
    masked_df = dataset.withColumns(
        {"https": lit(1), "label": lit(3), "http2": masked_http2}
    )
    assert_same_rows(
        *(jobs.detect_http2(df).drop("http2") for df in (dataset, masked_df))
    )


def test_predictions_are_null_without_training_rows(dataset):
    held_out_df = dataset.filter("flow_id % 5 = 0")
    assert_same_rows(
        jobs.classify_flows(held_out_df).select("predicted", "confidence"),
        [(None, None)] * held_out_df.count(),
    )
    assert {row.score for row in jobs.detect_http2(held_out_df).collect()} == {None}


@pytest.mark.parametrize(
    "query",
    [
        models.flow_classifier,
        models.early_flow_classifier,
        models.vpn_flow_detector,
        models.http2_from_shape,
        models.classify_captures,
        models.packet_byte_classifier,
        models.packet_byte_embedding,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty.folder).count() == 0


def test_precision_and_recall(spark):
    rows = [
        (True, 0, 0),
        (True, 0, 1),
        (True, 1, 1),
        (True, 2, 1),
        (False, 0, 1),
        (True, None, 1),
    ]
    predictions_df = table(
        spark, rows, "held_out boolean, label bigint, predicted bigint"
    )
    expected = [
        (None, 4, 0.5, 0.5),
        (0, 2, 1.0, 0.5),
        (1, 1, 1 / 3, 1.0),
        (2, 1, None, 0.0),
    ]
    assert_same_rows(evaluation.classification_report(predictions_df), expected)
    assert_same_rows(evaluation.compute_accuracy(predictions_df), [(4, 0.5)])


def test_large_report_is_logged_without_truncation(spark, caplog):
    caplog.set_level(logging.INFO, "tapweave")
    predictions_df = spark.range(600).selectExpr(
        "true AS held_out", "id AS label", "id AS predicted"
    )
    evaluation.log_report("report", evaluation.classification_report(predictions_df))
    assert [row["label"] for row in parse_logged_rows(caplog, "report")] == [
        "None",
        *map(str, range(600)),
    ]


def test_renaming_a_file_does_not_change_its_prediction(
    spark, odd, dataset, contents, tmp_path
):
    classes = read_classes(spark, odd.folder)
    jobs.train_capture_model(dataset, classes, f"{tmp_path}/model")
    files_df = capture_table(
        spark,
        dict.fromkeys(["nameless", *odd.names.values()], contents["nameless.pcap"]),
    )
    predictions_df = jobs.classify_files(
        files_df,
        FlowModel.load(spark, f"{tmp_path}/model"),
        classes,
        f"{tmp_path}/rejected.csv",
    )
    assert (
        predictions_df.select("label").distinct().count() > 5
        and predictions_df.select("predicted").distinct().count() == 1
    )


def test_autoencoder_trains_on_all_samples_in_each_epoch(spark, caplog):
    caplog.set_level(logging.INFO, "tapweave")
    num_samples = (
        4 * autoencoder._ROWS_PER_REPLICA * spark.sparkContext.defaultParallelism + 3
    )
    samples_df = spark.range(num_samples).selectExpr("unhex(hex(id % 60000)) AS vector")
    autoencoder.fit(samples_df, widths=[2], passes=3, settings=Settings(vector_width=2))
    assert [line.partition(":")[0] for line in caplog.messages] == [
        f"pass {n} over {num_samples} samples" for n in (1, 2, 3)
    ]


def test_autoencoder_weights_small_partition_by_row_count(spark):
    large_df, small_df = (
        spark.range(n, numPartitions=1).selectExpr(f"x'{byte}' vector")
        for n, byte in ((9000, 10), (3, "ff"))
    )
    fitted_weights = (
        autoencoder.fit(df, [2], 1, Settings(vector_width=1))
        for df in (large_df, large_df.union(small_df))
    )
    assert all(
        np.abs(baseline - combined).max() < 1e-3
        for baseline, combined in zip(*fitted_weights)
    )
