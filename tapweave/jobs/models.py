"""Train classifiers, evaluate them on held-out rows, and run inference on capture files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tapweave.jobs.rejects import quarantine_invalid_rows
from tapweave.learning import autoencoder, byte_model, evaluation, flow_models
from tapweave.learning.flow_encoding import FlowEncoding
from tapweave.learning.flow_models import FlowModel
from tapweave.operators.flows import (
    drop_short_flows,
    summarise_files,
    to_wide,
    with_sequences,
)
from tapweave.operators.labels import Classes
from tapweave.operators.samples import packet_vectors
from tapweave.schemas import FLOW_FIELDS
from tapweave.settings import DEFAULTS, Settings
from tapweave.storage import materialize, repartition_to_cores

# Hold out a fifth of the flows. Packets are split by capture, so no capture is in both the training and test sets.
FLOW_HELD_OUT = "flow_id % 5 = 0 AS held_out"
CAPTURE_HELD_OUT = "md5(path) < '3' AS held_out"

_TUNNEL_PREFIX = "vpn_"


def _train_and_score(
    flows: DataFrame, target: str, encodings: Sequence[FlowEncoding], keep: str
) -> DataFrame:
    flows = flows.selectExpr("*", FLOW_HELD_OUT)
    models = flow_models.fit(flows.filter("NOT held_out"), target, encodings)
    return flow_models.predict(flows, models, ["flow_id", "held_out", keep])


def classify_flows(dataset: DataFrame) -> DataFrame:
    """Predict every flow's label, and log the held-out accuracy and each class's precision and recall."""
    scored_df = _train_and_score(dataset, "label", [FlowEncoding()], "label")
    predictions = materialize(scored_df.drop("model", "score"), "predictions")
    evaluation.log_report(
        "held-out flows", evaluation.classification_report(predictions)
    )
    return predictions


def classify_flows_early(
    dataset: DataFrame, lengths: Sequence[int] = (5, 10, 20, 30)
) -> DataFrame:
    """Predict every flow's label from its ``first_n`` packets alone, and log the held-out accuracy of each length."""
    scored_df = _train_and_score(
        dataset, "label", [FlowEncoding.first(length) for length in lengths], "label"
    )
    first_n_expr = f"array({', '.join(map(str, lengths))})[model] AS first_n"
    predictions = materialize(
        scored_df.selectExpr("flow_id", first_n_expr, "held_out", "label", "predicted"),
        "predictions",
    )
    evaluation.log_report(
        "held-out flows", evaluation.compute_accuracy(predictions, by=["first_n"])
    )
    return predictions


def detect_tunnels(dataset: DataFrame, classes: Classes) -> DataFrame:
    """Score how likely each flow is to be VPN traffic, regardless of its application."""
    vpn_labels_df = classes.table.selectExpr(
        "label_id AS label", f"startswith(name, '{_TUNNEL_PREFIX}') AS is_vpn"
    )
    scored_df = _train_and_score(
        dataset.join(vpn_labels_df, "label", "left"),
        "is_vpn",
        [FlowEncoding()],
        "is_vpn",
    )
    return scored_df.select("flow_id", "held_out", "is_vpn", "score")


def detect_http2(dataset: DataFrame) -> DataFrame:
    """Score how likely each TLS flow is to carry HTTP/2, from packet sizes, directions and inter-arrival times only."""
    target = "if(http2 IN (0, 1), http2, NULL)"
    scored_df = _train_and_score(
        dataset.filter("tls = 1"), target, [FlowEncoding(totals=False)], "http2"
    )
    return scored_df.select("flow_id", "held_out", "http2", "score")


def train_capture_model(
    dataset: DataFrame, classes: Classes, path: str, settings: Settings = DEFAULTS
) -> None:
    """Train on all wide flow rows whose label is in the class list, and save the model to ``path``."""
    train_df = dataset.join(classes.table, expr("label = label_id"), "left_semi")
    [model] = flow_models.fit(
        train_df,
        "label",
        [FlowEncoding(settings.sequence_length, settings.sequence_length)],
    )
    model.save(dataset.sparkSession, path)


def classify_files(
    files: DataFrame,
    model: FlowModel,
    classes: Classes,
    rejects_path: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict the class of each valid capture from its packets only, excluding short flows.

    Invalid files are listed in the CSV file at ``rejects_path``.
    """
    summaries_df = summarise_files(classes.label(files), settings, keep=["label"])
    features_df = with_sequences(summaries_df, settings).select(
        "path", *FLOW_FIELDS, "problem"
    )
    flows = to_wide(
        drop_short_flows(
            quarantine_invalid_rows(features_df, rejects_path, settings), settings
        ),
        settings,
        keep=["path"],
    )
    return (
        flow_models.predict(flows, [model], ["path", "label"])
        .join(classes.table, expr("predicted = label_id"), "left")
        .selectExpr("path", "label", "predicted", "name AS predicted_name")
    )


def classify_packets(
    packets: DataFrame, classes: Classes, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict every relevant packet's label from its masked bytes, and log the held-out metrics by class."""
    labelled_df = classes.label(packet_vectors(packets, settings, pad=False))
    samples = materialize(
        labelled_df.selectExpr("path", "idx", CAPTURE_HELD_OUT, "label", "vector"),
        "samples",
    )
    model = byte_model.fit(samples.filter("NOT held_out"))
    predictions = materialize(
        byte_model.predict(samples, model).drop("vector"), "predictions"
    )
    evaluation.log_report(
        "held-out packets", evaluation.classification_report(predictions)
    )
    return predictions


def embed_packets(packets: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Train an autoencoder on all relevant packets and return their embeddings."""
    samples = repartition_to_cores(
        materialize(packet_vectors(packets, settings, pad=False), "samples"),
        "path",
        "idx",
    )
    return autoencoder.embed(samples, autoencoder.fit(samples, settings=settings))
