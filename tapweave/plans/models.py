"""Machine learning queries over ``flow_dataset`` or ``packets``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapweave.jobs import models
from tapweave.learning import clusters, neighbours, shapes
from tapweave.learning.flow_models import FlowModel
from tapweave.plans import read_classes
from tapweave.sources.tables import read_table
from tapweave.storage import scratch_folder


def _flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flow_dataset")


def flow_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flow's class using a model trained with a 20% holdout."""
    return models.classify_flows(_flows(spark, data_dir))


def early_flow_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flow's class from its first 5, 10, 20 and 30 packets, to show how many are needed."""
    return models.classify_flows_early(_flows(spark, data_dir))


def vpn_flow_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each flow is tunnelled."""
    return models.detect_tunnels(_flows(spark, data_dir), read_classes(spark, data_dir))


def http2_from_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each TLS flow carries HTTP/2, without using its handshake."""
    return models.detect_http2(_flows(spark, data_dir))


def classify_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on the stored flows, then classify the capture files with the saved model."""
    output_dir = scratch_folder(spark, "classifier")
    classes = read_classes(spark, data_dir)
    models.train_capture_model(_flows(spark, data_dir), classes, f"{output_dir}/model")
    model = FlowModel.load(spark, f"{output_dir}/model")
    return models.classify_files(
        read_table(spark, data_dir, "captures"),
        model,
        classes,
        f"{output_dir}/rejected.csv",
    )


def packet_byte_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each relevant packet's class using only its masked bytes."""
    return models.classify_packets(
        read_table(spark, data_dir, "packets"), read_classes(spark, data_dir)
    )


def packet_byte_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 16-dimensional autoencoder embedding of each relevant packet's masked vector."""
    return models.embed_packets(read_table(spark, data_dir, "packets"))


def approx_similar_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each flow, based on its leading packets."""
    return neighbours.similar_flows(_flows(spark, data_dir))


def flow_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group flows into at most 16 clusters by their leading packets, without using labels."""
    return clusters.cluster_flows_by_shape(_flows(spark, data_dir))


def flow_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each flow's leading-packet features onto the top three principal components."""
    return shapes.principal_components(_flows(spark, data_dir))


def flow_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how much each flow's leading packets deviate from its class baseline."""
    return shapes.anomaly_scores(_flows(spark, data_dir))
