"""Naive Bayes classifier for individual packets based on their masked bytes, trained in a single counting pass."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tapweave.arrays import get_bytes_and_offsets, split_batches, sum_arrays
from tapweave.functions.frames import TCP, UDP
from tapweave.learning.flow_models import quantize_weights

_ROWS_PER_BATCH = 8192

# Pseudocount, in packets, used to smooth each class towards the overall distribution.
_SMOOTHING = 100
_PAIR_BINS = 4093


def _extract_features(
    vectors: pa.Array,
) -> tuple[list[tuple[np.ndarray, int]], np.ndarray]:
    """Return the categorical features as (values, cardinality) pairs, and a byte histogram for each vector.

    Features are read at offsets relative to the headers, because header options shift the start of the payload.
    """
    data, offsets = get_bytes_and_offsets(vectors)
    starts, lengths = offsets[:-1], np.diff(offsets)

    def byte_at(offset: np.ndarray | int) -> np.ndarray:
        return np.where(
            offset < lengths, data.take(starts + offset, mode="clip"), 0
        ).astype(np.int64)

    is_ipv6 = byte_at(0) >> 4 == 6
    header_len = np.where(is_ipv6, 40, 4 * (byte_at(0) & 15))
    protocol = np.where(is_ipv6, byte_at(6), byte_at(9))
    hop_limit = np.where(is_ipv6, byte_at(7), byte_at(8))
    is_tcp, is_udp = protocol == TCP, protocol == UDP
    payload_offset = header_len + np.where(
        is_tcp, 4 * (byte_at(header_len + 12) >> 4), 20
    )
    declared_len = np.where(
        is_ipv6, 40 + 256 * byte_at(4) + byte_at(5), 256 * byte_at(2) + byte_at(3)
    )
    log_len = np.log2(1 + np.maximum(declared_len + 12 * is_udp - payload_offset, 0))
    is_tls = (byte_at(payload_offset) >> 2 == 5) & (byte_at(payload_offset + 1) == 3)
    payload_prefix = [byte_at(payload_offset + 5 * is_tls + i) for i in range(3)]
    packet_type = 4 * is_udp + 2 * is_tls + np.isin(hop_limit, (64, 128, 255))
    features = [
        (np.where(is_ipv6, (byte_at(0) & 15) << 4 | byte_at(1) >> 4, byte_at(1)), 256),
        (hop_limit, 256),
        (payload_offset, 128),
        (is_tcp * byte_at(header_len + 14), 256),
        (8 * (2 * log_len).astype(np.int64) + packet_type, 8 * 2 * 17),
        (8 * (8 * log_len).astype(np.int64) + packet_type, 8 * 8 * 17),
        *((value, 256) for value in payload_prefix),
        ((256 * payload_prefix[0] + payload_prefix[1]) % _PAIR_BINS, _PAIR_BINS),
    ]
    flat_indices = np.repeat(np.arange(len(starts)) * 256, lengths) + data
    # Exclude zero bytes so that padding does not affect the histogram.
    return (
        features,
        np.bincount(flat_indices, minlength=len(starts) * 256).reshape(-1, 256)[:, 1:],
    )


def _count_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, np.ndarray]]:
    for batch in split_batches(batches, _ROWS_PER_BATCH):
        labels, label_idx = np.unique(batch["label"].to_numpy(), return_inverse=True)
        features, byte_counts = _extract_features(batch["vector"])
        tables = [
            np.bincount(label_idx * n + values, minlength=len(labels) * n).reshape(
                -1, n
            )
            for values, n in features
        ]
        for i, label in enumerate(labels):
            yield str(label), np.concatenate(
                [
                    *(table[i] for table in tables),
                    byte_counts[label_idx == i].sum(axis=0),
                ]
            )


def _smoothed_log_likelihoods(counts: np.ndarray) -> np.ndarray:
    """Convert a (labels, values) count matrix to a (values, labels) matrix of smoothed log-likelihoods."""
    marginal_counts = counts.sum(axis=0) + 0.5
    smoothed = counts + _SMOOTHING * marginal_counts / marginal_counts.sum()
    return quantize_weights(
        np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    ).T.copy()


@dataclass(frozen=True)
class ByteModel:
    """Naive Bayes packet classifier.

    ``tables`` holds a log-likelihood table per feature, followed by one for byte values. Each has a column per label.
    """

    labels: np.ndarray
    prior: np.ndarray
    tables: list[np.ndarray]

    def classify(self, vectors: pa.Array) -> pa.Array:
        features, byte_counts = _extract_features(vectors)
        # Normalize the byte histogram to the weight of one feature, or it would dominate the score of long packets.
        scores = self.prior + byte_counts @ self.tables[-1] / np.maximum(
            byte_counts.sum(axis=1, keepdims=True), 1
        )
        for (values, _), table in zip(features, self.tables):
            scores += table[values]
        return pa.array(self.labels[scores.argmax(axis=1)])


def fit(samples: DataFrame) -> ByteModel | None:
    """Train a model to predict ``label`` from ``vector``, padded or not. Return None if no samples are labelled."""
    label_counts = sum_arrays(
        samples.filter("label IS NOT NULL").select("label", "vector"), _count_features
    )
    if not label_counts:
        return None
    labels = sorted(map(int, label_counts))
    cardinalities = [
        cardinality for _, cardinality in _extract_features(pa.array([b"\0"]))[0]
    ]
    tables = np.split(
        np.array([label_counts[str(label)] for label in labels]),
        np.cumsum(cardinalities),
        axis=1,
    )
    # Down-weight the class prior, because a few long captures account for most of the packets.
    return ByteModel(
        np.array(labels, np.int64),
        np.log(tables[0].sum(axis=1)) / 2,
        list(map(_smoothed_log_likelihoods, tables)),
    )


def predict(samples: DataFrame, model: ByteModel | None) -> DataFrame:
    """Add a ``predicted`` column, which is null if ``model`` is None."""
    if model is None:
        return samples.selectExpr("*", "bigint(NULL) AS predicted")
    return samples.withColumn(
        "predicted",
        arrow_udf(lambda vectors: model.classify(vectors), "bigint")("vector"),
    )
