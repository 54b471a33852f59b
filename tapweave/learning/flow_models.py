"""Classify flows with regularized linear discriminant analysis (LDA).

The model needs only per-class sums and one Gram matrix, so training takes a single pass that several models can share,
whereas MLlib's logistic regression or random forests would take dozens. The sums are integers, so the result does not
depend on how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapweave.arrays import split_batches, sum_arrays
from tapweave.learning.flow_encoding import FlowEncoding

_ROWS_PER_BATCH = 4096
_SHRINKAGE = 0.16
_PREDICTION_SCHEMA = "model int, predicted bigint, confidence double, score double"


def quantize_weights(weights: np.ndarray) -> np.ndarray:
    """Round weights to fixed point, so dot products with integers are exact and equal inputs always score the same."""
    return np.rint(weights * 2**20) / 2**20


@dataclass(frozen=True)
class FlowModel:
    """Linear classifier with a row of ``weights`` and a ``bias`` per training label. ``labels`` may be empty."""

    encoding: FlowEncoding
    labels: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, batch: pa.RecordBatch) -> np.ndarray:
        scores = self.encoding.encode(batch) @ self.weights.T + self.bias
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new single-row Parquet table."""
        row = asdict(self.encoding) | {
            name: getattr(self, name).tolist() for name in ("labels", "weights", "bias")
        }
        double_list_type = pa.list_(pa.float64())
        schema = pa.schema(
            {
                "num_packets": pa.int32(),
                "num_gaps": pa.int32(),
                "totals": pa.bool_(),
                "labels": pa.list_(pa.int64()),
                "weights": pa.list_(double_list_type),
                "bias": double_list_type,
            }
        )
        spark.createDataFrame(pa.Table.from_pylist([row], schema)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FlowModel:
        row = spark.read.parquet(path).first()
        encoding = FlowEncoding(*(row[field.name] for field in fields(FlowEncoding)))
        return cls(
            encoding,
            np.array(row.labels, np.int64),
            np.array(row.weights),
            np.array(row.bias),
        )


def _compute_sufficient_statistics(
    batches: Iterator[pa.RecordBatch], encodings: Sequence[FlowEncoding]
) -> Iterator[tuple[str, np.ndarray]]:
    for batch in split_batches(batches, _ROWS_PER_BATCH):
        batch = batch.sort_by("target")
        labels, class_offsets = np.unique(batch["target"].to_numpy(), return_index=True)
        for model_idx, encoding in enumerate(encodings):
            features = encoding.encode(batch)
            yield f"gram {model_idx}", (features.T @ features).astype(np.int64)
            for label, class_rows in zip(labels, np.split(features, class_offsets[1:])):
                yield f"class {model_idx} {label}", np.append(
                    len(class_rows), class_rows.sum(axis=0)
                ).astype(np.int64)


def _solve_model(
    encoding: FlowEncoding, model_idx: int, stats: dict[str, np.ndarray]
) -> FlowModel:
    labels = sorted(
        int(key.split()[2]) for key in stats if key.startswith(f"class {model_idx} ")
    )
    if not labels:
        return FlowModel(encoding, np.empty(0, np.int64), np.empty((0, 0)), np.empty(0))
    totals = np.array(
        [stats[f"class {model_idx} {label}"] for label in labels], np.float64
    )
    counts = totals[:, 0]
    means = totals[:, 1:] / totals[:, :1]
    pooled_covariance = (
        stats[f"gram {model_idx}"] - totals[:, 1:].T @ means
    ) / counts.sum()
    weights = np.linalg.solve(
        pooled_covariance + _SHRINKAGE * np.eye(len(pooled_covariance)), means.T
    ).T
    bias = np.log(counts) - (weights * means).sum(axis=1) / 2
    return FlowModel(
        encoding,
        np.array(labels, np.int64),
        quantize_weights(weights),
        quantize_weights(bias),
    )


def _input_columns(encodings: Sequence[FlowEncoding]) -> list[str]:
    return sorted({name for encoding in encodings for name in encoding.columns})


def fit(
    flows: DataFrame, target: str, encodings: Sequence[FlowEncoding] = (FlowEncoding(),)
) -> list[FlowModel]:
    """Train one model per encoding on wide flow rows.

    ``target`` is an integer or boolean SQL expression. Rows where it is null are skipped.
    """
    examples = flows.selectExpr(
        f"bigint({target}) AS target", *_input_columns(encodings)
    ).filter("target IS NOT NULL")
    stats = sum_arrays(
        examples, partial(_compute_sufficient_statistics, encodings=encodings)
    )
    return [
        _solve_model(encoding, model_idx, stats)
        for model_idx, encoding in enumerate(encodings)
    ]


def _predict_batches(
    batches: Iterator[pa.RecordBatch], models: Sequence[FlowModel], keep: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _ROWS_PER_BATCH):
        for model_idx, model in enumerate(models):
            if len(model.labels):
                probs = model.probabilities(batch)
                outputs = [
                    model.labels[probs.argmax(axis=1)],
                    probs.max(axis=1),
                    probs @ (model.labels == 1),
                ]
            else:
                outputs = [
                    pa.nulls(batch.num_rows, dtype)
                    for dtype in (pa.int64(), pa.float64(), pa.float64())
                ]
            columns = [
                *batch.select(keep).columns,
                np.full(batch.num_rows, model_idx, np.int32),
                *outputs,
            ]
            yield pa.record_batch(
                columns, names=[*keep, "model", "predicted", "confidence", "score"]
            )


def predict(
    flows: DataFrame, models: Sequence[FlowModel], keep: Sequence[str]
) -> DataFrame:
    """Return one prediction per wide flow row and ``model`` (its index in ``models``), with the ``keep`` columns.

    ``confidence`` is the probability of the ``predicted`` label, and ``score`` is the probability of label 1. A model
    that had no training examples returns nulls.
    """
    extra_columns = [
        name
        for name in _input_columns([model.encoding for model in models])
        if name not in keep
    ]
    inputs = flows.selectExpr(*keep, *extra_columns)
    schema = StructType(
        [*inputs.schema[: len(keep)], *StructType.fromDDL(_PREDICTION_SCHEMA)]
    )
    return inputs.mapInArrow(
        partial(_predict_batches, models=models, keep=list(keep)), schema
    )
