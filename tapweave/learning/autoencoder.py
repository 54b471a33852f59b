"""Compact embeddings of packet vectors from a deep autoencoder.

Training is data-parallel: in each epoch, every chunk of samples trains its own model replica, and the replicas are
averaged (Stich, "Local SGD converges fast and communicates little", 2019). Only weights are sent over the network.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapweave.arrays import to_list_array, to_byte_matrix, split_batches, sum_arrays
from tapweave.settings import DEFAULTS, Settings

log = logging.getLogger(__name__)

# One weight matrix per layer, with the bias in the last row. The middle layer outputs the embedding.
Layers = list[np.ndarray]

_ROWS_PER_REPLICA = 16384
_MINI_BATCH_SIZE = 128
# Small chunks are repeated so that every replica gets at least this many updates.
_MIN_UPDATES = 48
_LEARNING_RATE = 2e-3


def _scale_inputs(vectors: pa.Array, layers: Layers) -> np.ndarray:
    return to_byte_matrix(vectors, layers[-1].shape[1]) / np.float32(255)


def _forward(layers: Layers, inputs: np.ndarray) -> list[np.ndarray]:
    activations = [inputs]
    for layer in layers:
        output = activations[-1] @ layer[:-1] + layer[-1]
        activations.append(output if layer is layers[-1] else np.tanh(output))
    return activations


def _compute_loss_and_gradients(
    layers: Layers, inputs: np.ndarray
) -> tuple[float, Layers]:
    """Return the mean squared reconstruction error and its gradients, the latter up to a constant factor."""
    *activations, output = _forward(layers, inputs)
    delta, gradients = output - inputs, []
    loss = float(np.vdot(delta, delta)) / delta.size
    for layer, layer_input in zip(reversed(layers), reversed(activations)):
        gradients.append(np.vstack([layer_input.T @ delta, delta.sum(axis=0)]))
        if layer_input is not inputs:
            delta = delta @ layer[:-1].T * (1 - layer_input * layer_input)
    return loss, gradients[::-1]


def _train_replicas(
    batches: Iterator[pa.RecordBatch], shared: Layers, seed: int
) -> Iterator[tuple[str, np.ndarray]]:
    """Train one replica of the shared weights per chunk with Adam, and yield the results weighted by row count."""
    for batch in split_batches(batches, _ROWS_PER_REPLICA):
        layers = [layer.copy() for layer in shared]
        first_moments, second_moments = (
            [np.zeros_like(layer) for layer in layers] for _ in range(2)
        )
        indices = np.random.default_rng(seed).permutation(batch.num_rows)
        indices = np.resize(indices, max(len(indices), _MIN_UPDATES * _MINI_BATCH_SIZE))
        for step, start in enumerate(range(0, len(indices), _MINI_BATCH_SIZE), 1):
            inputs = _scale_inputs(
                batch["vector"].take(indices[start : start + _MINI_BATCH_SIZE]), layers
            )
            loss, gradients = _compute_loss_and_gradients(layers, inputs)
            yield "rows and error", np.array(
                [0, loss * len(inputs) * batch.num_rows / len(indices)]
            )
            step_size = _LEARNING_RATE * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for layer, gradient, first_moment, second_moment in zip(
                layers, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient * gradient - second_moment)
                # Reduce the step size for layers with a large fan-in, whose units would otherwise saturate immediately.
                layer -= (
                    step_size
                    * min(1, 128 / len(layer))
                    * first_moment
                    / (np.sqrt(second_moment) + 1e-6)
                )
        yield "rows and error", np.array([batch.num_rows, 0.0])
        for layer_idx, layer in enumerate(layers):
            yield f"layer {layer_idx}", layer * batch.num_rows


def fit(
    samples: DataFrame,
    widths: Sequence[int] = (64, 32, 16),
    passes: int = 4,
    settings: Settings = DEFAULTS,
) -> Layers:
    """Train an autoencoder on the ``vector`` column of materialized samples.

    ``widths`` sets the encoder layer sizes, which the decoder mirrors. ``passes`` is the number of epochs, each of
    which uses all samples regardless of dataset size.
    """
    rng = np.random.default_rng(settings.seed)
    layer_sizes = [
        settings.vector_width,
        *widths,
        *reversed(widths[:-1]),
        settings.vector_width,
    ]
    layers = [
        rng.normal(0, fan_in**-0.5, (fan_in + 1, fan_out)).astype(np.float32)
        for fan_in, fan_out in pairwise(layer_sizes)
    ]
    for epoch in range(1, passes + 1):
        weighted_sums = sum_arrays(
            samples.select("vector"),
            partial(_train_replicas, shared=layers, seed=epoch),
        )
        if weighted_sums:
            num_rows, total_loss = weighted_sums["rows and error"]
            layers = [
                weighted_sums[f"layer {layer_idx}"] / np.float32(num_rows)
                for layer_idx in range(len(layers))
            ]
            log.info(
                "pass %d over %d samples: mean squared error %.5f",
                epoch,
                num_rows,
                total_loss / num_rows,
            )
    return layers


def _embed_batches(
    batches: Iterator[pa.RecordBatch], layers: Layers
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 16 * _MINI_BATCH_SIZE):
        activations = _forward(layers, _scale_inputs(batch["vector"], layers))
        embeddings = activations[len(layers) // 2]
        yield pa.record_batch(
            {
                "path": batch["path"],
                "idx": batch["idx"],
                "embedding": to_list_array(embeddings.ravel(), embeddings.shape[1]),
                "reconstruction_error": np.square(
                    activations[-1] - activations[0]
                ).mean(axis=1, dtype=np.float64),
            }
        )


def embed(samples: DataFrame, layers: Layers) -> DataFrame:
    """Return each sample's ``embedding`` and mean squared reconstruction error, computed on bytes scaled to [0, 1]."""
    schema = (
        "path string, idx bigint, embedding array<float>, reconstruction_error double"
    )
    return samples.select("path", "idx", "vector").mapInArrow(
        partial(_embed_batches, layers=layers), schema
    )
