"""Exploratory analysis of a flow dataset that requires no training labels.

A flow's *shape* is its vector of signed sizes: each leading packet's size times its direction, or 0 if one is missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapweave.arrays import sum_arrays
from tapweave.functions import optimizer_barrier
from tapweave.joins import with_group_aggregates
from tapweave.schemas import flow_columns, sequence_columns
from tapweave.settings import DEFAULTS, Settings

_FLOW_SALT = "shiftright(flow_id, 12)"


def extract_signed_sizes(
    dataset: DataFrame, settings: Settings = DEFAULTS
) -> tuple[DataFrame, list[str]]:
    """Project wide flow rows to ``flow_id``, ``label`` and their shape. Also return the shape column names."""
    names, sizes, directions = (
        sequence_columns(prefix, settings.sequence_length) for prefix in "spd"
    )
    shape_exprs = {
        name: f"coalesce(double({p}) * {d}, 0) + 0"
        for name, p, d in zip(names, sizes, directions)
    }
    return dataset.selectExpr("flow_id", "label", optimizer_barrier(shape_exprs)), names


def lot(column: str, seed: int) -> str:
    """Return SQL that hashes a column to a pseudorandom number between 0 and 1, deterministic across retries."""
    return f"(xxhash64({column}, {seed}L) / {2**64}D + 0.5)"


def _compute_cross_products(
    batches: Iterator[pa.RecordBatch], origin: np.ndarray
) -> Iterator[tuple[str, np.ndarray]]:
    for batch in batches:
        values = np.column_stack(
            [
                np.ones(len(batch)),
                *(np.asarray(column, np.float64) for column in batch.columns),
            ]
        )
        shifted = values[np.isfinite(values).all(axis=1)] - np.append(0, origin)
        yield "products", shifted.T @ shifted


def compute_moments(df: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, column means and scatter matrix of the rows whose values are all finite.

    Runs in a single pass. Values are shifted by one of the rows, which keeps the sums numerically stable and makes
    the scatter of a constant column exactly 0.
    """
    num_columns = len(df.columns)
    all_finite = "forall(row, value -> abs(value) < double('Infinity'))"
    first = (
        df.selectExpr("cast(array(*) AS array<double>) AS row")
        .filter(all_finite)
        .first()
    )
    if first is None:
        return 0, np.zeros(num_columns), np.zeros((num_columns, num_columns))
    origin = np.array(first.row)
    products = sum_arrays(df, partial(_compute_cross_products, origin=origin))[
        "products"
    ]
    count, sums = products[0, 0], products[0, 1:]
    return (
        int(count),
        origin + sums / count,
        products[1:, 1:] - np.outer(sums, sums) / count,
    )


def feature_correlation(dataset: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute pairwise Pearson correlations of the flow features, over the rows where all features are finite."""
    features = [
        name for name in flow_columns(settings.sequence_length) if name != "label"
    ]
    count, _, scatter = compute_moments(dataset.selectExpr(*features))
    a, b = np.triu_indices(len(features), 1)
    norms = np.sqrt(np.maximum(scatter.diagonal(), 0))
    scale = norms[a] * norms[b]
    correlation = np.clip(scatter[a, b] / np.where(scale > 0, scale, 1), -1, 1)
    pairs = {
        "feature_a": pa.array(features).take(a),
        "feature_b": pa.array(features).take(b),
        "num_flows": np.full(len(a), count, np.int64),
        "correlation": pa.array(correlation, mask=scale == 0),
    }
    return dataset.sparkSession.createDataFrame(pa.table(pairs))


def principal_components(
    dataset: DataFrame, count: int = 3, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project centred shapes onto their principal components, each signed so that its largest loading is positive."""
    shapes, names = extract_signed_sizes(dataset, settings)
    _, means, scatter = compute_moments(shapes.selectExpr(*names))
    projections = []
    for rank, component in enumerate(
        np.linalg.eigh(scatter).eigenvectors.T[::-1][:count], 1
    ):
        magnitudes = np.abs(component)
        component = component * np.sign(
            component[np.argmax(magnitudes >= magnitudes.max() - 1e-12)]
        )
        terms = (
            f"({name} - {mean:.17e}D) * {loading:.17e}D"
            for name, mean, loading in zip(names, means, component)
        )
        projections.append(optimizer_barrier({f"pc{rank}": " + ".join(terms)}))
    return shapes.selectExpr("flow_id", "label", *projections)


def _map_columns_to_array(template: str, names: list[str]) -> str:
    return f"array({', '.join(map(template.format, names))})"


def anomaly_scores(dataset: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Score each flow by its shape's mean squared deviation from the class mean, weighted by 1 / (variance + 1)."""
    shapes, names = extract_signed_sizes(dataset, settings)
    class_aggregates = [
        "count(*) AS class_flows",
        f"{_map_columns_to_array('avg({})', names)} AS means",
        f"{_map_columns_to_array('1 / (var_pop({}) + 1)', names)} AS weights",
    ]
    squared_deviations = ", ".join(
        f"pow({name} - get(means, {i}), 2)" for i, name in enumerate(names)
    )
    weighted_sum = " + ".join(
        f"get(squares, {i}) * get(weights, {i})" for i in range(len(names))
    )
    return (
        with_group_aggregates(shapes, ["label"], class_aggregates, _FLOW_SALT)
        .selectExpr("*", optimizer_barrier({"squares": f"array({squared_deviations})"}))
        .selectExpr(
            "flow_id",
            "label",
            "class_flows",
            optimizer_barrier({"score": f"({weighted_sum}) / {len(names)}"}),
        )
    )
