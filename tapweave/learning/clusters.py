"""Traffic clustering with k-means over flow shapes (vectors of signed sizes).

MLlib's ``KMeans`` fails when its initialisation finds fewer distinct vectors than clusters, which can happen with many
identical flows or a few outliers. Initialisation here is similar (Bahmani et al., "Scalable k-means++", 2012): over a
few rounds, candidates are sampled from all flows, weighted by squared distance to the nearest earlier candidate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapweave.arrays import to_list_array, to_float_matrix, sum_arrays
from tapweave.learning.shapes import lot, extract_signed_sizes
from tapweave.settings import DEFAULTS, Settings

_SEEDING_ROUNDS, _SEEDING_STEPS = 3, 20


def _find_nearest_centroids(shapes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin(
        [np.square(shapes - centre).sum(axis=1) for centre in centres], axis=0
    )


def _sum_by_cluster(
    shapes: np.ndarray, cluster_ids: np.ndarray, count: int
) -> np.ndarray:
    """Return one row per cluster: its flow count, followed by the sum of its shape vectors."""
    return np.eye(count)[cluster_ids].T @ np.column_stack(
        [np.ones(len(shapes)), shapes]
    )


def _update_centroids(totals: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Recompute each centroid as the mean of its cluster. Empty clusters keep their current centroid."""
    return np.where(
        totals[:, :1] > 0, totals[:, 1:] / np.maximum(totals[:, :1], 1), centres
    )


def _sample_candidates(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray, count: int
) -> Iterator[pa.RecordBatch]:
    """Yield a weighted sample of up to ``count`` distinct shapes per batch.

    Each flow gets an exponentially distributed sampling key (``wait``) whose rate is its squared distance to the
    nearest centroid, or 1 if there are no centroids yet. The shapes with the smallest keys are selected.
    """
    for batch in filter(len, batches):
        shapes = to_float_matrix(batch, batch.schema.names[1:])
        sq_distances = (
            np.square(shapes - centres[_find_nearest_centroids(shapes, centres)]).sum(
                axis=1
            )
            if len(centres)
            else 1.0
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            sampling_keys = -np.log(batch["lot"].to_numpy()) / sq_distances
        sorted_indices = np.argsort(sampling_keys)[: np.isfinite(sampling_keys).sum()]
        sampled_indices = sorted_indices[
            np.sort(np.unique(shapes[sorted_indices], axis=0, return_index=True)[1])[
                :count
            ]
        ]
        yield pa.record_batch(
            {
                "wait": sampling_keys[sampled_indices],
                "shape": to_list_array(
                    shapes[sampled_indices].ravel(), shapes.shape[1]
                ),
            }
        )


def _sample_distant_shapes(
    shapes_df: DataFrame, centres: np.ndarray, count: int, seed: int
) -> np.ndarray:
    """Sample up to ``count`` distinct shapes from all flows, weighted by squared distance to the nearest centroid.

    Shapes equal to an existing centroid are excluded.
    """
    candidates_df = shapes_df.selectExpr(
        f"{lot('flow_id', seed)} AS lot", *shapes_df.columns[1:]
    ).mapInArrow(
        partial(_sample_candidates, centres=centres, count=count),
        "wait double, shape array<double>",
    )
    sampled_rows = (
        candidates_df.groupBy("shape")
        .agg(F.min("wait").alias("wait"))
        .orderBy("wait")
        .take(count)
    )
    return np.reshape([row.shape for row in sampled_rows], (-1, centres.shape[1]))


def _starting_centres(shapes_df: DataFrame, count: int, seed: int) -> np.ndarray:
    """Compute the initial centroids by clustering a sample of candidates.

    Candidates are weighted by the number of flows nearest to them, then clustered with k-means++ followed by a few
    Lloyd iterations.
    """
    candidates = np.zeros((0, len(shapes_df.columns) - 1))
    for round_index in range(_SEEDING_ROUNDS):
        candidates = np.vstack(
            [
                candidates,
                _sample_distant_shapes(
                    shapes_df, candidates, 2 * count, seed + round_index
                ),
            ]
        )
    if len(candidates) <= count:
        return candidates
    totals = _sums(shapes_df, candidates, candidates)["totals"]
    rng = np.random.default_rng(seed)
    centres = candidates[:1]
    sq_distances = np.inf
    while len(centres) < count:
        sq_distances = np.minimum(
            sq_distances, np.square(candidates - centres[-1]).sum(axis=1)
        )
        weights = sq_distances * totals[:, 0]
        centres = np.vstack(
            [centres, rng.choice(candidates, p=weights / weights.sum())]
        )
    for _ in range(_SEEDING_STEPS):
        centres = _update_centroids(
            np.eye(count)[
                _find_nearest_centroids(_update_centroids(totals, candidates), centres)
            ].T
            @ totals,
            centres,
        )
    return centres


def _kmeans_step(
    batches: Iterator[pa.RecordBatch], old: np.ndarray, new: np.ndarray
) -> Iterator[tuple[str, np.ndarray]]:
    for batch in batches:
        shapes = to_float_matrix(batch, batch.schema.names)
        cluster_ids = _find_nearest_centroids(shapes, new)
        yield "totals", _sum_by_cluster(shapes, cluster_ids, len(new))
        yield "moved and all", np.array(
            [
                np.count_nonzero(cluster_ids != _find_nearest_centroids(shapes, old)),
                len(shapes),
            ]
        )


def _sums(
    shapes_df: DataFrame, old: np.ndarray, new: np.ndarray
) -> dict[str, np.ndarray]:
    return sum_arrays(
        shapes_df.drop("flow_id"), partial(_kmeans_step, old=old, new=new)
    )


def _assign_clusters(
    batches: Iterator[pa.RecordBatch],
    names: list[str],
    centres: np.ndarray,
    means: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shapes = to_float_matrix(batch, names)
        cluster_ids = _find_nearest_centroids(shapes, centres).astype(np.int32)
        sq_distances = np.square(shapes - means[cluster_ids]).sum(axis=1)
        yield pa.record_batch(
            {
                "flow_id": batch["flow_id"],
                "cluster": cluster_ids,
                "distance_sq": sq_distances,
            }
        )


def cluster_flows_by_shape(
    dataset: DataFrame,
    count: int = 16,
    tolerance: float = 0.03,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Assign flows to at most ``count`` clusters, with each flow's squared distance to its cluster's exact mean.

    Iteration stops once the fraction of flows closer to another cluster's mean is at most ``tolerance``. Empty
    clusters are reinitialised from flows sampled by squared distance.
    """
    labelled_df, feature_cols = extract_signed_sizes(dataset, settings)
    shapes_df = labelled_df.drop("label")
    centres = _starting_centres(shapes_df, count, settings.seed)
    if not len(centres):
        return shapes_df.selectExpr("flow_id", "0 AS cluster", "0D AS distance_sq")
    cluster_stats = _sums(shapes_df, centres, centres)
    num_restarts = 0
    while True:
        means = _update_centroids(cluster_stats["totals"], centres)
        # Cap restarts: shapes that differ only by rounding error could empty each other's clusters indefinitely.
        empty_clusters = (
            np.flatnonzero(cluster_stats["totals"][:, 0] == 0)
            if num_restarts < count
            else []
        )
        if len(empty_clusters):
            num_restarts += 1
            replacement_centres = _sample_distant_shapes(
                shapes_df, means, len(empty_clusters), settings.seed - num_restarts
            )
            means[empty_clusters[: len(replacement_centres)]] = replacement_centres
        cluster_stats = _sums(shapes_df, centres, means)
        num_reassigned, num_flows = cluster_stats["moved and all"]
        if num_reassigned <= tolerance * num_flows and not len(empty_clusters):
            assign_fn = partial(
                _assign_clusters, names=feature_cols, centres=centres, means=means
            )
            return shapes_df.mapInArrow(
                assign_fn, "flow_id bigint, cluster int, distance_sq double"
            )
        centres = means
