"""Approximate nearest neighbour search over flow shapes.

Randomly sampled shapes serve as *pivots*, and each shape is assigned to the Voronoi cell of its nearest pivot. A query
probes only its few nearest cells. When there are too many pivots to send to every task, the nearest pivots are found
by applying the same search recursively to that smaller set. The work per flow is constant at each level, and the
number of levels grows logarithmically.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tapweave.arrays import to_list_array, get_bytes_and_offsets, split_batches
from tapweave.joins import with_group_aggregates
from tapweave.learning.shapes import lot, extract_signed_sizes
from tapweave.settings import DEFAULTS, Settings
from tapweave.storage import materialize

_SHAPES_PER_CELL = 128
_FAN_OUT = 2048
_TILE_ROWS = 8192
_QUERY_BATCH_SIZE = 512

# After cell assignment, a shape's doubles are packed as binary, which Spark shuffles much faster than an array.
_ROUTED_SCHEMA = (
    "flow_id bigint, label bigint, lot double, shape binary, cells array<bigint>"
)
_NEIGHBOURS_SCHEMA = (
    "flow_id bigint, distances array<double>, ids array<bigint>, labels array<bigint>"
)


def _find_k_nearest(
    queries: np.ndarray, targets: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and distances of each query's ``count`` nearest targets, sorted by distance."""
    count = min(count, len(targets))
    half_sq_norms = np.square(targets).sum(axis=1) / 2
    indices = []
    distances = []
    for batch in np.array_split(queries, math.ceil(len(queries) / _QUERY_BATCH_SIZE)):
        top_k = np.sort(
            np.argpartition(half_sq_norms - batch @ targets.T, count - 1, axis=1)[
                :, :count
            ],
            axis=1,
        )
        exact_distances = np.linalg.norm(targets[top_k] - batch[:, None], axis=2)
        order = exact_distances.argsort(axis=1, kind="stable")
        indices.append(np.take_along_axis(top_k, order, axis=1))
        distances.append(np.take_along_axis(exact_distances, order, axis=1))
    return np.concatenate(indices), np.concatenate(distances)


def _assign_cells(
    batches: Iterator[pa.RecordBatch],
    pivots: np.ndarray,
    pivot_ids: np.ndarray,
    probes: int,
) -> Iterator[pa.RecordBatch]:
    """Assign each flow to the ``cells`` of its nearest top-level pivots."""
    for batch in split_batches(batches, _TILE_ROWS):
        shapes = batch["shape"].flatten().to_numpy().reshape(len(batch), -1)
        indices, _ = _find_k_nearest(shapes, pivots, probes)
        packed = pa.array(map(bytes, shapes), pa.binary())
        cells = to_list_array(pivot_ids[indices.ravel()], indices.shape[1])
        yield batch.select(["flow_id", "label", "lot"]).append_column(
            "shape", packed
        ).append_column("cells", cells)


def _unpack_shapes(flows: pa.Table) -> np.ndarray:
    return (
        get_bytes_and_offsets(flows["shape"].combine_chunks())[0]
        .view(np.float64)
        .reshape(len(flows), -1)
    )


def _search_tile(queries: pa.Table, targets: pa.Table, count: int) -> pa.Table:
    if len(queries) and len(targets):
        targets = targets.sort_by("flow_id")
        indices, distances = _find_k_nearest(
            _unpack_shapes(queries), _unpack_shapes(targets), count
        )
    else:
        queries = queries[:0]
        indices = np.empty((0, 1), np.int64)
        distances = np.empty((0, 1))
    neighbours = targets.select(["flow_id", "label"]).take(indices.ravel())
    width = indices.shape[1]
    return pa.table(
        {
            "flow_id": queries["flow_id"],
            "distances": to_list_array(distances.ravel(), width),
            "ids": to_list_array(neighbours["flow_id"].combine_chunks(), width),
            "labels": to_list_array(neighbours["label"].combine_chunks(), width),
        }
    )


def _search_cells(routed: DataFrame, sample_threshold: float, count: int) -> DataFrame:
    """Find each flow's ``nearest`` targets within its ``cells``. Targets are flows with ``lot <= sample_threshold``.

    To handle skew, large cells are split into tiles with bounded query and target counts, and every tile is searched.
    """
    probed_cells = routed.selectExpr(
        "* EXCEPT (cells)", "posexplode(cells) AS (choice, cell)"
    ).withColumn("is_target", (col("choice") == 0) & (col("lot") <= sample_threshold))
    tile_counts = [
        f"1 + count(*) div {_TILE_ROWS} AS num_down",
        f"1 + count_if(is_target) div {_TILE_ROWS} AS num_across",
    ]
    tiled = with_group_aggregates(
        probed_cells, ["cell"], tile_counts, "shiftright(flow_id, 12)"
    )

    def assign_tiles(
        flows: DataFrame, salted_axis: str, replicated_axis: str
    ) -> DataFrame:
        salt_expr = f"pmod(xxhash64(flow_id, cell), num_{salted_axis}) AS {salted_axis}"
        return flows.selectExpr(
            "*",
            salt_expr,
            f"explode(sequence(0, num_{replicated_axis} - 1)) AS {replicated_axis}",
        )

    tile_keys = ("cell", "down", "across")
    queries = assign_tiles(tiled, "down", "across").select(
        *tile_keys, "flow_id", "shape"
    )
    targets = assign_tiles(tiled.filter("is_target"), "across", "down").select(
        *tile_keys, "flow_id", "label", "shape"
    )
    top_k_expr = f"slice(sort_array(flatten(collect_list(arrays_zip(distances, ids, labels)))), 1, {count}) AS nearest"
    return (
        queries.groupBy(*tile_keys)
        .cogroup(targets.toDF(*targets.columns).groupBy(*tile_keys))
        .applyInArrow(
            lambda left, right: _search_tile(left, right, count), _NEIGHBOURS_SCHEMA
        )
        .groupBy("flow_id")
        .agg(expr(top_k_expr))
    )


def _select_index_flows(flows: DataFrame, max_per_shape: int, seed: int) -> DataFrame:
    """Keep the ``max_per_shape`` lowest flow ids for each shape, and add the pivot sampling key ``lot``.

    The first flow of each shape gets a key between 0 and 1. Duplicates get 2, so they are never sampled as pivots.
    """
    sample_key_expr = f"if(copy = 1, {lot('shape', seed)}, 2D) AS lot"
    ranked = flows.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY hash(shape), shape ORDER BY flow_id) AS copy",
    )
    return ranked.filter(f"copy <= {max_per_shape}").selectExpr(
        "flow_id", "shape", sample_key_expr
    )


def _pivots_per_level(num_shapes: int) -> list[int]:
    sizes = [1 + num_shapes // _SHAPES_PER_CELL]
    while sizes[0] > _FAN_OUT:
        sizes.insert(0, max(math.isqrt(sizes[0]), math.ceil(sizes[0] / _FAN_OUT)))
    return sizes


def similar_flows(
    dataset: DataFrame, count: int = 5, probes: int = 8, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each flow's ``count`` approximate nearest neighbours by shape, ranked by exact Euclidean distance.

    More ``probes`` (cells searched per flow) improve recall at proportional cost. Every flow is queried, but among
    duplicate shapes only the ``count + 1`` lowest ids can ever be returned, so only those are indexed.
    """
    shapes, shape_columns = extract_signed_sizes(dataset, settings)
    flows = shapes.selectExpr(
        "flow_id", "label", f"array({', '.join(shape_columns)}) AS shape"
    )
    index_flows = materialize(
        _select_index_flows(flows, count + 1, settings.seed), "residents"
    )
    flows = flows.join(index_flows.drop("shape"), "flow_id", "left")
    num_shapes = index_flows.filter("lot <= 1").count()
    top_size, *lower_sizes = _pivots_per_level(num_shapes)

    # Each cell contains at least its own pivot, so this many probes always find enough neighbours.
    probes = max(probes, count + 1)
    # Pre-filter on the sampling key, or every task would send its own top rows to the driver.
    candidates = index_flows.filter(
        col("lot") <= min(1.0, (2 * top_size + 64) / max(num_shapes, 1))
    )
    top_pivots = candidates.orderBy("lot", "flow_id").take(top_size)
    pivots = np.array([row.shape for row in top_pivots])
    pivot_ids = np.array([row.flow_id for row in top_pivots])
    assign = partial(_assign_cells, pivots=pivots, pivot_ids=pivot_ids, probes=probes)
    routed = materialize(flows.mapInArrow(assign, _ROUTED_SCHEMA), "cells")
    for size in lower_sizes:
        nearest_pivots = _search_cells(
            routed, max(size / num_shapes, top_pivots[-1].lot), probes
        )
        cells = nearest_pivots.selectExpr("flow_id", "nearest.ids AS cells")
        routed = materialize(routed.drop("cells").join(cells, "flow_id"), "cells")
    neighbours_expr = (
        f"slice(filter(nearest, other -> other.ids != flow_id), 1, {count})"
    )
    return (
        _search_cells(routed, math.inf, count + 1)
        .selectExpr("flow_id", f"posexplode({neighbours_expr}) AS (at, other)")
        .selectExpr(
            "flow_id",
            "at + 1 AS rank",
            "other.ids AS neighbor_id",
            "other.labels AS neighbor_label",
            "other.distances AS distance",
        )
    )
