"""Link near-duplicate embeddings with an epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001).

Unit vectors with cosine similarity of at least ``t`` lie within ``epsilon = sqrt(2 - 2t)`` of each other, and
projection never increases that distance. Vectors are sorted by cell in a grid of that width over the leading principal
components. Two intervals of this sequence are joined by recursive splitting, and a pair is pruned once the bounding
boxes of its projections are more than epsilon apart. Spark joins recurse down to blocks of bounded size, and each task
continues within a pair of blocks. The join is exact; how much is pruned depends on the variance in the leading
components. Two blocks that fit in a single ball of diameter epsilon, as in a large cluster of near-duplicates, are
fully linked without pairwise comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    shiftleft,
    shiftright,
    size,
    spark_partition_id,
)

from tapweave.arrays import to_list_array, split_batches, pack, sum_arrays, unpack
from tapweave.graphs import connected_components, find_component_roots
from tapweave.joins import salted_join
from tapweave.storage import materialize

# The grid uses at most this many leading components of a vector; cosine similarity uses all of them.
_PROJECTED_COMPONENTS = 1024
_BLOCK_COMPONENTS = 1 << 20
_LEAF_ROWS = 256
_FAN_OUT_BITS = 6
_ROUNDING_TOLERANCE = 1e-9

_IS_VALID_EMBEDDING = (
    "label IS NOT NULL AND exists(embedding, x -> x != 0)"
    " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
)


def _group_by_dimension(
    embeddings: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and vectors for each distinct embedding length, preserving the input dtype."""
    lengths = embeddings.value_lengths().to_numpy()
    for length in np.unique(lengths):
        row_indices = np.flatnonzero(lengths == length)
        yield row_indices, embeddings.take(row_indices).flatten().to_numpy().reshape(
            len(row_indices), length
        )


def _unit_vectors(vectors: np.ndarray) -> np.ndarray:
    matrix = vectors.astype(np.float64)
    # Scaling by a power of two first is exact, and keeps the squares from overflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _leading_components(embeddings: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(embeddings), width))
    for row_indices, vectors in _group_by_dimension(embeddings):
        matrix[row_indices, : vectors.shape[1]] = _unit_vectors(vectors)[:, :width]
    return matrix


def _compute_principal_axes(vectors: DataFrame, num_axes: int) -> np.ndarray:
    """Run PCA on the unit vectors and return the leading axes as orthonormal columns."""
    width = min(
        vectors.selectExpr("max(dimensions)").first()[0] or 1, _PROJECTED_COMPONENTS
    )

    def compute_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, np.ndarray]]:
        for batch in split_batches(batches, 2048):
            matrix = np.column_stack(
                [np.ones(len(batch)), _leading_components(batch["embedding"], width)]
            )
            yield "moments", matrix.T @ matrix

    moments = sum_arrays(vectors.select("embedding"), compute_moments).get(
        "moments", np.eye(width + 1)
    )
    scatter = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / moments[0, 0]
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :num_axes]


@dataclass(frozen=True)
class _Grid:
    axes: np.ndarray
    threshold: float

    @property
    def epsilon(self) -> float:
        return math.sqrt(2 - 2 * self.threshold + _ROUNDING_TOLERANCE)

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        return unit_vectors[:, : len(self.axes)] @ self.axes[: unit_vectors.shape[1]]

    def add_cells(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 2048):
            cells = np.floor(
                self.project(_leading_components(batch["embedding"], len(self.axes)))
                / self.epsilon
            )
            yield batch.append_column(
                "cell", to_list_array(cells.astype(np.int32).ravel(), cells.shape[1])
            )

    def cut_blocks(
        self, batches: Iterator[pa.RecordBatch], block_rows: int
    ) -> Iterator[pa.RecordBatch]:
        """Pack the sorted rows of a partition into numbered blocks, each with a single label and embedding length."""
        block_number = 0
        for batch in filter(len, batches):
            is_boundary = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in ("label", "dimensions")
                )
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(batch)]
            ):
                block_size = max(
                    1,
                    min(
                        block_rows,
                        _BLOCK_COMPONENTS // batch["dimensions"][start].as_py(),
                    ),
                )
                for block in split_batches([batch[start:end]], block_size):
                    [(_, vectors)] = _group_by_dimension(block["embedding"])
                    points = self.project(_unit_vectors(vectors))
                    yield pa.record_batch(
                        {
                            name: block[name][:1]
                            for name in ("label", "dimensions", "part")
                        }
                        | {
                            "number": [block_number],
                            "low": [points.min(axis=0)],
                            "high": [points.max(axis=0)],
                        }
                        | {
                            "members": [
                                pack(np.array([block["vec_id"], block["copies"]]))
                            ],
                            "vectors": [pack(vectors)],
                        }
                    )
                    block_number += 1

    def close_leaves(
        self, points: np.ndarray, a: slice, b: slice
    ) -> Iterator[tuple[slice, slice]]:
        """Yield candidate pairs of leaf intervals within ``a`` and ``b``. ``b`` must equal or follow ``a``."""
        gap = np.maximum(
            points[a].min(axis=0) - points[b].max(axis=0),
            points[b].min(axis=0) - points[a].max(axis=0),
        )
        if np.linalg.norm(np.maximum(gap, 0)) > self.epsilon:
            return
        if max(a.stop - a.start, b.stop - b.start) <= _LEAF_ROWS:
            yield a, b
            return
        for left in _bisect_rows(a):
            for right in _bisect_rows(b):
                if left.start <= right.start:
                    yield from self.close_leaves(points, left, right)

    def all_linked(self, unit_vectors: np.ndarray) -> bool:
        """Return whether the radius around the centroid guarantees that every pair is linked, allowing for rounding."""
        diameter = (
            2 * np.linalg.norm(unit_vectors - unit_vectors.mean(axis=0), axis=1).max()
        )
        return diameter**2 <= 2 - 2 * self.threshold - _ROUNDING_TOLERANCE

    def link(
        self, unit_vectors: np.ndarray, weights: np.ndarray, first: slice, second: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's link count and component root. The slices cover all rows, and are equal in a self-join."""
        link_counts = np.zeros(len(unit_vectors), np.int64)
        roots = np.arange(len(unit_vectors))
        if self.all_linked(unit_vectors):
            link_counts[first], link_counts[second] = (
                weights[second].sum(),
                weights[first].sum(),
            )
            return link_counts - weights * (first == second), np.zeros_like(roots)
        for a, b in self.close_leaves(self.project(unit_vectors), first, second):
            adjacency = unit_vectors[a] @ unit_vectors[b].T >= self.threshold
            if (adjacency := np.triu(adjacency, 1) if a == b else adjacency).any():
                link_counts[a] += adjacency @ weights[b]
                link_counts[b] += weights[a] @ adjacency
                left, right = np.nonzero(adjacency & (roots[a, None] != roots[b]))
                if len(left):
                    roots = find_component_roots(
                        len(unit_vectors), roots[a][left], roots[b][right]
                    )[roots]
        return link_counts, roots

    def join_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """For each pair of blocks, yield the link count and local component root of every linked vector."""
        for pair in (
            row for batch in split_batches(batches, 1) for row in batch.to_pylist()
        ):
            sides = "a" if pair["a"] == pair["b"] else "ab"
            blocks = [unpack(pair[f"{side}_vectors"]) for side in sides]
            ids, weights = np.concatenate(
                [unpack(pair[f"{side}_members"]) for side in sides], axis=1
            )
            block_slices = slice(0, len(blocks[0])), slice(
                len(ids) - len(blocks[-1]), len(ids)
            )
            link_counts, roots = self.link(
                _unit_vectors(np.concatenate(blocks)), weights, *block_slices
            )
            yield pa.record_batch(
                {"vec_id": ids, "root": ids[roots], "links": link_counts}
            ).filter(link_counts > 0)


def _bisect_rows(rows: slice) -> list[slice]:
    middle = (rows.start + rows.stop) // 2
    return (
        [rows]
        if rows.stop - rows.start <= _LEAF_ROWS
        else [slice(rows.start, middle), slice(middle, rows.stop)]
    )


def _close_blocks(blocks: DataFrame, id_bits: int, epsilon: float) -> DataFrame:
    """Find candidate block pairs ``a <= b`` by pruning successively smaller intervals of blocks.

    An interval is the set of blocks whose ids share a bit prefix.
    """
    bounds_df = blocks.selectExpr(
        "block",
        "struct(label, dimensions) AS kind",
        "posexplode(arrays_zip(low, high))",
    )
    gaps_expr = (
        "zip_with(a_box, b_box, (a, b) -> greatest(0D, a.low - b.high, b.low - a.high))"
    )
    is_candidate = f"a <= b AND a_last >= b_first AND aggregate({gaps_expr}, 0D, (sum, gap) -> sum + gap * gap) <= {epsilon**2}D"
    pairs_df = None
    for shift in reversed(range(0, max(id_bits, 1), _FAN_OUT_BITS)):
        intervals_df = materialize(
            bounds_df.groupBy(shiftright("block", shift).alias("id"), "pos")
            .agg(
                *map(
                    expr,
                    (
                        "min(kind) first",
                        "max(kind) last",
                        "min(col.low) low",
                        "max(col.high) high",
                    ),
                )
            )
            .groupBy(shiftright("id", _FAN_OUT_BITS).alias("parent"), "id")
            .agg(
                F.min("first"),
                F.max("last"),
                expr("sort_array(collect_list((pos, low, high)))"),
            ),
            "intervals",
        )
        # Start the traversal from the root interval paired with itself.
        parent_pairs_df = (
            intervals_df.select("parent", "parent").distinct()
            if pairs_df is None
            else pairs_df
        )
        pairs_df = parent_pairs_df.toDF("a_parent", "b_parent")
        for side in "ab":
            side_df = intervals_df.toDF(
                f"{side}_parent", side, f"{side}_first", f"{side}_last", f"{side}_box"
            )
            pairs_df = pairs_df.join(side_df, f"{side}_parent")
        pairs_df = pairs_df.filter(is_candidate).select("a", "b")
    return pairs_df


def _find_similarity_links(
    vectors: DataFrame, threshold: float, grid_dimensions: int, block_rows: int
) -> DataFrame:
    """Return rows of ``vec_id``, a ``root`` in its connected component, and a partial count of its ``links``."""
    grid = _Grid(_compute_principal_axes(vectors, grid_dimensions), threshold)
    sort_keys = ("label", "dimensions", "cell", "vec_id")
    sorted_df = (
        vectors.mapInArrow(
            grid.add_cells, vectors.selectExpr("*", "array(int(NULL)) AS cell").schema
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", spark_partition_id().cast("bigint"))
    )
    block_fields = "number bigint, low array<double>, high array<double>, members binary, vectors binary"
    schema = f"label {vectors.schema['label'].dataType.simpleString()}, dimensions int, part bigint, {block_fields}"
    blocks = materialize(
        sorted_df.mapInArrow(partial(grid.cut_blocks, block_rows=block_rows), schema),
        "blocks",
    )
    partition_bits, number_bits = (
        (max_id or 0).bit_length()
        for max_id in blocks.agg(F.max("part"), F.max("number")).first()
    )
    blocks = blocks.withColumn("block", shiftleft("part", number_bits) + col("number"))
    num_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs_df = _close_blocks(blocks, partition_bits + number_bits, grid.epsilon)
    for side in "ab":
        payload_df = blocks.select("block", "members", "vectors").toDF(
            side, f"{side}_members", f"{side}_vectors"
        )
        pairs_df = pairs_df.repartition(num_partitions, side).join(
            payload_df.hint("merge"), side
        )
    return materialize(
        pairs_df.mapInArrow(
            grid.join_blocks, "vec_id bigint, root bigint, links bigint"
        ),
        "links",
    )


def link_embeddings(
    vectors: DataFrame,
    threshold: float = 0.93,
    within: str | None = "label",
    grid_dimensions: int = 8,
    block_rows: int = 10_000,
) -> DataFrame:
    """Link rows of ``vec_id`` and ``embedding`` whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per ``vec_id`` with its ``n_links`` to other vectors, ``component_id`` (the smallest reachable id)
    and ``kept``. Only vectors with the same length and the same value in the ``within`` column are compared; pass None
    to compare across groups. Identical vectors are deduplicated into one weighted vector before comparison.

    A vector has no links if it is null, empty or zero, contains a null or non-finite component, or has a null
    ``within`` value. Rows are deduplicated by id, rows with a null id are dropped, and other columns are ignored.
    Empty input produces an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"a cosine lies between -1 and 1, unlike {threshold}")
    hashed_df = (
        vectors.select(
            col("vec_id").cast("bigint"), "embedding", col(within) if within else lit(0)
        )
        .toDF("vec_id", "embedding", "label")
        .filter("vec_id IS NOT NULL")
        .selectExpr(
            "*",
            f"if({_IS_VALID_EMBEDDING}, (xxhash64(label, embedding), xxhash64(embedding, label, 1)), NULL) content",
        )
    )
    members_df = materialize(
        hashed_df.groupBy("vec_id").agg(F.min("content").alias("content")), "members"
    )
    groups_df = members_df.groupBy("content").agg(
        F.min("vec_id").alias("vec_id"), count("*").alias("copies")
    )
    distinct_df = (
        hashed_df.filter("content IS NOT NULL")
        .drop("vec_id")
        .dropDuplicates(["content"])
        .join(groups_df, "content")
    )
    distinct_df = materialize(
        distinct_df.withColumn("dimensions", size("embedding")), "vectors"
    )
    links_df = _find_similarity_links(
        distinct_df.drop("content"), threshold, grid_dimensions, block_rows
    )
    components_df = connected_components(
        links_df.selectExpr("vec_id AS a", "root AS b")
    ).toDF("vec_id", "component")
    link_summary_df = (
        distinct_df.join(
            links_df.groupBy("vec_id").agg(F.sum("links").alias("links")),
            "vec_id",
            "left",
        )
        .join(components_df, "vec_id", "left")
        .selectExpr(
            "content",
            "coalesce(links, 0) + copies - 1 AS links",
            "coalesce(component, vec_id) AS component",
        )
    )
    return (
        salted_join(members_df, link_summary_df, "content", "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(component, vec_id) AS component_id",
        )
        .selectExpr("*", "vec_id = component_id AS kept")
    )
