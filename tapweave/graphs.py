"""Connected components of graphs of any size. An edge is a row with the columns ``a`` and ``b``."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tapweave.arrays import coalesce_batches
from tapweave.joins import salted_join, with_group_aggregates
from tapweave.storage import materialize, materialize_with_cleanup, materialized

# Maximum number of edges that a task contracts at a time.
EDGES_PER_RUN = 1_000_000


def find_component_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given zero-based node IDs and edges from ``a`` to ``b``."""
    root = np.arange(num_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        unmerged = root[a] != root[b]
        a, b = root[a[unmerged]], root[b[unmerged]]
    return root


def _contract_edge_chunks(
    batches: Iterator[pa.RecordBatch], num_edges: int
) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, num_edges):
        endpoints = pa.concat_arrays(
            edges["a"].chunks + edges["b"].chunks
        ).dictionary_encode()
        first_indices = np.unique(endpoints.indices.to_numpy(), return_index=True)[1]
        ranks = pa.concat_arrays(edges["a_rank"].chunks + edges["b_rank"].chunks).take(
            first_indices
        )
        order = pc.sort_indices(ranks).to_numpy()
        root = find_component_roots(
            len(order), *np.argsort(order)[endpoints.indices.to_numpy()].reshape(2, -1)
        )
        nodes = endpoints.dictionary.take(order)
        yield pa.record_batch(
            {"node": nodes, "root": nodes.take(root), "rank": ranks.take(order[root])}
        )


def _find_local_roots(edges: DataFrame, rank: str) -> DataFrame:
    """Map each node to the lowest-ranked node it is connected to within its chunk of edges.

    ``rank`` is a SQL expression template with ``{}`` as the placeholder for the node column.
    """
    ranked_df = edges.selectExpr(
        "a", "b", f"{rank.format('a')} AS a_rank", f"{rank.format('b')} AS b_rank"
    )
    schema = ranked_df.selectExpr("a AS node", "a AS root", "a_rank AS rank").schema
    return ranked_df.mapInArrow(
        partial(_contract_edge_chunks, num_edges=EDGES_PER_RUN), schema
    )


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Group connected nodes under their smallest node ID. Random ranks merge a constant fraction of the nodes."""
    leaders_df = (
        _find_local_roots(edges, f"xxhash64({{}}, {seed})")
        .groupBy("node")
        .agg(expr("min_by(root, rank) AS leader"))
    )
    with materialized(leaders_df) as materialized_df:
        components_df = with_group_aggregates(
            materialized_df,
            ["leader"],
            ["min(node) AS component"],
            "node",
            measure=False,
        )
        return materialize(components_df.select("node", "component"), "groups")


def _relabel(
    df: DataFrame, column: str, groups_df: DataFrame, salt_expr: str
) -> DataFrame:
    joined_df = salted_join(
        df, groups_df.toDF(column, "label"), column, salt_expr, "left"
    )
    return joined_df.withColumn(column, coalesce("label", column)).select(df.columns)


def _contract(edges: DataFrame, seed: int) -> DataFrame:
    if edges.count() <= EDGES_PER_RUN:
        return _find_local_roots(edges.coalesce(1), "{}").selectExpr(
            "node", "root AS component"
        )
    groups_df = _merge_neighbours(edges, seed)
    group_edges_df = _relabel(_relabel(edges, "a", groups_df, "b"), "b", groups_df, "a")
    return _relabel(
        groups_df, "component", connected_components(group_edges_df, seed + 1), "node"
    )


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return the ``component`` (smallest reachable node) of each ``node`` that has an edge to another node.

    Tasks contract bounded chunks of edges, recursing until the remaining edges fit in one chunk. The number of rounds
    is logarithmic regardless of graph diameter (Łącki, Mirrokni and Włodarczyk, "Connected components
    at scale via local contractions", 2018). Each round stays materialized while needed, and joins are salted to
    handle skew from high-degree nodes.
    """
    with materialized(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    ) as edges:
        return materialize_with_cleanup(
            edges.sparkSession, partial(_contract, edges, seed), "components"
        )
