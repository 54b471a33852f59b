from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq

from tapweave.llm import grid_join, queries
from tapweave.llm.grid_join import link_embeddings
from tests.compare import assert_same_rows
from tests.llm.corpus import min_id_per_component, table, with_clashing_columns

SCHEMA = "vec_id bigint, embedding array<double>, label string"


def expected_duplicate_groups(
    rows: list[tuple], threshold: float = 0.93
) -> list[tuple]:
    groups, edges = defaultdict(dict), []
    for vec_id, vector, label in rows:
        if (
            label is not None
            and vector
            and None not in vector
            and any(vector)
            and all(map(math.isfinite, vector))
        ):
            groups[label, len(vector)][vec_id] = np.array(vector) / math.hypot(*vector)
    for group in groups.values():
        ids, unit_vectors = list(group), np.array(list(group.values()))
        edges += [
            (ids[a], ids[b])
            for a, b in np.argwhere(
                np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
            )
        ]
    degrees = Counter(vec_id for edge in edges for vec_id in edge)
    min_ids = min_id_per_component((row[0] for row in rows), edges)
    return [
        (vec_id, degrees[vec_id], min_id, vec_id == min_id)
        for vec_id, min_id in min_ids.items()
    ]


def test_query_matches_brute_force(spark, data_dir):
    rows = pq.read_table(
        f"{data_dir}/embeddings.parquet", columns=["vec_id", "embedding", "label"]
    ).to_pylist()
    assert_same_rows(
        queries.embedding_duplicates(spark, data_dir),
        expected_duplicate_groups([tuple(r.values()) for r in rows]),
    )


def test_handles_clusters_duplicates_and_edge_case_vectors(spark, no_broadcasts):
    rng = np.random.default_rng(1)
    clustered = rng.normal(size=(30, 16))[rng.integers(0, 30, 600)] + rng.normal(
        scale=0.3, size=(600, 16)
    )
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1e300] * 2,
        [1e-300] * 2,
        [2.0],
    ]
    vectors = [*clustered.tolist(), *[clustered[0].tolist()] * 300, *edge_cases * 4]
    rows = [
        (500 - i, vector, ["x", "x", "y", "x", None][i % 5])
        for i, vector in enumerate(vectors)
    ]
    input_df = with_clashing_columns(
        table(spark, [*rows, *rows[:9], (None, vectors[0], "x")], SCHEMA)
    )
    assert_same_rows(
        link_embeddings(input_df, block_rows=40), expected_duplicate_groups(rows)
    )


def test_prunes_distant_blocks_without_missing_matches(spark, monkeypatch):
    compared_fractions = []
    close_blocks = grid_join._close_blocks

    def spy_close_blocks(blocks_df, *args):
        pairs_df = close_blocks(blocks_df, *args)
        compared_fractions.append(
            pairs_df.count() / math.comb(blocks_df.count() + 1, 2)
        )
        return pairs_df

    monkeypatch.setattr(grid_join, "_close_blocks", spy_close_blocks)
    monkeypatch.setattr(grid_join, "_LEAF_ROWS", 4)
    rows = [
        (i, vector, "x")
        for i, vector in enumerate(
            np.random.default_rng(2).normal(size=(1500, 3)).tolist()
        )
    ]
    result_df = link_embeddings(
        table(spark, rows, SCHEMA).drop("label"),
        threshold=0.997,
        within=None,
        block_rows=16,
    )
    assert_same_rows(result_df, expected_duplicate_groups(rows, 0.997))
    assert compared_fractions[0] < 0.2


def test_block_level_matching_of_dense_cluster_preserves_counts(spark):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=32)
    dense, scattered = (
        centre + rng.normal(scale=scale, size=(400, 32)) for scale in (0.02, 0.3)
    )
    grid = grid_join._Grid(np.eye(32), 0.93)
    assert grid.all_linked(grid_join._unit_vectors(dense)) and not grid.all_linked(
        grid_join._unit_vectors(scattered)
    )
    vectors = np.concatenate([dense, dense[:70], scattered]).astype(np.float32).tolist()
    rows = [(i, vector, "x") for i, vector in enumerate(vectors)]
    input_df = table(spark, rows, SCHEMA.replace("double", "float"))
    assert_same_rows(
        link_embeddings(input_df, block_rows=50), expected_duplicate_groups(rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert link_embeddings(table(spark, [], SCHEMA)).collect() == []
