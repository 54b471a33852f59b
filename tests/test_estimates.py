"""Tests that approximate queries stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tapweave.learning import clusters, neighbours
from tapweave.plans import models, packets
from tapweave.settings import Settings
from tests.brute_force import Tables, group_by
from tests.brute_force.datasets import build_shape_matrix
from tests.brute_force.frames import gaps_ns
from tests.compare import collect_rows
from tests.odd_tables import write_tables


def test_quantile_rank_error_is_within_half_a_percent(spark, tables):
    values = defaultdict(list)
    for flow in tables.flows.values():
        values[flow[0].label, "size"] += [packet.size for packet in flow]
        values[flow[0].label, "gap_ns"] += gaps_ns(flow)
    estimates = group_by(
        collect_rows(packets.approx_size_gap_quantiles(spark, tables.folder)),
        lambda row: row[:2],
    )
    assert set(estimates) == {
        key for key, group_values in values.items() if group_values
    }
    for key, rows in estimates.items():
        sorted_values, rows = sorted(values[key]), sorted(row[2:] for row in rows)
        assert [row[0] for row in rows] == [5, 25, 50, 75, 95, 99]
        assert [row[2] for row in rows] == sorted(row[2] for row in rows)
        for percentile, count, value in rows:
            min_rank = bisect_left(sorted_values, value) + 1
            max_rank = bisect_right(sorted_values, value)
            tolerance = 0.005 * count + 1
            assert count == len(sorted_values) and min_rank <= max_rank
            assert (
                min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
            )


def test_distinct_counts_are_within_five_percent(spark, tables):
    groups = defaultdict(list)
    for packet in (packet for packet in tables.packets if packet.transport):
        for day in (
            "all",
            str(date(1970, 1, 1) + timedelta(packet.ts_ns // (86_400 * 10**9))),
        ):
            groups[packet.label, day].append(packet)
    rows = collect_rows(packets.approx_distinct_endpoints(spark, tables.folder))
    assert len(rows) == len(groups)
    for label, day, num_packets, *estimates in rows:
        group = groups[label, day]
        hosts = {host for packet in group for host in (packet.src_ip, packet.dst_ip)}
        endpoints = {
            endpoint for packet in group for endpoint in (packet.src, packet.dst)
        }
        assert num_packets == len(group)
        assert estimates == pytest.approx([len(hosts), len(endpoints)], rel=0.05, abs=2)


def check_neighbours(spark, tables: Tables) -> None:
    flows = tables.rows("flow_dataset")
    shapes = build_shape_matrix(flows)
    index_by_id = {flow.flow_id: i for i, flow in enumerate(flows)}
    neighbours_by_id = group_by(
        collect_rows(models.approx_similar_flows(spark, tables.folder)),
        lambda row: row[0],
    )
    within_tolerance = []
    for flow_id, i in index_by_id.items():
        rows, distances = sorted(neighbours_by_id[flow_id]), np.linalg.norm(
            shapes - shapes[i], axis=1
        )
        assert [row[1] for row in rows] == list(range(1, min(6, len(flows))))
        assert len({flow_id, *(row[2] for row in rows)}) == len(rows) + 1
        assert rows == sorted(rows, key=lambda row: (row[4], row[2]))
        for (_, _, neighbour_id, label, distance), exact_knn_distance in zip(
            rows, np.sort(distances)[1:]
        ):
            assert (
                label == flows[index_by_id[neighbour_id]].label
                and abs(distance - distances[index_by_id[neighbour_id]]) < 1e-6
            )
            within_tolerance.append(distance <= 1.2 * exact_knn_distance)
    assert sum(within_tolerance) >= 0.9 * len(within_tolerance)


def test_approximate_neighbours_are_within_tolerance(spark, tables):
    check_neighbours(spark, tables)


def test_neighbours_with_many_cells(spark, recorded_large):
    check_neighbours(spark, recorded_large)


def test_neighbours_with_multiple_levels_and_tiled_cells(spark, recorded, monkeypatch):
    for name, value in {
        "_SHAPES_PER_CELL": 32,
        "_FAN_OUT": 16,
        "_TILE_ROWS": 100,
    }.items():
        monkeypatch.setattr(neighbours, name, value)
    check_neighbours(spark, recorded)


def check_clusters(spark, tables: Tables) -> float:
    """Validate the cluster assignments and return the ratio of within-cluster to total sum of squares."""
    flows = sorted(tables.rows("flow_dataset"), key=lambda flow: flow.flow_id)
    rows = sorted(collect_rows(models.flow_shape_clusters(spark, tables.folder)))
    assert [row[0] for row in rows] == [flow.flow_id for flow in flows]
    if not rows:
        return 0
    shapes, (cluster_ids, assignments) = build_shape_matrix(flows), np.unique(
        [row[1] for row in rows], return_inverse=True
    )
    assert set(cluster_ids) <= set(range(16))
    assert len(
        {(*shape, cluster) for shape, cluster in zip(shapes, assignments)}
    ) == len({(*shape,) for shape in shapes})
    centroids = np.array(
        [shapes[assignments == i].mean(axis=0) for i in range(len(cluster_ids))]
    )
    distances_sq = np.square(shapes[:, None] - centroids).sum(axis=2)
    assigned_distances_sq = distances_sq[np.arange(len(rows)), assignments]
    assert np.allclose([row[2] for row in rows], assigned_distances_sq)
    assert (assigned_distances_sq <= distances_sq.min(axis=1) + 1e-6).mean() >= 0.95
    return assigned_distances_sq.sum() / max(
        np.square(shapes - shapes.mean(axis=0)).sum(), 1
    )


def test_clusters_converge_and_explain_shape_variance(spark, tables):
    assert check_clusters(spark, tables) <= 0.85


@pytest.mark.parametrize("sizes", [[5], [5, 5, 9], [7] * 20])
def test_neighbours_and_clusters_handle_few_or_identical_flows(spark, tmp_path, sizes):
    rows = [
        {"flow_id": flow_id, "p_00001": size, "d_00001": 1}
        for flow_id, size in enumerate(sizes)
    ]
    small_tables = Tables(write_tables(tmp_path, {"flow_dataset": rows}))
    check_neighbours(spark, small_tables)
    assert check_clusters(spark, small_tables) == 0


def cluster_sizes(spark, count: int, size_expr: str) -> tuple[int, float]:
    flows = spark.range(count).selectExpr(
        "id AS flow_id", "0L AS label", f"{size_expr} AS p_00001", "1 AS d_00001"
    )
    clustered = clusters.cluster_flows_by_shape(
        flows, settings=Settings(sequence_length=1)
    )
    return clustered.selectExpr("count(DISTINCT cluster)", "sum(distance_sq)").first()


def test_clustering_separates_rare_flows_in_skewed_data(spark):
    num_clusters, inertia = cluster_sizes(
        spark, 400_000, "if(id % 20000 = 7, 500 * (1 + id div 20000), 0)"
    )
    assert num_clusters == 16 and inertia <= 1_500_000


def test_empty_clusters_are_reinitialized(spark, monkeypatch):
    monkeypatch.setattr(
        clusters, "_starting_centres", lambda *_: -1e6 * np.arange(16.0)[:, None]
    )
    assert cluster_sizes(spark, 1000, "id % 50")[0] == 16
