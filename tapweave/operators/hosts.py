"""Algorithms on the host communication graph. Edges are rows with ``src_address`` and ``dst_address``."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from tapweave.functions.addresses import format_address
from tapweave.graphs import connected_components
from tapweave.joins import (
    is_broadcastable,
    salted_join,
    materialize_with_size,
    with_group_aggregates,
)
from tapweave.storage import materialize, materialized

_LINKS_PER_SALT = 100_000
_STEPS_PER_CHECKPOINT = 5

# Virtual node representing all dangling hosts (no outgoing edges). Real addresses are never empty.
_POOL = "x''"


def components(traffic: DataFrame) -> DataFrame:
    """Return each host's connected ``component`` (labelled by its minimum host), ``num_hosts`` and ``num_peers``."""
    edge_exprs = (
        "least(src_address, dst_address) AS a",
        "greatest(src_address, dst_address) AS b",
    )
    with materialized(traffic.selectExpr(*edge_exprs).distinct()) as edges:
        hosts = (
            edges.selectExpr("explode(array(a, b)) AS node", "int(a != b) AS is_peer")
            .groupBy("node")
            .agg(F.sum("is_peer").alias("num_peers"))
            .join(connected_components(edges), "node", "left")
            .selectExpr(
                f"{format_address('node')} AS host",
                "coalesce(component, node) AS group",
                "num_peers",
            )
        )
        grouped_hosts = materialize(hosts, "hosts")
    host_components = with_group_aggregates(
        grouped_hosts,
        ["group"],
        ["min(host) AS component", "count(*) AS num_hosts"],
        "host",
        False,
    )
    return host_components.select("host", "component", "num_hosts", "num_peers")


def _build_rank_graph(traffic: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the PageRank nodes and edges. Each node has a teleport ``weight`` and a salt count (``salts``).

    Every edge to a dangling host is copied to the pool node, so its score is always the sum of theirs. The pool has an
    edge to every host, so each iteration redistributes that score evenly without collecting a total in between.
    """
    non_loop_bytes = "if(src_address = dst_address, 0, num_bytes) AS num_bytes"
    edge_bytes = materialize(
        traffic.selectExpr("src_address AS src", "dst_address AS dst", non_loop_bytes),
        "sent",
    )
    hosts, num_bytes = materialize_with_size(
        edge_bytes.selectExpr("stack(2, src, num_bytes, dst, 0L) AS (host, num_bytes)")
        .groupBy("host")
        .agg(
            F.sum("num_bytes").alias("total"),
            expr(f"1 + count_if(num_bytes > 0) div {_LINKS_PER_SALT} AS salts"),
        )
    )
    num_hosts, num_dangling = hosts.selectExpr(
        "greatest(count(*), 1)", "count_if(total = 0)"
    ).first()
    pool_weight = f"{num_dangling}D / {num_hosts}"
    pool_salts = f"{1 + num_hosts // _LINKS_PER_SALT}L"
    host_exprs = ("host", f"1D / {num_hosts} AS weight", "salts")
    pool_exprs = (
        f"{_POOL} AS host",
        f"{pool_weight} AS weight",
        f"{pool_salts} AS salts",
    )

    def join_hosts(df: DataFrame, salt_by: str) -> DataFrame:
        if is_broadcastable(num_bytes):
            return df.join(broadcast(hosts), "host")
        return salted_join(df, hosts, "host", salt_by)

    out_edges = join_hosts(
        edge_bytes.filter("num_bytes > 0").withColumnRenamed("src", "host"), "dst"
    )
    shares = out_edges.selectExpr(
        "host src",
        "pmod(xxhash64(dst), salts) salt",
        "num_bytes / total share",
        "dst host",
    )
    targets = f"slice(array(struct({', '.join(host_exprs)}), struct({', '.join(pool_exprs)})), 1, 1 + int(total = 0))"
    pool = traffic.sparkSession.sql(f"SELECT {', '.join(pool_exprs)}")
    edges = (
        join_hosts(materialize(shares, "shares"), "src")
        .selectExpr("src", "salt", "share", f"inline({targets})")
        .union(
            hosts.selectExpr(
                _POOL,
                f"pmod(xxhash64(host), {pool_salts})",
                f"1D / {num_hosts}",
                *host_exprs,
            )
        )
        .union(pool.selectExpr("host AS src", "0L", "weight AS share", "*"))
    )
    return hosts.selectExpr(*host_exprs).union(pool), edges


def page_rank(
    traffic: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each host's PageRank, weighting edges by bytes sent. Scores sum to 1.

    To limit skew, edges from high-degree hosts are salted and their scores replicated per salt. Incoming scores are
    pre-aggregated within each task. If the edges are too large to broadcast, they are partitioned and sorted only once.
    """
    nodes, edges = _build_rank_graph(traffic)
    edges, num_bytes = materialize_with_size(edges)
    scores = nodes.selectExpr("host", "salts", "weight AS score")
    with ExitStack() as stack:
        if is_broadcastable(num_bytes):
            edges = broadcast(edges)
        else:
            num_partitions = int(
                traffic.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            edges = (
                edges.repartition(num_partitions, "src", "salt")
                .sortWithinPartitions("src", "salt")
                .persist()
            )
            stack.callback(edges.unpersist)
        for step in range(iterations):
            if step and step % _STEPS_PER_CHECKPOINT == 0:
                scores = stack.enter_context(materialized(scores))
            scores = (
                scores.selectExpr(
                    "host AS src", "explode(sequence(0, salts - 1)) AS salt", "score"
                )
                .join(edges, ["src", "salt"])
                .groupBy("host", "weight", "salts")
                .agg(
                    expr(
                        f"{1 - damping}D * weight + {damping}D * sum(score * share) AS score"
                    )
                )
            )
        ranks = scores.filter(f"host != {_POOL}").selectExpr(
            f"{format_address('host')} AS host", "score"
        )
        return materialize(ranks, "ranks")
