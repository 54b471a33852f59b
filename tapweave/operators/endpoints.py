"""Traffic statistics for the endpoints and hosts in a packet table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tapweave.functions import frames
from tapweave.functions.addresses import (
    format_address,
    endpoint_address,
    format_endpoint,
)
from tapweave.functions.times import CAPTURE_DAY
from tapweave.joins import with_group_aggregates
from tapweave.operators.decode import decode
from tapweave.operators.labels import Classes
from tapweave.operators.ordering import deduplicate_packets
from tapweave.settings import DEFAULTS, Settings

# 2 ** 14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def endpoint_pairs(packets: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """List the source and destination pairs in each capture, to check whether a file contains a single flow.

    ``role`` is ``base`` for the first packet's pair, ``reply`` for its reverse and ``other`` for the rest.
    """
    endpoint_columns = ["outer_src", "src_port", "outer_dst", "dst_port"]

    def format_endpoint_sql(side: str) -> str:
        return f"concat_ws(':', coalesce({format_address(f'outer_{side}')}, 'unknown'), string({side}_port)) AS {side}"

    pairs = (
        deduplicate_packets(decode(packets, settings), [*endpoint_columns, "frame_len"])
        .groupBy("path", *endpoint_columns)
        .agg(
            F.min("idx").alias("first_idx"),
            F.count("*").alias("num_packets"),
            F.sum("frame_len").alias("num_bytes"),
        )
        .selectExpr(
            "path",
            format_endpoint_sql("src"),
            format_endpoint_sql("dst"),
            "first_idx",
            "num_packets",
            "num_bytes",
        )
    )
    base = "min_by(struct(src, dst), first_idx) AS base"
    role = """CASE
        WHEN src = base.src AND dst = base.dst THEN 'base' WHEN src = base.dst AND dst = base.src THEN 'reply'
        ELSE 'other'
    END AS role"""
    return with_group_aggregates(
        pairs, ["path"], [base], "shiftright(first_idx, 10)", measure=False
    ).selectExpr("path", "src", "dst", role, "first_idx", "num_packets", "num_bytes")


def top_endpoints(
    packets: DataFrame, classes: Classes, count: int = 5, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each class's top source endpoints by bytes, with the class's share of each endpoint's packets.

    A share near 1 means that the unmasked endpoint would leak the class label.
    """
    unique_packets = deduplicate_packets(
        decode(packets, settings).filter("transport IS NOT NULL"),
        ["src_endpoint", "frame_len"],
    )
    flow_totals = unique_packets.groupBy("path", "src_endpoint").agg(
        F.count("*").alias("num_packets"), F.sum("frame_len").alias("num_bytes")
    )
    return (
        classes.label(flow_totals)
        .groupBy("label", "src_endpoint")
        .agg(
            F.sum("num_packets").alias("sent"),
            F.sum("num_bytes").alias("num_bytes"),
            F.count("*").alias("num_flows"),
        )
        .filter("label IS NOT NULL")
        .selectExpr(
            "*",
            f"{format_endpoint('src_endpoint')} AS endpoint",
            "sent / sum(sent) OVER (PARTITION BY src_endpoint) AS class_share",
        )
        # Spark applies this limit within each task before it shuffles by label.
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY label ORDER BY num_bytes DESC, endpoint) AS rank",
        )
        .filter(f"rank <= {count}")
        .select("label", "rank", "endpoint", "num_bytes", "num_flows", "class_share")
    )


def host_traffic(packets: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the distinct IP packets and their bytes per ``src_address`` and ``dst_address``."""
    address_columns = ["src_address", "dst_address"]
    unique_packets = deduplicate_packets(
        decode(packets, settings).filter("ip_version IS NOT NULL"),
        [*address_columns, "frame_len"],
    )
    return unique_packets.groupBy(*address_columns).agg(
        F.count("*").alias("num_packets"), F.sum("frame_len").alias("num_bytes")
    )


def heavy_host_pairs(
    packets: DataFrame, one_in: int = 1000, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the directed host pairs that account for at least ``1 / one_in`` of all IP packets (heavy hitters).

    Deduplication already co-locates each capture's packets, which then aggregate locally to a few
    pairs. Exact counts therefore cost no more than a sketch would.
    """
    pairs = host_traffic(packets, settings)
    return (
        pairs.withColumn("total_packets", pairs.agg(F.sum("num_packets")).scalar())
        .filter(f"num_packets * {one_in} >= total_packets")
        .selectExpr(
            f"{frames.SRC_IP} AS src_ip",
            f"{frames.DST_IP} AS dst_ip",
            "num_packets",
            "total_packets",
        )
    )


def estimate_distinct_endpoints(
    packets: DataFrame, classes: Classes, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each label's distinct hosts and endpoints per UTC day and for ``all`` days, with HyperLogLog."""
    day = f"{CAPTURE_DAY} AS day"
    endpoint_columns = ["src_endpoint", "dst_endpoint"]
    unique_packets = deduplicate_packets(
        decode(packets, settings).filter("transport IS NOT NULL"),
        [day, *endpoint_columns],
    )
    return (
        classes.label(
            unique_packets.groupBy("path", "block", "day", *endpoint_columns).count()
        )
        .selectExpr(
            "label",
            "day",
            "stack(2, src_endpoint, count, dst_endpoint, 0L) AS (endpoint, sent)",
        )
        .selectExpr(
            "label",
            "endpoint",
            "sent",
            "explode(array(string(date_from_unix_date(day)), 'all')) AS day",
        )
        .groupBy("label", "day")
        .agg(
            F.sum("sent").alias("num_packets"),
            expr(
                f"hll_sketch_estimate(hll_sketch_agg({endpoint_address('endpoint')}, {_SKETCH_BITS})) AS num_hosts"
            ),
            expr(
                f"hll_sketch_estimate(hll_sketch_agg(endpoint, {_SKETCH_BITS})) AS num_endpoints"
            ),
        )
    )
