"""Summaries of flows and packets by class, TLS usage and size.

Classes are skewed, so every report pre-aggregates within tasks, and labels are looked up per capture rather
than per packet.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr

from tapweave.functions import vectors
from tapweave.operators.decode import decode
from tapweave.operators.labels import Classes
from tapweave.operators.ordering import deduplicate_packets, packet_blocks
from tapweave.operators.relevance import is_relevant, keep_relevant, with_exclusion
from tapweave.settings import DEFAULTS, Settings


def _alias_aggregates(aggregates: dict[str, str]) -> list[Column]:
    return [expr(f"{sql} AS {name}") for name, sql in aggregates.items()]


def _sums(names: Iterable[str]) -> list[Column]:
    return _alias_aggregates({name: f"sum({name})" for name in names})


def register_views(flows: DataFrame, classes: Classes) -> None:
    """Register the flow and class tables as the temporary views ``flows`` and ``names`` for ad-hoc SQL."""
    flows.createOrReplaceTempView("flows")
    classes.table.createOrReplaceTempView("names")


def class_totals(flows: DataFrame) -> DataFrame:
    """Count flows, bytes and packets per label."""
    totals = {
        "num_flows": "count(*)",
        "total_bytes": "sum(num_bytes)",
        "total_packets": "sum(num_packets)",
    }
    return flows.groupBy("label").agg(*_alias_aggregates(totals))


def class_summary(flows: DataFrame, classes: Classes) -> DataFrame:
    """Return ``class_totals`` with class names, ordered by class ID. Labels not in the class table are excluded."""
    totals = class_totals(flows).withColumnRenamed("label", "class_id")
    return totals.join(classes.table, expr("class_id = label_id")).orderBy("class_id")


def tls_mix(flows: DataFrame) -> DataFrame:
    """Count flows, packets and bytes by TLS usage and HTTP version."""
    totals = {
        "num_flows": "count(*)",
        "num_packets": "sum(num_packets)",
        "total_bytes": "sum(num_bytes)",
    }
    return flows.groupBy("http2", "https", "tls").agg(*_alias_aggregates(totals))


def tls_counts(flows: DataFrame) -> DataFrame:
    """Count flows by TLS usage and HTTP version. Only the three flag columns are required."""
    return flows.groupBy("tls", "https", "http2").agg(count("*").alias("num_flows"))


def class_tls_rollup(flows: DataFrame, classes: Classes) -> DataFrame:
    """Aggregate the flows of known classes at four levels: by class and flags, by class, by flags and overall."""
    class_keys = ["label", "name"]
    flag_keys = ["http2", "https", "tls"]
    totals = {
        "num_flows": "count(*)",
        "total_packets": "sum(num_packets)",
        "total_bytes": "sum(num_bytes)",
    }
    level = "element_at(array('class_flags', 'class', 'flags', 'total'), 1 + 2 * grouping(label) + grouping(tls))"
    return (
        flows.groupBy("label", *flag_keys)
        .agg(*_alias_aggregates(totals))
        .join(classes.table, expr("label = label_id"))
        .groupingSets(
            [class_keys + flag_keys, class_keys, flag_keys, []], *class_keys, *flag_keys
        )
        .agg(expr(f"{level} AS level"), *_sums(totals))
        .select("level", *class_keys, *flag_keys, *totals)
    )


def size_histogram(packets: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count relevant packets by size, without deduplicating ``packets``."""
    return (
        keep_relevant(decode(packets, settings), settings)
        .groupBy("size")
        .agg(count("*").alias("cnt"))
    )


def class_size_histogram(
    packets: DataFrame, classes: Classes, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the distinct relevant packets of a feed by label and size."""
    blocks = packet_blocks(keep_relevant(decode(packets, settings), settings), ["size"])
    sizes = classes.label(blocks).selectExpr(
        "label", "explode_outer(packets.size) AS size"
    )
    return sizes.groupBy("label", "size").agg(count("*").alias("cnt"))


def size_distances(histogram: DataFrame, classes: Classes) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between the size distributions of each pair of classes.

    The input is a ``class_size_histogram``, which is bounded by the number of classes and the maximum frame size,
    regardless of packet count. Each pair's normalized histograms are merged by size with opposite signs; the
    distance is the maximum absolute cumulative sum, evaluated between distinct sizes.
    """
    distributions = histogram.groupBy("label").agg(
        F.sum("cnt").alias("packets"),
        expr("sort_array(collect_list(struct(size, cnt))) AS counts"),
    )
    labels = classes.table.agg(collect_set("label_id")).scalar()
    steps = "transform(counts, bin -> struct(bin.size, if(label < partner, bin.cnt, -bin.cnt) / packets AS share))"
    distance = """aggregate(
        sort_array(flatten(collect_list(steps))),
        named_struct('size', -1L, 'gap', 0D, 'widest', 0D),
        (walk, step) -> named_struct(
            'size', step.size,
            'gap', walk.gap + step.share,
            'widest', if(step.size = walk.size, walk.widest, greatest(walk.widest, abs(walk.gap))))).widest"""
    return (
        distributions.filter("label IS NOT NULL")
        .withColumn("labels", labels)
        .selectExpr(
            "label",
            "packets",
            "counts",
            "explode(array_remove(labels, label)) AS partner",
        )
        .selectExpr(
            "*",
            "least(label, partner) AS label_a",
            "greatest(label, partner) AS label_b",
            f"{steps} AS steps",
        )
        .groupBy("label_a", "label_b")
        .agg(
            expr("max(packets) FILTER (WHERE label = label_a) AS packets_a"),
            expr("max(packets) FILTER (WHERE label = label_b) AS packets_b"),
            expr(f"least({distance}, 1D) AS distance"),
        )
        .filter("packets_a IS NOT NULL AND packets_b IS NOT NULL")
    )


def filter_funnel(
    packets: DataFrame, classes: Classes, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the packets dropped by each relevance filter and the packets retained, per label."""
    counts = {
        "num_packets": "count(*)",
        "num_dns": "count_if(exclusion = 'dns')",
        "num_empty_tcp": "count_if(exclusion = 'empty_tcp')",
        "num_non_ip": "count_if(exclusion = 'non_ip')",
        "num_kept": "count_if(exclusion IS NULL)",
        "kept_tcp": "count_if(exclusion IS NULL AND transport = 'tcp')",
        "kept_udp": "count_if(exclusion IS NULL AND transport = 'udp')",
        "kept_ipv6": "count_if(exclusion IS NULL AND ip_version = 6)",
        "kept_bytes": "sum(if(exclusion IS NULL, frame_len, 0))",
    }
    flagged = with_exclusion(decode(packets, settings), settings)
    deduped = deduplicate_packets(
        flagged, ["exclusion", "transport", "ip_version", "frame_len"]
    )
    return (
        classes.label(deduped.groupBy("path", "block").agg(*_alias_aggregates(counts)))
        .groupBy("label")
        .agg(*_sums(counts))
    )


def length_coverage(
    packets: DataFrame, classes: Classes, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report per label how much ``min_packets``, ``sequence_length`` and ``vector_width`` drop, truncate or pad."""
    min_packets = settings.min_packets
    sequence_length = settings.sequence_length
    width = settings.vector_width
    vector_aggs = {
        "num_vectors": "count(full_len)",
        "vectors_cut": f"count_if(full_len > {width})",
        "bytes_cut": f"sum(greatest(full_len - {width}, 0))",
        "bytes_padded": f"sum(greatest({width} - full_len, 0))",
    }
    flow_aggs = {
        "num_flows": "count(*)",
        "tiny_flows": f"count_if(num_packets < {min_packets})",
        "padded_flows": f"count_if(num_packets >= {min_packets} AND num_packets < {sequence_length})",
        "cut_flows": f"count_if(num_packets > {sequence_length})",
        "packets_cut": f"sum(greatest(num_packets - {sequence_length}, 0))",
    }
    full_len = f"if({is_relevant(settings)}, {vectors.ALIGNED_LEN}, NULL) AS full_len"
    deduped = deduplicate_packets(decode(packets, settings), [full_len])
    flows = deduped.groupBy("path").agg(
        *_alias_aggregates({"num_packets": "count(*)", **vector_aggs})
    )
    return (
        classes.label(flows)
        .groupBy("label")
        .agg(*_alias_aggregates(flow_aggs), *_sums(vector_aggs))
    )
