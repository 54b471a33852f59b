"""Queries over ``packets``, a feed of frames in which rows can be duplicated, late or missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tapweave.functions.vectors import hex_digits
from tapweave.operators import (
    attributes,
    connections,
    endpoints,
    flows,
    handshakes,
    hosts,
    names,
    profiles,
    reports,
    samples,
    sequences,
)
from tapweave.operators.decode import decode
from tapweave.operators.packets import application_packets, header_fields, tls_flags
from tapweave.plans import read_classes
from tapweave.settings import DEFAULTS, Settings
from tapweave.sources.tables import read_table


def _packets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "packets")


def packet_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each capture for duplicate, missing, late, truncated and out-of-order packets, which distort features."""
    return sequences.audit_feed(_packets(spark, data_dir))


def packet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network and transport header fields of every packet."""
    return header_fields(_packets(spark, data_dir))


def relevant_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out DNS packets, empty TCP segments and non-IP frames."""
    return application_packets(_packets(spark, data_dir))


def packet_tls_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag TLS packets and those in which a server selects HTTP/1 or HTTP/2."""
    return tls_flags(_packets(spark, data_dir))


def packet_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each packet's ``size`` and ``transport`` attributes from its frame and return one row per attribute."""
    packets = (
        decode(_packets(spark, data_dir))
        .select("path", "idx", "attrs", "size", "transport")
        .distinct()
    )
    updates = {"size": col("size"), "transport": coalesce("transport", lit("other"))}
    return attributes.enrich_attributes(packets, updates).selectExpr(
        "path", "idx", "explode_outer(attrs) AS (name, value)"
    )


def alpn_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ALPN protocols offered by clients and selected by servers."""
    return handshakes.protocol_names(_packets(spark, data_dir))


def alpn_negotiation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ClientHello to its ServerHello and check whether their ALPN protocols agree."""
    return handshakes.match_alpn_negotiations(_packets(spark, data_dir))


def reassembled_server_hellos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ServerHello's selected protocol, reassembling messages that span TCP segments."""
    return handshakes.reassemble_server_hellos(_packets(spark, data_dir))


def reassembled_client_hellos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ClientHello's offered protocols and server name, reassembling messages that span TCP segments."""
    return handshakes.reassemble_client_hellos(_packets(spark, data_dir))


def masked_packet_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the masked 1500-byte vector of every relevant packet as a hex string."""
    labelled_df = read_classes(spark, data_dir).label(
        samples.packet_vectors(_packets(spark, data_dir), pad=False)
    )
    hex_expr = hex_digits("vector", DEFAULTS.vector_width)
    return labelled_df.selectExpr(
        "path", "idx", "label", "full_len", f"{hex_expr} AS vector_hex"
    )


def packet_bytes_mask_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MD5 of every relevant packet's vector for each combination of address and port masking."""
    variants = samples.mask_variants(_packets(spark, data_dir))
    return variants.selectExpr(
        "path", "idx", "mask_ip", "mask_port", "md5(vector) AS vector_md5"
    )


def packet_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each packet's position, size, direction and inter-arrival time within its flow."""
    return sequences.sequence_packets(_packets(spark, data_dir)).drop(
        "ts_ns", "frame_len"
    )


def flow_features_from_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flow features for each capture in the feed."""
    return flows.flow_features(_packets(spark, data_dir), read_classes(spark, data_dir))


def flow_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flow features in wide format: the path followed by the 96 flow dataset columns."""
    return flows.to_wide(flow_features_from_packets(spark, data_dir), keep=["path"])


def connection_flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flow features per connection, for use with multi-connection captures."""
    return flows.connection_features(
        _packets(spark, data_dir), read_classes(spark, data_dir)
    )


def flow_sequences_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build flow sequences of length 100, deriving direction from IP rather than link-layer addresses."""
    return flows.flow_sequences(
        _packets(spark, data_dir), Settings(sequence_length=100, direction_by="ip")
    )


def flow_payload_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload lengths of the first 784 packets of each flow."""
    return sequences.payload_lengths(_packets(spark, data_dir))


def flow_plugin_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the built-in volume, size and timing feature groups over all packets of each flow."""
    return sequences.aggregate_feature_groups(_packets(spark, data_dir))


def flow_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flow's bursts: runs of consecutive packets in the same direction."""
    return sequences.compute_bursts(_packets(spark, data_dir))


def flow_endpoint_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source and destination pairs in each capture."""
    return endpoints.endpoint_pairs(_packets(spark, data_dir))


def filter_funnel_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much traffic each relevance filter drops and how much remains, per class."""
    return reports.filter_funnel(
        _packets(spark, data_dir), read_classes(spark, data_dir)
    )


def fixed_length_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per class the data dropped or padded due to the minimum packet count, sequence length and vector width."""
    return reports.length_coverage(
        _packets(spark, data_dir), read_classes(spark, data_dir)
    )


def class_size_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distances between the classes' packet size distributions."""
    classes = read_classes(spark, data_dir)
    return reports.size_distances(
        reports.class_size_histogram(_packets(spark, data_dir), classes), classes
    )


def byte_position_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the variability and label leakage of each byte position in the masked vectors."""
    vectors = samples.packet_vectors(_packets(spark, data_dir), pad=False)
    return profiles.byte_profile(read_classes(spark, data_dir).label(vectors))


def top_endpoints_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's top five endpoints by traffic and measure their label leakage."""
    return endpoints.top_endpoints(
        _packets(spark, data_dir), read_classes(spark, data_dir)
    )


def server_names_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ClientHello server names (SNI), which masking leaves visible, and measure their label leakage."""
    return names.server_names(_packets(spark, data_dir), read_classes(spark, data_dir))


def dns_names_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return DNS query names and the label leakage each would cause if DNS were not filtered out."""
    return names.dns_names(_packets(spark, data_dir), read_classes(spark, data_dir))


def tcp_connection_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each TCP connection was captured from handshake to teardown, and its retransmission count."""
    return connections.tcp_states(_packets(spark, data_dir))


def approx_size_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of packet size and inter-arrival time per class."""
    return profiles.size_gap_quantiles(
        _packets(spark, data_dir), read_classes(spark, data_dir)
    )


def approx_distinct_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of hosts and endpoints per class, by day and overall."""
    return endpoints.estimate_distinct_endpoints(
        _packets(spark, data_dir), read_classes(spark, data_dir)
    )


def approx_heavy_host_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: host pairs that account for at least 0.1% of all IP packets."""
    return endpoints.heavy_host_pairs(_packets(spark, data_dir))


def host_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the host communication graph."""
    return hosts.components(
        decode(_packets(spark, data_dir)).filter("ip_version IS NOT NULL")
    )


def host_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hosts by traffic-weighted PageRank."""
    return hosts.page_rank(endpoints.host_traffic(_packets(spark, data_dir)))
