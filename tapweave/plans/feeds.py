"""Queries over ``host_packets``, a feed captured on end hosts, alone or unioned with ``packets``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from tapweave.jobs import feeds
from tapweave.operators import dns, names
from tapweave.plans import read_classes
from tapweave.settings import Settings
from tapweave.sources.captures import read_records
from tapweave.sources.tables import read_table
from tapweave.storage import scratch_folder

_FEEDS = ("packets", "host_packets")
_ALL_LINK_TYPES = Settings(all_link_types=True)


def _union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    probe_df, host_df = (
        read_table(spark, data_dir, name).withColumn("feed", lit(name))
        for name in _FEEDS
    )
    return probe_df.union(host_df)


def host_recordings_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write flow features for the end-host captures, with per-flow counts of IP and unreadable packets."""
    packets = read_table(spark, data_dir, "host_packets")
    output_dir = f"{scratch_folder(spark, 'host-flows')}/flows"
    return feeds.write_feed_flows(
        packets, output_dir, read_classes(spark, data_dir), _ALL_LINK_TYPES
    )


def tcp_reassembly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reassembled byte streams of all TCP connections and return each stored chunk's length and MD5."""
    output_dir = f"{scratch_folder(spark, 'byte-streams')}/pieces"
    chunks = feeds.write_byte_streams(
        _union_feeds(spark, data_dir), output_dir, _ALL_LINK_TYPES
    )
    return chunks.selectExpr(
        "* EXCEPT (data)", "bigint(length(data)) AS num_bytes", "md5(data) AS piece_md5"
    )


def capture_rebuild_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild pcap files from both feeds, read them back and return metadata for each record."""
    output_dir = f"{scratch_folder(spark, 'rebuilt')}/captures"
    manifest = feeds.write_captures(_union_feeds(spark, data_dir), output_dir)
    files = manifest.selectExpr(
        "feed", "path AS capture", "file_name AS path", "file_bytes AS num_bytes"
    )
    records = read_records(
        files.withColumn("uri", concat(lit(f"{output_dir}/"), "path")),
        keep=["feed", "capture"],
    )
    return records.filter("idx IS NOT NULL").selectExpr(
        "feed",
        "capture AS path",
        "link_type",
        "idx AS position",
        "ts_ns",
        "orig_len",
        "md5(frame) AS frame_md5",
    )


def connection_dns_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each connection's server name from the client's latest DNS lookup."""
    return dns.name_connections(_union_feeds(spark, data_dir), _ALL_LINK_TYPES)


def tls_client_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each class's TLS clients from their ClientHello messages and measure label leakage."""
    return names.client_fingerprints(
        _union_feeds(spark, data_dir), read_classes(spark, data_dir), _ALL_LINK_TYPES
    )
