"""Jobs that write a packet feed as flows, TCP byte streams or reconstructed pcap files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tapweave.functions import extend, frames, times
from tapweave.functions.addresses import format_endpoint
from tapweave.functions.binary import literal, encode_uint
from tapweave.jobs.rejects import (
    fail_if_strict,
    report_rejects,
    report_renamed_files,
    write_rejects,
)
from tapweave.operators import byte_streams
from tapweave.operators.connections import capture_keys
from tapweave.operators.decode import decode
from tapweave.operators.flows import flow_features
from tapweave.operators.labels import Classes
from tapweave.operators.ordering import deduplicate_packets, packet_blocks
from tapweave.schemas import FLOW_FIELDS
from tapweave.settings import DEFAULTS, Settings
from tapweave.sinks.files import write_files
from tapweave.storage import Location, materialized, write_and_reload

# The pcap file header without the link type: big-endian, nanosecond timestamps, version 2.4, 256 KiB snaplen.
_PCAP_HEADER = bytes.fromhex("a1b23c4d 0002 0004 00000000 00000000 00040000")
_LARGEST_FIELD = 2**32 - 1

_PCAP_REJECT_REASON = f"""CASE
    WHEN ts_ns < 0 OR ts_ns div {times.SECOND_NS} > {_LARGEST_FIELD} THEN 'pcap cannot hold this time'
    WHEN link_type NOT BETWEEN 0 AND {0xFFFF} THEN 'pcap cannot hold this link type'
END"""


def write_feed_flows(
    packets: DataFrame, output: str, classes: Classes, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write and return a feed's flow rows, with the packet counts ``num_ip`` and ``num_unreadable``.

    A packet is unreadable if the settings do not support its link type; it stays in its flow with size 0. Those link
    types are listed by path, with their packet counts, in ``<output>.unreadable.csv``.
    """
    Location(packets.sparkSession, output).require_absent()
    is_unreadable = (
        f"link_type NOT IN {frames.supported_link_types(settings.all_link_types)}"
    )
    by_link_type = deduplicate_packets(
        decode(packets, settings), ["link_type", "ip_version"]
    ).groupBy("path", "link_type")
    with materialized(
        by_link_type.agg(
            expr("count(*) AS num_packets"), expr("count(ip_version) AS ip")
        )
    ) as counts_df:
        write_rejects(
            counts_df.filter(is_unreadable).drop("ip"),
            f"{output}.unreadable.csv",
            "link types were not read",
        )
        path_counts_df = counts_df.groupBy("path").agg(
            expr("sum(ip) AS num_ip"),
            expr(f"sum(if({is_unreadable}, num_packets, 0)) AS num_unreadable"),
        )
        flows = flow_features(packets, classes, settings).join(path_counts_df, "path")
        return write_and_reload(
            flows.select(*path_counts_df.columns, *FLOW_FIELDS), output
        )


def write_byte_streams(
    packets: DataFrame, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write and return all TCP byte streams, in chunks of at most 64 KiB with their ``stream_offset`` and ``data``."""
    Location(packets.sparkSession, output).require_absent()
    decoded_df = decode(packets, settings)
    endpoint_exprs = (
        f"{format_endpoint(f'{side}_endpoint')} AS {side}" for side in ("src", "dst")
    )
    chunks_df = byte_streams.reassemble_streams(
        byte_streams.assign_stream_offsets(decoded_df), decoded_df
    )
    output_df = chunks_df.selectExpr(
        *capture_keys(packets), "stream_idx", *endpoint_exprs, "stream_offset", "data"
    )
    return write_and_reload(output_df, output, "zstd")


def write_captures(
    packets: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write each capture's distinct packets in ``idx`` order as ``<folder>/<path>/link-<link type>.pcap``.

    The path is prefixed with the ``feed`` name, if any. Packets that pcap cannot represent are listed in
    ``<folder>.rejected.csv``, and renamed files in ``<folder>.renamed.csv``. Returns one row per file.
    """
    capture_cols = capture_keys(packets)
    base_path = folder.rstrip("/")
    validated_df = fail_if_strict(
        extend(packets, {"problem": _PCAP_REJECT_REASON}),
        settings,
        [*capture_cols, "idx"],
    )
    report_rejects(
        validated_df.select(*capture_cols, "idx", "problem").distinct(),
        f"{base_path}.rejected.csv",
        [*capture_cols, "idx"],
    )
    orig_len = f"if(orig_len BETWEEN 0 AND {_LARGEST_FIELD}, orig_len, length(frame))"
    header_fields = (
        f"ts_ns div {times.SECOND_NS}",
        f"ts_ns % {times.SECOND_NS}",
        "length(frame)",
        orig_len,
    )
    record_expr = f"concat({', '.join(encode_uint(field, 4) for field in header_fields)}, frame) AS record"
    file_keys = [*capture_cols, "link_type"]
    chunks_df = packet_blocks(
        validated_df.filter("problem IS NULL"), [record_expr], file_keys
    ).selectExpr(
        *file_keys,
        "block AS part",
        "1L AS num_packets",
        f"concat({literal(_PCAP_HEADER)}, {encode_uint('link_type', 4)}) AS header",
        "explode(packets.record) AS data",
    )
    path_template = "/".join(
        [*(f"{{{key}}}" for key in capture_cols), "link-{link_type}.pcap"]
    )
    manifest_df = write_files(
        chunks_df, folder, path_template, file_keys, ["num_packets"], settings.strict
    )
    report_renamed_files(manifest_df, f"{base_path}.renamed.csv", file_keys)
    return manifest_df.drop("renamed")
