"""Rewrite pcap files as masked copies or as one file per connection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tapweave.functions.addresses import format_endpoint
from tapweave.jobs.rejects import fail_if_strict, report_rejects, report_renamed_files
from tapweave.operators.decode import CONNECTION_KEY, decode
from tapweave.operators.samples import mask_frames
from tapweave.settings import DEFAULTS, Settings
from tapweave.sinks.files import write_files
from tapweave.sources.captures import read_records

# Each part of a connection spans at most 2 ** 17 packet indices in its source file.
_PART_BITS = 17


def _report_and_drop_rejects(manifest_df: DataFrame, folder: str) -> DataFrame:
    # Write the reports next to the folder so that it contains only captures and is identical after every run.
    report_rejects(manifest_df, f"{folder.rstrip('/')}.rejected.csv")
    report_renamed_files(manifest_df, f"{folder.rstrip('/')}.renamed.csv")
    return manifest_df.filter("problem IS NULL").drop("problem", "file_name", "renamed")


def export_masked(
    files: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Copy each valid pcap file to its relative path in ``folder``, with IP addresses and ports masked.

    Records are read, masked and written in one streaming pass, with no shuffle unless
    ``Settings.partitions`` requires one. Invalid files are listed in ``<folder>.rejected.csv``, and renamed
    copies in ``<folder>.renamed.csv``. Returns one row per copy.
    """
    records = fail_if_strict(read_records(files, settings, raw=True), settings)
    chunks_df = mask_frames(decode(records, settings), settings).selectExpr(
        "path",
        "part",
        "problem",
        "bigint(idx IS NOT NULL) AS num_packets",
        "bigint(ip_version IS NOT NULL) AS num_masked",
        "file_header AS header",
        "coalesce(concat(record_header, masked_frame), x'') AS data",
    )
    manifest_df = write_files(
        chunks_df,
        folder,
        "{path}",
        ["path"],
        ["num_packets", "num_masked"],
        settings.strict,
    )
    return _report_and_drop_rejects(manifest_df, folder)


def split_by_connection(
    files: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the records of each TCP or UDP connection as ``<folder>/<source path>/<transport>-<first_idx>.pcap``.

    The output path includes the source path, which preserves labels. Long connections are sorted in parts.
    Invalid and renamed files are reported as in ``export_masked``. Returns one row per written file.
    """
    records = fail_if_strict(read_records(files, settings, raw=True), settings)
    chunks_df = (
        decode(records, settings)
        .filter("transport IS NOT NULL OR problem IS NOT NULL")
        .selectExpr(
            "path",
            "problem",
            f"coalesce({CONNECTION_KEY}, x'') AS connection",
            f"coalesce(shiftright(idx, {_PART_BITS}), 0) AS part",
            "idx AS first_idx",
            "transport",
            "src_endpoint",
            "dst_endpoint",
            "1L AS num_packets",
            "file_header AS header",
            "coalesce(concat(record_header, frame), x'') AS data",
        )
        .repartition("path", "connection", "part")
        .sortWithinPartitions("path", "connection", "first_idx")
    )
    path_template = "{path}/{transport}-{first_idx:010d}.pcap"
    manifest_df = write_files(
        chunks_df,
        folder,
        path_template,
        ["path", "connection"],
        ["num_packets"],
        settings.strict,
    )
    return _report_and_drop_rejects(manifest_df, folder).selectExpr(
        "path",
        "first_idx",
        "transport",
        f"{format_endpoint('src_endpoint')} AS client",
        f"{format_endpoint('dst_endpoint')} AS server",
        "num_packets",
        "file_bytes",
        "file_md5",
    )
