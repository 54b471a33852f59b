"""Queries over ``captures``, a directory tree stored as one row per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapweave.functions.paths import join_path
from tapweave.jobs import flows, rewrite, samples, sql
from tapweave.jobs.ingest import PacketTable
from tapweave.operators import labels
from tapweave.operators.packets import fingerprint_packets
from tapweave.plans import read_classes
from tapweave.schemas import FLOW_FIELDS, sequence_columns
from tapweave.settings import CHOICES, DEFAULTS, Settings
from tapweave.sinks.byte_csv import read_byte_csv
from tapweave.sources.captures import audit_captures, filter_by_format
from tapweave.sources.folders import describe_captures, filter_capture_files
from tapweave.sources.tables import read_table
from tapweave.storage import scratch_folder

# Root directory that ``class_folder_dataset_job`` assumes for the table's paths. It is named after a class.
CLASS_FOLDER = "data/mailhurl"

_OPENING_SIZES = ", ".join(
    f"if({d} IN (1, -1), {p}, NULL)" for d, p in zip(*map(sequence_columns, "dp"))
)

SIZE_USE_REPORT = f"""
WITH sizes AS (
    SELECT 'psizes' AS origin, size, bigint(NULL) AS label FROM psizes
    UNION ALL SELECT 'flows', explode(array({_OPENING_SIZES})), NULL FROM flows
    UNION ALL SELECT 'dataset', explode(array({_OPENING_SIZES})), label FROM dataset
), counts AS (
    SELECT origin, size, label, count(*) AS cnt FROM sizes WHERE size IS NOT NULL GROUP BY ALL
)
SELECT
    size,
    sum(if(origin = 'psizes', cnt, 0)) AS psizes_cnt,
    sum(if(origin = 'flows', cnt, 0)) AS flows_cnt,
    sum(if(origin = 'dataset', cnt, 0)) AS dataset_cnt,
    min_by(name, struct(-cnt, label_id)) FILTER (WHERE label_id IS NOT NULL) AS top_class
FROM counts LEFT JOIN names ON label = label_id
GROUP BY size
ORDER BY size
"""


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "captures")


def _ingest_and_fingerprint(files: DataFrame, kind: str) -> DataFrame:
    spark = files.sparkSession
    table = PacketTable(
        spark, scratch_folder(spark, "packets"), Settings(formats=(kind,))
    )
    table.add(files)
    return fingerprint_packets(table.read())


def capture_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the capture files, identified by file name without parsing their content."""
    return describe_captures(_files(spark, data_dir))


def capture_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each capture's format and validity, and how much of each corrupt file is intact."""
    return audit_captures(_files(spark, data_dir))


def capture_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all valid pcap files into a packet table and return a fingerprint of each stored packet."""
    return _ingest_and_fingerprint(_files(spark, data_dir), "pcap")


def pcapng_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pcapng files and return packet fingerprints. Corrupt files are quarantined with a reason."""
    return _ingest_and_fingerprint(
        filter_by_format(_files(spark, data_dir), "pcapng"), "pcapng"
    )


def gzip_capture_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest gzipped pcap files and return packet fingerprints. Corrupt files are quarantined with a reason."""
    return _ingest_and_fingerprint(
        filter_by_format(_files(spark, data_dir), "gzip"), "gzip"
    )


def path_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label of every path in ``captures`` and ``packets``, flagging unmatched and ambiguous paths."""
    paths = (
        _files(spark, data_dir)
        .select("path")
        .union(read_table(spark, data_dir, "packets").select("path"))
    )
    return labels.explain_labels(paths, read_classes(spark, data_dir))


def class_name_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which classes have no captures or are shadowed by another class name."""
    return labels.class_coverage(
        filter_capture_files(_files(spark, data_dir)), read_classes(spark, data_dir)
    )


def flow_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 96-column flow dataset to a single CSV file and return its rows with their paths."""
    output_path = f"{scratch_folder(spark, 'flows')}/output.csv"
    return flows.write_flow_dataset(
        _files(spark, data_dir), output_path, read_classes(spark, data_dir)
    )


def class_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return flow, byte and packet counts per class."""
    output_prefix = f"{scratch_folder(spark, 'report')}/output"
    return flows.write_class_summary(
        _files(spark, data_dir), output_prefix, read_classes(spark, data_dir)
    )


def tls_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return flow, packet and byte counts by TLS usage and HTTP version."""
    output_prefix = f"{scratch_folder(spark, 'report')}/output"
    return flows.write_tls_mix(
        _files(spark, data_dir), output_prefix, read_classes(spark, data_dir)
    )


def size_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the size histogram of the relevant packets."""
    return samples.write_size_histogram(
        _files(spark, data_dir), scratch_folder(spark, "histogram")
    )


def packet_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle labelled packet samples into shards and return the MD5 and shard of each stored vector."""
    shards = samples.SampleShards(
        spark, scratch_folder(spark, "shards"), read_classes(spark, data_dir)
    )
    shards.add(_files(spark, data_dir))
    vector_expr = f"substring(sample, 1, {DEFAULTS.vector_width})"
    return shards.read().selectExpr(
        "path", "idx", "label", f"md5({vector_expr}) AS vector_md5", "shard"
    )


def packet_bytes_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write labelled packet samples to a single wide CSV file, read it back and return each row's label and MD5."""
    output_path = f"{scratch_folder(spark, 'samples')}/output.csv"
    samples.write_sample_csv(
        _files(spark, data_dir), output_path, read_classes(spark, data_dir)
    )
    return read_byte_csv(spark, output_path).selectExpr(
        "label", "md5(vector) AS vector_md5"
    )


def masked_capture_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each valid capture with addresses and ports masked, and return metadata for the output files."""
    return rewrite.export_masked(
        _files(spark, data_dir), f"{scratch_folder(spark, 'masked')}/captures"
    )


def split_captures_by_connection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one capture per TCP or UDP connection and return metadata for the output files."""
    return rewrite.split_by_connection(
        _files(spark, data_dir), f"{scratch_folder(spark, 'connections')}/captures"
    )


def class_folder_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flow dataset for a class directory of pcap, pcapng and gzip files, labelled by full path."""
    settings = Settings(
        formats=CHOICES["formats"], label_from="full", all_link_types=True
    )
    classes = labels.Classes(
        read_table(spark, data_dir, "class_names"), settings, CLASS_FOLDER
    )
    output_path = f"{scratch_folder(spark, 'flows')}/output.csv"
    flows_df = flows.write_flow_dataset(
        _files(spark, data_dir), output_path, classes, settings
    )
    nested_df = flows_df.selectExpr("path", f"struct({', '.join(FLOW_FIELDS)}) AS flow")
    relabelled_df = read_classes(spark, data_dir).label(nested_df)
    full_path = join_path(CLASS_FOLDER, "path")
    return relabelled_df.selectExpr(
        f"{full_path} AS full_path", "NOT label <=> flow.label AS from_folder", "flow.*"
    )


def flow_payload_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first 784 payload bytes of each flow with its label and return the MD5 of each stored sample."""
    output_dir = scratch_folder(spark, "payloads")
    samples_df = samples.write_payload_samples(
        _files(spark, data_dir), output_dir, read_classes(spark, data_dir)
    )
    return samples_df.selectExpr("* EXCEPT (vector)", "md5(vector) AS vector_md5")


def sql_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each packet size's frequency and most common class, using SQL over the four views."""
    files = _files(spark, data_dir)
    dataset = read_table(spark, data_dir, "flow_dataset")
    output_path = f"{scratch_folder(spark, 'report')}/output.csv"
    return sql.write_sql_report(
        files, dataset, SIZE_USE_REPORT, output_path, read_classes(spark, data_dir)
    )
