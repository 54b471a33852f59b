"""Queries over stored flow data: ``flow_dataset``, its CSV exports in ``dataset_lines``, and ``feature_fragments``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapweave.jobs.exports import log_tls_counts, merge_datasets, validate_dataset
from tapweave.learning import shapes
from tapweave.operators import attributes, exports, profiles, reports
from tapweave.plans import read_classes
from tapweave.sinks.csv import write_csv
from tapweave.sources.csv_exports import read_flow_csv
from tapweave.sources.tables import read_table
from tapweave.storage import scratch_folder


def tls_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return counts of exported flows by TLS usage and HTTP version."""
    return log_tls_counts(read_table(spark, data_dir, "dataset_lines"))


def dataset_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all exports into a single typed CSV file and return the accepted rows with their source."""
    return merge_datasets(
        read_table(spark, data_dir, "dataset_lines"),
        f"{scratch_folder(spark, 'merged')}/output.csv",
    )


def dataset_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every exported line and quarantine those with missing, non-numeric or non-finite values."""
    quarantine_path = f"{scratch_folder(spark, 'validation')}/invalid.csv"
    return validate_dataset(
        read_table(spark, data_dir, "dataset_lines"), quarantine_path
    )


def dataset_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and value range of every exported column."""
    return exports.profile_columns(read_table(spark, data_dir, "dataset_lines"))


def feature_fragment_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value reported by external extractors for each flow and feature."""
    return attributes.merge_fragments(read_table(spark, data_dir, "feature_fragments"))


def flow_dataset_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored flows to a single 96-column CSV file and return the rows read back from it."""
    output_path = f"{scratch_folder(spark, 'export')}/output.csv"
    write_csv(read_table(spark, data_dir, "flow_dataset").drop("flow_id"), output_path)
    return read_flow_csv(spark, output_path)


def dataset_class_tls_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored flows by class, by TLS flags, by both and overall."""
    return reports.class_tls_rollup(
        read_table(spark, data_dir, "flow_dataset"), read_classes(spark, data_dir)
    )


def class_sequence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typical packet size, direction and inter-arrival time per class and sequence position."""
    return profiles.sequence_profile(read_table(spark, data_dir, "flow_dataset"))


def flow_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between flow features to identify redundant ones."""
    return shapes.feature_correlation(read_table(spark, data_dir, "flow_dataset"))
