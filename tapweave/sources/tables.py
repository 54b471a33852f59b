"""Read the Parquet tables in a data directory with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapweave import schemas

TABLES = {
    "class_names": schemas.CLASS_NAMES,
    "captures": schemas.CAPTURES,
    "capture_changes": schemas.CAPTURE_CHANGES,
    "packets": schemas.PACKET_FEED,
    "host_packets": schemas.PACKET_FEED,
    "feature_fragments": schemas.FEATURE_FRAGMENTS,
    "flow_dataset": schemas.FLOW_DATASET,
    "dataset_lines": schemas.DATASET_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
