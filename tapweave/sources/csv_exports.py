"""Read CSV exports of flow datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    substr,
    url_decode,
)

from tapweave.joins import broadcast_if_small
from tapweave.schemas import flow_columns
from tapweave.settings import DEFAULTS, Settings
from tapweave.storage import Location, materialize


def read_flow_csv(
    spark: SparkSession, path: str, settings: Settings = DEFAULTS, infer: bool = False
) -> DataFrame:
    """Read CSV written by this library, failing if a header or value does not match the flow schema.

    With ``infer``, read any CSV that has a header and infer its schema, at the cost of a second pass.
    """
    Location(spark, path).require_present()
    reader = spark.read.options(header=True, recursiveFileLookup=True)
    if infer:
        return reader.csv(path, inferSchema=True)
    # Merged exports may contain any 64-bit integer, even in columns that are narrower when derived from captures.
    columns = flow_columns(settings.sequence_length).items()
    schema = ", ".join(
        f"{name} {'bigint' if data_type == 'int' else data_type}"
        for name, data_type in columns
    )
    return reader.csv(path, schema=schema, enforceSchema=False, mode="FAILFAST")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or all files under a folder, as rows of ``file_name``, ``line_no`` and ``line``.

    Spark's CSV reader applies one header to all files, but exports differ in their column order, and a
    rejected line must be traceable. Large files are read in splits, and a split's line numbers continue
    from the preceding splits.
    """
    root = Location(spark, path)
    root.require_present()
    prefix = root.uri if root.is_folder() else root.parent.uri
    file_uri = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    # Row IDs are only stable within one scan, so materialize the lines before numbering them.
    lines_df = materialize(
        spark.read.text(path, recursiveFileLookup=True).select(
            substr(file_uri, lit(len(prefix) + 2)).alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("row_id"),
            col("value").alias("line"),
        ),
        "lines",
    )
    splits_df = lines_df.groupBy("file_name", "split").agg(
        F.max("row_id").alias("last_id"), count("*").alias("num_lines")
    )
    last_line_no = F.sum("num_lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets_df = splits_df.select(
        "file_name", "split", (last_line_no - col("last_id")).alias("shift")
    )
    return lines_df.join(
        broadcast_if_small(offsets_df), ["file_name", "split"]
    ).selectExpr("file_name", "row_id + shift AS line_no", "line")
