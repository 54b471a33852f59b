"""Streaming sources for the live tables."""

from __future__ import annotations

import hashlib
import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tapweave import schemas
from tapweave.sources.folders import list_files
from tapweave.storage import Location, staging_folder

_BATCH_BYTES_PER_CORE = 512 << 20


def _max_batch_bytes(spark: SparkSession) -> int:
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def read_feed(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, regardless of modification time.

    Without ``files_per_batch``, micro-batches are limited by size to a few tasks per core.
    """
    limit = (
        ("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else ("maxBytesPerTrigger", _max_batch_bytes(spark))
    )
    return (
        spark.readStream.schema(schema)
        .option("maxFileAge", "36500d")
        .option(*limit)
        .parquet(folder)
    )


def _read_in_batches(
    folder: Location, pattern: str, schema: str, min_batches: int
) -> DataFrame:
    if folder.num_bytes() > min_batches * _max_batch_bytes(folder.spark):
        return read_feed(folder.spark, pattern, schema)
    num_files = len(folder.spark.read.schema(schema).parquet(pattern).inputFiles())
    target_per_batch = math.ceil(num_files / min_batches)
    max_per_batch = (num_files - 1) // max(min_batches - 1, 1)
    return read_feed(
        folder.spark, pattern, schema, max(1, min(target_per_batch, max_per_batch))
    )


def _copy_in_parts(
    source: Location, parts_dir: Location, schema: str, num_parts: int
) -> None:
    """Copy a file's rows into several part files. The copy is atomic and idempotent."""
    target = parts_dir / hashlib.md5(source.uri.encode()).hexdigest()
    if target.exists():
        return
    df = source.spark.read.schema(schema).parquet(source.uri)
    max_partition_rows = (
        df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0] or 0
    )
    with staging_folder(parts_dir.parent) as staging:
        df.write.option(
            "maxRecordsPerFile", math.ceil(max_partition_rows / num_parts)
        ).parquet(f"{staging.uri}/copy")
        parts_dir.make_folder()
        (staging / "copy").move_to(target)


def backfill(
    spark: SparkSession, path: str, schema: str, location: str, min_batches: int = 3
) -> DataFrame:
    """Replay an existing Parquet table, unchanged, in several micro-batches for the live table at ``location``.

    A table with enough files is streamed in place. A file stream cannot split a file across batches, so a table with
    fewer than ``min_batches`` files is first copied into smaller files under ``location``. These are retained, so
    calling this again after a restart returns the same stream, plus any files added to the table since.
    """
    files = spark.read.schema(schema).parquet(path).inputFiles()
    parts_dir = Location(spark, f"{location}/backfill")
    if not parts_dir.exists() and not 0 < len(files) < min_batches:
        return _read_in_batches(Location(spark, path), path, schema, min_batches)
    for file in files:
        _copy_in_parts(Location(spark, unquote(file)), parts_dir, schema, min_batches)
    return _read_in_batches(parts_dir, f"{parts_dir.uri}/*", schema, min_batches)


def announce_new_files(spark: SparkSession, folder: str, feed_path: str) -> None:
    """Append new files under ``folder`` to the listing at ``feed_path``; stream it with ``schemas.FILE_LISTING``.

    Spark's built-in file stream would skip captures whose names start with ``_`` or ``.``. As with that source,
    a file must be complete when it appears, so upload it to a staging location and move it into place.
    """
    new_files = list_files(spark, folder)
    if Location(spark, feed_path).exists():
        new_files = new_files.join(
            spark.read.schema(schemas.FILE_LISTING).parquet(feed_path),
            "path",
            "left_anti",
        )
        if new_files.isEmpty():
            return
    new_files.write.mode("append").parquet(feed_path)
