"""List a directory tree in parallel on the executors."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from tapweave.functions import paths
from tapweave.storage import Location, materialize, task_filesystem

_FAN_OUT_LEVELS = 3
_ENTRIES_PER_PAGE = 10_000
_ENTRY_SCHEMA = (
    "path string, is_folder boolean, num_bytes bigint, modified_at timestamp_ntz"
)
_ARROW_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "num_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)


def _iter_children(filesystem: FileSystem, folder: str) -> Iterator[FileInfo]:
    """Yield a folder's direct children. Local listings are lazy; other file systems return all entries at once."""
    if isinstance(filesystem, LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (filesystem.get_file_info(entry.path) for entry in entries)
    else:
        yield from filesystem.get_file_info(FileSelector(folder))


def _walk(filesystem: FileSystem, folder: str, recursive: bool) -> Iterator[FileInfo]:
    for info in _iter_children(filesystem, folder):
        if info.type == FileType.Directory and recursive:
            yield from _walk(filesystem, info.path, recursive)
        elif info.type in (FileType.File, FileType.Directory):
            yield info


def _expand_folders(
    batches: Iterator[pa.RecordBatch], root_uri: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Pass file entries through and replace each folder entry with its contents, one page at a time."""
    filesystem, root = task_filesystem(root_uri)
    for batch in batches:
        yield batch.filter(~batch["is_folder"].to_numpy(zero_copy_only=False)).cast(
            _ARROW_ENTRY_SCHEMA
        )
        entries = (
            {
                "path": info.path[len(root) :].lstrip("/"),
                "is_folder": info.type == FileType.Directory,
                "num_bytes": info.size,
                "modified_at": info.mtime,
            }
            for folder in batch.filter(batch["is_folder"])["path"].to_pylist()
            for info in _walk(filesystem, f"{root}/{folder}", recursive)
        )
        while page := list(islice(entries, _ENTRIES_PER_PAGE)):
            yield pa.RecordBatch.from_pylist(page, _ARROW_ENTRY_SCHEMA)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relative ``path``, ``modified_at``, ``uri`` and ``num_bytes`` of every file under ``folder``.

    Spark's built-in file sources skip names that start with ``_`` or ``.``, hold the listing on the driver
    and cannot load files over 2 GiB, so captures are listed here and opened later by the task that reads them.
    Subfolders are repartitioned at each of the top levels. The listing is materialized so that a retried task sees
    the same files as the first attempt.
    """
    root = Location(spark, folder)
    if not root.is_folder():
        raise FileNotFoundError(f"no such folder: {root.uri}")
    entries = spark.sql(
        "SELECT '' AS path, true AS is_folder, bigint(NULL) AS num_bytes, cast(NULL AS timestamp_ntz) AS modified_at"
    )
    for level in range(_FAN_OUT_LEVELS):
        if level:
            entries = entries.repartition(spark.sparkContext.defaultParallelism, "path")
        expand_level = partial(
            _expand_folders, root_uri=root.uri, recursive=level == _FAN_OUT_LEVELS - 1
        )
        entries = entries.mapInArrow(expand_level, _ENTRY_SCHEMA)
    uri = concat(lit(f"{root.uri}/"), "path").alias("uri")
    return materialize(
        entries.select("path", "modified_at", uri, "num_bytes"), "listing"
    )


def filter_capture_files(files: DataFrame) -> DataFrame:
    """Filter out non-capture files, such as notes and exports, based on file name only."""
    return files.filter(paths.is_capture("path"))


def describe_captures(files: DataFrame) -> DataFrame:
    """Return the path, folder, name, extension and size of each capture file."""
    return filter_capture_files(files).selectExpr(
        "path",
        f"{paths.folder('path')} AS folder",
        f"{paths.file_name('path')} AS file_name",
        f"{paths.extension('path')} AS extension",
        (
            "bigint(length(content)) AS num_bytes"
            if "content" in files.columns
            else "num_bytes"
        ),
    )
