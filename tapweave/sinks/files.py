"""Write many binary files from Spark tasks without loading an entire file into memory.

Each *part* of a file is streamed to a staging file by the task that holds its chunks. Most files have a single part,
which is simply moved to its destination. On a mounted file system, the parts of a large file are copied to their
offsets in parallel, and only the MD5 computation reads sequentially. Elsewhere they are concatenated during that read.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import shutil
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tapweave.arrays import get_bytes_and_offsets, map_rows, map_batches_to_rows
from tapweave.storage import (
    Location,
    materialize,
    materialized,
    staging_folder,
    task_filesystem,
)

_NAME_COLLISIONS = "clashing-names"

# Common file systems allow 255 bytes per name and 4096 per path. Part of the latter is reserved for the output folder.
_LONGEST_NAME, _LONGEST_PATH = 255, 3072


def _truncate_with_digest(text: str, max_bytes: int) -> str:
    """Truncate text longer than ``max_bytes``, ending it with a digest so that distinct inputs stay distinct."""
    encoded = text.encode()
    if len(encoded) <= max_bytes:
        return text
    suffix = f"~{hashlib.md5(encoded).hexdigest()}"
    return encoded[: max_bytes - len(suffix)].decode(errors="ignore") + suffix


def _sanitize_path(name: str) -> str:
    """Sanitize only the path segments that could cause path traversal, name collisions or file system errors."""
    escapes = {"": "%2F", ".": "%2E", "..": "%2E%2E"}
    segments = _truncate_with_digest(name.replace("\0", "%00"), _LONGEST_PATH).split(
        "/"
    )
    return "/".join(
        _truncate_with_digest(escapes.get(segment, segment), _LONGEST_NAME)
        for segment in segments
    )


def _merge_adjacent_pieces(
    batches: Iterator[pa.RecordBatch], key_cols: list[str], sum_cols: list[str]
) -> Iterator[tuple[dict, np.ndarray]]:
    """Merge adjacent chunks with the same key, yielding their first row with ``sum_cols`` summed, and their bytes."""
    for batch in filter(len, batches):
        key_changed = [
            pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(
                zero_copy_only=False
            )
            for name in key_cols
        ]
        starts = np.flatnonzero(np.append(True, np.logical_or.reduce(key_changed)))
        first_rows = batch.drop_columns(["data", *sum_cols]).take(starts)
        for name in sum_cols:
            first_rows = first_rows.append_column(
                name, pa.array(np.add.reduceat(batch[name].to_numpy(), starts))
            )
        data, offsets = get_bytes_and_offsets(batch["data"])
        yield from zip(first_rows.to_pylist(), np.split(data, offsets[starts[1:]]))


def _md5(filesystem: FileSystem, path: str) -> str:
    with filesystem.open_input_file(path) as file:
        return hashlib.file_digest(file, "md5").hexdigest()


def _move_idempotently(
    filesystem: FileSystem, source: str, target: str, md5: str
) -> None:
    """Move a staged file to ``target``. If a retry or an earlier run already created it, the checksums must match."""
    if not filesystem.get_file_info(target).is_file:
        filesystem.create_dir(posixpath.dirname(target))
        filesystem.move(source, target)
        return
    if _md5(filesystem, target) != md5:
        raise ValueError(f"{target} already exists with other content")


def copy_part_to_offset(source: str, skip_bytes: int, whole: str, offset: int) -> None:
    """Copy a mounted file into the file ``whole`` at ``offset``, omitting its first ``skip_bytes``. Idempotent."""
    with open(source, "rb") as part, open(
        os.open(whole, os.O_WRONLY | os.O_CREAT, 0o666), "wb"
    ) as target:
        part.seek(skip_bytes)
        target.seek(offset)
        shutil.copyfileobj(part, target, 1 << 20)


def _write_staging_file(filesystem: FileSystem, staging: str, chunks: Iterable) -> dict:
    name, digest = uuid.uuid4().hex, hashlib.md5()
    with filesystem.open_output_stream(f"{staging}/{name}", compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
            digest.update(chunk)
        return {
            "draft": name,
            "file_bytes": stream.tell(),
            "file_md5": digest.hexdigest(),
        }


@dataclass(frozen=True)
class _Writer:
    """The executor-side steps of ``write_files``."""

    staging_uri: str
    name: str
    by: list[str]
    totals: list[str]
    strict: bool

    def _summed_into(
        self, row: dict, chunks: Iterator[tuple[dict, np.ndarray]]
    ) -> Iterator[np.ndarray]:
        for counts, data in chunks:
            row.update({column: row[column] + counts[column] for column in self.totals})
            yield data

    def draft_parts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        filesystem, staging = task_filesystem(self.staging_uri)
        keys = [*self.by, "part"]
        for _, chunks in groupby(
            _merge_adjacent_pieces(batches, keys, self.totals),
            key=lambda chunk: [chunk[0][key] for key in keys],
        ):
            row, data = next(chunks)
            if row["header"] is not None:
                row |= _write_staging_file(
                    filesystem,
                    staging,
                    chain([row["header"], data], self._summed_into(row, chunks)),
                )
            yield row

    def place_parts(self, parts: Iterator[dict]) -> Iterator[dict]:
        _, staging = task_filesystem(self.staging_uri)
        for part in parts:
            if part["whole"]:
                skip_bytes = len(part["header"]) if part["offset"] else 0
                part_path, assembled_path = (
                    f"{staging}/{part[name]}" for name in ("draft", "whole")
                )
                copy_part_to_offset(
                    part_path, skip_bytes, assembled_path, skip_bytes + part["offset"]
                )
            yield part

    def join_parts(self, staged_parts: Iterator[dict]) -> Iterator[dict]:
        filesystem, staging = task_filesystem(self.staging_uri)

        def read_part_body(part: dict) -> Iterator[bytes]:
            with filesystem.open_input_file(f"{staging}/{part['draft']}") as stream:
                stream.seek(len(part["header"]))
                yield from iter(partial(stream.read, 1 << 22), b"")

        for _, group in groupby(staged_parts, key=itemgetter(*self.by)):
            parts = list(group)
            row = parts[0] | {
                column: sum(part[column] for part in parts) for column in self.totals
            }
            if assembled_name := row.get("whole"):
                file_info = filesystem.get_file_info(f"{staging}/{assembled_name}")
                row |= {
                    "draft": assembled_name,
                    "file_bytes": file_info.size,
                    "file_md5": _md5(filesystem, file_info.path),
                }
            elif len(parts) > 1:
                row |= _write_staging_file(
                    filesystem,
                    staging,
                    chain([row["header"]], *map(read_part_body, parts)),
                )
            yield row

    def publish_files(self, files: Iterator[dict]) -> Iterator[dict]:
        filesystem, staging = task_filesystem(self.staging_uri)

        def publish(
            row: dict, requested_name: str, final_name: str, reason: str
        ) -> dict:
            if self.strict and final_name != requested_name:
                raise ValueError(f"{requested_name}: {reason}")
            _move_idempotently(
                filesystem,
                f"{staging}/{row['draft']}",
                f"{posixpath.dirname(staging)}/{final_name}",
                row["file_md5"],
            )
            return row | {
                "file_name": final_name,
                "renamed": None if final_name == requested_name else reason,
            }

        for row in files:
            if row["draft"]:
                requested_name = self.name.format(**row)
                try:
                    row = publish(
                        row,
                        requested_name,
                        _sanitize_path(requested_name),
                        "a file system would refuse or misread this name",
                    )
                except (FileExistsError, IsADirectoryError, NotADirectoryError):
                    # Object stores let a path be both a file and a folder. Elsewhere, the later file gets a fallback name.
                    fallback_name = f"{_NAME_COLLISIONS}/{_sanitize_path(quote(requested_name, safe=''))}"
                    row = publish(
                        row,
                        requested_name,
                        fallback_name,
                        "one name is needed for both a file and a folder",
                    )
            yield row


def _assemble_parts(parts_df: DataFrame, writer: _Writer) -> DataFrame:
    """Assign each part of a multipart file its target file (``whole``) and offset, then copy the parts in parallel."""
    partition_by_file = f"PARTITION BY {', '.join(writer.by)}"
    preceding_window = f"OVER ({partition_by_file} ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    planned_df = parts_df.selectExpr(
        "*",
        f"if(count(*) OVER ({partition_by_file}) > 1, min(draft) OVER ({partition_by_file}) || '.whole', NULL) AS whole",
        f"coalesce(sum(file_bytes - length(header)) {preceding_window}, 0) AS offset",
    )
    repartitioned_df = planned_df.repartition(
        parts_df.sparkSession.sparkContext.defaultParallelism, "draft"
    )
    return map_rows(repartitioned_df, writer.place_parts, planned_df.schema)


def write_files(
    chunks_df: DataFrame,
    folder: str,
    name_template: str,
    key_cols: Sequence[str],
    sum_cols: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Write one file per value of ``key_cols``: the first chunk's ``header``, then the ``data`` of all its chunks.

    The ``part`` column orders the parts of a file. A part's chunks must be contiguous within one partition.
    ``name_template`` is a format string over the first chunk's columns. Each file is published atomically. Returns one
    row per file: the first chunk's other columns, the sums of ``sum_cols``, ``file_bytes``, ``file_md5`` and the final
    ``file_name``. If that differs from the requested name, ``renamed`` holds the reason, or with ``strict`` the job fails.
    A single chunk without a header is passed through without being written.
    """
    spark = chunks_df.sparkSession
    staged_fields = [
        *chunks_df.drop("data").schema,
        *StructType.fromDDL("file_bytes bigint, file_md5 string, draft string"),
    ]
    published_schema = StructType(
        [*staged_fields, *StructType.fromDDL("file_name string, renamed string")]
    )
    with staging_folder(Location(spark, folder)) as staging, ExitStack() as stack:
        writer = _Writer(
            staging.uri, name_template, list(key_cols), list(sum_cols), strict
        )
        # Materialize each step so that a retry of the next sees the same staging files and never needs one already moved.
        parts_df = stack.enter_context(
            materialized(
                map_batches_to_rows(
                    chunks_df, writer.draft_parts, StructType(staged_fields)
                )
            )
        )
        if staging.uri.startswith("file:"):
            parts_df = _assemble_parts(parts_df, writer)
        sorted_parts_df = parts_df.repartition(
            spark.sparkContext.defaultParallelism, *key_cols
        ).sortWithinPartitions(*key_cols, "part")
        files_df = stack.enter_context(
            materialized(
                map_rows(sorted_parts_df, writer.join_parts, StructType(staged_fields))
            )
        )
        return materialize(
            map_rows(files_df, writer.publish_files, published_schema).drop(
                "header", "part", "draft"
            ),
            "files",
        )
