"""Write a single CSV file with a header, without coalescing to one partition.

Tasks write part files in parallel, which are then concatenated as bytes. On a mounted file system, tasks copy
each part to its final offset; HDFS concatenates them without moving data. On stores that support neither, the
completed parts are streamed into the output file in order. The output is the same for any store and data size.
"""

from __future__ import annotations

import csv
import io
import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.errors import UnsupportedOperationException
from pyspark.sql import DataFrame, SparkSession

from tapweave.arrays import iter_rows
from tapweave.sinks.files import copy_part_to_offset
from tapweave.storage import Location, staging_folder, task_filesystem

log = logging.getLogger(__name__)

# Up to this total size, parts are concatenated on the driver; a Spark job would take longer than the copy.
SMALL_FILE_BYTES = 16 << 20

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _copy_parts_to_offsets(
    batches: Iterator[pa.RecordBatch], whole: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in iter_rows([batch]):
            copy_part_to_offset(row["part"], 0, whole, row["offset"])
        yield batch


def _concat_in_place(folder: Location, sizes: dict[str, int]) -> Location:
    spark = folder.spark
    root = task_filesystem(folder.uri)[1]
    *offsets, total_bytes = accumulate(sizes.values(), initial=0)
    part_offsets = pa.table(
        {"part": [f"{root}/{name}" for name in sizes], "offset": offsets}
    )
    copy_parts = partial(_copy_parts_to_offsets, whole=f"{root}/whole")
    if total_bytes <= SMALL_FILE_BYTES:
        list(copy_parts(part_offsets.to_batches()))
    else:
        spark.createDataFrame(part_offsets).mapInArrow(
            copy_parts, "part string, offset bigint"
        ).count()
    return folder / "whole"


def _concat_by_copying(parts: Sequence[Location], whole: Location) -> Location:
    """Concatenate ``parts`` into ``whole`` through a small buffer in the driver JVM, without parsing lines."""
    with closing(whole.fs.create(whole.path, False)) as target:
        for part in parts:
            with closing(part.fs.open(part.path)) as source:
                source.transferTo(target)
    return whole


def _concat_remote(folder: Location, sizes: dict[str, int]) -> Location:
    spark = folder.spark
    parts = [folder / name for name in sizes]
    hadoop = spark._jvm.org.apache.hadoop
    if sum(sizes.values()) <= SMALL_FILE_BYTES:
        return _concat_by_copying(parts, folder / "whole")
    source_paths = spark.sparkContext._gateway.new_array(hadoop.fs.Path, len(parts) - 1)
    source_paths[:] = [part.path for part in parts[1:]]
    try:
        folder.fs.concat(parts[0].path, source_paths)
    except UnsupportedOperationException:
        return _concat_by_copying(parts, folder / "whole")
    return parts[0]


def _concat_parts(folder: Location, columns: Sequence[str]) -> Location:
    """Concatenate a header row and the headerless part files in ``folder`` into a single file."""
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(columns)
    (folder / "header").create(header.getvalue().encode())
    sizes = {
        name: size
        for name, size in folder.sizes().items()
        if name.startswith(("header", "part-")) and size
    }
    sorted_names = sorted(
        sizes, key=lambda name: [int(digits) for digits in re.findall(r"\d+", name)]
    )
    concat = _concat_in_place if folder.uri.startswith("file:") else _concat_remote
    return concat(folder, {name: sizes[name] for name in sorted_names})


@contextmanager
def _publish_atomically(
    spark: SparkSession, path: str, columns: Sequence[str] | None
) -> Iterator[Location]:
    """Yield a staging directory, then publish it atomically to ``path``, as a single file if ``columns`` is given."""
    target = Location(spark, path)
    target.require_absent()
    with staging_folder(target.parent) as staging_dir:
        parts_dir = staging_dir / "written"
        yield parts_dir
        parts_dir.make_folder()
        (parts_dir if columns is None else _concat_parts(parts_dir, columns)).move_to(
            target
        )
    log.info("wrote %s", target.uri)


def write_csv(
    df: DataFrame, path: str, single_file: bool = True, header: Sequence[str] = ()
) -> None:
    """Write ``df`` to a new CSV file, or a new directory of part files with headers, preserving row order.

    ``header`` overrides the column names.
    """
    if not single_file:
        df.toDF(*header or df.columns).write.csv(path, header=True, **_CSV_OPTIONS)
        return
    with _publish_atomically(df.sparkSession, path, header or df.columns) as parts_dir:
        df.write.csv(parts_dir.uri, **_CSV_OPTIONS)


def write_csv_lines(
    lines: DataFrame, columns: list[str], path: str, single_file: bool
) -> None:
    """Like ``write_csv``, but for preformatted lines that need no quoting. ``columns`` provides the header."""
    with _publish_atomically(
        lines.sparkSession, path, columns if single_file else None
    ) as parts_dir:
        writer = lines.toDF(",".join(columns)).write
        if single_file:
            writer.text(parts_dir.uri)
        else:
            # Write a single column with a tab delimiter so the header and lines pass through unchanged.
            writer.csv(parts_dir.uri, header=True, sep="\t", quote="")
