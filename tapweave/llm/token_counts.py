"""Count tokens per document in flat, unindexed token files.

Each file contains only fixed-width token ids, with a separator id after each document. Files are split into blocks,
and each block is scanned for separators in one vectorised pass. A prefix scan over per-block summaries then computes
the number of documents that end before each block and the end offset of the last one, which may be many blocks back.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tapweave.llm.tasks import open_file
from tapweave.storage import materialize

_BYTES_PER_TASK = 256 << 20
_BLOCKS_PER_GROUP = 4096
_BLOCK_SCAN_SCHEMA = "path string, block bigint, ends array<bigint>, open_end bigint, num_ends bigint, last_end bigint"


def _scan_blocks(
    batches: Iterator[pa.RecordBatch], separator: int, id_type: str, block_ids: int
) -> Iterator[pa.RecordBatch]:
    bytes_per_id = np.dtype(id_type).itemsize
    for row in (row for batch in batches for row in batch.to_pylist()):
        num_file_ids, trailing_bytes = divmod(row["num_bytes"], bytes_per_id)
        if trailing_bytes:
            raise ValueError(f"{row['path']} ends within an id of {bytes_per_id} bytes")
        block_start = row["block"] * block_ids
        count = min(block_ids, num_file_ids - block_start)
        with open_file(row["uri"]) as file:
            ids = np.frombuffer(
                file.read_at(count * bytes_per_id, block_start * bytes_per_id),
                id_type,
                count,
            )
        doc_ends = np.flatnonzero(ids == separator) + block_start + 1
        is_unterminated = block_start + count == num_file_ids and ids[-1] != separator
        if is_unterminated:
            doc_ends = np.append(doc_ends, num_file_ids)
        if len(doc_ends):
            yield pa.record_batch(
                {
                    "path": [row["path"]],
                    "block": [row["block"]],
                    "ends": pa.ListArray.from_arrays([0, len(doc_ends)], doc_ends),
                    "open_end": [num_file_ids if is_unterminated else -1],
                    "num_ends": [len(doc_ends)],
                    "last_end": doc_ends[-1:],
                }
            )


def _prefix_scan_blocks(summaries: DataFrame) -> DataFrame:
    """Run a prefix scan within block groups, then across groups, to avoid a window over all blocks of a large file."""

    def prefix_scan_exprs(partition_by: str, order_by: str, prefix: str) -> list[str]:
        window = f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        return [
            f"coalesce(sum(num_ends) {window}, 0) AS {prefix}_count",
            f"max(last_end) {window} AS {prefix}_end",
        ]

    blocks = summaries.selectExpr("*", f"block div {_BLOCKS_PER_GROUP} AS group")
    groups = blocks.groupBy("path", "group").agg(
        expr("sum(num_ends) num_ends"), expr("max(last_end) last_end")
    )
    return (
        blocks.selectExpr(
            "path", "group", "block", *prefix_scan_exprs("path, group", "block", "near")
        )
        .join(
            groups.selectExpr(
                "path", "group", *prefix_scan_exprs("path", "group", "far")
            ),
            ["path", "group"],
        )
        .selectExpr(
            "path",
            "block",
            "near_count + far_count AS earlier",
            "coalesce(near_end, far_end, 0) AS resumed",
        )
    )


def count_tokens(
    files: DataFrame, separator: int, id_type: str = "<u2", block_ids: int = 1 << 21
) -> DataFrame:
    """Return one row per document in ``files``, a file listing with ``path``, ``uri`` and ``num_bytes``.

    The output columns are ``path``, ``position`` (zero-based document index in the file), ``start`` (token offset in
    the file), ``n_tokens`` (excluding the separator) and ``terminated``. Documents never span files: ids after a
    file's last separator form an unterminated document. Consecutive separators produce a document with 0 tokens.

    Empty files, rows containing nulls and an empty listing produce no rows. Duplicate file entries are counted once,
    and other columns are ignored. The job fails if a file's size is not a multiple of the ``id_type`` width.
    """
    block_bytes = block_ids * np.dtype(id_type).itemsize
    valid_files = (
        files.select("path", "uri", "num_bytes")
        .dropna()
        .filter("num_bytes > 0")
        .distinct()
    )
    total_bytes = valid_files.agg(F.sum("num_bytes")).first()[0] or 0
    num_tasks = max(
        files.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _BYTES_PER_TASK,
    )
    blocks = valid_files.selectExpr(
        "*", f"explode(sequence(0L, (num_bytes - 1) div {block_bytes})) AS block"
    )
    scan_fn = partial(
        _scan_blocks, separator=separator, id_type=id_type, block_ids=block_ids
    )
    doc_ends = materialize(
        blocks.repartition(num_tasks, "path", "block").mapInArrow(
            scan_fn, _BLOCK_SCAN_SCHEMA
        ),
        "separators",
    )
    return (
        doc_ends.join(
            _prefix_scan_blocks(
                doc_ends.select("path", "block", "num_ends", "last_end")
            ),
            ["path", "block"],
        )
        .selectExpr(
            "path",
            "earlier",
            "open_end",
            "concat(array(resumed), ends) AS starts",
            "ends",
        )
        .selectExpr(
            "path",
            "earlier",
            "open_end",
            "posexplode(arrays_zip(starts, ends)) AS (i, span)",
        )
        .filter("span.ends IS NOT NULL")
        .selectExpr(
            "path",
            "earlier + i AS position",
            "span.starts AS start",
            "span.ends - span.starts - int(span.ends != open_end) AS n_tokens",
            "span.ends != open_end AS terminated",
        )
    )
