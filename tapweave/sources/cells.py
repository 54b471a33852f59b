"""Stream files stored in a binary column to Python workers without loading a large file fully into memory.

Arrow batches are limited by row count and never split a value. File contents are therefore sent as small *chunks*, one
per row, which keeps each batch near ten megabytes regardless of file size.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapweave.arrays import get_bytes_and_offsets
from tapweave.functions import extend
from tapweave.functions.binary import slice_bytes, let
from tapweave.sources.formats import Source

_CHUNK_BYTES = 1 << 10

IS_LAST_CHUNK = "_is_last_chunk"


def split_into_chunks(files: DataFrame) -> DataFrame:
    """Explode ``source`` into consecutive chunk rows and flag each file's last chunk. Null and empty files keep one row."""
    offsets_expr = f"sequence(0, greatest(length(whole) - 1, 0), {_CHUNK_BYTES})"
    # Bind the content once, since each reference to the column would copy the entire value.
    chunks_expr = let(
        "whole",
        "source",
        f"transform({offsets_expr}, at -> {slice_bytes('whole', 'at', _CHUNK_BYTES)})",
    )
    return (
        extend(files, {"_length": "coalesce(length(source), 0)"})
        .selectExpr(
            "* EXCEPT (source)", f"posexplode({chunks_expr}) AS (_chunk, source)"
        )
        .selectExpr(
            "* EXCEPT (_chunk, _length)",
            f"(_chunk + 1L) * {_CHUNK_BYTES} >= _length AS {IS_LAST_CHUNK}",
        )
    )


def reassemble_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[Source]]]:
    """Yield a row without ``source`` for each file that ends in a batch, along with the contents of those files.

    Contents are zero-copy views of the batch, so a file is copied only as it is read. A file that spans batches is
    spilled to a temporary file, which stays valid until the next batch is requested.
    """
    with ExitStack() as stack:
        spill_file = None
        for batch in filter(len, batches):
            data, offsets = get_bytes_and_offsets(batch["source"])
            last_chunk_indices = np.flatnonzero(
                batch[IS_LAST_CHUNK].to_numpy(zero_copy_only=False)
            )
            *completed, remainder = np.split(data, offsets[last_chunk_indices + 1])
            if completed:
                files = batch.drop_columns("source").take(last_chunk_indices)
                null_mask = (
                    batch["source"].is_null().take(last_chunk_indices).to_pylist()
                )
                contents = [
                    None if is_null else part.data
                    for part, is_null in zip(completed, null_mask)
                ]
                if spill_file:
                    spill_file.write(contents[0])
                    spill_file.seek(0)
                    contents[0], spill_file = spill_file, None
                yield files, contents
                stack.close()
            if len(remainder):
                spill_file = spill_file or stack.enter_context(tempfile.TemporaryFile())
                spill_file.write(remainder)
