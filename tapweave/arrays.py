"""Helpers for processing Arrow batches and NumPy arrays in Spark tasks, and summing arrays across partitions."""

from __future__ import annotations

import io
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maps a partition's batches to (name, array) pairs. Arrays with the same name must have the same shape.
Terms = Callable[[Iterator[pa.RecordBatch]], Iterable[tuple[str, np.ndarray]]]

_CHUNK_BYTES = 1 << 20
_CHUNKS = "name string, chunk int, values binary"


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat byte view of an Arrow binary or string array, and the value offsets into that view."""
    _, offsets, data = values.buffers()
    is_large = pa.types.is_large_binary(values.type) or pa.types.is_large_string(
        values.type
    )
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, values.offset + len(values) + 1
    )
    offsets = offsets[values.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_byte_matrix(values: pa.Array, width: int) -> np.ndarray:
    """Convert byte vectors to a uint8 matrix, zero-padding shorter rows to ``width``."""
    data, offsets = get_bytes_and_offsets(values)
    if len(data) == len(values) * width:
        return data.reshape(len(values), width)
    matrix = np.zeros((len(values), width), np.uint8)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = data
    return matrix


def to_float_matrix(
    batch: pa.RecordBatch | pa.Table, columns: Iterable[str]
) -> np.ndarray:
    """Convert numeric columns to a float64 matrix, replacing null and non-finite values with 0."""
    matrix = np.column_stack([np.asarray(batch[name], np.float64) for name in columns])
    return np.where(np.isfinite(matrix), matrix, 0.0)


def to_list_array(values: np.ndarray | pa.Array, width: int) -> pa.ListArray:
    """Group flat values into lists of length ``width``."""
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, width, dtype=np.int32), values
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of at most ``max_rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Buffer batches and yield a table whenever they reach ``min_rows`` rows. The last table may be smaller."""
    buffer, row_count = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (row_count := row_count + len(batch)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def map_batches_to_rows(
    df: DataFrame,
    func: Callable[..., Iterator[dict]],
    schema: StructType,
    rows_per_batch: int = 4096,
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` yields rows as dictionaries. Keys not in the schema are dropped."""
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = func(batches)
        while batch_rows := list(islice(rows, rows_per_batch)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in split_batches(batches, 256) for row in batch.to_pylist())


def map_rows(
    df: DataFrame,
    func: Callable[..., Iterator[dict]],
    schema: StructType,
    rows_per_batch: int = 4096,
) -> DataFrame:
    """Like ``map_batches_to_rows``, but ``func`` also receives the partition's rows as dictionaries."""
    return map_batches_to_rows(
        df, lambda batches: func(iter_rows(batches)), schema, rows_per_batch
    )


def pack(values: np.ndarray) -> bytes:
    """Serialize an array to a single BINARY value, which Spark transfers much faster than an ARRAY."""
    buffer = io.BytesIO()
    np.save(buffer, values)
    return buffer.getvalue()


def unpack(packed: bytes) -> np.ndarray:
    return np.load(io.BytesIO(packed))


def _sum_by_key(terms: Iterable[tuple]) -> dict:
    totals = {}
    for key, values in terms:
        totals[key] = totals[key] + values if key in totals else values
    return totals


def _make_chunk_batch(
    name: str, chunk_index: int, values: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "name": [name],
            "chunk": pa.array([chunk_index], pa.int32()),
            "values": [pack(values)],
        }
    )


def _sum_partition(
    batches: Iterator[pa.RecordBatch], terms: Terms
) -> Iterator[pa.RecordBatch]:
    for name, total in _sum_by_key(terms(batches)).items():
        for chunk_index, values in enumerate(
            np.array_split(total, 1 + total.nbytes // _CHUNK_BYTES)
        ):
            yield _make_chunk_batch(name, chunk_index, values)


def _sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in split_batches(batches, 1) for row in batch.to_pylist())
    for (name, chunk_index), total in _sum_by_key(
        ((row["name"], row["chunk"]), unpack(row["values"])) for row in rows
    ).items():
        yield _make_chunk_batch(name, chunk_index, total)


def sum_arrays(df: DataFrame, terms: Terms, fan_in: int = 32) -> dict[str, np.ndarray]:
    """Sum named arrays, such as a model's sufficient statistics, over all rows in a single pass.

    Each task computes partial sums for its partition. These are merged by tree aggregation with a branching factor
    of ``fan_in``, so no task receives all of them and only one copy of the result is collected to the driver.
    """
    partial_sums_df = df.mapInArrow(partial(_sum_partition, terms=terms), _CHUNKS)
    num_branches = df.sparkSession.sparkContext.defaultParallelism
    while (num_branches := num_branches // fan_in) > 1:
        branched_df = partial_sums_df.withColumn(
            "branch", spark_partition_id() % num_branches
        )
        partial_sums_df = branched_df.repartition(
            num_branches * fan_in, "name", "chunk", "branch"
        ).mapInArrow(_sum_chunks, _CHUNKS)
    chunks = (
        partial_sums_df.repartition("name", "chunk")
        .mapInArrow(_sum_chunks, _CHUNKS)
        .toArrow()
    )
    chunks_by_name = defaultdict(list)
    for row in chunks.sort_by("chunk").to_pylist():
        chunks_by_name[row["name"]].append(unpack(row["values"]))
    return {name: np.concatenate(parts) for name, parts in chunks_by_name.items()}
