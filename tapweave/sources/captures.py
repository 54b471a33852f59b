"""Parse capture files into packet rows.

``files`` is a DataFrame with a ``path`` and either the bytes in ``content``, or ``uri`` and ``num_bytes`` as
returned by ``folders.list_files``. Every job accepts both forms.

A listed file can be any size: large files are read by many tasks, in byte-range splits. A ``content`` value is at most
2 GiB and is parsed by the task that scans it; ``Settings.partitions`` then repartitions its packets before decoding.
In both cases, Python never loads a large file fully into memory, and emits packets in batches of a few megabytes.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright, substring
from pyspark.sql.types import StructType

from tapweave.functions import extend
from tapweave.functions.binary import literal
from tapweave.settings import DEFAULTS, Settings
from tapweave.sources import cells, formats, ranges
from tapweave.sources.folders import filter_capture_files
from tapweave.sources.formats import (
    FILE_HEADER_LEN,
    RECORD_HEADER_LEN,
    Packet,
    InvalidCaptureError,
)

_PACKET_BATCH_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 200
_PACKETS_PER_PART = 8192

_RECORD_SCHEMA = "idx bigint, ts_ns bigint, link_type int, orig_len bigint, frame binary, file_header binary, problem string"
_PACKET_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.binary())
_NO_PACKET = [(None, None, None, None)]

_AUDIT_SCHEMA = (
    "path string, format string, big_endian boolean, nanoseconds boolean, "
    "link_type int, num_packets bigint, bytes_left bigint"
)
_ARROW_AUDIT_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "format": pa.string(),
        "big_endian": pa.bool_(),
        "nanoseconds": pa.bool_(),
        "link_type": pa.int32(),
        "num_packets": pa.int64(),
        "bytes_left": pa.int64(),
    }
)


class _PacketBatch(NamedTuple):
    """Consecutive packets from one file, or the file's validation status if ``first_idx`` is None."""

    first_idx: int | None
    packets: list[Packet]
    file_header: bytes | None
    problem: str | None = None


def _batch_packets(packets: Iterator[Packet]) -> Iterator[list[Packet]]:
    """Group packets into batches of bounded size."""
    batch, remaining_bytes = [], _PACKET_BATCH_BYTES
    for packet in packets:
        batch.append(packet)
        remaining_bytes -= len(packet[3]) + _ROW_OVERHEAD_BYTES
        if remaining_bytes < 0:
            yield batch
            batch, remaining_bytes = [], _PACKET_BATCH_BYTES
    if batch:
        yield batch


def _read_validated_batches(
    stream, accepted: tuple[str, ...], raw: bool
) -> Iterator[list[Packet]]:
    """Validate the entire file before returning its packet batches. A file with multiple batches is read twice."""
    packets = formats.read_packets(stream, accepted, raw)
    buffered = list(islice(_batch_packets(packets), 1))
    if deque(packets, maxlen=1):
        return _batch_packets(formats.read_packets(stream, accepted, raw))
    return iter(buffered)


def _read_split(
    split: dict, accepted: tuple[str, ...], raw: bool
) -> Iterator[_PacketBatch]:
    """Read an entire file or one validated byte range. A file's first split also yields its validation status."""
    idx = split["first_idx"]
    problem = split["problem"]
    is_range = split["start"] is not None
    is_first_split = idx == 0
    try:
        if problem is None:
            with formats.open_file(split["source"]) as stream:
                file_header = stream.read(FILE_HEADER_LEN) if raw else None
                if is_range:
                    stream.seek(0)
                    header = formats.read_pcap_header(stream)
                    stream.seek(split["start"])
                    packet_batches = _batch_packets(
                        islice(
                            formats.read_pcap_records(stream, header, raw),
                            split["num_records"],
                        )
                    )
                else:
                    packet_batches = _read_validated_batches(stream, accepted, raw)
                for packets in packet_batches:
                    yield _PacketBatch(idx, packets, file_header)
                    idx += len(packets)
    except InvalidCaptureError as error:
        if idx or is_range:
            raise OSError(
                f"{split['source']} changed while it was being read"
            ) from error
        problem = str(error)
    if is_first_split or problem:
        yield _PacketBatch(None, _NO_PACKET, None if problem else file_header, problem)


def _to_record_batch(
    passthrough: pa.RecordBatch, packet_batches: list[tuple]
) -> pa.RecordBatch:
    """Convert packet batches to an Arrow record batch, repeating batch-level values for each packet."""
    row_indices, first_indices, packet_lists, file_headers, problems = zip(
        *packet_batches
    )
    counts = np.array([len(packets) for packets in packet_lists])
    batch_indices = np.repeat(np.arange(len(packet_batches)), counts)
    idx_offsets = np.array([first_idx or 0 for first_idx in first_indices]) - (
        counts.cumsum() - counts
    )
    is_status = np.array([first_idx is None for first_idx in first_indices])
    columns = [
        *passthrough.take(np.array(row_indices)[batch_indices]).columns,
        pa.array(
            idx_offsets[batch_indices] + np.arange(len(batch_indices)),
            mask=is_status[batch_indices],
        ),
        *map(pa.array, zip(*chain.from_iterable(packet_lists)), _PACKET_TYPES),
        pa.array(file_headers, pa.binary()).take(batch_indices),
        pa.array(problems, pa.string()).take(batch_indices),
    ]
    return pa.record_batch(
        columns,
        names=[
            *passthrough.schema.names,
            *(field.split()[0] for field in _RECORD_SCHEMA.split(",")),
        ],
    )


def _iter_splits(
    batches: Iterator[pa.RecordBatch], keep: list[str]
) -> Iterator[tuple[pa.RecordBatch, list[dict]]]:
    """Convert the output of ``_plan_splits`` to batches of the ``keep`` columns, each paired with one split per row."""
    for is_chunked, group in groupby(
        batches, lambda batch: cells.IS_LAST_CHUNK in batch.schema.names
    ):
        uri_batches = (
            (batch.drop_columns("source"), batch["source"].to_pylist())
            for batch in group
        )
        for batch, sources in (
            cells.reassemble_chunks(group) if is_chunked else uri_batches
        ):
            rows = batch.drop_columns(keep).to_pylist()
            yield batch.select(keep), [
                row | {"source": source} for row, source in zip(rows, sources)
            ]


def _parse_packets(
    batches: Iterator[pa.RecordBatch],
    keep: list[str],
    accepted: tuple[str, ...],
    raw: bool,
) -> Iterator[pa.RecordBatch]:
    for passthrough, splits in _iter_splits(batches, keep):
        packet_batches = []
        remaining_bytes = _PACKET_BATCH_BYTES
        for row_idx, split in enumerate(splits):
            for packet_batch in _read_split(split, accepted, raw):
                packet_batches.append((row_idx, *packet_batch))
                remaining_bytes -= sum(
                    [
                        len(packet[3] or b"") + _ROW_OVERHEAD_BYTES
                        for packet in packet_batch[1]
                    ]
                )
                if remaining_bytes < 0:
                    yield _to_record_batch(passthrough, packet_batches)
                    packet_batches = []
                    remaining_bytes = _PACKET_BATCH_BYTES
        if packet_batches:
            yield _to_record_batch(passthrough, packet_batches)


def _plan_splits(files: DataFrame, settings: Settings, keep: list[str]) -> DataFrame:
    """Return the ``keep`` columns followed by the columns that ``_read_split`` needs.

    Listed files are distributed across tasks, and ``content`` values are split into chunks.
    """
    files = filter_capture_files(files)
    if "problem" not in files.columns:
        files = extend(files, {"problem": "string(NULL)"})
    if "content" in files.columns:
        source_col = "content"
        splits_df = extend(files, ranges.NULL_RANGE_COLUMNS)
    else:
        source_col = "uri"
        splits_df = ranges.partition_files(files, settings.split_bytes)
    range_exprs = ("start", "coalesce(first_idx, 0) AS first_idx", "num_records")
    splits_df = splits_df.selectExpr(
        *keep, f"{source_col} AS source", "problem", *range_exprs
    )
    return cells.split_into_chunks(splits_df) if source_col == "content" else splits_df


def read_records(
    files: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    keep: Sequence[str] = (),
    raw: bool = False,
) -> DataFrame:
    """Parse the captures in ``files`` into one row per packet, plus one *status* row per file.

    A status row has a null ``idx`` and a ``problem``, which is null if the file is valid. An invalid file yields
    no packets, even if some are intact. Both kinds of row come from one read, so a job gets its result and
    its list of rejects without parsing twice. If ``files`` has a ``problem`` column, files where it is
    non-null are not read and report that value in their status row.

    Args:
        files: The files to read.
        settings: Supplies the accepted formats, the split size and the optional repartitioning.
        keep: Columns of ``files`` besides ``path`` to pass through to each row.
        raw: Also return ``file_header`` and ``record_header``, to rebuild pcap files byte for byte. The rows of
            each ``part`` of a file then stay contiguous, in file order.
    """
    passthrough_exprs = [
        "path",
        *keep,
        *(["coalesce(first_idx, 0) AS part"] if raw else []),
    ]
    splits_df = _plan_splits(files, settings, passthrough_exprs)
    passthrough_schema = splits_df.schema[: len(passthrough_exprs)]
    records_df = splits_df.mapInArrow(
        partial(
            _parse_packets,
            keep=passthrough_schema.names,
            accepted=("pcap",) if raw else settings.formats,
            raw=raw,
        ),
        StructType([*passthrough_schema, *StructType.fromDDL(_RECORD_SCHEMA)]),
    )
    if not raw:
        if settings.partitions:
            records_df = records_df.repartition(
                settings.partitions, "path", shiftright("idx", 8)
            )
        return records_df.drop("file_header")
    if settings.partitions:
        parts_df = records_df.withColumn(
            "part", expr(f"coalesce(idx div {_PACKETS_PER_PART}, 0)")
        )
        records_df = parts_df.repartition(
            settings.partitions, "path", "part"
        ).sortWithinPartitions("path", "part", "idx")
    return records_df.withColumns(
        {
            "record_header": substring("frame", 1, RECORD_HEADER_LEN),
            "frame": expr(f"substring(frame, {RECORD_HEADER_LEN + 1})"),
        }
    )


def _count_packets(
    batches: Iterator[pa.RecordBatch], keep: list[str], accepted: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    for passthrough, splits in _iter_splits(batches, keep):
        (num_packets, num_bytes), problems = np.zeros((2, len(splits)), np.int64), [
            None
        ] * len(splits)
        for row_idx, split in enumerate(splits):
            for packet_batch in _read_split(split, accepted, raw=False):
                problems[row_idx] = packet_batch.problem
                if packet_batch.first_idx is not None:
                    num_packets[row_idx] += len(packet_batch.packets)
                    num_bytes[row_idx] += sum(
                        [len(frame) for _, _, _, frame in packet_batch.packets]
                    )
        counts = {
            "problem": pa.array(problems, pa.string()),
            "num_packets": num_packets,
            "num_bytes": num_bytes,
        }
        yield pa.record_batch({**{name: passthrough[name] for name in keep}, **counts})


def count_records(
    files: DataFrame, settings: Settings = DEFAULTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each capture's ``problem``, ``num_packets`` and ``num_bytes`` without producing a row per packet."""
    keep = ["path", *keep]
    splits_df = _plan_splits(files, settings, keep)
    counts_schema = StructType.fromDDL(
        "problem string, num_packets bigint, num_bytes bigint"
    )
    counts_df = splits_df.mapInArrow(
        partial(_count_packets, keep=keep, accepted=settings.formats),
        StructType([*splits_df.schema[: len(keep)], *counts_schema]),
    )
    return counts_df.groupBy(*keep, "problem").agg(
        *(F.sum(name).alias(name) for name in ("num_packets", "num_bytes"))
    )


def filter_by_format(files: DataFrame, file_format: str) -> DataFrame:
    """Keep the files whose ``content`` starts with the magic bytes of ``file_format``: ``pcap``, ``pcapng`` or ``gzip``."""
    return files.filter(
        " OR ".join(
            f"startswith(content, {literal(magic)})"
            for magic in formats.MAGIC[file_format]
        )
    )


def _audit_file(last_piece: dict) -> dict:
    result = {"path": last_piece["path"], "format": "unreadable"}
    try:
        with formats.open_file(last_piece["source"]) as stream:
            result["format"] = formats.detect_format(stream.read(4))
            file_len = stream.seek(0, 2)
            stream.seek(0)
            header = formats.read_pcap_header(stream)
            start = last_piece["start"] or FILE_HEADER_LEN
            num_records, end = formats.skip_records(
                stream, header, start, file_len, file_len
            )
    except InvalidCaptureError:
        return result
    return {
        **result,
        "big_endian": header.byte_order == ">",
        "nanoseconds": header.fraction_ns == 1,
        "link_type": header.link_type,
        "num_packets": last_piece["first_idx"] + num_records,
        "bytes_left": file_len - end,
    }


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, splits in _iter_splits(batches, []):
        yield pa.RecordBatch.from_pylist(
            list(map(_audit_file, splits)), _ARROW_AUDIT_SCHEMA
        )


def audit_captures(files: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Report each capture's format and, for pcap, its variant, number of complete records and trailing bytes."""
    last_splits_df = _plan_splits(files, settings, ["path", "has_next"]).filter(
        "has_next IS NOT TRUE"
    )
    return last_splits_df.mapInArrow(_audit_batches, _AUDIT_SCHEMA).selectExpr(
        "path", "format", "bytes_left <=> 0 AS sound", *_ARROW_AUDIT_SCHEMA.names[2:]
    )
