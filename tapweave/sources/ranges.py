"""Split large pcap files into byte ranges that can be read in parallel.

Pcap has no sync markers, so each split guesses its first record boundary and scans its record headers in
parallel with the other splits. A sequential pass then validates these candidates, starting from the file
header: a candidate is accepted only if it starts exactly where the previous range ended, and is otherwise
rescanned from the correct offset. The heuristic affects performance only, never correctness.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least

from tapweave.functions import extend
from tapweave.sources import formats
from tapweave.sources.formats import (
    FILE_HEADER_LEN,
    RECORD_HEADER_LEN,
    PcapHeader,
    InvalidCaptureError,
)

_OPEN_COST_BYTES = 64 << 10
_MAX_PLAUSIBLE_FRAME_BYTES = 1 << 18
_MIN_CONSECUTIVE_RECORDS = 4

NULL_RANGE_COLUMNS = {
    **dict.fromkeys(["start", "first_idx", "num_records"], "bigint(NULL)"),
    "has_next": "boolean(NULL)",
}

_CANDIDATE_SCHEMA = "uri string, num_bytes bigint, stop bigint, start bigint, num_records bigint, end bigint"
_CANDIDATE_ARROW_SCHEMA = pa.schema(
    {
        "uri": pa.string(),
        **dict.fromkeys(
            ["num_bytes", "stop", "start", "num_records", "end"], pa.int64()
        ),
    }
)
_RANGE_SCHEMA = "uri string, start bigint, first_idx bigint, num_records bigint, has_next boolean, damage string"
_RANGE_ARROW_SCHEMA = pa.schema(
    {
        "uri": pa.string(),
        **dict.fromkeys(["start", "first_idx", "num_records"], pa.int64()),
        "has_next": pa.bool_(),
        "damage": pa.string(),
    }
)


def _guess_record_start(
    stream: BinaryIO, header: PcapHeader, offset: int
) -> int | None:
    """Find the first position at or after ``offset`` that starts a run of plausible record headers."""
    stream.seek(offset)
    window = stream.read(2 * _MAX_PLAUSIBLE_FRAME_BYTES)
    unpack = struct.Struct(f"{header.byte_order}4x3I").unpack_from

    def is_plausible(pos: int) -> bool:
        for _ in range(_MIN_CONSECUTIVE_RECORDS):
            if pos + RECORD_HEADER_LEN > len(window):
                break
            fraction, cap_len, orig_len = unpack(window, pos)
            if (
                fraction * header.fraction_ns >= 10**9
                or not 0 < cap_len <= orig_len <= _MAX_PLAUSIBLE_FRAME_BYTES
            ):
                return False
            pos += RECORD_HEADER_LEN + cap_len
        return True

    return next(
        (
            offset + pos
            for pos in range(min(len(window), _MAX_PLAUSIBLE_FRAME_BYTES))
            if is_plausible(pos)
        ),
        None,
    )


def _find_candidate_range(split: dict) -> dict:
    try:
        with formats.open_file(split["uri"]) as stream:
            header = formats.read_pcap_header(stream)
            offset = split["offset"]
            start = (
                offset
                if offset == FILE_HEADER_LEN
                else _guess_record_start(stream, header, offset)
            )
            if start is None:
                return split
            num_records, end = formats.skip_records(
                stream, header, start, split["stop"], split["num_bytes"]
            )
    except InvalidCaptureError:
        return split
    return {**split, "start": start, "num_records": num_records, "end": end}


def _find_candidate_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [_find_candidate_range(split) for split in batch.to_pylist()],
            _CANDIDATE_ARROW_SCHEMA,
        )


def _build_contiguous_ranges(stream: BinaryIO, guesses: list[dict]) -> list[dict]:
    header = formats.read_pcap_header(stream)
    start, first_idx, ranges = FILE_HEADER_LEN, 0, []
    for candidate in guesses:
        if candidate["start"] == start:
            num_records = candidate["num_records"]
            end = candidate["end"]
        else:
            num_records, end = formats.skip_records(
                stream, header, start, candidate["stop"], candidate["num_bytes"]
            )
        if end < candidate["stop"]:
            return [
                {
                    "start": end,
                    "first_idx": first_idx + num_records,
                    "damage": "a record overruns the file",
                }
            ]
        if num_records:
            has_next = end < candidate["num_bytes"]
            ranges.append(
                {
                    "start": start,
                    "first_idx": first_idx,
                    "num_records": num_records,
                    "has_next": has_next,
                }
            )
        start, first_idx = end, first_idx + num_records
    return ranges


def _resolve_ranges(guesses: pa.Table) -> pa.Table:
    """Validate and correct one file's candidate ranges. A non-pcap file produces one row with null range columns."""
    uri = guesses["uri"][0].as_py()
    try:
        with formats.open_file(uri) as stream:
            ranges = _build_contiguous_ranges(
                stream, guesses.sort_by("stop").to_pylist()
            )
    except InvalidCaptureError:
        ranges = [{}]
    return pa.Table.from_pylist(
        [{"uri": uri, **byte_range} for byte_range in ranges], _RANGE_ARROW_SCHEMA
    )


def _measure(listing: DataFrame, split_bytes: int) -> tuple[int, int]:
    """Return the target task count for the listed files and the size of the largest file."""
    open_cost = min(_OPEN_COST_BYTES, split_bytes)
    total_cost, max_size = listing.agg(
        F.sum(col("num_bytes") + open_cost), F.max("num_bytes")
    ).first()
    return (
        max(
            listing.sparkSession.sparkContext.defaultParallelism,
            (total_cost or 0) // split_bytes,
        ),
        max_size or 0,
    )


def partition_files(listing: DataFrame, split_bytes: int) -> DataFrame:
    """Repartition files into tasks of about ``split_bytes`` each, splitting larger pcap files into one row per range.

    Adds the ``NULL_RANGE_COLUMNS`` columns and populates them for range rows. A large file found to be corrupt
    remains a single row, with ``start`` at the corrupt record and ``problem`` set. ``listing`` must have a
    ``problem`` column; rows where it is non-null are not split.
    """
    num_tasks, max_size = _measure(listing, split_bytes)
    if max_size <= FILE_HEADER_LEN + split_bytes:
        return extend(listing, NULL_RANGE_COLUMNS).repartition(num_tasks, "uri")
    ranges = (
        listing.filter(
            f"num_bytes > {FILE_HEADER_LEN + split_bytes} AND problem IS NULL"
        )
        .selectExpr(
            "uri",
            "num_bytes",
            f"explode(sequence({FILE_HEADER_LEN}, num_bytes - 1, {split_bytes})) AS offset",
        )
        .withColumn("stop", least(col("offset") + split_bytes, "num_bytes"))
        .repartition(num_tasks, "uri", "offset")
        .mapInArrow(_find_candidate_ranges, _CANDIDATE_SCHEMA)
        .groupBy("uri")
        .applyInArrow(_resolve_ranges, _RANGE_SCHEMA)
    )
    return (
        listing.join(ranges, "uri", "left")
        .withColumn("problem", coalesce("problem", "damage"))
        .drop("damage")
        .repartition(num_tasks, "uri", "start")
    )
