"""A Python data source for WARC files, with filter pushdown.

A record is read in three steps: WARC headers, HTTP headers and payload. Pushed filters are evaluated after each of the
first two, and a step runs only if a filter or a requested column needs it. Unneeded payloads are skipped with a seek in
uncompressed files and in gzip members that declare their length. Other gzip members must be decompressed to find their
end, but the output is discarded without being decoded.
"""

from __future__ import annotations

import io
import operator
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapweave.llm.warc_format import (
    Block,
    decode_chunked_body,
    read_headers,
    read_records,
)
from tapweave.storage import Location, task_filesystem

# Suffix of an archive's optional sidecar index, which lists record start offsets, one per line.
OFFSETS_SUFFIX = ".offsets"

_WARC_COLUMNS = {
    "path": "string",
    "offset": "bigint",
    "record_type": "string",
    "record_id": "string",
    "target_uri": "string",
    "date": "string",
    "content_type": "string",
    "content_length": "bigint",
    "payload_digest": "string",
    "refers_to": "string",
    "headers": "map<string,string>",
}
_HTTP_COLUMNS = {
    "http_status": "int",
    "http_content_type": "string",
    "http_headers": "map<string,string>",
}
COLUMNS = _WARC_COLUMNS | _HTTP_COLUMNS | {"payload": "binary"}

_ARCHIVE_SUFFIXES = tuple(
    f".{file_type}{compression}"
    for file_type in ("warc", "wet", "wat")
    for compression in ("", ".gz")
)
_OPEN_COST = 1 << 16
_BATCH_BYTES, _ROW_BYTES = 4 << 20, 1024

_COMPARISON_OPERATORS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}
_NULL_SAFE_PREDICATES = {
    source.IsNull: lambda value, _: value is None,
    source.IsNotNull: lambda value, _: value is not None,
    source.EqualNullSafe: lambda value, predicate: value == predicate.value,
}


def _unwrap_not(predicate: source.Filter) -> source.Filter:
    return (
        _unwrap_not(predicate.child) if isinstance(predicate, source.Not) else predicate
    )


def _evaluate_filter(predicate: source.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where a comparison with null returns None."""
    if isinstance(predicate, source.Not):
        return {True: False, False: True, None: None}[
            _evaluate_filter(predicate.child, row)
        ]
    value = row[predicate.attribute[0]]
    if type(predicate) in _NULL_SAFE_PREDICATES:
        return _NULL_SAFE_PREDICATES[type(predicate)](value, predicate)
    return (
        None
        if value is None or predicate.value is None
        else _COMPARISON_OPERATORS[type(predicate)](value, predicate.value)
    )


def _strip_angle_brackets(uri: str | None) -> str | None:
    return uri[1:-1] if uri and uri[0] + uri[-1] == "<>" else uri


def _parse_warc_columns(headers: dict[str, str]) -> dict:
    return {
        "record_type": headers.get("warc-type"),
        "record_id": _strip_angle_brackets(headers.get("warc-record-id")),
        "target_uri": _strip_angle_brackets(headers.get("warc-target-uri")),
        "date": headers.get("warc-date"),
        "content_type": headers.get("content-type"),
        "content_length": int(headers["content-length"]),
        "payload_digest": headers.get("warc-payload-digest"),
        "refers_to": _strip_angle_brackets(headers.get("warc-refers-to")),
        "headers": headers,
    }


def _parse_http_columns(content_type: str | None, block: Block) -> dict:
    if not (content_type or "").lower().startswith("application/http"):
        return dict.fromkeys(_HTTP_COLUMNS)
    version, status, *_ = [*block.readline().split(), b"", b""]
    is_response = version.startswith(b"HTTP/") and status.isdigit() and len(status) == 3
    headers = read_headers(block)
    return dict(
        zip(
            _HTTP_COLUMNS,
            (
                int(status) if is_response else None,
                headers.get("content-type"),
                headers,
            ),
        )
    )


@dataclass
class _WarcPartition(source.InputPartition):
    ranges: list[tuple[str, int, int]]


def _get_split_offsets(
    filesystem: FileSystem, archive: FileInfo, min_split_bytes: int
) -> list[int]:
    """Select record offsets from the sidecar index that are at least ``min_split_bytes`` apart."""
    split_offsets = [0]
    with filesystem.open_input_file(archive.path + OFFSETS_SUFFIX) as offsets_file:
        for offset in map(int, offsets_file.read().split()):
            if split_offsets[-1] + min_split_bytes <= offset < archive.size:
                split_offsets.append(offset)
    return split_offsets


class WarcReader(source.DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]) -> None:
        self._schema = to_arrow_schema(schema)
        self._uri = options["path"]
        self._partition_bytes = int(options.get("partition_bytes", 128 << 20))
        self._min_partitions = int(options.get("min_partitions", 1))
        self._skip_damaged = options.get("skip_damaged", "false").lower() == "true"
        self._warc_filters, self._http_filters = [], []

    def pushFilters(self, filters: list[source.Filter]) -> Iterator[source.Filter]:
        """Push down supported filters on header columns, and yield the rest for Spark to evaluate."""
        for predicate in filters:
            inner = _unwrap_not(predicate)
            column = (
                ".".join(inner.attribute)
                if type(inner) in _COMPARISON_OPERATORS | _NULL_SAFE_PREDICATES
                else None
            )
            if column in _WARC_COLUMNS:
                self._warc_filters.append(predicate)
            elif column in _HTTP_COLUMNS:
                self._http_filters.append(predicate)
            else:
                yield predicate

    def partitions(self) -> list[_WarcPartition]:
        """Prune files using the ``path`` filters, split large files that have an offset index, and bin-pack small ones."""
        filesystem, root = task_filesystem(self._uri)
        root_entries = filesystem.get_file_info([root, root + OFFSETS_SUFFIX])
        entries = (
            root_entries
            if root_entries[0].is_file
            else filesystem.get_file_info(FileSelector(root, recursive=True))
        )
        files = {entry.path: entry for entry in entries if entry.is_file}
        path_filters = [
            predicate
            for predicate in self._warc_filters
            if _unwrap_not(predicate).attribute == ("path",)
        ]
        archives = [
            files[path]
            for path in sorted(files)
            if path == root or path.endswith(_ARCHIVE_SUFFIXES)
            if all(
                _evaluate_filter(predicate, {"path": path})
                for predicate in path_filters
            )
        ]
        target_bytes = min(
            self._partition_bytes,
            sum(file.size + _OPEN_COST for file in archives) // self._min_partitions
            + 1,
        )
        partitions = [_WarcPartition([])]
        current_bytes = 0
        for archive in archives:
            can_split = (
                archive.size > target_bytes and archive.path + OFFSETS_SUFFIX in files
            )
            for start, end in pairwise(
                [
                    *(
                        _get_split_offsets(filesystem, archive, target_bytes)
                        if can_split
                        else [0]
                    ),
                    archive.size,
                ]
            ):
                if current_bytes and current_bytes + end - start > target_bytes:
                    partitions.append(_WarcPartition([]))
                    current_bytes = 0
                partitions[-1].ranges.append((archive.path, start, end))
                current_bytes += end - start + _OPEN_COST
        return partitions

    def _rows(
        self, file: io.BufferedReader, path: str, start: int, end: int
    ) -> Iterator[dict]:
        needs_payload = "payload" in self._schema.names
        needs_http = (
            needs_payload
            or self._http_filters
            or _HTTP_COLUMNS.keys() & self._schema.names
        )
        for offset, headers, block in read_records(file, start, end):
            row = {"path": path, "offset": offset, **_parse_warc_columns(headers)}
            if not all(
                _evaluate_filter(predicate, row) for predicate in self._warc_filters
            ):
                continue
            if needs_http:
                row |= _parse_http_columns(row["content_type"], block)
                if not all(
                    _evaluate_filter(predicate, row) for predicate in self._http_filters
                ):
                    continue
            if needs_payload:
                body = block.read(block.unread)
                is_chunked = (
                    "chunked"
                    in (row["http_headers"] or {}).get("transfer-encoding", "").lower()
                )
                row["payload"] = decode_chunked_body(body) if is_chunked else body
            yield row

    def read(self, partition: _WarcPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = task_filesystem(self._uri)
        rows, batch_bytes = [], 0
        for path, start, end in partition.ranges:
            with io.BufferedReader(filesystem.open_input_file(path), 1 << 16) as file:
                try:
                    for row in self._rows(file, path, start, end):
                        rows.append(row)
                        if (
                            batch_bytes := batch_bytes
                            + len(row.get("payload", b""))
                            + _ROW_BYTES
                        ) >= _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, self._schema)
                            rows, batch_bytes = [], 0
                except (ValueError, zlib.error) as error:
                    if not self._skip_damaged:
                        raise ValueError(
                            f"{path} is damaged before byte {file.tell()}: {error}"
                        ) from error
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)


class WarcDataSource(source.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Column | str = "true",
    partition_bytes: int = 128 << 20,
    skip_damaged: bool = False,
) -> DataFrame:
    """Read ``columns`` of the records matching ``where`` from one archive or from all archives under a directory.

    Spark pushes predicates on header columns in ``where`` down to the reader. It does not support column pruning for
    Python data sources, so omit ``payload`` if it is not needed. This function enables
    ``spark.sql.python.filterPushdown.enabled`` on the session, since Spark rejects the source otherwise.

    Missing headers are null. The payload of an HTTP record is its body, with chunked transfer encoding decoded but
    otherwise unchanged. For any other record it is the whole block. Records are not deduplicated, and empty files and
    directories produce no rows. A corrupt record fails the job unless ``skip_damaged`` is set, in which case the rest
    of its file split is skipped.
    """
    location = Location(spark, path)
    location.require_present()
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    reader = spark.read.format("warc").schema(
        ", ".join(f"{name} {COLUMNS[name]}" for name in columns)
    )
    parallelism = spark.sparkContext.defaultParallelism
    records = reader.load(
        location.uri,
        partition_bytes=partition_bytes,
        min_partitions=parallelism,
        skip_damaged=skip_damaged,
    )
    # Spark 4.1 reuses one reader per load, so filters pushed by one downstream query would drop rows from the next.
    # The second filter is nondeterministic, which blocks any further pushdown.
    return records.where(where).where("spark_partition_id() >= 0")
