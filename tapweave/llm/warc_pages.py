"""Write web pages to WARC archives with payload deduplication, and list the pages in those archives."""

from __future__ import annotations

import string
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from tapweave.joins import broadcast_if_small, find_duplicates_by_key
from tapweave.llm.tasks import FileFactory, write_partitions
from tapweave.llm.warc_format import format_headers, compress_gzip_member
from tapweave.llm.warc_source import OFFSETS_SUFFIX, read_warc
from tapweave.llm.words import split_batches_by_bytes
from tapweave.storage import Location, materialized

_PAGE_URN = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BYTES_PER_OFFSET = 1 << 20


def _build_record(page: dict, date: str) -> bytes:
    """Serialize a page as a WARC record. A revisit omits the payload but keeps the HTTP headers, including its length."""
    is_revisit = page["refers_to"] is not None
    record_id = (
        f"urn:sha256:{page['digest']}"
        if page["page_id"] is None
        else f"{_PAGE_URN}{page['page_id']}"
    )
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page["payload"]
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or record_id, safe=string.punctuation.replace("<=>", "=")
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{_PAGE_URN}{page['refers_to']}>" if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return format_headers("WARC/1.1", warc_headers) + block + b"\r\n\r\n"


def _write_archives(
    batches: Iterator[pa.RecordBatch],
    create: FileFactory,
    date: str,
    file_bytes: int,
    level: int,
) -> None:
    pages = (
        page
        for batch in split_batches_by_bytes(batches, "payload")
        for page in batch.to_pylist()
    )
    members = (compress_gzip_member(_build_record(page, date), level) for page in pages)
    for file_index, first_member in zip(count(), members):
        filename, offsets = (
            f"part-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc.gz",
            [0],
        )
        with create(filename) as archive:
            for member in chain([first_member], members):
                if archive.tell() >= offsets[-1] + _BYTES_PER_OFFSET:
                    offsets.append(archive.tell())
                archive.write(member)
                if archive.tell() >= file_bytes:
                    break
        with create(filename + OFFSETS_SUFFIX) as offsets_file:
            offsets_file.write("".join(f"{offset}\n" for offset in offsets).encode())


def write_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    fetched_at: datetime | None = None,
    file_bytes: int = 1 << 30,
    level: int = 3,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory of ``.warc.gz`` files.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest ID becomes a response record
    and the others become revisit records. Rows tied for the smallest ID are all responses. Only digests are shuffled
    to find duplicates. Null ``html`` is written as an empty payload, and a missing ``url`` defaults to the record ID.
    A row without ``page_id`` is always a response and is excluded from deduplication. Other columns are ignored, and
    empty input produces a directory with no archives.
    """
    Location(pages.sparkSession, output_dir).require_absent()
    payload_sql = "coalesce(binary(string(html)), x'') AS payload"
    records = pages.selectExpr(
        "bigint(page_id) AS page_id", "binary(string(url)) AS url", payload_sql
    )
    records = records.withColumn("digest", sha2("payload", 256))
    dedup_candidates = records.filter(
        f"page_id IS NOT NULL AND length(payload) >= {min_revisit_bytes}"
    )
    with materialized(dedup_candidates.select("page_id", "digest")) as digests:
        revisits = (
            find_duplicates_by_key(digests, "digest", "page_id")
            .filter("page_id != first")
            .distinct()
        )
        revisits = broadcast_if_small(revisits.withColumnRenamed("first", "refers_to"))
    date = f"{(fetched_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_fn = partial(_write_archives, date=date, file_bytes=file_bytes, level=level)
    write_partitions(
        records.join(revisits, ["page_id", "digest"], "left"), output_dir, write_fn
    )


def list_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read each page's ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.

    For responses, the length and SHA-256 are computed from the stored payload. For revisits, they come from the headers.
    """

    def page_id_sql(column: str) -> str:
        return f"if(startswith({column}, '{_PAGE_URN}'), bigint(substr({column}, {len(_PAGE_URN) + 1})), NULL)"

    columns = (
        "record_type",
        "record_id",
        "refers_to",
        "payload_digest",
        "http_headers",
        "payload",
    )
    return read_warc(
        spark, archive_dir, columns, where="record_type IN ('response', 'revisit')"
    ).selectExpr(
        f"{page_id_sql('record_id')} AS page_id",
        "if(record_type = 'response', length(payload), bigint(http_headers['content-length'])) AS payload_bytes",
        "if(record_type = 'response', sha2(payload, 256), substring_index(payload_digest, ':', -1)) AS payload_digest",
        "record_type",
        f"{page_id_sql('refers_to')} AS refers_to",
    )
