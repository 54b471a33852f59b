"""WARC read and write tests. All records, including the corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import random
from itertools import accumulate

import pytest
from pyspark.sql.datasource import EqualTo, In, IsNull, Not, StringEndsWith
from pyspark.sql.types import StructType

from tapweave.llm import queries
from tapweave.llm.warc_format import compress_gzip_member
from tapweave.llm.warc_pages import list_pages, write_pages
from tapweave.llm.warc_source import WarcReader, read_warc
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text, table, with_clashing_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
HTTP_CONTENT_TYPE_HEADER = "Content-Type: application/http\r\n"


def record(
    record_type: str, record_id: str, block: bytes, extra_headers: str = ""
) -> bytes:
    header = f"WARC/1.0\r\nwarc-TYPE: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{extra_headers}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


NESTED_RECORD = record("response", "inner", b"not a record of the archive")
RECORDS = [
    record("warcinfo", "info", b"", "Note: folded\r\n\tline\r\nNote: again\r\n"),
    record(
        "request",
        "ask",
        b"GET / HTTP/1.1\r\nHost: example.org\r\n\r\n",
        HTTP_CONTENT_TYPE_HEADER,
    ),
    record(
        "response",
        "plain",
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>\r\n\r\n</p>",
        HTTP_CONTENT_TYPE_HEADER,
    ),
    record(
        "response",
        "chunks",
        b"HTTP/1.1 404 No\nTransfer-Encoding: chunked\n\n2\r\nab\r\n1;x\r\nc\r\n0\r\n",
        HTTP_CONTENT_TYPE_HEADER,
    ),
    record(
        "resource",
        "nest",
        NESTED_RECORD,
        "WARC-Target-URI: <http://example.org/a.warc>\r\n",
    ),
]
ARCHIVE_VARIANTS = {
    "plain.warc": b"".join(RECORDS),
    "members.warc.gz": b"".join(map(gzip.compress, RECORDS)),
    "sized.warc.gz": b"".join(
        compress_gzip_member(record_bytes, 1) for record_bytes in RECORDS
    ),
    "whole.warc.gz": gzip.compress(b"".join(RECORDS)),
}


@pytest.fixture(scope="module")
def archives(tmp_path_factory) -> str:
    archive_dir = tmp_path_factory.mktemp("archives")
    for name, content in {
        **ARCHIVE_VARIANTS,
        "empty.warc": b"",
        "notes.txt": b"no archive",
    }.items():
        (archive_dir / name).write_bytes(content)
    return str(archive_dir)


@pytest.fixture
def read_directly(spark):
    def read_record_ids(path, *filters, **options) -> list[list[str]]:
        reader = WarcReader(
            StructType.fromDDL("record_id string, payload binary"),
            {"path": f"file:{path}", **options},
        )
        assert list(reader.pushFilters(list(filters))) == []
        partition_batches = map(reader.read, reader.partitions())
        return [
            [
                record_id
                for batch in batches
                for record_id in batch["record_id"].to_pylist()
            ]
            for batches in partition_batches
        ]

    return read_record_ids


def test_all_compression_layouts_yield_same_records(spark, archives):
    columns = (
        "record_type",
        "record_id",
        "target_uri",
        "headers['note']",
        "http_status",
        "payload",
    )
    expected = [
        ("warcinfo", "info", None, "folded line, again", None, b""),
        ("request", "ask", None, None, None, b""),
        ("response", "plain", None, None, 200, b"<p>\r\n\r\n</p>"),
        ("response", "chunks", None, None, 404, b"abc"),
        ("resource", "nest", "http://example.org/a.warc", None, None, NESTED_RECORD),
    ]
    assert_same_rows(
        read_warc(spark, archives).selectExpr(*columns),
        expected * len(ARCHIVE_VARIANTS),
    )


def test_dataframe_can_be_reused_with_different_filters(spark, archives):
    records_df = read_warc(spark, f"{archives}/plain.warc")
    responses_df, requests_df = (
        records_df.filter(f"record_type = '{record_type}'")
        for record_type in ("response", "request")
    )
    assert responses_df.filter("http_status < 400 AND length(payload) > 0").count() == 1
    assert records_df.count() == len(RECORDS)
    assert responses_df.union(requests_df).count() == 3
    pushdown_df = read_warc(
        spark,
        archives,
        where="http_status < 400 AND length(payload) > 0 AND path LIKE '%.gz'",
    )
    assert [row.record_id for row in pushdown_df.collect()] == ["plain"] * 3


def test_pushed_filters_follow_sql_null_semantics(archives, read_directly):
    path = f"{archives}/sized.warc.gz"
    status_column = ("http_status",)
    assert read_directly(path, Not(EqualTo(status_column, 200))) == [["chunks"]]
    assert read_directly(path, Not(In(status_column, (200, None)))) == [[]]
    assert read_directly(
        path, IsNull(status_column), In(("record_type",), ("request", "response"))
    ) == [["ask"]]


def test_filtered_out_payload_is_not_decompressed(tmp_path, read_directly):
    member = bytearray(
        compress_gzip_member(
            record("resource", "damaged", generate_text(1, 20_000).encode()), 1
        )
    )
    member[-5000:-4000] = bytes(1000)
    (tmp_path / "a.warc.gz").write_bytes(member + compress_gzip_member(RECORDS[2], 1))
    assert read_directly(tmp_path, EqualTo(("record_type",), "response")) == [["plain"]]
    with pytest.raises(ValueError, match="a.warc.gz is damaged"):
        read_directly(tmp_path)


@pytest.mark.parametrize("name", ["plain.warc", "members.warc.gz", "sized.warc.gz"])
def test_truncated_file_raises_or_returns_only_complete_records(
    tmp_path, read_directly, name
):
    (tmp_path / name).write_bytes(ARCHIVE_VARIANTS[name][:-30])
    assert read_directly(tmp_path, skip_damaged="true") == [
        ["info", "ask", "plain", "chunks"]
    ]
    with pytest.raises(ValueError, match="ends within"):
        read_directly(tmp_path)


def test_partitioning_splits_large_files_combines_small_files_and_prunes_by_path(
    tmp_path, archives, read_directly
):
    (tmp_path / "a.warc").write_bytes(ARCHIVE_VARIANTS["plain.warc"])
    (tmp_path / "a.warc.offsets").write_text(
        "\n".join(map(str, accumulate(map(len, RECORDS), initial=0)))
    )
    assert read_directly(tmp_path, partition_bytes="1") == [
        ["info"],
        ["ask"],
        ["plain"],
        ["chunks"],
        ["nest"],
    ]
    assert list(map(len, read_directly(archives))) == [20]
    assert list(
        map(
            len,
            read_directly(
                archives, StringEndsWith(("path",), ".gz"), partition_bytes="1"
            ),
        )
    ) == [5, 5, 5]


def test_edge_case_pages_round_trip_and_duplicate_payloads_become_revisit_records(
    spark, tmp_path, no_broadcasts
):
    large_html = "é" * 50
    small_html = "x" * 99
    huge_html = random.Random(1).randbytes(1_500_000).hex()
    pages = [
        (5, large_html, None),
        (5, large_html, None),
        (None, large_html, None),
        *((page_id, large_html, 5) for page_id in (6, 6, *range(20, 90))),
    ]
    pages += [
        (1, small_html, None),
        (2, small_html, None),
        (3, None, None),
        (4, "", None),
        (-7, NESTED_RECORD.decode(), None),
    ]
    pages += [
        (8, huge_html, None),
        (9, huge_html, 8),
        (10, huge_html[1:], None),
        (11, huge_html[2:], None),
    ]
    urls = [
        None,
        "http://example.org/a b\r\nWARC-Type: forged",
        "http://example.org/ü?q=%20",
    ]
    rows = [(page_id, urls[i % 3], html) for i, (page_id, html, _) in enumerate(pages)]
    write_pages(
        with_clashing_columns(table(spark, rows, PAGE_SCHEMA)),
        f"{tmp_path}/out",
        file_bytes=3 << 20,
    )
    payloads = [
        (page_id, (html or "").encode(), original_id)
        for page_id, html, original_id in pages
    ]
    assert_same_rows(
        list_pages(spark, f"{tmp_path}/out"),
        [
            (
                page_id,
                len(data),
                hashlib.sha256(data).hexdigest(),
                "revisit" if original_id else "response",
                original_id,
            )
            for page_id, data, original_id in payloads
        ],
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/*.warc.gz")
    )
    assert (
        decompressed.count(large_html.encode()) == 3
        and b"\nWARC-Type: forged" not in decompressed
    )
    assert b"WARC-Target-URI: http://example.org/%C3%BC?q=%20\r\n" in decompressed


def test_empty_input_writes_archive_without_records(spark, tmp_path):
    write_pages(table(spark, [], PAGE_SCHEMA), f"{tmp_path}/out")
    assert list_pages(spark, f"{tmp_path}/out").collect() == []


def test_query_matches_reference_sql_and_pushes_down_filter(
    spark, data_dir, database, capsys
):
    pages_df = queries.archived_pages(spark, data_dir)
    assert_same_rows(pages_df, database.sql(queries.ARCHIVED_PAGES_SQL).fetchall())
    pages_df.explain()
    [post_scan_filter] = [
        line for line in capsys.readouterr().out.splitlines() if " Filter " in line
    ]
    assert "record_type" not in post_scan_filter
