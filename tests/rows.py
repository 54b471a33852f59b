"""Helpers for building small test inputs and reading job output."""

from __future__ import annotations

import csv
from datetime import datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapweave import schemas


def arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def capture_table(spark: SparkSession, contents: dict[str, bytes | None]) -> DataFrame:
    return table(
        spark,
        [(path, datetime(2025, 3, 3), content) for path, content in contents.items()],
        schemas.CAPTURES,
    )


def packet_table(
    spark: SparkSession, frames: list[bytes], path: str = "chat.pcap"
) -> DataFrame:
    """Build a packet DataFrame for a single Ethernet capture with one packet per second."""
    rows = [
        (path, idx, idx * 10**9, 1, len(frame), frame)
        for idx, frame in enumerate(frames)
    ]
    return table(spark, rows, schemas.PACKETS)


def write_folder(root: Path, contents: dict[str, bytes]) -> str:
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def read_folder(root: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def read_csv(path: Path | str) -> list[dict[str, str]]:
    with open(path, newline="", encoding="utf-8") as csv_file:
        return list(csv.DictReader(csv_file))


def read_rejection_reasons(path: Path | str) -> dict[str, str]:
    return {row["path"]: row["reason"] for row in read_csv(path)}
