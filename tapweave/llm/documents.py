"""Shared helpers for document operators: select the input columns and join findings back to the documents."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, zip_with

from tapweave.joins import broadcast_if_small


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so that other columns cannot collide with intermediate column names."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")


def text_version_hash() -> Column:
    """Return a short hash of ``text`` that distinguishes rows with a duplicate or null ``doc_id``."""
    return F.hash(col("text").cast("string"))


def join_findings(docs: DataFrame, findings: DataFrame) -> tuple[DataFrame, Column]:
    """Left-join findings onto documents as a uniquely named column. Return the joined DataFrame and that column.

    ``findings`` has one row per ``doc_id`` and ``version``, and a ``found`` column. Unmatched documents get null. The
    documents are shuffled only if the measured size of the findings is too large to broadcast.
    """
    doc_id, version, found = (
        f"{name}_{uuid.uuid4().hex}" for name in ("doc_id", "version", "found")
    )
    renamed = broadcast_if_small(findings.select("doc_id", "version", "found")).toDF(
        doc_id, version, found
    )
    join_condition = col("doc_id").eqNullSafe(col(doc_id)) & (
        text_version_hash() == col(version)
    )
    return docs.join(renamed, join_condition, "left").drop(doc_id, version), col(found)


def merge_spans(starts: str, ends: str) -> str:
    """Return SQL that merges half-open intervals, given as sorted starts and ends, into sorted (start, end) structs."""
    merged_starts = (
        f"filter({starts}, (start, i) -> i = 0 OR start > get({ends}, i - 1))"
    )
    merged_ends = f"filter({ends}, (stop, i) -> i = size({ends}) - 1 OR stop < get({starts}, i + 1))"
    return f"zip_with({merged_starts}, {merged_ends}, (start, stop) -> named_struct('start', start, 'end', stop))"


def map_span_gaps(
    spans: Column, length: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of ``func(1-based position, length)`` for each gap before, between and after the sorted spans."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length))
    return zip_with(starts, ends, lambda start, end: func(start + 1, end - start))
