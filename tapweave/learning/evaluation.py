"""Evaluate predictions against held-out labels."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, count_if, expr

log = logging.getLogger(__name__)


def _filter_held_out(predictions: DataFrame) -> DataFrame:
    return predictions.filter("held_out AND label IS NOT NULL").selectExpr(
        "*", "int(label <=> predicted) AS is_right"
    )


def compute_accuracy(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy on the labelled held-out rows, optionally grouped by the ``by`` columns."""
    return (
        _filter_held_out(predictions)
        .groupBy(*by)
        .agg(count("*").alias("num_tested"), avg("is_right").alias("accuracy"))
    )


def classification_report(predictions: DataFrame) -> DataFrame:
    """Compute held-out precision and recall per label. In the row with a null label, both are the overall accuracy."""
    return (
        _filter_held_out(predictions)
        .selectExpr(
            "is_right", "stack(2, label, true, predicted, false) AS (label, is_truth)"
        )
        .filter("label IS NOT NULL")
        .rollup("label")
        .agg(
            count_if("is_truth").alias("num_tested"),
            expr("avg(is_right) FILTER (WHERE NOT is_truth) AS precision"),
            expr("avg(is_right) FILTER (WHERE is_truth) AS recall"),
        )
    )


def log_report(title: str, report: DataFrame) -> None:
    """Log every row of a report, sorted by its first column, fetching one partition at a time."""
    for row in report.orderBy(report.columns[0]).toLocalIterator():
        log.info(
            "%s: %s",
            title,
            " ".join(f"{name}={value}" for name, value in row.asDict().items()),
        )
