"""SparkSession setup for the CLI. The library itself works with any session and never modifies its configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    # Frames compress about 10x, so even a Parquet file of a few megabytes is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # A micro-batch can generate more classes than the default codegen cache holds, and the next batch reuses them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def start_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one with ``overrides`` applied on top of the recommended config."""
    config = {**RECOMMENDED_CONFIG, **(overrides or {})}
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName("tapweave").config(map=config).getOrCreate()
    )
