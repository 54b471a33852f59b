"""Jobs over CSV exports of flow datasets, read as lines by ``sources.csv_exports.read_lines``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tapweave.jobs.rejects import fail_if_strict, report_rejects
from tapweave.operators import exports, reports
from tapweave.operators.flows import to_wide
from tapweave.settings import DEFAULTS, Settings
from tapweave.sinks.csv import write_csv
from tapweave.storage import Location, materialize

log = logging.getLogger(__name__)


def _quarantine_invalid_lines(
    validated_df: DataFrame, path: str, settings: Settings
) -> DataFrame:
    """Materialize validated lines and write those with a ``problem`` to ``path``, including their raw text."""
    id_cols = ["file_name", "line_no"]
    pruned_df = validated_df.withColumn("line", expr("if(problem IS NULL, NULL, line)"))
    materialized_df = materialize(pruned_df, "checked")
    report_rejects(
        fail_if_strict(materialized_df, settings, id_cols), path, [*id_cols, "line"]
    )
    return materialized_df.drop("line")


def validate_dataset(
    lines: DataFrame, quarantine_path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate every data line and write the invalid ones to the CSV file at ``quarantine_path``."""
    return _quarantine_invalid_lines(
        exports.validate_lines(lines, settings), quarantine_path, settings
    ).drop("problem")


def merge_datasets(
    lines: DataFrame, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge exports with any column order into one typed CSV file, and return the valid rows.

    Rejected data lines are listed in ``<output>.rejected.csv``.
    """
    Location(lines.sparkSession, output).require_absent()
    parsed_df = _quarantine_invalid_lines(
        exports.parse_flow_lines(lines, settings), f"{output}.rejected.csv", settings
    )
    valid_df = parsed_df.filter("problem IS NULL").drop("problem")
    write_csv(to_wide(valid_df, settings), output, settings.single_file)
    return valid_df


def log_tls_counts(lines: DataFrame) -> DataFrame:
    """Log and return an exported dataset's flow counts by TLS use and HTTP version."""
    counts_df = materialize(
        reports.tls_counts(exports.select_integers(lines, ["tls", "https", "http2"])),
        "tls-counts",
    )
    # Valid flags yield at most eight groups, but corrupt files can yield any number, so fetch one partition at a time.
    for row in counts_df.orderBy(
        desc("num_flows"), "tls", "https", "http2"
    ).toLocalIterator():
        log.info("tls=%s https=%s http2=%s: %d flows", *row)
    return counts_df
