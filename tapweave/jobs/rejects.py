"""Handle invalid input by reporting it with a reason, or by failing the job in strict mode."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from tapweave.settings import Settings
from tapweave.sinks.csv import write_csv
from tapweave.storage import Location, materialize

log = logging.getLogger(__name__)


def fail_if_strict(
    df: DataFrame,
    settings: Settings,
    id_cols: Sequence[str] = ("path",),
    unless: str = "false",
) -> DataFrame:
    """In strict mode, fail the job on the first row with a ``problem``, identifying it by ``id_cols``.

    Rows that match the SQL predicate ``unless`` are exempt.
    """
    if not settings.strict:
        return df
    message_expr = (
        f"concat_ws(': ', {', '.join(f'string({name})' for name in id_cols)}, problem)"
    )
    return df.filter(
        f"if(problem IS NULL OR {unless}, true, raise_error({message_expr}))"
    )


def write_rejects(
    rejects_df: DataFrame, path: str, log_message: str = "inputs were left out"
) -> None:
    """Write rejected rows to a CSV file, adding a numeric suffix to avoid overwriting an earlier run's report."""
    target_path, attempt = path, 1
    while Location(rejects_df.sparkSession, target_path).exists():
        attempt += 1
        target_path = f"{path.removesuffix('.csv')}.{attempt}.csv"
    observation = Observation()
    write_csv(
        rejects_df.observe(observation, count("*").alias("num_rejects")), target_path
    )
    if num_rejects := observation.get.get("num_rejects"):
        log.warning(
            "%d %s; they are listed in %s", num_rejects, log_message, target_path
        )


def report_rejects(
    df: DataFrame, path: str, columns: Sequence[str] = ("path",)
) -> None:
    """Write the rows that have a ``problem``, renaming that column to ``reason``."""
    write_rejects(
        df.filter("problem IS NOT NULL").selectExpr(*columns, "problem AS reason"), path
    )


def report_renamed_files(
    manifest_df: DataFrame, path: str, columns: Sequence[str] = ("path",)
) -> None:
    """Report the files that ``write_files`` renamed, with their actual name and the reason."""
    renamed_df = manifest_df.filter("renamed IS NOT NULL").selectExpr(
        *columns, "file_name", "renamed AS reason"
    )
    write_rejects(renamed_df, path, "files were written under another name")


def quarantine_invalid_rows(
    df: DataFrame,
    rejects_path: str,
    settings: Settings,
    output_paths: Sequence[str] = (),
) -> DataFrame:
    """Materialize ``df``, report the rows with a ``problem`` and return the valid rows.

    ``output_paths`` are the files that the job will write. If any exists, this fails before any work is done.
    """
    for output_path in output_paths:
        Location(df.sparkSession, output_path).require_absent()
    materialized_df = materialize(fail_if_strict(df, settings), "screened")
    report_rejects(materialized_df, rejects_path)
    return materialized_df.filter("problem IS NULL").drop("problem")
