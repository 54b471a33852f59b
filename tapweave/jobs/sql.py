"""Run user-supplied SQL against a capture folder and a stored flow dataset."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import AtomicType, BinaryType

from tapweave.jobs.rejects import fail_if_strict
from tapweave.operators.decode import decode
from tapweave.operators.flows import (
    drop_short_flows,
    summarise_files,
    to_wide,
    with_sequences,
)
from tapweave.operators.labels import Classes, label_files
from tapweave.operators.relevance import keep_relevant
from tapweave.operators.reports import register_views
from tapweave.settings import DEFAULTS, Settings
from tapweave.sinks.csv import write_csv
from tapweave.sources.captures import read_records
from tapweave.storage import Location, materialize

# Temp views are shared by all threads of a session, so resolve each statement before another job can replace them.
_VIEW_REGISTRATION_LOCK = threading.Lock()


def register_all_views(
    files: DataFrame,
    dataset: DataFrame,
    classes: Classes,
    settings: Settings = DEFAULTS,
) -> None:
    """Register four temporary views. No data is read until a statement queries one.

    ``flows`` has one wide row per valid, labelled file, excluding short flows. ``psizes`` has the ``size`` of each
    relevant packet in the valid files. ``names`` is the class list, and ``dataset`` is the stored dataset.
    """
    summaries_df = fail_if_strict(
        summarise_files(label_files(files, classes), settings, keep=["label"]), settings
    )
    flows = with_sequences(
        drop_short_flows(summaries_df.filter("problem IS NULL"), settings), settings
    )
    register_views(to_wide(flows, settings), classes)
    packets = decode(fail_if_strict(read_records(files, settings), settings), settings)
    keep_relevant(packets, settings).select("size").createOrReplaceTempView("psizes")
    dataset.createOrReplaceTempView("dataset")


def write_sql_report(
    files: DataFrame,
    dataset: DataFrame,
    statement: str,
    output: str,
    classes: Classes,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run a statement once against the views, write the result in query order to one CSV file and return it."""
    Location(files.sparkSession, output).require_absent()
    with _VIEW_REGISTRATION_LOCK:
        register_all_views(files, dataset, classes, settings)
        result_df = files.sparkSession.sql(statement)
    # The result may have duplicate column names, which Parquet rejects, and types that must be cast to string for CSV.
    renamed_df = result_df.toDF(*(f"column_{i}" for i in range(len(result_df.columns))))
    materialized_df = materialize(
        renamed_df.withColumn("place", monotonically_increasing_id()), "answer"
    )
    csv_compatible = [
        isinstance(field.dataType, AtomicType) and field.dataType != BinaryType()
        for field in result_df.schema
    ]
    select_exprs = (
        name if is_compatible else f"string({name})"
        for name, is_compatible in zip(renamed_df.columns, csv_compatible)
    )
    write_csv(
        materialized_df.orderBy("place").selectExpr(*select_exprs),
        output,
        header=result_df.columns,
    )
    return materialized_df.drop("place").toDF(*result_df.columns)
