"""Build the flow dataset and its two standard reports from capture files. Each file is one flow.

Every job here lists invalid and unlabelled files in ``<output or prefix>.rejected.csv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tapweave.jobs.rejects import quarantine_invalid_rows
from tapweave.operators import reports
from tapweave.operators.flows import (
    check_flows,
    drop_short_flows,
    summarise_files,
    to_wide,
    with_sequences,
)
from tapweave.operators.labels import Classes, label_files
from tapweave.schemas import FLOW_FIELDS
from tapweave.settings import DEFAULTS, Settings
from tapweave.sinks.csv import write_csv
from tapweave.sources.captures import count_records

_CLASS_SUMMARY, _TLS_MIX = "-1.csv", "-2.csv"


def _summarise_labelled_files(
    files: DataFrame, classes: Classes, settings: Settings
) -> DataFrame:
    return summarise_files(label_files(files, classes), settings, keep=["label"])


def _filter_valid_flows(
    df: DataFrame, prefix: str, settings: Settings, *suffixes: str
) -> DataFrame:
    output_paths = [prefix + suffix for suffix in suffixes]
    return drop_short_flows(
        quarantine_invalid_rows(df, f"{prefix}.rejected.csv", settings, output_paths),
        settings,
    )


def _write_report(report_df: DataFrame, path: str) -> DataFrame:
    write_csv(report_df, path)
    return report_df


def write_flow_dataset(
    files: DataFrame, output: str, classes: Classes, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write one wide CSV row per valid, labelled file, excluding short flows, and return the flow rows."""
    features_df = with_sequences(
        _summarise_labelled_files(files, classes, settings), settings
    ).select("path", *FLOW_FIELDS, "problem")
    flows = _filter_valid_flows(features_df, output, settings, "")
    write_csv(
        to_wide(check_flows(flows, settings), settings), output, settings.single_file
    )
    return flows


def write_class_summary(
    files: DataFrame, prefix: str, classes: Classes, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write flow, byte and packet counts per class to ``<prefix>-1.csv`` and return them. Frames are not decoded."""
    counts_df = count_records(label_files(files, classes), settings, keep=["label"])
    flows = _filter_valid_flows(counts_df, prefix, settings, _CLASS_SUMMARY)
    return _write_report(reports.class_summary(flows, classes), prefix + _CLASS_SUMMARY)


def write_tls_mix(
    files: DataFrame, prefix: str, classes: Classes, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write flow, packet and byte counts by TLS use and HTTP version to ``<prefix>-2.csv`` and return them."""
    flows = _filter_valid_flows(
        _summarise_labelled_files(files, classes, settings).drop("head"),
        prefix,
        settings,
        _TLS_MIX,
    )
    return _write_report(reports.tls_mix(flows), prefix + _TLS_MIX)


def write_flow_reports(
    files: DataFrame, prefix: str, classes: Classes, settings: Settings = DEFAULTS
) -> None:
    """Write the class summary and TLS mix reports from a single scan of the files."""
    flows = _filter_valid_flows(
        _summarise_labelled_files(files, classes, settings).drop("head"),
        prefix,
        settings,
        _CLASS_SUMMARY,
        _TLS_MIX,
    )
    write_csv(reports.class_summary(flows, classes), prefix + _CLASS_SUMMARY)
    write_csv(reports.tls_mix(flows), prefix + _TLS_MIX)
