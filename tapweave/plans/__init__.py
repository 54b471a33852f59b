"""Predefined queries over a directory of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job write its output to a new scratch directory under ``spark.checkpoint.dir``. To keep the
output, call the job directly or use the CLI.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tapweave.operators.labels import Classes
from tapweave.sources.tables import read_table


def read_classes(spark: SparkSession, data_dir: str) -> Classes:
    return Classes(read_table(spark, data_dir, "class_names"))
