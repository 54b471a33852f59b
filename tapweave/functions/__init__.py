"""Spark SQL expression builders for binary data, frames, TLS hellos and paths.

The builders take and return SQL strings, so expressions can be nested freely and sent to the JVM in a single
call. Pass them to ``extend``, ``selectExpr`` or ``pyspark.sql.functions.expr``. Offsets are zero-based.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def extend(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add new columns from a mapping of column names to SQL expressions."""
    return df.selectExpr("*", *(f"{expr} AS {name}" for name, expr in columns.items()))


def optimizer_barrier(columns: Mapping[str, str]) -> str:
    """Select columns through a single-row generator so Spark cannot collapse them into adjacent operators.

    This blocks predicate pushdown, and codegen emits a separate method for the generator. The JVM optimises small
    methods sooner, and never JIT-compiles methods larger than 8000 bytes.
    """
    return f"inline(array(struct({', '.join(columns.values())}))) AS ({', '.join(columns)})"
