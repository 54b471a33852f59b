"""Tests that Spark queries match their DuckDB SQL equivalents."""

from __future__ import annotations

import duckdb
import pytest

from tapweave.plans.catalog import find_query
from tapweave.plans.duckdb_sql import list_sql_queries, build_statement
from tapweave.sources.tables import TABLES, table_path
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_duckdb_sql(spark, recorded, name):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(table_path(recorded.folder, table)).create_view(table)
        expected = conn.sql(build_statement(name))
        result = find_query(name)(spark, recorded.folder)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())
