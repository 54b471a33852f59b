"""Tests that every exact query matches its brute-force reference on recorded, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tapweave.plans.catalog import all_queries
from tests.brute_force import captures, datasets, feeds, packets
from tests.compare import assert_same_rows

CASES = [
    pytest.param(query, getattr(reference_module, name), id=name)
    for name, query in all_queries().items()
    for reference_module in (captures, packets, feeds, datasets)
    if hasattr(reference_module, name)
]


@pytest.mark.parametrize(("query", "expected"), CASES)
def test_query_matches_brute_force(spark, recorded, odd, empty, query, expected):
    def check_query(tables):
        assert_same_rows(query(spark, tables.folder), expected(tables))

    with ThreadPoolExecutor() as pool:
        list(pool.map(check_query, [recorded, odd, empty]))
