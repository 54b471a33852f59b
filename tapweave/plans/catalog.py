"""Look up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapweave.plans import captures, datasets, feeds, models, packets, streams

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    return {
        name: function
        for module in (captures, packets, feeds, datasets, streams, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def find_query(name: str) -> Query:
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name!r}; choose among {', '.join(sorted(queries))}"
        )
    return queries[name]
