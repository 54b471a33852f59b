"""Fault injection helpers that fail after output is written but before it is committed."""

from __future__ import annotations

from itertools import count
from unittest import mock

from pyspark import TaskContext
from pyspark.sql import DataFrame

from tapweave.storage import Location


class Stopped(Exception):
    """A stop that is made up for a test."""


def fail_before_commit(number: int):
    """Return a context manager that fails the given commit number (1-based, counted across all tables)."""
    commit_counter = count(1)
    original_create = Location.create

    def create_or_fail(location: Location, *content: bytes) -> None:
        if "/commits/" in location.uri and next(commit_counter) == number:
            raise Stopped
        original_create(location, *content)

    return mock.patch.object(Location, "create", create_or_fail)


def fail_first_task_attempts(df: DataFrame) -> DataFrame:
    """Fail the first attempt of every task after it has emitted all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a loss that is made up for a test")

    return df.mapInArrow(yield_then_fail, df.schema)
