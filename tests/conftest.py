from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame

from tapweave.operators.labels import Classes
from tapweave.session import start_session
from tests import wire
from tests.brute_force import Tables
from tests.odd_tables import make_tables, write_tables
from tests.rows import capture_table, write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            # Allow one retry so that failed tasks are rerun, as they would be on a cluster.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session's time zone, so the tests use one far from UTC.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def recorded() -> Tables:
    return Tables(f"{os.environ['TEST_DATA_DIR']}/sf0.01")


@pytest.fixture(scope="session")
def recorded_large() -> Tables:
    return Tables(f"{os.environ['TEST_DATA_DIR']}/sf0.1")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> Tables:
    return Tables(write_tables(tmp_path_factory.mktemp("odd"), make_tables(seed=7)))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Tables:
    return Tables(write_tables(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture(params=["recorded", "odd", "empty"])
def tables(request) -> Tables:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def classes(spark) -> Classes:
    return Classes.of(spark, ["chat", "mail"])


@pytest.fixture(scope="session")
def contents() -> dict[str, bytes]:
    """Return sample files covering each kind of job input. The traffic and corruption are synthetic."""
    return {
        "mail/a b%20+.pcap": wire.pcap(wire.conversation(40)),
        "deep/er/still/_chat": wire.pcap(
            wire.conversation(10), order=">", nanoseconds=True
        ),
        ".chat_tiny.PCAP": wire.pcap(wire.conversation(9)),
        "nameless.pcap": wire.pcap(wire.conversation(12)),
        "chat_cut.pcap": wire.pcap(wire.conversation(12))[:-1],
        "chat_notes.txt": b"not a capture",
    }


@pytest.fixture(scope="session")
def files(spark, contents) -> DataFrame:
    return capture_table(spark, contents)


@pytest.fixture(scope="session")
def folder(contents, tmp_path_factory) -> str:
    return write_folder(tmp_path_factory.mktemp("captures"), contents)
