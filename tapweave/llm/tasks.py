"""Utilities for Python tasks: Arrow batch size limits, per-worker singletons and retry-safe file output."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tapweave.storage import Location, materialized, staging_folder, task_filesystem

T = TypeVar("T")

# Opens a new output file with the given name.
FileFactory = Callable[[str], pa.NativeFile]
PartitionWriter = Callable[[Iterator[pa.RecordBatch], FileFactory], None]

_STAGED_FILE_SCHEMA = "draft string, name string"

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_bytes(spark: SparkSession, num_bytes: int = 3 << 20) -> None:
    """Limit Arrow batches sent to Python workers to about ``num_bytes``, unless the session already sets a limit.

    By default a batch of texts takes tens of megabytes and is copied several times off-heap, where executor memory is
    limited. Rows are never split, so a large final row can push a batch over the limit.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, num_bytes)


class WorkerSingleton(Generic[T]):
    """Broadcasts a factory for an object, such as a matcher, that each worker builds lazily and reuses across tasks."""

    def __init__(self, spark: SparkSession, build: Callable[[], T]) -> None:
        self._slot = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> T:
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["build"])()
        return cache["built"]


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = task_filesystem(uri)
    return filesystem.open_input_file(path)


def _write_staged_files(
    batches: Iterator[pa.RecordBatch], write: PartitionWriter, staging_uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, staging_dir = task_filesystem(staging_uri)
    staged_files = []

    def create_file(name: str) -> pa.NativeFile:
        staged_files.append(
            {"draft": f"{staging_dir}/{uuid.uuid4().hex}", "name": name}
        )
        return filesystem.open_output_stream(
            staged_files[-1]["draft"], compression=None, buffer_size=1 << 20
        )

    write(batches, create_file)
    if staged_files:
        yield pa.RecordBatch.from_pylist(staged_files)


def _commit_staged_files(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, output_dir = task_filesystem(folder_uri)
    for batch in batches:
        for file in batch.to_pylist():
            if not filesystem.get_file_info(f"{output_dir}/{file['name']}").is_file:
                filesystem.move(file["draft"], f"{output_dir}/{file['name']}")
        yield batch


def write_partitions(df: DataFrame, output_dir: str, write: PartitionWriter) -> None:
    """Write each partition to a new directory with ``write(batches, create_file)``, then add a ``_SUCCESS`` marker.

    Each task attempt writes its own staging files. Only files from attempts that Spark commits are moved to the output
    directory, so a lost executor cannot cause duplicated or mixed output.
    """
    target = Location(df.sparkSession, output_dir)
    target.require_absent()
    with staging_folder(target.parent) as staging:
        staged = df.mapInArrow(
            partial(_write_staged_files, write=write, staging_uri=staging.uri),
            _STAGED_FILE_SCHEMA,
        )
        with materialized(staged) as committed:
            target.make_folder()
            committed.mapInArrow(
                partial(_commit_staged_files, folder_uri=target.uri),
                _STAGED_FILE_SCHEMA,
            ).count()
    (target / "_SUCCESS").create()
