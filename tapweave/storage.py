"""Shared file system utilities: scratch space, staging folders and small metadata operations."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class Location:
    """A file or folder on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self.fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self.fs.makeQualified(hadoop_path)
        self.uri: str = self.path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.path.getParent().toString())

    def exists(self) -> bool:
        return self.fs.exists(self.path)

    def is_folder(self) -> bool:
        return self.exists() and self.fs.getFileStatus(self.path).isDirectory()

    def make_folder(self) -> None:
        self.fs.mkdirs(self.path)

    def names(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it does not exist."""
        return (
            [entry.getPath().getName() for entry in self.fs.listStatus(self.path)]
            if self.exists()
            else []
        )

    def num_bytes(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self.fs.getContentSummary(self.path).getLength()

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each entry in this folder, keyed by name."""
        return {
            entry.getPath().getName(): entry.getLen()
            for entry in self.fs.listStatus(self.path)
        }

    def create(self, content: bytes = b"") -> None:
        """Create a small file, failing if it already exists."""
        stream = self.fs.create(self.path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read(self) -> bytes:
        """Read a small file."""
        stream = self.fs.open(self.path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename this file or folder to ``target``, which must not exist."""
        target.require_absent()
        if not self.fs.rename(self.path, target.path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def require_present(self) -> None:
        if not self.exists():
            raise FileNotFoundError(f"{self.uri} does not exist")

    def require_absent(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self.uri} already exists")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tapweave-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts as long as its scope or the application."""
    folder = Location(
        spark, f"{_get_checkpoint_dir(spark)}/tapweave-{purpose}-{uuid.uuid4().hex}"
    )
    folder.make_folder()
    if scope := _SCOPE.get():
        scope.callback(folder.fs.delete, folder.path, True)
    else:
        folder.fs.deleteOnExit(folder.path)
    return folder.uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created within the context."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


@contextmanager
def staging_folder(parent: Location) -> Iterator[Location]:
    """Create a hidden folder for uncommitted output and delete only that folder on exit."""
    folder = parent / f".staging-{uuid.uuid4().hex}"
    folder.make_folder()
    try:
        yield folder
    finally:
        folder.fs.delete(folder.path, True)


def temporary_scratch_folder(spark: SparkSession) -> AbstractContextManager[Location]:
    """Like ``scratch_folder``, but delete the folder when the context exits."""
    return staging_folder(Location(spark, _get_checkpoint_dir(spark)))


def write_and_reload(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write rows as a new Parquet table and read them back."""
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back, so they are computed only once.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    return write_and_reload(rows, f"{scratch_folder(rows.sparkSession, purpose)}/rows")


def materialize_by(rows: DataFrame, purpose: str, *partition_cols: str) -> DataFrame:
    """Like ``materialize``, but partition by the low-cardinality ``partition_cols`` to enable partition pruning."""
    path = f"{scratch_folder(rows.sparkSession, purpose)}/rows"
    rows.write.partitionBy(*partition_cols).parquet(path)
    # Columns are read back as nullable. A join would then add a null filter to one branch, preventing shuffle reuse.
    not_null_filter = " AND ".join(
        f"`{field.name}` IS NOT NULL" for field in rows.schema if not field.nullable
    )
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .filter(not_null_filter or "true")
    )


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it creates."""
    folder = scratch_folder(spark, purpose)
    with scratch_scope():
        return write_and_reload(compute(), f"{folder}/rows")


@contextmanager
def materialized(
    rows: DataFrame, compression: str | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the context exits."""
    with temporary_scratch_folder(rows.sparkSession) as folder:
        yield write_and_reload(rows, f"{folder.uri}/rows", compression)


def repartition_to_cores(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a materialized table across all cores if it has fewer files than cores. Use before costly row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *partition_cols)
        if len(df.inputFiles()) < num_cores
        else df
    )


def task_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a ``Location.uri`` with PyArrow inside a Python task, where the Hadoop client is unavailable."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups()
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    filesystem, root = pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"
    )
    return filesystem, root.rstrip("/") + path
