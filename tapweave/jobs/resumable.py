"""Tables that load capture files incrementally and can resume after an interruption."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapweave.jobs.pinning import pin_settings
from tapweave.jobs.rejects import fail_if_strict
from tapweave.joins import broadcast_if_small
from tapweave.operators.labels import Classes
from tapweave.settings import DEFAULTS, Settings
from tapweave.sinks.tables import BatchTable

log = logging.getLogger(__name__)

_TASKS_PER_CORE_AND_WAVE = 16


class ResumableTable(ABC):
    """A table whose rows are committed together with a status record for each source file.

    The status records act as a checkpoint, so a restart, or a later run over a folder with new files,
    reads only unprocessed files and writes no duplicate rows.
    """

    schema: str
    _classes: Classes | None = None

    def __init__(
        self, spark: SparkSession, location: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.location = location
        self.settings = settings
        self._table = BatchTable(spark, location, self.schema)

    @abstractmethod
    def _rows_and_verdicts(self, files: DataFrame) -> DataFrame:
        """Return rows with the table's columns plus ``problem``. Each file's status record has a null ``idx``."""

    def _num_waves(self, files: DataFrame) -> int:
        if "num_bytes" not in files.columns:
            return 1
        bytes_per_batch = (
            _TASKS_PER_CORE_AND_WAVE
            * self.spark.sparkContext.defaultParallelism
            * self.settings.split_bytes
        )
        return 1 + (files.agg(F.sum("num_bytes")).first()[0] or 0) // bytes_per_batch

    def add(self, files: DataFrame, waves: int | None = None) -> None:
        """Ingest the files that have not been processed yet.

        Files are committed in ``waves`` batches, so an interruption loses at most one batch. By default, a directory
        listing is split into batches of a few minutes each. A table of files is loaded in a single batch, because
        every batch would have to rescan it.
        """
        pin_settings(self.spark, self.location, self.settings, self._classes)
        batch_id = self._table.next_batch_id()
        if batch_id:
            processed_df = (
                self._stored_paths()
                if self.settings.retry_rejected
                else self.verdicts().select("path")
            )
            files = files.join(broadcast_if_small(processed_df), "path", "left_anti")
        waves = waves or self._num_waves(files)
        for batch_offset in range(waves):
            batch_files_df = (
                files.filter(f"pmod(xxhash64(path), {waves}) = {batch_offset}")
                if waves > 1
                else files
            )
            batch_df = fail_if_strict(
                self._rows_and_verdicts(batch_files_df), self.settings
            )
            self._table.append(batch_id + batch_offset, batch_df, aside="idx IS NULL")
            log.info(
                "%s: wave %d of %d is stored", self.location, batch_offset + 1, waves
            )

    def read(self) -> DataFrame:
        return self._table.read()

    def verdicts(self) -> DataFrame:
        """Return one status record per attempt to read a file, with a null ``problem`` on success."""
        return self._table.read_aside("path string, problem string")

    def _stored_paths(self) -> DataFrame:
        return self.verdicts().filter("problem IS NULL").select("path")

    def rejected(self) -> DataFrame:
        """Return the files that are still quarantined, with their ``reason``."""
        quarantined_df = (
            self.verdicts()
            .filter("problem IS NOT NULL")
            .join(self._stored_paths(), "path", "left_anti")
        )
        return quarantined_df.withColumnRenamed("problem", "reason").distinct()
