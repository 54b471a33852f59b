"""Parse capture files once into a packet table that every packet operator can read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tapweave import schemas
from tapweave.jobs.resumable import ResumableTable
from tapweave.sources.captures import read_records


class PacketTable(ResumableTable):
    """A table with one row per packet of every valid file, including the frame. Invalid files are quarantined."""

    schema = schemas.PACKETS

    def _rows_and_verdicts(self, files: DataFrame) -> DataFrame:
        return read_records(files, self.settings)
