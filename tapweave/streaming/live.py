"""Base classes for streaming jobs: checkpointing, merging micro-batches into tables, and reading the result."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapweave.jobs.pinning import pin_settings
from tapweave.operators.labels import Classes
from tapweave.settings import DEFAULTS, Settings
from tapweave.sinks.tables import BatchTable
from tapweave.sinks.upserts import Batch, MergeOnReadTable
from tapweave.storage import Location, scratch_scope
from tapweave.streaming.ledger import PacketLedger

log = logging.getLogger(__name__)


class LiveTable(ABC):
    """A result table stored under ``location`` and updated incrementally from a stream.

    Spark can replay the last micro-batch after a restart. Writes are idempotent because the tables skip batches
    they have already committed, so restarting with the same location neither loses nor duplicates rows.
    """

    # The table that ``_merge`` writes last. A batch committed here has been committed to all tables.
    _result: BatchTable | MergeOnReadTable
    _classes: Classes | None = None

    def __init__(
        self, spark: SparkSession, location: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.location = location
        self.settings = settings

    def _prepare(self, stream: DataFrame) -> DataFrame:
        """Reduce the stream to the rows and columns that ``_merge`` needs."""
        return stream

    @abstractmethod
    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the stored tables."""

    def _handle(self, batch_df: DataFrame, stream_batch_id: int) -> None:
        # Batch 0 is reserved for data loaded before the stream starts.
        batch_id = stream_batch_id + 1
        if not self._result.has(batch_id):
            with scratch_scope():
                self._merge(batch_df, batch_id)
            log.info("%s: batch %d is stored", self.location, batch_id)

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` if omitted."""
        checkpoint = Location(self.spark, f"{self.location}/checkpoint")
        if self._result.has(1) and not checkpoint.exists():
            raise FileNotFoundError(
                f"{checkpoint.uri} is gone, so new batches would be taken for stored ones"
            )
        pin_settings(self.spark, self.location, self.settings, self._classes)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self._prepare(stream)
            .writeStream.foreachBatch(self._handle)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", checkpoint.uri).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all currently available data and return the result."""
        self.start(stream).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        return self._result.read()


class LivePacketTable(LiveTable):
    """A live table over a packet feed that counts each packet exactly once, despite duplicate or late delivery."""

    def __init__(
        self, spark: SparkSession, location: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, location, settings)
        self._ledger = PacketLedger(spark, f"{location}/ledger")

    @abstractmethod
    def _merge_new(self, blocks: DataFrame, batch: Batch) -> None:
        """Merge deduplicated ``blocks``, whose ``packets`` column holds only the batch's previously unseen packets."""

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        with Batch.staged(
            batch_id, self._ledger.blocks_of(batch_df), self._ledger.keys
        ) as batch:
            self._merge_new(self._ledger.admit(batch), batch)
