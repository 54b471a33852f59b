"""Samples, size histograms and traffic windows over a live packet feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from tapweave.functions import times
from tapweave.operators.decode import decode
from tapweave.operators.labels import Classes
from tapweave.operators.relevance import keep_relevant
from tapweave.operators.samples import align, with_vector
from tapweave.settings import DEFAULTS, Settings
from tapweave.sinks.tables import BatchTable
from tapweave.sinks.upserts import DAY, Batch, KeyedTable, TotalsTable
from tapweave.streaming.ledger import explode_packet_blocks
from tapweave.streaming.live import LivePacketTable

# Each task writes labelled and unlabelled rows to separate files. Spark falls back to sorting the rows unless the
# concurrent writer limit exceeds those two files.
_MAX_OPEN_FILES = 3


class LiveSamples(LivePacketTable):
    """The masked vector and label of every relevant packet, each stored exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        classes: Classes,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, location, settings)
        self._classes = classes
        self._result = BatchTable(
            spark,
            f"{location}/samples",
            "path string, idx bigint, label bigint, vector binary",
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        relevant_packets = keep_relevant(decode(stream, self.settings), self.settings)
        return align(relevant_packets, self.settings, keep=["ts_ns"]).drop("full_len")

    def _merge_new(self, blocks: DataFrame, batch: Batch) -> None:
        samples = with_vector(
            explode_packet_blocks(self._classes.label(blocks)), self.settings
        )
        output_df = samples.selectExpr(
            "path", "idx", "label", "if(label IS NULL, NULL, vector) AS vector"
        )
        # A streaming query runs in a cloned session, so this does not affect the caller's configuration.
        output_df.sparkSession.conf.set(
            "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
        )
        self._result.append(batch.id, output_df, aside="label IS NULL")
        self._result.compact(batch.id)

    def unlabelled_paths(self) -> DataFrame:
        """Return the paths that match no class, with the number of packets excluded for each."""
        return (
            self._result.read_aside("path string")
            .groupBy("path")
            .agg(count("*").alias("num_packets"))
        )


class LiveSizeHistogram(LivePacketTable):
    """The number of relevant packets per label and size."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        classes: Classes,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, location, settings)
        self._classes = classes
        schema = "label bigint, size bigint, cnt bigint"
        self._result = TotalsTable(
            spark, f"{location}/histogram", schema, ["label", "size"]
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return keep_relevant(decode(stream, self.settings), self.settings).select(
            "path", "idx", "ts_ns", "size"
        )

    def _merge_new(self, blocks: DataFrame, batch: Batch) -> None:
        packets = explode_packet_blocks(self._classes.label(blocks))
        self._result.adjust(batch.id, packets.selectExpr("label", "size", "1L AS cnt"))


class LiveTraffic(LivePacketTable):
    """Packet, byte and active flow counts per label and event-time window. Late packets update their window.

    A second table tracks the distinct flows in each window so that flow counts are exact.
    """

    _WINDOW = (DAY, "window_start")
    _SUMS = ("num_packets", "tls_packets", "num_bytes", "num_flows")

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        classes: Classes,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, location, settings)
        self._classes = classes
        window_ddl = f"{DAY} int, window_start bigint"
        sums_ddl = ", ".join(f"{name} bigint" for name in self._SUMS)
        self._active = KeyedTable(
            spark,
            f"{location}/active",
            f"{window_ddl}, path string",
            [*self._WINDOW, "path"],
        )
        self._result = KeyedTable(
            spark,
            f"{location}/windows",
            f"{window_ddl}, label bigint, {sums_ddl}",
            [*self._WINDOW, "label"],
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return decode(stream, self.settings).select(
            "path", "idx", "ts_ns", "frame_len", "has_tls"
        )

    def _per_flow_and_window(self, blocks: DataFrame) -> DataFrame:
        window_start = expr(times.period_start(self.settings.window_seconds)).alias(
            "window_start"
        )
        totals = (
            explode_packet_blocks(blocks)
            .groupBy(window_start, "path")
            .agg(
                count("*").alias("num_packets"),
                count_if("has_tls").alias("tls_packets"),
                F.sum("frame_len").alias("num_bytes"),
            )
        )
        day = times.floor_div("window_start", times.DAY_SECONDS)
        return self._classes.label(
            totals.selectExpr("*", "1L AS num_flows", f"int({day}) AS {DAY}")
        )

    def _merge_new(self, blocks: DataFrame, batch: Batch) -> None:
        keys = [*self._WINDOW, "path", "label"]
        with Batch.staged(batch.id, self._per_flow_and_window(blocks), keys) as updates:
            flow_corrections = self._classes.label(
                self._active.lookup(updates)
            ).selectExpr("*", "-1L AS num_flows")
            subtotals = updates.rows.unionByName(
                flow_corrections, allowMissingColumns=True
            )
            subtotals = subtotals.unionByName(
                self._result.lookup(updates), allowMissingColumns=True
            )
            windows = subtotals.groupBy(*self._WINDOW, "label").agg(
                *(F.sum(name).alias(name) for name in self._SUMS)
            )
            self._active.upsert(batch.id, updates.rows)
            self._result.upsert(batch.id, windows)

    def read(self) -> DataFrame:
        return self._result.read().drop(DAY)
