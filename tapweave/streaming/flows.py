"""Incrementally maintain flow rows and the TLS report from a packet stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, sort_array

from tapweave.operators import flows
from tapweave.operators.labels import Classes
from tapweave.schemas import FLOW_FIELDS, FLOW_ROW
from tapweave.settings import DEFAULTS, Settings
from tapweave.sinks.upserts import Batch, KeyedTable, TotalsTable
from tapweave.streaming.ledger import explode_packet_blocks
from tapweave.streaming.live import LivePacketTable


class LiveFlows(LivePacketTable):
    """One flow row per capture, updated from a stream that may contain duplicate, late and out-of-order packets.

    Each row stores the flow summary alongside its features, so a late packet can still be merged into the flow's
    leading packets.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        classes: Classes,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, location, settings)
        self._classes = classes
        self._result = KeyedTable(
            spark,
            f"{location}/flows",
            f"path string, {FLOW_ROW}, {flows.HEAD_SCHEMA}",
            ["path"],
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return flows.extract_packet_features(stream, self.settings).select(
            "path", "idx", *flows.PACKET_FEATURE_COLUMNS
        )

    def _merge_new(self, blocks: DataFrame, batch: Batch) -> None:
        sorted_blocks = blocks.withColumn("packets", sort_array("packets"))
        incoming = flows.summarise_blocks(sorted_blocks, ["path"], self.settings)
        existing = self._result.lookup(batch).select(incoming.columns)
        merged = flows.merge_summaries(
            incoming.union(existing), ["path"], self.settings
        )
        self._result.upsert(
            batch.id, self._classes.label(flows.with_sequences(merged, self.settings))
        )

    def read(self) -> DataFrame:
        return flows.drop_short_flows(self._result.read(), self.settings).select(
            "path", *FLOW_FIELDS
        )


class LiveTlsMix(LivePacketTable):
    """Flow, packet and byte totals by TLS usage. Updates retract a flow from its old group and add it to its new one."""

    def __init__(
        self, spark: SparkSession, location: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, location, settings)
        state_schema = (
            f"path string, {flows.TOTALS_SCHEMA}, before struct<{flows.TOTALS_SCHEMA}>"
        )
        self._flows = KeyedTable(spark, f"{location}/flows", state_schema, ["path"])
        report_schema = "http2 int, https int, tls int, num_flows bigint, num_packets bigint, total_bytes bigint"
        self._result = TotalsTable(
            spark, f"{location}/report", report_schema, ["http2", "https", "tls"]
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        features = flows.extract_packet_features(stream, self.settings)
        return features.select(
            "path", "idx", "ts_ns", "frame_len", "has_tls", "has_h1", "has_h2"
        )

    def _merge_new(self, blocks: DataFrame, batch: Batch) -> None:
        totals_expr = "struct(num_packets, num_bytes, tls, https, http2)"
        incoming = (
            explode_packet_blocks(blocks)
            .groupBy("path")
            .agg(*map(expr, flows.PACKET_TOTALS_AGGS))
        )
        existing = self._flows.lookup(batch).withColumn("before", expr(totals_expr))
        grouped = incoming.unionByName(existing, allowMissingColumns=True).groupBy(
            "path"
        )
        self._flows.upsert(
            batch.id,
            grouped.agg(
                *map(expr, flows.MERGE_TOTALS_AGGS), F.max("before").alias("before")
            ),
        )
        changes = (
            self._flows.upserted(batch.id)
            .selectExpr(f"stack(2, 1L, {totals_expr}, -1L, before) AS (sign, flow)")
            .selectExpr("sign", "flow.*")
        )
        delta_exprs = (
            "sign AS num_flows",
            "sign * num_packets AS num_packets",
            "sign * num_bytes AS total_bytes",
        )
        deltas = flows.drop_short_flows(changes, self.settings).selectExpr(
            "http2", "https", "tls", *delta_exprs
        )
        self._result.adjust(batch.id, deltas)
