"""Sessionize a live packet feed into per-connection flow records, for continuous captures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tapweave.functions import extend, times
from tapweave.functions.addresses import format_endpoint
from tapweave.operators.decode import decode
from tapweave.settings import DEFAULTS, Settings
from tapweave.sinks.upserts import DAY, Batch, KeyedTable
from tapweave.streaming.ledger import explode_packet_blocks
from tapweave.streaming.live import LivePacketTable

_CONNECTION_KEY = ("path", "transport", "endpoint_a", "endpoint_b")
_CONNECTION_DAY_KEY = (DAY, *_CONNECTION_KEY)
_SUMS = ("num_packets", "num_bytes", "packets_from_a")


class LiveSessions(LivePacketTable):
    """Connections split into sessions at inactivity gaps longer than ``Settings.idle_seconds``.

    A late packet can extend a stored session or merge two, and the result replaces them. Spark's ``session_window``
    would drop such a packet or hold every session in memory, and it rounds timestamps to microseconds.

    Sessions are split at midnight on write and merged on read. As a result, a batch reads only the days it
    affects, and the number of sessions per connection and day is bounded.
    """

    def __init__(
        self, spark: SparkSession, location: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, location, settings)
        string_fields = [f"{name} string" for name in _CONNECTION_KEY]
        bigint_fields = [f"{name} bigint" for name in ("start_ns", "end_ns", *_SUMS)]
        schema = ", ".join([f"{DAY} int", *string_fields, *bigint_fields])
        self._result = KeyedTable(
            spark, f"{location}/sessions", schema, [*_CONNECTION_DAY_KEY, "start_ns"]
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        packets = decode(stream, self.settings).filter("transport IS NOT NULL")
        return packets.select(
            "path",
            "idx",
            "ts_ns",
            "frame_len",
            "transport",
            "src_endpoint",
            "dst_endpoint",
        )

    def _spans(self, packets: DataFrame) -> DataFrame:
        """Pre-aggregate packets into buckets one idle timeout wide, which cannot contain a session-splitting gap."""
        time_bucket = expr(times.period_start(self.settings.idle_seconds))
        day = expr(times.CAPTURE_DAY).alias(DAY)
        spans = packets.groupBy(
            day, "path", "transport", "src_endpoint", "dst_endpoint", time_bucket
        ).agg(
            F.min("ts_ns").alias("start_ns"),
            F.max("ts_ns").alias("end_ns"),
            count("*").alias("num_packets"),
            F.sum("frame_len").alias("num_bytes"),
        )
        return extend(
            spans,
            {
                "src": format_endpoint("src_endpoint"),
                "dst": format_endpoint("dst_endpoint"),
            },
        ).selectExpr(
            DAY,
            "path",
            "transport",
            "least(src, dst) AS endpoint_a",
            "greatest(src, dst) AS endpoint_b",
            "start_ns",
            "end_ns",
            "num_packets",
            "num_bytes",
            "if(src <= dst, num_packets, 0) AS packets_from_a",
        )

    def _chained(
        self, spans: DataFrame, keys: Sequence[str], *extra_aggs: str
    ) -> DataFrame:
        """Merge each key's spans in time order, starting a new session when a gap exceeds the idle timeout."""
        idle_ns = self.settings.idle_seconds * times.SECOND_NS
        window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY start_ns"
        prev_max_end = f"max(end_ns) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        aggs = (
            "min(start_ns) AS first_ns",
            "max(end_ns) AS end_ns",
            *(f"sum({name}) AS {name}" for name in _SUMS),
        )
        return (
            spans.selectExpr(
                "*", f"start_ns - {prev_max_end} > {idle_ns} AS follows_pause"
            )
            .selectExpr("*", f"count_if(follows_pause) OVER ({window_spec}) AS session")
            .groupBy(*keys, "session")
            .agg(*map(expr, (*aggs, *extra_aggs)))
        )

    def _changed_sessions(self, new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Merge new spans with stored sessions and return only the sessions that contain a new span."""
        spans = new_df.selectExpr("*", "true AS is_new").unionByName(
            stored_df.selectExpr("*", "false AS is_new")
        )
        stored_starts = (
            "collect_list(start_ns) FILTER (WHERE NOT is_new) AS stored_starts"
        )
        return self._chained(
            spans, _CONNECTION_DAY_KEY, "bool_or(is_new) AS changed", stored_starts
        ).filter("changed")

    def _merge_new(self, blocks: DataFrame, batch: Batch) -> None:
        with Batch.staged(
            batch.id, self._spans(explode_packet_blocks(blocks)), _CONNECTION_DAY_KEY
        ) as updates:
            sessions = self._changed_sessions(
                updates.rows, self._result.lookup(updates, on=_CONNECTION_DAY_KEY)
            )
            # Upsert each session by its start time and write tombstones for the stored sessions it supersedes.
            changes = sessions.selectExpr(
                "*", "explode(array_union(array(first_ns), stored_starts)) AS start_ns"
            )
            self._result.upsert(
                batch.id, extend(changes, {"removed": "start_ns != first_ns"})
            )

    def read(self) -> DataFrame:
        day_ns, idle_ns = (
            seconds * times.SECOND_NS
            for seconds in (times.DAY_SECONDS, self.settings.idle_seconds)
        )
        near_midnight = f"pmod(start_ns, {day_ns}) <= {idle_ns} OR pmod(end_ns, {day_ns}) >= {day_ns - idle_ns}"
        stored_df = extend(
            self._result.read(), {"apart": f"if({near_midnight}, NULL, start_ns)"}
        )
        sessions = self._chained(stored_df, [*_CONNECTION_KEY, "apart"])
        return sessions.selectExpr(
            *_CONNECTION_KEY, "first_ns AS start_ns", "end_ns", *_SUMS
        )
