"""Deduplicate packets across micro-batches, regardless of how late duplicates arrive.

A watermark is unsuitable because probes resend packets days later, and ``dropDuplicates`` without one keeps a
state key per packet indefinitely. Packet indexes in a capture are nearly consecutive, so the ledger stores one
*bit* per packet: each row holds a bitmap for 64 indexes. A duplicate has the same capture timestamp as its
original, so each batch reads state only for the days it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, broadcast, expr

from tapweave import joins
from tapweave.functions.times import CAPTURE_DAY
from tapweave.sinks.upserts import DAY, Batch, MergeOnReadTable


def _bit_mask_sql(idx: str) -> str:
    return f"shiftleft(1L, int({idx} & 63))"


class PacketLedger(MergeOnReadTable):
    """A bitmap (``bits``) of received packets for each ``day``, ``path`` and ``block`` of 64 packet indexes."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        schema = f"{DAY} int, path string, block bigint, bits bigint"
        super().__init__(spark, location, schema, [DAY, "path", "block"])

    def _fold(self, versions: DataFrame) -> DataFrame:
        return versions.groupBy(*self.keys).agg(bit_or("bits").alias("bits"))

    def blocks_of(self, packets: DataFrame) -> DataFrame:
        """Aggregate packets into one row per ledger key. Requires ``path``, ``idx`` and ``ts_ns`` columns.

        The output's ``packets`` array holds every input column except ``path``. Duplicates within the batch are
        combined map-side before the shuffle.
        """
        fields = ", ".join(
            ["idx", *(name for name in packets.columns if name not in ("path", "idx"))]
        )
        keyed_packets = packets.selectExpr(
            "*", f"{CAPTURE_DAY} AS {DAY}", "shiftright(idx, 6) AS block"
        )
        return keyed_packets.groupBy(*self.keys).agg(
            expr(f"bit_or({_bit_mask_sql('idx')}) AS bits"),
            expr(f"collect_set(struct({fields})) AS packets"),
        )

    def _seen_before(self, batch: Batch) -> DataFrame:
        """Return prior bitmaps for the batch's blocks as ``seen``, broadcast if small to avoid reshuffling packets.

        Spark would estimate their size from all the days scanned, although there is at most one row per batch key.
        """
        seen = self.lookup(batch).withColumnRenamed("bits", "seen")
        return (
            broadcast(seen)
            if joins.is_broadcastable(batch.measures.get("num_bytes"))
            else joins.broadcast_if_small(seen)
        )

    def admit(self, batch: Batch) -> DataFrame:
        """Record a batch of blocks and return them without packets seen in earlier batches. Idempotent on retry."""
        self._add(batch.id, batch.rows)
        unseen_expr = (
            f"filter(packets, packet -> seen & {_bit_mask_sql('packet.idx')} = 0)"
        )
        return (
            batch.rows.join(self._seen_before(batch), self.keys, "left")
            .filter("seen IS NULL OR bits & ~seen != 0")
            .selectExpr(
                "path",
                "block",
                f"if(bits & seen != 0, {unseen_expr}, packets) AS packets",
            )
        )


def explode_packet_blocks(blocks: DataFrame) -> DataFrame:
    """Explode the blocks returned by ``PacketLedger.admit`` into one row per packet."""
    return blocks.selectExpr("* EXCEPT (block, packets)", "inline_outer(packets)")
