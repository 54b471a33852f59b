"""Tables with one row per key, updated incrementally by micro-batches."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from tapweave import joins
from tapweave.sinks.tables import BatchTable
from tapweave.storage import materialized

# A key column with this name holds days since the Unix epoch.
DAY = "day"

# A table is partitioned by the first of these that is among its keys. Both bound the number of partitions.
_PARTITION_EXPRS = {DAY: f"pmod({DAY}, 1024)", "path": "pmod(xxhash64(path), 64)"}


@dataclass(frozen=True)
class Batch:
    """The materialized ``rows`` of a micro-batch, the estimated size of their keys, and the partitions they touch."""

    id: int
    rows: DataFrame
    measures: Mapping[str, Any]

    @staticmethod
    def _measures(keys: Sequence[str]) -> list[Column]:
        partition_sets = (
            expr(f"collect_set({sql}) AS {key}")
            for key, sql in _PARTITION_EXPRS.items()
            if key in keys
        )
        return [joins.estimate_size_bytes(keys), *partition_sets]

    @classmethod
    def of_stored(cls, batch_id: int, df: DataFrame, keys: Sequence[str]) -> Batch:
        return cls(batch_id, df, df.agg(*cls._measures(keys)).first().asDict())

    @classmethod
    @contextmanager
    def staged(
        cls, batch_id: int, df: DataFrame, keys: Sequence[str]
    ) -> Iterator[Batch]:
        """Materialize ``df`` and collect its metrics in one pass, keeping it in scratch space until the context exits."""
        observation = Observation()
        with materialized(df.observe(observation, *cls._measures(keys))) as staged_df:
            yield cls(batch_id, staged_df, observation.get)


class MergeOnReadTable(ABC):
    """A table where each batch writes only its changes, and the versions of each key are merged on read.

    The table is partitioned by day, or else by a hash of the path. A batch reads and compacts only the partitions
    that it touches. Paths hash to many partitions, so their rows are partitioned only once every several batches.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: str, keys: Sequence[str]
    ) -> None:
        self.versions = BatchTable(spark, location, schema)
        self.keys = list(keys)
        self._divided_by = next((key for key in _PARTITION_EXPRS if key in keys), None)

    @abstractmethod
    def _fold(self, versions_df: DataFrame) -> DataFrame:
        """Merge all versions of each input key into at most one row, preserving the schema."""

    def _compact(self, versions_df: DataFrame, is_full_compaction: Column) -> DataFrame:
        """Merge the newer versions of each input key. Older ones may exist elsewhere unless ``is_full_compaction``."""
        return self._fold(versions_df)

    def _add(self, batch_id: int, df: DataFrame) -> None:
        df = df.selectExpr(*self.versions.schema.names)
        partition_expr = _PARTITION_EXPRS.get(self._divided_by, "0")
        if self._divided_by == DAY:
            self.versions.append_by(batch_id, df, partition_expr)
        else:
            self.versions.append(batch_id, df)
        self.versions.fold(batch_id, partition_expr, self._compact)

    def has(self, batch_id: int) -> bool:
        return self.versions.has(batch_id)

    def read(self) -> DataFrame:
        return self._fold(self.versions.read())

    def lookup(self, batch: Batch, on: Sequence[str] = ()) -> DataFrame:
        """Return the rows of the pre-batch snapshot that match the batch on the full key, or on the key columns ``on``.

        If the batch's keys are known to be small enough, they are broadcast and the table is filtered without a shuffle.
        """
        partitions = (
            batch.measures.get(self._divided_by, ()) if self._divided_by else None
        )
        on, existing_df = on or self.keys, self.versions.read(batch.id, partitions)
        if not existing_df.inputFiles():
            return existing_df
        keys_df = batch.rows.selectExpr(*(f"{key} AS _{key}" for key in on))
        join_condition = expr(" AND ".join(f"{key} <=> _{key}" for key in on))
        lookup_keys_df = (
            broadcast(keys_df)
            if joins.is_broadcastable(batch.measures.get("num_bytes"))
            else keys_df.distinct()
        )
        return self._fold(existing_df.join(lookup_keys_df, join_condition, "left_semi"))


class KeyedTable(MergeOnReadTable):
    """A table that supports upserts and deletes by key.

    Each key is deduplicated to its first row in the SQL ordering ``order_by``, by default the row from the latest batch.
    Versions matching the SQL predicate ``retain_condition`` stay in ``versions`` even after they are superseded.
    """

    _BOOKKEEPING = ("removed", "batch_id")

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        order_by: str = "batch_id DESC",
        retain_condition: str = "false",
    ) -> None:
        super().__init__(
            spark, location, f"{schema}, removed boolean, batch_id bigint", keys
        )
        self.rank = (
            f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
        )
        self._remembered = retain_condition

    def _fold(self, versions_df: DataFrame) -> DataFrame:
        return (
            versions_df.selectExpr("*", f"{self.rank} AS _rank")
            .filter("_rank = 1 AND NOT removed")
            .drop("_rank")
        )

    def _compact(self, versions_df: DataFrame, is_full_compaction: Column) -> DataFrame:
        is_needed = expr("_rank = 1") & ~(col("removed") & is_full_compaction)
        ranked_df = versions_df.selectExpr("*", f"{self.rank} AS _rank")
        return ranked_df.filter(is_needed | expr(self._remembered)).drop("_rank")

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Insert or replace rows. A row whose optional ``removed`` column is true is a tombstone that deletes its key."""
        removed_default = [] if "removed" in df.columns else ["false AS removed"]
        self._add(
            batch_id, df.selectExpr("*", *removed_default, f"{batch_id}L AS batch_id")
        )

    def read(self) -> DataFrame:
        return super().read().drop(*self._BOOKKEEPING)

    def lookup(self, batch: Batch, on: Sequence[str] = ()) -> DataFrame:
        return super().lookup(batch, on).drop(*self._BOOKKEEPING)

    def upserted(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by the latest batch, including any that another version supersedes."""
        return (
            self.versions.read_appended(batch_id)
            .filter("NOT removed")
            .drop(*self._BOOKKEEPING)
        )


class TotalsTable(BatchTable):
    """An aggregate table of bounded size whose non-key columns are sums. Groups whose sums are all 0 are dropped."""

    def __init__(
        self, spark: SparkSession, location: str, schema: str, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, location, schema)
        self._keys = keys
        self._sums = [name for name in self.schema.names if name not in keys]

    def adjust(self, batch_id: int, terms: DataFrame) -> None:
        """Add the deltas in ``terms`` to their groups' totals. Negative deltas retract earlier contributions."""
        combined_df = terms.selectExpr(*self.schema.names).union(
            self.read(before=batch_id)
        )
        totals_df = combined_df.groupBy(*self._keys).agg(
            *(expr(f"sum({name}) AS {name}") for name in self._sums)
        )
        self.replace(
            batch_id,
            totals_df.filter(" OR ".join(f"{name} != 0" for name in self._sums)),
        )
