"""Incrementally maintain flow tables and the class summary as a capture folder changes."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tapweave.functions import extend
from tapweave.jobs.pinning import pin_settings
from tapweave.jobs.rejects import fail_if_strict
from tapweave.operators.flows import drop_short_flows, summarise_files, with_sequences
from tapweave.operators.labels import Classes, label_files
from tapweave.schemas import FLOW_FIELDS, FLOW_ROW
from tapweave.settings import DEFAULTS, Settings
from tapweave.sinks.tables import BatchTable
from tapweave.sinks.upserts import Batch, KeyedTable, TotalsTable
from tapweave.sources.captures import count_records
from tapweave.streaming.live import LiveTable

_DELETED = "deleted"
_IS_REJECTED = f"problem != '{_DELETED}'"
_VERSION_SCHEMA = (
    "path string, version_at timestamp_ntz, change_id bigint, problem string"
)


class ArrivingFlows(LiveTable):
    """An append-only table with one flow row per incoming capture file. Invalid files are quarantined."""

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
            spark, f"{location}/flows", f"path string, {FLOW_ROW}"
        )

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        summaries = summarise_files(
            label_files(batch_df, self._classes), self.settings, keep=["label"]
        )
        filtered = summaries.filter(
            f"problem IS NOT NULL OR num_packets >= {self.settings.min_packets}"
        )
        flows = with_sequences(fail_if_strict(filtered, self.settings), self.settings)
        self._result.append(
            batch_id,
            flows.select("path", *FLOW_FIELDS, "problem"),
            aside="problem IS NOT NULL",
        )
        self._result.compact(batch_id)

    def rejected(self) -> DataFrame:
        """Return the quarantined files with their rejection ``reason``."""
        return self._result.read_aside("path string, problem string").withColumnRenamed(
            "problem", "reason"
        )


class FolderMirror(LiveTable):
    """Metrics for the latest version of each file in a folder, maintained as files are added, replaced and deleted.

    Call ``load`` with an initial snapshot, then apply a change stream. The latest version of each path is used;
    ties prefer a change over the snapshot, then the higher ``change_id``. Versions without a flow, such as
    tombstones, are retained so a late-arriving older upload cannot restore a stale flow. Each batch parses only
    its own files.
    """

    # Schema of the per-file metrics returned by ``_measure``.
    _MEASURES: str

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        classes: Classes,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, location, settings)
        self._classes = classes
        schema = f"{_VERSION_SCHEMA}, {self._MEASURES}"
        order_by = "version_at DESC, change_id DESC NULLS LAST"
        self._result = self._files = KeyedTable(
            spark, f"{location}/flows", schema, ["path"], order_by, _IS_REJECTED
        )

    @abstractmethod
    def _measure(self, files: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return one row of metrics per file, including its ``problem`` and the columns in ``keep``."""

    def is_loaded(self) -> bool:
        return self._result.has(0)

    def load(self, files: DataFrame) -> None:
        """Load the initial snapshot. Must run before any changes are applied; repeated calls are no-ops."""
        if self.is_loaded():
            return
        if self._files.versions.next_batch_id() > 1:
            raise RuntimeError(
                f"{self.location} has already taken changes and cannot be loaded any more"
            )
        pin_settings(self.spark, self.location, self.settings, self._classes)
        self._merge_versions(
            extend(
                files,
                {"version_at": "modified_at", "change_id": "bigint(NULL)", "copy": "0"},
            ),
            0,
        )

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        # Duplicate changes are processed separately and tie when ranked, which avoids shuffling file contents.
        version_cols = {
            "version_at": "changed_at",
            "problem": f"if(deleted, '{_DELETED}', NULL)",
            "copy": "monotonically_increasing_id()",
        }
        self._merge_versions(extend(batch_df, version_cols), batch_id)

    def _merge_versions(self, files: DataFrame, batch_id: int) -> None:
        metrics = self._measure(
            label_files(files, self._classes),
            ["version_at", "change_id", "label", "copy"],
        )
        self._files.upsert(
            batch_id,
            fail_if_strict(metrics, self.settings, unless=f"problem = '{_DELETED}'"),
        )

    def _flows_among(self, versions: DataFrame) -> DataFrame:
        return drop_short_flows(versions.filter("problem IS NULL"), self.settings)

    def rejected(self) -> DataFrame:
        """Return all invalid or unlabelled file versions, including superseded ones."""
        rejected_versions = self._files.versions.read().filter(_IS_REJECTED)
        return rejected_versions.selectExpr(
            "path", "version_at", "change_id", "problem AS reason"
        ).distinct()


class FlowMirror(FolderMirror):
    """One flow row per current file, with its source ``change_id`` (null for files from the initial snapshot)."""

    _MEASURES = FLOW_ROW

    def _measure(self, files: DataFrame, keep: Sequence[str]) -> DataFrame:
        return with_sequences(
            summarise_files(files, self.settings, keep), self.settings
        )

    def read(self) -> DataFrame:
        return self._flows_among(self._files.read()).select(
            "path", "change_id", *FLOW_FIELDS
        )


class LiveClassSummary(FolderMirror):
    """Flow, byte and packet totals per class. Replaced or deleted flows are retracted from the totals."""

    _MEASURES = "label bigint, num_packets bigint, num_bytes bigint"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        classes: Classes,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, location, classes, settings)
        schema = (
            "label bigint, num_flows bigint, total_bytes bigint, total_packets bigint"
        )
        self._result = TotalsTable(spark, f"{location}/summary", schema, ["label"])

    def _measure(self, files: DataFrame, keep: Sequence[str]) -> DataFrame:
        return count_records(files, self.settings, keep)

    def _merge_versions(self, files: DataFrame, batch_id: int) -> None:
        super()._merge_versions(files, batch_id)
        batch = Batch.of_stored(batch_id, self._files.upserted(batch_id), ["path"])
        rank = f"{self._files.rank} AS rank"
        latest = (
            batch.rows.selectExpr("*", rank)
            .filter("rank = 1")
            .selectExpr("* EXCEPT (rank)", "0L AS counted")
        )
        ranked = latest.unionByName(
            self._files.lookup(batch).selectExpr("*", "1L AS counted")
        ).selectExpr("*", rank)
        changes = self._flows_among(ranked).selectExpr(
            "*", "int(rank = 1) - counted AS sign"
        )
        delta_exprs = (
            "sign AS num_flows",
            "sign * num_bytes AS total_bytes",
            "sign * num_packets AS total_packets",
        )
        self._result.adjust(batch_id, changes.selectExpr("label", *delta_exprs))

    def read(self) -> DataFrame:
        class_totals = self._result.read().join(
            self._classes.table, expr("label = label_id")
        )
        return class_totals.select(
            "label", "name", "num_flows", "total_bytes", "total_packets"
        )
