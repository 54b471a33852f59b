"""Single-writer Parquet tables that commit numbered batches exactly once.

Each batch attempt writes its own folder under ``data/``, with a *layer* of files for each *section* (table partition)
that it touches, and a manifest of all layers in the resulting snapshot. The batch is committed once an empty marker
with the same name exists under ``commits/``. An interrupted write therefore leaves the table unchanged, a replayed
batch is ignored, and nothing is ever renamed or overwritten.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict, deque
from collections.abc import Callable, Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tapweave.storage import Location

# ROWS is the default section, used unless the writer specifies another.
ROWS, _ASIDE = "rows", "aside"

# Within a batch, commit markers sort in this order.
_APPENDED, _REWRITTEN = "appended", "rewritten"

# A section is compacted once it has this many layers.
COMPACT_AT = 16

# Number of recent snapshots a writer retains, since readers may still be using an older one.
KEPT_COPIES = 8


class _Layer(NamedTuple):
    commit: str
    section: str
    num_bytes: int

    @property
    def folder(self) -> str:
        return f"data/{self.commit}/section={self.section}"


def _parse_batch_id(commit: str) -> int:
    return int(commit.partition("-")[0])


def _select_layers_to_compact(layers: list[_Layer]) -> list[_Layer]:
    """Skip old layers that are larger than all newer ones combined, to keep write amplification logarithmic."""
    while len(layers) > 2 and layers[0].num_bytes > sum(
        layer.num_bytes for layer in layers[1:]
    ):
        layers = layers[1:]
    return layers


class BatchTable:
    """A table that each batch appends to or overwrites. Batch IDs must increase monotonically."""

    def __init__(self, spark: SparkSession, location: str, schema: str) -> None:
        self.spark = spark
        self.root = Location(spark, location)
        self.schema = StructType.fromDDL(schema)
        self._markers = self.root / "commits"
        self._states: dict[str, dict] = {}
        self._own_commits: deque[str] = deque()
        self._own_layers: dict[str, set[_Layer]] = {}

    def _commits(self, before: int | None = None) -> list[str]:
        return [
            name
            for name in sorted(self._markers.names())
            if before is None or _parse_batch_id(name) < before
        ]

    def _state(self, commit: str) -> dict:
        if commit not in self._states:
            self._states[commit] = json.loads(
                (self.root / f"data/{commit}/_state.json").read()
            )
        return self._states[commit]

    def _layers(self, commits: Iterable[str]) -> list[_Layer]:
        return [
            _Layer(*layer)
            for commit in commits
            for layer in self._state(commit)["layers"]
        ]

    def _current(self, before: int | None = None) -> list[_Layer]:
        return self._layers(self._commits(before)[-1:])

    def _load(self, layers: Iterable[_Layer], schema: StructType) -> DataFrame:
        if folders := [f"{self.root.uri}/{layer.folder}" for layer in layers]:
            return self.spark.read.schema(schema).parquet(*folders)
        return self.spark.sql(
            f"SELECT inline(cast(array() AS array<{schema.simpleString()}>)) WHERE false"
        )

    def _write(
        self,
        batch_id: int,
        kind: str,
        df: DataFrame,
        replaced_layers: Collection[_Layer] = (),
    ) -> None:
        """Commit ``df`` in place of ``replaced_layers``. The ``section`` column is optional."""
        commits = self._commits()
        prefix = f"{batch_id:012d}-{kind}"
        if commits and commits[-1] >= prefix:
            return
        commit = f"{prefix}-{uuid.uuid4().hex}"
        folder = self.root / f"data/{commit}"
        if "section" in df.columns:
            df.write.partitionBy("section").parquet(folder.uri)
        else:
            df.to(self.schema).write.parquet(f"{folder.uri}/section={ROWS}")
        sections = [
            entry.removeprefix("section=")
            for entry in folder.names()
            if entry.startswith("section=")
        ]
        new_layers = [
            _Layer(commit, section, (folder / f"section={section}").num_bytes())
            for section in sections
        ]
        self._states[commit] = {
            "first_batch": (
                self._state(commits[-1])["first_batch"] if commits else batch_id
            ),
            "layers": [
                *(
                    layer
                    for layer in self._layers(commits[-1:])
                    if layer not in replaced_layers
                ),
                *new_layers,
            ],
        }
        (folder / "_state.json").create(json.dumps(self._states[commit]).encode())
        (self._markers / commit).create()
        self._own_commits.append(commit)
        self._own_layers[commit] = set(new_layers)
        if len(self._own_commits) > KEPT_COPIES:
            self._forget(self._own_commits.popleft())

    def _forget(self, expired_commit: str) -> None:
        """Expire a snapshot to bound disk usage, deleting files this instance wrote that no retained snapshot needs."""
        live_layers = set(self._layers(self._own_commits))
        unused_paths = [f"commits/{expired_commit}"]
        del self._states[expired_commit]
        for commit in self._own_layers.keys() - self._own_commits:
            layers = self._own_layers.pop(commit)
            if layers & live_layers:
                self._own_layers[commit] = layers & live_layers
                unused_paths += [layer.folder for layer in layers - live_layers]
            else:
                unused_paths.append(f"data/{commit}")
        for path in unused_paths:
            self.root.fs.delete((self.root / path).path, True)

    def has(self, batch_id: int) -> bool:
        return any(
            self._state(latest)["first_batch"] <= batch_id <= _parse_batch_id(latest)
            for latest in self._commits()[-1:]
        )

    def next_batch_id(self) -> int:
        return max(
            (_parse_batch_id(commit) + 1 for commit in self._commits()), default=0
        )

    def append(self, batch_id: int, df: DataFrame, aside: str | None = None) -> None:
        """Append rows. Those matching the SQL predicate ``aside``, such as rejects, go to a side output in the same commit."""
        section_exprs = (
            [f"if({aside}, '{_ASIDE}', '{ROWS}') AS section"] if aside else []
        )
        self._write(batch_id, _APPENDED, df.selectExpr("*", *section_exprs))

    def append_by(self, batch_id: int, df: DataFrame, partition_expr: str) -> None:
        """Append rows, partitioned into sections by the SQL expression ``partition_expr``."""
        self._write(
            batch_id, _APPENDED, self._in_sections(df.to(self.schema), partition_expr)
        )

    @staticmethod
    def _in_sections(df: DataFrame, partition_expr: str) -> DataFrame:
        return df.withColumn("section", expr(f"string({partition_expr})")).hint(
            "rebalance", "section"
        )

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite the table with ``df``, superseding all data up to and including this batch."""
        self._write(batch_id, _REWRITTEN, df, set(self._current()))

    def _crowded_sections(self) -> dict[str, list[_Layer]]:
        layers_by_section = defaultdict(list)
        for layer in self._current():
            layers_by_section[layer.section].append(layer)
        return {
            name: layers
            for name, layers in layers_by_section.items()
            if len(layers) >= COMPACT_AT
        }

    def compact(self, batch_id: int) -> None:
        """Compact the newer layers of each section that has too many. Call after a batch on an append-only table."""
        replaced_layers, compacted_df = [], None
        for name, layers in self._crowded_sections().items():
            replaced_layers += (selected := _select_layers_to_compact(layers))
            section_df = self.spark.read.parquet(
                *(f"{self.root.uri}/{layer.folder}" for layer in selected)
            )
            section_df = section_df.withColumn("section", lit(name))
            compacted_df = (
                section_df
                if compacted_df is None
                else compacted_df.unionByName(section_df, allowMissingColumns=True)
            )
        if replaced_layers:
            self._write(batch_id, _REWRITTEN, compacted_df, set(replaced_layers))

    def fold(
        self,
        batch_id: int,
        partition_expr: str,
        merge_fn: Callable[[DataFrame, Column], DataFrame],
    ) -> None:
        """Like ``compact``, but merge rows with ``merge_fn`` and partition those that were appended without a section.

        ``merge_fn`` also receives a boolean column that is true when its input includes all older rows of a row's section.
        """
        candidates = self._crowded_sections()
        selected = {
            name: layers if name == ROWS else _select_layers_to_compact(layers)
            for name, layers in candidates.items()
        }
        if replaced_layers := {
            layer for layers in selected.values() for layer in layers
        }:
            is_full_compaction = expr(f"string({partition_expr})").isin(
                [name for name in selected if selected[name] == candidates[name]]
            )
            compacted_df = merge_fn(
                self._load(replaced_layers, self.schema), is_full_compaction
            )
            self._write(
                batch_id,
                _REWRITTEN,
                self._in_sections(compacted_df, partition_expr),
                replaced_layers,
            )

    def read(
        self, before: int | None = None, sections: Iterable[object] | None = None
    ) -> DataFrame:
        """Read the latest snapshot or the one before a batch, optionally pruned to ``sections`` and the default section."""
        layers = self._current(before)
        selected_sections = (
            {layer.section for layer in layers} - {_ASIDE}
            if sections is None
            else {ROWS, *map(str, sections)}
        )
        return self._load(
            (layer for layer in layers if layer.section in selected_sections),
            self.schema,
        )

    def read_appended(self, batch_id: int) -> DataFrame:
        """Read the rows appended by the latest batch, even if they have since been compacted."""
        commits = [
            name
            for name in self._commits()
            if name.startswith(f"{batch_id:012d}-{_APPENDED}")
        ]
        appended_layers = (
            layer
            for layer in self._layers(commits)
            if layer.commit in commits and layer.section != _ASIDE
        )
        return self._load(appended_layers, self.schema)

    def read_aside(self, schema: str) -> DataFrame:
        """Read the rows that ``append`` routed to the side output."""
        return self._load(
            (layer for layer in self._current() if layer.section == _ASIDE),
            StructType.fromDDL(schema),
        )

    def unused_folders(self) -> list[str]:
        """List the layer folders of old snapshots and failed attempts, for the table owner to clean up between runs.

        Layers needed to replay the latest batch are excluded.
        """
        commits = self._commits()
        earlier_commits = self._commits(before=self.next_batch_id() - 1)
        live_folders = {
            layer.folder
            for layer in self._layers(commits[max(len(earlier_commits) - 1, 0) :])
        }
        attempts = (f"data/{name}" for name in sorted((self.root / "data").names()))
        folders = (
            f"{attempt}/{entry}"
            for attempt in attempts
            for entry in (self.root / attempt).names()
        )
        return [
            f"{self.root.uri}/{folder}"
            for folder in folders
            if "/section=" in folder and folder not in live_folders
        ]
