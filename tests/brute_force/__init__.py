"""Brute-force, plain-Python reference implementations of the queries. They share no code with the library."""

from __future__ import annotations

from collections import defaultdict
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.brute_force.frames import Packet


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def lower_median(values):
    values = sorted(values)
    return values[(len(values) - 1) // 2] if values else None


class Tables:
    """In-memory access to the Parquet tables in a data directory."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def rows(self, table_name: str) -> list[SimpleNamespace]:
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()
        ]

    @cached_property
    def names(self) -> dict[int, str]:
        return {row.label_id: row.name for row in self.rows("class_names")}

    def matches(self, path: str) -> list[int]:
        return [label for label, name in self.names.items() if name in path]

    def label(self, path: str) -> int | None:
        return max(self.matches(path), default=None)

    @cached_property
    def packets(self) -> list[Packet]:
        """Packets from the feed, deduplicated and sorted by path and index."""
        distinct = {(row.path, row.idx): row for row in self.rows("packets")}
        return [
            Packet(**vars(row), label=self.label(row.path))
            for _, row in sorted(distinct.items())
        ]

    @cached_property
    def both_feeds(self) -> list[Packet]:
        """Packets from both feeds, deduplicated and sorted by feed, path and index, with all link types decoded."""
        distinct = {
            (feed, row.path, row.idx): row
            for feed in ("packets", "host_packets")
            for row in self.rows(feed)
        }
        return [
            Packet(**vars(row), feed=feed, label=self.label(path), all_link_types=True)
            for (feed, path, _), row in sorted(distinct.items())
        ]

    @cached_property
    def flows(self) -> dict[str, list[Packet]]:
        return group_by(self.packets, lambda packet: packet.path)
