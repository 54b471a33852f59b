"""A double-array trie over bytes (Aoe, 1989), with search vectorised across start positions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np


class DoubleArrayTrie:
    """Trie in which node ``n`` transitions on byte ``b`` to node ``base[n] + b`` if ``check[base[n] + b] == n``."""

    def __init__(self, values: Mapping[bytes, int]) -> None:
        children = defaultdict(set)
        for key in values:
            for length, byte in enumerate(key):
                children[key[:length]].add(byte)
        nodes = {b"": 0}
        bases = {}
        occupied = bytearray(b"\1" + bytes(512))
        for prefix in sorted(children, key=len):
            bases[nodes[prefix]] = base = self._claim(
                occupied, sorted(children[prefix])
            )
            nodes.update(
                {prefix + bytes([byte]): base + byte for byte in children[prefix]}
            )
        self.base = np.zeros(len(occupied), np.int32)
        self.check, self.value = np.full((2, len(occupied)), -1, np.int32)
        self.base[list(bases)] = list(bases.values())
        for key, node in nodes.items():
            if key:
                self.check[node], self.value[node] = nodes[key[:-1]], values.get(
                    key, -1
                )

    @staticmethod
    def _claim(occupied: bytearray, labels: list[int]) -> int:
        """Allocate free slots for all labels and return their base. Single-child nodes fill earlier gaps."""
        slot = occupied.find(
            0, max(labels[0], len(occupied) - 1024 if len(labels) > 1 else 0)
        )
        while any(occupied[slot - labels[0] + label] for label in labels):
            slot = occupied.find(0, slot + 1)
        base = slot - labels[0]
        for label in labels:
            occupied[base + label] = 1
        occupied.extend(bytes(max(0, base + 768 - len(occupied))))
        return base

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(length, starts, values)`` for all keys in ``data``. A match at ``i`` must end by ``limits[i]``."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        length = 0
        while len(starts):
            next_nodes = self.base.take(nodes) + data.take(starts + length, mode="clip")
            length += 1
            active = np.flatnonzero(
                (self.check.take(next_nodes) == nodes)
                & (starts + length <= limits.take(starts))
            )
            starts = starts.take(active)
            nodes = next_nodes.take(active)
            values = self.value.take(nodes)
            terminal = np.flatnonzero(values >= 0)
            yield length, starts.take(terminal), values.take(terminal)
