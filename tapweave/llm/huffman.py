"""Length-limited canonical Huffman codes with vectorised encoding and decoding."""

from __future__ import annotations

from functools import cached_property

import numpy as np

# Bounds the decoder's lookup table, which has one entry per bit string of the maximum code length.
LONGEST_CODE = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return the optimal code length for each id, limited to ``max_bits``, or 0 for unused ids.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). When frequencies tie, the lower id never gets the
    shorter code. If only one id occurs, it gets a one-bit code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= LONGEST_CODE or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be at most {LONGEST_CODE} and leave room for {len(used_ids)} different ids"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights = counts[used_ids].astype(np.int64)
    items, leaf_masks = weights[:0], []
    for _ in range(max_bits):
        packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        items = items[order]
        leaf_masks.append(order < len(used_ids))
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class CanonicalCode:
    """A canonical Huffman code defined by ``lengths``. Codes are assigned in ascending order of length, then id."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self._longest = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ordered = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._shares = 1 << (self._longest - lengths[self._ordered].astype(np.int64))

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each id, left-aligned in a 64-bit integer."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ordered] = np.cumsum(self._shares) - self._shares
        return codes << (64 - self._longest)

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from each maximum-length bit string to ``id << 5 | length`` for the code that prefixes it."""
        entries = (self._ordered << 5 | self.lengths[self._ordered]).astype(np.uint32)
        return np.resize(np.repeat(entries, self._shares), 1 << self._longest)

    def encode(
        self, ids: np.ndarray, bit_offsets: np.ndarray, num_bytes: int
    ) -> np.ndarray:
        """Write each id's code at its bit offset, MSB first, into a zero-filled buffer of ``num_bytes``."""
        # A code may cross a 32-bit word boundary, so each word uses a 64-bit accumulator.
        accumulators = np.zeros(num_bytes // 4 + 1, np.uint64)
        np.add.at(
            accumulators,
            bit_offsets >> 5,
            self._codes[ids] >> (bit_offsets & 31).view(np.uint64),
        )
        words = (accumulators >> 32).astype(np.uint32)
        words[1:] |= accumulators[:-1].astype(np.uint32)
        return words.astype(">u4").view(np.uint8)[:num_bytes]

    def decode(
        self, data: bytes, checkpoints: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode ``counts[i]`` ids from each bit offset ``checkpoints[i]``. Each step decodes one id in every block."""
        num_steps = int(counts.max())
        windows = np.ndarray(
            len(data) + 1, ">u4", data + bytes(4), strides=(1,)
        ).astype(np.uint32)
        bit_offsets = checkpoints.astype(np.int64)
        entries = np.empty((num_steps, len(counts)), np.uint32)
        for step_entries in entries:
            window = windows.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).astype(np.uint32)
            step_entries[:] = self._table.take(window >> (32 - self._longest))
            bit_offsets += step_entries & 31
        return entries.T[np.arange(num_steps) < counts[:, None]] >> 5
