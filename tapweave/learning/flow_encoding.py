"""Encode a flow as histogram features over its first packets.

One lost or extra packet shifts every later position, so positional features generalize poorly. Histograms of sizes and
inter-arrival times are robust to this, and let a linear model learn that an application sends, for example, many
packets of about 160 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tapweave.arrays import to_float_matrix
from tapweave.schemas import sequence_columns
from tapweave.settings import DEFAULTS

_SUMMARY_COLUMNS = ["tls", "https", "http2", "num_packets", "num_bytes"]
_MAX_HEADER_ONLY_PACKET_SIZE = 80
_STAGES, _FIRST_MESSAGES = 4, 5

# The bin index of each observation (one row per flow), the number of bins, and a mask of valid observations.
_FeatureFamily = tuple[np.ndarray, int, np.ndarray | bool]


def _log_bins(
    values: np.ndarray, min_value: float, num_octaves: int, bins_per_octave: int
) -> tuple[np.ndarray, int]:
    num_bins = num_octaves * bins_per_octave
    bins = (
        np.log2(np.maximum(values, min_value)) - np.log2(min_value)
    ) * bins_per_octave
    return np.minimum(bins, num_bins - 1).astype(np.int64), num_bins


def _cross_bins(
    bins: np.ndarray, num_bins: int, categories: np.ndarray, num_categories: int
) -> tuple[np.ndarray, int]:
    return bins + num_bins * categories, num_bins * num_categories


@dataclass(frozen=True)
class FlowEncoding:
    """A model's inputs from a wide flow row: how many packets and gaps to use, and whether to add totals and flags."""

    num_packets: int = DEFAULTS.sequence_length
    num_gaps: int = DEFAULTS.sequence_length
    totals: bool = True

    @classmethod
    def first(cls, num_packets: int) -> FlowEncoding:
        """Return an encoding limited to the features available after the first ``num_packets`` (at least two)."""
        return cls(num_packets, num_packets - 1, totals=False)

    @property
    def columns(self) -> list[str]:
        packet_columns = sequence_columns("p", self.num_packets) + sequence_columns(
            "d", self.num_packets
        )
        return (
            packet_columns
            + sequence_columns("t", self.num_gaps)
            + (_SUMMARY_COLUMNS if self.totals else [])
        )

    def _families(self, values: np.ndarray) -> Iterator[_FeatureFamily]:
        split_indices = np.cumsum([self.num_packets, self.num_packets, self.num_gaps])
        sizes, directions, gaps, totals = np.split(values, split_indices, axis=1)
        is_valid = (sizes != 0) & (directions != 0)
        is_bwd = directions < 0

        def bin_sizes(bins_per_octave: int) -> tuple[np.ndarray, int]:
            return _cross_bins(*_log_bins(sizes, 16, 7, bins_per_octave), is_bwd, 2)

        yield *bin_sizes(8), is_valid
        stage = np.minimum(
            np.log2(1 + np.arange(self.num_packets) / 2), _STAGES - 1
        ).astype(np.int64)
        yield *_cross_bins(*bin_sizes(3), stage, _STAGES), is_valid

        # The smallest packet approximates the header length, which depends on the network rather than the application.
        header_len = np.where(is_valid, sizes, np.inf).min(axis=1, keepdims=True)
        yield *_cross_bins(
            *_log_bins(1 + sizes - header_len, 1, 11, 5), is_bwd, 2
        ), is_valid

        # Sizes of the first messages in each direction, skipping pure ACKs.
        has_data = is_valid & (sizes > _MAX_HEADER_ONLY_PACKET_SIZE)
        message_idx = (
            np.where(
                is_bwd,
                np.cumsum(has_data & is_bwd, axis=1),
                np.cumsum(has_data & ~is_bwd, axis=1),
            )
            - 1
        )
        yield *_cross_bins(*bin_sizes(4), message_idx, _FIRST_MESSAGES), has_data & (
            message_idx < _FIRST_MESSAGES
        )

        direction_pairs = (2 * is_bwd + np.pad(is_bwd[:, 1:], ((0, 0), (0, 1))))[
            :, : self.num_gaps
        ]
        yield *_cross_bins(*_log_bins(gaps, 1e-6, 26, 1), direction_pairs, 4), gaps != 0

        if self.totals:
            num_packets = totals[:, 3:4]
            num_bytes = totals[:, 4:5]
            yield (totals[:, :3] > 0) @ np.array([[1], [2], [4]]), 8, True
            yield *_log_bins(num_packets, 8, 12, 1), True
            yield *_log_bins(num_bytes / np.maximum(num_packets, 1), 32, 6, 3), True

    def encode(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return one row of square-root-scaled counts per flow. Values are small integers, so their sums are exact."""
        histograms = []
        flow_idx = np.arange(batch.num_rows)[:, None]
        for bins, num_bins, is_valid in self._families(
            to_float_matrix(batch, self.columns)
        ):
            flat_indices = (flow_idx * num_bins + bins)[
                np.broadcast_to(is_valid, bins.shape)
            ]
            histograms.append(
                np.bincount(flat_indices, minlength=batch.num_rows * num_bins).reshape(
                    -1, num_bins
                )
            )
        sqrt_lookup = np.rint(
            4 * np.sqrt(np.arange(self.num_packets + 1, dtype=np.float32))
        )
        return np.hstack([sqrt_lookup[counts] for counts in histograms])
