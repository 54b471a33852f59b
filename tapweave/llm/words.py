"""Executor-side text utilities: size-bounded batch slicing, tokenization, and 64-bit hashing of words and shingles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tapweave.arrays import get_bytes_and_offsets

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_ROW_BYTES = 64
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_BASE = 0x9E3779B97F4A7C15


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> pa.BinaryArray:
    """Cast texts to UTF-8 bytes, replacing nulls with empty values."""
    combined = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    return combined.cast(pa.binary()).fill_null(b"")


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from a byte buffer and ``offsets``, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based positions within each item: lengths [2, 3] produce [0, 1, 0, 1, 2]."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def slice_by_size(offsets: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield row slices of about ``target_size``. Rows are never split, so an oversized row ends its slice."""
    slice_ids = (offsets[:-1] + _ROW_BYTES * np.arange(len(offsets) - 1)) // target_size
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(slice_ids)]
    ):
        yield slice(start, end)


def split_batches_by_bytes(
    batches: Iterator[pa.RecordBatch], column: str = "text", num_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches by a column's byte size, so working memory scales with the longest text rather than the batch."""
    for batch in filter(len, batches):
        for row_slice in slice_by_size(
            get_bytes_and_offsets(batch[column])[1], num_bytes
        ):
            yield batch[row_slice]
    # Workers are reused across tasks, and Arrow's allocator would otherwise retain the memory this task freed.
    pa.default_memory_pool().release_unused()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges of any length, eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = (ends - starts).astype(np.int64)
    hashes = (
        mix64(uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
        + lengths.view(np.uint64)
        + 1
    )
    long_spans = np.flatnonzero(lengths > 8)
    num_extra_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, num_extra_blocks)
    block_offsets = 8 + 8 * lengths_to_positions(num_extra_blocks)
    blocks = (
        uint64_view[starts[span_ids] + block_offsets]
        & _LOW_BYTES[np.minimum(lengths[span_ids] - block_offsets, 8)]
    )
    np.add.at(hashes, span_ids, mix64(mix64(blocks) + block_offsets.view(np.uint64)))
    return mix64(hashes)


def range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum ranges of unsigned 64-bit integers, wrapping on overflow."""
    prefix_sums = np.cumulative_sum(values, include_initial=True)
    return prefix_sums[ends] - prefix_sums[starts]


def hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a polynomial rolling hash over ranges of word hashes, in constant time per range."""
    powers, inverses = (
        np.cumprod(np.full(len(hashes), base, np.uint64))
        for base in (_BASE, pow(_BASE, -1, 1 << 64))
    )
    return mix64(range_sums(hashes * powers, starts, ends) * inverses[starts])


@dataclass(frozen=True)
class WordSpans:
    """The words in a batch of texts, stored as byte ranges into the concatenated texts."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
    ) -> WordSpans:
        """Tokenize texts on ASCII ``separators``. A null text has no words."""
        data, offsets = get_bytes_and_offsets(as_bytes(texts))
        is_word_byte = np.ones(256, bool)
        is_word_byte[list(separators)] = False
        in_word = np.frombuffer(data.tobytes().translate(is_word_byte.tobytes()), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        return cls(
            data,
            offsets,
            np.flatnonzero(in_word > continues_word[:-1]),
            np.flatnonzero(in_word > continues_word[1:]) + 1,
        )

    @property
    def bounds(self) -> np.ndarray:
        """The number of words before each text, followed by the total word count."""
        return np.searchsorted(self.starts, self.offsets)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ASCII-lowercased shingles of ``size`` words, and each text's offset into them.

        A text with at least one word but fewer than ``size`` produces a single shingle of all its words.
        """
        hashes = hash_spans(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.starts, self.ends
        )
        bounds = self.bounds
        num_words = np.diff(bounds)
        counts = np.maximum(num_words - size + 1, num_words > 0)
        starts = np.repeat(bounds[:-1], counts) + lengths_to_positions(counts)
        return hash_sequences(
            hashes, starts, starts + np.repeat(np.minimum(num_words, size), counts)
        ), lengths_to_offsets(counts)
