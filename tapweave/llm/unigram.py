"""SentencePiece encoding and decoding with a unigram model (Kudo, "Subword regularization", 2018).

A double-array trie finds every piece at every position, and the Viterbi search picks the pieces with the highest
sum of log scores. Out-of-vocabulary characters fall back to byte pieces. Texts are not normalised, so encoding and
decoding round-trip losslessly.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tapweave.arrays import get_bytes_and_offsets
from tapweave.llm.documents import select_id_and_text
from tapweave.llm.tasks import WorkerSingleton
from tapweave.llm.tokenizing import SLICE_BYTES, WordCache
from tapweave.llm.trie import DoubleArrayTrie
from tapweave.llm.words import (
    as_bytes,
    to_binary_array,
    split_batches_by_bytes,
    slice_by_size,
)

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_TEXT = " \N{DOUBLE QUESTION MARK} "

# A character encoded with byte fallback scores this much lower than the rarest piece.
_FALLBACK_PENALTY = 10.0
_LATTICE_BYTES = 1 << 15


@dataclass(frozen=True)
class Vocabulary:
    """``pieces`` maps ids to their text and log score, and ``byte_ids`` are the ids of the bytes 0 to 255."""

    pieces: Mapping[int, tuple[str, float]]
    byte_ids: Sequence[int]
    control_ids: Sequence[int] = ()

    @classmethod
    def read(cls, model_path: str) -> Vocabulary:
        """Read a SentencePiece model that has byte fallback.

        A BPE model's scores are integers that only rank its pieces. They are converted to log probabilities using
        Zipf's law, so the ids stay valid although the segmentation differs from that of the BPE merges.
        """
        model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.vocab_size())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{model_path} has no byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array(model.get_score(normal_ids))
        if (scores == scores.round()).all():
            zipf_weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(zipf_weights / zipf_weights.sum())
        pieces = dict(
            zip(normal_ids, zip(model.id_to_piece(normal_ids), scores.tolist()))
        )
        return cls(pieces, byte_ids, list(filter(model.is_control, ids)))


def _viterbi_path(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, size: int
) -> np.ndarray:
    """Return the edge indices of the best path from position 0 to ``size``, in path order.

    Ties between incoming edges go to the highest edge index. Every path passes through the positions that no edge
    spans. These split the lattice into short, independent segments, which are processed together one depth at a time.
    """
    max_ends = np.zeros(size + 1, np.int64)
    np.maximum.at(max_ends, starts + 1, ends)
    positions = np.arange(size + 1)
    is_boundary = np.maximum.accumulate(max_ends) <= positions
    depths = (positions - np.maximum.accumulate(positions * is_boundary))[starts]
    # Position 0 always has score 0, so it serves as the source node of every segment.
    sources = np.where(depths > 0, starts, 0)
    best_scores = np.where(positions > 0, -np.inf, 0.0)
    edges_by_depth = np.argsort(
        depths.astype(np.min_scalar_type(depths.max())), kind="stable"
    )
    for start, stop in pairwise([0, *np.cumsum(np.bincount(depths)).tolist()]):
        edges = edges_by_depth[start:stop]
        np.maximum.at(
            best_scores, ends[edges], best_scores[sources[edges]] + scores[edges]
        )
    best_edges = np.flatnonzero(best_scores[sources] + scores == best_scores[ends])
    backpointers = np.zeros(size + 1, np.int64)
    on_path = np.zeros(size + 1, bool)
    np.maximum.at(backpointers, ends[best_edges], best_edges)
    frontier = np.flatnonzero(is_boundary)
    while len(frontier := frontier[frontier > 0]):
        on_path[frontier] = True
        frontier = sources[backpointers[frontier]]
    return backpointers[on_path]


class UnigramModel:
    """Encodes and decodes batches of texts. Pieces store real spaces, so a literal ``SPACE_MARKER`` is preserved."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        texts = {
            piece_id: text.replace(SPACE_MARKER, " ").encode()
            for piece_id, (text, _) in vocabulary.pieces.items()
        }
        self._trie = DoubleArrayTrie(
            {text: piece_id for piece_id, text in texts.items()}
        )
        self._spans_words = any(b" " in text.lstrip(b" ") for text in texts.values())
        self._byte_ids = np.array(vocabulary.byte_ids, np.int32)
        texts |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(vocabulary.byte_ids)
        }
        texts |= dict.fromkeys(vocabulary.control_ids, b"")
        self._texts = pa.array(
            [
                texts.get(piece_id, UNKNOWN_TEXT.encode())
                for piece_id in range(max(texts) + 2)
            ]
        )
        self._scores = np.zeros(len(self._texts))
        self._scores[list(vocabulary.pieces)] = [
            score for _, score in vocabulary.pieces.values()
        ]
        is_lead_byte = np.arange(256) >> 6 != 0b10
        self._scores[self._byte_ids] = is_lead_byte * (
            self._scores.min() - _FALLBACK_PENALTY
        )
        self._cache = WordCache(self._word_starts, self._encode_words)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_space = data == ord(" ")
        return is_space & ~np.roll(is_space, 1) & (not self._spans_words)

    def _segment(self, words: pa.Array) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(words)
        fallback = (1, np.arange(len(data)), self._byte_ids[data])
        lengths, starts, ids = zip(
            fallback,
            *self._trie.matches(data, np.repeat(offsets[1:], np.diff(offsets))),
        )
        ends = np.concatenate(
            [match_starts + length for match_starts, length in zip(starts, lengths)]
        )
        starts, ids = np.concatenate(starts), np.concatenate(ids)
        path = _viterbi_path(starts, ends, self._scores[ids], len(data))
        return pa.ListArray.from_arrays(
            np.searchsorted(starts[path], offsets), ids[path]
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        word_slices = slice_by_size(get_bytes_and_offsets(words)[1], _LATTICE_BYTES)
        return pa.concat_arrays(
            [self._segment(words[word_slice]) for word_slice in word_slices]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Non-empty texts are prefixed with a space to mark the start of a word."""
        data, offsets = get_bytes_and_offsets(as_bytes(texts))
        is_nonempty = np.diff(offsets) > 0
        prefixed = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        return self._cache.encode(
            to_binary_array(
                prefixed, offsets + np.cumulative_sum(is_nonempty, include_initial=True)
            )
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes, stripping one leading space if present."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._texts) - 1
        data, piece_offsets = get_bytes_and_offsets(
            self._texts.take(
                np.where((flat_ids < 0) | (flat_ids > unk_id), unk_id, flat_ids)
            )
        )
        offsets = piece_offsets[
            np.cumulative_sum(
                ids.value_lengths().fill_null(0).to_numpy(), include_initial=True
            )
        ]
        has_leading_space = np.diff(offsets) > 0
        has_leading_space[has_leading_space] = data[
            offsets[:-1][has_leading_space]
        ] == ord(" ")
        stripped = np.delete(data, offsets[:-1][has_leading_space])
        return to_binary_array(
            stripped,
            offsets - np.cumulative_sum(has_leading_space, include_initial=True),
        )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], model: WorkerSingleton[UnigramModel]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, num_bytes=SLICE_BYTES):
        ids = model.get().encode(batch["text"])
        round_trip = pc.equal(model.get().decode(ids), as_bytes(batch["text"]))
        n_tokens = ids.value_lengths().cast(pa.int64())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": ids,
                "n_tokens": n_tokens,
                "round_trip": round_trip,
            }
        )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], model: WorkerSingleton[UnigramModel]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        for row_slice in slice_by_size(batch["ids"].offsets.to_numpy(), _LATTICE_BYTES):
            texts = [
                data.decode(errors="replace")
                for data in model.get().decode(batch["ids"][row_slice]).to_pylist()
            ]
            yield pa.record_batch({"doc_id": batch["doc_id"][row_slice], "text": texts})


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full text and return ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if decoding the ids reproduces the text. A null or empty text has no ids. Every row is
    encoded regardless of its ``doc_id``, and other columns are ignored. Ties between segmentations go to the one with
    the longer last piece. No shuffle is required.
    """
    encode_fn = partial(
        _encode_batches,
        model=WorkerSingleton(docs.sparkSession, partial(UnigramModel, vocabulary)),
    )
    return select_id_and_text(docs).mapInArrow(
        encode_fn, "doc_id bigint, ids array<int>, n_tokens bigint, round_trip boolean"
    )


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    A null or empty ``ids`` array decodes to an empty string. Control ids are skipped. The unknown id, null elements
    and out-of-vocabulary ids decode to ``UNKNOWN_TEXT``. Invalid UTF-8 is replaced with U+FFFD.
    """
    decode_fn = partial(
        _decode_batches,
        model=WorkerSingleton(encoded.sparkSession, partial(UnigramModel, vocabulary)),
    )
    docs = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "cast(ids AS array<int>) AS ids"
    )
    return docs.mapInArrow(decode_fn, "doc_id bigint, text string")
