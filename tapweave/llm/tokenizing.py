"""Batch tokenization. Most words repeat, so each worker encodes a distinct word once and caches its token ids."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tapweave.arrays import get_bytes_and_offsets
from tapweave.llm.documents import select_id_and_text
from tapweave.llm.tasks import WorkerSingleton
from tapweave.llm.words import as_bytes, to_binary_array, split_batches_by_bytes

# Each slice of texts is looked up against the whole cache, so slices are larger here than elsewhere.
SLICE_BYTES = 4 << 20

_CACHED_WORDS, _CACHED_BYTES = 700_000, 16 << 20
_WORDS_PER_CALL = 64


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Encodes texts word by word using a bounded cache of token ids.

    ``find_splits`` returns a mask of the bytes before which a text can be split without changing its token ids.
    ``encode`` returns the token ids of uncached words.
    """

    def __init__(
        self,
        find_splits: Callable[[np.ndarray], np.ndarray],
        encode: Callable[[pa.Array], pa.Array],
    ) -> None:
        self._find_cuts = find_splits
        self._encode = encode
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. A null text produces an empty list."""
        data, offsets = get_bytes_and_offsets(as_bytes(texts))
        is_boundary = np.append(self._find_cuts(data), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        num_cached = len(self._words)
        # Dictionary indices are assigned in order of first occurrence, so cached words keep their indices.
        dict_encoded = pa.concat_arrays(
            [self._words, to_binary_array(data, boundaries)]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        if len(self._words) > num_cached:
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(self._words[num_cached:])]
            )
        ids_by_word = self._ids.take(dict_encoded.indices[num_cached:])
        self._forget_latest()
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(np.searchsorted(boundaries, offsets)),
            ids_by_word.values,
        )

    def _forget_latest(self) -> None:
        """Evict the newest entries until the cache is within its limits, since frequent words tend to appear early."""
        while len(self._words) > _CACHED_WORDS or self._words.nbytes > _CACHED_BYTES:
            num_retained = len(self._words) * 3 // 4
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )


def _find_byte_level_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces adjacent to printable ASCII, where the byte-level pre-tokenizer always splits."""
    is_printable = np.pad((data > 0x20) & (data < 0x7F), 1)
    return (data == 0x20) & (is_printable[:-2] | is_printable[2:])


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type"), config["normalizer"])
        == ("ByteLevel", "BPE", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(token["special"] for token in config["added_tokens"])
    )


class TextEncoder:
    """Produces the same ids as the ``tokenizers`` library, treating special token strings as ordinary text."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs a task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._cache = None
        if _is_plain_byte_level(json.loads(tokenizer_json)):
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
            self._cache = WordCache(_find_byte_level_splits, self._encode_words)

    def _ids(self, text: bytes) -> list[int]:
        # Replace each invalid UTF-8 byte with "?" to preserve the byte length.
        valid_text = (
            text.decode(errors="surrogateescape").encode(errors="replace").decode()
        )
        return self._tokenizer.encode_batch_fast(
            [valid_text], add_special_tokens=False
        )[0].ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in chunks, concatenated only at pre-tokenizer split points, then regroup the ids by word."""
        data, offsets = get_bytes_and_offsets(words)
        is_chunk_start = ~_find_byte_level_splits(data)[offsets[:-1]] | (
            np.diff(offsets) == 1
        )
        is_chunk_start[::_WORDS_PER_CALL] = True
        spans = pairwise([*offsets[:-1][is_chunk_start].tolist(), len(data)])
        ids = np.fromiter(
            chain.from_iterable(
                self._ids(data[start:end].tobytes()) for start, end in spans
            ),
            np.int32,
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, "right"), ids
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. A null text produces an empty list."""
        if self._cache:
            return self._cache.encode(texts)
        return pa.array(
            map(self._ids, as_bytes(texts).to_pylist()), pa.list_(pa.int32())
        )


def _encode_batches(
    batches: Iterator[pa.RecordBatch],
    encoder: WorkerSingleton[TextEncoder],
    end_id: int,
    id_type: str,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, num_bytes=SLICE_BYTES):
        encoded = encoder.get().encode(batch["text"])
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
        if ids.max() > np.iinfo(id_type).max:
            raise ValueError(f"the id {ids.max()} does not fit the type {id_type}")
        packed_ids = to_binary_array(
            ids.astype(id_type),
            (offsets + np.arange(len(offsets))) * np.dtype(id_type).itemsize,
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": packed_ids})


def tokenize_to_packed_ids(
    docs: DataFrame, tokenizer_path: str, end_id: int, id_type: str = "<u2"
) -> DataFrame:
    """Return each row's ``doc_id`` and ``ids``: the full text's token ids plus ``end_id``, packed as ``id_type`` bytes.

    ``tokenizer_path`` is a ``tokenizers`` JSON file and is read only on the driver. A null or empty text produces
    only ``end_id``. Every row is encoded regardless of its ``doc_id``; other columns are ignored.
    """
    encoder = WorkerSingleton(
        docs.sparkSession, partial(TextEncoder, Path(tokenizer_path).read_text("utf-8"))
    )
    encode_fn = partial(
        _encode_batches, encoder=encoder, end_id=end_id, id_type=id_type
    )
    return select_id_and_text(docs).mapInArrow(encode_fn, "doc_id bigint, ids binary")
