"""Read and write a corpus's token ids as Huffman-encoded files, sorted by ascending ``doc_id``.

A single Huffman code is built from corpus-wide token frequencies. Each document is byte-aligned and split into blocks
of ``block_ids`` tokens. Each block's bit offset is stored as a checkpoint, so blocks can be decoded independently.

Each file is self-contained and has the following layout (all integers are little-endian):

- the encoded token ids of its documents
- per document, its ``doc_id`` and token count (8 bytes each)
- per block, its bit offset in the file (8 bytes)
- the code length of every id (1 byte each), zlib-compressed
- a trailer: the byte lengths of the four sections above and ``block_ids`` (8 bytes each), then ``TAPHUFF1``
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tapweave.arrays import get_bytes_and_offsets, sum_arrays
from tapweave.llm.huffman import CanonicalCode, compute_code_lengths
from tapweave.llm.tasks import FileFactory, open_file, write_partitions
from tapweave.llm.words import (
    to_binary_array,
    split_batches_by_bytes,
    lengths_to_offsets,
    lengths_to_positions,
    slice_by_size,
)
from tapweave.sources.folders import list_files
from tapweave.storage import Location, materialized

_SUFFIX = ".huff"
_MAGIC = b"TAPHUFF1"
_TRAILER_FORMAT = "<5Q8s"
_HISTOGRAM_CHUNK_SIZE = 1 << 16
_IDS_PER_READ = 1 << 20
_ENCODED_SCHEMA = (
    "shard int, doc_id bigint, n_tokens bigint, checkpoints array<bigint>, data binary"
)


def _count_ids(
    batches: Iterator[pa.RecordBatch], id_type: str
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield token id histograms in fixed-size chunks, since the maximum id is not known in advance."""
    for batch in split_batches_by_bytes(batches, "ids", 4 << 20):
        counts = np.bincount(get_bytes_and_offsets(batch["ids"])[0].view(id_type))
        chunks = np.pad(counts, (0, -len(counts) % _HISTOGRAM_CHUNK_SIZE)).reshape(
            -1, _HISTOGRAM_CHUNK_SIZE
        )
        yield from ((str(i), chunk) for i, chunk in enumerate(chunks))


def _compute_block_offsets(
    n_tokens: np.ndarray, block_ids: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block offsets of the documents and the token offsets of the blocks."""
    blocks_per_doc = -(-n_tokens // block_ids)
    id_offsets = lengths_to_offsets(n_tokens)
    block_starts = np.repeat(
        id_offsets[:-1], blocks_per_doc
    ) + block_ids * lengths_to_positions(blocks_per_doc)
    return lengths_to_offsets(blocks_per_doc), np.append(block_starts, id_offsets[-1])


def _encode(
    batches: Iterator[pa.RecordBatch],
    lengths: np.ndarray,
    borders: np.ndarray,
    id_type: str,
    block_ids: int,
) -> Iterator[pa.RecordBatch]:
    code = CanonicalCode(lengths)
    for batch in split_batches_by_bytes(batches, "ids"):
        packed_ids, byte_offsets = get_bytes_and_offsets(batch["ids"])
        ids = packed_ids.view(id_type).astype(np.int64)
        id_offsets = byte_offsets.astype(np.int64) // np.dtype(id_type).itemsize
        n_tokens = np.diff(id_offsets)
        bit_offsets = lengths_to_offsets(lengths[ids])
        relative_bit_offsets = bit_offsets[:-1] - np.repeat(
            bit_offsets[id_offsets[:-1]], n_tokens
        )
        doc_offsets = lengths_to_offsets((np.diff(bit_offsets[id_offsets]) + 7) // 8)
        data = code.encode(
            ids,
            relative_bit_offsets + np.repeat(8 * doc_offsets[:-1], n_tokens),
            doc_offsets[-1],
        )
        block_offsets, block_starts = _compute_block_offsets(n_tokens, block_ids)
        yield pa.record_batch(
            {
                "shard": np.searchsorted(borders, batch["doc_id"].to_numpy()).astype(
                    np.int32
                ),
                "doc_id": batch["doc_id"],
                "n_tokens": n_tokens,
                "checkpoints": pa.ListArray.from_arrays(
                    block_offsets, relative_bit_offsets[block_starts[:-1]]
                ),
                "data": to_binary_array(data, doc_offsets),
            }
        )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    create: FileFactory,
    lengths: np.ndarray,
    block_ids: int,
) -> None:
    batches = filter(len, batches)
    if (first_batch := next(batches, None)) is None:
        return
    doc_index, checkpoints = bytearray(), bytearray()
    with create(f"part-{first_batch['shard'][0].as_py():08d}{_SUFFIX}") as file:
        for batch in chain([first_batch], batches):
            data, offsets = get_bytes_and_offsets(batch["data"])
            doc_bit_offsets = np.repeat(
                8 * (file.tell() + offsets[:-1].astype(np.int64)),
                batch["checkpoints"].value_lengths(),
            )
            checkpoints += (
                (doc_bit_offsets + batch["checkpoints"].flatten().to_numpy())
                .astype("<i8")
                .tobytes()
            )
            doc_index += (
                np.column_stack([batch["doc_id"], batch["n_tokens"]])
                .astype("<i8")
                .tobytes()
            )
            file.write(data)
        sections = [doc_index, checkpoints, zlib.compress(lengths.tobytes())]
        file.write(
            b"".join(
                [
                    *sections,
                    struct.pack(
                        _TRAILER_FORMAT,
                        file.tell(),
                        *map(len, sections),
                        block_ids,
                        _MAGIC,
                    ),
                ]
            )
        )


def _compute_shard_boundaries(docs: DataFrame, num_shards: int) -> np.ndarray:
    """Return ``doc_id`` boundaries for similarly sized shards, weighting each document by one row per 4 KiB of ids."""
    weighted_docs = docs.selectExpr(
        "doc_id", "explode(sequence(0, num_bytes div 4096))"
    )
    probabilities = [shard / num_shards for shard in range(1, num_shards)]
    return np.array(
        weighted_docs.approxQuantile("doc_id", probabilities, 0.05 / num_shards)
    )


def write_token_files(
    tokens: DataFrame,
    folder: str,
    id_type: str = "<u2",
    max_bits: int = 18,
    block_ids: int = 256,
    file_bytes: int = 128 << 20,
) -> None:
    """Write ``doc_id`` and ``ids`` (packed ``id_type`` bytes, as from ``tokenize_to_packed_ids``) to a new folder.

    The ids are computed once and encoded before the shuffle and sort. File names also sort in ``doc_id`` order.
    One file is written per shuffle partition, or more if the files would exceed ``file_bytes``.

    Null ``ids`` are written as an empty document. Rows with a null ``doc_id`` have no sort key and are dropped.
    Rows with duplicate ``doc_id`` values are all written, ordered by content. Empty input produces a folder with no
    data files. Other columns are ignored.
    """
    spark = tokens.sparkSession
    Location(spark, folder).require_absent()
    docs = tokens.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(ids, x'') AS ids"
    )
    with materialized(
        docs.selectExpr("*", "length(ids) AS num_bytes"), "zstd"
    ) as materialized_docs:
        chunks = sum_arrays(
            materialized_docs.select("ids"), partial(_count_ids, id_type=id_type)
        )
        counts = np.concatenate(
            [np.zeros(0, np.int64), *(chunks[str(i)] for i in range(len(chunks)))]
        )
        lengths = compute_code_lengths(counts, max_bits)
        num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_shards = max(2, num_tasks, int(counts @ lengths) // 8 // file_bytes + 1)
        boundaries = _compute_shard_boundaries(materialized_docs, num_shards)
        encode_fn = partial(
            _encode,
            lengths=lengths,
            borders=boundaries,
            id_type=id_type,
            block_ids=block_ids,
        )
        shards = materialized_docs.mapInArrow(
            encode_fn, _ENCODED_SCHEMA
        ).repartitionById(num_shards, "shard")
        sorted_shards = shards.sortWithinPartitions("doc_id", "n_tokens", "data")
        write_partitions(
            sorted_shards,
            folder,
            partial(_write_shard, lengths=lengths, block_ids=block_ids),
        )


@dataclass(frozen=True)
class _TokenFileIndex:
    """Token file metadata. The last entry of ``checkpoints`` is the bit offset at which the encoded data ends."""

    doc_ids: np.ndarray
    n_tokens: np.ndarray
    checkpoints: np.ndarray
    lengths: np.ndarray
    block_ids: int

    @classmethod
    def read(cls, uri: str) -> _TokenFileIndex:
        with open_file(uri) as file:
            trailer_size = struct.calcsize(_TRAILER_FORMAT)
            trailer = file.read_at(trailer_size, max(file.size() - trailer_size, 0))
            if len(trailer) < trailer_size or not trailer.endswith(_MAGIC):
                raise ValueError(f"{uri} is cut or is no token file")
            data_size, *section_sizes, block_ids, _ = struct.unpack(
                _TRAILER_FORMAT, trailer
            )
            file.seek(data_size)
            doc_index, checkpoints, lengths = map(file.read, section_sizes)
        doc_ids, n_tokens = np.frombuffer(doc_index, "<i8").reshape(-1, 2).T
        checkpoints = np.append(np.frombuffer(checkpoints, "<i8"), 8 * data_size)
        return cls(
            doc_ids,
            n_tokens,
            checkpoints,
            np.frombuffer(zlib.decompress(lengths), np.uint8),
            block_ids,
        )


def _count_tokens_per_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        yield pa.record_batch(
            {"uri": [uri], "n_tokens": [int(_TokenFileIndex.read(uri).n_tokens.sum())]}
        )


def _decode_file(uri: str, token_offset: int) -> Iterator[pa.RecordBatch]:
    index = _TokenFileIndex.read(uri)
    code = CanonicalCode(index.lengths)
    id_offsets = lengths_to_offsets(index.n_tokens)
    block_offsets, block_starts = _compute_block_offsets(
        index.n_tokens, index.block_ids
    )
    with open_file(uri) as file:
        for doc_slice in slice_by_size(block_offsets * index.block_ids, _IDS_PER_READ):
            block_slice = slice(
                block_offsets[doc_slice.start], block_offsets[doc_slice.stop] + 1
            )
            checkpoints, counts = index.checkpoints[block_slice], np.diff(
                block_starts[block_slice]
            )
            data = file.read_at(
                (checkpoints[-1] - checkpoints[0]) // 8, checkpoints[0] // 8
            )
            ids = (
                code.decode(data, checkpoints[:-1] - checkpoints[0], counts)
                if len(counts)
                else counts
            )
            yield pa.record_batch(
                {
                    "doc_id": index.doc_ids[doc_slice],
                    "start": token_offset + id_offsets[doc_slice],
                    "n_tokens": index.n_tokens[doc_slice],
                    "ids": to_binary_array(
                        ids.astype("<u4"),
                        4 * lengths_to_offsets(index.n_tokens[doc_slice]),
                    ),
                }
            )


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in (row for batch in batches for row in batch.to_pylist()):
        yield from _decode_file(file["uri"], file["earlier_ids"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` for each stored document.

    The ids are packed as little-endian uint32 bytes. Fails if the write is incomplete (no ``_SUCCESS`` marker).
    """
    (Location(spark, folder) / "_SUCCESS").require_present()
    files = (
        list_files(spark, folder).filter(f"endswith(path, '{_SUFFIX}')").select("uri")
    )
    num_files = max(files.count(), 1)
    partitioned_files = files.repartition(
        min(num_files, spark.sparkContext.defaultParallelism), "uri"
    )
    # This unpartitioned window processes only one row per file, not one per document.
    file_offsets = partitioned_files.mapInArrow(
        _count_tokens_per_file, "uri string, n_tokens bigint"
    ).selectExpr(
        "uri",
        "sum(n_tokens) OVER (ORDER BY uri) - n_tokens AS earlier_ids",
        "row_number() OVER (ORDER BY uri) AS task",
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return file_offsets.repartitionById(num_files, "task").mapInArrow(
        _decode_files, schema
    )
