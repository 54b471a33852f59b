from __future__ import annotations

import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from tapweave.llm import queries
from tapweave.llm.huffman import CanonicalCode, compute_code_lengths
from tapweave.llm.tasks import write_partitions
from tapweave.llm.token_files import read_token_files, write_token_files
from tapweave.llm.tokenizing import (
    TextEncoder,
    tokenize_to_packed_ids,
    get_tokenizer_path,
)
from tapweave.llm.words import lengths_to_offsets
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_LEVEL_TOKENIZER))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module")
def encoder(library) -> TextEncoder:
    return TextEncoder(library.to_str())


def encode_texts(tokenizer: Tokenizer, texts) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.text("ast'1.é日   \n\t\u00a0\u0085\u2003\x1c", max_size=25),
        max_size=8,
    )
)
def test_per_word_encoding_matches_full_text_encoding(library, encoder, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == encode_texts(
        library, texts
    )


def test_cache_eviction_does_not_change_token_ids(library, encoder, monkeypatch):
    monkeypatch.setattr("tapweave.llm.tokenizing._CACHED_WORDS", 50)
    for seed in (1, 2, 1, 2):
        texts = [generate_text(seed, 200), *EDGE_CASE_TEXTS]
        assert encoder.encode(pa.array(texts)).to_pylist() == encode_texts(
            library, texts
        )


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = get_tokenizer_path("word_bpe_49k.json")
    texts = [generate_text(1, 40), None, "Two  Words"]
    encoded = TextEncoder(Path(path).read_text("utf-8")).encode(pa.array(texts))
    assert encoded.to_pylist() == encode_texts(Tokenizer.from_file(path), texts)


@settings(deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = compute_code_lengths(np.array([0, *counts]), max_bits).tolist()
    valid_lengths = [
        candidate
        for candidate in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**n for n in candidate) <= 1
    ]
    assert lengths[0] == 0 and tuple(lengths[1:]) in valid_lengths
    assert np.dot(lengths[1:], counts) == (np.array(valid_lengths) @ counts).min()


def test_codes_are_canonical():
    code = CanonicalCode(np.array([2, 1, 3, 0, 3], np.uint8))
    assert code.encode(np.array([0, 1, 2, 4]), np.array([0, 2, 3, 6]), 2).tolist() == [
        0b10_0_110_11,
        0b1_0000000,
    ]


def test_blocks_decode_independently_from_their_bit_offsets():
    token_ids = np.minimum(np.random.default_rng(1).zipf(1.3, 5000), 900)
    code = CanonicalCode(compute_code_lengths(np.bincount(token_ids), 10))
    bit_offsets = lengths_to_offsets(code.lengths[token_ids])
    data = code.encode(token_ids, bit_offsets[:-1], bit_offsets[-1] // 8 + 1).tobytes()
    assert code.lengths.max() == 10
    assert code.decode(data, bit_offsets[[4990, 17]], np.array([10, 300])).tolist() == [
        *token_ids[4990:],
        *token_ids[17:317],
    ]


def test_rejects_insufficient_max_bits():
    with pytest.raises(ValueError, match="9 different ids"):
        compute_code_lengths(np.ones(9, np.int64), 3)


def expected_token_rows(rows: list[tuple[int, list[int]]]) -> list[tuple]:
    sorted_rows = sorted(rows, key=lambda row: (row[0], len(row[1])))
    offsets = accumulate((len(token_ids) for _, token_ids in sorted_rows), initial=0)
    return [
        (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for (doc_id, token_ids), offset in zip(sorted_rows, offsets)
    ]


def test_edge_case_documents_round_trip_in_doc_id_order(spark, library, tmp_path):
    rows = [
        (7 - 3 * i, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 30_000)])
    ]
    rows += [(2**62, "twice"), (2**62, "twice"), (2**62, "and a longer third")]
    docs_df = with_clashing_columns(table(spark, [*rows, (None, "no id")]))
    tokens_df = tokenize_to_packed_ids(
        docs_df, get_tokenizer_path(queries.BYTE_LEVEL_TOKENIZER), end_id=2
    )
    write_token_files(with_clashing_columns(tokens_df), f"{tmp_path}/ids", block_ids=16)
    expected = [
        (doc_id, [*encode_texts(library, [text])[0], 2]) for doc_id, text in rows
    ]
    assert_same_rows(
        read_token_files(spark, f"{tmp_path}/ids"), expected_token_rows(expected)
    )
    with pytest.raises(FileExistsError):
        write_token_files(tokens_df, f"{tmp_path}/ids")


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [70_000] * 9), (2, None), (3, [])]], ids=len
)
def test_empty_inputs_and_single_32_bit_token_id_round_trip(spark, tmp_path, rows):
    packed_rows = [
        (doc_id, None if token_ids is None else np.array(token_ids, "<u4").tobytes())
        for doc_id, token_ids in rows
    ]
    write_token_files(
        table(spark, packed_rows, "doc_id bigint, ids binary"),
        f"{tmp_path}/ids",
        id_type="<u4",
    )
    expected = expected_token_rows(
        [(doc_id, token_ids or []) for doc_id, token_ids in rows]
    )
    assert_same_rows(read_token_files(spark, f"{tmp_path}/ids"), expected)


def test_query_summarizes_token_ids_for_all_stored_documents(
    spark, library, data_dir, stored_texts
):
    rows = expected_token_rows(
        [
            (doc_id, [*token_ids, 2])
            for doc_id, token_ids in zip(
                stored_texts, encode_texts(library, stored_texts.values())
            )
        ]
    )
    assert_same_rows(
        queries.stored_token_ids(spark, data_dir),
        [(*row[:3], zlib.crc32(row[3])) for row in rows],
    )


def test_publishes_only_files_from_committed_task_attempt(spark, tmp_path):
    def write_and_fail_first_attempt(batches, create_file):
        task_context = TaskContext.get()
        with create_file(
            f"part-{task_context.partitionId()}-attempt-{task_context.attemptNumber()}"
        ) as file:
            file.write(bytes(sum(map(len, batches))))
        if task_context.attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    write_partitions(
        spark.range(0, 10, 1, 2), f"{tmp_path}/out", write_and_fail_first_attempt
    )
    file_sizes = {
        path.name: path.stat().st_size
        for path in tmp_path.rglob("[!.]*")
        if path.is_file()
    }
    assert file_sizes == {"part-0-attempt-1": 5, "part-1-attempt-1": 5, "_SUCCESS": 0}
