from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tapweave.llm.token_counts import count_tokens
from tapweave.sources.folders import list_files
from tests.compare import assert_same_rows
from tests.llm.corpus import with_clashing_columns

END_TOKEN_ID = 258


def expected_document_spans(files: dict[str, list[int]]):
    for path, token_ids in files.items():
        start, doc_index = 0, 0
        for offset, token_id in enumerate(token_ids):
            if token_id == END_TOKEN_ID:
                yield path, doc_index, start, offset - start, True
                start, doc_index = offset + 1, doc_index + 1
        if start < len(token_ids):
            yield path, doc_index, start, len(token_ids) - start, False


@pytest.mark.parametrize(
    ("id_type", "block_ids"), [("<u2", 1), ("<u2", 7), (">u4", 1 << 20)]
)
def test_merges_document_spans_across_blocks_and_block_groups(
    spark, tmp_path, monkeypatch, id_type, block_ids
):
    monkeypatch.setattr("tapweave.llm.token_counts._BLOCKS_PER_GROUP", 3)
    files = {
        "mixed": random.Random(1).choices([END_TOKEN_ID, 1, 2, 513, 256, 7], k=200),
        "deep/long": [5] * 3
        + [END_TOKEN_ID]
        + [6] * 150
        + [END_TOKEN_ID, END_TOKEN_ID]
        + [7] * 40,
        "only separators": [END_TOKEN_ID] * 14,
        "no separator": [9] * 21,
        "empty": [],
    }
    (tmp_path / "deep").mkdir()
    for name, token_ids in files.items():
        np.array(token_ids, id_type).tofile(tmp_path / name)
    files_df = list_files(spark, str(tmp_path))
    unnamed_files_df = files_df.selectExpr("path", "modified_at", "NULL", "num_bytes")
    counts_df = count_tokens(
        with_clashing_columns(files_df.union(files_df).union(unnamed_files_df)),
        END_TOKEN_ID,
        id_type,
        block_ids,
    )
    assert_same_rows(counts_df, expected_document_spans(files))


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert count_tokens(list_files(spark, str(tmp_path)), END_TOKEN_ID).collect() == []


def test_rejects_file_with_truncated_token_id(spark, tmp_path):
    (tmp_path / "cut").write_bytes(bytes(5))
    with pytest.raises(PySparkException, match="ends within an id"):
        count_tokens(list_files(spark, str(tmp_path)), END_TOKEN_ID)
