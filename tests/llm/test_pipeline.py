from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql.functions import length
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tapweave.llm.queries import PIECE_MODEL
from tapweave.llm.tasks import BATCH_BYTES_SETTING, limit_arrow_batch_bytes
from tapweave.llm.tokenizing import get_tokenizer_path
from tapweave.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_clashing_columns,
)

PASSAGE = generate_text(-1, 60)
QUESTION = generate_text(-2, 30)


@pytest.fixture(autouse=True)
def default_batches_afterwards(spark):
    yield
    spark.conf.unset(BATCH_BYTES_SETTING)


@pytest.fixture
def store(spark, tmp_path):
    def write_inputs(
        texts: list[tuple], labels: list[tuple], items: list[tuple]
    ) -> str:
        docs_df = with_clashing_columns(
            table(spark, texts).withColumn("n_chars", length("text").cast("bigint"))
        )
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        table(spark, labels, "doc_id bigint, toxic int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        table(spark, items, "item_id bigint, text string").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_inputs


def test_each_stage_drops_expected_documents_and_preserves_clean_ones(spark, store):
    clean = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(99, 40_000),
                *(generate_text(seed, 80) for seed in range(100, 200)),
            ]
        )
    )
    clean |= {300: f"{generate_text(300, 70)} {PASSAGE}", None: generate_text(301, 50)}
    # "gnarf" is an insult made up for this test.
    toxic = {
        doc_id: f"gnarf {generate_text(doc_id, 80)} gn4rf" for doc_id in range(400, 430)
    }
    duplicates = {500: clean[20], 501: f"{clean[21]} more"}
    repeated_passages = {
        600: f"{generate_text(600, 70)}\n{PASSAGE}\n{generate_text(601, 9)}",
        601: PASSAGE,
    }
    contaminated = {700: f"{generate_text(700, 70)} {QUESTION}"}
    labels = [
        *((doc_id, 0) for doc_id in range(8, 100)),
        *((doc_id, 1) for doc_id in range(400, 425)),
        (1, None),
    ]
    texts = clean | toxic | duplicates | repeated_passages | contaminated
    input_dir = store(
        [*texts.items(), (30, clean[30])], labels, [(1, QUESTION), (2, None)]
    )
    docs_df = source_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    for (name, stage), dropped in zip(
        corpus_pipeline.STAGES, [toxic, duplicates, [601], contaminated]
    ):
        docs_df = materialize(stage(spark, docs_df, input_dir), name)
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped
        }
        assert docs_df.dtypes == source_df.dtypes and {
            row.doc_id for row in docs_df.collect()
        } == set(texts)
    assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs_df, input_dir).collect()
    tokenizer = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    texts |= {0: "", 600: f"{generate_text(600, 70)}\n{generate_text(601, 9)}"}
    assert (
        len(encoded) == len(texts)
        and {row.doc_id: tokenizer.decode(row.ids) or "" for row in encoded} == texts
    )


def test_empty_tables_pass_through_all_stages(spark, store):
    encoded_df = corpus_pipeline.run(spark, store([], [], []))
    assert (
        encoded_df.columns == ["doc_id", "ids", "n_tokens", "round_trip"]
        and encoded_df.isEmpty()
    )


def test_limits_arrow_batch_size_without_truncating_text(spark):
    def get_text_lengths(batches):
        for batch in batches:
            yield pa.record_batch(
                {"lengths": [list(map(len, batch["text"].to_pylist()))]}
            )

    limit_arrow_batch_bytes(spark, 100_000)
    texts_df = spark.range(0, 100, 1, 1).selectExpr(
        "repeat('x', if(id = 55, 300000, 10000)) AS text"
    )
    batches = [
        row.lengths
        for row in texts_df.mapInArrow(
            get_text_lengths, "lengths array<bigint>"
        ).collect()
    ]
    assert sum(batches, []) == [10_000] * 55 + [300_000] + [10_000] * 44
    assert all(sum(lengths[:-1]) <= 100_000 for lengths in batches)


def test_preserves_existing_session_batch_limit(spark):
    spark.conf.set(BATCH_BYTES_SETTING, "16m")
    limit_arrow_batch_bytes(spark)
    assert spark.conf.get(BATCH_BYTES_SETTING) == "16m"
