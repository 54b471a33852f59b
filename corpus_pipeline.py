"""Filter toxic text, deduplicate, decontaminate and tokenize raw documents for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves the
columns of ``docs``. Documents with null or empty text pass through every stage and produce no token ids.

Stages that process text in Python set a byte limit on Arrow batches, unless the session already has one.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tapweave.llm.decontamination import drop_contaminated
from tapweave.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from tapweave.llm.queries import PIECE_MODEL, lexicon_from_labels, read_corpus_table
from tapweave.llm.repeats import drop_repeats
from tapweave.llm.tasks import limit_arrow_batch_bytes
from tapweave.llm.tokenizing import get_tokenizer_path
from tapweave.llm.toxicity import drop_toxic
from tapweave.llm.unigram import Vocabulary, encode_pieces
from tapweave.storage import materialize_with_cleanup


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labels, or the starter lexicon if there are none."""
    limit_arrow_batch_bytes(spark)
    return drop_toxic(
        docs, lexicon_from_labels(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and only one row per id."""
    limit_arrow_batch_bytes(spark)
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines and passages, drop fully duplicated documents, and recompute ``n_chars``."""
    limit_arrow_batch_bytes(spark)
    deduped_df = drop_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def as_piece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with SentencePiece, returning ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``."""
    limit_arrow_batch_bytes(spark)
    return encode_pieces(docs, Vocabulary.read(get_tokenizer_path(PIECE_MODEL)))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("minhash_near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("benchmark_decontamination", without_benchmark_leaks),
    ("sentencepiece_encoding", as_piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each result is materialized as Parquet under ``spark.checkpoint.dir`` and read back. A stage's intermediate tables
    are released before the next stage starts.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs
