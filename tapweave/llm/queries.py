"""Predefined queries over a directory of corpus Parquet tables. Each takes ``(spark, data_dir)``.

Queries write their files to a new scratch directory under ``spark.checkpoint.dir``; call the underlying operator to
keep the output. Tokenizers are loaded from ``TOKENIZER_DIR``. The ``*_SQL`` constants are independent DuckDB reference
queries for validating some of the results on small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapweave.joins import broadcast_if_small
from tapweave.llm.decontamination import find_contamination
from tapweave.llm.grid_join import link_embeddings
from tapweave.llm.lexicon_learning import learn_lexicon
from tapweave.llm.licenses import scan_licenses
from tapweave.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from tapweave.llm.repeats import remove_repeats_with_spans
from tapweave.llm.token_files import read_token_files, write_token_files
from tapweave.llm.tokenizing import tokenize_to_packed_ids, get_tokenizer_path
from tapweave.llm.toxicity import TOXICITY_THRESHOLD, Lexicon, score_toxicity
from tapweave.llm.unigram import Vocabulary, encode_pieces
from tapweave.llm.warc_pages import list_pages, write_pages
from tapweave.sources.tables import table_path
from tapweave.storage import scratch_folder

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Hold out a third of the documents from training so that scores can be evaluated against their labels.
_HELD_OUT = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def lexicon_from_labels(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Train a lexicon on the documents in ``labels`` (``doc_id``, ``toxic``), excluding the holdout set."""
    train_labels = labels.filter(f"NOT {_HELD_OUT}").select("doc_id", "toxic").dropna()
    return learn_lexicon(
        docs.select("doc_id", "text").join(broadcast_if_small(train_labels), "doc_id")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a lexicon trained on the labels, and flag the held-out documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, lexicon_from_labels(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    return scored.selectExpr(
        "doc_id",
        f"{_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) predicted",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings within each label, linking pairs with a cosine similarity of at least 0.93."""
    return link_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93, within="label"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word bigram sets have a Jaccard similarity of at least 0.8."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(
        docs, SimilarityConfig(shingle_words=2, threshold=0.8)
    ).drop("n_rows")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read them back and return each record's metadata."""
    output_dir = f"{scratch_folder(spark, 'warc')}/pages"
    write_pages(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return list_pages(spark, output_dir)


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), firsts AS (
    SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM firsts
"""


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids, and flag whether they round-trip to the original text."""
    return encode_pieces(
        read_corpus_table(spark, data_dir, "documents"),
        Vocabulary.read(get_tokenizer_path(PIECE_MODEL)),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token ids (EOS id 2) to Huffman-coded files, then read them back and summarise them."""
    output_dir = f"{scratch_folder(spark, 'tokens')}/ids"
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        tokenize_to_packed_ids(
            docs, get_tokenizer_path(BYTE_LEVEL_TOKENIZER), end_id=2
        ),
        output_dir,
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with duplicate lines and passages removed, along with the removed spans."""
    return remove_repeats_with_spans(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "text",
        "removed",
        "aggregate(removed, 0L, (sum, span) -> sum + span.end - span.start) removed_bytes",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark passage, with a digest of the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_exprs = (
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id", "n_words", "n_hit", *item_exprs, "contaminated"
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true, item_id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents)
        AS both_tables(is_item, id, text)
), places AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) words
    FROM places
), windows AS (
    SELECT id AS item_id, word, words FROM ahead WHERE is_item AND len(words) = least(n_words, 10)
), hits AS (
    SELECT id, item_id, unnest(range(place, place + len(windows.words))) AS place
    FROM ahead JOIN windows USING (word)
    WHERE NOT is_item AND ahead.words[1:len(windows.words)] = windows.words
), summary AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN summary USING (id)
WHERE NOT is_item
"""


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their positions."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))
