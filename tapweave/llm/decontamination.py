"""Detect and remove benchmark contamination in training documents by n-gram overlap, using only Spark SQL.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An *n-gram* is ``ngram_size``
consecutive words of a benchmark item, or all the words of a shorter item. The benchmark's n-gram hashes are broadcast
as a set, and every document n-gram is looked up in it during the scan. An n-gram's text is built and compared with
the item's words only when its hash matches, and only matches are shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    expr,
    flatten,
    lit,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
)

from tapweave.joins import is_broadcastable
from tapweave.llm.documents import (
    map_span_gaps,
    select_id_and_text,
    merge_spans,
    text_version_hash,
    join_findings,
)
from tapweave.storage import materialize

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"

# Maximum number of hashes to broadcast (about 250 MB). Larger sets fall back to a shuffle join.
BROADCAST_HASHES = 8_000_000


def _words() -> Column:
    lowercased = translate(
        col("text").cast("string"), string.ascii_uppercase, string.ascii_lowercase
    )
    return coalesce(regexp_extract_all(lowercased, lit(_WORD), 0), array()).alias(
        "words"
    )


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return one row per distinct n-gram with its ``phrase``, ``hash``, ``length`` and the ``items`` containing it."""
    if ngram_size < 1:
        raise ValueError("a window needs at least one word")
    starts = f"sequence(1, greatest(size(words) - {ngram_size - 1}, 1))"
    return materialize(
        benchmark.select(col("item_id").cast("string").alias("item"), _words())
        .filter("size(words) > 0")
        .selectExpr(
            "item",
            f"explode(transform({starts}, start -> slice(words, start, {ngram_size}))) AS words",
        )
        .groupBy(
            *map(
                expr,
                (
                    "array_join(words, ' ') AS phrase",
                    "xxhash64(words) AS hash",
                    "size(words) AS length",
                ),
            )
        )
        .agg(collect_set("item").alias("items")),
        "windows",
    )


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int
) -> DataFrame:
    """Return ``n_words``, the matched ``items`` and the matched word ``spans`` per ``doc_id`` and ``version``."""
    ngrams = _build_benchmark_ngrams(benchmark, ngram_size)
    num_hashes, num_bytes, lengths = ngrams.selectExpr(
        "count(*)",
        "sum(octet_length(concat_ws(' ', phrase, items)) + 16 * size(items) + 64)",
        "collect_set(length)",
    ).first()
    hashes = ngrams.select(col("hash").alias("known")).distinct()
    phrases = ngrams.select("phrase", "items")
    ngram_expr = "slice(words, start + 1, length)"
    return (
        select_id_and_text(docs)
        .select("doc_id", text_version_hash().alias("version"), _words())
        .select("*", explode_outer(lit(lengths or [ngram_size])).alias("length"))
        .selectExpr(
            "*",
            "explode_outer(sequence(0, greatest(size(words) - length, 0))) AS start",
        )
        # Whole-stage codegen evaluates columns lazily, so a phrase is built only for rows that pass the filter.
        .selectExpr(
            "doc_id",
            "version",
            "size(words) AS n_words",
            "start",
            "least(start + length, size(words)) AS stop",
            f"xxhash64({ngram_expr}) AS hash",
            f"array_join({ngram_expr}, ' ') AS phrase",
        )
        .join(
            broadcast(hashes) if num_hashes <= BROADCAST_HASHES else hashes,
            expr("hash = known"),
            "left",
        )
        # Always keep the first n-gram so that documents without matches still produce a row.
        .filter("known IS NOT NULL OR start = 0")
        .join(
            broadcast(phrases) if is_broadcastable(num_bytes) else phrases,
            "phrase",
            "left",
        )
        .groupBy("doc_id", "version", "n_words")
        .agg(
            expr("sort_array(array_distinct(flatten(collect_set(items)))) AS items"),
            expr("collect_set(if(items IS NULL, NULL, (start, stop))) AS hits"),
        )
        .selectExpr(
            "*", "sort_array(hits.start) AS starts", "sort_array(hits.stop) AS stops"
        )
        .selectExpr(
            "doc_id",
            "version",
            "n_words",
            "items",
            f"{merge_spans('starts', 'stops')} AS spans",
        )
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Compare documents with a ``benchmark`` of ``item_id`` and ``text``, and return one row per document.

    The columns are ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by a matching n-gram),
    ``contaminated``, ``items`` (the ids of the matched items, as sorted strings) and ``spans`` (the runs of matched
    words as zero-based ``start`` and exclusive ``end``).

    Null or empty text has no words, in either table. An item with a null id still matches but is not listed. Duplicate
    items count once, as do rows with the same ``doc_id`` and text; a null ``doc_id`` is treated like any other id.
    Other columns are ignored. If the benchmark is empty, no document is contaminated.
    """
    return _scan_documents(docs, benchmark, ngram_size).selectExpr(
        "doc_id",
        "bigint(n_words) AS n_words",
        "aggregate(spans, 0L, (sum, span) -> sum + span.end - span.start) AS n_hit",
        "size(spans) > 0 AS contaminated",
        "items",
        "spans",
    )


def _find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int
) -> DataFrame:
    contaminated = _scan_documents(docs, benchmark, ngram_size).filter(
        "size(spans) > 0"
    )
    return contaminated.selectExpr("doc_id", "version", "spans AS found")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Drop rows that contain a benchmark n-gram, preserving all columns. Rows with null or empty text are kept."""
    joined, spans = join_findings(
        docs, _find_contaminated_spans(docs, benchmark, ngram_size)
    )
    return joined.filter(spans.isNull()).drop(spans)


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Remove matched words and their trailing separators from each row's text, leaving everything else unchanged."""
    joined, spans = join_findings(
        docs, _find_contaminated_spans(docs, benchmark, ngram_size)
    )

    def concat_unmatched(words: Column) -> Column:
        return array_join(
            flatten(
                map_span_gaps(
                    spans, F.size(words), lambda pos, size: F.slice(words, pos, size)
                )
            ),
            "",
        )

    # Wrap in a single-element array so the text is tokenized once, regardless of the number of spans.
    words = array(regexp_extract_all("text", lit(f"{_WORD}[{_SEPARATORS}]*"), 0))
    cleaned_text = concat(
        regexp_extract("text", f"^[{_SEPARATORS}]*", 0),
        transform(words, concat_unmatched)[0],
    )
    return joined.withColumn(
        "text", when(spans.isNull(), col("text")).otherwise(cleaned_text)
    ).drop(spans)
