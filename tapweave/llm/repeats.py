"""Deduplicate lines and passages across a corpus by hashing, keeping the first occurrence by rank.

Two kinds of *unit* are hashed: lines and passages. Passages cover paragraphs that text extraction has merged with their
neighbours. Each is a minimal run of whole sentences with at least ``passage_words`` words, so a repeated passage of
that length or more is found anywhere in a line. Every text also gets runs of that length at content-defined anchors, so
all copies of a passage twice that long share a unit, regardless of sentence and line boundaries. Units are compared by
their words, lowercased and stripped of surrounding whitespace and ASCII punctuation.

Only digests and offsets are shuffled. Each task first deduplicates its own units map-side, so a very common line is
sent to its group only once per 130,000 units. Short lines of one or two words can also recur by chance, so their
repeats are counted across the whole corpus before any are removed.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    nanvl,
    transform,
    when,
)

from tapweave.arrays import get_bytes_and_offsets, coalesce_batches
from tapweave.joins import with_group_aggregates
from tapweave.llm.documents import (
    map_span_gaps,
    merge_spans,
    text_version_hash,
    join_findings,
)
from tapweave.llm.words import (
    WordSpans,
    to_binary_array,
    hash_sequences,
    hash_spans,
    split_batches_by_bytes,
    mix64,
    range_sums,
)
from tapweave.storage import materialize

_UNIT_SCHEMA = (
    "rank double, doc_id bigint, version int, start int, end int, digest bigint, check int, few_words tinyint,"
    " repeated boolean"
)
_ORDER_COLUMNS = ("rank", "doc_id", "version", "start")
_UNITS_PER_CHUNK = 1 << 17

# In text without sentence boundaries, about one in this many words starts a unit.
_WORDS_PER_START = 4

# Maps a short line's word count to the repeats attributable to chance: (absolute count, fraction of documents).
_CHANCE_REPEAT_THRESHOLDS = {1: (10, 0.01), 2: (2, 0.001)}


def _normalise(words: WordSpans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and byte length of each normalised word, and whether the original is capitalised."""
    # Words are separated only by whitespace, so slice each up to the start of the next and trim afterwards.
    raw = to_binary_array(words.data, np.append(words.starts, len(words.data)))
    try:
        lowered = pc.utf8_lower(raw.cast(pa.string()))
    except pa.ArrowInvalid:
        lowered = pc.utf8_lower(
            pa.array([word.decode(errors="replace") for word in raw.to_pylist()])
        )
    data, offsets = get_bytes_and_offsets(lowered)
    first_bytes = words.data[words.starts]
    second_byte_differs = words.data.take(words.starts + 1, mode="clip") != data.take(
        offsets[:-1] + 1, mode="clip"
    )
    is_capitalised = (first_bytes != data[offsets[:-1]]) | (
        (first_bytes >= 0xC0) & second_byte_differs
    )
    data, offsets = get_bytes_and_offsets(
        pc.ascii_trim(lowered, string.whitespace + string.punctuation)
    )
    return hash_spans(data, offsets[:-1], offsets[1:]), np.diff(offsets), is_capitalised


def _find_sentence_ranges(
    starts: np.ndarray, ends: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shortest ranges of at least ``num_words`` words from each sentence start and to each sentence end."""
    forward = np.searchsorted(ends, starts + num_words)
    backward = np.searchsorted(starts, ends - num_words, "right") - 1
    in_bounds = forward < len(ends)
    is_new = (backward >= 0) & (forward[backward] != np.arange(len(ends)))
    return np.append(starts[in_bounds], starts[backward[is_new]]), np.append(
        ends[forward[in_bounds]], ends[is_new]
    )


def _select_long_sentence_anchors(
    hashes: np.ndarray, borders: np.ndarray, num_words: int
) -> np.ndarray:
    """Sample start positions by hash for runs of ``num_words`` within sentences more than twice that long."""
    lengths = np.diff(borders)
    starts = np.flatnonzero(np.repeat(lengths > 2 * num_words, lengths))
    in_bounds = starts + num_words <= borders[np.searchsorted(borders, starts, "right")]
    return starts[in_bounds & (hashes[starts] % _WORDS_PER_START == 0)]


def _select_window_minimizers(
    hashes: np.ndarray, row_ids: np.ndarray, num_words: int
) -> np.ndarray:
    """Return each ``2 * num_words`` window's minimizer: the leftmost lowest-hash position where a full run fits."""
    window_size = 2 * num_words
    # Sliding minimum: the low 32 bits of each value hold its position, and each step doubles the width covered.
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, num_words + 1 - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    num_windows = max(len(hashes) - window_size + 1, 0)
    starts = (
        minima[:num_windows][row_ids[:num_windows] == row_ids[window_size - 1 :]]
        & 0xFFFFFFFF
    ).view(np.int64)
    return starts[np.diff(starts, prepend=-1) > 0]


def _find_passage_ranges(
    is_boundary: np.ndarray,
    is_capitalised: np.ndarray,
    hashes: np.ndarray,
    row_ids: np.ndarray,
    num_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ranges of all passage units. The ranges are content-defined and independent of position."""
    borders = np.flatnonzero(is_boundary)
    # When a passage is pasted mid-sentence, capitalisation is the only sign of where it starts.
    sentence_starts = np.flatnonzero(
        is_boundary[:-1] | (is_capitalised & ~np.roll(is_capitalised, 1))
    )
    starts, stops = _find_sentence_ranges(sentence_starts, borders, num_words)
    anchors = _select_long_sentence_anchors(hashes, borders, num_words)
    anchors = np.union1d(anchors, _select_window_minimizers(hashes, row_ids, num_words))
    return np.append(starts, anchors), np.append(stops, anchors + num_words)


def _find_units(
    batch: pa.RecordBatch,
    words: WordSpans,
    min_line_bytes: int,
    passage_words: int | None,
) -> pa.RecordBatch:
    hashes, lengths, is_capitalised = _normalise(words)
    row_ids = np.repeat(np.arange(len(batch)), np.diff(words.bounds))
    line_offsets = np.union1d(
        np.flatnonzero(words.data == ord("\n")) + 1, words.offsets
    )
    is_line_start = np.zeros(len(hashes) + 1, bool)
    is_line_start[np.searchsorted(words.starts, line_offsets)] = True
    lines = np.flatnonzero(is_line_start)
    num_bytes, num_words = (
        range_sums(sizes, lines[:-1], lines[1:])
        for sizes in (lengths, np.sign(lengths))
    )
    # Record the word count only for short lines that may recur by chance; all other units get 0.
    few_words = np.where(
        (num_bytes < min_line_bytes) & (num_words <= max(_CHANCE_REPEAT_THRESHOLDS)),
        num_words,
        0,
    )
    starts, stops, few_words = (
        values[num_words > 0] for values in (lines[:-1], lines[1:], few_words)
    )
    bigram_hashes = mix64(hashes + 3 * np.roll(hashes, -1))
    if passage_words:
        is_boundary = is_line_start | np.append(
            False, np.isin(words.data[words.ends - 1], list(b".!?"))
        )
        run_starts, run_stops = _find_passage_ranges(
            is_boundary, is_capitalised, bigram_hashes, row_ids, passage_words
        )
        is_valid = (row_ids[run_starts] == row_ids[run_stops - 1]) & (
            range_sums(lengths, run_starts, run_stops) > 0
        )
        starts, stops = np.append(starts, run_starts[is_valid]), np.append(
            stops, run_stops[is_valid]
        )
    # Full-line spans include their indentation and line break; spans within a line include trailing whitespace.
    line_start = line_offsets[
        np.searchsorted(line_offsets, words.starts[starts], "right") - 1
    ]
    line_end = line_offsets[np.searchsorted(line_offsets, words.ends[stops - 1])]
    is_full_line = is_line_start[starts] & is_line_start[stops]
    inner_end = np.where(
        is_line_start[stops],
        words.ends[stops - 1],
        words.starts.take(stops, mode="clip"),
    )
    return pa.record_batch(
        {
            name: batch[name].take(row_ids[starts])
            for name in ("rank", "doc_id", "version")
        }
        | {
            "start": (
                np.where(is_full_line, line_start, words.starts[starts])
                - words.offsets[row_ids[starts]]
            ).astype(np.int32),
            "end": (
                np.where(is_full_line, line_end, inner_end)
                - words.offsets[row_ids[starts]]
            ).astype(np.int32),
            "digest": hash_sequences(hashes, starts, stops).view(np.int64),
            "check": (
                hashes[starts] + range_sums(bigram_hashes, starts, stops - 1)
            ).astype(np.int32),
            "few_words": np.pad(few_words, (0, len(starts) - len(few_words))).astype(
                np.int8
            ),
        }
    )


def _differs_from_previous(table: pa.Table, names: tuple[str, ...]) -> np.ndarray:
    differs = np.zeros(len(table), bool)
    differs[:1] = True
    for column in table.select(names).columns:
        for values in (column.fill_null(0).to_numpy(), column.is_null().to_numpy()):
            differs[1:] |= values[1:] != values[:-1]
    return differs


def _merge_overlapping(units: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent units within each document, keeping the first and extending its ``end``."""
    units = units.sort_by(
        [(name, "ascending") for name in ("doc_id", "version", "start")]
    )
    doc_offsets = np.cumsum(_differs_from_previous(units, ("doc_id", "version"))) << 32
    running_max_end = np.maximum.accumulate(doc_offsets + units["end"].to_numpy())
    is_span_start = (
        doc_offsets + units["start"].to_numpy() > np.append(0, running_max_end)[:-1]
    )
    ends = (running_max_end - doc_offsets)[np.roll(is_span_start, -1)].astype(np.int32)
    return units.filter(is_span_start).set_column(
        units.column_names.index("end"), "end", pa.array(ends)
    )


def _mark_local_repeats(units: pa.Table) -> pa.Table:
    """Flag and merge units that repeat an earlier one in this chunk, so they need not be grouped by digest later."""
    digests = units["digest"].to_numpy()
    digest_order = np.argsort(digests)
    match_indices = np.flatnonzero(np.diff(digests[digest_order]) == 0)
    rows = digest_order[np.union1d(match_indices, match_indices + 1)]
    sort_keys = [(name, "ascending") for name in ("digest", "check", *_ORDER_COLUMNS)]
    candidates = (
        units.take(rows).append_column("row", pa.array(rows)).sort_by(sort_keys)
    )
    is_group_start = _differs_from_previous(candidates, ("digest", "check"))
    dense_rank = np.cumsum(
        is_group_start | _differs_from_previous(candidates, _ORDER_COLUMNS)
    )
    is_repeat = np.zeros(len(units), bool)
    is_repeat[candidates["row"].to_numpy()] = dense_rank > np.maximum.accumulate(
        dense_rank * is_group_start
    )
    unresolved = units.filter(~is_repeat)
    is_short = units["few_words"].to_numpy() > 0
    short_repeats = units.filter(is_repeat & is_short)
    confirmed_repeats = units.filter(is_repeat & ~is_short)
    combined = pa.concat_tables(
        [unresolved, short_repeats, _merge_overlapping(confirmed_repeats)]
    )
    return combined.append_column(
        "repeated", pa.array(np.arange(len(combined)) >= len(unresolved))
    )


def _hash_units(
    batches: Iterator[pa.RecordBatch], min_line_bytes: int, passage_words: int | None
) -> Iterator[pa.RecordBatch]:
    tokenized = (
        (batch, WordSpans.of(batch["text"]))
        for batch in split_batches_by_bytes(batches)
    )
    units = (
        _find_units(batch, words, min_line_bytes, passage_words)
        for batch, words in tokenized
        if len(words.starts)
    )
    for chunk in coalesce_batches(units, _UNITS_PER_CHUNK):
        yield from _mark_local_repeats(chunk).to_batches()


def _filter_frequent_repeats(repeats: DataFrame, num_documents: int) -> DataFrame:
    """Return the short-line repeats that exceed the chance thresholds, either across documents or within one."""
    line_key = ["digest", "check"]
    by_document = repeats.groupBy(
        *line_key, "few_words", "rank", "doc_id", "version"
    ).agg(expr("collect_set(struct(start, `end`)) AS spans"))
    exceeds_threshold = " OR ".join(
        f"few_words = {words} AND (documents > {max(count, int(fraction * num_documents))} OR size(spans) > {count})"
        for words, (count, fraction) in _CHANCE_REPEAT_THRESHOLDS.items()
    )
    with_doc_counts = with_group_aggregates(
        by_document, line_key, ["count(*) AS documents"], "doc_id, version"
    )
    return with_doc_counts.filter(exceeds_threshold).selectExpr(
        "doc_id", "version", "inline(spans)"
    )


def _find_repeated_spans(
    docs: DataFrame, rank: Column | None, min_line_bytes: int, passage_words: int | None
) -> DataFrame:
    rows = docs.select(
        nanvl(lit(rank).cast("double"), lit(None)).alias("rank"),
        col("doc_id").cast("bigint").alias("doc_id"),
        text_version_hash().alias("version"),
        col("text").cast("string").alias("text"),
    )
    units = rows.mapInArrow(
        partial(
            _hash_units, min_line_bytes=min_line_bytes, passage_words=passage_words
        ),
        _UNIT_SCHEMA,
    )
    order_by = ", ".join(f"{name} NULLS LAST" for name in _ORDER_COLUMNS)
    repeats = materialize(
        units.withColumn(
            "salt", expr("if(repeated, hash(doc_id, version, start), NULL)")
        )
        .withColumn(
            "place",
            expr(f"rank() OVER (PARTITION BY digest, check, salt ORDER BY {order_by})"),
        )
        .filter("repeated OR place > 1")
        .withColumns(
            {
                name: expr(f"if(few_words > 0, {name}, NULL)")
                for name in ("digest", "check")
            }
        )
        .drop("salt", "place", "repeated"),
        "repeats",
    )
    num_documents = rows.drop("text").distinct().count()
    return (
        repeats.filter("few_words = 0")
        .select("doc_id", "version", "start", "end")
        .union(_filter_frequent_repeats(repeats.filter("few_words > 0"), num_documents))
        .groupBy("doc_id", "version")
        .agg(
            expr("sort_array(collect_list(start)) AS starts"),
            expr("sort_array(collect_list(`end`)) AS ends"),
        )
        .selectExpr("doc_id", "version", f"{merge_spans('starts', 'ends')} AS found")
    )


def _apply_to_text_bytes(spans: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the bytes of ``text``, or return null if ``spans`` is null.

    The single-element array ensures that each text is cast to binary once rather than once per span.
    """
    return when(
        spans.isNotNull(), transform(array(col("text").cast("binary")), func)[0]
    )


def _extend_over_line_breaks(spans: Column, data: Column) -> Column:
    """Extend a span over the trailing line break when its merged passages cover a whole line."""

    def is_line_start(offset: Column) -> Column:
        return (offset == 0) | (data.substr(offset, lit(1)) == lit(b"\n"))

    def extend_span(span: Column) -> Column:
        covers_line = (
            is_line_start(span["start"])
            & ~is_line_start(span["end"])
            & is_line_start(span["end"] + 1)
        )
        return span.withField("end", span["end"] + covers_line.cast("int"))

    return transform(spans, extend_span)


def _remaining_text(spans: Column) -> Column:
    def remove_spans(data: Column) -> Column:
        segments = map_span_gaps(
            _extend_over_line_breaks(spans, data),
            F.length(data),
            lambda pos, length: data.substr(pos, length),
        )
        return concat_ws("", segments.cast("array<string>"))

    return coalesce(_apply_to_text_bytes(spans, remove_spans), "text")


def remove_repeats_with_spans(
    docs: DataFrame,
    rank: Column | None = None,
    min_line_bytes: int = 20,
    passage_words: int | None = 25,
) -> DataFrame:
    """Return every row of ``docs`` with duplicate lines and passages removed from ``text``, plus a ``removed`` column.

    ``removed`` lists the deleted spans as (``start``, ``end``) byte offsets in the original UTF-8 text, end exclusive.
    The first occurrence is kept, ordered by the row's numeric ``rank``, then ``doc_id``, then offset, with nulls last.
    ``passage_words=None`` hashes lines only.

    Every line containing a word is a unit. Lines of one or two words totalling fewer than ``min_line_bytes`` bytes can
    recur by chance, so they have higher thresholds. A one-word line is removed if it is repeated in more than 10
    documents and more than 1% of all documents, and also from any document that repeats it more than 10 times. For
    two-word lines the thresholds are 2 and 0.1%. ``min_line_bytes=0`` removes every repeated line.

    Null, empty and blank texts are unchanged. Rows with the same rank, id and text are treated as one document and get
    the same result. An existing ``removed`` column is overwritten and all other columns are preserved. Empty input
    produces no rows.
    """
    joined, spans = join_findings(
        docs, _find_repeated_spans(docs, rank, min_line_bytes, passage_words)
    )
    removed = coalesce(
        _apply_to_text_bytes(spans, lambda data: _extend_over_line_breaks(spans, data)),
        array(),
    )
    return joined.withColumns(
        {"text": _remaining_text(spans), "removed": removed}
    ).drop(spans)


def drop_repeats(
    docs: DataFrame,
    rank: Column | None = None,
    min_line_bytes: int = 20,
    passage_words: int | None = 25,
) -> DataFrame:
    """Like ``remove_repeats_with_spans``, but add no column and drop rows that deduplication leaves blank."""
    joined, spans = join_findings(
        docs, _find_repeated_spans(docs, rank, min_line_bytes, passage_words)
    )
    deduped = joined.withColumn("text", _remaining_text(spans))
    return deduped.filter(spans.isNull() | col("text").rlike(r"\S")).drop(spans)
