from __future__ import annotations

import random
import string
from collections import Counter, defaultdict

from pyspark.sql.functions import col

from tapweave.llm import queries
from tapweave.llm.repeats import drop_repeats, remove_repeats_with_spans
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_clashing_columns,
)


def normalize_words(line: bytes) -> tuple[str, ...]:
    return tuple(
        word.decode().lower().strip(string.punctuation) for word in line.split()
    )


def expected_deduplicated_lines(texts: dict[int, str | None]) -> list[tuple]:
    seen = set()
    lines = defaultdict(list)
    duplicate_counts = defaultdict(Counter)
    for doc_id, text in sorted(texts.items()):
        for line in (text or "").encode().replace(b"\n", b"\n\xff").split(b"\xff"):
            words = normalize_words(line)
            lines[doc_id].append((line, words, words in seen))
            if words in seen:
                duplicate_counts[words][doc_id] += 1
            seen.add(words)

    def is_incidental_duplicate(words: tuple[str, ...], doc_id: int) -> bool:
        num_words = sum(map(bool, words))
        if num_words > 2 or len("".join(words).encode()) >= 20:
            return False
        count_threshold, doc_threshold = (
            (10, len(texts) / 100) if num_words == 1 else (2, len(texts) / 1000)
        )
        return not num_words or (
            len(duplicate_counts[words]) <= max(count_threshold, doc_threshold)
            and duplicate_counts[words][doc_id] <= count_threshold
        )

    def deduplicate_lines(doc_id: int) -> bytes:
        return b"".join(
            line
            for line, words, is_duplicate in lines[doc_id]
            if not is_duplicate or is_incidental_duplicate(words, doc_id)
        )

    return [
        (doc_id, text and deduplicate_lines(doc_id).decode())
        for doc_id, text in texts.items()
    ]


def remove_spans(text: str, spans: list[dict]) -> str:
    data = bytearray(text.encode())
    for span in reversed(spans):
        del data[span["start"] : span["end"]]
    return data.decode()


def test_line_deduplication_matches_sequential_reference(spark, no_broadcasts):
    rng = random.Random(1)
    line_pool = [
        *(generate_text(seed, 2 + seed % 7) for seed in range(80)),
        "",
        "Yes.",
        "  ",
    ]
    formatters = (
        str,
        str.upper,
        lambda line: f"\t{line}  \r",
        lambda line: line.replace(" ", ",  "),
    )
    texts = [
        "\n".join(
            rng.choice(formatters)(line)
            for line in [
                *rng.choices(line_pool, k=3),
                generate_text(-1, 9),
                generate_text(seed, 9),
            ]
        )
        for seed in range(100, 400)
    ]
    texts_by_id = dict(
        zip(
            rng.sample(range(-50, 500), 320),
            [*texts, *EDGE_CASE_TEXTS * 2, f"{generate_text(999, 8)}\n" * 20_000],
        )
    )
    deduplicated_df = remove_repeats_with_spans(
        with_clashing_columns(table(spark, texts_by_id.items())), passage_words=None
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        expected_deduplicated_lines(texts_by_id),
    )


def test_removes_short_boilerplate_and_keeps_incidental_duplicates(spark):
    bodies = {
        doc_id: generate_text(doc_id, 8) + "\nThe." * (doc_id % 20 == 0) + "\n"
        for doc_id in range(60)
    }
    footers = {
        doc_id: "Share\nRead more\n" + "Go to the top." * (doc_id in (0, 59))
        for doc_id in bodies
    }
    rows = [(doc_id, bodies[doc_id] + footers[doc_id]) for doc_id in bodies]
    docs_df = table(spark, [*rows, *[rows[20]] * 15, (60, "The.\n" * 12)])
    expected = [rows[0], *list(bodies.items())[1:], *[(20, bodies[20])] * 15]
    for partitioned_df in (docs_df.coalesce(1), docs_df.repartition(16)):
        assert_same_rows(drop_repeats(partitioned_df), expected)


def test_removes_mid_line_passage_and_reports_byte_offsets(spark):
    passage = generate_text(1, 60)
    short_passage = generate_text(2, 20)
    rows = [
        (1, f"first words {passage} and {short_passage}"),
        (2, f"Ünrelated start {passage} then {short_passage}"),
        (3, passage),
    ]
    deduplicated_df = remove_repeats_with_spans(table(spark, rows))
    byte_length = len(passage.encode())
    assert_same_rows(
        deduplicated_df,
        [
            (*rows[0], []),
            (
                2,
                f"Ünrelated start then {short_passage}",
                [{"start": 17, "end": 17 + byte_length + 1}],
            ),
            (3, "", [{"start": 0, "end": byte_length}]),
        ],
    )


def test_deduplicates_fifty_word_passages_at_any_offset(spark):
    sentences = generate_text(1, 3000).split()
    unpunctuated = generate_text(2, 3000).lower().replace(".", "").split()
    long_sentences = [
        f"{word}x{'.' * (i % 41 == 0)}" for i, word in enumerate(unpunctuated)
    ]
    originals = dict(
        enumerate(map(" ".join, (sentences, unpunctuated, long_sentences)))
    )
    passages = [
        text.split()[start : start + 50]
        for text in originals.values()
        for start in range(0, 2900, 53)
    ]
    contexts = {
        doc_id: (
            f"{generate_text(doc_id, 30)} own",
            f"own {generate_text(-doc_id - 1000, 30)}",
        )
        for doc_id in range(10, 175)
    }
    embedded_copies = [
        (doc_id, " ".join([prefix, *passages.pop(), suffix]))
        for doc_id, (prefix, suffix) in contexts.items()
    ]
    texts = {
        row.doc_id: row.text
        for row in remove_repeats_with_spans(
            table(spark, [*originals.items(), *embedded_copies])
        ).collect()
    }
    assert {doc_id: texts[doc_id] for doc_id in originals} == originals
    for doc_id, (prefix, suffix) in contexts.items():
        assert texts[doc_id].startswith(prefix) and texts[doc_id].endswith(suffix)
        assert len(texts[doc_id][len(prefix) : -len(suffix)].split()) <= 25


def test_removes_at_least_half_of_duplicate_with_different_sentence_and_line_boundaries(
    spark,
):
    originals = {doc_id: generate_text(doc_id, 50) for doc_id in range(60)}
    # The noise characters and misplaced boundaries are synthetic.
    separators = (
        lambda i: "### ",
        lambda i: ". " if i % 9 == 4 else " ",
        lambda i: "\n" if i % 11 == 2 else " ",
    )
    copies = [
        (
            100 + doc_id,
            "".join(
                word + separators[doc_id % 3](i)
                for i, word in enumerate(normalize_words(text.encode()))
            ),
        )
        for doc_id, text in originals.items()
    ]
    embedded_copies = [
        (doc_id, f"start{doc_id} {text}end{doc_id}") for doc_id, text in copies
    ]
    texts = {
        row.doc_id: row.text
        for row in remove_repeats_with_spans(
            table(spark, [*originals.items(), *embedded_copies])
        ).collect()
    }
    assert {doc_id: texts[doc_id] for doc_id in originals} == originals
    for doc_id, _ in embedded_copies:
        prefix, *remaining_words, suffix = texts[doc_id].split()
        assert (prefix, suffix) == (f"start{doc_id}", f"end{doc_id}") and len(
            remaining_words
        ) <= 25


def test_removes_nearly_all_of_unpunctuated_duplicate_passage(spark):
    passage = generate_text(1, 400).lower().replace(".", "")
    first, second = sorted(
        remove_repeats_with_spans(
            table(spark, [(1, f"one {passage} two"), (2, f"3 {passage} 4")])
        ).collect()
    )
    assert (
        first.removed == []
        and len(second.removed) == 1
        and len(second.text.split()) < 20
    )


def test_orders_by_rank_then_id_and_treats_duplicate_rows_as_one_document(spark):
    line = generate_text(1, 10)
    other_line = generate_text(2, 10)
    unchanged_rows = [
        (9, line, 1.0),
        (9, line, 1.0),
        (4, other_line, None),
        (5, None, None),
        (6, " ", 0.0),
    ]
    rows = [
        *unchanged_rows,
        (1, line, None),
        (2, line, float("nan")),
        (10, line, 1.0),
        (None, f"{other_line}\nown", None),
    ]
    schema = "doc_id bigint, text string, priority double"
    docs_df, expected_df = (
        with_clashing_columns(table(spark, data, schema))
        for data in (rows, [*unchanged_rows, (None, "own", None)])
    )
    for partitioned_df in (docs_df.coalesce(1), docs_df.repartition(8)):
        assert_same_rows(
            drop_repeats(partitioned_df, rank=col("priority")), expected_df
        )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats_with_spans(table(spark, [])).collect() == []


def test_query_removes_reported_spans_and_all_duplicate_lines(
    spark, data_dir, stored_texts
):
    rows = queries.texts_without_repeats(spark, data_dir).toArrow().to_pylist()
    line_deduplicated_texts = dict(expected_deduplicated_lines(stored_texts))
    assert sorted(row["doc_id"] for row in rows) == sorted(stored_texts)
    for row in rows:
        assert row["text"] == remove_spans(stored_texts[row["doc_id"]], row["removed"])
        assert len(row["text"]) <= len(line_deduplicated_texts[row["doc_id"]])
    all_words = {
        word
        for text in stored_texts.values()
        for word in normalize_words(text.encode())
    }
    assert {
        word for row in rows for word in normalize_words(row["text"].encode())
    } == all_words
