from __future__ import annotations

import pytest

from tapweave.llm import queries
from tapweave.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_clashing_columns,
    tokenize,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEM_SCHEMA = "item_id bigint, text string"
QUESTION = generate_text(1, 30)


def reference_scan(docs: list[tuple], items: list[tuple]) -> set[tuple]:
    tokenized_items = [
        (item_id, tokenize(text, WORD_PATTERN)) for item_id, text in items
    ]
    ngrams = [
        (item_id, words[i : i + 10])
        for item_id, words in tokenized_items
        for i in range(max(len(words) - 9, 1))
    ]
    rows = set()
    for doc_id, text in docs:
        words = tokenize(text, WORD_PATTERN)
        hits = [
            (item_id, range(i, i + len(ngram)))
            for item_id, ngram in ngrams
            for i in range(len(words))
            if ngram and words[i] == ngram[0] and words[i : i + len(ngram)] == ngram
        ]
        matched_ids = ",".join(
            sorted({str(item_id) for item_id, _ in hits if item_id is not None})
        )
        rows.add(
            (
                doc_id,
                len(words),
                len({i for _, positions in hits for i in positions}),
                bool(hits),
                matched_ids,
            )
        )
    return rows


@pytest.mark.parametrize("large_benchmark", [False, True])
def test_find_contamination_matches_brute_force(spark, request, large_benchmark):
    if large_benchmark:
        request.getfixturevalue("no_broadcasts")
    words = QUESTION.split()
    items = [
        (10, QUESTION),
        (10, QUESTION),
        (9, " ".join(words[5:20])),
        (2, "ONE"),
        (3, "o'clock they"),
        (4, None),
    ]
    items += [(5, "?!"), (6, "la " * 12), (7, "ä é"), (None, "nameless item")]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(words[3 : 3 + length]) for length in (9, 10, 11)),
        f"{generate_text(2, 20_000)} {'_'.join(words).replace('a', 'A')}\n{generate_text(3, 5)} {QUESTION}",
        *("la " * 9, "la " * 40, "a nameless, item", "someone"),
    ]
    docs = [*enumerate(texts), (3, "one"), (None, QUESTION), (None, "clean")]
    result_df = find_contamination(
        *map(
            with_clashing_columns,
            (table(spark, docs), table(spark, items, ITEM_SCHEMA)),
        )
    )
    summary_df = result_df.selectExpr(
        "doc_id", "n_words", "n_hit", "contaminated", "array_join(items, ',')"
    )
    assert_same_rows(summary_df, reference_scan(docs, items))


def test_removes_contaminated_documents_or_spans(spark):
    clean_rows = [(1, None), (2, ""), (None, generate_text(2, 40)), (4, "the same id")]
    rows = [
        *clean_rows,
        (4, f"« (Before) {QUESTION} Between: {QUESTION}"),
        (None, f"-- {QUESTION} after."),
    ]
    docs_df = with_clashing_columns(table(spark, rows))
    items_df = table(spark, [(1, QUESTION)], ITEM_SCHEMA)
    assert_same_rows(
        drop_contaminated(docs_df, items_df),
        with_clashing_columns(table(spark, clean_rows)),
    )
    trimmed_rows = [*clean_rows, (4, "« (Before) Between: "), (None, "-- after.")]
    assert_same_rows(
        remove_contaminated_spans(docs_df, items_df),
        with_clashing_columns(table(spark, trimmed_rows)),
    )


def test_handles_empty_documents_or_benchmark(spark):
    result_df = find_contamination(
        table(spark, [(1, "a b")]), table(spark, [], ITEM_SCHEMA)
    )
    assert_same_rows(result_df, [(1, 2, 0, False, [], [])])
    assert (
        find_contamination(
            table(spark, []), table(spark, [(1, QUESTION)], ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_sql_and_avoids_python_udfs_and_ngram_shuffle(
    spark, data_dir, database, capsys
):
    result_df = queries.benchmark_overlap(spark, data_dir)
    result_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("BroadcastHashJoin") == 2 and not any(
        node in plan for node in ("Python", "Arrow", "SortMerge")
    )
    assert_same_rows(result_df, database.sql(queries.BENCHMARK_OVERLAP_SQL).fetchall())
