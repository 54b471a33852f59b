from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tapweave.llm import near_duplicates, queries
from tapweave.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_text,
    generate_text,
    min_id_per_component,
    table,
    with_clashing_columns,
    tokenize,
)


def expected_duplicate_groups(
    texts: dict[int, str | None], shingle_size: int
) -> list[tuple]:
    sizes, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = tokenize(text, r"[^\x20\x09-\x0D]+")
        shingles = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        sizes[doc_id] = len(shingles)
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    edges = (
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap >= 80 * (sizes[a] + sizes[b] - overlap)
    )
    return [
        (doc_id, sizes[doc_id], min_id, doc_id == min_id)
        for doc_id, min_id in min_id_per_component(texts, edges).items()
    ]


def test_query_matches_brute_force(spark, data_dir, stored_texts):
    assert_same_rows(
        queries.near_duplicate_documents(spark, data_dir),
        expected_duplicate_groups(stored_texts, 2),
    )


def test_small_tiles_find_all_matches_in_large_groups_chains_and_edge_cases(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(near_duplicates, "_FIRST_BLOCK_WEIGHT", 4 * 512)
    monkeypatch.setattr(near_duplicates, "_SECOND_BLOCK_WEIGHT", 20 * 512)
    numbers = [str(number) for number in range(900)]
    long_text = generate_text(3, 60_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[generate_text(4, 30)] * 100,
        *(
            mutate_text(generate_text(1, 120), seed, seed % 5 / 80)
            for seed in range(250)
        ),
        *(" ".join(numbers[start : start + 100]) for start in range(0, 800, 10)),
        *(
            f"{generate_text(2, 20)} {generate_text(seed, 6)}"
            for seed in range(100, 160)
        ),
        *(
            long_text,
            mutate_text(long_text, 1, 0.02),
            "ONE",
            "a b c d e",
            "A b c d e f",
            "p q r s",
            "p q r s t",
            "É é",
            "é é",
        ),
    ]
    by_id = dict(zip(np.random.default_rng(1).permutation(len(texts)).tolist(), texts))
    result_df = find_near_duplicates(
        with_clashing_columns(table(spark, by_id.items())),
        SimilarityConfig(shingle_words=2),
    )
    assert_same_rows(result_df.drop("n_rows"), expected_duplicate_groups(by_id, 2))


def test_templated_pages_are_compared_only_with_near_duplicates(spark, monkeypatch):
    tile_row_counts = []
    second_tiles = near_duplicates._second_tiles

    def spy_second_tiles(blocks_df):
        tile_row_counts.append(second_tiles(blocks_df).count())
        return second_tiles(blocks_df)

    monkeypatch.setattr(near_duplicates, "_second_tiles", spy_second_tiles)
    monkeypatch.setattr(near_duplicates, "_FIRST_BLOCK_WEIGHT", 4 * 512)
    monkeypatch.setattr(near_duplicates, "_SECOND_BLOCK_WEIGHT", 8 * 512)
    pages = [
        f"{generate_text(0, 140)} {generate_text(seed, 21)}" for seed in range(1, 301)
    ]
    # A page has 160 shingles, so adding 40 words puts Jaccard similarity exactly at the threshold and 41 just below.
    extended_pages = [
        f"{page} {generate_text(-i, 39 + i % 3)}"
        for i, page in enumerate(pages[:90], 1)
    ]
    texts = dict(
        enumerate([*pages, *extended_pages, *(f"{page} again" for page in pages[60:])])
    )
    rows = [*texts.items(), (5, texts[5]), (6, generate_text(-999, 20))]
    result_df = find_near_duplicates(
        table(spark, rows), SimilarityConfig(shingle_words=2)
    )
    assert_same_rows(result_df.drop("n_rows"), expected_duplicate_groups(texts, 2))
    assert tile_row_counts[0] < 3 * len(texts)


def test_finds_all_matches_without_rare_shingles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_FIRST_BLOCK_WEIGHT", 4 * 512)
    monkeypatch.setattr(near_duplicates, "_SECOND_BLOCK_WEIGHT", 12 * 512)
    rng = np.random.default_rng(2)
    texts = {
        doc_id: " ".join(map(str, rng.choice(60, 42, replace=False)))
        for doc_id in range(400)
    }
    texts |= {
        400 + doc_id: " ".join(texts[doc_id].split()[7 + doc_id % 3 :])
        for doc_id in range(60)
    }
    result_df = find_near_duplicates(
        table(spark, texts.items()), SimilarityConfig(shingle_words=1)
    )
    assert_same_rows(result_df.drop("n_rows"), expected_duplicate_groups(texts, 1))


def test_keeps_one_row_per_group_with_all_columns(spark):
    first, second, third = (generate_text(seed, 200) for seed in range(3))
    expected = [
        (first, 1),
        (second, 4),
        (third, 6),
        (None, 7),
        (None, 8),
        (first, None),
        (first, None),
    ]
    rows = [
        *expected,
        (f"{first} more", 2),
        (first.replace(" ", "\n"), 3),
        (second, 4),
        (second, 5),
        (second, 5),
    ]
    docs_df, expected_df = (
        with_clashing_columns(table(spark, data, "text string, doc_id bigint"))
        for data in (rows, expected)
    )
    assert_same_rows(drop_near_duplicates(docs_df), expected_df)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []


def test_pairs_at_threshold_collide_at_expected_rate():
    assert SimilarityConfig().num_half_keys == 28
    config = SimilarityConfig(miss_rate=0.02)
    unions = np.random.default_rng(1).integers(0, 2**64, (20_000, 20), np.uint64)
    offsets = np.arange(len(unions)) * 18
    a, b = (
        near_duplicates._compute_half_keys(sets.ravel(), offsets, config)
        for sets in (unions[:, 2:], unions[:, :-2])
    )
    assert (a == b).mean() == pytest.approx(0.8**4, abs=0.005)
    assert ((a == b).sum(axis=1) < 2).mean() <= 0.02


def test_duplicate_id_resolution_is_independent_of_row_order(spark):
    candidates = [("a", None), ("a", "beta"), ("c", "alpha"), ("b", "alpha")]
    candidates_by_id = {1: candidates, 2: candidates[::-1]}
    rows = [
        (tag, doc_id, text and f"{text}{doc_id}")
        for doc_id, group in candidates_by_id.items()
        for tag, text in group
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, rows, "row string, doc_id bigint, text string")
    )
    assert sorted(map(tuple, deduplicated_df.collect())) == [
        ("b", 1, "alpha1"),
        ("b", 2, "alpha2"),
    ]
