"""Toxicity scoring tests. The insults and their obfuscated variants are synthetic."""

from __future__ import annotations

import os
import zlib

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from tapweave.llm import queries
from tapweave.llm.folding import TextNormaliser
from tapweave.llm.lexicon_learning import learn_lexicon
from tapweave.llm.toxicity import (
    DEFAULT_LEXICON,
    Lexicon,
    LexiconMatcher,
    drop_toxic,
    score_toxicity,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_text,
    generate_text,
    table,
    with_clashing_columns,
)

EXAMPLE_SCHEMA = "text string, toxic int"
LEXICON = Lexicon(
    {"oaf": 1.0, "oaf*": 0.5, "big oaf": 2.0, "rat": 0.25},
    ["lab rat", "rat race*"],
    damping_words=10,
)


@pytest.fixture(scope="module")
def fold() -> TextNormaliser:
    return TextNormaliser()


@pytest.fixture(scope="module")
def matcher() -> LexiconMatcher:
    return LexiconMatcher(LEXICON)


@pytest.mark.parametrize(
    "word",
    [
        "LOSERS!",
        "l0$3r5",
        "1osers",
        "ｌｏｓｅｒｓ",
        "lоѕеrѕ",
        "lo\u200bse\u0336rs",
        "𝐥𝐨𝐬𝐞𝐫𝐬",
    ],
)
def test_normalizes_obfuscated_words(fold, word):
    assert fold(f"(@{word})") == fold("losers")


def test_normalization_preserves_numbers_and_accents_and_is_idempotent(fold):
    assert fold("455  a55, id!ot! an\u0303o $5") == " 455 ass idiot año $5 "
    normalized = fold(
        " ".join(
            chr(code_point)
            for code_point in range(0x20000)
            if not 0xD800 <= code_point < 0xE000
        )
    )
    assert fold(normalized) == normalized


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["oaf", "oafs", "loaf", "big", "rat", "rats", "lab", "race", "races"]
        ),
        max_size=12,
    )
)
def test_density_matches_word_by_word_reference(matcher, words):
    padded, weight = ["", *words, ""], 0
    for prev_word, word, next_word in zip(padded, padded[1:], padded[2:]):
        is_allowlisted = prev_word == "lab" or next_word.startswith("race")
        weight += {
            "oaf": 1,
            "oafs": 0.5,
            "big": 2 * (next_word == "oaf"),
            "rat": 0.25 * (not is_allowlisted),
        }.get(word, 0)
    assert matcher.density(",\n".join(words).upper()) == weight / (len(words) + 10)


def test_scores_edge_case_rows_and_drops_only_those_with_high_insult_density(spark):
    benign_texts = [
        *EDGE_CASE_TEXTS,
        "An idiot-proof trash can",
        f"{generate_text(1, 50_000)} idiot",
    ]
    benign_rows = [*enumerate(benign_texts), (3, "one"), (None, "no id")]
    docs_df = with_clashing_columns(
        table(
            spark,
            [
                *benign_rows,
                (20, "You 1d10t!"),
                (21, f"{generate_text(1, 5000)} {'m0ron ' * 99}"),
            ],
        )
    )
    scores = {row.doc_id: row.score for row in score_toxicity(docs_df).collect()}
    assert (
        0
        < scores[0]
        == scores[1]
        == scores[7]
        < scores[8]
        < 0.7
        <= scores[20]
        < scores[21]
        <= 1
    )
    assert_same_rows(
        drop_toxic(docs_df), with_clashing_columns(table(spark, benign_rows))
    )
    assert score_toxicity(table(spark, [])).collect() == []


def test_learns_words_and_stems_without_bias_from_near_duplicates(spark):
    toxic_texts = [
        f"{generate_text(seed, 50)} zorb{'aeiou'[seed % 5]}{'xyz'[seed % 3]} gnarf"
        for seed in range(30)
    ]
    near_duplicates = [mutate_text(toxic_texts[0], seed, 0.02) for seed in range(200)]
    benign_texts = [f"{generate_text(seed, 50)} trash" for seed in range(100, 400)]
    rows = [
        *((text, 1) for text in toxic_texts + near_duplicates),
        *((text, 0) for text in benign_texts + EDGE_CASE_TEXTS),
        ("gnarf", None),
    ]
    lexicon = learn_lexicon(
        with_clashing_columns(table(spark, rows, EXAMPLE_SCHEMA)),
        Lexicon({"trash": 0.9, "oaf": 0.8}),
    )
    assert set(lexicon.terms) == {"trash", "oaf", "zorb*", "gnarf"}
    assert (
        lexicon.terms["trash"] < 0.01
        and lexicon.terms["oaf"] == 0.8
        and lexicon.terms["gnarf"] > 0.9
    )
    density = LexiconMatcher(lexicon).density
    assert (
        lexicon.score(density(benign_texts[0])) < 0.1
        and lexicon.score(density(f"{generate_text(999, 50)} z0rbqq GNARF")) > 0.7
    )


def test_counts_examples_sharing_a_passage_but_ignores_duplicates(spark, no_broadcasts):
    toxic_texts = [
        f"{generate_text(-1, 50)} {generate_text(seed, 40)} gnarf"
        for seed in range(10, 50)
    ]
    duplicates = [
        *toxic_texts * 2,
        *(f"{toxic_texts[0]} {word}" for word in ("again", "anew")),
        toxic_texts[0],
    ]
    rows = [
        *((text, 1) for text in toxic_texts + duplicates),
        *((generate_text(seed, 50), 0) for seed in range(100, 200)),
        (toxic_texts[1], 0),
    ]
    lexicon = learn_lexicon(table(spark, rows, EXAMPLE_SCHEMA), Lexicon({"gnarf": 0.5}))
    assert lexicon.terms["gnarf"] == (40 + 0.5) / (40 + 1 + 1)


@pytest.mark.parametrize("rows", [[], [("only toxic examples", 1)]], ids=len)
def test_keeps_default_weights_when_a_class_is_missing(spark, rows):
    lexicon = learn_lexicon(table(spark, rows, EXAMPLE_SCHEMA))
    assert (
        sorted(lexicon.terms.values()) == sorted(DEFAULT_LEXICON.terms.values())
        and lexicon.slope == DEFAULT_LEXICON.slope
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_dir):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    flipped_labels_df = labels_df.withColumn(
        "toxic", expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    )
    assert queries.lexicon_from_labels(
        docs_df, labels_df
    ) == queries.lexicon_from_labels(docs_df.repartition(3), flipped_labels_df)


def test_held_out_predictions_meet_recall_and_precision_thresholds(spark):
    dataset_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{dataset_dir}/labels.parquet").to_pylist()
    }
    rows = queries.toxicity_scores(spark, dataset_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    predictions_and_labels = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives, false_negatives, false_positives = map(
        predictions_and_labels.count, [(1, 1), (0, 1), (1, 0)]
    )
    assert (
        true_positives / (true_positives + false_negatives) >= 0.9
        and true_positives / (true_positives + false_positives) >= 0.95
    )
