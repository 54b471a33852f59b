from __future__ import annotations

import pyarrow as pa
import pytest

from tapweave.llm import queries
from tapweave.llm.license_texts import TEMPLATES
from tapweave.llm.licenses import LicenseScanner, choose_lsh_parameters, scan_licenses
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_text,
    generate_text,
    table,
    with_clashing_columns,
    tokenize,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def get_shingles(text: str) -> set[tuple[str, str]]:
    words = tokenize(text, WORD_PATTERN)
    return set(zip(words, words[1:]))


def test_each_template_matches_only_its_license_at_any_offset():
    scanner = LicenseScanner(TEMPLATES, 0.8, 1e-6)
    for name, template in TEMPLATES:
        commented = template.upper().replace("\n", "\n * ")
        texts = [
            f"{generate_text(1, offset)} {commented} {generate_text(2, offset % 3)}"
            for offset in (0, 7, 31, 64, 127, 250)
        ]
        results = scanner.scan(pa.array(texts)).to_pylist()
        assert [[match["license"] for match in matches] for matches in results] == [
            [name]
        ] * 6


def test_edited_text_matches_iff_containment_meets_threshold():
    template = generate_text(1, 90)
    other_templates = [
        (f"other{seed}", generate_text(seed, 90)) for seed in range(2, 30)
    ]
    scanner = LicenseScanner([("mine", template), *other_templates], 0.8, 1e-6)
    # Pad with excerpts from other templates to minimize each window's similarity to the target template.
    noise = " ".join(" ".join(text.split()[:30]) for _, text in other_templates)
    texts = [
        f"{noise[seed:]} {mutate_text(template, seed, 0.1)} {noise}"
        for seed in range(200)
    ]
    containments = [
        len(get_shingles(text) & get_shingles(template)) / len(get_shingles(template))
        for text in texts
    ]
    actual = [
        [match["containment"] for match in matches]
        for matches in scanner.scan(pa.array(texts)).to_pylist()
    ]
    assert (
        actual == [[score] if score >= 0.8 else [] for score in containments]
        and 40 < actual.count([]) < 160
    )


@pytest.mark.parametrize("similarity", [0.05, 0.3, 1.0])
def test_lsh_parameters_meet_target_miss_rate(similarity):
    bands, rows = choose_lsh_parameters(similarity, 1e-6)
    assert (1 - similarity**rows) ** bands <= 1e-6


def test_handles_edge_cases_and_reports_match_offsets(spark):
    long_text = generate_text(1, 100_000)
    end = len(long_text.encode())
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "GNU General Public License, version 4",
                "MIT",
                "License",
            ]
        ),
        (3, "one"),
    ]
    expected = [(doc_id, [], []) for doc_id, _ in rows]
    rows += [
        (None, "É: MIT License or CC BY-NC 4.0, not the\nMIT license"),
        (11, f"{long_text} ISC License"),
    ]
    spans = [
        ("MIT", 4, 15),
        ("CC-BY-NC-4.0", 19, 31),
        ("MIT", 41, 52),
        ("ISC", end + 1, end + 12),
    ]
    matches = [
        {"license": name, "containment": 1.0, "start": start, "end": stop}
        for name, start, stop in spans
    ]
    expected += [
        (None, ["CC-BY-NC-4.0", "MIT"], matches[:3]),
        (11, ["ISC"], matches[3:]),
    ]
    assert_same_rows(
        scan_licenses(with_clashing_columns(table(spark, rows)).coalesce(1)), expected
    )
    assert scan_licenses(table(spark, [])).collect() == []


def test_breaks_ties_by_license_name():
    scanner = LicenseScanner(
        [("b", "the same words"), ("a", "The same words."), ("none", "")], 0.8, 1e-6
    )
    assert [
        match["license"]
        for match in scanner.scan(pa.array(["the same words"]))[0].as_py()
    ] == ["a"]


def test_query_matches_substring_search(spark, data_dir, stored_texts):
    def normalize(text: str) -> str:
        return f" {' '.join(tokenize(text, WORD_PATTERN))} "

    templates = [(name, normalize(template)) for name, template in TEMPLATES]
    texts = {doc_id: normalize(text) for doc_id, text in stored_texts.items()}
    expected = [
        (doc_id, sorted({name for name, template in templates if template in text}))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        queries.document_licenses(spark, data_dir).select("doc_id", "licenses"),
        expected,
    )
    assert any(names for _, names in expected)
