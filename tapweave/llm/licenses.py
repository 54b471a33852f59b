"""Find license texts, notices and names in documents.

Templates and documents are split into two-word shingles, ignoring ASCII case and punctuation. Templates are grouped by
length, and each group scans the text using sliding windows with 50% overlap, so every occurrence fits in one window.
MinHash LSH retrieves candidate templates for each window, and each candidate is verified by exact containment: the
fraction of its shingles present in the window.

Shingles absent from all of a group's templates cannot contribute to containment, so they are filtered out first. Most
windows then have too few shingles to match any template and are skipped without hashing.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapweave.llm.documents import select_id_and_text
from tapweave.llm.license_texts import TEMPLATES
from tapweave.llm.tasks import WorkerSingleton
from tapweave.llm.words import (
    NOT_ALPHANUMERIC,
    WordSpans,
    split_batches_by_bytes,
    mix64,
)

SHINGLE_WORDS = 2

# Templates with fewer shingles than this must match in full, since a single word can identify a different license.
_EXACT_MATCH_CUTOFF = 16

# Inserted words can make an occurrence longer than its template. It still fits in a window up to this length ratio.
_SLACK_FACTOR = 1.25
_MAX_HASHES = 512
_FILTER_BITS = 18

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "containment": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


def choose_lsh_parameters(similarity: float, miss_rate: float) -> tuple[int, int]:
    """Return ``(bands, rows)`` with a false negative rate of at most ``miss_rate`` at the given Jaccard similarity.

    More rows per band mean fewer false positives, so this uses as many as ``_MAX_HASHES`` allows, from one to four.
    """
    shapes = [
        (math.ceil(math.log(miss_rate) / math.log1p(-min(similarity**rows, 0.5))), rows)
        for rows in (4, 3, 2, 1)
    ]
    return next(
        (shape for shape in shapes if math.prod(shape) <= _MAX_HASHES), shapes[-1]
    )


@dataclass(frozen=True)
class _Template:
    license: str
    shingles: frozenset[int]
    needed: int


@dataclass(frozen=True)
class _Match:
    """A template match. ``places`` holds the positions of the matching shingles in the document."""

    template: _Template
    found: int
    places: list[int]

    @property
    def order(self) -> tuple:
        num_missing = len(self.template.shingles) - self.found
        return (
            num_missing - self.found,
            self.template.license,
            self.places[-1] - self.places[0],
            self.places[0],
        )


def _match_template(template: _Template, window: dict[int, int]) -> Iterator[_Match]:
    """Split a window at gaps exceeding the edit tolerance, and yield the segments with enough template shingles."""
    template_size = len(template.shingles)
    segments = []
    for position in (
        position for position, shingle in window.items() if shingle in template.shingles
    ):
        if (
            not segments
            or position - segments[-1][-1] - 1
            > _SLACK_FACTOR * template_size - template.needed
        ):
            segments.append([])
        segments[-1].append(position)
    for positions in segments:
        if (
            num_matched := len({window[position] for position in positions})
        ) >= template.needed:
            yield _Match(template, num_matched, positions)


class _BandIndex:
    """An LSH index from band keys to templates whose occurrences span at most ``stride`` shingles."""

    def __init__(
        self, templates: list[_Template], stride: int, miss_rate: float
    ) -> None:
        self._stride = stride
        self._least_needed = min(template.needed for template in templates)
        self._known = np.array(
            sorted(frozenset().union(*(template.shingles for template in templates))),
            np.uint64,
        )
        self._may_be_known = np.zeros(1 << _FILTER_BITS, bool)
        self._may_be_known[self._known >> 64 - _FILTER_BITS] = True
        # Worst case: a window has the minimum required shingles, and the rest belong to other templates.
        min_similarity = min(
            template.needed
            / min(
                len(self._known), 2 * stride + len(template.shingles) - template.needed
            )
            for template in templates
        )
        self._shape = choose_lsh_parameters(min_similarity, miss_rate)
        self._hashes = mix64(
            self._known[:, None]
            + mix64(np.arange(math.prod(self._shape), dtype=np.uint64))
        )
        self._by_band = defaultdict(list)
        for template in templates:
            for key in self._band_keys(
                np.searchsorted(
                    self._known, np.array(list(template.shingles), np.uint64)
                )
            ):
                self._by_band[key].append(template)

    def _band_keys(self, shingle_ids: np.ndarray) -> list[int]:
        return (
            mix64(self._hashes[shingle_ids].min(axis=0))
            .reshape(self._shape)
            .sum(axis=1)
            .tolist()
        )

    def matches(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, _Match]]:
        """Yield ``(row index, match)`` for each verified match in a batch of shingled texts."""
        positions = np.flatnonzero(
            self._may_be_known.take((shingles >> 64 - _FILTER_BITS).view(np.int64))
        )
        shingle_ids = np.searchsorted(self._known, shingles[positions])
        is_known = self._known.take(shingle_ids, mode="clip") == shingles[positions]
        positions = positions[is_known]
        shingle_ids = shingle_ids[is_known]
        text_starts = offsets[np.searchsorted(offsets, positions, "right") - 1]
        aligned_starts = positions - (positions - text_starts) % self._stride
        window_starts = np.union1d(
            aligned_starts, np.maximum(aligned_starts - self._stride, text_starts)
        )
        rows = np.searchsorted(offsets, window_starts, "right") - 1
        starts, stops = np.searchsorted(
            positions,
            [
                window_starts,
                np.minimum(window_starts + 2 * self._stride, offsets[rows + 1]),
            ],
        )
        for row, start, stop in np.column_stack([rows, starts, stops])[
            stops - starts >= self._least_needed
        ].tolist():
            keys = self._by_band.keys() & self._band_keys(shingle_ids[start:stop])
            window = dict(
                zip(
                    (positions[start:stop] - offsets[row]).tolist(),
                    shingles[positions[start:stop]].tolist(),
                )
            )
            for template in {
                template for key in keys for template in self._by_band[key]
            }:
                yield from ((row, match) for match in _match_template(template, window))


def _select_best_matches(matches: list[_Match]) -> list[_Match]:
    """Drop matches at least half covered by higher-ranked ones, since related licenses share most of their text."""
    covered_positions, selected = set(), []
    for match in sorted(matches, key=lambda match: match.order):
        if 2 * len(covered_positions.intersection(match.places)) < len(match.places):
            covered_positions.update(match.places)
            selected.append(match)
    return sorted(selected, key=lambda match: match.places[0])


class LicenseScanner:
    def __init__(
        self, templates: Sequence[tuple[str, str]], containment: float, miss_rate: float
    ) -> None:
        by_stride = defaultdict(list)
        for license_id, text in templates:
            hashes, _ = WordSpans.of(
                pa.array([text], pa.string()), NOT_ALPHANUMERIC
            ).shingles(SHINGLE_WORDS)
            if shingles := frozenset(hashes.tolist()):
                min_shingles = (
                    len(shingles)
                    if len(shingles) < _EXACT_MATCH_CUTOFF
                    else math.ceil(containment * len(shingles))
                )
                stride = max(8, 2 ** math.ceil(math.log2(_SLACK_FACTOR * len(hashes))))
                by_stride[stride].append(_Template(license_id, shingles, min_shingles))
        self._indexes = [
            _BandIndex(group, stride, miss_rate) for stride, group in by_stride.items()
        ]

    def scan(self, texts: pa.Array) -> pa.ListArray:
        words = WordSpans.of(texts, NOT_ALPHANUMERIC)
        shingles = words.shingles(SHINGLE_WORDS)
        bounds = words.bounds
        matches_by_row = defaultdict(list)
        for index in self._indexes:
            for row, match in index.matches(*shingles):
                matches_by_row[row].append(match)

        def to_record(row: int, match: _Match) -> dict:
            last_word = (
                min(bounds[row] + match.places[-1] + SHINGLE_WORDS, bounds[row + 1]) - 1
            )
            return {
                "license": match.template.license,
                "containment": match.found / len(match.template.shingles),
                "start": words.starts[bounds[row] + match.places[0]]
                - words.offsets[row],
                "end": words.ends[last_word] - words.offsets[row],
            }

        records = [
            [
                to_record(row, match)
                for match in _select_best_matches(matches_by_row[row])
            ]
            for row in range(len(texts))
        ]
        return pa.array(records, _MATCHES_TYPE)


def _scan_batches(
    batches: Iterator[pa.RecordBatch], scanner: WorkerSingleton[LicenseScanner]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "matches": scanner.get().scan(batch["text"])}
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    containment: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return each row's ``doc_id``, its sorted distinct ``licenses``, and its ``matches`` ordered by position.

    ``templates`` are (license, text) pairs, each with at least two words of text. A match contains the ``license``, the
    fraction of the template's shingles found (``containment``), and ``start`` and ``end`` byte offsets into the UTF-8
    text. The number of LSH bands is chosen so that the false negative rate is at most ``miss_rate`` for windows that
    meet the ``containment`` threshold. Ties between overlapping matches go to the license that sorts first.

    Null or empty text has no matches. Every row is scanned regardless of its id, and other columns are ignored. No
    shuffle is required.
    """
    if not 0 < containment <= 1 or not 0 < miss_rate < 1:
        raise ValueError("containment and miss_rate must lie between 0 and 1")
    scanner = WorkerSingleton(
        docs.sparkSession, partial(LicenseScanner, templates, containment, miss_rate)
    )
    schema = "doc_id bigint, matches array<struct<license string, containment double, start bigint, end bigint>>"
    matches_df = select_id_and_text(docs).mapInArrow(
        partial(_scan_batches, scanner=scanner), schema
    )
    return matches_df.selectExpr(
        "doc_id", "sort_array(array_distinct(matches.license)) AS licenses", "matches"
    )
