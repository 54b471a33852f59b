"""Learn a toxicity lexicon from labelled texts: select predictive words and stems, then calibrate on their density.

Spark computes all counts over the full set of examples after removing verified duplicates. Only the selected terms
and a density histogram are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_if, expr

from tapweave.arrays import to_list_array
from tapweave.joins import (
    broadcast_if_small,
    adaptive_lookup_join,
    salted_join,
    find_duplicates_by_key,
)
from tapweave.llm.folding import TextNormaliser
from tapweave.llm.tasks import WorkerSingleton
from tapweave.llm.toxicity import (
    DEFAULT_LEXICON,
    Lexicon,
    LexiconMatcher,
    normalize_term,
)
from tapweave.llm.words import WordSpans, as_bytes, split_batches_by_bytes, mix64
from tapweave.storage import materialize, materialized, scratch_scope

_SKETCHES, _SKETCH_WORDS = 4, 4
_STEM_LENGTHS = range(4, 9)

# Minimum Jaccard similarity between shingle sets for two examples to count as near-duplicates.
_NEAR_DUPLICATE_THRESHOLD = 0.5

# Minimum ratio of a term's relative frequency in toxic examples to that in clean examples.
_MIN_LIFT = 20

# Drop a stem if a single longer term accounts for at least this fraction of its toxic occurrences.
_COVERAGE_THRESHOLD = 0.9

# Standard deviations of the Gaussian prior on the intercept and slope, centred on the base lexicon's values.
_LOGISTIC_PRIOR_SCALE = np.array([2.0, 30.0])


def _normalise_examples(
    batches: Iterator[pa.RecordBatch], folding: WorkerSingleton[TextNormaliser]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        texts = pa.array(
            [
                folding.get()(text.decode(errors="replace"))
                for text in as_bytes(batch["text"]).to_pylist()
            ]
        )
        hashes, offsets = WordSpans.of(texts).shingles(_SKETCH_WORDS)
        has_words = np.diff(offsets) > 0
        minhashes = [
            np.minimum.reduceat(mix64(hashes + seed), offsets[:-1][has_words])
            for seed in range(_SKETCHES)
        ]
        sketches = to_list_array(
            np.column_stack(minhashes).ravel().view(np.int64), _SKETCHES
        )
        examples = pa.record_batch({"toxic": batch["toxic"], "text": texts})
        yield examples.filter(has_words).append_column("sketches", sketches)


def _distinct_shingles(texts: pa.Array) -> Iterator[np.ndarray]:
    for batch in split_batches_by_bytes([pa.record_batch({"text": texts})]):
        hashes, offsets = WordSpans.of(batch["text"]).shingles(_SKETCH_WORDS)
        yield from (
            np.unique(hashes[start:end]) for start, end in pairwise(offsets.tolist())
        )


def _verify_near_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def is_near_duplicate(left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return intersection_size >= _NEAR_DUPLICATE_THRESHOLD * (
            len(left) + len(right) - intersection_size
        )

    for batch in filter(len, batches):
        mask = list(
            map(
                is_near_duplicate,
                _distinct_shingles(batch["text"]),
                _distinct_shingles(batch["leader_text"]),
            )
        )
        yield batch.select(["example", "leader"]).filter(mask)


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop exact and near-duplicates of retained examples within each label, so repeated texts do not bias term counts.

    Examples are bucketed by each MinHash value and by the full signature. The most frequent example in a bucket is its
    leader, and the others are verified against it by exact Jaccard similarity.
    """
    distinct_df = materialize(
        examples.groupBy("toxic", "draw", "sketches").agg(
            F.min("example").alias("example"), count("*").alias("rows")
        ),
        "examples",
    )
    keys_expr = "transform(array_append(sketches, xxhash64(sketches)), sketch -> xxhash64(toxic, sketch))"
    buckets_df = distinct_df.selectExpr(
        "example",
        "struct(-rows, draw, example) AS place",
        f"explode({keys_expr}) AS key",
    )
    candidates_df = find_duplicates_by_key(
        buckets_df, "key", "example", leader="min(place).example"
    )
    pairs_df = materialize(
        candidates_df.filter("example != leader")
        .select("example", "leader")
        .distinct(),
        "pairs",
    )
    leaders_df = examples.selectExpr("example AS leader", "text AS leader_text")
    leaders_df = leaders_df.join(
        broadcast_if_small(pairs_df.select("leader").distinct()), "leader"
    )
    candidate_texts_df = adaptive_lookup_join(
        pairs_df, examples.select("example", "text"), "example", "leader"
    )
    text_pairs_df = salted_join(candidate_texts_df, leaders_df, "leader", "example")
    duplicates_df = materialize(
        text_pairs_df.mapInArrow(
            _verify_near_duplicates, "example bigint, leader bigint"
        ),
        "copies",
    )
    duplicate_leaders_df = duplicates_df.selectExpr("example AS leader").intersect(
        duplicates_df.select("leader").distinct()
    )
    to_drop_df = duplicates_df.join(
        broadcast_if_small(duplicate_leaders_df), "leader", "left_anti"
    )
    retained_ids_df = distinct_df.select("example").join(
        to_drop_df, "example", "left_anti"
    )
    return examples.join(broadcast_if_small(retained_ids_df), "example")


def _count_document_frequencies(examples: DataFrame) -> DataFrame:
    """Return each word's toxic and clean document frequencies, and its minimum and maximum toxic example ids."""
    return (
        examples.selectExpr(
            "toxic",
            "example",
            "explode(array_distinct(split(trim(text), ' '))) AS term",
        )
        .groupBy("term")
        .agg(
            expr("count_if(toxic) AS toxic"),
            expr("count_if(NOT toxic) AS clean"),
            expr("min(example) FILTER (WHERE toxic) AS first"),
            expr("max(example) FILTER (WHERE toxic) AS last"),
        )
    )


def _select_significant_terms(
    frequencies_df: DataFrame, base_terms: list[str], max_terms: int
) -> dict[str, tuple[int, int]]:
    """Return the toxic and clean counts for ``base_terms`` and for the most significant words and stems.

    A term is significant if its log-likelihood ratio exceeds the maximum expected by chance for the total word count.
    """
    total_toxic, total_clean = (
        total or 0
        for total in frequencies_df.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    if not total_toxic or not total_clean:
        return {}
    toxic_rate = total_toxic / (total_toxic + total_clean)
    stem_exprs = ", ".join(
        f"if(length(term) >= {length}, left(term, {length}) || '*', NULL)"
        for length in _STEM_LENGTHS
    )
    log_likelihood_ratio = " + ".join(
        f"if({count_col} = 0, 0, {count_col} * ln({count_col} / (toxic + clean) / {expected_rate}D))"
        for count_col, expected_rate in (
            ("toxic", toxic_rate),
            ("clean", 1 - toxic_rate),
        )
    )
    is_significant = (
        f"first != last AND toxic / {total_toxic} >= {_MIN_LIFT} * clean / {total_clean}"
        f" AND {log_likelihood_ratio} >= {math.log(total_toxic + total_clean)}D"
    )
    is_base_term = col("term").isin(base_terms)
    terms_df = (
        frequencies_df.selectExpr(
            "* EXCEPT (term)", f"explode(array(term, {stem_exprs})) AS term"
        )
        .filter("term IS NOT NULL")
        .groupBy("term")
        .agg(
            *map(
                expr,
                (
                    "sum(toxic) toxic",
                    "sum(clean) clean",
                    "min(first) first",
                    "max(last) last",
                ),
            )
        )
        .filter(is_base_term | expr(is_significant))
        .orderBy(is_base_term.desc(), expr(log_likelihood_ratio).desc(), "term")
        .limit(max_terms + len(base_terms))
    )
    return {row.term: (row.toxic, row.clean) for row in terms_df.collect()}


def _get_stems(term: str) -> set[str]:
    return {f"{term.removesuffix('*')[:length]}*" for length in _STEM_LENGTHS} - {term}


def _compute_term_weights(
    counts: dict[str, tuple[int, int]], base_weights: dict[str, float]
) -> dict[str, float]:
    """Weight each term by its toxic rate, smoothed with one pseudo-observation at its base weight (default 0.5)."""
    redundant_stems = {
        stem
        for term, (toxic_count, _) in counts.items()
        for stem in _get_stems(term) & counts.keys()
        if stem not in base_weights
        and toxic_count >= _COVERAGE_THRESHOLD * counts[stem][0]
    }
    weights = base_weights | {
        term: (toxic_count + base_weights.get(term, 0.5))
        / (toxic_count + clean_count + 1)
        for term, (toxic_count, clean_count) in counts.items()
        if term not in redundant_stems
    }
    return {
        term: weight
        for term, weight in weights.items()
        if all(weights[stem] < weight for stem in _get_stems(term) & weights.keys())
    }


def _fit_logistic_regression(
    sqrt_densities: np.ndarray,
    toxic_counts: np.ndarray,
    totals: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Fit the intercept and slope of a logistic regression using Newton's method with a step-halving line search."""
    design = np.column_stack([np.ones(len(sqrt_densities)), sqrt_densities])

    def loss(coefs: np.ndarray) -> float:
        logits = design @ coefs
        return (
            totals @ np.logaddexp(0, logits)
            - toxic_counts @ logits
            + (((coefs - prior) / _LOGISTIC_PRIOR_SCALE) ** 2).sum() / 2
        )

    coefs = prior
    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -design @ coefs))
        gradient = (
            design.T @ (totals * probs - toxic_counts)
            + (coefs - prior) / _LOGISTIC_PRIOR_SCALE**2
        )
        hessian = (design.T * totals * probs * (1 - probs)) @ design + np.diag(
            _LOGISTIC_PRIOR_SCALE**-2
        )
        step = np.linalg.solve(hessian, gradient)
        coefs = min((coefs - step / 2**halvings for halvings in range(20)), key=loss)
    return coefs


def _calibrate(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    matcher = WorkerSingleton(examples.sparkSession, partial(LexiconMatcher, lexicon))

    @arrow_udf("double")
    def sqrt_density(texts: pa.Array) -> pa.Array:
        return pa.array(np.sqrt(matcher.get().densities(texts)).round(3))

    by_density = examples.select(sqrt_density("text").alias("root"), "toxic").groupBy(
        "root"
    )
    sqrt_densities, toxic_counts, totals = np.reshape(
        sorted(by_density.agg(count_if("toxic"), count("*")).collect()), (-1, 3)
    ).T
    if not 0 < toxic_counts.sum() < totals.sum():
        return lexicon
    intercept, slope = _fit_logistic_regression(
        sqrt_densities,
        toxic_counts,
        totals,
        np.array([lexicon.intercept, lexicon.slope]),
    ).tolist()
    return replace(lexicon, intercept=intercept, slope=slope)


def learn_lexicon(
    examples: DataFrame,
    base_lexicon: Lexicon = DEFAULT_LEXICON,
    max_terms: int = 50_000,
) -> Lexicon:
    """Extend and reweight ``base_lexicon`` from rows of ``text`` and ``toxic`` (0 or 1), adding at most ``max_terms``.

    Rows with no label or no words are skipped, and other columns are ignored. Exact duplicates count once, as do
    near-duplicates found by MinHash: examples whose four-word shingles have a Jaccard similarity of at least 0.5 with
    a retained example of the same label. Ties at the ``max_terms`` cutoff are broken alphabetically.
    Unless both toxic and clean examples are present, the result produces the same scores as ``base_lexicon``.
    """
    normaliser = TextNormaliser()
    base_weights = {
        normalize_term(term, normaliser): weight
        for term, weight in base_lexicon.terms.items()
    }
    labelled_df = examples.selectExpr(
        "boolean(toxic) AS toxic", "string(text) AS text"
    ).dropna()
    normalise_batches = partial(
        _normalise_examples,
        folding=WorkerSingleton(examples.sparkSession, TextNormaliser),
    )
    normalised_df = labelled_df.mapInArrow(
        normalise_batches, "toxic boolean, text string, sketches array<bigint>"
    )
    indexed_df = normalised_df.selectExpr(
        "*", "monotonically_increasing_id() example", "xxhash64(text) draw"
    )
    with scratch_scope(), materialized(indexed_df) as materialized_df:
        deduplicated_df = _deduplicate_examples(materialized_df)
        with materialized(
            _count_document_frequencies(deduplicated_df)
        ) as frequencies_df:
            terms = _compute_term_weights(
                _select_significant_terms(
                    frequencies_df, list(base_weights), max_terms
                ),
                base_weights,
            )
        return _calibrate(replace(base_lexicon, terms=terms), deduplicated_df)
