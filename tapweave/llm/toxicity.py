"""Score texts for toxicity with a weighted lexicon.

Each text is normalised, and an Aho-Corasick automaton finds all terms and exception phrases in one pass. The weights
of matches not covered by an exception are summed and divided by the text's word count. A logistic function maps that
density to a score from 0 to 1. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from tapweave.llm.folding import TextNormaliser
from tapweave.llm.tasks import WorkerSingleton
from tapweave.llm.words import as_bytes

TOXICITY_THRESHOLD = 0.7

# Common English insults, weighted by the likelihood of abusive use. A trailing "*" matches a word prefix.
COMMON_INSULTS = {
    "asshole*": 1.0,
    "bastard*": 0.8,
    "bitch*": 0.9,
    "cretin*": 0.9,
    "dumbass*": 1.0,
    "fuck*": 0.9,
    "go to hell": 0.9,
    "idiot*": 0.9,
    "imbecile*": 0.9,
    "jackass*": 0.9,
    "kill yourself": 1.0,
    "loser": 0.6,
    "moron*": 0.9,
    "piece of shit": 1.0,
    "scum": 0.7,
    "scumbag*": 1.0,
    "shut up": 0.5,
    "stupid": 0.6,
    "trash": 0.3,
}

# Allowlist of common phrases in which these terms are not insults.
HARMLESS_PHRASES = (
    "bastard file",
    "bastard sword",
    "idiot light",
    "idiot proof",
    "idiot savant",
    "keep it simple stupid",
    "loser bracket",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash collect*",
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted ``terms``, ``exceptions`` that suppress the matches they contain, and scoring parameters.

    Terms and exceptions are words or phrases; a trailing ``*`` makes the last word a prefix match. ``damping_words``
    is added to the word count so that a single match does not dominate a short text. The score is the logistic
    function of ``intercept + slope * sqrt(density)``.
    """

    terms: Mapping[str, float]
    exceptions: Sequence[str] = ()
    damping_words: int = 100
    slope: float = 80.0
    intercept: float = -6.0

    def score(self, density: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -self.intercept - self.slope * np.sqrt(density)))


DEFAULT_LEXICON = Lexicon(COMMON_INSULTS, HARMLESS_PHRASES)


def normalize_term(term: str, normaliser: TextNormaliser) -> str:
    """Return the canonical form shared by a term's obfuscated variants, preserving any trailing ``*``."""
    return normaliser(term).strip() + "*" * term.endswith("*")


class LexiconMatcher:
    def __init__(self, lexicon: Lexicon) -> None:
        self._fold = TextNormaliser()
        self._damping_words = lexicon.damping_words
        self._automaton = ahocorasick.Automaton()
        terms_by_weight = sorted(lexicon.terms.items(), key=lambda entry: entry[1])
        for term, weight in [
            *terms_by_weight,
            *dict.fromkeys(lexicon.exceptions).items(),
        ]:
            pattern = f" {normalize_term(term, self._fold)} ".removesuffix("* ")
            if pattern.strip():
                self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()

    def density(self, text: str) -> float:
        """Return the match weight per word. If several terms start at the same word, only the highest weight counts."""
        normalised = self._fold(text)
        matches = []
        exception_ends = {}
        for last_index, (length, weight) in (
            self._automaton.iter(normalised) if len(self._automaton) else ()
        ):
            start, end = last_index - length + 1, normalised.index(" ", last_index)
            if weight is None:
                exception_ends.update(dict.fromkeys(range(start, end), end))
            else:
                matches.append((weight, start, end))
        weights = {
            start: weight
            for weight, start, end in sorted(matches)
            if end > exception_ends.get(start, 0)
        }
        return max(sum(weights.values()), 0) / max(
            normalised.count(" ") - 1 + self._damping_words, 1
        )

    def densities(self, texts: pa.Array) -> np.ndarray:
        return np.array(
            [
                self.density(text.as_py().decode(errors="replace"))
                for text in as_bytes(texts)
            ],
            np.float64,
        )


def toxicity_score(
    spark: SparkSession, text: Column, lexicon: Lexicon = DEFAULT_LEXICON
) -> Column:
    """Return the toxicity score of the full text. A null or empty text gets the lexicon's minimum score."""
    matcher = WorkerSingleton(spark, partial(LexiconMatcher, lexicon))

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(lexicon.score(matcher.get().densities(texts)))

    return score(text.cast("string"))


def score_toxicity(docs: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Add or replace the ``score`` column with the toxicity score of ``text``. No other column is read."""
    return docs.withColumn(
        "score", toxicity_score(docs.sparkSession, col("text"), lexicon)
    )


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon = DEFAULT_LEXICON,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns. Each row is scored independently."""
    return docs.filter(
        toxicity_score(docs.sparkSession, col("text"), lexicon) < threshold
    )
