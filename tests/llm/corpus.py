"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "  Leading,   doubled and trailing spaces  ",
    "It's 3 o'clock;\tthey'll go\r\n\n\nÄ É ß İ ΣΑΣ\u00a0x \u3000 y 日本語のテキスト 🙂🙂 \x00 ▁marker <|endoftext|>",
    "x" * 3000,
]

# Names that the operators use for their intermediate and output columns.
INTERNAL_COLUMN_NAMES = (
    "a",
    "b",
    "block",
    "centre",
    "check",
    "component",
    "content",
    "digest",
    "first",
    "found",
    "hash",
    "kept",
    "key",
    "length",
    "matches",
    "n_tokens",
    "payload",
    "rank",
    "removed",
    "score",
    "start",
    "tile",
    "version",
    "words",
    "_salt",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(
    spark: SparkSession, rows: Iterable[tuple], ddl: str = "doc_id bigint, text string"
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*",
        *(lit("extra").alias(name) for name in (*INTERNAL_COLUMN_NAMES, "odd. name")),
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate a single line of sentences made of random words, determined by the seed."""
    rng, sentences = random.Random(seed), []
    while num_words:
        length = min(num_words, rng.randint(3, 14))
        words = (
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéü", k=rng.randint(3, 11)))
            for _ in range(length)
        )
        sentences.append(f"{' '.join(words).capitalize()}.")
        num_words -= length
    return " ".join(sentences)


def mutate_text(text: str, seed: int, mutation_rate: float) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"new{rng.getrandbits(40)}" if rng.random() < mutation_rate else word
        for word in text.split(" ")
    )


def tokenize(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def min_id_per_component(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return {node: min(component) for node, component in components.items()}
