"""Join helpers that handle skewed keys and lookup tables too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from tapweave.storage import materialize

BROADCAST_BYTES = 32 << 20
_NUM_SALTS = 1024

# Maximum number of 64-bit words in a Bloom filter, which caps its broadcast size at 32 MiB.
_BLOOM_FILTER_WORDS = 1 << 21

# For high-cardinality keys, track each key's salts in a bitmask, which is much faster to aggregate.
_SALT_BITMASK = "bit_or(shiftleft(1L, _salt)) AS _salts"
_EXPLODE_SALTS = (
    "explode(filter(sequence(0, 63), salt -> bit_get(_salts, salt) = 1)) AS _salt"
)


def estimate_size_bytes(columns: Sequence[str] = ("*",)) -> Column:
    """Return the aggregate ``num_bytes``, a conservative broadcast size estimate based on the columns' JSON length."""
    json_expr = (
        f"to_json(struct({', '.join(columns)}), map('ignoreNullFields', 'false'))"
    )
    return expr(f"sum(octet_length({json_expr}) + 16) AS num_bytes")


def is_broadcastable(num_bytes: int | None) -> bool:
    """Return whether ``num_bytes`` is within the broadcast threshold. The size is null for an empty DataFrame."""
    return (num_bytes or 0) <= BROADCAST_BYTES


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int | None]:
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, estimate_size_bytes()), "lookup"
    )
    return materialized_df, observation.get.get("num_bytes")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its measured size is within the threshold."""
    materialized_df, num_bytes = materialize_with_size(df)
    return (
        broadcast(materialized_df) if is_broadcastable(num_bytes) else materialized_df
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[str],
    salt_expr: str,
    measure: bool = True,
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a whole group into one task.

    If the aggregates are small enough, they are broadcast and ``df`` is not shuffled. Otherwise rows are
    salted by ``salt_expr``, and each group's aggregates are replicated only to the salts it uses. The join
    is null-safe. ``measure=False`` skips the size estimation job, for rows that are being shuffled anyway.
    """

    def join_null_safe(
        left_df: DataFrame, agg_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        join_condition = " AND ".join(f"{key} <=> _{key}" for key in join_keys)
        return left_df.join(agg_df, expr(join_condition)).drop(
            "_salt", *(f"_{key}" for key in join_keys)
        )

    salted_df = df.selectExpr(
        "*", f"pmod(xxhash64({salt_expr}), {_NUM_SALTS}) AS _salt"
    )
    agg_df = salted_df.groupBy(*(expr(f"{key} AS _{key}") for key in keys)).agg(
        *map(expr, aggregates), expr("collect_set(_salt) AS _salts")
    )
    if measure:
        agg_df, num_bytes = materialize_with_size(agg_df)
        if is_broadcastable(num_bytes):
            return join_null_safe(df, broadcast(agg_df.drop("_salts")), keys)
    return join_null_safe(
        salted_df,
        agg_df.selectExpr("* EXCEPT (_salts)", "explode(_salts) AS __salt"),
        [*keys, "_salt"],
    )


def _with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
    return df.selectExpr("*", f"int(pmod(xxhash64({salt_expr}), 64)) AS _salt")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_expr: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed on ``key``, to ``lookup_df``, in which ``key`` is unique.

    Rows are salted into 64 buckets by ``salt_expr``, and adaptive query execution can split each bucket further.
    Each lookup row is replicated only to the salts that its key uses.
    """
    salted_df = _with_salt(df, salt_expr)
    key_salts_df = salted_df.groupBy(key).agg(expr(_SALT_BITMASK))
    replicated_df = lookup_df.join(key_salts_df, key).selectExpr(
        "* EXCEPT (_salts)", _EXPLODE_SALTS
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def adaptive_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_expr: str
) -> DataFrame:
    """Like ``salted_join``, but broadcast ``df`` if it is small enough, to avoid shuffling a wide lookup table."""
    materialized_df, num_bytes = materialize_with_size(df)
    return (
        lookup_df.join(broadcast(materialized_df), key)
        if is_broadcastable(num_bytes)
        else salted_join(materialized_df, lookup_df, key, salt_expr)
    )


def find_duplicates_by_key(
    df: DataFrame, key: str, id_col: str, **aggregates: str
) -> DataFrame:
    """Return the rows whose ``key`` is duplicated, with the minimum ``id_col`` per key as the column ``first``.

    ``aggregates`` maps extra column names to SQL aggregates over the rows with that key. Key counts are partially
    aggregated before the shuffle, and the join back to the rows is salted by ``id_col``.
    """
    salted_df = _with_salt(df, id_col)
    agg_cols = [
        F.min(id_col).alias("first"),
        *(expr(agg_expr).alias(name) for name, agg_expr in aggregates.items()),
    ]
    agg_df = salted_df.groupBy(key).agg(
        *agg_cols, count("*").alias("_size"), expr(_SALT_BITMASK)
    )
    duplicate_keys_df = agg_df.filter("_size > 1").selectExpr(
        key, "first", *aggregates, _EXPLODE_SALTS
    )
    return salted_df.join(duplicate_keys_df, [key, "_salt"]).drop("_salt")


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the rows whose ``keys`` are in ``keys_df``, plus some false positives, without shuffling it.

    Uses a size-capped Bloom filter in which each key sets three bits of one word. The false positive rate is
    about 1% at ten million keys, so an exact join must follow.
    """
    hash_expr = f"xxhash64({', '.join(keys)})"
    word_expr = f"pmod({hash_expr}, {_BLOOM_FILTER_WORDS}) AS _word"
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_filter_df = keys_df.groupBy(expr(word_expr)).agg(
        expr(f"bit_or({bitmask_expr}) AS _set")
    )
    probed_df = df.selectExpr("*", word_expr, f"{bitmask_expr} AS _bits").join(
        broadcast(bloom_filter_df), "_word"
    )
    return probed_df.filter("_set & _bits = _bits").drop("_word", "_bits", "_set")
