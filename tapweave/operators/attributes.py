"""Upsert and merge key-value attributes on packets and flows, with last-write-wins semantics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    create_map,
    lit,
    map_concat,
    map_filter,
    max_by,
    struct,
)
from pyspark.sql.types import MapType

from tapweave.functions.binary import let

# Sort by name, then by descending position, so the latest entry for each name comes first.
_LATEST_FIRST = """sort_array(transform(
    filter(coalesce(attrs, array()), entry -> entry.name IS NOT NULL),
    (entry, at) -> struct(entry.name, -at AS age, entry.value)))"""
_AS_MAP = let(
    "entries",
    _LATEST_FIRST,
    """map_from_entries(transform(
        filter(entries, (entry, at) -> NOT entry.name <=> get(entries, at - 1).name),
        entry -> struct(entry.name, entry.value)))""",
)


def enrich_attributes(
    packets: DataFrame, attributes: Mapping[str, Column]
) -> DataFrame:
    """Upsert computed attributes into ``attrs`` by name. Calls can be chained.

    ``attrs`` is returned as a map of strings. The input may be such a map or an array of name/value structs. For
    arrays, entries with a null name are dropped and the last entry is kept for each name.
    """
    is_map = isinstance(packets.schema["attrs"].dataType, MapType)
    existing_attrs = F.expr("coalesce(attrs, map())" if is_map else _AS_MAP)
    unchanged_attrs = map_filter(
        existing_attrs, lambda name, _: ~name.isin(*attributes)
    )
    new_attrs = create_map(
        *(
            expr
            for name, value in attributes.items()
            for expr in (lit(name), value.cast("string"))
        )
    )
    return packets.withColumn("attrs", map_concat(unchanged_attrs, new_attrs))


def merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge partial feature records into one value per path and feature name.

    The latest entry is kept, even if its value is null. Entries are ordered by ``produced_at`` (nulls first), then
    ``fragment_id``, then array position. The first shuffle key includes the fragment to reduce skew on ``path``.
    """
    entries = fragments.selectExpr(
        "*", "posexplode(features) AS (place, entry)"
    ).filter("entry.name IS NOT NULL")
    per_fragment = entries.groupBy(
        "path", "entry.name", "fragment_id", "produced_at", "extractor"
    ).agg(max_by("entry.value", "place").alias("value"))
    return (
        per_fragment.groupBy("path", "name")
        .agg(
            F.max(struct("produced_at", "fragment_id", "value", "extractor")).alias(
                "latest"
            ),
            count("*").alias("num_fragments"),
        )
        .select(
            "path",
            "name",
            "latest.value",
            "latest.fragment_id",
            "latest.extractor",
            "num_fragments",
        )
    )
