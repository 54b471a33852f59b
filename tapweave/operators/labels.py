"""Label captures by the class name that their path contains."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    expr,
    length,
    struct,
)

from tapweave.functions import extend, paths
from tapweave.functions.binary import literal
from tapweave.settings import DEFAULTS, DEFAULT_CLASSES, Settings

UNLABELLED = "no class name in the path"

# Maximum number of classes to inline as literals in the query plan. Longer lists use a join instead.
MAX_INLINE_CLASSES = 256

_MATCHES_TYPE = "array<struct<label_id: bigint, name: string>>"
_LABEL_SQL_BY_RULE = {
    "last": "array_max(matches).label_id",
    "longest": "array_max(transform(matches, class -> struct(length(class.name), class.label_id))).label_id",
}


class Classes:
    """A lookup table of traffic classes (``label_id``, ``name``) and the rule for matching a path to one.

    Names match as literal, case-sensitive substrings. The default rule selects the highest matching label, so a name
    that contains a later name is never assigned; ``label_match="longest"`` avoids that. With ``label_from="full"``,
    names are also matched against the ``folder`` that the paths are relative to.
    """

    def __init__(
        self, table: DataFrame, settings: Settings = DEFAULTS, folder: str = ""
    ) -> None:
        self._table = table.selectExpr("bigint(label_id) AS label_id", "name")
        self._rule = settings.label_match
        text_exprs = {
            "path": "path",
            "name": paths.file_name("path"),
            "full": paths.join_path(folder, "path"),
        }
        self._text = text_exprs[settings.label_from]
        first_rows = self._table.take(MAX_INLINE_CLASSES + 1)
        self._inline = first_rows if len(first_rows) <= MAX_INLINE_CLASSES else None

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        names: Sequence[str] = DEFAULT_CLASSES,
        settings: Settings = DEFAULTS,
        folder: str = "",
    ) -> Classes:
        """Create classes from ``names``, with sequential label IDs starting at 0."""
        columns = {
            "label_id": pa.array(range(len(names)), pa.int64()),
            "name": pa.array(names, pa.string()),
        }
        return cls(spark.createDataFrame(pa.table(columns)), settings, folder)

    @property
    def table(self) -> DataFrame:
        """The class lookup table for joins, with a broadcast hint if it is small enough to inline."""
        return self._table if self._inline is None else broadcast(self._table)

    def fingerprint(self) -> int:
        """Return a checksum that changes when a class is added, renamed or renumbered."""
        if self._inline is None:
            return self._table.selectExpr(
                "sum(crc32(concat(label_id, ' ', name)))"
            ).first()[0]
        return sum(
            zlib.crc32(f"{label} {name}".encode()) for label, name in self._inline
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add a ``label`` column derived from ``path``, null where no class name matches."""
        if not self._inline:
            return extend(
                self.match(df), {"label": _LABEL_SQL_BY_RULE[self._rule]}
            ).drop("matches")
        by_length = self._rule == "longest"
        ranked = sorted(
            self._inline,
            key=lambda row: (len(row.name) if by_length else 0, row.label_id),
            reverse=True,
        )
        cases = " ".join(
            f"WHEN contains({self._text}, {literal(name)}) THEN {label}L"
            for label, name in ranked
        )
        return extend(df, {"label": f"CASE {cases} END"})

    def match(self, df: DataFrame) -> DataFrame:
        """Add ``matches``, an array of all classes whose name occurs in the path."""
        if self._inline is None:
            joined = df.join(
                self._matches_by_join(df.select("path").distinct()), "path", "left"
            )
            return joined.withColumn("matches", expr("coalesce(matches, array())"))
        structs = ", ".join(
            f"struct({label}L, {literal(name)})" for label, name in self._inline
        )
        matches = f"filter(cast(array({structs}) AS {_MATCHES_TYPE}), class -> contains({self._text}, class.name))"
        return extend(df, {"matches": matches})

    def _matches_by_join(self, distinct_paths: DataFrame) -> DataFrame:
        """Join on path substrings of each class name length, so matching is an equi-join for any number of classes."""
        lengths = self._table.agg(collect_set(length("name"))).first()[0]
        substrings = f"""flatten(transform(array({", ".join(map(str, lengths))}), n ->
            array_distinct(transform(sequence(1, greatest(length(text) - n + 1, 1)), at -> substring(text, at, n)))))"""
        return (
            distinct_paths.selectExpr("path", f"{self._text} AS text")
            .selectExpr("path", f"explode({substrings}) AS name")
            .join(self._table, "name")
            .groupBy("path")
            .agg(collect_set(struct("label_id", "name")).alias("matches"))
        )


def label_files(files: DataFrame, classes: Classes) -> DataFrame:
    """Add ``label`` and set ``problem`` on unlabelled files, so that they are reported but not read."""
    existing_problem = "problem" if "problem" in files.columns else "NULL"
    problem = f"coalesce({existing_problem}, if(label IS NULL, '{UNLABELLED}', NULL))"
    return classes.label(files).withColumn("problem", expr(problem))


def explain_labels(df: DataFrame, classes: Classes, strict: bool = False) -> DataFrame:
    """Return each distinct path's label under both rules and the number of classes that it matches.

    With ``strict``, an unlabelled path fails the job with an error that includes the path.
    """
    label = _LABEL_SQL_BY_RULE["last"]
    if strict:
        label = f"coalesce({label}, raise_error(concat(path, ': {UNLABELLED}')))"
    return classes.match(df.select("path").distinct()).selectExpr(
        "path",
        f"{label} AS label",
        "array_max(matches).name AS name",
        f"{_LABEL_SQL_BY_RULE['longest']} AS longest_label",
        "bigint(size(matches)) AS num_matches",
    )


def class_coverage(files: DataFrame, classes: Classes) -> DataFrame:
    """Count matched and labelled paths per class, and report the class that shadows it, if any."""
    counts = (
        classes.match(files.select("path"))
        .selectExpr(
            f"{_LABEL_SQL_BY_RULE['last']} AS winner",
            "explode(matches.label_id) AS label_id",
        )
        .groupBy("label_id")
        .agg(
            count("*").alias("num_matched"),
            expr("count_if(label_id = winner) AS num_labelled"),
        )
    )
    names_as_paths = classes.match(classes._table.withColumn("path", col("name")))
    return names_as_paths.join(counts, "label_id", "left").selectExpr(
        "label_id",
        "name",
        "coalesce(num_matched, 0) AS num_matched",
        "coalesce(num_labelled, 0) AS num_labelled",
        f"nullif({_LABEL_SQL_BY_RULE['last']}, label_id) AS hidden_by",
    )
