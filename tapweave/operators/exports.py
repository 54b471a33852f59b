"""Validate and parse CSV exports of flow datasets, given as rows of ``file_name``, ``line_no`` and ``line``.

Each file's header is its lowest-numbered line. All other lines are *data lines*, except empty
lines and repeated headers. Fields are split at every comma, with no quoting or trimming.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tapweave.functions import extend
from tapweave.functions.binary import let, literal
from tapweave.joins import with_group_aggregates
from tapweave.schemas import FLOW_FIELDS, SEQUENCES, flow_columns, sequence_columns
from tapweave.settings import DEFAULTS, Settings

_HEADER = "min_by(line, line_no)"
_INTEGER_PATTERN = "-?[0-9]{1,18}+"
# The digit limits guarantee that a matching number cannot overflow.
_SHORT_NUMBER_PATTERN = (
    rf"{_INTEGER_PATTERN}(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]{{1,2}}+)?+"
)


def _is_integer_sql(field: str) -> str:
    return rf"({field} RLIKE r'\A{_INTEGER_PATTERN}\z')"


def _cells_match_sql(*pattern_counts: tuple[str, int]) -> str:
    """Build SQL that matches ``cells`` against (pattern, repeat count) pairs, so most lines skip per-cell checks."""
    pattern = "".join(
        f"(?:{cell_pattern},){{{count}}}+" for cell_pattern, count in pattern_counts
    )
    return rf"(concat(array_join(cells, ',', ''), ',') RLIKE r'\A{pattern}\z')"


def _parse_number_sql(field: str) -> str:
    """Build SQL that parses a field as a finite decimal number, returning null if it is invalid."""
    is_decimal = rf"{field} RLIKE r'\A-?[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?\z'"
    return f"if({is_decimal} AND abs(double({field})) < double('Infinity'), double({field}), NULL)"


def _column_names_sql(columns: Sequence[str]) -> str:
    return f"split({literal(','.join(columns))}, ',')"


def _with_header(lines: DataFrame, **header_exprs: str) -> DataFrame:
    """Add ``fields``, ``is_data``, ``ragged``, and columns derived once per file from its header ``names``."""
    derived_exprs = {"header_width": "size(names)", **header_exprs}
    names = f"split({_HEADER}, ',')"
    aggregates = [
        f"{_HEADER} AS header",
        *(
            f"{let('names', names, sql)} AS {name}"
            for name, sql in derived_exprs.items()
        ),
    ]
    joined = with_group_aggregates(
        lines, ["file_name"], aggregates, "shiftright(line_no, 12)"
    )
    split_lines = extend(
        joined,
        {"fields": "split(line, ',')", "is_data": "line != '' AND line != header"},
    )
    return extend(split_lines, {"ragged": "size(fields) != header_width"})


def select_cells(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from each data line, in order, into the ``cells`` array. Missing fields are null."""
    field_indices = f"transform({_column_names_sql(columns)}, name -> int(array_position(names, name)) - 1)"
    return (
        _with_header(lines, slots=field_indices)
        .filter("is_data")
        .selectExpr(
            "file_name",
            "line_no",
            "line",
            "ragged",
            "transform(slots, slot -> get(fields, slot)) AS cells",
        )
    )


def select_integers(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``columns`` of every data line as integers. Invalid values become null, and no data line is dropped."""
    cells = {name: f"cells[{i}]" for i, name in enumerate(columns)}
    return select_cells(lines, columns).selectExpr(
        *(
            f"if({_is_integer_sql(cell)}, bigint({cell}), NULL) AS `{name}`"
            for name, cell in cells.items()
        )
    )


def validate_lines(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Check that every flow column of every data line holds a finite number, reporting failures in ``problem``."""
    columns = list(flow_columns(settings.sequence_length))
    cell_errors = f"""transform(cells, cell -> CASE
        WHEN coalesce(cell, '') = '' THEN 'missing' WHEN {_parse_number_sql("cell")} IS NULL THEN 'not a finite number' END)"""
    column_errors = f"filter(arrays_zip({_column_names_sql(columns)}, {cell_errors}), fault -> fault['1'] IS NOT NULL)"
    typed_errors = f"cast({column_errors} AS array<struct<name: string, kind: string>>)"
    line_errors = f"if({_cells_match_sql((_SHORT_NUMBER_PATTERN, len(columns)))}, array(), {typed_errors})"
    return extend(select_cells(lines, columns), {"faults": line_errors}).selectExpr(
        "file_name",
        "line_no",
        "size(faults) = 0 AND NOT ragged AS valid",
        "ragged",
        "size(filter(faults, fault -> fault.kind = 'missing')) AS num_null",
        "size(filter(faults, fault -> fault.kind != 'missing')) AS num_not_number",
        "get(faults, 0).name AS first_bad",
        """coalesce(
            concat(get(faults, 0).name, ' is ', get(faults, 0).kind),
            if(ragged, 'the field count differs from the header', NULL)) AS problem""",
        "line",
    )


def parse_flow_lines(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse each data line into a flow row or report a ``problem``. Time gaps must be numeric, all else integers."""
    length = settings.sequence_length
    columns = list(flow_columns(length))
    first_gap_index = columns.index(sequence_columns("t", length)[0])
    cell_validity = f"""transform(cells, (cell, at) -> if(
        at >= {first_gap_index} AND at < {first_gap_index + length},
        {_parse_number_sql("cell")} IS NOT NULL,
        {_is_integer_sql("cell")} <=> true))"""
    problem = f"""CASE
        WHEN ragged THEN 'the field count differs from the header'
        WHEN misfit >= 0 THEN concat(
            {_column_names_sql(columns)}[misfit], if(cells[misfit] IS NULL, ' is not in the header', ' has a wrong value'))
    END"""

    def cast_field_sql(name: str) -> str:
        data_type = "double" if name == "t" else "bigint"
        if name in SEQUENCES:
            return f"cast(slice(cells, {columns.index(sequence_columns(name)[0]) + 1}, {length}) AS array<{data_type}>)"
        return f"{data_type}(cells[{columns.index(name)}])"

    num_after_gaps = len(columns) - first_gap_index - length
    matches_fast_path = _cells_match_sql(
        (_INTEGER_PATTERN, first_gap_index),
        (_SHORT_NUMBER_PATTERN, length),
        (_INTEGER_PATTERN, num_after_gaps),
    )
    first_invalid_index = (
        f"if({matches_fast_path}, 0, int(array_position({cell_validity}, false))) - 1"
    )
    return extend(
        select_cells(lines, columns), {"misfit": first_invalid_index}
    ).selectExpr(
        "file_name",
        "line_no",
        *(
            f"if(ragged OR misfit >= 0, NULL, {cast_field_sql(name)}) AS {name}"
            for name in FLOW_FIELDS
        ),
        f"{problem} AS problem",
        "line",
    )


def profile_columns(lines: DataFrame) -> DataFrame:
    """Infer each column's type across all files and profile its values, ignoring lines with the wrong field count."""
    columns = "transform(array_distinct(names), name -> struct(name, int(array_position(names, name)) - 1 AS slot))"
    # Header lines contribute column names with null values, so a column without any data still gets a row.
    values = (
        _with_header(lines, columns=columns)
        .selectExpr("if(is_data AND NOT ragged, fields, NULL) AS fields", "columns")
        .selectExpr("fields", "inline_outer(columns)")
        .selectExpr("name AS column_name", "fields[slot] AS field")
        .selectExpr("*", f"{_parse_number_sql('field')} AS number")
    )
    type_rank = f"""CASE
        WHEN coalesce(field, '') = '' THEN NULL
        WHEN {_is_integer_sql("field")} THEN if(number >= {-(2**31)} AND number < {2**31}, 1, 2)
        WHEN number IS NOT NULL OR field IN ('NaN', 'Infinity', '-Infinity') THEN 3
        ELSE 4
    END"""
    return values.groupBy("column_name").agg(
        expr(
            f"element_at(array('int', 'bigint', 'double', 'string'), coalesce(max({type_rank}), 4)) AS inferred_type"
        ),
        expr("count_if(field != '') AS num_values"),
        expr("count_if(field = '') AS num_empty"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )
