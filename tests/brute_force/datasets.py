"""Expected results of the queries over stored flow data."""

from __future__ import annotations

import math
import re
from collections import Counter
from datetime import datetime
from itertools import combinations
from statistics import fmean

import numpy as np

from tests.brute_force import group_by, lower_median

D, P, T = (
    [f"{prefix}_{position:05d}" for position in range(1, 31)] for prefix in "dpt"
)
COLUMNS = sorted(
    [*D, *P, *T, "http2", "https", "label", "num_bytes", "num_packets", "tls"]
)


def _parse_int(field):
    return int(field) if field and re.fullmatch("-?[0-9]{1,18}", field) else None


def _parse_float(field):
    is_valid = (
        field
        and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?", field)
        and math.isfinite(float(field))
    )
    return float(field) if is_valid else None


def _files(tables):
    for rows in group_by(
        tables.rows("dataset_lines"), lambda row: row.file_name
    ).values():
        header = min(rows, key=lambda row: row.line_no).line
        yield header.split(","), [row for row in rows if row.line not in ("", header)]


def _data_lines(tables):
    """Yield each data row, its fields by column name, and whether its field count differs from the header's."""
    for names, rows in _files(tables):
        for row in rows:
            fields = row.line.split(",")
            yield row, dict(reversed(list(zip(names, fields)))), len(fields) != len(
                names
            )


def tls_stats_job(tables):
    flag_columns = ("tls", "https", "http2")
    flags = (
        tuple(_parse_int(fields.get(name)) for name in flag_columns)
        for _, fields, _ in _data_lines(tables)
    )
    return [(*key, count) for key, count in Counter(flags).items()]


def dataset_merge_job(tables):
    for row, fields, is_ragged in _data_lines(tables):
        values = {
            name: (_parse_float if name in T else _parse_int)(fields.get(name))
            for name in COLUMNS
        }
        if not is_ragged and None not in values.values():
            d, p, t = ([values[name] for name in names] for names in (D, P, T))
            yield row.file_name, row.line_no, d, *(
                values[name] for name in COLUMNS[30:35]
            ), p, t, values["tls"]


def dataset_validation(tables):
    for row, fields, is_ragged in _data_lines(tables):
        invalid = [name for name in COLUMNS if _parse_float(fields.get(name)) is None]
        num_missing = sum(not fields.get(name) for name in invalid)
        is_valid = not (invalid or is_ragged)
        yield row.file_name, row.line_no, is_valid, is_ragged, num_missing, len(
            invalid
        ) - num_missing, min(invalid, default=None)


def dataset_column_profile(tables):
    columns = {name: [] for names, _ in _files(tables) for name in names}
    for _, fields, is_ragged in _data_lines(tables):
        for name, field in {} if is_ragged else fields.items():
            columns[name].append(field)
    type_checks = {
        "int": lambda field: _parse_int(field) is not None
        and -(2**31) <= int(field) < 2**31,
        "bigint": lambda field: _parse_int(field) is not None,
        "double": lambda field: _parse_float(field) is not None
        or field in ("NaN", "Infinity", "-Infinity"),
    }
    for name, fields in columns.items():
        values = [field for field in fields if field]
        numbers = [value for value in map(_parse_float, values) if value is not None]
        dtype = next(
            (
                dtype
                for dtype, check in type_checks.items()
                if values and all(map(check, values))
            ),
            "string",
        )
        yield name, dtype, len(values), len(fields) - len(values), min(
            numbers, default=None
        ), max(numbers, default=None)


def feature_fragment_merge(tables):
    fragments = tables.rows("feature_fragments")
    fragments.sort(key=lambda row: (row.produced_at or datetime.min, row.fragment_id))
    entries = [
        (row, entry)
        for row in fragments
        for entry in row.features or []
        if entry and entry["name"] is not None
    ]
    for key, versions in group_by(
        entries, lambda pair: (pair[0].path, pair[1]["name"])
    ).items():
        row, entry = versions[-1]
        yield *key, entry["value"], row.fragment_id, row.extractor, len(
            {row.fragment_id for row, _ in versions}
        )


def flow_dataset_csv_export(tables):
    return [list(vars(row).values())[1:] for row in tables.rows("flow_dataset")]


def dataset_class_tls_rollup(tables):
    flows = [row for row in tables.rows("flow_dataset") if row.label in tables.names]
    grouping_sets = {
        "class_flags": lambda row: (
            row.label,
            tables.names[row.label],
            row.http2,
            row.https,
            row.tls,
        ),
        "class": lambda row: (row.label, tables.names[row.label], None, None, None),
        "flags": lambda row: (None, None, row.http2, row.https, row.tls),
        "total": lambda row: (None,) * 5,
    }
    for level, key_func in grouping_sets.items():
        for key, rows in group_by(flows, key_func).items():
            columns = [row.num_packets for row in rows], [row.num_bytes for row in rows]
            non_null_values = (
                [value for value in column if value is not None] for column in columns
            )
            yield level, *key, len(rows), *(
                sum(values) if values else None for values in non_null_values
            )


def _is_finite(value) -> bool:
    return value is not None and math.isfinite(value)


def class_sequence_profile(tables):
    for label, flows in group_by(
        map(vars, tables.rows("flow_dataset")), lambda row: row["label"]
    ).items():
        for position, (d, p, t) in enumerate(zip(D, P, T), 1):
            if rows := [row for row in flows if row[d] in (1, -1)]:
                sizes = [row[p] for row in rows if row[p] is not None]
                gaps = [
                    row[t]
                    for row in rows
                    if _is_finite(row[t]) and (row["num_packets"] or 0) > position
                ]
                forward_ratio = fmean(row[d] == 1 for row in rows)
                mean_size = fmean(sizes) if sizes else None
                yield label, position, len(
                    rows
                ), forward_ratio, mean_size, lower_median(sizes), lower_median(gaps)


def flow_feature_correlation(tables):
    features = [name for name in COLUMNS if name != "label"]
    rows = [
        row
        for row in map(vars, tables.rows("flow_dataset"))
        if all(_is_finite(row[name]) for name in features)
    ]
    values = {name: np.array([row[name] for row in rows], float) for name in features}
    non_constant = {name for name in features if len(set(values[name])) > 1}
    for a, b in combinations(features, 2):
        yield a, b, len(rows), (
            float(np.corrcoef(values[a], values[b])[0, 1])
            if {a, b} <= non_constant
            else None
        )


def build_shape_matrix(flows) -> np.ndarray:
    rows = [
        [(row[p] or 0) * (row[d] or 0) for p, d in zip(P, D)]
        for row in map(vars, flows)
    ]
    return np.array(rows, float).reshape(-1, 30)


def flow_anomaly_scores(tables):
    for label, flows in group_by(
        tables.rows("flow_dataset"), lambda row: row.label
    ).items():
        signed_sizes = build_shape_matrix(flows)
        scores = (
            (signed_sizes - signed_sizes.mean(axis=0)) ** 2
            / (signed_sizes.var(axis=0) + 1)
        ).mean(axis=1)
        yield from (
            (row.flow_id, label, len(flows), score)
            for row, score in zip(flows, scores.tolist())
        )


def flow_principal_components(tables):
    if flows := tables.rows("flow_dataset"):
        centred = build_shape_matrix(flows) - build_shape_matrix(flows).mean(axis=0)
        singular_vectors = np.linalg.svd(centred, full_matrices=False).Vh[:3]
        axes = np.array(
            [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in singular_vectors]
        )
        yield from (
            (row.flow_id, row.label, *scores)
            for row, scores in zip(flows, (centred @ axes.T).tolist())
        )
