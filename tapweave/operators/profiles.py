"""Distributions of packet sizes, inter-arrival times (gaps) and byte values, per class or position."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, kll_sketch_agg_bigint, spark_partition_id
from pyspark.sql.types import StructType

from tapweave.arrays import get_bytes_and_offsets, split_batches, map_rows, pack, unpack
from tapweave.joins import with_group_aggregates
from tapweave.operators.decode import decode
from tapweave.operators.labels import Classes
from tapweave.operators.ordering import deduplicate_packets, scan
from tapweave.schemas import SEQUENCES, sequence_columns
from tapweave.settings import DEFAULTS, Settings

# A KLL sketch of this size has a normalized rank error below 0.1%.
_SKETCH_SIZE = 4096
_BRACKET_ACCURACY = 10_000
_VECTORS_AT_ONCE = 2048
_LABELS_AT_ONCE = 16
_FAN_IN = 32
_BYTE_COUNTS_SCHEMA = "position int, labels array<bigint>, counts binary"
_BYTE_PROFILE_SCHEMA = "position int, num_distinct int, num_nonzero bigint, mean_value double, byte_entropy double, label_entropy double"


def size_gap_quantiles(
    packets: DataFrame,
    classes: Classes,
    percents: Sequence[int] = (5, 25, 50, 75, 95, 99),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate quantiles of packet size and inter-arrival time per label.

    KLL sketches preserve full 64-bit precision, whereas ``percentile_approx`` would round a long gap to a double.
    """
    ordered = scan(
        deduplicate_packets(decode(packets, settings), ["size", "ts_ns"]),
        previous=["ts_ns"],
    )
    ranks = ", ".join(f"{percent / 100}D" for percent in percents)
    return (
        classes.label(ordered)
        .selectExpr(
            "label",
            "stack(2, 'size', size, 'gap_ns', ts_ns - previous_ts_ns) AS (measure, value)",
        )
        .filter("value IS NOT NULL")
        .groupBy("label", "measure")
        .agg(
            count("*").alias("num_values"),
            kll_sketch_agg_bigint("value", _SKETCH_SIZE).alias("sketch"),
        )
        .selectExpr(
            "*",
            f"posexplode(kll_sketch_get_quantile_bigint(sketch, array({ranks}))) AS (at, value)",
        )
        .selectExpr(
            "label",
            "measure",
            f"array({', '.join(map(str, percents))})[at] AS percent",
            "num_values",
            "value",
        )
    )


def sequence_profile(dataset: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute size, direction and gap statistics per label and position from wide flow rows. Medians are exact.

    Sizes have low cardinality, so they are counted by value. Gaps have high cardinality, and a label can hold a
    third of all flows, so a sketch with bounded error first finds lower and upper bounds for the median gap.
    A second pass clamps the gaps to those bounds and counts them by value.
    """
    keys = ["label", "position"]
    statistics = ["num_flows", "forward_share", "mean_size", "median_size"]
    directions, sizes, gaps = (
        f"array({', '.join(sequence_columns(name, settings.sequence_length))})"
        for name in SEQUENCES
    )
    steps = (
        dataset.selectExpr(
            "flow_id",
            "label",
            "num_packets",
            f"{directions} AS d",
            f"{sizes} AS p",
            f"{gaps} AS t",
        )
        .selectExpr(
            "flow_id",
            "label",
            "num_packets",
            "posexplode(arrays_zip(d, p, t)) AS (at, step)",
        )
        .filter("step.d IN (1, -1)")
        .selectExpr(
            "flow_id",
            "label",
            "at + 1 AS position",
            "step.d",
            "step.p",
            "if(num_packets > at + 1 AND abs(step.t) < double('Infinity'), step.t, NULL) AS gap",
        )
    )
    margin = 2 / _BRACKET_ACCURACY
    aggregates = [
        "count(*) AS num_flows",
        "avg(int(d = 1)) AS forward_share",
        "avg(p) AS mean_size",
        "bigint(percentile_disc(0.5) WITHIN GROUP (ORDER BY p)) AS median_size",
        "count(gap) AS num_gaps",
        f"percentile_approx(gap, array({0.5 - margin}, {0.5 + margin}), {_BRACKET_ACCURACY}) AS bracket",
    ]
    return (
        with_group_aggregates(steps, keys, aggregates, "shiftright(flow_id, 12)")
        .selectExpr("*", "least(greatest(gap, bracket[0]), bracket[1]) AS candidate")
        .groupBy(*keys, *statistics, "num_gaps", "candidate")
        .agg(count("gap").alias("copies"))
        .selectExpr(
            "*",
            "sum(copies) OVER (PARTITION BY label, position ORDER BY candidate) AS reached",
        )
        .groupBy(*keys, *statistics)
        .agg(
            expr("min(candidate) FILTER (WHERE 2 * reached >= num_gaps) AS median_gap")
        )
    )


def _split_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    for batch in split_batches(batches, _VECTORS_AT_ONCE):
        labels, starts, counts = np.unique(
            batch["label"].to_numpy(), return_index=True, return_counts=True
        )
        yield from (
            (int(label), batch["vector"].slice(*span))
            for label, *span in zip(labels, starts, counts)
        )


def _value_counts(chunks: Iterator[tuple[int, pa.Array]], width: int) -> np.ndarray:
    """Count vectors by position and byte value. Zero padding is inferred from the vector count, not scanned."""
    counts = np.zeros((width, 256), np.int64)
    num_vectors = 0
    for _, vectors in chunks:
        data, offsets = get_bytes_and_offsets(vectors)
        positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
        counts += np.bincount(256 * positions + data, minlength=counts.size).reshape(
            counts.shape
        )
        num_vectors += len(vectors)
    counts[:, 0] += num_vectors - counts.sum(axis=1)
    return counts.astype(np.min_scalar_type(num_vectors))


def _count_bytes(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate label-sorted vectors into one byte count matrix per position and batch of labels."""
    by_label = groupby(_split_by_label(batches), key=itemgetter(0))
    label_counts = ((label, _value_counts(chunks, width)) for label, chunks in by_label)
    while label_batch := dict(islice(label_counts, _LABELS_AT_ONCE)):
        matrices = list(map(pack, np.stack(list(label_batch.values()), axis=1)))
        positions = pa.array(range(width), pa.int32())
        yield pa.record_batch(
            {
                "position": positions,
                "labels": [list(label_batch)] * width,
                "counts": matrices,
            }
        )


def _total_information_bits(counts: np.ndarray, totals: np.ndarray) -> float:
    """Sum ``count * log2(total / count)`` over the nonzero counts."""
    nonzero = counts > 0
    return float(
        counts[nonzero]
        @ np.log2(np.broadcast_to(totals, counts.shape)[nonzero] / counts[nonzero])
    )


def _merge_counts(partial_counts: Iterator[dict]) -> Iterator[dict]:
    """Sum the partial counts of consecutive rows with the same position, in batches of ``_FAN_IN``."""
    for position, group in groupby(partial_counts, key=itemgetter("position")):
        labels = np.zeros(0, np.int64)
        joint_counts = np.zeros((0, 256), np.int64)
        while batch := list(islice(group, _FAN_IN)):
            labels, indices = np.unique(
                np.concatenate([labels, *(row["labels"] for row in batch)]),
                return_inverse=True,
            )
            counts = np.concatenate(
                [joint_counts, *(unpack(row["counts"]) for row in batch)]
            )
            joint_counts = np.bincount(
                (indices[:, None] * 256 + np.arange(256)).ravel(), counts.ravel()
            ).reshape(-1, 256)
        yield {"position": position, "labels": labels, "counts": pack(joint_counts)}


def _describe_positions(partial_counts: Iterator[dict]) -> Iterator[dict]:
    for merged in _merge_counts(partial_counts):
        joint_counts = unpack(merged["counts"])
        byte_counts = joint_counts.sum(axis=0)
        total = joint_counts.sum()
        yield {
            "position": merged["position"],
            "num_distinct": np.count_nonzero(byte_counts),
            "num_nonzero": int(total - byte_counts[0]),
            "mean_value": byte_counts @ np.arange(256) / total,
            "byte_entropy": _total_information_bits(byte_counts, total) / total,
            "label_entropy": _total_information_bits(joint_counts, byte_counts) / total,
        }


def byte_profile(samples: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute byte statistics, byte entropy and label entropy for each position of the labelled ``vector``s.

    Exploding to one row per byte would produce 1500 times the input rows, so vectors (padded or not) are counted
    within each partition, and only the count matrices are merged, by tree aggregation. Entropies are in bits;
    ``label_entropy`` is the conditional entropy of the label given the byte.
    """
    by_label = (
        samples.filter("label IS NOT NULL")
        .select("label", "vector")
        .sortWithinPartitions("label")
    )
    counts = by_label.mapInArrow(
        partial(_count_bytes, width=settings.vector_width), _BYTE_COUNTS_SCHEMA
    )
    num_branches = samples.sparkSession.sparkContext.defaultParallelism
    while (num_branches := num_branches // _FAN_IN) > 1:
        by_branch = counts.withColumn(
            "branch", spark_partition_id() % num_branches
        ).repartition("position", "branch")
        counts = map_rows(
            by_branch.sortWithinPartitions("position"),
            _merge_counts,
            counts.schema,
            _FAN_IN,
        )
    by_position = counts.repartition("position").sortWithinPartitions("position")
    return map_rows(
        by_position, _describe_positions, StructType.fromDDL(_BYTE_PROFILE_SCHEMA)
    )
