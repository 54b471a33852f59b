"""Near-duplicate detection using MinHash LSH with tensored banding and exact Jaccard verification of candidates.

Each document gets a few *half keys*, each combining several minhashes, and every pair of half keys forms the key of one
LSH table (Andoni and Indyk, 2006). With the defaults, 112 minhashes yield 378 tables; standard banding would need 3024.

1. Deduplicate documents with identical shingle sets, keeping the smallest id as the representative.
2. Drop half keys that occur in only one document, and pair the rest into LSH keys.
3. Merge buckets into *neighbourhoods*, since similar documents collide in hundreds of overlapping buckets. Any two
   documents that share a bucket also share a neighbourhood, and each text is fetched about once.
4. First pass: split neighbourhoods into size-bounded *tiles*. A task compares the sets in a tile exactly and emits a
   spanning forest instead of all matching pairs. This resolves small neighbourhoods and connects dense ones.
5. Second pass: compare the members outside a neighbourhood's largest component with all other members, tile by tile.
   If many remain, as with pages from one template, first split the neighbourhood by its members' rarest shingles, of
   which matching documents always share one (the prefix and positional filters of Xiao et al., 2008).

Buckets and candidates are never capped, and the cost is linear in the number of documents for a group of duplicates
or for pages that share only a template.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    first,
    isnull,
    min_by,
    struct,
    to_json,
)

from tapweave.graphs import connected_components, find_component_roots
from tapweave.joins import (
    broadcast_if_small,
    adaptive_lookup_join,
    salted_join,
    find_duplicates_by_key,
    with_group_aggregates,
)
from tapweave.llm.documents import select_id_and_text
from tapweave.llm.words import (
    WordSpans,
    split_batches_by_bytes,
    mix64,
    lengths_to_offsets,
    range_sums,
)
from tapweave.storage import materialize

_SIGNATURE_SCHEMA = "doc_id bigint, n_shingles bigint, digest bigint, check bigint, half_keys array<bigint>"

# A document's weight is its shingle count with this lower bound, so a weight limit bounds both bytes and rows.
_MIN_WEIGHT = 512
_FIRST_BLOCK_WEIGHT = 1 << 15
_SECOND_BLOCK_WEIGHT = 1 << 19
_BLOCK_OVERLAP_DIVISOR = 8

# Counting a neighbourhood's shingles costs about as much as replicating each member to this many tiles.
_SKEW_THRESHOLD_BLOCKS = 8

# Shingles in at most this many documents of a tile are counted pairwise, the rest by matrix multiplication.
_RARE_SHINGLE_THRESHOLD = 8
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``threshold``.

    ``miss_rate`` bounds the probability that a pair exactly at the threshold shares no LSH key. This false negative
    rate drops steeply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashes_per_half_key: int = 4
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.hashes_per_half_key) < 1
            or not 0 < self.threshold <= 1
            or self.miss_rate <= 0
        ):
            raise ValueError(
                f"sizes and rates must be positive, and the threshold at most 1: {self}"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), to avoid rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    @property
    def num_half_keys(self) -> int:
        """The minimum number of half keys that satisfies ``miss_rate``, given that at least two must collide."""
        p_match = self.threshold**self.hashes_per_half_key
        return next(
            n
            for n in count(2)
            if (1 - p_match) ** n + n * p_match * (1 - p_match) ** (n - 1)
            <= self.miss_rate
        )


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as a flat array with offsets."""
    hashes, offsets = WordSpans.of(texts).shingles(shingle_words)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[offsets] = True
    return hashes[is_new[:-1]], lengths_to_offsets(is_new[:-1])[offsets]


def _compute_half_keys(
    hashes: np.ndarray, starts: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Compute the MinHash half keys of each shingle set.

    The hashes are already random, so making them odd and multiplying by an odd constant suffices as a permutation.
    """
    shape = (similarity.num_half_keys, similarity.hashes_per_half_key)
    multipliers = (
        mix64(np.arange(1, math.prod(shape) + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    odd_hashes = hashes.astype(np.uint32) | 1
    minhashes = np.column_stack(
        [
            np.minimum.reduceat(odd_hashes * multiplier, starts)
            for multiplier in multipliers
        ]
    )
    indexed_minhashes = minhashes | np.arange(math.prod(shape), dtype=np.uint64) << 32
    return (
        mix64(indexed_minhashes).reshape(len(starts), *shape).sum(axis=2).view(np.int64)
    )


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle count, 128-bit set fingerprint (``digest`` and ``check``) and half keys."""

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            hashes, offsets = _build_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            sizes = np.diff(offsets)
            keys = _compute_half_keys(hashes, offsets[:-1][sizes > 0], similarity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": range_sums(hashes, offsets[:-1], offsets[1:]).view(
                        np.int64
                    ),
                    "check": range_sums(mix64(hashes), offsets[:-1], offsets[1:]).view(
                        np.int64
                    ),
                    "half_keys": pa.ListArray.from_arrays(
                        lengths_to_offsets(sizes > 0) * keys.shape[1], keys.ravel()
                    ),
                }
            )

    return materialize(
        docs.mapInArrow(compute_batch_signatures, _SIGNATURE_SCHEMA), "signatures"
    )


def _build_lsh_keys(representatives: DataFrame) -> DataFrame:
    """Build an LSH ``key`` for each pair of a document's half keys that also occur in other documents.

    Half keys that occur in exactly the same documents would produce identical buckets, so each is replaced by a hash
    of its document ids. Two near duplicates then collide in one bucket instead of hundreds.
    """
    half_keys = representatives.selectExpr("doc_id", "explode(half_keys) AS half")
    return (
        find_duplicates_by_key(half_keys, "half", "doc_id", holders="sum(hash(doc_id))")
        .groupBy("doc_id")
        .agg(expr("sort_array(collect_list(xxhash64(first, holders))) AS halves"))
        .filter("size(halves) > 1")
        .transform(materialize, "half-keys")
        .selectExpr("doc_id", "halves", "posexplode(halves) AS (i, half)")
        .filter("NOT half <=> get(halves, i + 1)")
        .selectExpr(
            "doc_id", "half", "explode(array_distinct(slice(halves, 1, i))) AS other"
        )
        .selectExpr("doc_id", "xxhash64(half, other) AS key")
    )


def _build_prefix_filter_keys(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Select shingles of each document as its blocking keys, so that any two matching documents share a ``key``.

    The guaranteed key is their rarest shared shingle, so all other shared shingles are more frequent. The overlap is
    therefore bounded by ``reach``, which counts that shingle and the document's more frequent ones. A shingle is a key
    only if this bound allows a match with the smallest document that has the key. A page with too much unique text
    gets no keys from its template.
    """
    numerator, denominator = similarity.ratio

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            hashes, offsets = _build_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            sizes = np.diff(offsets)
            digests = range_sums(hashes, offsets[:-1], offsets[1:]).view(np.int64)
            sets = pa.record_batch(
                {"doc_id": batch["doc_id"], "digest": digests, "size": sizes}
            )
            yield sets.take(np.repeat(np.arange(len(sets)), sizes)).append_column(
                "key", hashes.view(np.int64)
            )

    shingles = docs.mapInArrow(
        explode_shingles, "doc_id bigint, digest bigint, size bigint, key bigint"
    )
    prefixes = materialize(
        find_duplicates_by_key(shingles, "key", "doc_id", holders="count(*)")
        .groupBy("doc_id", "digest", "size")
        .agg(
            expr(
                "array_distinct(sort_array(collect_list((holders, key)), false).key) AS keys"
            )
        )
        .selectExpr("doc_id", "size", "posexplode(keys) AS (more_frequent, key)")
        .selectExpr("doc_id", "size", "key", "more_frequent + 1L AS reach")
        .filter(f"reach * {denominator} >= size * {numerator}"),
        "prefixes",
    )
    return (
        salted_join(
            prefixes,
            prefixes.groupBy("key").agg(F.min("size").alias("smallest")),
            "key",
            "doc_id",
        )
        .filter(f"reach * {denominator} >= (size + smallest - reach) * {numerator}")
        .select("doc_id", "key")
    )


def _build_neighbourhoods(keys: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``weight`` of the members of each neighbourhood, identified by its ``centre``.

    Each ``key`` bucket is assigned to the smallest id that shares any bucket with its first document. The number of
    hops is fixed, so neighbourhoods cannot merge transitively through passages shared by unrelated documents.
    """
    buckets = (
        find_duplicates_by_key(keys, "key", "doc_id")
        .select("doc_id", "first")
        .distinct()
    )
    buckets = materialize(
        buckets.groupBy("doc_id").agg(collect_list("first").alias("firsts")),
        "bucket-mates",
    )
    centres = buckets.selectExpr("doc_id AS first", "array_min(firsts) AS centre")
    weights = representatives.selectExpr(
        "doc_id", f"greatest(n_shingles, {_MIN_WEIGHT}) AS weight"
    )
    members = salted_join(
        buckets.selectExpr("doc_id", "explode(firsts) AS first"),
        centres,
        "first",
        "doc_id",
    )
    return materialize(
        members.join(weights, "doc_id").select("centre", "doc_id", "weight").distinct(),
        "members",
    )


def _count_intersections(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the pairwise intersection sizes of the shingle sets. Only entries above the diagonal are valid."""
    order = np.argsort(hashes)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    sorted_hashes = hashes[order]
    doc_freqs = np.diff(
        np.flatnonzero(
            np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1], [True]])
        )
    )
    entry_freqs = np.repeat(doc_freqs, doc_freqs)
    intersections = np.zeros((len(sizes), len(sizes)), np.int32)
    is_rare = (entry_freqs > 1) & (entry_freqs <= _RARE_SHINGLE_THRESHOLD)
    rare_hashes = sorted_hashes[is_rare]
    rare_ids = set_ids[is_rare]
    for distance in range(1, min(_RARE_SHINGLE_THRESHOLD, len(sizes))):
        match_indices = np.flatnonzero(
            rare_hashes[distance:] == rare_hashes[:-distance]
        )
        a = rare_ids[match_indices]
        b = rare_ids[match_indices + distance]
        np.add.at(
            intersections.ravel(),
            np.minimum(a, b) * len(sizes) + np.maximum(a, b),
            np.int32(1),
        )
    common_freqs = doc_freqs[doc_freqs > _RARE_SHINGLE_THRESHOLD]
    common_ids = set_ids[entry_freqs > _RARE_SHINGLE_THRESHOLD]
    offsets = lengths_to_offsets(common_freqs)
    chunk_size = _MATRIX_CELLS // len(sizes)
    for start in range(0, len(common_freqs), chunk_size):
        freqs = common_freqs[start : start + chunk_size]
        incidence = np.zeros((len(freqs), len(sizes)), np.float32)
        incidence[
            np.repeat(np.arange(len(freqs)), freqs),
            common_ids[offsets[start] : offsets[start + len(freqs)]],
        ] = 1
        intersections += (incidence.T @ incidence).astype(np.int32)
    return intersections


def _find_edges_in_tiles(
    tiles: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Given (``tile``, ``doc_id``) rows, return the edges of a spanning forest over the matches within each tile."""
    numerator, denominator = similarity.ratio

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        hashes, offsets = _build_shingle_sets(tile["text"], similarity.shingle_words)
        sizes = np.diff(offsets)
        roots = np.arange(len(tile))
        intersections = _count_intersections(hashes, sizes)
        for rows in np.array_split(
            np.arange(len(tile)), 1 + intersections.size * 16 // _MATRIX_CELLS
        ):
            overlap = intersections[rows].astype(np.int64)
            a, b = np.nonzero(
                (
                    denominator * overlap
                    >= numerator * (sizes[rows, None] + sizes - overlap)
                )
                & (overlap > 0)
            )
            above_diagonal = rows[a] < b
            roots = find_component_roots(
                len(tile), roots[rows[a[above_diagonal]]], roots[b[above_diagonal]]
            )[roots]
        ids = tile["doc_id"].to_numpy()
        return pa.table({"a": ids, "b": ids[roots]}).filter(ids != ids[roots])

    # Set the partition count explicitly: tile rows compress well, so shuffle size understates their processing cost.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = adaptive_lookup_join(tiles, docs, "doc_id", "tile").repartition(
        num_partitions, "tile"
    )
    return texts.groupBy("tile").applyInArrow(find_tile_edges, "a bigint, b bigint")


def _build_first_pass_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the centre to all blocks and a sample of members to their parent block."""
    overlap_block_expr = (
        f"if(pmod(hash(doc_id), {_BLOCK_OVERLAP_DIVISOR}) = 0, block div 2, block)"
    )
    return (
        members.selectExpr(
            "centre", "doc_id", "pmod(xxhash64(doc_id, centre), blocks) AS block"
        )
        .selectExpr(
            "centre",
            f"stack(3, doc_id, block, centre, block, doc_id, {overlap_block_expr}) AS (doc_id, block)",
        )
        .selectExpr("xxhash64(centre, block) AS tile", "doc_id")
        .distinct()
    )


def _build_second_pass_blocks(members: DataFrame, components: DataFrame) -> DataFrame:
    """Hash-partition the members of unresolved neighbourhoods into blocks.

    The largest component is the *core*; all other members go to *loose* blocks, which are numbered first. A loose
    block must be compared with all other blocks, and a core block only with the loose ones. In both cases these are
    the blocks numbered below ``partners``.
    """
    labelled = members.join(components.toDF("doc_id", "component"), "doc_id", "left")
    labelled = labelled.selectExpr(
        "centre", "doc_id", "weight", "coalesce(component, doc_id) AS component"
    )
    layout = (
        labelled.groupBy("centre", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("centre")
        .agg(
            expr("max_by(component, struct(weight, component)) AS core"),
            expr(
                f"ceil((sum(weight) - max(weight)) / {_SECOND_BLOCK_WEIGHT}) AS loose_blocks"
            ),
            expr(f"ceil(max(weight) / {_SECOND_BLOCK_WEIGHT}) AS core_blocks"),
        )
        .filter("loose_blocks > 0")
    )
    hash_expr = "xxhash64(doc_id, centre)"
    blocks = salted_join(labelled, layout, "centre", "doc_id").selectExpr(
        "centre",
        "doc_id",
        "weight",
        f"if(component = core, loose_blocks + pmod({hash_expr}, core_blocks), pmod({hash_expr}, loose_blocks)) AS block",
        "loose_blocks + if(component = core, 0, core_blocks) AS partners",
        f"loose_blocks > {_SKEW_THRESHOLD_BLOCKS} AS crowded",
    )
    return materialize(blocks, "blocks")


def _split_skewed_neighbourhoods(
    blocks: DataFrame, refined: DataFrame, components: DataFrame
) -> DataFrame:
    """Replace skewed neighbourhoods with the ``refined`` ones, or only prune members if those overlap too much."""
    pruned = blocks.filter("crowded").join(
        refined.select("doc_id"), "doc_id", "left_semi"
    )
    candidates = [
        _build_second_pass_blocks(members, components) for members in (refined, pruned)
    ]
    cheapest = min(
        candidates,
        key=lambda df: df.selectExpr("sum(double(weight) * (partners - 1))").first()[0]
        or 0,
    )
    return blocks.filter("NOT crowded").union(cheapest)


def _second_tiles(blocks: DataFrame) -> DataFrame:
    return (
        blocks.selectExpr(
            "centre", "doc_id", "block", "explode(sequence(0, partners - 1)) AS other"
        )
        .filter("block != other")
        .selectExpr(
            "xxhash64(centre, least(block, other), greatest(block, other)) AS tile",
            "doc_id",
        )
    )


def _find_duplicate_components(
    representatives: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    num_blocks = f"least(ceil(sum(weight) / {_FIRST_BLOCK_WEIGHT}), ceil(count(*) / 2)) AS blocks"
    members = with_group_aggregates(
        _build_neighbourhoods(_build_lsh_keys(representatives), representatives),
        ["centre"],
        [num_blocks],
        "doc_id",
    )
    components = connected_components(
        _find_edges_in_tiles(_build_first_pass_tiles(members), docs, similarity)
    )
    unresolved = _build_second_pass_blocks(members.filter("blocks > 1"), components)
    if not (skewed := unresolved.filter("crowded")).isEmpty():
        texts = docs.join(
            broadcast_if_small(skewed.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        )
        refined = _build_neighbourhoods(
            _build_prefix_filter_keys(texts, similarity), representatives
        )
        unresolved = _split_skewed_neighbourhoods(unresolved, refined, components)
    if unresolved.isEmpty():
        return components
    return connected_components(
        _find_edges_in_tiles(_second_tiles(unresolved), docs, similarity).union(
            components
        )
    )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept`` for each ``doc_id``.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than a shingle becomes a single shingle.
    A null, empty or blank text has no shingles and matches nothing. Rows with the same id are treated as one document
    with the matches of all their texts; ``n_rows`` counts them. Rows with a null id are excluded, other columns are
    not read, and empty input produces no rows.
    """
    docs = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    signatures = _compute_signatures(docs, similarity)
    representatives = materialize(
        signatures.filter("n_shingles > 0")
        .groupBy("digest", "check", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), first("half_keys").alias("half_keys")),
        "originals",
    )
    components = representatives.join(
        _find_duplicate_components(representatives, docs, similarity).toDF(
            "doc_id", "component"
        ),
        "doc_id",
        "left",
    )
    components = components.selectExpr(
        "struct(digest, check) AS content", "coalesce(component, doc_id) AS component"
    )
    fingerprints = signatures.selectExpr(
        "doc_id", "n_shingles", "struct(digest, check) AS content"
    )
    return (
        salted_join(fingerprints, components, "content", "doc_id", "left")
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            expr("min(coalesce(component, doc_id)) AS component_id"),
            F.count("*").alias("n_rows"),
        )
        .selectExpr(
            "doc_id",
            "n_shingles",
            "component_id",
            "doc_id = component_id AS kept",
            "n_rows",
        )
    )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    sort_key = struct(isnull("text"), "text", to_json(struct("*")))
    rows = docs.select("doc_id", struct("*").alias("row"), sort_key.alias("order"))
    return (
        rows.groupBy("doc_id").agg(min_by("row", "order").alias("row")).select("row.*")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. All columns and all null-id rows are preserved.

    If several rows share that id, keep the one whose text sorts first, nulls last. Ties are broken by the row's JSON
    representation, so the result is deterministic regardless of input order or task retries.
    """
    duplicates = materialize(
        find_near_duplicates(docs, similarity).filter("NOT kept OR n_rows > 1"),
        "verdicts",
    )
    deduped = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        deduped = deduped.union(
            _deduplicate_by_id(
                docs.join(broadcast_if_small(repeated_ids), "doc_id", "left_semi")
            )
        )
    return deduped.select(*(f"`{name.replace('`', '``')}`" for name in docs.columns))
