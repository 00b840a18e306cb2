"""Find pairs of 64-bit fingerprints within a small Hamming distance using multi-index hashing.

Fingerprints are split into segments, each with its own hash table. Two similar fingerprints are
nearly identical in at least one segment, so probing a small Hamming ball around each segment finds
every pair (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.llm.workers import map_batches
from lastro.operators.graphs import connected_components
from lastro.runtime.scratch import materialize

EDGES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class _Segment:
    bits: range
    radius: int

    @property
    def other_bits(self) -> list[int]:
        return [bit for bit in range(64) if bit not in self.bits]


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int, skew_threshold: int | None = None
) -> DataFrame:
    """Return every ``node`` and smaller ``neighbour`` within ``max_distance`` bits, at least once.

    ``fingerprints`` must have a ``fingerprint`` column with no duplicates. It is read several times.

    Buckets with at least ``skew_threshold`` members skip the pairwise comparison. Their probes also
    enumerate the remaining bits and look up full fingerprints, which finds the same pairs without
    a hot key. The threshold defaults to twice the size of the enumerated Hamming ball, so the work
    per fingerprint is bounded no matter how many share a segment.
    """
    segments = _plan_segments(max_distance)
    if skew_threshold is None:
        free_bits = len(segments[0].other_bits)
        skew_threshold = 2 * sum(
            math.comb(free_bits, n) for n in range(max_distance + 1)
        )
    bucket_keys = ["segment", "value"]
    table = _build_probes(fingerprints, segments, within_ball=False).withColumnRenamed(
        "node", "other"
    )
    probes = _build_probes(fingerprints, segments, within_ball=True)
    bucket_sizes = table.groupBy(*bucket_keys).count()
    skewed_buckets = materialize(
        bucket_sizes.filter(F.col("count") >= skew_threshold).select(*bucket_keys)
    )

    if skewed_buckets.isEmpty():
        pairs = _join_buckets(probes, table)
    else:
        unskewed_sides = (
            side.join(skewed_buckets, bucket_keys, "left_anti")
            for side in (probes, table)
        )
        skewed_probes = probes.join(skewed_buckets, bucket_keys, "left_semi")
        pairs = _join_buckets(*unskewed_sides).union(
            _look_up_candidates(skewed_probes, fingerprints, segments, max_distance)
        )
    similar_pairs = pairs.filter(
        F.expr("bit_count(node ^ other)").between(1, max_distance)
    )
    return similar_pairs.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS neighbour"
    )


def dense_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, the smallest node connected to it.

    Near-duplicates form dense subgraphs, so each task first reduces about ``links_per_task``
    range-partitioned edges to star graphs. The distributed pass then has few edges and iterations.
    """

    def reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        edge_arrays = [np.column_stack(batch.columns) for batch in batches]
        if edge_arrays:
            nodes, node_indices = np.unique(
                np.concatenate(edge_arrays), return_inverse=True
            )
            roots = _union_find_roots(len(nodes), node_indices.reshape(-1, 2))
            yield {"node": nodes, "neighbour": nodes[roots]}

    edges = materialize(edges)
    num_partitions = max(1, math.ceil(edges.count() / links_per_task))
    partitioned = edges.repartitionByRange(num_partitions, "neighbour")
    return connected_components(
        map_batches(partitioned, reduce_to_stars, "node bigint, neighbour bigint")
    )


def _plan_segments(max_distance: int) -> list[_Segment]:
    """Choose segments so any pair within ``max_distance`` is within some segment's radius."""
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must lie between 0 and 31")
    count = max_distance // 2 + 1
    return [
        _Segment(
            range(64 * i // count, 64 * (i + 1) // count), min(1, max_distance - 2 * i)
        )
        for i in range(count)
    ]


def _build_probes(
    fingerprints: DataFrame, segments: list[_Segment], within_ball: bool
) -> DataFrame:
    """Return each fingerprint's buckets, plus smaller ones in its Hamming balls if ``within_ball``.

    For a similar pair, only the fingerprint with the larger segment value needs to find the other.
    """
    masks = ", ".join(
        f"named_struct('segment', {i}Y, 'mask', {_bitmask_literal(segment.bits)}, 'flip', {flip})"
        for i, segment in enumerate(segments)
        for flip in _hamming_ball_masks(
            segment.bits, segment.radius if within_ball else 0
        )
    )
    exploded = fingerprints.selectExpr("fingerprint AS node", f"inline(array({masks}))")
    return exploded.filter("node & flip = flip").selectExpr(
        "segment", "(node ^ flip) & mask AS value", "node", "flip <> 0 AS flipped"
    )


def _join_buckets(probes: DataFrame, table: DataFrame) -> DataFrame:
    matches = probes.join(table.drop("flipped"), ["segment", "value"])
    return matches.filter("flipped OR node > other").select("node", "other")


def _look_up_candidates(
    probes: DataFrame,
    fingerprints: DataFrame,
    segments: list[_Segment],
    max_distance: int,
) -> DataFrame:
    def enumerate_candidates(segment: _Segment) -> Column:
        flipped_masks, unflipped_masks = (
            ", ".join(_hamming_ball_masks(segment.other_bits, max_distance - num_flips))
            for num_flips in (1, 0)
        )
        base_fingerprint = f"value | (node & {_bitmask_literal(segment.other_bits)})"
        return F.expr(
            f"transform(if(flipped, array({flipped_masks}), array({unflipped_masks})), f -> ({base_fingerprint}) ^ f)"
        )

    by_segment = (
        F.when(F.col("segment") == i, enumerate_candidates(s))
        for i, s in enumerate(segments)
    )
    exploded = probes.repartition("node").withColumn(
        "other", F.explode(F.coalesce(*by_segment))
    )
    candidates = exploded.filter("flipped OR node > other").select("node", "other")
    return candidates.join(
        fingerprints, F.col("other") == F.col("fingerprint"), "left_semi"
    )


def _hamming_ball_masks(bits: Sequence[int], radius: int) -> list[str]:
    return [
        _bitmask_literal(subset)
        for size in range(max(radius, 0) + 1)
        for subset in combinations(bits, size)
    ]


def _bitmask_literal(bits: Sequence[int]) -> str:
    """Return a SQL literal for the signed 64-bit integer with the given bits set."""
    return f"{sum(-(1 << 63) if bit == 63 else 1 << bit for bit in bits)}L"


def _union_find_roots(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return each node's smallest connected node, using union-find with path compression."""
    roots = np.arange(num_nodes)
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        edges = roots[edges]
    return roots
