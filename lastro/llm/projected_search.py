"""Approximate nearest neighbour search using Gaussian random projections and a kd-tree.

The squared distance between two points after ``m`` Gaussian projections, divided by their true
squared distance, follows a chi-square distribution with ``m`` degrees of freedom. The search can
therefore verify candidates in order of projected distance and stop early once any point closer than
the current k-th best would most likely have been visited (Sun et al., "SRS", VLDB 2014).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from lastro.llm.vector_blocks import (
    ROUNDING_TOLERANCE,
    Arrays,
    TopK,
    Tiling,
    search_in_tiles,
)


def approximate_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    projections: int = 6,
    confidence: float = 0.95,
    seed: int = 0,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Find each query's approximate top ``k`` vectors by inner product, excluding self-matches.

    Each true neighbour is found with probability at least ``confidence``, and scores are exact.
    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, with ties broken by the smaller id. If
    there are fewer than ``k`` candidates, all are returned. Zero and empty vectors are ignored; see
    ``vector_blocks`` for nulls and duplicate ids. Returns no rows if either input is empty.
    """
    if not 0 < confidence < 1:
        raise ValueError("confidence must lie between 0 and 1")
    method = ProjectedTree(
        projections, chi_square_quantile(projections, confidence), seed
    )
    is_nonzero = "exists(embedding, x -> x <> 0)"
    return search_in_tiles(
        queries.filter(is_nonzero), vectors.filter(is_nonzero), k, method, tiling
    )


@dataclass(frozen=True)
class ProjectedTree:
    """A balanced kd-tree over a block's projected vectors. Node ``n`` has children 2n and 2n + 1.

    An extra dimension maps all vectors in a block onto a sphere, where maximizing the inner product
    with a query is equivalent to minimizing the distance to the normalized query.
    """

    projections: int
    quantile: float
    seed: int = 0
    leaf_rows: int = 32

    def index(self, block: Arrays) -> Arrays:
        norms = np.linalg.norm(block["vectors"], axis=1)
        radius = max(norms.max(), np.finfo(float).tiny)
        points = self._project(
            block["vectors"] / radius, np.sqrt(1 - (norms / radius) ** 2)
        )

        num_leaves = 1 << max(0, math.ceil(math.log2(len(points) / self.leaf_rows)))
        order = np.arange(len(points))
        row_ranges = np.zeros((2 * num_leaves, 2), int)
        row_ranges[1] = 0, len(points)
        boxes = np.zeros((2, 2 * num_leaves, self.projections))
        for node in range(1, 2 * num_leaves):
            start, end = row_ranges[node]
            node_points = points[order[start:end]]
            boxes[:, node] = node_points.min(axis=0), node_points.max(axis=0)
            if node < num_leaves:
                half = len(node_points) // 2
                split_dim = np.argmax(boxes[1, node] - boxes[0, node])
                order[start:end] = order[start:end][
                    np.argpartition(node_points[:, split_dim], half)
                ]
                row_ranges[2 * node : 2 * node + 2] = (start, start + half), (
                    start + half,
                    end,
                )
        reordered = {name: values[order] for name, values in block.items()}
        return {**reordered, "radius": radius, "rows": row_ranges, "boxes": boxes}

    def search(self, block: Arrays, top_k: TopK) -> None:
        """Run a best-first search for all queries at once, doubling the search bound each round."""
        norms = np.maximum(np.linalg.norm(top_k.queries, axis=1), np.finfo(float).tiny)
        points = self._project(top_k.queries / norms[:, None], np.zeros(len(norms)))
        max_scores = norms * block["radius"]
        query_indices = np.arange(len(points))
        frontier = _build_entries(
            block, points, query_indices, np.ones_like(query_indices)
        )
        while True:
            # Early termination: points beyond this projected distance are unlikely to be top-k.
            cutoff = self.quantile * (
                2 - 2 * top_k.floor / max_scores + 4 * ROUNDING_TOLERANCE
            )
            frontier = frontier[frontier["distance"] <= cutoff[frontier["query"]]]
            if not len(frontier):
                return
            min_distance = np.full(len(points), np.inf)
            np.minimum.at(min_distance, frontier["query"], frontier["distance"])
            min_bound = np.where(np.isfinite(cutoff), cutoff / 16, 0)
            bound = np.minimum(cutoff, np.maximum(2 * min_distance, min_bound))
            leaf_entries, frontier = _descend(block, points, frontier, bound)
            _verify_leaves(block, leaf_entries, top_k, ROUNDING_TOLERANCE * max_scores)
            top_k.settle()

    def _project(self, vectors: np.ndarray, last: np.ndarray) -> np.ndarray:
        shape = (vectors.shape[1] + 1, self.projections)
        projection_matrix = np.random.default_rng(self.seed).normal(size=shape)
        return np.column_stack([vectors, last]) @ projection_matrix


def chi_square_quantile(degrees: int, probability: float) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""
    low, high = 0.0, float(degrees)
    while _chi_square_cdf(degrees, high) < probability:
        low, high = high, 2 * high
    for _ in range(50):
        middle = (low + high) / 2
        if _chi_square_cdf(degrees, middle) < probability:
            low = middle
        else:
            high = middle
    return high


def _chi_square_cdf(degrees: int, value: float) -> float:
    """Compute the CDF from the power series of the regularized lower incomplete gamma function."""
    half = value / 2
    powers = (degrees / 2 + n for n in range(int(2 * value) + 60))
    return sum(math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers)


_ENTRY = np.dtype([("query", np.int32), ("node", np.int32), ("distance", np.float64)])


def _build_entries(
    block: Arrays, points: np.ndarray, query_indices: np.ndarray, node: np.ndarray
) -> np.ndarray:
    """Build (query, node) entries with each query's squared distance to the node's bounding box."""
    entries = np.empty(len(query_indices), _ENTRY)
    query_points = points[query_indices]
    deltas = query_points - np.clip(
        query_points, block["boxes"][0][node], block["boxes"][1][node]
    )
    entries["query"], entries["node"] = query_indices, node
    entries["distance"] = np.einsum("ij,ij->i", deltas, deltas)
    return entries


def _descend(
    block: Arrays, points: np.ndarray, entries: np.ndarray, bound: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand nodes within each query's ``bound``. Return the leaf entries and the new frontier."""
    first_leaf = len(block["rows"]) // 2
    leaf_entries, frontier = [], []
    while len(entries):
        in_range = entries["distance"] <= bound[entries["query"]]
        is_leaf = entries["node"] >= first_leaf
        frontier.append(entries[~in_range])
        leaf_entries.append(entries[in_range & is_leaf])
        expanded = entries[in_range & ~is_leaf]
        children = (2 * expanded["node"][:, None] + (0, 1)).ravel()
        entries = _build_entries(
            block, points, np.repeat(expanded["query"], 2), children
        )
    return np.concatenate(leaf_entries), np.concatenate(frontier)


def _verify_leaves(
    block: Arrays, leaf_entries: np.ndarray, top_k: TopK, tolerance: np.ndarray
) -> None:
    """Score leaves against their queries in the original space and pass candidates to ``top_k``."""
    if not len(leaf_entries):
        return
    order = np.argsort(leaf_entries["node"])
    leaves, starts = np.unique(leaf_entries["node"][order], return_index=True)
    min_scores = top_k.floor - tolerance
    query_indices, row_indices = [], []
    for leaf, leaf_queries in zip(
        leaves, np.split(leaf_entries["query"][order], starts[1:])
    ):
        start, end = block["rows"][leaf]
        scores = top_k.queries[leaf_queries] @ block["vectors"][start:end].T
        query_offsets, row_offsets = np.nonzero(
            scores >= min_scores[leaf_queries, None]
        )
        query_indices.append(leaf_queries[query_offsets])
        row_indices.append(start + row_offsets)
    top_k.verify(np.concatenate(query_indices), block, np.concatenate(row_indices))
