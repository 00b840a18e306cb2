"""Exact top-k search that prunes candidates using per-segment means and standard deviations.

Over a segment of ``n`` components, the squared distance of two vectors is at least ``n`` times the
sum of the squared differences of their means and of their standard deviations (Hwang et al., CVPR
2012). The bound tightens as the segments get shorter. An inner product of at least ``s`` requires a
squared distance of at most ``|q|^2 + |x|^2 - 2s``, so pruning never drops a true result.
"""

from __future__ import annotations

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

# At or above this candidate density, a matrix product is cheaper than gathering individual pairs.
_DENSITY_THRESHOLD = 1 / 32


def exact_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    refinement: int = 4,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return up to ``k`` vectors with the largest inner product per query, excluding self-matches.

    Each level splits the previous level's segments into ``refinement`` parts. Returns ``query_id``,
    ``rank``, ``vec_id`` and ``score``, with ties broken by the smaller id. Integer vectors get
    exact integer scores, and are excluded if their squared norm overflows 64 bits. Zero and empty
    vectors score 0. See ``vector_blocks`` for the handling of nulls and duplicate ids. The result
    is empty if either input is empty.
    """
    if refinement < 2:
        raise ValueError("refinement must be at least 2")
    return search_in_tiles(queries, vectors, k, SegmentBounds(refinement), tiling)


@dataclass(frozen=True)
class SegmentBounds:
    """Block search using multi-level segment bounds. Thresholds update every ``stride`` rows."""

    refinement: int = 4
    stride: int = 256

    def index(self, block: Arrays) -> Arrays:
        levels = self._levels(block["vectors"])
        return {**block, **{f"level{i}": level for i, level in enumerate(levels)}}

    def search(self, block: Arrays, top_k: TopK) -> None:
        queries = top_k.queries.astype(float)
        vectors = block["vectors"].astype(float)
        levels = [
            (stats, block[f"level{i}"]) for i, stats in enumerate(self._levels(queries))
        ]
        query_sq_norms = _squared_norms(queries)
        vector_sq_norms = _squared_norms(vectors)
        for start in range(0, len(vectors), self.stride):
            rows = slice(start, start + self.stride)
            max_sq_dist = np.add.outer(
                (1 + ROUNDING_TOLERANCE) * query_sq_norms - 2 * top_k.floor,
                (1 + ROUNDING_TOLERANCE) * vector_sq_norms[rows],
            )
            candidate_mask = max_sq_dist >= 0
            for query_level, vector_level in [*levels, (queries, vectors)]:
                _prune(candidate_mask, query_level, vector_level[rows], max_sq_dist)
            query_idx, row_idx = np.nonzero(candidate_mask)
            top_k.verify(query_idx, block, start + row_idx)
            top_k.settle()

    def _levels(self, vectors: np.ndarray) -> list[np.ndarray]:
        lengths = [self.refinement]
        while lengths[-1] < vectors.shape[1]:
            lengths.append(lengths[-1] * self.refinement)
        return [segment_statistics(vectors, length) for length in reversed(lengths)]


def segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Compute segment means and standard deviations, scaled so their distance is a lower bound."""
    starts = np.arange(0, vectors.shape[1], segment_length)
    sizes = np.diff(starts, append=vectors.shape[1])
    means = np.add.reduceat(vectors, starts, axis=1, dtype=float) / sizes
    sum_sq_dev = np.add.reduceat(
        (vectors - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1
    )
    return np.hstack([means * np.sqrt(sizes), np.sqrt(sum_sq_dev)])


def _prune(
    mask: np.ndarray, queries: np.ndarray, vectors: np.ndarray, max_sq_dist: np.ndarray
) -> None:
    """Clear ``mask`` for pairs whose squared distance at this level exceeds ``max_sq_dist``."""
    if np.count_nonzero(mask) >= _DENSITY_THRESHOLD * mask.size:
        sq_dist = (-2 * queries) @ vectors.T
        sq_dist += _squared_norms(queries)[:, None]
        sq_dist += _squared_norms(vectors)
        mask &= sq_dist <= max_sq_dist
    else:
        i, j = np.nonzero(mask)
        mask[i, j] = _squared_norms(queries[i] - vectors[j]) <= max_sq_dist[i, j]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
