from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from lastro.llm import projected_search, queries
from lastro.llm.projected_search import (
    ProjectedTree,
    approximate_neighbours,
    chi_square_quantile,
)
from lastro.llm.segment_search import exact_top_k, segment_statistics
from lastro.llm.vector_blocks import TopK, Tiling, downcast_lossless
from tests.llm.support import (
    count_sql_rows,
    count_values,
    make_df,
    format_schema,
    stored,
)
from tests.support import values

SMALL_TILES = Tiling(query_rows=16, vector_rows=200, query_blocks=2, vector_blocks=3)


def make_vectors_df(spark, rows, element_type=pa.float64(), clashing=False):
    return make_df(
        spark,
        {"vec_id": pa.int64(), "embedding": pa.list_(element_type)},
        rows,
        clashing,
    )


def brute_force_search(rows, query_stride: int, k: int) -> list[tuple]:
    ids = np.array([id for id, _ in rows])
    matrix = np.array([vector for _, vector in rows])
    neighbours = []
    for query_id, query in zip(
        ids[ids % query_stride == 0], matrix[ids % query_stride == 0]
    ):
        scores = np.cumsum(matrix * query, axis=1)[:, -1]
        top_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        neighbours += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_indices, 1)
        ]
    return sorted(neighbours)


def compute_recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return recall, counting a neighbour as a hit only if its score matches exactly."""
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    unranked = [
        {(query, id, score) for query, _, id, score in rows}
        for rows in (actual, expected)
    ]
    return len(set.intersection(*unranked)) / len(expected)


def generate_clustered_vectors(count: int, dim: int) -> np.ndarray:
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(40, dim))
    vectors = centroids[rng.integers(40, size=count)] + rng.normal(
        0, 0.05, (count, dim)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(
    ("degrees", "quantile"), [(1, 3.8415), (6, 12.5916), (40, 55.7585)]
)
def test_chi_square_quantiles(degrees, quantile):
    assert chi_square_quantile(degrees, 0.95) == pytest.approx(quantile, abs=1e-4)


def test_early_termination_prunes_most_leaves_for_clustered_vectors(monkeypatch):
    vectors = generate_clustered_vectors(4096, 32)
    visit_counts = []
    verify = projected_search._verify_leaves
    monkeypatch.setattr(
        projected_search,
        "_verify_leaves",
        lambda block, visited, *args: (
            visit_counts.append(len(visited)),
            verify(block, visited, *args),
        ),
    )
    tree = ProjectedTree(6, chi_square_quantile(6, 0.95))
    top_k = TopK(np.arange(0, 4096, 64), vectors[::64], k=10)
    tree.search(tree.index({"ids": np.arange(4096), "vectors": vectors}), top_k)
    assert sum(visit_counts) < 0.2 * 64 * 4096 / tree.leaf_rows
    actual = {(row["query_id"], row["vec_id"]) for row in top_k.table().to_pylist()}
    expected = {
        (query, id)
        for query, _, id, _ in brute_force_search(list(enumerate(vectors)), 64, 10)
    }
    assert len(actual & expected) >= 0.95 * len(expected)


def test_tile_size_scales_with_data_up_to_limit():
    assert Tiling().grid(1, 1, tasks=200) == (1, 1)
    assert Tiling().grid(50, 120, tasks=200) == (14, 15)
    assert Tiling().grid(3200, 8000, tasks=200) == (100, 1000)


@pytest.mark.parametrize(
    ("numbers", "kind"),
    [
        ([-128, 127], np.int8),
        ([0, 128], np.int16),
        ([-(2**31), 1], np.int32),
        ([2**31, 1], np.int64),
        ([0.5, -3.0], np.float16),
        ([float(np.float32(0.1)), 2.0**100], np.float32),
        ([0.1, 1e200], np.float64),
        ([5e-324], np.float64),
    ],
)
def test_downcasts_to_smallest_lossless_dtype(numbers, kind):
    result = downcast_lossless(np.array(numbers))
    assert (result.dtype, result.tolist()) == (kind, numbers)


@pytest.mark.parametrize("search", [approximate_neighbours, exact_top_k])
def test_single_precision_vectors_are_scored_in_double_precision(spark, search):
    rows = list(
        enumerate(
            (generate_clustered_vectors(8, 16) * 1e30).astype(np.float32).tolist()
        )
    )
    df = make_vectors_df(spark, rows, pa.float32())
    assert values(search(df.filter("vec_id % 4 = 0"), df, 7)) == brute_force_search(
        rows, 4, 7
    )


def test_recall_across_many_tiles_with_varying_vector_norms(spark):
    vectors = generate_clustered_vectors(1500, 24) * np.random.default_rng(3).lognormal(
        size=(1500, 1)
    )
    rows = list(enumerate(vectors.tolist()))
    df = make_vectors_df(spark, rows)
    result_df = approximate_neighbours(
        df.filter("vec_id % 20 = 0"), df, 10, tiling=SMALL_TILES
    )
    assert compute_recall(values(result_df), brute_force_search(rows, 20, 10)) >= 0.95


@pytest.mark.parametrize("length", [1, 4, 16, 64])
def test_segment_statistics_give_lower_bound_on_distance(length):
    vectors = np.random.default_rng(4).normal(size=(200, 37)).cumsum(axis=1)
    lower_bounds, distances = (
        np.linalg.norm(matrix[:100] - matrix[100:], axis=1)
        for matrix in (segment_statistics(vectors, length), vectors)
    )
    assert (lower_bounds <= distances + 1e-9).all()
    assert lower_bounds.mean() > 0.7 * distances.mean()


@pytest.mark.parametrize(
    "scale", [1, 10**7], ids=["many_ties", "beyond_double_precision"]
)
@pytest.mark.parametrize(
    "tiling", [Tiling(), SMALL_TILES], ids=["one_tile", "many_tiles"]
)
def test_exact_search_matches_brute_force(spark, scale, tiling):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-1, 2, (1200, 21)).cumsum(axis=1)
    vectors[::3] = vectors[0]
    vectors = vectors * scale + rng.integers(0, 1 + (scale > 1), vectors.shape)
    rows = list(enumerate(vectors.tolist()))
    df = make_vectors_df(spark, rows, pa.int64())
    result_df = exact_top_k(df.filter("vec_id % 25 = 0"), df, 5, tiling=tiling)
    assert values(result_df) == brute_force_search(rows, 25, 5)


@pytest.mark.parametrize("search", [approximate_neighbours, exact_top_k])
def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark, search):
    vectors = generate_clustered_vectors(600, 16)
    vectors[::3] = vectors[0]
    df = make_vectors_df(spark, enumerate(vectors.tolist()))
    result_df = search(df.filter("vec_id = 3"), df, 3, tiling=SMALL_TILES)
    assert values(result_df, "rank", "vec_id") == [(1, 0), (2, 6), (3, 9)]


@pytest.mark.parametrize(
    ("search", "zeros"),
    [(approximate_neighbours, []), (exact_top_k, [(7, 0.0), (8, 0.0)])],
)
def test_handles_edge_case_rows(spark, search, zeros):
    invalid_rows = [
        (None, [9, 9]),
        (3, None),
        (4, [1, None]),
        (5, [math.nan, 1]),
        (6, [math.inf, 1]),
    ]
    valid_rows = [(0, [1, 2]), (0, [1, 2]), (1, [3]), (2, [-1, 0, 5]), (2, [4, 4])]
    valid_rows += [(7, [0, 0]), (8, [])]
    df = make_vectors_df(spark, invalid_rows + valid_rows, clashing=True)
    result_df = search(df.filter("vec_id IN (0, 3, 4, 5, 6)"), df, 10)
    expected = [(1, 3.0), *zeros, (2, -1.0)]
    assert values(result_df) == [
        (0, rank, *match) for rank, match in enumerate(expected, 1)
    ]
    assert search(df.limit(0), df, 3).isEmpty()
    assert search(df, df.limit(0), 3).isEmpty()


def test_nearest_embeddings_query_meets_recall_target(spark, medium_dir):
    result_df = queries.nearest_embeddings(spark, medium_dir)
    assert (
        format_schema(result_df)
        == "query_id bigint, rank int, vec_id bigint, score double"
    )
    expected = brute_force_search(
        stored(medium_dir, "embeddings", "vec_id", "embedding"), 20, 20
    )
    assert compute_recall(values(result_df), expected) >= 0.95


def test_top_quantised_matches_query_matches_reference_sql(spark, medium_dir):
    result_df = queries.top_quantised_matches(spark, medium_dir)
    assert (
        format_schema(result_df)
        == "query_id bigint, rank int, vec_id bigint, score bigint"
    )
    assert count_values(result_df) == count_sql_rows(
        medium_dir, "embeddings", queries.TOP_QUANTISED_MATCHES_SQL
    )
