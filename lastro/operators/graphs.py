"""Connected components and multi-source shortest paths using iterative joins and aggregates.

A graph is a DataFrame of edges with the columns ``node`` and ``neighbour``. No step builds
adjacency lists or neighbour pairs, so the cost of a hub is linear in its degree. Every iteration
is checkpointed to shared storage, which truncates lineage and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lastro.operators.dedup import first_per_group
from lastro.operators.frames import with_columns, summarize, union_all
from lastro.operators.lookups import lookup
from lastro.runtime.scratch import IterationCheckpointer, materialize

# Compact the visited nodes after this many iterations to keep the final plan small.
_MAX_VISITED_PARTS = 32


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component`` root, the smallest connected node.

    Large-star and small-star steps alternate until every component is a star around its smallest
    node (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The number of
    iterations is logarithmic in the path length.
    """
    oriented_edges = edges.selectExpr(
        "greatest(node, neighbour) AS node", "least(node, neighbour) AS neighbour"
    )
    checkpointer = IterationCheckpointer()
    oriented_edges = checkpointer.advance(
        oriented_edges.filter("node <> neighbour").distinct()
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = checkpointer.advance(_small_star(_large_star(oriented_edges)))
    return oriented_edges.withColumnRenamed("neighbour", "component")


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node``, its nearest ``source`` (smallest on ties) and ``distance``.

    ``edges`` holds each edge once, in either direction. Parallel degree-two nodes are merged and
    paths contracted first, so iterations scale with the longest path's branch points, not its
    length. Finalized nodes and their incoming edges are pruned, so each iteration is smaller.
    """
    sources = materialize(sources.select("node").distinct())
    edges = materialize(_symmetrize_edges(edges))
    parallel_nodes = materialize(_find_parallel_nodes(edges, sources))
    for endpoint in ("node", "neighbour"):
        edges = lookup(
            edges,
            parallel_nodes.selectExpr(f"twin AS {endpoint}"),
            endpoint,
            how="left_anti",
        )
    paths = _contract_paths(materialize(edges), sources)

    frontier = sources.selectExpr(
        "node", "0L AS distance", "node AS source", "true AS improved"
    )
    visited_parts = []
    checkpointer = IterationCheckpointer()
    while True:
        improved = frontier.filter("improved").withColumnRenamed("node", "end")
        if (min_distance := improved.selectExpr("min(distance)").first()[0]) is None:
            break
        visited_parts.append(frontier.filter(f"distance <= {min_distance}"))
        paths = checkpointer.advance(
            lookup(paths, visited_parts[-1].select("node"), "node", how="left_anti")
        )
        paths_to_relax = lookup(paths, improved, "end", how="inner")
        candidates = with_columns(
            frontier.filter(f"distance > {min_distance}"), improved="false"
        ).union(
            paths_to_relax.selectExpr("node", "distance + length", "source", "true")
        )
        nearest = first_per_group(
            candidates, ["node"], ["distance", "source", "improved"]
        )
        frontier = materialize(nearest)
        if len(visited_parts) == _MAX_VISITED_PARTS:
            visited_parts = [materialize(union_all(visited_parts))]

    reachable = union_all([*visited_parts, frontier]).drop("improved")
    return reachable.union(
        lookup(parallel_nodes, reachable, "node", how="inner").drop("node")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _large_star(oriented_edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = summarize(oriented_edges, ["node"], least="min(neighbour)")
    joined_df = lookup(
        oriented_edges,
        min_neighbours.withColumnRenamed("node", "neighbour"),
        "neighbour",
    )
    return joined_df.selectExpr("node", "coalesce(least, neighbour) AS neighbour")


def _small_star(oriented_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = summarize(oriented_edges, ["node"], least="min(neighbour)")
    joined_df = lookup(oriented_edges, min_neighbours, "node", how="inner")
    return joined_df.selectExpr(
        "if(neighbour = least, node, neighbour) AS node", "least AS neighbour"
    ).distinct()


def _is_star_forest(oriented_edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees = summarize(
        _symmetrize_edges(oriented_edges),
        ["node"],
        degree="count(*)",
        has_lesser="max(neighbour < node)",
    )
    return degrees.filter("has_lesser AND degree > 1").isEmpty()


def _degree_two_nodes(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the non-source nodes of degree two, with their neighbours ``one`` and ``other``."""
    degrees = summarize(
        edges, ["node"], degree="count(*)", one="min(neighbour)", other="max(neighbour)"
    )
    return degrees.filter("degree = 2").join(sources, "node", "left_anti")


def _find_parallel_nodes(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Map redundant degree-two nodes (``twin``) to the smallest ``node`` with the same neighbours."""
    path_nodes = _degree_two_nodes(edges, sources).withColumnRenamed("node", "twin")
    representatives = summarize(path_nodes, ["one", "other"], node="min(twin)")
    return (
        lookup(path_nodes, representatives, "one", "other")
        .filter("twin <> node")
        .select("twin", "node")
    )


def _contract_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Extend each edge of ``node`` to its ``end``: the first source, branch point or leaf reached.

    Uses pointer jumping: each unfinished path is joined to its continuation, so lengths double.
    Only paths on an isolated cycle never finish, and such a cycle has no source to reach.
    """
    path_nodes = _degree_two_nodes(edges, sources)
    paths = lookup(
        edges, path_nodes.withColumnRenamed("node", "neighbour"), "neighbour"
    ).selectExpr(
        "node",
        "neighbour",
        "neighbour AS end",
        "if(one = node, other, one) AS onward",
        "1L AS length",
    )
    checkpointer = IterationCheckpointer()
    previous_count = None
    while True:
        paths = checkpointer.advance(paths)
        finished = paths.filter("onward IS NULL")
        unfinished = paths.filter("onward IS NOT NULL")
        if (count := unfinished.count()) in (0, previous_count):
            return finished.select("node", "end", "length")
        continuations = paths.selectExpr(
            "struct(end, onward, length) AS rest", "node", "neighbour"
        )
        extended = unfinished.join(
            continuations.toDF("rest", "end", "onward"), ["end", "onward"]
        )
        paths = finished.union(
            extended.selectExpr(
                "node", "neighbour", "rest.end", "rest.onward", "length + rest.length"
            )
        )
        previous_count = count
