"""Tiled top-k inner product search that scales to any number of queries and vectors.

Both inputs are hash-partitioned by id into blocks of bounded size, so duplicate vectors cause no
skew. A tile searches a set of vector blocks for a set of query blocks, using the results from each
vector block to prune the next. Blocks are replicated to many tiles, so they are shuffled in the
smallest lossless dtype and indexed within each tile. Nothing is broadcast or collected.

Rows have an integer ``vec_id`` and an array ``embedding``; other columns are ignored. A row is
dropped if its id or vector is null, or a component is null or not finite. Rows with the same id are
deduplicated by keeping the minimum vector. Shorter vectors are zero-padded.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegralType

from lastro.llm.workers import prepare_workers
from lastro.runtime.session import get_shuffle_partitions

Arrays = dict[str, np.ndarray]

# Rounding error allowed in matrix products and bounds, relative to the product of the two norms.
ROUNDING_TOLERANCE = 1e-9

# Inner products of integer vectors can't overflow 64 bits if their squared norms are below this.
_MAX_SQUARED_NORM = 9e18
_COMPONENTS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Tiling:
    """Rows per block and maximum blocks per tile, for both queries and vectors."""

    query_rows: int = 1024
    vector_rows: int = 8192
    query_blocks: int = 32
    vector_blocks: int = 8

    def grid(
        self, num_query_blocks: int, num_vector_blocks: int, tasks: int
    ) -> tuple[int, int]:
        """Return the number of bands (groups of query blocks) and lanes (groups of vector blocks).

        A block is shuffled once per tile, so tiles are as large as the block limits and the target
        parallelism ``tasks`` allow.
        """
        num_lanes = min(num_vector_blocks, math.ceil(math.sqrt(tasks)))
        num_lanes = max(num_lanes, math.ceil(num_vector_blocks / self.vector_blocks))
        num_bands = min(num_query_blocks, math.ceil(tasks / num_lanes))
        return (
            max(num_bands, math.ceil(num_query_blocks / self.query_blocks)),
            num_lanes,
        )


class TopK:
    """Running top ``k`` vectors for each query in a block, with ties broken by the smaller id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.floor = np.full(len(queries), -np.inf)
        self._found = [
            (np.empty(0, int), np.empty(0, np.int64), np.empty(0, queries.dtype))
        ]

    def verify(self, query_idx: np.ndarray, block: Arrays, row_idx: np.ndarray) -> None:
        """Record exact scores for the given (query, block row) pairs, skipping self-matches.

        Products are summed sequentially, so equal vectors get equal scores regardless of position.
        """
        not_self = self.query_ids[query_idx] != block["ids"][row_idx]
        query_idx = query_idx[not_self]
        row_idx = row_idx[not_self]
        batch_size = max(1, _COMPONENTS_PER_BATCH // self.queries.shape[1])
        for i in range(0, len(query_idx), batch_size):
            query_batch = query_idx[i : i + batch_size]
            row_batch = row_idx[i : i + batch_size]
            sums = np.cumsum(
                self.queries[query_batch] * block["vectors"][row_batch], axis=1
            )
            self._found.append(
                (query_batch, block["ids"][row_batch], sums[:, -1].copy())
            )

    def settle(self) -> None:
        """Keep each query's top ``k`` candidates and raise its ``floor`` to the ``k``-th score."""
        query_idx, ids, scores = map(np.concatenate, zip(*self._found))
        order = np.lexsort((ids, -scores, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth_idx = order[rank == self.k - 1]
        top_idx = order[rank < self.k]
        self.floor[query_idx[kth_idx]] = scores[kth_idx]
        self._found = [(query_idx[top_idx], ids[top_idx], scores[top_idx])]

    def table(self) -> pa.Table:
        self.settle()
        query_idx, ids, scores = self._found[0]
        return pa.table(
            {"query_id": self.query_ids[query_idx], "vec_id": ids, "score": scores}
        )


class BlockSearch(Protocol):
    """Strategy for finding top-k candidates within one block."""

    def index(self, block: Arrays) -> Arrays:
        """Return the block's ``ids`` and ``vectors``, possibly reordered, plus any index arrays."""

    def search(self, block: Arrays, top_k: TopK) -> None:
        """Find candidate rows in an indexed block and pass them to ``top_k`` for exact scoring."""


def search_in_tiles(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    strategy: BlockSearch,
    tiling: Tiling,
) -> DataFrame:
    """Return the top ``k`` vectors for each query, excluding self-matches.

    The columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Scores are integers
    if both inputs hold integers, and doubles otherwise.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = vectors.sparkSession
    prepare_workers(spark)
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    )
    score_type = (
        "bigint"
        if all(isinstance(t, IntegralType) for t in element_types)
        else "double"
    )
    queries, vectors = _filter_valid_vectors(
        queries, score_type
    ), _filter_valid_vectors(vectors, score_type)
    num_query_blocks, query_width = _block_count_and_width(queries, tiling.query_rows)
    num_vector_blocks, vector_width = _block_count_and_width(
        vectors, tiling.vector_rows
    )
    width = max(query_width, vector_width)
    num_bands, num_lanes = tiling.grid(
        num_query_blocks, num_vector_blocks, get_shuffle_partitions(spark)
    )

    def search_tile(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        blocks = (_unpack_block(packed, score_type) for packed in query_table["arrays"])
        top_ks = [TopK(block["ids"], block["vectors"], k) for block in blocks]
        for i in np.argsort(vector_table["block"].to_numpy()):
            block = strategy.index(_unpack_block(vector_table["arrays"][i], score_type))
            for top_k in top_ks:
                strategy.search(block, top_k)
        empty_top_k = TopK(
            np.empty(0, np.int64), np.empty((0, 1), _dtype(score_type)), k
        )
        return pa.concat_tables(top_k.table() for top_k in top_ks or [empty_top_k])

    query_blocks = _pack_blocks(queries, num_query_blocks, width, score_type).select(
        (F.col("block") % num_bands).alias("band"),
        _explode_range(num_lanes).alias("lane"),
        "arrays",
    )
    vector_blocks = _pack_blocks(vectors, num_vector_blocks, width, score_type).select(
        _explode_range(num_bands).alias("band"),
        (F.col("block") % num_lanes).alias("lane"),
        "*",
    )
    tiles = query_blocks.groupBy("band", "lane").cogroup(
        vector_blocks.groupBy("band", "lane")
    )
    candidates = tiles.applyInArrow(
        search_tile, f"query_id bigint, vec_id bigint, score {score_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def downcast_lossless(values: np.ndarray) -> np.ndarray:
    """Cast to the smallest dtype of the same kind that represents every value exactly."""
    dtypes = (
        (np.int8, np.int16, np.int32)
        if values.dtype.kind == "i"
        else (np.float16, np.float32)
    )
    with np.errstate(over="ignore"):
        candidates = (values.astype(dtype) for dtype in dtypes)
        return next(
            (array for array in candidates if np.array_equal(array, values)), values
        )


def _filter_valid_vectors(df: DataFrame, score_type: str) -> DataFrame:
    """Keep rows with a non-null id and a squared norm below the limit for ``score_type``.

    This also drops vectors with a null or non-finite component, whose norm is null, inf or NaN.
    """
    element_type = (
        "float"
        if df.schema["embedding"].dataType.elementType == FloatType()
        else score_type
    )
    typed = df.selectExpr(
        "bigint(vec_id) AS id", f"CAST(embedding AS ARRAY<{element_type}>) AS vector"
    )
    squared_norm = F.expr("aggregate(vector, 0D, (total, x) -> total + double(x) * x)")
    limit = _MAX_SQUARED_NORM if score_type == "bigint" else math.inf
    return typed.filter(F.col("id").isNotNull() & (squared_norm < limit))


def _block_count_and_width(df: DataFrame, rows_per_block: int) -> tuple[int, int]:
    num_rows, width = df.selectExpr(
        "count(*)", "greatest(max(size(vector)), 1)"
    ).first()
    return max(1, math.ceil(num_rows / rows_per_block)), width


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _pack_blocks(
    df: DataFrame, num_blocks: int, width: int, score_type: str
) -> DataFrame:
    def pack_block(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        vectors = np.zeros((table.num_rows, width), _dtype(score_type))
        lengths = pc.list_value_length(table["vector"]).to_numpy()
        vectors[np.arange(width) < lengths[:, None]] = pc.list_flatten(
            table["vector"]
        ).to_numpy()
        buffer = io.BytesIO()
        np.savez(buffer, ids=table["id"].to_numpy(), vectors=downcast_lossless(vectors))
        return pa.table(
            {"block": pa.array([key[0]], pa.int32()), "arrays": [buffer.getvalue()]}
        )

    deduped = df.groupBy("id").agg(F.min("vector").alias("vector"))
    bucketed = deduped.withColumn(
        "block", F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")
    )
    return bucketed.groupBy("block").applyInArrow(
        pack_block, "block int, arrays binary"
    )


def _unpack_block(packed: pa.BinaryScalar, score_type: str) -> Arrays:
    arrays = np.load(io.BytesIO(packed.as_py()))
    return {
        "ids": arrays["ids"],
        "vectors": arrays["vectors"].astype(_dtype(score_type)),
    }


def _dtype(score_type: str) -> type:
    return np.int64 if score_type == "bigint" else np.float64
