"""Skew-tolerant many-to-one joins against lookup tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.functions.sql import array_of, key_hash, is_in
from lastro.operators.skew import estimate_hot_key_shares
from lastro.runtime.session import get_shuffle_partitions

# Smaller partitions aren't worth the overhead of a separate task in every lookup.
_LEAST_ROWS_PER_TASK = 50_000


def lookup(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join on the shared ``keys`` columns, tolerating any amount of key skew in ``rows``.

    Spark broadcasts ``table`` only if its size is below the session's threshold. Otherwise both
    sides are shuffled, and adaptive query execution (AQE) splits partitions of ``rows`` skewed by
    a hot key or by nulls. It only does so when both sides come directly from a shuffle, which a
    table just grouped by the key would not. Comparing the keys as binary forces the join to add
    its own shuffles, and lets the next aggregate start with a partial aggregation.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = " AND ".join(
        f"binary(string({key})) = binary(string({alias}))"
        for key, alias in aliases.items()
    )
    joined_df = rows.join(
        table.withColumnsRenamed(aliases), F.expr(join_condition), how
    )
    return joined_df.drop(*aliases.values())


def lookup_if_named(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Run a left ``lookup`` on a mostly null key. Null-key rows bypass the join and its shuffle.

    ``rows`` is read twice, so it should come straight from storage.
    """
    joined_df = lookup(rows.filter(f"{key} IS NOT NULL"), table, key)
    return joined_df.unionByName(
        rows.filter(f"{key} IS NULL"), allowMissingColumns=True
    )


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins materialized, distinct ``rows`` to a given lookup table.

    The rows are shuffled and sorted once and persisted for the duration of the context; lost
    partitions are recomputed from storage. After that only the lookup tables are shuffled. Hot
    keys are salted, and the matching lookup row is replicated for each salt value.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    salt_count_expr = "1"
    if hot_key_shares := estimate_hot_key_shares(rows, [key]):
        salt_counts = array_of(
            math.ceil(2 * share * num_partitions) for share in hot_key_shares.values()
        )
        counts_by_hash = f"map_from_arrays({array_of(hot_key_shares)}, {salt_counts})"
        salt_count_expr = f"if({is_in(key_hash([key]), hot_key_shares)}, {counts_by_hash}[{key_hash([key])}], 1)"

    num_tasks = min(num_partitions, rows.count() // _LEAST_ROWS_PER_TASK + 2)
    salted_df = rows.selectExpr("*", f"pmod(xxhash64(*), {salt_count_expr}) AS _slice")
    partitioned_df = salted_df.repartition(
        num_tasks, key, "_slice"
    ).sortWithinPartitions(key, "_slice")
    partitioned_df.persist(StorageLevel.DISK_ONLY)

    def join_table(table: DataFrame) -> DataFrame:
        replicated_df = table.selectExpr(
            "*", f"explode(sequence(0L, {salt_count_expr} - 1)) AS _slice"
        )
        return partitioned_df.join(replicated_df, [key, "_slice"]).drop("_slice")

    try:
        # The planner only knows the partitioning and sort order once the cache is populated.
        partitioned_df.count()
        yield join_table
    finally:
        partitioned_df.unpersist()


def candidates(rows: DataFrame, wanted: DataFrame, *keys: str) -> DataFrame:
    """Prefilter ``rows`` with a null-safe semi join against the ``keys`` in ``wanted``.

    Only key hashes are compared, so far more keys fit in a broadcast and ``rows`` needs no shuffle.
    Callers must tolerate rare false positives from hash collisions. Both hashes are bitwise
    inverted for the same reason that ``lookup`` compares keys as binary.
    """
    hashes_df = wanted.selectExpr(f"{key_hash(keys)} AS _wanted").distinct()
    return rows.join(hashes_df, F.expr(f"~{key_hash(keys)} = ~_wanted"), "left_semi")
