"""DataFrame helpers that take SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.sql import literal, quoted


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add columns, or replace those of the same name in place."""
    return rows.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def summarize(
    rows: DataFrame, group_by: Sequence[str], /, **measures: str
) -> DataFrame:
    """Compute the named aggregates per group, or globally if ``group_by`` is empty."""
    aggregates = (
        F.expr(f"{expr} AS {quoted(name)}") for name, expr in measures.items()
    )
    return rows.groupBy(*map(F.expr, group_by)).agg(*aggregates)


def sort_result(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Sort an expensive DataFrame without computing it twice.

    A global sort reads its input twice, first to sample it. Adding a shuffle before the sort lets
    both reads reuse the shuffle output.
    """
    return rows.hint("rebalance").orderBy(*order)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def report_frame(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame of job metrics, such as one record per table written."""
    structs = ", ".join(
        f"struct({', '.join(map(literal, record))})" for record in records
    )
    array_expr = f"CAST(array({structs}) AS ARRAY<STRUCT<{schema}>>)"
    return spark.range(0, 1, numPartitions=1).selectExpr(f"inline({array_expr})")
