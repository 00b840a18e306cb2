"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from lastro.functions.sql import array_of, literal, explode_rows
from lastro.operators.frames import with_columns, summarize

# Maps each metric name to the ID column whose distinct values are counted.
DISTINCT_COUNT_COLUMNS = {
    "transacoes": "transacao_id",
    "contas": "conta_id",
    "cartoes": "cartao_id",
    "estabelecimentos": "estabelecimento_id",
}

# 2^14 registers give a standard error below 1% and use at most 16 KB.
_HLL_PRECISION = 14

# Pre-merge the per-task sketches in 256 groups so that no single task receives all of them.
_MERGE_GROUP = "spark_partition_id() % 256"


def monthly_sketches(transactions: DataFrame) -> DataFrame:
    """Return one row per month with a HyperLogLog sketch for each ID column.

    IDs are hashed first because the sketch would otherwise ignore empty strings.
    """
    sketch_exprs = {
        name: f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_HLL_PRECISION})"
        for name, column in DISTINCT_COUNT_COLUMNS.items()
    }
    df = with_columns(
        transactions, _month="trunc(data_transacao, 'MONTH')", _part=_MERGE_GROUP
    )
    return summarize(
        summarize(df, ["_month", "_part"], **sketch_exprs),
        ["date_format(_month, 'yyyy-MM') AS periodo"],
        **{name: f"hll_union_agg({name})" for name in DISTINCT_COUNT_COLUMNS},
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and overall distinct ID counts from the output of ``monthly_sketches``."""
    estimate_exprs = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in DISTINCT_COUNT_COLUMNS
    }
    total = summarize(sketches, [], periodo="'TOTAL'", **estimate_exprs)
    return summarize(sketches, ["periodo"], **estimate_exprs).union(total)


def estimate_quantiles(
    df: DataFrame,
    group_col: str,
    measures: Sequence[str],
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles per group and measure, with relative rank error at most ``rank_error``."""
    unpivot_expr = explode_rows(
        {"medida": literal(name), "value": f"double({name})"} for name in measures
    )
    probabilities = array_of(percentile / 100 for percentile in percentiles)
    quantiles = summarize(
        df.selectExpr(group_col, unpivot_expr).filter("value IS NOT NULL"),
        [group_col, "medida"],
        quantidade="count(*)",
        estimates=f"percentile_approx(value, {probabilities}, {math.ceil(1 / rank_error)})",
    )
    explode_expr = f"explode(map_from_arrays({array_of(percentiles)}, estimates))"
    return quantiles.selectExpr(
        "*", f"{explode_expr} AS (percentil, estimativa)"
    ).select(group_col, "medida", "percentil", "quantidade", "estimativa")


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find each column's values that occur in at least ``min_support`` of all rows, in one pass.

    The frequency error is below ``min_support / 4``, so every such value is found and no value
    with a frequency below ``min_support / 2`` is reported.
    """
    max_items_tracked = math.ceil(20 / min_support)
    top_k = math.ceil(2 / min_support)
    unpivot_expr = explode_rows(
        {"coluna": literal(name), "value": name} for name in columns
    )
    values = df.selectExpr(f"{_MERGE_GROUP} AS part", unpivot_expr)
    partial_sketches = summarize(
        values.filter("value IS NOT NULL"),
        ["coluna", "part"],
        summary=f"approx_top_k_accumulate(value, {max_items_tracked})",
    )
    merged = summarize(
        partial_sketches,
        ["coluna"],
        summary=f"approx_top_k_combine(summary, {max_items_tracked})",
    )
    candidates = merged.selectExpr(
        "coluna",
        f"inline(approx_top_k_estimate(summary, {top_k})) AS (chave, quantidade_estimada)",
    )
    return candidates.filter(
        f"quantidade_estimada >= {literal(0.75 * min_support * df.count())}"
    )
