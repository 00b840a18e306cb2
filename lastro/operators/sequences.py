"""Skew-tolerant row numbers, lag/lead and running aggregates per key.

Non-skewed keys use plain window functions. A window would sort a hot key in a single task, so hot
keys are range-partitioned into slices. Each slice is computed independently and then adjusted with
carry-over values from the surrounding slices, which requires one summary row per slice.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.functions.sql import column_list, quoted, window_by
from lastro.operators.frames import with_columns, summarize
from lastro.operators.lookups import lookup
from lastro.operators.skew import KeyedRows
from lastro.runtime.scratch import materialize
from lastro.runtime.session import get_shuffle_partitions

_FRAME_TO_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_TO_PREVIOUS_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into four SQL templates so it can be computed per slice.

    ``own`` is a window over a slice's rows and ``summary`` aggregates them. ``carried`` is a window
    over a key's slice summaries, and ``whole`` combines ``own`` and ``carried``.
    """

    value: str
    own: str
    summary: str
    carried: str
    whole: str = "coalesce({own}, {carried})"


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within each key."""
    return running_sum("1")


def running_sum(value: str) -> WindowMeasure:
    """Return a measure summing ``value`` through the current row. ``value`` must never be null."""
    return WindowMeasure(
        value,
        own=f"sum({{value}}) OVER ({{window}} {_FRAME_TO_CURRENT_ROW})",
        summary="sum({value})",
        carried=f"sum({{value}}) OVER ({{window}} {_FRAME_TO_PREVIOUS_ROW})",
        whole="{own} + coalesce({carried}, 0)",
    )


def last_non_null(value: str) -> WindowMeasure:
    """Return a measure for the last non-null ``value`` through the current row (forward fill)."""
    return WindowMeasure(
        value,
        own=f"last({{value}}, true) OVER ({{window}} {_FRAME_TO_CURRENT_ROW})",
        summary="max_by({value}, {order}) FILTER (WHERE {value} IS NOT NULL)",
        carried=f"last({{value}}, true) OVER ({{window}} {_FRAME_TO_PREVIOUS_ROW})",
    )


def preceding_max(value: str) -> WindowMeasure:
    """Return a measure for the maximum ``value`` in the preceding rows, or null if there is none."""
    max_expr = f"max({{value}}) OVER ({{window}} {_FRAME_TO_PREVIOUS_ROW})"
    combine_expr = "greatest({own}, {carried})"
    return WindowMeasure(
        value,
        own=max_expr,
        summary="max({value})",
        carried=max_expr,
        whole=combine_expr,
    )


def previous(value: str) -> WindowMeasure:
    """Return a lag measure. ``value`` must never be null; wrap nullable values in a struct."""
    lag = "lag({value}) OVER ({window})"
    return WindowMeasure(
        value, own=lag, summary="max_by({value}, {order})", carried=lag
    )


def following(value: str) -> WindowMeasure:
    """Return a lead measure. ``value`` must never be null; wrap nullable values in a struct."""
    lead = "lead({value}) OVER ({window})"
    return WindowMeasure(
        value, own=lead, summary="min_by({value}, {order})", carried=lead
    )


def with_window_measures(
    keyed: KeyedRows, order: Sequence[str], /, **measures: WindowMeasure
) -> KeyedRows:
    """Add a column per measure, computed over each key's rows in ascending ``order``, nulls first.

    Rows that tie on ``order`` land in the same slice, so ``order`` should be unique within a key.
    """
    if keyed.single is not None:
        raise ValueError(
            "rows that were sifted for deduplication can't be put in order"
        )
    hot_df = (
        None if keyed.hot is None else _apply_measures_by_slice(keyed, order, measures)
    )
    non_skewed_df = _apply_window_measures(keyed.ordinary, keyed.keys, order, measures)
    return replace(keyed, ordinary=non_skewed_df, hot=hot_df)


def with_global_row_number(
    df: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Number all rows from 1 in ascending ``order``, without shuffling to a single partition."""
    sorted_df = materialize(df).repartitionByRange(*order).sortWithinPartitions(*order)
    return with_read_order_number(
        with_columns(sorted_df, _range="spark_partition_id()"), [], "_range", output_col
    )


def with_read_order_number(
    df: DataFrame, keys: Sequence[str], split_col: str, output_col: str
) -> DataFrame:
    """Number each key's rows from 1 in read order, and drop ``split_col``.

    A key's rows arrive in splits, such as file splits. Each split is read sequentially by a single
    task, and ``split_col`` orders the splits. Only the split sizes are shuffled.
    """
    indexed_df = materialize(with_columns(df, _counter="monotonically_increasing_id()"))
    sizes_df = summarize(
        indexed_df, [*keys, split_col], _size="count(*)", _first="min(_counter)"
    )
    preceding_count = f"coalesce(sum(_size) OVER ({window_by(keys, [split_col])} {_FRAME_TO_PREVIOUS_ROW}), 0)"
    offsets_df = materialize(
        sizes_df.selectExpr(
            *keys, split_col, f"{preceding_count} - _first + 1 AS _shift"
        )
    )
    numbered_df = with_columns(
        lookup(indexed_df, offsets_df, *keys, split_col),
        **{output_col: "_counter + _shift"},
    )
    return numbered_df.drop(split_col, "_counter", "_shift")


def _apply_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    window = window_by(keys, order)
    window_exprs = {
        name: m.own.format(value=m.value, window=window) for name, m in measures.items()
    }
    return with_columns(df, **window_exprs)


def _choose_slice_count(keyed: KeyedRows) -> int:
    """Choose enough slices to use all cores and keep each within a typical partition's size."""
    spark = keyed.hot.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    slices_by_size = math.ceil(2 * keyed.hot_share * num_partitions)
    return min(
        num_partitions, max(slices_by_size, spark.sparkContext.defaultParallelism)
    )


def _apply_measures_by_slice(
    keyed: KeyedRows, order: Sequence[str], measures: dict[str, WindowMeasure]
) -> DataFrame:
    keys = keyed.keys
    num_slices = _choose_slice_count(keyed)
    partitioned_df = keyed.hot.repartitionByRange(num_slices, *keys, *order)
    sliced_df = materialize(with_columns(partitioned_df, _slice="spark_partition_id()"))
    slice_keys = [*keys, "_slice"]
    slice_id = f"struct({column_list(slice_keys)})"

    order_expr = f"struct({column_list(order)})"
    summaries_df = summarize(
        sliced_df,
        [*map(quoted, slice_keys)],
        **{
            name: m.summary.format(value=m.value, order=order_expr)
            for name, m in measures.items()
        },
    )
    cross_slice_window = window_by(keys, ["_slice"])
    carry_df = summaries_df.selectExpr(
        f"{slice_id} AS _slice_id",
        *(
            f"{m.carried.format(value=name, window=cross_slice_window)} AS _carried_{name}"
            for name, m in measures.items()
        ),
    )

    partial_df = _apply_window_measures(
        sliced_df.repartitionById(num_slices, "_slice"), slice_keys, order, measures
    )

    # Safe to broadcast: one row per slice plus at most one per hot key, or three per shuffle partition.
    joined_df = partial_df.join(
        F.broadcast(carry_df), F.expr(f"{slice_id} = _slice_id")
    )
    combined_exprs = {
        name: m.whole.format(own=name, carried=f"_carried_{name}")
        for name, m in measures.items()
    }
    return with_columns(joined_df, **combined_exprs).drop("_slice", *carry_df.columns)
