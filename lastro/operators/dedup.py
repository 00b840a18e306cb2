"""Deduplicate rows by key, or flag the duplicates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from lastro.functions.sql import key_hash, column_list, quoted, window_by
from lastro.operators.frames import with_columns, summarize
from lastro.operators.lookups import lookup
from lastro.operators.skew import KeyedRows
from lastro.runtime.scratch import materialize

IS_DUPLICATE = "_is_repeat"


def first_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row of each group in ascending ``order``, with nulls sorted first."""
    return _min_or_max_per_group(rows, group, order, "min")


def last_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row of each group in ascending ``order``, with nulls sorted first."""
    return _min_or_max_per_group(rows, group, order, "max")


def keep_first(
    keyed: KeyedRows, extra_keys: Sequence[str], order: Sequence[str]
) -> KeyedRows:
    """Deduplicate on the key and ``extra_keys``, keeping the first row by ``order``."""
    return _deduplicate(keyed, extra_keys, order, "lag", first_per_group)


def keep_last(
    keyed: KeyedRows, extra_keys: Sequence[str], order: Sequence[str]
) -> KeyedRows:
    """Deduplicate on the key and ``extra_keys``, keeping the last row by ``order``."""
    return _deduplicate(keyed, extra_keys, order, "lead", last_per_group)


def flag_duplicates(
    keyed: KeyedRows, extra_keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Flag all but the first row per key and ``extra_keys`` as duplicates, without dropping any.

    Hot-key rows get unique IDs. An aggregate finds the ID of each group's first row, and the
    result is joined back on that ID, so a group is never shuffled into a single partition.
    """
    group = [*keyed.keys, *extra_keys]
    row_number_expr = f"row_number() OVER ({window_by(group, order)})"
    flagged_df = with_columns(
        keyed.ordinary, **{IS_DUPLICATE: f"{row_number_expr} > 1"}
    )
    if keyed.single is not None:
        flagged_df = flagged_df.unionByName(
            with_columns(keyed.single, **{IS_DUPLICATE: "false"})
        )
    if keyed.hot is None:
        return flagged_df
    hot_df = materialize(
        with_columns(keyed.hot, _serial="monotonically_increasing_id()")
    )
    first_rows_df = first_per_group(
        hot_df.select(*map(quoted, [*group, *order]), "_serial"), group, order
    )
    joined_df = lookup(
        hot_df,
        materialize(first_rows_df.selectExpr("_serial", "true AS _first")),
        "_serial",
    )
    flagged_hot_df = with_columns(joined_df, **{IS_DUPLICATE: "_first IS NULL"}).drop(
        "_serial", "_first"
    )
    return flagged_df.unionByName(flagged_hot_df)


def profile_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with ``row_count`` and ``repeated_keys``, the number of duplicated keys."""
    key_counts_df = summarize(rows, [*map(quoted, keys)], _rows="count(*)")
    return summarize(
        key_counts_df,
        [],
        row_count="coalesce(sum(_rows), 0)",
        repeated_keys="count_if(_rows > 1)",
    )


def _deduplicate(
    keyed: KeyedRows,
    extra_keys: Sequence[str],
    order: Sequence[str],
    offset_func: str,
    aggregate: Callable,
) -> KeyedRows:
    """Keep one row per group. Rows that tie on ``order`` must be interchangeable.

    Non-skewed keys are already shuffled, so a window is cheaper for them than a row aggregate.
    """
    group = [*keyed.keys, *extra_keys]
    flagged_df = with_columns(
        keyed.ordinary, _beaten=f"{offset_func}(true) OVER ({window_by(group, order)})"
    )
    hot_df = None if keyed.hot is None else aggregate(keyed.hot, group, order)
    return replace(
        keyed, ordinary=flagged_df.filter("_beaten IS NULL").drop("_beaten"), hot=hot_df
    )


def _min_or_max_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    """Select one row per group with an aggregate, which unlike a window reduces before the shuffle.

    The remaining columns act as tie-breakers, so the result is deterministic.
    The group hash speeds up the sort, as in ``window_by``.
    """
    columns = rows.columns
    other_cols = [name for name in columns if name not in {*group, *order}]
    row_expr = f"{agg_func}(struct({column_list([*order, *other_cols])}))"
    selected_df = summarize(rows, [key_hash(group), *map(quoted, group)], _row=row_expr)
    return selected_df.selectExpr(
        *(quoted(name) if name in group else f"_row.{quoted(name)}" for name in columns)
    )
