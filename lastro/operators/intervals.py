"""Time range joins and gap-based sessionization."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lastro.operators.frames import with_columns, summarize
from lastro.operators.sequences import preceding_max, with_window_measures, running_sum
from lastro.operators.skew import split_hot_keys


def join_within(
    earlier_df: DataFrame,
    later_df: DataFrame,
    key: str,
    start_col: str,
    time_col: str,
    seconds: int,
) -> DataFrame:
    """Join on ``key`` where ``time_col`` is between ``start_col`` and ``seconds`` after it.

    Time is split into buckets of that length, and the bucket is part of the join key. Each row is
    compared only with its own bucket and the adjacent one, not with all rows of its key.
    """
    bucket = _time_bucket(time_col, seconds)
    exploded_df = with_columns(
        later_df, _period=f"explode(array({bucket} - 1, {bucket}))"
    )
    joined_df = with_columns(earlier_df, _period=_time_bucket(start_col, seconds)).join(
        exploded_df, [key, "_period"]
    )
    in_range = (
        f"{time_col} BETWEEN {start_col} AND {start_col} + INTERVAL {seconds} SECONDS"
    )
    return joined_df.filter(in_range).drop("_period")


def build_partial_sessions(
    events: DataFrame, key: str, time_col: str, gap_seconds: int
) -> DataFrame:
    """Pre-aggregate sessions for ``merge_sessions``: ``first`` and ``last`` time, ``events`` count.

    Events in the same ``gap_seconds`` bucket always belong to the same session, so each key
    produces at most one row per bucket regardless of its event count.
    """
    return summarize(
        events,
        [key, f"{_time_bucket(time_col, gap_seconds)} AS _period"],
        first=f"min({time_col})",
        last=f"max({time_col})",
        events="count(*)",
    ).drop("_period")


def merge_sessions(sessions: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Merge each key's sessions that overlap or are at most ``gap_seconds`` apart."""
    windowed = with_window_measures(
        split_hot_keys(sessions, key), ["first", "last"], _reached=preceding_max("last")
    )
    continues_session = f"(first <= _reached + INTERVAL {gap_seconds} SECONDS) IS TRUE"
    sessionized = with_window_measures(
        windowed.transform(lambda df: with_columns(df, _continues=continues_session)),
        ["first", "last", "_continues"],
        _run=running_sum("if(_continues, 0, 1)"),
    )
    return summarize(
        sessionized.rows(),
        [key, "_run"],
        first="min(first)",
        last="max(last)",
        events="sum(events)",
    ).drop("_run")


def _time_bucket(time_col: str, seconds: int) -> str:
    epoch_seconds = f"unix_seconds({time_col})"
    return f"(({epoch_seconds} - pmod({epoch_seconds}, {seconds})) DIV {seconds})"
