"""SQL expressions for YYYYMM month keys (e.g. 202603), used to partition time-based tables."""

from __future__ import annotations


def month_of(timestamp: str) -> str:
    return f"(100 * year({timestamp}) + month({timestamp}))"


def quarter_end_of(timestamp: str) -> str:
    """Return the month key of the last month in the timestamp's quarter."""
    return f"(100 * year({timestamp}) + 3 * quarter({timestamp}))"


def months_around(timestamp: str, before_seconds: int, after_seconds: int) -> str:
    """Aggregate the month keys, as strings, that overlap the interval around any ``timestamp``."""
    first_month = f"trunc({timestamp} - INTERVAL {before_seconds} SECONDS, 'MONTH')"
    month_starts = f"sequence({first_month}, date({timestamp} + INTERVAL {after_seconds} SECONDS), INTERVAL 1 MONTH)"
    return f"transform(flatten(collect_set({month_starts})), day -> string({month_of('day')}))"
