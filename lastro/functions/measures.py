"""SQL expressions for ratios, means, ingestion delays and log scaling.

Values are rounded only once, using exact arithmetic. Rounding a double instead would turn
14.375% into 14.37 whenever its floating-point representation falls just below the midpoint.
"""

from __future__ import annotations

LATE_AFTER_HOURS = 24


def percentage(part: str, total: str) -> str:
    """Compute ``100 * part / total`` as a double rounded to two decimals, or 0 if ``total`` is 0."""
    return f"coalesce({_divide_half_up(f'10000L * ({part})', total)}, 0) / 100D"


def mean_cents(amount: str) -> str:
    """Average a decimal column, in whole cents. The result is null if it has no non-null values."""
    return _divide_half_up(f"100 * sum({amount})", f"count({amount})")


def mean_amount(amount: str) -> str:
    """Average a monetary column with ``mean_cents`` and convert back to a decimal amount."""
    return f"CAST({mean_cents(amount)} * 0.01 AS DECIMAL(18, 2))"


def delay_seconds(event_time: str, ingestion_time: str) -> str:
    """Compute the delay from event time to ingestion time, truncating both to whole seconds."""
    return f"(unix_seconds({ingestion_time}) - unix_seconds({event_time}))"


def to_hours(seconds: str) -> str:
    """Convert whole seconds to hours, rounded to two decimals."""
    return f"({_divide_half_up(seconds, '36')} / 100D)"


def is_late(delay_hours: str, threshold: float = LATE_AFTER_HOURS) -> str:
    """Check whether a delay in hours exceeds the threshold."""
    return f"({delay_hours} > {threshold})"


def signed_log(value: str) -> str:
    """Apply a sign-preserving log transform to compare amounts across orders of magnitude."""
    return f"(signum({value}) * log1p(abs({value})))"


def _divide_half_up(dividend: str, divisor: str) -> str:
    """Divide and round to the nearest integer, with ties away from zero. A zero divisor gives null."""
    rounding_offset = f"if(({dividend}) < 0, -({divisor}), {divisor})"
    return f"((2 * ({dividend}) + {rounding_offset}) DIV if(({divisor}) = 0, NULL, 2 * ({divisor})))"
