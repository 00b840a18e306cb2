"""Table-level data quality checks, evaluated in a single pass per table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lastro.functions.sql import literal, explode_rows
from lastro.operators.frames import summarize

PASS = "PASS"
WARNING = "WARNING"
FAIL = "FAIL"


class ChecksFailed(RuntimeError):
    """Raised when any check has status FAIL. The message lists the failed checks."""


@dataclass(frozen=True)
class Check:
    """A check that passes if the ``offenders`` aggregate is 0 and otherwise reports ``severity``."""

    name: str
    offenders: str
    description: str
    severity: str = FAIL


def run_checks(
    df: DataFrame, table_name: str, checks: Sequence[Check], checked: str = "count(*)"
) -> DataFrame:
    """Return one row per check. ``checked`` counts the table's rows if ``df`` is pre-aggregated."""
    violation_counts = {
        f"_offenders_{index}": check.offenders for index, check in enumerate(checks)
    }
    results = (
        {
            "check_name": literal(check.name),
            "table_name": literal(table_name),
            "status": f"if({count_col} = 0, {literal(PASS)}, {literal(check.severity)})",
            "offenders": count_col,
            "rows_checked": "coalesce(_checked, 0)",
            "description": literal(check.description),
        }
        for check, count_col in zip(checks, violation_counts)
    )
    return summarize(df, [], _checked=checked, **violation_counts).selectExpr(
        explode_rows(results)
    )


def raise_on_failure(results_df: DataFrame, name_col: str = "check_name") -> None:
    """Raise ``ChecksFailed`` if any result has status FAIL. Warnings are ignored."""
    failures = (
        results_df.filter(f"status = {literal(FAIL)}")
        .select("table_name", name_col)
        .collect()
    )
    if failures:
        raise ChecksFailed(
            "; ".join(f"{check} on {table}" for table, check in sorted(failures))
        )
