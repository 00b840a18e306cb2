"""Row-level validation rules: named conditions that reject a row."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from lastro.functions.sql import literal

REASON = "_quarantine_reason"
REASON_SEPARATOR = " | "


@dataclass(frozen=True)
class Rule:
    """A rule that reports ``error`` for rows where ``broken_if`` is true; false and null pass."""

    error: str
    broken_if: str


def error_message(rules: Iterable[Rule], separator: str = REASON_SEPARATOR) -> str:
    """Build an expression that concatenates a row's errors in rule order (empty if none)."""
    errors = (f", if({rule.broken_if}, {literal(rule.error)}, NULL)" for rule in rules)
    return f"concat_ws({literal(separator)}{''.join(errors)})"


def errors_as_array(reason: str) -> str:
    """Build an expression that splits a quarantine reason into an array of errors."""
    return f"array_remove(split({reason}, {literal(re.escape(REASON_SEPARATOR))}), '')"


def passes_all_rules(rules: Iterable[Rule]) -> str:
    """Build a predicate that is true for rows that violate no rule."""
    any_violation = " OR ".join(f"({rule.broken_if})" for rule in rules)
    return f"({any_violation or 'false'}) IS NOT TRUE"
