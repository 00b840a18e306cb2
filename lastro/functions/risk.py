"""SQL expressions that classify scores, transactions and clients by risk level."""

from __future__ import annotations

from collections.abc import Mapping

from lastro.functions.sql import array_of, literal

# Transaction risk levels and client risk classes, in ascending order of severity.
TRANSACTION_LEVELS = ("SEM_RISCO", "BAIXO", "MEDIO", "ALTO")
CLIENT_CLASSES = ("BAIXO", "MEDIO", "ALTO")
NO_ACTIVITY_CLASS = "SEM_MOVIMENTACAO"

# Maps event levels to transaction levels. The published data products don't rank CRITICO.
PUBLISHED_LEVEL_MAPPING = {"BAIXO": "BAIXO", "MEDIO": "MEDIO", "ALTO": "ALTO"}
CRITICAL_AS_HIGH = {**PUBLISHED_LEVEL_MAPPING, "CRITICO": "ALTO"}

# Minimum scores, out of 100, for the medium and high levels.
MEDIUM_SCORE_THRESHOLD = 40
HIGH_SCORE_THRESHOLD = 75


def max_risk_level(
    event_level: str, grading: Mapping[str, str] = PUBLISHED_LEVEL_MAPPING
) -> str:
    """Aggregate events to their highest risk level, or SEM_RISCO if ``grading`` maps none."""
    when_clauses = " ".join(
        f"WHEN {literal(event)} THEN {TRANSACTION_LEVELS.index(level)}"
        for event, level in grading.items()
    )
    return f"{array_of(TRANSACTION_LEVELS)}[max(CASE {event_level} {when_clauses} ELSE 0 END)]"


def score_level(score: str) -> str:
    """Map a score from 0 to 100 to its risk level. A null score returns null."""
    return (
        f"CASE WHEN {score} >= {HIGH_SCORE_THRESHOLD} THEN 'ALTO' WHEN {score} >= {MEDIUM_SCORE_THRESHOLD} THEN 'MEDIO'"
        f" WHEN {score} IS NOT NULL THEN 'BAIXO' END"
    )


def client_class(high: str, high_refunded: str, medium: str) -> str:
    """Classify a client by its counts of high, refunded high and medium risk transactions."""
    return (
        f"CASE WHEN {high} >= 3 OR {high_refunded} >= 1 THEN 'ALTO'"
        f" WHEN {medium} >= 2 OR {high} >= 1 THEN 'MEDIO' ELSE 'BAIXO' END"
    )


def severity(level: str) -> str:
    """Return a numeric sort key that orders levels and classes by ascending severity."""
    return f"array_position({array_of(TRANSACTION_LEVELS)}, {level})"
