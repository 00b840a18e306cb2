"""Helpers for rendering identifiers and literals as SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime


def quoted(name: str) -> str:
    """Quote and escape a column name so it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, names))


def key_hash(keys: Iterable[str]) -> str:
    """Return a deterministic, null-safe hash of the key columns."""
    return f"xxhash64({column_list(keys)})"


def window_by(keys: Sequence[str], order_by: Sequence[str]) -> str:
    """Build a window spec partitioned by ``keys``, in ascending ``order_by`` order, nulls first.

    The key hash comes first because Spark sorts on an eight-byte prefix before comparing full
    rows, and most ids share that prefix.
    """
    partition_clause = (
        f"PARTITION BY {key_hash(keys)}, {column_list(keys)} " if keys else ""
    )
    return f"{partition_clause}ORDER BY {column_list(order_by)}"


def literal(value: str | int | float | date | datetime | None) -> str:
    """Render a SQL literal. Floats become doubles rather than SQL's default decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{value!r}D"
    return str(value)


def array_of(values: Iterable) -> str:
    """Build an array of literals."""
    return f"array({', '.join(map(literal, values))})"


def is_in(value: str, options: Iterable) -> str:
    """Build an IN predicate over literal ``options``. It is null if ``value`` is null."""
    return f"({value} IN ({', '.join(map(literal, options))}))"


def explode_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Explode each input row into ``rows``, each a mapping of column names to expressions."""
    structs = (
        "struct("
        + ", ".join(f"{expr} AS {quoted(name)}" for name, expr in row.items())
        + ")"
        for row in rows
    )
    return f"inline(array({', '.join(structs)}))"
