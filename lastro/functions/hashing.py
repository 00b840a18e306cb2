"""SHA-256 hashing for row fingerprints, surrogate keys and deterministic sampling."""

from __future__ import annotations

from collections.abc import Iterable

from lastro.functions.sql import literal, quoted

# Serialization format of the hash input. Changing either value invalidates stored hashes and keys.
SEPARATOR = "||"
NULL_TEXT = "<NULL>"


def row_hash(columns: Iterable[str]) -> str:
    """Hash the column values, cast to strings, in the given order."""
    return _concat_hash(
        f"coalesce(CAST({quoted(name)} AS STRING), {literal(NULL_TEXT)})"
        for name in columns
    )


def tagged_hash(tag: str | int, key: str) -> str:
    """Hash ``tag`` and ``key`` into a surrogate key, or a random sort key if ``tag`` is a seed."""
    return _concat_hash([literal(str(tag)), key])


def _concat_hash(exprs: Iterable[str]) -> str:
    return f"sha2(concat_ws({literal(SEPARATOR)}, {', '.join(exprs)}), 256)"
