"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

Each file is named after the result it computes and selects from feed tables and other files.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


def names() -> list[str]:
    """Return the names of all reference queries, including intermediate ones."""
    return sorted(_load_sql_files())


def statement(name: str) -> str:
    """Build a SQL statement that computes ``name`` using only the feed tables."""
    return prepend_ctes(f"SELECT * FROM {name}")


def prepend_ctes(query: str) -> str:
    """Prepend a CTE for each direct and transitive dependency of ``query``."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_load_sql_files()[name]})"
        for name in _resolve_dependencies(query)
    )
    return f"WITH {ctes}\nSELECT * FROM ({query})"


def _resolve_dependencies(query: str) -> list[str]:
    direct_deps = [
        name
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query)
        if name in _load_sql_files()
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_load_sql_files()[name]), name)
        )
    )


@cache
def _load_sql_files() -> dict[str, str]:
    paths = (path for path in files(__name__).iterdir() if path.name.endswith(".sql"))
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
    }
