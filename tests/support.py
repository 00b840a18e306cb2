"""Helpers that compare query results with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lastro.entities import ENTITIES
from lastro.operators.frames import report_frame
from lastro.operators.skew import HOT_KEY_ROWS_SETTING
from lastro.queries import sql

OTHER_TABLES = ("landing_lines", *(f"{entity.subject}_ext" for entity in ENTITIES))

# Lower the hot-key threshold to five rows so that small tables exercise skew handling.
LOW_HOT_KEY_THRESHOLD_CONFIG = {HOT_KEY_ROWS_SETTING: "5"}


def connect_duckdb(data_dir: str | Path, as_of: date | None = None):
    """Open a DuckDB connection with a view per feed table, optionally as of a processing date."""
    connection = duckdb.connect()
    as_of_filter = f"WHERE _processing_date <= DATE '{as_of}'" if as_of else ""
    for name in (*(entity.name for entity in ENTITIES), *OTHER_TABLES):
        where_clause = "" if name in OTHER_TABLES else as_of_filter
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet' {where_clause}"
        )
    return connection


def fetch_rows(connection, statement: str) -> list[dict]:
    result = connection.sql(statement)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def query_expected_rows(
    data_dir: str | Path, name: str, as_of: date | None = None
) -> list[dict]:
    """Run the SQL file ``name`` against the feed tables in DuckDB and return its rows."""
    return fetch_rows(connect_duckdb(data_dir, as_of), sql.statement(name))


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with naive UTC timestamps regardless of the local time zone."""
    arrow_table = df.toArrow()
    naive_fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in arrow_table.schema
    ]
    return arrow_table.cast(pa.schema(naive_fields)).to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = records(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, counting duplicates and ignoring row order."""
    actual_rows = records(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows instead of {len(expected)}"
    if actual_rows:
        assert list(actual_rows[0]) == list(
            expected[0]
        ), f"{list(actual_rows[0])} instead of {list(expected[0])}"
    sorted_results = (
        sorted((tuple(row.values()) for row in rows), key=_sort_key)
        for rows in (actual_rows, expected)
    )
    for left, right in zip(*sorted_results):
        assert all(map(_values_equal, left, right)), f"{left} instead of {right}"


def table(spark: SparkSession, schema: str, *rows: Sequence) -> DataFrame:
    return report_frame(spark, rows, schema)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def _sort_key(row: tuple) -> tuple:
    return tuple((value is not None, 0 if value is None else value) for value in row)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right and type(left) is type(right)
