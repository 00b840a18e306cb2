"""Shared document schema and helpers for the text operators.

Documents are rows with an integer ``doc_id`` and a ``text``. Both are nullable, ids need not be
unique, and extra columns are allowed. Null text is treated as an empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.runtime.scratch import materialize

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def row_key() -> Column:
    """Build a join key that identifies a row without carrying its text.

    Only rows with the same id and text share a key. Unlike a row number, it is deterministic
    across scans and task retries.
    """
    return F.struct(doc_id(), F.xxhash64("text").alias("text_hash")).alias("key")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a column name that doesn't collide with any in ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_by_row_key(documents: DataFrame, lookup: DataFrame, name: str) -> DataFrame:
    """Left join ``lookup`` on the row key, adding or replacing the column ``name`` with its value.

    ``lookup`` has two columns: a unique ``row_key`` and the value. It is materialized first so
    Spark knows whether it is small enough to broadcast, and can split skewed keys otherwise.
    The key is computed before the join, so the text isn't shuffled unless it is used downstream.
    """
    key_column = unique_column_name(documents, "_key")
    value_column = unique_column_name(documents, "_fact")
    materialized = materialize(lookup.toDF(key_column, value_column))
    joined = documents.withColumn(key_column, row_key()).join(
        materialized, key_column, "left"
    )
    return joined.withColumn(name, F.col(value_column)).drop(key_column, value_column)
