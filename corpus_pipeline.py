"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input schema, including any extra columns. Every stage
reads the full text, accepts nulls in any column, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.llm.credentials import redact_credentials
from lastro.llm.documents import unique_column_name
from lastro.llm.line_dedup import dedup_lines
from lastro.llm.quality import filter_by_quality
from lastro.llm.queries import pack_documents, quality_model
from lastro.llm.simhash import drop_near_duplicates
from lastro.runtime.scratch import IterationCheckpointer
from lastro.sources.feeds import Feeds


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Null or empty text is scored as one empty line. Duplicate rows are all kept or all dropped.
    """
    return filter_by_quality(docs, quality_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that also appear in a document with a lower ID. No documents are dropped.

    Null and empty texts are unchanged, duplicate rows keep the same lines, and null IDs sort last.
    """
    line_counts_col = unique_column_name(docs, "_lines")
    return _refresh_char_counts(
        dedup_lines(docs, name=line_counts_col).drop(line_counts_col)
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near-duplicates.

    Null texts and texts with no words form one cluster. Duplicate rows are reduced to one, and a
    row with a null ID is kept only if its cluster has no non-null ID.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder. No documents are dropped.

    Null and empty texts are unchanged, and duplicate rows are redacted identically.
    """
    return _refresh_char_counts(redact_credentials(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its IDs and position.

    Null or empty text yields only the end-of-document token. All rows are packed regardless of ID.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each output as Parquet.

    Null text is treated as empty and duplicate rows as near-duplicates. Empty input yields no rows.
    """
    docs = Feeds(spark, sf_dir).table("documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))
