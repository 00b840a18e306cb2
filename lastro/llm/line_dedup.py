"""Deduplicate lines across documents, keeping them only in the earliest document.

Texts are split on line feeds. Lines are compared by a 128-bit hash after trimming ASCII whitespace
and lowercasing ASCII letters. Every occurrence of a line is kept in its owner: the document with
the smallest id in the first batch that contains it. Short lines are always kept.

Both operators return the documents with deduplicated ``text``, and add or replace a column with
``n_lines`` (before deduplication) and ``n_dropped``. Null or empty text counts as one empty line
and is unchanged. Rows with the same id count as one document, so duplicate rows keep the same
lines. Rows with a null id count as one document that sorts last. Other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.llm.documents import KEY_TYPE, join_by_row_key, row_key, sanitized_text
from lastro.llm.line_runs import HASH_COLUMNS, LineRunStore
from lastro.llm.workers import map_batches
from lastro.operators.frames import union_all
from lastro.runtime.scratch import materialize, create_scratch_folder

DEFAULT_MIN_LENGTH = 10
_MAX_OWNER_ID = 2**63 - 1


def dedup_batch(
    documents: DataFrame,
    run_store: LineRunStore,
    batch_id: int,
    min_length: int = DEFAULT_MIN_LENGTH,
    name: str = "lines",
) -> DataFrame:
    """Deduplicate an incremental batch against ``run_store`` and add its new lines to the store."""
    lines = _hash_lines(documents, min_length)
    return _keep_owned_lines(documents, lines, run_store.add(batch_id, lines), name)


def dedup_lines(
    documents: DataFrame,
    batches: int = 4,
    min_length: int = DEFAULT_MIN_LENGTH,
    name: str = "lines",
) -> DataFrame:
    """Deduplicate a full corpus in id order. The number of ``batches`` doesn't affect the result."""
    spark = documents.sparkSession
    lines = _hash_lines(documents, min_length)
    boundaries = lines.approxQuantile(
        "owner", [n / batches for n in range(batches)], 0.01
    )[1:]
    batch_id_expr = sum(
        ((F.col("owner") > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    run_store = LineRunStore(spark, create_scratch_folder(spark, "line-runs").path)
    owned_lines = [
        run_store.add(batch_id, lines.filter(batch_id_expr == batch_id))
        for batch_id in range(len(boundaries) + 1)
    ]
    return _keep_owned_lines(documents, lines, union_all(owned_lines), name)


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """Return position, hash and candidate owner for lines of at least ``min_length`` code points."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            line_arrays = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
            lines = pc.ascii_trim_whitespace(line_arrays.flatten())
            line_indices = np.flatnonzero(
                pc.utf8_length(lines).to_numpy() >= min_length
            )
            line_bytes = lines.take(line_indices).cast(pa.large_binary()).to_pylist()
            hashes = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, line_bytes)), "<i8"
            )
            row_indices = pc.list_parent_indices(line_arrays).to_numpy()[line_indices]
            yield {
                "key": batch["key"].take(row_indices),
                "line": line_indices - line_arrays.offsets.to_numpy()[row_indices],
                "hash_high": hashes[0::2],
                "hash_low": hashes[1::2],
            }

    schema = f"key {KEY_TYPE}, line int, hash_high bigint, hash_low bigint"
    lines = materialize(
        map_batches(documents.select(row_key(), sanitized_text()), hash_lines, schema)
    )
    return lines.withColumn("owner", F.coalesce("key.doc_id", F.lit(_MAX_OWNER_ID)))


def _keep_owned_lines(
    documents: DataFrame, lines: DataFrame, owned_lines: DataFrame, name: str
) -> DataFrame:
    """Drop lines owned by another document and record the line counts in the column ``name``.

    The join key includes the document id, so very common lines don't cause skew.
    """
    duplicates = lines.join(owned_lines, [*HASH_COLUMNS, "owner"], "left_anti")
    joined = join_by_row_key(
        documents, duplicates.groupBy("key").agg(F.collect_set("line")), name
    )
    dropped_indices = F.col(name)
    line_array = F.split(sanitized_text(), "\n")

    def remove_duplicate_lines(all_lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), dropped_indices
        )
        return F.array_join(F.transform(retained_indices, lambda i: all_lines[i]), "\n")

    # The lambda makes Spark split the text once, not once per line.
    deduplicated = F.transform(F.array(line_array), remove_duplicate_lines)[0]
    counts = F.struct(
        F.size(line_array).cast("bigint").alias("n_lines"),
        F.coalesce(F.array_size(dropped_indices), F.lit(0))
        .cast("bigint")
        .alias("n_dropped"),
    )
    text = F.when(dropped_indices.isNull(), F.col("text")).otherwise(deduplicated)
    return joined.withColumns({"text": text, name: counts})
