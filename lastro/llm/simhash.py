"""Group near-duplicate documents by the SimHash of their word shingles.

Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle size
forms a single shingle. Documents are linked if their fingerprints are within a maximum Hamming
distance, and each connected component is a group. Fingerprints are deduplicated before the search.

Null texts and texts without words have fingerprint zero and are grouped like any other. Grouping
depends only on the text, so duplicate rows fall into the same group. Null ids sort last when
choosing a group's smallest id. Empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.llm.documents import KEY_TYPE, row_key, unique_column_name, sanitized_text
from lastro.llm.hamming import find_similar_pairs, dense_connected_components
from lastro.llm.workers import map_batches
from lastro.runtime.scratch import materialize

DEFAULT_SHINGLE_WORDS = 3
DEFAULT_MAX_DISTANCE = 2

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 50_000


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    max_distance: int = DEFAULT_MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's smallest id) per row.

    Other columns are ignored.
    """
    grouped, representatives = _assign_groups(documents, shingle_words, max_distance)
    return grouped.join(representatives, "group").select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    max_distance: int = DEFAULT_MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the smallest id from each group, preserving all columns."""
    grouped, representatives = _assign_groups(documents, shingle_words, max_distance)
    key_col = unique_column_name(documents, "_key")
    representative_rows = grouped.join(
        representatives, F.col("key") == F.col("first"), "left_semi"
    )
    key_counts = materialize(
        representative_rows.groupBy(F.col("key").alias(key_col)).count()
    )

    def filter_by_keys(keys: DataFrame) -> DataFrame:
        return documents.withColumn(key_col, row_key()).join(keys, key_col, "left_semi")

    # Only representatives that occur more than once, which is rare, need a second shuffle.
    unique_rows = filter_by_keys(key_counts.filter("count = 1"))
    duplicate_keys = key_counts.filter("count > 1")
    if duplicate_keys.isEmpty():
        return unique_rows.drop(key_col)
    return unique_rows.union(
        filter_by_keys(duplicate_keys).dropDuplicates([key_col])
    ).drop(key_col)


def simhash(content: bytes, shingle_words: int = DEFAULT_SHINGLE_WORDS) -> int:
    """Return a signed integer with the bits set in more than half of the shingles' XXH64 hashes."""
    words = content.lower().split()
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        end = min(num_shingles, start + _SHINGLES_PER_BATCH)
        shingles = map(
            b" ".join, zip(*(words[start + i : end + i] for i in range(shingle_size)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key``, ``fingerprint`` and ``group``, and each group's ``first`` key."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def compute_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            fingerprints = [
                simhash(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            yield {"key": batch["key"], "fingerprint": fingerprints}

    texts = documents.select(row_key(), sanitized_text().cast("binary").alias("text"))
    hashed = materialize(
        map_batches(texts, compute_fingerprints, f"key {KEY_TYPE}, fingerprint bigint")
    )
    edges = find_similar_pairs(
        materialize(hashed.select("fingerprint").distinct()), max_distance
    )
    joined = hashed.join(
        dense_connected_components(edges), F.col("fingerprint") == F.col("node"), "left"
    )
    group = F.coalesce("component", "fingerprint").alias("group")
    grouped = materialize(joined.select("key", "fingerprint", group))
    min_key = F.min(F.struct(F.isnull("key.doc_id"), "key")).key.alias("first")
    return grouped, materialize(grouped.groupBy("group").agg(min_key))
