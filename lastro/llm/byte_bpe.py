"""Distributed byte-level BPE that matches a sequential encoder's ids, even for very long texts.

Each text is split into overlapping chunks, which are pre-tokenized in parallel. A chunk may start
in the middle of a pre-token, but the pattern has no lookbehind, so two scans agree from their first
shared boundary onwards. Chunks are merged at these boundaries, and each pre-token is then encoded
independently. Single-chunk texts need no merging and aren't shuffled.

Null and empty texts produce no ids. Special tokens are treated as ordinary text. Each input row
produces one output row, regardless of its id or any duplicates. Other columns are ignored.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.llm.documents import (
    KEY_TYPE,
    join_by_row_key,
    doc_id,
    row_key,
    sanitized_text,
)
from lastro.llm.pretokens import (
    build_encoding,
    merge_chunk_pretokens,
    stable_pretoken_lengths,
)
from lastro.llm.tokens import ID_BYTES, PretokenCache, pack_ids, unpack_ids
from lastro.llm.workers import map_batches, prepare_workers

# Encoding and decoding each use their own worker, so limit the cache to about 30 MB.
_PRETOKEN_CACHE_SIZE = 170_000

_UNKNOWN_ID_BYTES = "\ufffd".encode()


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a BPE rank file, with one base64-encoded token and its rank per line."""

    content: bytes

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        return cls(Path(path).read_bytes())

    def ranks(self) -> dict[bytes, int]:
        entries = (line.split() for line in self.content.splitlines() if line)
        return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    chunk_length: int = 16_384,
    overlap: int = 128,
) -> DataFrame:
    """Encode each document's full text, returning ``doc_id`` and the packed token ``ids``.

    Chunks start every ``chunk_length`` code points and extend ``overlap`` into the next chunk.
    Neither setting affects the resulting ids.
    """
    if chunk_length < 1 or overlap < 0:
        raise ValueError("chunks need a positive length and no negative overlap")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        cache = _build_pretoken_cache(vocabulary)
        for batch in batches:
            rows = zip(batch["text"].to_pylist(), batch["chunks"].to_pylist())
            ids = [
                cache.encode(merge_chunk_pretokens(text, chunks or ()))
                for text, chunks in rows
            ]
            yield {"doc_id": batch["doc_id"], "ids": ids}

    texts = documents.select(doc_id(), "text")
    is_long = F.coalesce(F.octet_length("text"), F.lit(0)) > chunk_length
    long_texts = texts.filter(is_long)
    chunked_texts = join_by_row_key(
        long_texts, _scan_chunks(long_texts, chunk_length, overlap), "chunks"
    )
    all_texts = chunked_texts.unionByName(
        texts.filter(~is_long), allowMissingColumns=True
    )
    return map_batches(
        all_texts.withColumn("text", sanitized_text()),
        encode,
        "doc_id bigint, ids binary",
    )


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, name: str = "decoded"
) -> DataFrame:
    """Decode ``ids`` to concatenated token bytes, adding or replacing the column ``name``.

    A token may contain a partial character, so only complete texts are guaranteed to be valid
    UTF-8. Null ids decode to empty bytes, and out-of-vocabulary ids decode to U+FFFD.
    """
    prepare_workers(df.sparkSession)

    @F.arrow_udf("binary")
    def decode(packed_ids: pa.Array) -> pa.Array:
        tokens = _token_bytes(vocabulary)
        buffers = packed_ids.fill_null(b"").to_pylist()
        ids = np.minimum(unpack_ids(b"".join(buffers)), len(tokens) - 1)
        offsets = pa.array(np.cumsum([0, *map(len, buffers)]) // ID_BYTES, pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens.take(ids)), b"")

    return df.withColumn(name, decode("ids"))


def _scan_chunks(documents: DataFrame, chunk_length: int, overlap: int) -> DataFrame:
    """Return each chunk's start offset and pre-token lengths, grouped by row key."""

    def split_into_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        for batch in batches:
            yield [
                {
                    "key": key,
                    "start": start,
                    "chunk": text[start : start + chunk_length + overlap],
                }
                for key, text in zip(
                    batch["key"].to_pylist(), batch["text"].to_pylist()
                )
                for start in range(0, len(text), chunk_length)
            ]

    def pretokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            lengths = [
                stable_pretoken_lengths(chunk) for chunk in batch["chunk"].to_pylist()
            ]
            yield {"key": batch["key"], "start": batch["start"], "lengths": lengths}

    base_schema = f"key {KEY_TYPE}, start bigint"
    chunks = map_batches(
        documents.select(row_key(), sanitized_text()),
        split_into_chunks,
        f"{base_schema}, chunk string",
    )
    # The shuffle that deduplicates chunks also distributes each text's chunks across tasks.
    pretokenized = map_batches(
        chunks.distinct(), pretokenize, f"{base_schema}, lengths binary"
    )
    return pretokenized.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "lengths")))
    )


@lru_cache(maxsize=1)
def _build_pretoken_cache(vocabulary: Vocabulary) -> PretokenCache:
    pretoken_encoding = build_encoding(r"[\s\S]+", vocabulary.ranks())
    return PretokenCache(
        lambda pretoken: pack_ids(pretoken_encoding.encode_ordinary(pretoken)),
        _PRETOKEN_CACHE_SIZE,
    )


@lru_cache(maxsize=1)
def _token_bytes(vocabulary: Vocabulary) -> pa.Array:
    """Build an id-to-bytes lookup array, with a final fallback entry for out-of-range ids."""
    tokens = {rank: token for token, rank in vocabulary.ranks().items()}
    return pa.array(
        [tokens.get(token_id, _UNKNOWN_ID_BYTES) for token_id in range(max(tokens) + 2)]
    )
