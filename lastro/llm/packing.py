"""Pack examples into training sequences under limits on tokens, segments and loss tokens.

Uses vector bin packing with the dot-product heuristic (Panigrahy et al., 2011): repeatedly add the
piece whose demand vector best matches the sequence's remaining capacity. Each task packs its own
partition in pools of bounded size, so no tokens are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.llm.documents import doc_id, sanitized_text
from lastro.llm.examples import text_encoder
from lastro.llm.tokens import ID_BYTES, pack_ids, token_slice
from lastro.llm.workers import batch_rows, map_batches

SEQUENCE_SCHEMA = """sequence_id bigint, ids binary, loss_mask binary, segments array<struct<
    example_id: bigint, start: bigint, length: bigint, example_tokens: bigint, offset: bigint>>"""


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence.

    Examples that fit in a sequence are not split unless ``max_padding`` is set. In that case, a
    sequence that would need more padding than that is filled with a prefix of another piece.
    """

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048
    max_padding: int | None = None

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be positive")


class Piece(NamedTuple):
    """A contiguous slice of an example's tokens. ``loss_mask`` has one byte per token."""

    example_id: int | None
    example_tokens: int
    start: int
    ids: bytes
    loss_mask: bytes

    @property
    def length(self) -> int:
        return len(self.loss_mask)

    @property
    def loss_tokens(self) -> int:
        return len(self.loss_mask) - self.loss_mask.count(0)

    def part(self, offset: int, max_tokens: int, max_loss_tokens: int) -> Piece:
        """Return the longest slice that starts at token ``offset`` and stays within both limits."""
        mask = self.loss_mask[offset : offset + max_tokens]
        if len(mask) - mask.count(0) > max_loss_tokens:
            mask = mask[
                : np.flatnonzero(np.frombuffer(mask, np.uint8))[max_loss_tokens]
            ]
        ids = self.ids[offset * ID_BYTES : (offset + len(mask)) * ID_BYTES]
        return Piece(
            self.example_id, self.example_tokens, self.start + offset, ids, mask
        )


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_pieces: int = 2048,
) -> DataFrame:
    """Pack examples into sequences and return one row per sequence.

    The output columns are ``sequence_id``, unpadded ``ids``, ``loss_mask`` and ``segments``.
    Sequence ids are unique but not consecutive.

    ``examples`` has ``example_id``, packed ``ids`` and an optional ``loss_mask`` with one byte per
    token, where 0 excludes the token from the loss. Tokens without a mask byte count towards the
    loss. Every token ends up in exactly one segment, and examples that exceed a limit are split.
    Examples with null or empty ``ids`` are skipped. Null and duplicate example ids are packed
    normally, and other columns are ignored.

    Each task packs ``pool_pieces`` pieces at a time, breaking ties in favour of the earlier piece.
    Its last sequence may be underfilled.
    """
    mask = (
        F.col("loss_mask")
        if "loss_mask" in examples.columns
        else F.lit(None).cast("binary")
    )
    df = examples.select(
        F.col("example_id").cast("bigint"), "ids", mask.alias("loss_mask")
    )
    return _pack(df, iter, limits, pool_pieces)


def pack_texts(
    documents: DataFrame,
    tokenizer: str | Path,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    pool_pieces: int = 2048,
) -> DataFrame:
    """Combine ``tokenize_documents`` and ``pack_examples`` in one worker to halve memory use."""
    tokenizer_bytes = Path(tokenizer).read_bytes()
    end_token = pack_ids([end_id])

    def tokenize(rows: Iterator[tuple]) -> Iterator[tuple]:
        encode = text_encoder(tokenizer_bytes)
        return (
            (example_id, encode(text) + end_token, None) for example_id, text in rows
        )

    texts = documents.select(doc_id(), sanitized_text().cast("binary").alias("text"))
    return _pack(texts, tokenize, limits, pool_pieces)


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Return one row per segment, with its ``sequence_id`` and its slice of ``ids``."""
    segments = sequences.select("sequence_id", "ids", F.inline("segments"))
    return segments.withColumn(
        "ids", token_slice("ids", F.col("offset"), F.col("length"))
    )


def pack_pool(pieces: Iterable[Piece], limits: SequenceLimits) -> list[list[Piece]]:
    """Greedily pack pieces, one sequence at a time. Each piece must fit in an empty sequence."""
    pool = list(pieces)
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    weights = capacity**-2
    demands = (
        np.array([_required_capacity(piece) for piece in pool], float)
        .reshape(-1, 3)
        .T.copy()
    )
    pending = np.ones(len(pool), bool)
    sequences = []
    while pending.any():
        sequence, remaining = [], capacity.copy()
        while remaining[0] and remaining[1]:
            fits = pending & (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            best = ((remaining * weights) @ demands * fits).argmax()
            if not fits[best]:
                break
            sequence.append(pool[best])
            remaining -= demands[:, best]
            pending[best] = False
        exceeds_max_padding = (
            limits.max_padding is not None and remaining[0] > limits.max_padding
        )
        if exceeds_max_padding and remaining[1] and remaining[2] and pending.any():
            longest = (demands[0] * pending).argmax()
            prefix = pool[longest].part(0, int(remaining[0]), int(remaining[2]))
            sequence.append(prefix)
            pool[longest] = pool[longest].part(
                prefix.length, limits.tokens, limits.loss_tokens
            )
            demands[:, longest] = _required_capacity(pool[longest])
        sequences.append(sequence)
    return sequences


def _pack(
    df: DataFrame,
    to_examples: Callable[[Iterator[tuple]], Iterator[tuple]],
    limits: SequenceLimits,
    pool_pieces: int,
) -> DataFrame:
    """Pack each partition of ``df``, whose first column must be the example id.

    ``to_examples`` maps the rows to ``(example_id, ids, loss_mask)`` tuples.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        rows = (
            row
            for batch in batches
            for row in zip(*(col.to_pylist() for col in batch.columns))
        )
        pieces = (
            piece
            for example in to_examples(rows)
            for piece in _split_example(*example, limits)
        )
        first_id = TaskContext.get().partitionId() << 32
        sequences = enumerate(_pack_in_pools(pieces, limits, pool_pieces), first_id)
        return batch_rows(
            (_sequence_row(*pair) for pair in sequences), lambda row: len(row["ids"])
        )

    # Task retries must see rows in the same order. Sorting by hash also mixes rows across pools.
    sorted_df = df.sortWithinPartitions(F.xxhash64(df.columns[0]), *df.columns)
    return map_batches(sorted_df, pack_partition, SEQUENCE_SCHEMA)


def _required_capacity(piece: Piece) -> tuple[int, int, int]:
    return piece.length, 1, piece.loss_tokens


def _split_example(
    example_id: int | None,
    ids: bytes | None,
    loss_mask: bytes | None,
    limits: SequenceLimits,
) -> Iterator[Piece]:
    num_tokens = len(ids or b"") // ID_BYTES
    example = Piece(
        example_id,
        num_tokens,
        0,
        ids,
        (loss_mask or b"")[:num_tokens].ljust(num_tokens, b"\1"),
    )
    offset = 0
    while offset < num_tokens:
        piece = example.part(offset, limits.tokens, limits.loss_tokens)
        offset += piece.length
        yield piece


def _pack_in_pools(
    pieces: Iterable[Piece], limits: SequenceLimits, pool_pieces: int
) -> Iterator[list[Piece]]:
    """Pack pieces in pools, carrying each last, possibly underfilled sequence to the next pool."""
    pool: list[Piece] = []
    for count, piece in enumerate(pieces, 1):
        pool.append(piece)
        if count % pool_pieces == 0:
            *completed, pool = pack_pool(pool, limits)
            yield from completed
    yield from pack_pool(pool, limits)


def _sequence_row(sequence_id: int, pieces: list[Piece]) -> dict:
    segments, offset = [], 0
    for piece in pieces:
        segments.append(
            (piece.example_id, piece.start, piece.length, piece.example_tokens, offset)
        )
        offset += piece.length
    return {
        "sequence_id": sequence_id,
        "ids": b"".join(piece.ids for piece in pieces),
        "loss_mask": b"".join(piece.loss_mask for piece in pieces),
        "segments": segments,
    }
