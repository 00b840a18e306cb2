"""Bloom filters that separate the few rows that need a shuffle from the many that don't.

Each filter is a DataFrame of bounded size, so it can be broadcast regardless of the number of
keys. It has false positives but no false negatives, and rows with equal keys always end up on the
same side of a split. Callers run the exact operation on the matched rows, so a saturated filter
hurts performance but never changes a result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.functions.sql import key_hash, quoted
from lastro.operators.frames import with_columns, summarize
from lastro.runtime.scratch import materialize

# Maximum number of words (rows) per filter. Six keys per word give about 2% false positives.
BLOOM_WORDS_SETTING = "spark.lastro.sieve.words"
DEFAULT_BLOOM_WORDS = 1 << 20


@dataclass(frozen=True)
class BloomFilter:
    """A sparse Bloom filter of ``size`` 64-bit words. ``words`` holds only the non-zero ones."""

    words: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, hash_expr: str) -> BloomFilter:
        """Build a filter from the values of the 64-bit hash expression ``hash_expr`` in ``df``."""
        size = int(
            df.sparkSession.conf.get(BLOOM_WORDS_SETTING, str(DEFAULT_BLOOM_WORDS))
        )
        hashes = df.selectExpr(f"{hash_expr} AS _hash")
        word_expr = f"pmod(_hash, {size}) AS _word"
        bits_expr = f"bit_or({_bit_mask('_hash')})"
        return cls(summarize(hashes, [word_expr], _bits=bits_expr), size)

    def stored(self) -> BloomFilter:
        """Return a materialized copy of the filter that several jobs can reuse."""
        return BloomFilter(materialize(self.words), self.size)

    def split(self, df: DataFrame, *hash_exprs: str) -> tuple[DataFrame, DataFrame]:
        """Split into rows that match on any of ``hash_exprs`` and the rest. Each scans ``df``."""
        df = with_columns(df, _caught="false")
        join_condition = F.expr(f"pmod(_hash, {self.size}) = _word")
        mask = _bit_mask("_hash")
        for hash_expr in hash_exprs:
            df = with_columns(df, _hash=hash_expr).join(
                F.broadcast(self.words), join_condition, "left"
            )
            df = with_columns(df, _caught=f"_caught OR (({mask} & ~_bits) <=> 0L)")
            df = df.drop("_hash", "_word", "_bits")
        return df.filter("_caught").drop("_caught"), df.filter("NOT _caught").drop(
            "_caught"
        )

    def caught(self, df: DataFrame, hash_expr: str) -> DataFrame:
        """Return the rows whose hash may be in the filter."""
        return self.split(df, hash_expr)[0]


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized ``df`` into possible duplicates on ``keys`` and known unique rows."""
    duplicate_keys = summarize(df, [*map(quoted, keys)], _rows="count(*)").filter(
        "_rows > 1"
    )
    return (
        BloomFilter.of(duplicate_keys, key_hash(keys))
        .stored()
        .split(df, key_hash(keys))
    )


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` may be in ``keys_df``. Never shuffles ``df``."""
    hash_expr = f"xxhash64(string({quoted(key)}))"
    return BloomFilter.of(keys_df, hash_expr).caught(df, hash_expr)


def _bit_mask(hash_expr: str) -> str:
    """Build a mask of four bits picked by the hash's high bits, as its low bits pick the word."""
    bits = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    return f"({' | '.join(bits)})"
