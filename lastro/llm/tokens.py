"""Helpers for token ids packed into binary values as little-endian unsigned 32-bit integers.

Training code memory-maps this format, and Spark can count, slice and hash the ids without a loop.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from typing import AnyStr

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def unpack_ids(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, ID_TYPE)


def token_count(ids: Column | str) -> Column:
    return (F.octet_length(ids) / ID_BYTES).cast("bigint")


def token_slice(ids: Column | str, start: Column, length: Column) -> Column:
    return F.substr(ids, start * ID_BYTES + 1, length * ID_BYTES)


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class PretokenCache(dict):
    """Cache of packed token ids by pretoken, cleared when it reaches ``capacity`` entries."""

    _LONGEST_KEPT = 64

    def __init__(self, encode: Callable[[AnyStr], bytes], capacity: int = 340_000):
        super().__init__()
        self._encode, self._capacity = encode, capacity

    def __missing__(self, pretoken: AnyStr) -> bytes:
        ids = self._encode(pretoken)
        if len(self) >= self._capacity:
            self.clear()
        if len(pretoken) <= self._LONGEST_KEPT:
            self[pretoken] = ids
        return ids

    def encode(self, pretokens: Iterable[AnyStr]) -> bytes:
        """Encode each pretoken independently and concatenate the packed ids."""
        return b"".join(map(self.__getitem__, pretokens))
