"""Extract language-independent numeric features from lines of text."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LETTER, _CAPITAL, _DIGIT, _SPACE, _STOP, _PAUSE, _SHOUT, _SYMBOL = range(8)

# Common prose punctuation. All other punctuation is classified as a symbol.
_PUNCTUATION = {_STOP: ".。…", _PAUSE: ",;:'\"()-–—‘’“”«»、，", _SHOUT: "!?¡¿！？"}
_CATEGORIES = {"Lu": _CAPITAL, "L": _LETTER, "M": _LETTER, "N": _DIGIT}

FEATURE_COUNT = 17


@dataclass(frozen=True)
class LineFeatures:
    """Per-line features for a batch of texts, in order. ``counts`` is the line count of each text.

    The first column of ``features`` is the scaled log line length, used to weight the others.
    """

    features: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts on line feeds and compute per-line features. An empty text is one empty line."""
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)
    columns = [
        np.log1p(lengths) / 5,
        lengths == 0,
        *_character_features(lines, lengths),
        *_word_features(lines),
    ]
    counts = pc.list_value_length(split).to_numpy()
    return LineFeatures(np.stack(columns, axis=1, dtype=np.float32), lengths, counts)


def _character_features(lines: pa.Array, lengths: np.ndarray) -> list[np.ndarray]:
    """Compute character class ratio features and flags for a leading capital and final period."""
    text = "".join([*lines.to_pylist(), " "])
    classes = _character_class_table().take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    counts = (
        np.diff(np.searchsorted(np.flatnonzero(classes == char_class), offsets))
        for char_class in range(_CAPITAL, _SYMBOL + 1)
    )
    return [
        *(np.sqrt(count / np.maximum(lengths, 1)) for count in counts),
        (lengths > 0) & (classes[offsets[:-1]] == _CAPITAL),
        (lengths > 0) & (classes[offsets[1:] - 1] == _STOP),
    ]


def _word_features(lines: pa.Array) -> list[np.ndarray]:
    """Compute word length statistics and word and bigram repetition rates for each line."""
    split = pc.ascii_split_whitespace(lines)
    words = split.flatten().dictionary_encode()
    word_ids = words.indices.to_numpy().astype(np.int64)
    lengths = pc.utf8_length(words.dictionary).to_numpy()[word_ids]
    line_ids = pc.list_parent_indices(split).to_numpy()
    line_ids = line_ids[lengths > 0]
    word_ids = word_ids[lengths > 0]
    lengths = lengths[lengths > 0]
    word_counts = np.maximum(np.bincount(line_ids, minlength=len(lines)), 1)

    def per_word_rate(
        line_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(line_indices, weights, minlength=len(lines)) / word_counts

    def duplicate_rate(line_indices: np.ndarray, codes: np.ndarray) -> np.ndarray:
        keys = np.sort(line_indices << 32 | codes & 0xFFFFFFFF)
        return per_word_rate(keys[1:][keys[1:] == keys[:-1]] >> 32)

    same_line = line_ids[1:] == line_ids[:-1]
    bigram_hashes = word_ids[:-1] * 2654435761 + word_ids[1:]
    return [
        np.log1p(per_word_rate(line_ids, lengths)) / 2,
        per_word_rate(line_ids[lengths == 1]),
        per_word_rate(line_ids[lengths <= 3]),
        per_word_rate(line_ids[1:][same_line & (word_ids[1:] == word_ids[:-1])]),
        duplicate_rate(line_ids, word_ids),
        duplicate_rate(line_ids[1:][same_line], bigram_hashes[same_line]),
    ]


@cache
def _character_class_table() -> np.ndarray:
    """Build the class lookup table for BMP code points. Higher code points use the last entry."""
    table = np.empty(0x10000, np.uint8)
    for code_point in range(len(table)):
        category = unicodedata.category(chr(code_point))
        char_class = _CATEGORIES.get(category, _CATEGORIES.get(category[0], _SYMBOL))
        table[code_point] = _SPACE if chr(code_point).isspace() else char_class
    for char_class, chars in _PUNCTUATION.items():
        table[[ord(char) for char in chars]] = char_class
    return table
