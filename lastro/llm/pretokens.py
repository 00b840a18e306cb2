"""Split text into byte-level BPE pre-tokens, in one pass or from separately scanned chunks."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import cache
from itertools import groupby

import numpy as np
import regex
import tiktoken

# Pre-tokenization pattern used by the public byte-level vocabularies.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The text after a chunk can change its last two pre-tokens: ' and r may be the start of 're.
_UNSTABLE_TAIL_PRETOKENS = 2

# Unicode planes from this code point onwards contain no letters or digits.
_LETTER_CODE_POINT_LIMIT = 0x40000


def stable_pretoken_lengths(chunk: str) -> bytes:
    """Return a chunk's pre-token lengths as packed int32s, omitting the possibly truncated tail."""
    pretokens = SPLIT_PATTERN.findall(_replace_mismatched_characters(chunk))[
        :-_UNSTABLE_TAIL_PRETOKENS
    ]
    return np.fromiter(map(len, pretokens), np.int32, len(pretokens)).tobytes()


def merge_chunk_pretokens(text: str, chunks: Iterable[dict]) -> list[str]:
    """Rebuild the pre-tokens of ``text`` from the ``start`` and ``lengths`` of its ordered chunks.

    If a pre-token is so long that two chunks share no boundary, the text is rescanned from the last
    confirmed boundary until it aligns with a boundary in the next chunk.
    """
    pretokens, position, normalized = [], 0, _replace_mismatched_characters(text)
    for chunk in chunks:
        boundaries = np.cumsum(
            np.append(chunk["start"], np.frombuffer(chunk["lengths"], np.int32))
        )
        while position < boundaries[-1]:
            index = np.searchsorted(boundaries, position)
            if boundaries[index] == position:
                ends = boundaries[index + 1 :].tolist()
            else:
                ends = [SPLIT_PATTERN.match(normalized, position).end()]
            pretokens += [
                text[start:end] for start, end in zip([position, *ends], ends)
            ]
            position = ends[-1]
    if normalized is text:
        return pretokens + SPLIT_PATTERN.findall(text, position)
    tail_matches = SPLIT_PATTERN.finditer(normalized, position)
    return pretokens + [text[match.start() : match.end()] for match in tail_matches]


def _replace_mismatched_characters(text: str) -> str:
    """Substitute a placeholder for each character that regex and tiktoken classify differently."""
    mismatch_pattern, replacements = _unicode_class_mismatches()
    return mismatch_pattern.sub(lambda match: replacements[match[0]], text)


@cache
def _unicode_class_mismatches() -> tuple[re.Pattern, dict[str, str]]:
    """Return a pattern and replacements for characters regex and tiktoken classify differently.

    The two packages may use different Unicode versions. tiktoken drops text that its pattern
    doesn't match, so an encode/decode round trip reveals the members of its character classes.
    """
    all_chars = (
        np.arange(_LETTER_CODE_POINT_LIMIT, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    # Always include a Unicode noncharacter so that the pattern is never empty.
    replacements = {"\uffff": "?"}
    for pattern, placeholder in ((r"\p{L}+", "x"), (r"\p{N}+", "0")):
        encoding = build_encoding(pattern, byte_ranks)
        tiktoken_points = _code_points(
            encoding.decode(encoding.encode_ordinary(all_chars))
        )
        regex_points = _code_points("".join(regex.findall(pattern, all_chars)))
        replacements = (
            dict.fromkeys(map(chr, np.setdiff1d(regex_points, tiktoken_points)), "?")
            | replacements
        )
        replacements |= dict.fromkeys(
            map(chr, np.setdiff1d(tiktoken_points, regex_points)), placeholder
        )
    return (
        re.compile(
            f"[{min(replacements)}-{max(replacements)}](?<=[{_character_ranges(replacements)}])"
        ),
        replacements,
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _character_ranges(characters: Iterable[str]) -> str:
    runs = groupby(enumerate(sorted(characters)), lambda pair: ord(pair[1]) - pair[0])
    return "".join(
        f"{run[0][1]}-{run[-1][1]}" for run in (list(group) for _, group in runs)
    )


def build_encoding(pattern: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "lastro", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
