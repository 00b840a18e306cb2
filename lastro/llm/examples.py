"""Tokenize documents and instructions into training examples for ``packing``."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lastro.llm.documents import doc_id, sanitized_text
from lastro.llm.tokens import ID_BYTES, PretokenCache, pack_ids
from lastro.llm.workers import map_batches

# UTF-8 encoded ASCII and Latin-1 letters, followed by optional punctuation.
_PLAIN_WORD = re.compile(
    rb"([A-Za-z]*(?:\xc3[^\x97\xb7][A-Za-z]*)*)(?<=.)([!#$%&*,.:;?]*)"
)

_PUNCTUATION_AFTER_LETTER = re.compile(rb"[!#$%&*,.:;?](?<=[a-z].)")

# Lead bytes of combining accents. Some compose with a lowercase letter but not its uppercase form.
_ACCENT_STARTS = (b"\xcc", b"\xcd")

# Byte-level vocabularies map bytes 0x7F to 0xA0, then 0xAD, to code points starting at U+0121.
_BYTE_SYMBOLS = {
    byte: code_point
    for code_point, byte in enumerate([*range(0x7F, 0xA1), 0xAD], 0x121)
}

_PROBE = " It's  One,\ttwo\r\n\n34 5\x0b.\x0c. Été straße!! ÍÀ? añí.,%#$&*:; ".encode()


def tokenize_documents(
    documents: DataFrame, tokenizer_path: str | Path, end_id: int
) -> DataFrame:
    """Return one example per row: ``example_id`` and the full text's ``ids``, ending in ``end_id``.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file. Null or empty text produces only
    ``end_id``. Null and duplicate document ids pass through, and other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_bytes()
    end_token = pack_ids([end_id])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encode = text_encoder(tokenizer_json)
        for batch in batches:
            ids = [encode(content) + end_token for content in batch["text"].to_pylist()]
            yield {"example_id": batch["doc_id"], "ids": ids}

    texts = documents.select(doc_id(), sanitized_text().cast("binary").alias("text"))
    return map_batches(texts, tokenize, "example_id bigint, ids binary")


def tokenize_instructions(
    pairs: DataFrame, tokenizer_path: str | Path, end_id: int
) -> DataFrame:
    """Tokenize each row of ``example_id``, ``prompt`` and ``response``, adding a ``loss_mask``.

    Only the response and its trailing ``end_id`` contribute to the loss. Null text counts as empty.
    """
    tokenizer_json = Path(tokenizer_path).read_bytes()
    end_token = pack_ids([end_id])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encode = text_encoder(tokenizer_json)
        for batch in batches:
            prompts = [
                encode(content or b"") for content in batch["prompt"].to_pylist()
            ]
            responses = [
                encode(content or b"") + end_token
                for content in batch["response"].to_pylist()
            ]
            yield {
                "example_id": batch["example_id"],
                "ids": [
                    prompt + response for prompt, response in zip(prompts, responses)
                ],
                "loss_mask": [
                    b"\0" * (len(prompt) // ID_BYTES)
                    + b"\1" * (len(response) // ID_BYTES)
                    for prompt, response in zip(prompts, responses)
                ],
            }

    texts = pairs.select(
        F.col("example_id").cast("bigint"),
        *(
            F.make_valid_utf8(name).cast("binary").alias(name)
            for name in ("prompt", "response")
        ),
    )
    return map_batches(
        texts, tokenize, "example_id bigint, ids binary, loss_mask binary"
    )


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: bytes) -> Callable[[bytes], bytes]:
    """Build a function that encodes UTF-8 text to packed ids with the given tokenizer.

    Tokenizers that lowercase and drop whitespace, as detected with a probe string, use a fast path:
    results are cached per word, and runs of plain letters go directly to the model. To improve the
    cache hit rate, text is lowercased and punctuation split off where this doesn't change the ids.
    """
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model_tokenize = tokenizer.model.tokenize
    added_tokens = (
        token.content.encode()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    case_sensitive_markers = [*_ACCENT_STARTS, *map(bytes.lower, added_tokens)]

    def encode_full_text(content: bytes) -> bytes:
        return pack_ids(
            tokenizer.encode(content.decode(), add_special_tokens=False).ids
        )

    def encode_word(word: bytes) -> bytes:
        if word.isalpha() and word.islower():
            return pack_ids([token.id for token in model_tokenize(word.decode())])
        if not (match := _PLAIN_WORD.fullmatch(word)):
            return encode_full_text(word)
        letters = match[1].decode().lower().encode()
        if letters != word:
            return cache[letters] + cache[match[2]]
        symbols = word.decode("latin-1")
        if not symbols.isascii():
            symbols = symbols.translate(_BYTE_SYMBOLS)
        return pack_ids([token.id for token in model_tokenize(symbols)])

    def encode_by_word(content: bytes) -> bytes:
        lowercased = content.lower()
        if not any(marker in lowercased for marker in case_sensitive_markers):
            content = _PUNCTUATION_AFTER_LETTER.sub(rb" \g<0>", lowercased)
        return cache.encode(content.split())

    cache = PretokenCache(encode_word)
    return (
        encode_by_word
        if encode_by_word(_PROBE) == encode_full_text(_PROBE)
        else encode_full_text
    )
