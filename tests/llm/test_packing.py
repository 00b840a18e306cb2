from __future__ import annotations

import random
from collections import Counter, defaultdict
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lastro.llm import queries
from lastro.llm.examples import tokenize_documents, tokenize_instructions, text_encoder
from lastro.llm.packing import (
    SequenceLimits,
    Piece,
    pack_examples,
    pack_pool,
    pack_texts,
    explode_segments,
)
from lastro.llm.tokens import pack_ids, tokenizer_file, unpack_ids
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    count_values,
    make_documents_df,
    make_df,
    prose,
    format_schema,
    stored,
)
from tests.support import records


def make_encoder(name: str = queries.WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def make_piece(example_id: int, tokens: int, loss_tokens: int) -> Piece:
    return Piece(
        example_id,
        tokens,
        0,
        pack_ids(range(tokens)),
        b"\0" * (tokens - loss_tokens) + b"\1" * loss_tokens,
    )


def count_packed_tokens(sequences: list[dict], limits: SequenceLimits) -> Counter:
    """Check sequences against ``limits`` and count (example ID, position, token ID, mask) tuples."""
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    token_counts = Counter()
    for sequence in sequences:
        ids, mask, positions = (
            unpack_ids(sequence["ids"]).tolist(),
            sequence["loss_mask"],
            [],
        )
        assert len(ids) <= limits.tokens and sum(mask) <= limits.loss_tokens
        assert len(sequence["segments"]) <= limits.segments
        for segment in sequence["segments"]:
            assert segment["offset"] == len(positions) and segment["length"] > 0
            positions += [
                (segment["example_id"], segment["start"] + i)
                for i in range(segment["length"])
            ]
        token_counts.update(
            (*position, *rest)
            for position, *rest in zip(positions, ids, mask, strict=True)
        )
    return token_counts


def test_selects_best_fit_piece_for_remaining_capacity():
    pool = [make_piece(1, 60, 5), make_piece(2, 40, 1), make_piece(3, 38, 10)]
    token_limited = pack_pool(pool, SequenceLimits(tokens=100, loss_tokens=10_000))
    token_and_loss_limited = pack_pool(pool, SequenceLimits(tokens=100, loss_tokens=40))
    assert [[piece.example_id for piece in sequence] for sequence in token_limited] == [
        [1, 2],
        [3],
    ]
    assert [
        [piece.example_id for piece in sequence] for sequence in token_and_loss_limited
    ] == [[1, 3], [2]]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 20), st.integers(0, 8)), max_size=40),
    st.integers(1, 5),
    st.sampled_from([None, 0, 3]),
)
def test_pack_pool_preserves_all_tokens_and_respects_limits(
    sizes, max_segments, max_padding
):
    pool = [
        make_piece(i, tokens, min(loss_tokens, tokens))
        for i, (tokens, loss_tokens) in enumerate(sizes)
    ]
    sequences = pack_pool(pool, SequenceLimits(20, max_segments, 8, max_padding))
    for sequence in sequences:
        assert 0 < len(sequence) <= max_segments and all(
            piece.length for piece in sequence
        )
        assert sum(piece.length for piece in sequence) <= 20
        assert sum(piece.loss_tokens for piece in sequence) <= 8
    packed = sorted(piece for sequence in sequences for piece in sequence)
    assert b"".join(piece.ids for piece in packed) == b"".join(
        piece.ids for piece in pool
    )
    assert max_padding is not None or packed == pool


def test_instructions_are_not_split_and_prompts_are_masked_from_loss(spark):
    # The prompts and responses are synthetic.
    rng, encode = random.Random(1), make_encoder()
    pairs = [(n, *(prose(n, rng.randint(1, 15)) for _ in "pr")) for n in range(400)]
    pairs += [(400, None, None), (401, "Why?", "")]
    schema = {"example_id": pa.int64(), "prompt": pa.string(), "response": pa.string()}
    instructions_df = make_df(spark, schema, pairs, clashing=True)
    examples_df = tokenize_instructions(
        instructions_df, tokenizer_file(queries.WORD_TOKENIZER), end_id=1
    )
    limits = SequenceLimits(tokens=256, segments=8, loss_tokens=128)
    sequences = records(pack_examples(examples_df, limits, pool_pieces=50))
    assert sum(len(sequence["segments"]) for sequence in sequences) == len(pairs)
    assert count_packed_tokens(sequences, limits) == Counter(
        (example_id, position, token, int(position >= len(encode(prompt))))
        for example_id, prompt, response in pairs
        for position, token in enumerate([*encode(prompt), *encode(response), 1])
    )


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_reference_tokenizer(spark, name):
    rng, encode = random.Random(2), make_encoder(name)
    alphabet = [
        *map(chr, range(0x180)),
        *"aes'.,  \n" * 30,
        "́",
        "Σ",
        "　",
        "<|endoftext|>",
    ]
    texts = [(n, "".join(rng.choices(alphabet, k=200))) for n in range(300)]
    result_df = tokenize_documents(
        make_documents_df(spark, texts), tokenizer_file(name), end_id=1
    )
    assert count_values(result_df) == Counter(
        (doc_id, pack_ids([*encode(text), 1])) for doc_id, text in texts
    )


def test_packs_edge_case_documents(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS, clashing=True)
    encode = make_encoder()
    tokenizer_path = tokenizer_file(queries.WORD_TOKENIZER)
    sequences = records(
        pack_texts(docs_df, tokenizer_path, 1, queries.DOCUMENT_LIMITS, pool_pieces=5)
    )
    assert count_packed_tokens(sequences, queries.DOCUMENT_LIMITS) == Counter(
        (doc_id, position, token, 1)
        for doc_id, text in EDGE_CASE_DOCUMENTS
        for position, token in enumerate([*encode(text), 1])
    )
    assert queries.pack_documents(docs_df.limit(0)).isEmpty()


def test_many_small_partitions_add_no_padding(spark):
    docs_df = make_documents_df(
        spark, [(n, prose(n, words=n)) for n in range(100)]
    ).repartition(40)
    [(num_sequences, num_tokens)] = count_values(
        queries.pack_documents(docs_df), "count(DISTINCT sequence_id)", "sum(length)"
    )
    assert num_sequences <= num_tokens / 2032 + 1


def test_drops_examples_without_token_ids(spark):
    rows = [(1, None), (2, b""), (3, pack_ids([7]))]
    examples_df = make_df(
        spark, {"example_id": pa.int64(), "ids": pa.binary()}, rows, clashing=True
    )
    assert (
        list(
            count_values(
                explode_segments(pack_examples(examples_df)), "example_id", "ids"
            )
        )
        == rows[2:]
    )


def test_packing_layout_query_covers_all_tokens_with_low_padding(spark, medium_dir):
    result_df = queries.packing_layout(spark, medium_dir)
    columns = "doc_id start length ids_crc32 doc_tokens sequence_id offset".split()
    assert format_schema(result_df) == ", ".join(f"{name} bigint" for name in columns)
    pieces = records(result_df)
    encode = make_encoder()
    ids_by_doc = {
        doc_id: [*encode(text), 1]
        for doc_id, text in stored(medium_dir, "documents", "doc_id", "text")
    }

    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids = ids_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            doc_offsets[piece["doc_id"]],
            len(token_ids),
        )
        doc_offsets[piece["doc_id"]] += piece["length"]
        assert piece["ids_crc32"] == crc32(
            pack_ids(token_ids[piece["start"] : doc_offsets[piece["doc_id"]]])
        )
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        max(sequence_lengths.values())
        <= 2048
        < 1.01 * sum(sequence_lengths.values()) / len(sequence_lengths)
    )


@pytest.mark.parametrize(
    "text",
    [
        "One, TWO.three?!' IT'S.'s a.-b 3.5",
        "End.<|endoftext|>Start",
        "End.<|ENDOFTEXT|>Start",
        "J\u030c, W\u030a. T\u0344!",
    ],
)
def test_case_and_punctuation_preprocessing_preserves_token_ids(text):
    encode = text_encoder(tokenizer_file(queries.WORD_TOKENIZER).read_bytes())
    assert encode(text.encode()) == pack_ids(make_encoder()(text))
