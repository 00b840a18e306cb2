from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lastro.llm import queries
from lastro.llm.byte_bpe import Vocabulary, decode_ids, encode_documents
from lastro.llm.pretokens import (
    SPLIT_PATTERN,
    merge_chunk_pretokens,
    stable_pretoken_lengths,
)
from lastro.llm.tokens import pack_ids, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    count_values,
    make_documents_df,
    make_df,
    format_schema,
    stored,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(tokenizer_file(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def sequential(vocabulary):
    encoding = tiktoken.Encoding(
        "all",
        pat_str=SPLIT_PATTERN.pattern,
        mergeable_ranks=vocabulary.ranks(),
        special_tokens={},
    )
    return lambda text: pack_ids(encoding.encode_ordinary(text or ""))


@settings(max_examples=3000, deadline=None, database=None)
@given(st.text("'rels1 \n.é", max_size=60), st.integers(1, 12), st.integers(0, 12))
def test_chunked_pretokenization_matches_single_pass(text, chunk_length, overlap):
    chunks = [
        {
            "start": start,
            "lengths": stable_pretoken_lengths(
                text[start : start + chunk_length + overlap]
            ),
        }
        for start in range(0, len(text), chunk_length)
    ]
    assert merge_chunk_pretokens(text, chunks) == SPLIT_PATTERN.findall(text)


@pytest.mark.parametrize(("chunk_length", "overlap"), [(16_384, 128), (37, 5)])
def test_edge_case_documents_match_sequential_encoder_and_round_trip(
    spark, vocabulary, sequential, chunk_length, overlap
):
    texts = [
        *EDGE_CASE_DOCUMENTS,
        (9, "we'll  \n\n " * 30 + " " * 300 + "日本語" * 90 + "\x1c\x85 🙂"),
    ]
    docs_df = make_documents_df(spark, texts, clashing=True)
    result_df = decode_ids(
        encode_documents(docs_df, vocabulary, chunk_length, overlap), vocabulary
    )
    assert count_values(result_df) == Counter(
        (doc_id, sequential(t), (t or "").encode()) for doc_id, t in texts
    )


def test_unicode_character_classes_match_sequential_encoder(
    spark, vocabulary, sequential
):
    code_points = [
        code_point for code_point in range(0x34000) if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        (
            start,
            "".join(
                f"{chr(code_point)}'s "
                for code_point in code_points[start : start + 2000]
            ),
        )
        for start in range(0, len(code_points), 2000)
    ]
    actual = dict(
        count_values(
            encode_documents(make_documents_df(spark, texts), vocabulary)
        ).keys()
    )
    assert [
        doc_id for doc_id, text in texts if actual[doc_id] != sequential(text)
    ] == []


def test_decoding_concatenates_raw_bytes(spark, vocabulary):
    lead_id, continuation_id = (vocabulary.ranks()[byte] for byte in (b"\xc3", b"\xa9"))
    rows = enumerate(
        [
            pack_ids([lead_id]),
            pack_ids([lead_id, continuation_id]),
            pack_ids([10**9]),
            None,
        ]
    )
    decoded_df = decode_ids(
        make_df(spark, {"n": pa.int64(), "ids": pa.binary()}, rows), vocabulary
    )
    expected = [b"\xc3", "é".encode(), "�".encode(), b""]
    assert count_values(decoded_df, "n", "decoded") == Counter(enumerate(expected))


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert decode_ids(
        encode_documents(make_documents_df(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_token_round_trip_query_matches_sequential_encoder(
    spark, medium_dir, sequential
):
    def compute_summary(text: str) -> tuple:
        ids = sequential(text)
        return (
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256((text or "").encode()).hexdigest(),
        )

    result_df = queries.token_round_trip(spark, medium_dir)
    assert format_schema(result_df) == (
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
    texts = stored(medium_dir, "documents", "doc_id", "text")
    assert count_values(result_df) == Counter(
        (doc_id, *compute_summary(text)) for doc_id, text in texts
    )
