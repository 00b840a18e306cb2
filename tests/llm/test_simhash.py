from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from lastro.llm import queries
from lastro.llm.hamming import find_similar_pairs, dense_connected_components
from lastro.llm.simhash import drop_near_duplicates, group_near_duplicates, simhash
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_other_columns_untouched,
    count_values,
    make_documents_df,
    make_df,
    prose,
    format_schema,
    stored,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def find_pairs_within_distance(fingerprints, max_distance: int) -> set[tuple[int, int]]:
    pairs = combinations(sorted(fingerprints, reverse=True), 2)
    return {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance}


def reference_simhash_groups(rows) -> list[tuple]:
    doc_hashes = [(id, reference_simhash(text)) for id, text in rows]
    unique_hashes = {value for _, value in doc_hashes}
    components = find_connected_components(
        unique_hashes, find_pairs_within_distance(unique_hashes, 2)
    )
    return [
        (
            id,
            doc_hash,
            min(
                (
                    i
                    for i, v in doc_hashes
                    if v in components[doc_hash] and i is not None
                ),
                default=None,
            ),
        )
        for id, doc_hash in doc_hashes
    ]


@pytest.fixture(scope="module")
def fingerprints() -> set[int]:
    """Generate fingerprints by random bit flips, so some are close and many share a segment."""
    rng = random.Random(1)
    hashes = [rng.getrandbits(64) for _ in range(8)]
    while len(hashes) < 700:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        hashes.append(rng.choice(hashes[: rng.choice((1, 700))]) ^ flip_mask)
    return {value - 2**63 for value in hashes}


@pytest.mark.parametrize(
    ("distance", "crowded_from"),
    [(0, None), (1, None), (2, None), (2, 3), (2, 1), (3, None), (6, None)],
)
def test_finds_all_pairs_within_hamming_distance(
    spark, fingerprints, distance, crowded_from
):
    df = make_df(spark, {"fingerprint": pa.int64()}, zip(fingerprints))
    pairs_df = find_similar_pairs(df, distance, crowded_from)
    assert set(count_values(pairs_df)) == find_pairs_within_distance(
        fingerprints, distance
    )


def test_connected_components_are_merged_across_tasks(spark, fingerprints):
    edges = find_pairs_within_distance(fingerprints, 2)
    edges_df = make_df(spark, {"node": pa.int64(), "neighbour": pa.int64()}, edges)
    roots = {
        node: min(component)
        for node, component in find_connected_components(fingerprints, edges).items()
    }
    expected = Counter((node, root) for node, root in roots.items() if node != root)
    assert (
        count_values(dense_connected_components(edges_df, links_per_task=300))
        == expected
    )


def test_simhash_matches_reference():
    for text in (
        *(text for _, text in EDGE_CASE_DOCUMENTS),
        "One",
        "a b a b a b",
        "a\x0bb\x1cc\xa0d É",
    ):
        assert simhash((text or "").encode()) % 2**64 == reference_simhash(text)


def test_handles_edge_case_rows(spark):
    documents = [
        *EDGE_CASE_DOCUMENTS,
        (11, prose(9, 3000)),
        (10, prose(9, 3000) + " more"),
    ]
    df = make_documents_df(spark, documents, clashing=True)
    expected = reference_simhash_groups(documents)
    actual = count_values(group_near_duplicates(df)).elements()
    assert Counter(
        (id, value % 2**64, root) for id, value, root in actual
    ) == Counter(expected)

    deduplicated_df = drop_near_duplicates(df)
    assert count_values(deduplicated_df, "doc_id") == Counter(
        zip([1, 4, 4, None, -5, 6, 7, 2**62, 10])
    )
    assert deduplicated_df.columns == df.columns
    assert_other_columns_untouched(deduplicated_df)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_simhash_groups_query_matches_reference(spark, small_dir):
    result_df = queries.simhash_groups(spark, small_dir)
    assert (
        format_schema(result_df)
        == "doc_id bigint, fingerprint string, component_id bigint"
    )
    expected = reference_simhash_groups(
        stored(small_dir, "documents", "doc_id", "text")
    )
    assert count_values(result_df) == Counter(
        (id, f"{value:016x}", root) for id, value, root in expected
    )
