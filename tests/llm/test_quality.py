"""The low-quality text in this file is synthetic and deliberately corrupted."""

from __future__ import annotations

from itertools import product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lastro.llm import queries
from lastro.llm.chain_model import forward_backward
from lastro.llm.quality import filter_by_quality, score_quality, train_quality_model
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
from tests.support import records


def junk(seed: int, lines: int = 1) -> str:
    return prose(seed, lines=lines).upper().replace(" ", "!! ")


def labels(spark, rows):
    return make_df(
        spark, {"doc_id": pa.int64(), "quality": pa.int32()}, rows, clashing=True
    )


@pytest.fixture(scope="module")
def model(spark):
    documents = [(n, (junk, prose)[n % 2](n, lines=1 + n % 5)) for n in range(100, 300)]
    label_rows = [(n, n % 2) for n, _ in documents] + [
        (None, 1),
        (100, None),
        (100, 1),
        (101, 7),
        (6, 1),
    ]
    df = make_documents_df(spark, documents + EDGE_CASE_DOCUMENTS, clashing=True)
    return train_quality_model(df, labels(spark, label_rows))


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    transitions = rng.normal(size=(2, 2))
    sequences = [rng.normal(0, 3, n) for n in (7, 1, 4, 2)]
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0
    for emissions in sequences:
        paths = np.array(list(product((0, 1), repeat=len(emissions))))
        weights = np.exp(
            paths @ emissions + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        log_partition += np.log(weights.sum())
        marginals += list(weights @ paths / weights.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            weights[:, None] / weights.sum(),
        )
    is_start = np.concatenate([np.arange(len(sequence)) == 0 for sequence in sequences])
    result = forward_backward(np.concatenate(sequences), transitions, is_start)
    for actual, expected in zip(result, (marginals, transition_counts, log_partition)):
        assert actual == pytest.approx(expected)


def test_forward_backward_is_stable_on_long_sequence_with_extreme_emissions():
    emissions = np.tile([900.0, -900.0], 50_000)
    marginals, _, _ = forward_backward(
        emissions, 5 * np.eye(2), np.arange(len(emissions)) == 0
    )
    assert np.allclose(marginals, emissions > 0)


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [prose(1), prose(2, words=200), junk(3), junk(4), prose(5)]
    [row] = records(
        score_quality(make_documents_df(spark, [(1, "\n".join(lines))]), model)
    )
    line_scores = row["quality"]["lines"]
    assert [score > 0.5 for score in line_scores] == [True, True, False, False, True]
    weights = [len(line) + 1 for line in lines]
    assert row["quality"]["score"] == pytest.approx(
        np.average(line_scores, weights=weights)
    )


def test_line_scores_are_consistent_across_long_document(spark, model):
    text = "\n".join([prose(1, words=3), prose(2, words=2).upper(), ""] * 15_000)
    [row] = records(score_quality(make_documents_df(spark, [(1, text)]), model))
    line_scores = np.reshape(row["quality"]["lines"], (-1, 3))[1000:-1000]
    assert np.allclose(line_scores, line_scores[0], rtol=1e-4, atol=0)


def test_handles_edge_case_rows(spark, model):
    df = make_documents_df(spark, [*EDGE_CASE_DOCUMENTS, (9, junk(9))], clashing=True)
    scores = count_values(
        score_quality(df, model), "coalesce(text, '')", "quality.score"
    )
    assert scores.total() == len(EDGE_CASE_DOCUMENTS) + 1
    assert all(0 <= score <= 1 for _, score in scores)
    assert len({(text, round(score, 9)) for text, score in scores}) == len(
        dict(scores.keys())
    )

    filtered_df = filter_by_quality(df, model)
    assert filtered_df.columns == df.columns
    assert_other_columns_untouched(filtered_df)
    assert [count_values(filtered_df, "doc_id")[id,] for id in (4, 6, 9)] == [3, 1, 0]
    assert filter_by_quality(df.limit(0), model).isEmpty()


def test_model_trained_without_labels_gives_neutral_scores(spark):
    df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    neutral_model = train_quality_model(df, labels(spark, []))
    assert set(count_values(score_quality(df, neutral_model), "quality.score")) == {
        (0.5,)
    }


def test_quality_scores_query_is_accurate_on_held_out_documents(spark, medium_dir):
    result_df = queries.quality_scores(spark, medium_dir)
    assert (
        format_schema(result_df)
        == "doc_id bigint, held_out boolean, score double, predicted int"
    )
    rows = records(result_df)
    true_labels = dict(stored(medium_dir, "labels", "doc_id", "quality"))
    assert len(rows) == len(stored(medium_dir, "documents", "doc_id"))
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row["held_out"] and row["doc_id"] in true_labels]
    for label in (0, 1):
        correct = [
            row["predicted"] == label
            for row in held_out
            if true_labels[row["doc_id"]] == label
        ]
        assert np.mean(correct) > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    flipped_labels = [
        {"doc_id": id, "quality": quality ^ (crc32(b"%d" % id) % 3 == 1)}
        for id, quality in stored(small_dir, "labels", "doc_id", "quality")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{small_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    baseline, retrained = (
        queries.quality_model(spark, str(path)) for path in (small_dir, tmp_path)
    )
    assert baseline.weights == pytest.approx(retrained.weights)
