from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from lastro.runtime.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_other_columns_untouched,
    count_values,
    make_documents_df,
    prose,
    stored,
)


def run_all_stages(spark, docs_df, data_dir: str) -> list:
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    return results[1:]


def test_every_stage_applies_its_transformation(spark, medium_dir):
    # The low-quality text and the secret token are synthetic.
    footer, long_text = prose(1, 20), prose(2, 400)
    texts = {
        1: f"{prose(3)}\n{footer}",
        2: prose(4).upper().replace(" ", "!! "),
        3: f"{prose(5)}\n{footer}",
        4: long_text,
        5: long_text.replace(" ", "  ", 1),
        6: f"{prose(6)} token=made-up-for-the-test {prose(7)}",
    }
    docs_df = make_documents_df(spark, texts.items()).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    *stage_dfs, packed_df = run_all_stages(spark, docs_df, medium_dir)
    assert [
        sorted(dict(count_values(df, "doc_id", "text").keys())) for df in stage_dfs[:3]
    ] == [
        [1, 3, 4, 5, 6],
        [1, 3, 4, 5, 6],
        [1, 3, 4, 6],
    ]
    expected = {
        1: texts[1],
        3: prose(5),
        4: long_text,
        6: f"{prose(6)} [REDACTED] {prose(7)}",
    }
    assert count_values(stage_dfs[-1]) == Counter(
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    )
    assert set(count_values(packed_df, "doc_id")) == set(zip(expected))


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_all_stages_handle_edge_cases_and_empty_input(spark, small_dir, rows):
    *stage_dfs, packed_df = run_all_stages(
        spark, make_documents_df(spark, rows, clashing=True), small_dir
    )
    assert set(count_values(packed_df, "doc_id")) == set(
        count_values(stage_dfs[-1], "doc_id")
    )
    if rows:
        assert_other_columns_untouched(stage_dfs[-1])
        assert set(count_values(stage_dfs[-1], "doc_id", "text").values()) == {1}


def test_pipeline_deduplicates_and_filters_low_quality_documents(spark, medium_dir):
    packed_ids = {
        doc_id
        for (doc_id,) in count_values(corpus_pipeline.run(spark, medium_dir), "doc_id")
    }
    texts = dict(stored(medium_dir, "documents", "doc_id", "text"))
    canonical_ids = set(
        {texts[doc_id]: doc_id for doc_id in sorted(texts, reverse=True)}.values()
    )
    labels = stored(medium_dir, "labels", "doc_id", "quality")
    good_ids, bad_ids = (
        {doc_id for doc_id, quality in labels if quality == label} & canonical_ids
        for label in (1, 0)
    )
    assert len(packed_ids & good_ids) > 0.95 * len(good_ids)
    assert len(packed_ids & bad_ids) < 0.05 * len(bad_ids)
    emptied_ids = {
        doc_id
        for doc_id in texts.keys() - canonical_ids
        if min(map(len, texts[doc_id].split("\n"))) >= 10
    }
    assert (
        len(packed_ids & emptied_ids) <= 1 < len(emptied_ids)
    ), "copies that lose all lines are one group"
