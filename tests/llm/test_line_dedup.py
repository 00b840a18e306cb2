from __future__ import annotations

import math
import random
from collections import Counter
from itertools import compress

import pytest

from lastro.llm import queries
from lastro.llm.line_dedup import dedup_batch, dedup_lines
from lastro.llm.line_runs import LineRunStore
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_other_columns_untouched,
    count_sql_rows,
    count_values,
    make_documents_df,
    format_schema,
)

RESULT_COLUMNS = ("doc_id", "text", "lines.n_lines", "lines.n_dropped")


def reference_line_dedup(rows) -> Counter:
    first_doc_ids, results = {}, Counter()
    for doc_id, text in sorted(
        rows, key=lambda row: math.inf if row[0] is None else row[0]
    ):
        lines = (text or "").split("\n")
        keys = [line.encode().strip().lower().decode() for line in lines]
        keep_mask = (
            len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
            for key in keys
        )
        kept_lines = list(compress(lines, keep_mask))
        results[
            doc_id,
            text and "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        ] += 1
    return results


def generate_documents(count: int) -> list[tuple[int, str]]:
    rng = random.Random(1)
    lines = [f"this is line {n}" for n in range(count)] + ["the line on every page"] * (
        count // 2
    )
    lines += [
        "",
        "éééééééé9",
        "éééééééé10",
        "ÉÉÉÉÉÉÉÉ10",
        " THE Line on every page\t\r",
        "\x0b",
    ]
    return [
        (n, "\n".join(rng.choices(lines, k=rng.randint(1, 8)))) for n in range(count)
    ]


@pytest.mark.parametrize("batches", [1, 5])
def test_result_is_independent_of_batch_count(spark, batches):
    rows = generate_documents(300)
    assert count_values(
        dedup_lines(make_documents_df(spark, rows), batches), *RESULT_COLUMNS
    ) == reference_line_dedup(rows)


def test_deduplicates_edge_case_documents(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS, clashing=True)
    deduped_df = dedup_lines(docs_df, batches=2)
    assert count_values(deduped_df, *RESULT_COLUMNS) == reference_line_dedup(
        EDGE_CASE_DOCUMENTS
    )
    assert deduped_df.columns == [*docs_df.columns, "lines"]
    assert_other_columns_untouched(deduped_df)
    assert dedup_lines(docs_df.limit(0)).isEmpty()


def test_run_store_persists_compacts_and_supports_reruns(spark, tmp_path):
    def open_store() -> LineRunStore:
        return LineRunStore(spark, str(tmp_path / "line runs"), fanout=2, buckets=3)

    def process_batch(batch: int) -> Counter:
        batch_df = make_documents_df(spark, rows[20 * batch : 20 * batch + 20])
        return count_values(dedup_batch(batch_df, open_store(), batch), *RESULT_COLUMNS)

    rows = generate_documents(100)
    results = [process_batch(batch) for batch in range(5)]
    assert sum(results, Counter()) == reference_line_dedup(rows)
    assert process_batch(3) == results[3]
    assert [run.path[-17:] for run in open_store().runs_before(5)] == [
        "00000000-00000003",
        "00000004-00000004",
    ]
    with pytest.raises(ValueError, match="batch 5"):
        process_batch(6)
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]


def test_sort_merge_joins_do_not_shuffle_or_sort_stored_runs(spark, tmp_path):
    store = LineRunStore(spark, str(tmp_path))
    hashes_df = spark.range(300).selectExpr(
        "id AS hash_high", "-id AS hash_low", "id AS owner"
    )
    for batch in range(2):
        store.add(batch, hashes_df.filter(f"owner < {100 * (batch + 1)}"))
    with store.unseen(2, hashes_df) as unseen_df:
        assert len(unseen_df.collect()) == 100
        plan = (
            unseen_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("== Initial")[0]
        )
    assert [
        plan.count(operator) for operator in ("SortMergeJoin", "Exchange", "Sort [")
    ] == [2, 1, 1]


def test_deduplicated_lines_query_matches_reference_sql(spark, medium_dir):
    result_df = queries.deduplicated_lines(spark, medium_dir)
    assert (
        format_schema(result_df)
        == "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string"
    )
    assert count_values(result_df) == count_sql_rows(
        medium_dir, "documents", queries.DEDUPLICATED_LINES_SQL
    )
