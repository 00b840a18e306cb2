"""Compare sketch estimates with exact counts."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from lastro.analytics import sketches
from lastro.queries import estimates
from tests.support import (
    connect_duckdb,
    query_expected_rows,
    fetch_rows,
    records,
    values,
)


@pytest.fixture(params=["awkward_dir", "medium_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_monthly_reach_is_within_five_percent(spark, data_dir):
    rows_by_period = defaultdict(
        list, TOTAL=query_expected_rows(data_dir, "typed_transacoes")
    )
    for row in rows_by_period["TOTAL"]:
        rows_by_period[f"{row['data_transacao']:%Y-%m}"].append(row)
    results = records(estimates.approx_monthly_reach(spark, data_dir))
    assert sorted(result["periodo"] for result in results) == sorted(rows_by_period)
    for result in results:
        for metric, column in sketches.DISTINCT_COUNT_COLUMNS.items():
            exact_count = len(
                {row[column] for row in rows_by_period[result["periodo"]]} - {None}
            )
            assert result[metric] == pytest.approx(exact_count, rel=0.05)


def test_finds_all_heavy_hitters_and_excludes_infrequent_keys(spark, data_dir):
    rows = fetch_rows(
        connect_duckdb(data_dir),
        "SELECT conta_id, cartao_id, estabelecimento_id FROM transacoes",
    )
    exact_counts = Counter(
        pair for row in rows for pair in row.items() if pair[1] is not None
    )
    approx_counts = {
        row[:2]: row[2] for row in values(estimates.approx_heavy_keys(spark, data_dir))
    }
    assert {
        pair for pair, count in exact_counts.items() if count >= 0.01 * len(rows)
    } <= approx_counts.keys()
    for pair, estimate in approx_counts.items():
        assert exact_counts[pair] >= 0.005 * len(rows)
        assert abs(estimate - exact_counts[pair]) <= 0.005 * len(rows)


def test_finds_heavy_hitter_when_cardinality_far_exceeds_sketch_capacity(spark):
    df = spark.range(400_000, numPartitions=5).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 250 = 1 THEN 'light'"
        " ELSE string(id) END AS key"
    )
    [(_, key, estimate)] = values(sketches.find_heavy_hitters(df, ["key"]))
    assert key == "heavy"
    assert estimate == pytest.approx(4000, abs=1000)
