from __future__ import annotations

import pytest

from lastro.entities import RISK_EVENTS, TRANSACTIONS
from lastro.functions.risk import CRITICAL_AS_HIGH
from lastro.operators.checks import ChecksFailed
from lastro.operators.frames import with_columns
from lastro.plans import gold, quality, star
from lastro.plans.reports import run_stored_report
from lastro.plans.silver_load import load_silver
from lastro.queries import gold as queries
from lastro.queries.silver import FIRST_LOAD, build_silver_warehouse
from tests.feeds import make_layers, make_row
from tests.support import records, values

DESCENDING_SORT_COLUMNS = {
    "channel_share": "quantidade_transacoes",
    "volume_by_type": "valor_total_transacionado",
    "approval_rate": "percentual_aprovacao",
    "high_risk_transactions": "possui_estorno",
    "refund_reasons": "valor_total_estornado",
    "top_clients": "valor_total_transacionado",
    "segments": "quantidade_clientes",
    "inactive_clients": "saldo_total",
}


@pytest.fixture(scope="module")
def built(spark, awkward_dir):
    warehouse = build_silver_warehouse(spark, awkward_dir)
    gold.build_gold(warehouse)
    return warehouse


def test_risk_levels_are_sorted_by_descending_severity(built):
    levels = [
        row["nivel_risco"]
        for row in records(run_stored_report(built, "risk_vs_refund"))
    ]
    assert levels == ["ALTO", "MEDIO", "BAIXO", "SEM_RISCO"]


def test_critical_events_count_as_high_risk_only_when_configured(spark):
    critical_event = make_row(RISK_EVENTS, nivel_risco="CRITICO")
    events_df = make_layers(spark, {RISK_EVENTS: [critical_event]}).latest(RISK_EVENTS)
    assert values(star.aggregate_risk_events(events_df), "nivel_risco") == [
        ("SEM_RISCO",)
    ]
    assert values(
        star.aggregate_risk_events(events_df, CRITICAL_AS_HIGH), "nivel_risco"
    ) == [("ALTO",)]


def test_quality_gate_allows_warnings_and_raises_on_failed_checks(spark, warehouse):
    purchase = make_row(TRANSACTIONS, estabelecimento_id="EST_1")
    load_silver(warehouse, make_layers(spark, {TRANSACTIONS: [purchase]}).deliveries)
    gold.build_gold(warehouse)
    valid_tables = {name: warehouse.gold(name).read() for name in gold.CONTROL_TOTALS}

    warehouse.gold(gold.CLIENT_DIM).replace(valid_tables[gold.CLIENT_DIM].limit(0))
    status_counts_df = quality.checks_per_status(quality.check_gold(warehouse))
    assert values(status_counts_df) == [("PASS", 32), ("WARNING", 1)]
    quality.enforce_gold_quality(warehouse)

    for name, df in valid_tables.items():
        nulls_df = with_columns(
            df, **{c: f"CAST(NULL AS {dtype})" for c, dtype in df.dtypes}
        )
        invalid_exprs = {c: f"'{name}'" for c, dtype in df.dtypes if dtype == "string"}
        invalid_exprs |= {
            c: f"CAST(-1 AS {dtype})"
            for c, dtype in df.dtypes
            if c.startswith(("perc", "valor"))
        }
        warehouse.gold(name).replace(
            df.union(df).union(nulls_df).union(with_columns(df, **invalid_exprs))
        )
    status_counts_df = quality.checks_per_status(quality.check_gold(warehouse))
    assert values(status_counts_df) == [("FAIL", 30), ("WARNING", 3)]
    with pytest.raises(ChecksFailed, match="reconciliacao_silver_gold"):
        quality.enforce_gold_quality(warehouse)
