"""Evaluate models on held-out data."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from lastro.analytics import anomalies, models
from lastro.entities import ACCOUNTS, TRANSACTIONS
from lastro.operators.frames import with_columns
from lastro.plans.layers import Layers
from lastro.queries import learning
from lastro.runtime.scratch import materialize
from tests.feeds import make_layers, make_row
from tests.support import at, records, values

JUNE = date(2026, 6, 1)


@pytest.fixture(scope="module")
def features(spark, medium_dir):
    return materialize(Layers.of(spark, medium_dir).spending_features())


def test_refund_labels_of_scored_rows_do_not_leak_into_scores(
    spark, awkward_dir, tmp_path
):
    fact_df = materialize(
        Layers.of(spark, awkward_dir).transactions(risk=True, refunds=True)
    )
    holdout_filter = "data_transacao >= DATE '2026-06-01'"
    flipped_df = with_columns(
        fact_df, possui_estorno=f"possui_estorno <> ({holdout_filter})"
    )
    scored_dfs = [
        models.refund_propensity(fact_df, JUNE, str(tmp_path / "true")),
        models.refund_propensity(flipped_df, JUNE, str(tmp_path / "flipped")),
        models.score_refunds(
            PipelineModel.load(str(tmp_path / "true")), fact_df.filter(holdout_filter)
        ),
    ]
    baseline, *variants = (
        dict(values(df, "transacao_id", "probabilidade")) for df in scored_dfs
    )
    assert all(0 <= score <= 1 for score in baseline.values())
    assert all(variant == pytest.approx(baseline) for variant in variants)


def test_segment_classifier_beats_baseline(spark, medium_dir, features):
    predictions = learning.learn_missing_segments(spark, medium_dir)
    [(holdout_count, accuracy, baseline_accuracy)] = values(
        models.held_out_accuracy(predictions)
    )
    assert holdout_count > 50
    assert accuracy >= baseline_accuracy + 0.08

    relabel_expr = "if(cliente_sk < '4' AND segmento_cliente = 'VAREJO', 'EMPRESARIAL', segmento_cliente)"
    relabeled_predictions = models.predict_segments(
        with_columns(features, segmento_cliente=relabel_expr)
    )
    columns = ("cliente_id", "conjunto", "segmento_previsto")
    assert values(relabeled_predictions, *columns) == values(predictions, *columns)


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_few_distinct_points_get_one_cluster_each(spark, distinct):
    balance_expr = f"pow(least(id, {distinct - 1}), 3)"
    clients = spark.range(2000).selectExpr(
        "id AS cliente_id", f"{balance_expr} AS saldo_total"
    )
    clients = with_columns(
        clients, limite_cartao_total="0D", quantidade_transacoes="1", ticket_medio="1D"
    )
    assignments = models.assign_clusters(models.train_client_clusters(clients), clients)
    assert {cluster for _, cluster in values(assignments)} == set(range(distinct))


@pytest.mark.parametrize(
    "query",
    [
        learning.learn_refund_propensity,
        learning.learn_missing_segments,
        learning.learn_client_clusters,
        learning.learn_transaction_anomalies,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_anomaly_scores_are_relative_to_account_profile(spark, warehouse):
    low_spend = {
        "valor": "20",
        "data_transacao": "2026-03-01 12:00:00",
        "canal_transacao": "APP",
    }
    high_spend = {
        "valor": "9000",
        "data_transacao": "2026-03-01 03:00:00",
        "canal_transacao": "ATM",
    }
    low_spend["estabelecimento_id"], high_spend["estabelecimento_id"] = (
        "bakery",
        "jeweller",
    )
    rows = [
        make_row(TRANSACTIONS, transacao_id=f"m{n}", **low_spend) for n in range(60)
    ]
    rows += [
        make_row(TRANSACTIONS, transacao_id=f"g{n}", conta_id="CTA_2", **high_spend)
        for n in range(60)
    ]
    rows += [
        make_row(TRANSACTIONS, transacao_id=c, **{**low_spend, c: value})
        for c, value in high_spend.items()
    ]
    accounts = [make_row(ACCOUNTS), make_row(ACCOUNTS, conta_id="CTA_2")]
    transactions = materialize(
        make_layers(spark, {TRANSACTIONS: rows, ACCOUNTS: accounts}).transactions()
    )

    profiles = anomalies.build_behavior_profiles(transactions).store(warehouse)
    scored_df = anomalies.score_anomalies(transactions, profiles, learned_from=True)
    top_anomalies = scored_df.orderBy("score_anomalia", ascending=False).limit(4)
    assert values(top_anomalies, "transacao_id", "motivo_principal") == [
        ("canal_transacao", "CANAL"),
        ("data_transacao", "HORARIO"),
        ("estabelecimento_id", "ESTABELECIMENTO"),
        ("valor", "VALOR"),
    ]

    unseen_ids = {"conta_id": "'new'", "estabelecimento_id": "'new'"}
    unseen_df = materialize(with_columns(transactions.limit(1), **unseen_ids))
    [scored_row] = records(
        anomalies.score_anomalies(unseen_df, profiles, learned_from=False)
    )
    assert scored_row["motivo_principal"] == "ESTABELECIMENTO"
