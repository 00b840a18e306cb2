"""Model training and scoring on the feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lastro.analytics import anomalies, models
from lastro.plans.layers import Layers
from lastro.runtime.scratch import materialize
from lastro.sources.warehouse import Warehouse

SCORED_FROM = date(2026, 6, 1)


def learn_refund_propensity(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    scored_from: date = SCORED_FROM,
) -> DataFrame:
    """Train on transactions before ``scored_from`` and predict refund probability for the rest."""
    enriched_df = Layers.of(spark, data_dir).transactions(risk=True, refunds=True)
    fact_df = materialize(
        enriched_df.select(
            "transacao_id", *models.REFUND_INPUT_COLUMNS, "possui_estorno"
        )
    )
    model_path = Warehouse(spark, storage).new_model_path("refund_propensity")
    scored_df = models.refund_propensity(fact_df, scored_from, model_path)
    return scored_df.select("transacao_id", "possui_estorno", "probabilidade")


def learn_missing_segments(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Predict missing client segments and write the holdout accuracy to the audit area."""
    features_df = materialize(Layers.of(spark, data_dir).spending_features())
    predictions_df = models.predict_segments(features_df)
    Warehouse(spark, storage).report(
        "segment_accuracy", models.held_out_accuracy(predictions_df)
    )
    return predictions_df


def learn_client_clusters(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Group active clients into five behavioral clusters and save the model to score new clients.

    The features are balance, card limit, transaction count and ticket size.
    """
    features_df = Layers.of(spark, data_dir).spending_features()
    active_clients_df = materialize(features_df.filter("quantidade_transacoes > 0"))
    model = models.train_client_clusters(active_clients_df)
    model.save(Warehouse(spark, storage).new_model_path("client_clusters"))
    return models.assign_clusters(model, active_clients_df)


def learn_transaction_anomalies(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Score each transaction against its account's behavior profile and report what deviates."""
    input_df = (
        Layers.of(spark, data_dir).transactions().select(*anomalies.INPUT_COLUMNS)
    )
    transactions_df = materialize(input_df, compact=True)
    profiles = anomalies.build_behavior_profiles(transactions_df).store(
        Warehouse(spark, storage)
    )
    return anomalies.score_anomalies(transactions_df, profiles, learned_from=True)
