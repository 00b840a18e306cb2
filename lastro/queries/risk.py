"""Features and graph queries for risk analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lastro.analytics import networks, timelines
from lastro.analytics.critical_risk import reclassify_critical
from lastro.entities import RISK_EVENTS
from lastro.plans.layers import Layers
from lastro.sources.feeds import Feeds


def critical_risk_reclassification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients whose risk indicators are understated because critical events are not ranked.

    Use this to preview the effect of ``--rank-critical`` before enabling it.
    """
    layers = Layers.of(spark, data_dir)
    fact_df = layers.transactions(risk=True, refunds=True, owner=True)
    return reclassify_critical(fact_df, layers.latest(RISK_EVENTS))


def transaction_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its account's activity over the preceding 24 hours.

    The window includes only strictly earlier transactions, so later ones never change a row.
    """
    return timelines.velocity_features(Layers.of(spark, data_dir).transactions())


def client_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the client ids in ``clientes_ext`` into one cluster per person.

    Clusters are connected components of ids that share a tax id, phone number or email address.
    """
    return networks.identity_clusters(Feeds(spark, data_dir).table("clientes_ext"))


def device_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared-device hops from each account to the nearest one with a blocked transaction.

    Each row also identifies that account. Accounts with no path to one are excluded.
    """
    feeds = Feeds(spark, data_dir)
    return networks.device_exposure(
        feeds.table("transacoes_ext"), feeds.table("eventos_risco_ext")
    )


def merchant_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk between accounts and merchants to measure indirect exposure.

    A low-risk account scores higher if it shares merchants with high-risk accounts.
    """
    return networks.propagate_risk(
        Layers.of(spark, data_dir).transactions(risk=True, refunds=True)
    )
