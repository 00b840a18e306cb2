"""Analytical reports computed directly from the feeds. Each reads only the feeds it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lastro.entities import REFUNDS, RISK_EVENTS
from lastro.plans import products, reports, star
from lastro.plans.layers import Layers


def report_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction totals, ticket size, and active client, account and merchant counts."""
    return reports.kpis(Layers.of(spark, data_dir).transactions(owner=True))


def report_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count, value and ticket size per month."""
    return reports.monthly_volume(
        star.with_calendar(Layers.of(spark, data_dir).transactions())
    )


def report_channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's volume and share of all transactions."""
    return reports.channel_share(Layers.of(spark, data_dir).transactions())


def report_volume_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count, value and ticket size per transaction type."""
    return reports.volume_by_type(Layers.of(spark, data_dir).transactions())


def report_approval_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approval rate per transaction type."""
    return reports.approval_rate(Layers.of(spark, data_dir).transactions())


def report_high_risk_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 high-risk transactions for review.

    Results are ordered by refund status (refunded first), then by amount descending.
    """
    layers = Layers.of(spark, data_dir)
    high_risk_events_df = layers.landing(RISK_EVENTS).filter("nivel_risco = 'ALTO'")
    fact_df = layers.transactions(
        risk=True, refunds=True, owner=True, named_by=high_risk_events_df
    )
    return reports.high_risk_transactions(fact_df, layers.client_dimension())


def report_refund_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and value of refunded transactions per refund reason.

    Each transaction is counted once, at the transaction amount, under its first refund's reason.
    """
    layers = Layers.of(spark, data_dir)
    fact_df = layers.transactions(refunds=True, named_by=layers.landing(REFUNDS))
    return reports.refund_reasons(fact_df)


def report_risk_vs_refund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refund rate per risk level."""
    return reports.risk_vs_refund(
        Layers.of(spark, data_dir).transactions(risk=True, refunds=True)
    )


def report_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 merchants by total transaction value."""
    return reports.top_merchants(
        star.build_merchant_dimension(Layers.of(spark, data_dir).transactions())
    )


def report_top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 clients by total transaction value."""
    layers = Layers.of(spark, data_dir)
    return reports.top_clients(layers.features(), layers.client_dimension())


def report_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client count and mean balance, credit, spending and ticket size per segment."""
    return reports.segments(Layers.of(spark, data_dir).spending_features())


def report_risk_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clients, transactions, risk events and refunds per risk class."""
    fact_df = Layers.of(spark, data_dir).transactions(
        risk=True, refunds=True, owner=True
    )
    return reports.risk_classes(products.risk_indicators(fact_df))


def report_inactive_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current clients with no transactions, highest balance first."""
    return reports.inactive_clients(Layers.of(spark, data_dir).spending_features())


def report_active_client_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of clients with at least one transaction."""
    return reports.active_client_features(Layers.of(spark, data_dir).features())
