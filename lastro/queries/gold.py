"""The Gold layer: the star schema, the data products, and the quality gate."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lastro.entities import REFUNDS, RISK_EVENTS
from lastro.plans import gold, quality, star
from lastro.plans.layers import Layers
from lastro.queries.silver import FIRST_LOAD, build_silver_warehouse
from lastro.runtime.concurrency import run_concurrently
from lastro.runtime.scratch import materialize
from lastro.sources.warehouse import Warehouse


def gold_dim_cliente(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current, non-deleted clients with stable surrogate keys."""
    return Layers.of(spark, data_dir).client_dimension()


def gold_dim_conta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current, non-deleted accounts, each linked to its client."""
    return Layers.of(spark, data_dir).account_dimension()


def gold_dim_cartao(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current, non-deleted cards, each linked to its account and client."""
    return Layers.of(spark, data_dir).card_dimension()


def gold_dim_estabelecimento(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant with its first and last activity and its totals."""
    return star.build_merchant_dimension(Layers.of(spark, data_dir).transactions())


def risk_by_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate risk events per transaction: count, latest event and highest risk level."""
    return star.aggregate_risk_events(Layers.of(spark, data_dir).trusted(RISK_EVENTS))


def refunds_by_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate refunds per transaction: count, latest refund and first reason."""
    return star.aggregate_refunds(Layers.of(spark, data_dir).trusted(REFUNDS))


def gold_fato_transacao(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trusted transaction, with dimension keys, calendar, risk and refunds.

    The client is the account's current owner. Transactions that reference deleted dimension
    members are kept with null foreign keys.
    """
    return Layers.of(spark, data_dir).fact()


def gold_cliente_mes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, ticket size, approval, refund and high-risk metrics per client and month."""
    return Layers.of(spark, data_dir).client_months()


def gold_indicadores_risco(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's transaction counts by risk level, refunds and risk class.

    A client is ALTO with three high-risk transactions or one that was refunded, MEDIO with one
    high-risk or two medium-risk ones, and otherwise BAIXO.
    """
    return Layers.of(spark, data_dir).risk_indicators()


def gold_features_cliente(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdings, spending, refund and risk class features for each current client.

    Numeric features default to zero for clients without accounts or transactions, so none is null.
    """
    return Layers.of(spark, data_dir).features()


def gold_build(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Load Silver, build the eight Gold tables from it, and return their control totals."""
    return gold.compute_control_totals(_build_gold_warehouse(spark, data_dir, storage))


def gold_table_profile(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Build Gold and return row and column counts per table."""
    return (
        _build_gold_warehouse(spark, data_dir, storage).audit(gold.TABLE_PROFILE).read()
    )


def gold_reconciliation(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Build Gold and reconcile distinct transactions between Silver and the stored fact table."""
    return (
        _build_gold_warehouse(spark, data_dir, storage)
        .audit(gold.RECONCILIATION)
        .read()
    )


def gold_quality_gate(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Build Gold, run the 33 quality checks, and return the stored results even if some fail."""
    return quality.check_gold(_build_gold_warehouse(spark, data_dir, storage)).drop(
        quality.CHECKED_AT
    )


def quality_checks_per_status(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Count the Gold quality checks by status: fail, warn or pass."""
    return quality.checks_per_status(gold_quality_gate(spark, data_dir, storage))


def quality_exceptions(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Return the Gold quality checks that did not pass, failures first."""
    return quality.exceptions(gold_quality_gate(spark, data_dir, storage))


def client_month_refresh(
    spark: SparkSession,
    data_dir: str,
    first_load: date = FIRST_LOAD,
    storage: str | None = None,
) -> DataFrame:
    """Write the client-month table as of ``first_load``, refresh it, and return the restatements.

    The result shows downstream consumers which closed months have changed. If the table already
    exists in ``storage``, it is used as the baseline instead of the initial load.
    """
    warehouse = Warehouse(spark, storage)

    def build_client_months(as_of: date | None) -> DataFrame:
        return Layers.of(spark, data_dir, as_of).client_months()

    def write_initial_load() -> None:
        if not warehouse.gold(gold.CLIENT_MONTHS).exists:
            gold.write_gold_table(
                warehouse, gold.CLIENT_MONTHS, build_client_months(first_load)
            )

    _, current_df = run_concurrently(
        spark, write_initial_load, lambda: materialize(build_client_months(None))
    )
    return gold.refresh_client_months(warehouse, current_df)


def _build_gold_warehouse(
    spark: SparkSession, data_dir: str, storage: str | None
) -> Warehouse:
    warehouse = build_silver_warehouse(spark, data_dir, storage)
    gold.build_gold(warehouse)
    return warehouse
