"""SCD Type 2 histories, audit trails and point-in-time queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.analytics import timelines
from lastro.entities import (
    ACCOUNTS,
    CARDS,
    CDC_ENTITIES,
    CLIENTS,
    OPERATION,
    TRANSACTIONS,
    Entity,
)
from lastro.functions.sql import literal
from lastro.operators import history
from lastro.operators.frames import sort_result, union_all
from lastro.operators.history import VALIDITY_COLUMNS
from lastro.plans.layers import Layers
from lastro.runtime.concurrency import map_concurrently
from lastro.runtime.scratch import materialize
from lastro.sources.feeds import Feeds

AUDITED_CLIENTS = ("CLI_000001", "CLI_000002", "CLI_000061")
MONTH_END_DATES = tuple(timelines.month_ends(2026, range(1, 7)))


def silver_clientes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 client history, versioned by event time."""
    return Layers.of(spark, data_dir).history(CLIENTS)


def silver_contas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 account history, versioned by event time."""
    return Layers.of(spark, data_dir).history(ACCOUNTS)


def silver_cartoes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 card history, versioned by event time."""
    return Layers.of(spark, data_dir).history(CARDS)


def history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count versions, keys, current rows and deleted keys in each of the three histories."""
    layers = Layers.of(spark, data_dir)

    def profile_entity(entity: Entity) -> DataFrame:
        profile_df = history.profile_history(layers.history(entity), entity.key)
        return profile_df.selectExpr(f"{literal(entity.subject)} AS entidade", "*")

    return union_all(map_concurrently(spark, CDC_ENTITIES, profile_entity))


def merge_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with multiple changes at the same timestamp.

    Id and start time are not unique for these, so the merge key also includes the record hash.
    """
    layers = Layers.of(spark, data_dir)

    def find_conflicts(entity: Entity) -> DataFrame:
        ties_df = history.find_timestamp_ties(
            layers.history(entity), entity.key, OPERATION
        )
        return ties_df.selectExpr(f"'silver_{entity.subject}' AS table_name", "*")

    conflicts_df = union_all(map_concurrently(spark, CDC_ENTITIES, find_conflicts))
    return sort_result(
        conflicts_df, F.desc("quantidade"), "table_name", "chave", "vigencia_inicio"
    )


def history_deleted_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client deletion and whether it is still the current version."""
    return history.get_deletions(silver_clientes(spark, data_dir), CLIENTS.key).select(
        "cliente_id", "nome", OPERATION, *VALIDITY_COLUMNS, "_batch_id"
    )


def history_client_lookup(
    spark: SparkSession, data_dir: str, client_ids: Sequence[str] = AUDITED_CLIENTS
) -> DataFrame:
    """Return the given clients' full history. Keys are independent, so filtering early is safe."""
    client_filter = F.col(CLIENTS.key).isin(list(client_ids))
    changes_df = Feeds(spark, data_dir).landing(CLIENTS).filter(client_filter)
    history_df = Layers(lambda _: changes_df).history(CLIENTS)
    return history_df.select(
        "cliente_id",
        "nome",
        "cidade",
        "status_cliente",
        "segmento_cliente",
        OPERATION,
        "data_atualizacao",
        *VALIDITY_COLUMNS,
        "_batch_id",
    ).orderBy("cliente_id", "versao_registro")


def history_by_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``clientes_ext`` history, breaking timestamp ties by sequence number."""
    clients_df = Feeds(spark, data_dir).table("clientes_ext")
    history_df = timelines.history_from_snapshot(clients_df, "cliente_id")
    return history_df.select(
        "cliente_id",
        "operacao",
        "email",
        "segmento",
        "status_cliente",
        *VALIDITY_COLUMNS,
    )


def client_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client audit trail: each attribute change with its time, old and new value."""
    return _get_attribute_changes(spark, data_dir, CLIENTS)


def account_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account audit trail: each attribute change with its time, old and new value."""
    return _get_attribute_changes(spark, data_dir, ACCOUNTS)


def card_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card audit trail: each attribute change with its time, old and new value."""
    return _get_attribute_changes(spark, data_dir, CARDS)


def month_end_balances(
    spark: SparkSession, data_dir: str, days: Sequence[date] = MONTH_END_DATES
) -> DataFrame:
    """Return the account portfolio as of each month end, including late-arriving changes.

    Each account uses its version in effect at the end of the day. Deleted accounts are excluded.
    """
    return timelines.balances_on(silver_contas(spark, data_dir), days)


def transactions_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trusted transaction to its account and client as of the transaction time.

    The fact table shows the current owner. Models and audits should use this view instead, to avoid
    leakage from later changes. Transactions before an account's first version are kept with nulls.
    """
    layers = Layers.of(spark, data_dir)
    return timelines.point_in_time(
        layers.trusted(TRANSACTIONS), layers.history(ACCOUNTS), layers.history(CLIENTS)
    )


def _get_attribute_changes(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    tracked_columns = [
        c for c in entity.columns if c not in (entity.key, entity.event_time, OPERATION)
    ]
    history_df = materialize(Layers.of(spark, data_dir).history(entity))
    return history.get_attribute_changes(
        history_df, entity.key, tracked_columns, ["vigencia_inicio", OPERATION]
    )
