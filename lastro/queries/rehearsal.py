"""Synthetic batches and samples derived from the feeds, for testing loads.

Each batch is published to the drop folder ``destination``, overwriting the previous run's batch.
"""

from __future__ import annotations

from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lastro.entities import (
    ACCOUNTS,
    CARDS,
    CHILD_EVENTS,
    CLIENTS,
    REFUNDS,
    RISK_EVENTS,
    TRANSACTIONS,
    Entity,
)
from lastro.operators.frames import union_all
from lastro.plans import activity, rehearsal
from lastro.plans.layers import Layers
from lastro.plans.rehearsal import SEED
from lastro.queries.silver import to_common_event_schema
from lastro.runtime.concurrency import map_concurrently
from lastro.runtime.scratch import materialize
from lastro.sources.drop_folder import DropFolder

CHANGE_DAY = date(2026, 7, 21)
FAULT_INGESTION_TIME = datetime(2026, 7, 22, 8)
LATE_EVENT_TIME = datetime(2026, 6, 1, 10)


def derive_change_batch(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish and return a CDC batch of new, updated and closed accounts.

    The batch is a fixed fraction of the current accounts, to test merges at a realistic scale.
    """
    return _publish_and_return(
        _generate_changes(spark, data_dir, ACCOUNTS), ACCOUNTS, destination
    )


def derive_client_change_batch(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish and return a CDC batch of new, relocated and deleted clients."""
    return _publish_and_return(
        _generate_changes(spark, data_dir, CLIENTS), CLIENTS, destination
    )


def derive_card_change_batch(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish and return a CDC batch of new cards, limit increases and cancellations."""
    return _publish_and_return(
        _generate_changes(spark, data_dir, CARDS), CARDS, destination
    )


def derive_opening_batch(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish and return new accounts assigned to clients created on the same day."""
    accounts_df, clients_df = map_concurrently(
        spark, (ACCOUNTS, CLIENTS), partial(_generate_changes, spark, data_dir)
    )
    batch_df = activity.assign_accounts_to_new_clients(accounts_df, clients_df, SEED)
    return _publish_and_return(batch_df, ACCOUNTS, destination)


def derive_transaction_batch(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish and return one day of new transactions for every current, non-deleted account."""
    layers = Layers.of(spark, data_dir)
    accounts_df = layers.live(ACCOUNTS)
    cards_df = layers.live(CARDS)
    batch_df = activity.generate_transactions(
        accounts_df, cards_df, layers.transactions(), CHANGE_DAY, SEED
    )
    return _publish_and_return(materialize(batch_df), TRANSACTIONS, destination)


def derive_risk_event_batch(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish and return new risk events for a random sample of trusted transactions."""
    batch_df = activity.generate_risk_events(
        Layers.of(spark, data_dir).transactions(), SEED
    )
    return _publish_and_return(materialize(batch_df), RISK_EVENTS, destination)


def derive_refund_batch(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish and return new refunds for a random sample of approved transactions."""
    transactions_df = Layers.of(spark, data_dir).transactions()
    midnight = datetime.combine(CHANGE_DAY, time())
    batch_df = activity.generate_refunds(transactions_df, midnight, SEED)
    return _publish_and_return(materialize(batch_df), REFUNDS, destination)


def derive_fault_batch(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish and return a batch of late, duplicate, invalid and schema-evolved transactions.

    ``cenario`` labels each row's test scenario, for comparison with the actual load result.
    """
    late_timestamps = {
        "data_transacao": LATE_EVENT_TIME,
        "data_ingestao_origem": FAULT_INGESTION_TIME,
    }
    batch_df = rehearsal.generate_fault_batch(
        Layers.of(spark, data_dir).transactions(), TRANSACTIONS, late_timestamps
    )
    return _publish_and_return(
        batch_df, TRANSACTIONS, destination, FAULT_INGESTION_TIME.date()
    )


def derive_account_fault_batch(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish and return a batch of late, duplicate, invalid and schema-evolved account changes."""
    accounts_df = Layers.of(spark, data_dir).live(ACCOUNTS)
    batch_df = rehearsal.generate_fault_batch(
        accounts_df, ACCOUNTS, {"data_atualizacao": LATE_EVENT_TIME}
    )
    return _publish_and_return(
        batch_df, ACCOUNTS, destination, FAULT_INGESTION_TIME.date()
    )


def sample_transactions_with_children(
    spark: SparkSession, data_dir: str, size: int = 600, seed: int = SEED
) -> DataFrame:
    """Return a deterministic sample of transactions with all their risk events and refunds.

    The result is a small development dataset with no orphaned child records.
    """
    layers = Layers.of(spark, data_dir)
    transactions_df = layers.transactions().select(
        TRANSACTIONS.key, TRANSACTIONS.event_time
    )
    child_dfs = {entity: layers.latest(entity) for entity in CHILD_EVENTS}
    sample_dfs = rehearsal.sample_with_children(transactions_df, child_dfs, size, seed)
    return union_all(
        to_common_event_schema(entity, df) for entity, df in sample_dfs.items()
    )


def _generate_changes(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return rehearsal.generate_change_batch(
        Layers.of(spark, data_dir).live(entity), entity, CHANGE_DAY
    )


def _publish_and_return(
    batch_df: DataFrame,
    entity: Entity,
    destination: str | None,
    batch_date: date = CHANGE_DAY,
) -> DataFrame:
    folder = DropFolder(batch_df.sparkSession, destination)
    rehearsal.publish_batch(folder, entity, batch_df, batch_date, "batch_rehearsal")
    return batch_df
