"""Generate an additional day of synthetic batches from warehouse data for the next load."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame

from lastro.entities import (
    ACCOUNTS,
    CARDS,
    CDC_ENTITIES,
    CLIENTS,
    ENTITIES,
    OPERATION,
    REFUNDS,
    RISK_EVENTS,
    TRANSACTIONS,
    Entity,
)
from lastro.operators.history import get_active_versions
from lastro.plans import activity, rehearsal
from lastro.runtime.concurrency import map_concurrently
from lastro.runtime.scratch import materialize, scratch_scope
from lastro.sources.drop_folder import DropFolder
from lastro.sources.warehouse import Warehouse

# How far the event time of late-arriving rows is backdated from the date of their fault batch.
LATE_ARRIVAL_DELAY = timedelta(days=50)


def publish_ordinary_day(
    warehouse: Warehouse,
    folder: DropFolder,
    batch_date: date,
    seed: int = rehearsal.SEED,
) -> None:
    """Publish CDC changes and new events for all six entities, preserving referential integrity."""
    with scratch_scope():
        batches = _generate_ordinary_batches(warehouse, batch_date, seed)

        def publish(entity: Entity) -> None:
            rehearsal.publish_batch(
                folder,
                entity,
                batches[entity],
                batch_date,
                f"rehearsal_{batch_date:%Y%m%d}",
            )

        map_concurrently(warehouse.spark, ENTITIES, publish)


def publish_faulty_day(
    warehouse: Warehouse, folder: DropFolder, batch_date: date
) -> None:
    """Publish late-arriving, duplicate, invalid and schema-evolved rows for all six entities."""
    ingestion_time = datetime.combine(batch_date, time(8))

    def publish(entity: Entity) -> None:
        late_timestamps = {entity.event_time: ingestion_time - LATE_ARRIVAL_DELAY}
        if entity is TRANSACTIONS:
            late_timestamps["data_ingestao_origem"] = ingestion_time
        batch_df = rehearsal.generate_fault_batch(
            _read_current_rows(warehouse, entity), entity, late_timestamps
        )
        rehearsal.publish_batch(
            folder, entity, batch_df, batch_date, f"faults_{batch_date:%Y%m%d}"
        )

    with scratch_scope():
        map_concurrently(warehouse.spark, ENTITIES, publish)


def _read_current_rows(warehouse: Warehouse, entity: Entity) -> DataFrame:
    silver_df = warehouse.silver(entity).read()
    return get_active_versions(silver_df) if entity.is_change_log else silver_df


def _generate_ordinary_batches(
    warehouse: Warehouse, batch_date: date, seed: int
) -> dict[Entity, DataFrame]:
    current_dfs = {
        entity: _read_current_rows(warehouse, entity) for entity in CDC_ENTITIES
    }
    clients, accounts, cards = map_concurrently(
        warehouse.spark,
        CDC_ENTITIES,
        lambda entity: rehearsal.generate_change_batch(
            current_dfs[entity], entity, batch_date
        ),
    )
    existing_account_changes = accounts.filter(f"{OPERATION} <> 'I'").select(
        *ACCOUNTS.columns
    )
    source_dfs = (
        current_dfs[ACCOUNTS],
        current_dfs[CARDS],
        _read_current_rows(warehouse, TRANSACTIONS),
    )
    transactions = materialize(
        activity.generate_transactions(*source_dfs, batch_date, seed)
    )
    return {
        CLIENTS: clients,
        ACCOUNTS: existing_account_changes.union(
            activity.assign_accounts_to_new_clients(accounts, clients, seed)
        ),
        CARDS: cards,
        TRANSACTIONS: transactions,
        RISK_EVENTS: activity.generate_risk_events(transactions, seed),
        REFUNDS: activity.generate_refunds(
            transactions, datetime.combine(batch_date, time.max), seed
        ),
    }
