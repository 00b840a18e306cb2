"""Silver layer queries: trusted events, orphan records and incremental merges."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lastro.analytics import timelines
from lastro.entities import (
    ACCOUNTS,
    CHILD_EVENTS,
    REFUNDS,
    RISK_EVENTS,
    TRANSACTIONS,
    Entity,
)
from lastro.functions.sql import literal
from lastro.operators.changes import ACTION
from lastro.operators.frames import union_all
from lastro.operators.history import VALIDITY_COLUMNS
from lastro.operators.references import orphans
from lastro.operators.rules import REASON
from lastro.plans import integrity, silver
from lastro.plans.bronze import RECORD_HASH
from lastro.plans.layers import Layers
from lastro.plans.silver_load import load_silver, merge_into_silver
from lastro.plans.validation import filter_well_formed
from lastro.runtime.concurrency import map_concurrently, run_concurrently
from lastro.runtime.scratch import materialize
from lastro.sources.warehouse import Warehouse

# Last processing date in the initial load, for jobs that follow it with an incremental load.
FIRST_LOAD = date(2026, 6, 30)


def build_silver_warehouse(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> Warehouse:
    """Build a warehouse with the Silver and orphan tables loaded from all feed rows."""
    warehouse = Warehouse(spark, storage)
    load_silver(warehouse, Layers.of(spark, data_dir).deliveries)
    return warehouse


def to_common_event_schema(
    entity: Entity, df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Project an event entity onto a common schema so that entities can be unioned."""
    return df.selectExpr(
        f"{literal(entity.name)} AS entidade",
        f"{entity.key} AS registro_id",
        TRANSACTIONS.key,
        f"{entity.event_time} AS data_registro",
        *extra_columns,
    )


def silver_transacoes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each transaction with a known account and card.

    Records are deduplicated by event time, so a redelivered old event never overwrites a newer one.
    Each row includes its delay in reaching the source, in hours, and a late-arrival flag.
    """
    return Layers.of(spark, data_dir).trusted(TRANSACTIONS)


def silver_eventos_risco(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each risk event that references a trusted transaction."""
    return Layers.of(spark, data_dir).trusted(RISK_EVENTS)


def silver_estornos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each refund that references a trusted transaction."""
    return Layers.of(spark, data_dir).trusted(REFUNDS)


def late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trusted transactions that reached the source over a day late, longest delay first."""
    return timelines.late_transactions(silver_transacoes(spark, data_dir))


def orphan_transactions(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Quarantine the transactions whose account or card is unknown, with a reason for each.

    Only the latest record per transaction is checked. A parent is known if it ever had a valid row,
    even if it has since been deleted.
    """
    table = Warehouse(spark, storage).orphans(TRANSACTIONS)
    table.replace(silver.stamped(Layers.of(spark, data_dir).orphans(TRANSACTIONS)))
    return table.read().select(
        "transacao_id",
        "conta_id",
        "cartao_id",
        "valor",
        "data_transacao",
        "_batch_id",
        "conta_valida",
        "cartao_valido",
        REASON,
    )


def orphan_child_events(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Quarantine the risk events and refunds that don't reference a trusted transaction.

    The parent transaction may be missing, rejected or itself an orphan.
    """
    layers = Layers.of(spark, data_dir)
    warehouse = Warehouse(spark, storage)
    referenced_ids = union_all(
        layers.landing(entity).select(TRANSACTIONS.key) for entity in CHILD_EVENTS
    )
    trusted_ids = materialize(layers.known_keys(TRANSACTIONS, referenced_ids))

    def quarantine_orphans(entity: Entity) -> DataFrame:
        read_bronze = partial(layers.deliveries, entity)
        checked_df = silver.checked_winners(read_bronze, entity, lambda _: trusted_ids)
        table = warehouse.orphans(entity)
        table.replace(silver.stamped(orphans(checked_df)))
        return to_common_event_schema(entity, table.read(), "_batch_id", REASON)

    return union_all(map_concurrently(spark, CHILD_EVENTS, quarantine_orphans))


def orphan_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that arrived before their account or card, with earliest release dates.

    This simulates how long rows would stay quarantined if a load ran on every processing date.
    """
    layers = Layers.of(spark, data_dir)
    return timelines.replay_orphans(
        layers.latest(TRANSACTIONS),
        TRANSACTIONS,
        lambda parent: filter_well_formed(layers.landing(parent), parent),
    )


def silver_load(
    spark: SparkSession,
    data_dir: str,
    first_load: date = FIRST_LOAD,
    storage: str | None = None,
) -> DataFrame:
    """Report merge metrics for three runs: the initial load, an incremental load and a rerun.

    The rerun shows that the merge is idempotent: it must insert and update nothing. If ``storage``
    already has Silver tables, they are not reset and all three runs process all rows.
    """
    warehouse = Warehouse(spark, storage)
    reports = []
    initial_cutoff = None if warehouse.tables("silver") else first_load
    for run, as_of in enumerate((initial_cutoff, None, None), start=1):
        report = load_silver(warehouse, Layers.of(spark, data_dir, as_of).deliveries)
        reports.append(report.selectExpr(f"{run} AS run", "*").drop("merge_keys"))
    return union_all(reports)


def silver_integrity_tests(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Load Silver and check its 16 business rules, raising an error if any check fails."""
    warehouse = build_silver_warehouse(spark, data_dir, storage)
    results = integrity.check_silver(warehouse)
    integrity.enforce_integrity(warehouse)
    return results


def merge_transactions(
    spark: SparkSession,
    data_dir: str,
    first_load: date = FIRST_LOAD,
    storage: str | None = None,
) -> DataFrame:
    """Upsert incremental batches into Silver transactions and return each row's merge action.

    A row is inserted, updated or unchanged. Rows that exist only in the target table are kept.
    """
    merged_df = _run_incremental_merge(
        spark, data_dir, first_load, storage, TRANSACTIONS, Layers.trusted
    )
    return merged_df.select(
        "transacao_id",
        ACTION,
        "conta_id",
        "valor",
        "status_transacao",
        "data_transacao",
        "late_arrival",
        "_batch_id",
        RECORD_HASH,
    )


def merge_account_history(
    spark: SparkSession,
    data_dir: str,
    first_load: date = FIRST_LOAD,
    storage: str | None = None,
) -> DataFrame:
    """Upsert incremental batches into the SCD2 account history and return each version's action.

    A version is updated when a newer version closes it or a late-arriving one renumbers it.
    """
    merged_df = _run_incremental_merge(
        spark, data_dir, first_load, storage, ACCOUNTS, Layers.history
    )
    return merged_df.select(
        "conta_id",
        ACTION,
        "operacao_cdc",
        "saldo",
        *VALIDITY_COLUMNS,
        "_batch_id",
        RECORD_HASH,
    )


def _run_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    first_load: date,
    storage: str | None,
    entity: Entity,
    build_silver_df: Callable[[Layers, Entity], DataFrame],
) -> DataFrame:
    def build_source(as_of: date | None) -> DataFrame:
        return silver.stamped(
            build_silver_df(Layers.of(spark, data_dir, as_of), entity)
        )

    def run_initial_load() -> None:
        if not warehouse.silver(entity).exists:
            merge_into_silver(warehouse, entity, build_source(first_load))

    warehouse = Warehouse(spark, storage)
    _, source_df = run_concurrently(
        spark, run_initial_load, lambda: materialize(build_source(None), compact=True)
    )
    return merge_into_silver(warehouse, entity, source_df).rows
