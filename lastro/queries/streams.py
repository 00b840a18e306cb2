"""Streaming jobs driven by a replay of the stored feeds.

Rows arrive out of order in several batches, and the job is stopped after each batch. When rerun
on the same ``storage``, a query resumes its replay without delivering any row twice.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lastro.entities import ACCOUNTS, CARDS, RISK_EVENTS, TRANSACTIONS
from lastro.plans import silver, validation
from lastro.plans.layers import Layers
from lastro.runtime.concurrency import map_concurrently
from lastro.runtime.scratch import materialize
from lastro.sources.drop_folder import DropFolder
from lastro.sources.feeds import Feeds
from lastro.sources.warehouse import Warehouse
from lastro.streaming import monitors
from lastro.streaming.layers import (
    event_upsert_job,
    history_job,
    build_landing_job,
    validation_job,
)
from lastro.streaming.replay import replay_tables, replay_files


def stream_landing_files(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Ingest each transaction file exactly once as it arrives, and return the Landing table."""
    warehouse = Warehouse(spark, storage)
    folder = DropFolder(spark)
    job = build_landing_job(warehouse, folder, TRANSACTIONS)
    replay_files(job, Feeds(spark, data_dir).archived_lines(), folder)
    lineage_columns = (
        "_source_file_path",
        "_processing_date",
        "_batch_id",
        "_schema_version",
    )
    return (
        warehouse.landing(TRANSACTIONS)
        .read()
        .select(*TRANSACTIONS.columns, *lineage_columns)
    )


def stream_validate_transactions(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Validate transactions as they arrive, and count the stored validation results per batch."""
    warehouse = Warehouse(spark, storage)
    job = partial(validation_job, warehouse, TRANSACTIONS)
    replay_tables(
        job, warehouse.inbox("validation"), Feeds(spark, data_dir).landing(TRANSACTIONS)
    )
    return validation.count_validation_results(warehouse, TRANSACTIONS)


def stream_upsert_transactions(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Upsert transactions into Silver, handling duplicate, corrected and late-arriving records."""
    warehouse = Warehouse(spark, storage)
    layers = Layers.of(spark, data_dir)
    parents = (ACCOUNTS, CARDS)
    parent_keys = map_concurrently(
        spark, parents, lambda parent: materialize(layers.known_keys(parent))
    )
    job = partial(
        event_upsert_job, warehouse, TRANSACTIONS, dict(zip(parents, parent_keys)).get
    )
    replay_tables(job, warehouse.inbox("transactions"), layers.landing(TRANSACTIONS))
    return warehouse.silver(TRANSACTIONS).read().drop(silver.PROCESSED_AT)


def stream_account_history(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Maintain the SCD2 account history from out-of-order CDC records."""
    warehouse = Warehouse(spark, storage)
    job = partial(history_job, warehouse, ACCOUNTS)
    replay_tables(
        job, warehouse.inbox("accounts"), Feeds(spark, data_dir).landing(ACCOUNTS)
    )
    return warehouse.silver(ACCOUNTS).read().drop(silver.PROCESSED_AT)


def stream_hourly_freshness(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Report transaction row counts and arrival delays per ingestion hour."""
    warehouse = Warehouse(spark, storage)
    job = partial(monitors.freshness_job, warehouse)
    replay_tables(
        job, warehouse.inbox("freshness"), Feeds(spark, data_dir).landing(TRANSACTIONS)
    )
    return warehouse.audit(monitors.FRESHNESS).read()


def stream_risk_alerts(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Alert on severe risk events that occur within an hour of their transaction.

    Either side may arrive first, and duplicate records don't produce duplicate alerts.
    """
    warehouse = Warehouse(spark, storage)
    feeds = Feeds(spark, data_dir)
    job = partial(monitors.risk_alert_job, warehouse)
    replay_tables(
        job,
        warehouse.inbox("alerts"),
        feeds.landing(TRANSACTIONS),
        feeds.landing(RISK_EVENTS),
    )
    return warehouse.gold(monitors.ALERTS).read()


def stream_denied_bursts(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Detect bursts of three or more denied attempts on an account.

    Attempts at most five minutes apart belong to one burst, a typical sign of card testing fraud.
    """
    warehouse = Warehouse(spark, storage)
    job = partial(monitors.denied_burst_job, warehouse)
    replay_tables(
        job, warehouse.inbox("denials"), Feeds(spark, data_dir).landing(TRANSACTIONS)
    )
    return monitors.get_denial_bursts(warehouse)
