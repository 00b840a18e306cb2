"""Validation and quarantine queries for both feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lastro.entities import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    ENTITIES,
    REFUNDS,
    RISK_EVENTS,
    TRANSACTIONS,
    Entity,
)
from lastro.functions.risk import score_level
from lastro.functions.text import percent_decode
from lastro.operators.frames import with_columns
from lastro.plans import strict, validation
from lastro.plans.bronze import load_bronze
from lastro.plans.reprocessing import reprocess_quarantine
from lastro.runtime.concurrency import map_concurrently
from lastro.runtime.scratch import create_scratch_folder
from lastro.sources.feeds import Feeds
from lastro.sources.second_feed import publish_dataset
from lastro.sources.warehouse import Warehouse

RUN_DATE = date(2026, 7, 21)


def landing_validate(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Write the valid and rejected rows of all six feeds, and report the pass rates.

    Every row goes to exactly one of the two tables, so an invalid row never fails a load.
    """
    warehouse = Warehouse(spark, storage)
    validation.validate_landing(warehouse, Feeds(spark, data_dir).landing)
    return validation.summarize_validation(warehouse)


def quarantine_clientes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return client CDC records that are invalid or duplicated in a batch, with all reasons."""
    return _get_quarantine_rows(spark, data_dir, CLIENTS)


def quarantine_contas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account CDC records that are invalid or duplicated in a batch, with all reasons."""
    return _get_quarantine_rows(spark, data_dir, ACCOUNTS)


def quarantine_cartoes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card CDC records that are invalid or duplicated in a batch, with all reasons."""
    return _get_quarantine_rows(spark, data_dir, CARDS)


def quarantine_transacoes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that are invalid or duplicated in a batch, with all reasons."""
    return _get_quarantine_rows(spark, data_dir, TRANSACTIONS)


def quarantine_eventos_risco(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return risk events that are invalid or duplicated in a batch, with all reasons."""
    return _get_quarantine_rows(spark, data_dir, RISK_EVENTS)


def quarantine_estornos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refunds that are invalid or duplicated in a batch, with all reasons."""
    return _get_quarantine_rows(spark, data_dir, REFUNDS)


def quarantine_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of each validation error per entity and batch.

    A spike in one batch suggests an upstream change. A row with multiple errors is counted once
    per error.
    """
    feeds = Feeds(spark, data_dir)
    validated_dfs = map_concurrently(
        spark,
        ENTITIES,
        lambda entity: validation.apply_validation_rules(feeds.landing(entity), entity),
    )
    return validation.compute_error_rates(dict(zip(ENTITIES, validated_dfs)))


def quarantine_reprocess(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Normalize quarantined rows, release those that now pass validation, and list them all.

    Fixes surrounding whitespace, lowercase codes, amounts like R$ 1.234,56 and dates like
    17/03/1991. If ``storage`` is missing Bronze tables, it is first loaded from the feeds.
    """
    warehouse = Warehouse(spark, storage)
    if not all(warehouse.bronze(entity).exists for entity in ENTITIES):
        validation.validate_landing(warehouse, Feeds(spark, data_dir).landing)
        load_bronze(warehouse)
    return reprocess_quarantine(warehouse)


def strict_validate_clients(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    destination: str | None = None,
) -> DataFrame:
    """Validate the second feed's clients, including email addresses and birth dates."""
    return _run_strict_validation(
        spark, data_dir, destination, strict.CLIENTS, run_date=run_date
    )


def strict_validate_accounts(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Validate the second feed's accounts: numeric IDs and balances, non-negative credit limits."""
    return _run_strict_validation(spark, data_dir, destination, strict.ACCOUNTS)


def strict_validate_cards(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Validate the second feed's cards: numeric IDs, non-negative total and available limits."""
    return _run_strict_validation(spark, data_dir, destination, strict.CARDS)


def strict_validate_transactions(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Validate the second feed's transactions, including currency and minimum amount."""
    return _run_strict_validation(spark, data_dir, destination, strict.TRANSACTIONS)


def strict_validate_refunds(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Validate the second feed's refunds: one-cent minimum, known status, parseable timestamp."""
    return _run_strict_validation(spark, data_dir, destination, strict.REFUNDS)


def strict_validate_risk_scores(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Validate the second feed's risk decisions and map each valid row's score to a risk level."""
    risk_level = score_level("try_cast(score_risco AS DOUBLE)")
    level_expr = f"if({strict.IS_VALID}, {risk_level}, NULL) AS nivel_calculado"
    return _run_strict_validation(
        spark, data_dir, destination, strict.RISK_EVENTS, level_expr
    )


def strict_validate_landing(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    destination: str | None = None,
) -> DataFrame:
    """Validate all six datasets of the second feed from CSV files and return counts per batch.

    ``python -m lastro validate-strict`` runs the same job on any folder.
    """
    feeds = Feeds(spark, data_dir)
    input_path = create_scratch_folder(spark, "second-feed").path

    def publish(dataset: strict.DatasetSpec) -> None:
        publish_dataset(
            feeds.table(_get_source_table_name(dataset)), input_path, dataset.name
        )

    map_concurrently(spark, strict.DATASETS, publish)
    counts_df = strict.validate_folder(
        spark, input_path, _resolve_output_path(spark, destination), run_date
    )
    return with_columns(counts_df, _source_batch=percent_decode("_source_batch"))


def _get_quarantine_rows(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    return validation.get_rejected_rows(Feeds(spark, data_dir).landing(entity), entity)


def _run_strict_validation(
    spark: SparkSession,
    data_dir: str,
    destination: str | None,
    dataset: strict.DatasetSpec,
    *extra_columns: str,
    run_date: date = RUN_DATE,
) -> DataFrame:
    source_df = Feeds(spark, data_dir).table(_get_source_table_name(dataset))
    validated_df = strict.validate_strictly(
        source_df, dataset, _resolve_output_path(spark, destination), run_date
    )
    return validated_df.selectExpr(
        *strict.POSITION_COLUMNS,
        dataset.key,
        strict.ERRORS,
        strict.IS_VALID,
        *extra_columns,
    )


def _get_source_table_name(dataset: strict.DatasetSpec) -> str:
    return f"{dataset.name.removesuffix('_cdc')}_ext"


def _resolve_output_path(spark: SparkSession, destination: str | None) -> str:
    return destination or create_scratch_folder(spark, "strict").path
