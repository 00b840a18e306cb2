"""Publish, list, load and inspect the CSV batches in the drop folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lastro.entities import CLIENTS, TRANSACTIONS
from lastro.operators.frames import sort_result
from lastro.plans import landing
from lastro.sources.drop_folder import DropFolder
from lastro.sources.feeds import Feeds
from lastro.sources.line_archive import restore_drop_folder
from lastro.sources.warehouse import Warehouse


def archived_drop_folder(spark: SparkSession, data_dir: str) -> DropFolder:
    """Restore the drop folder from the files archived in ``landing_lines``."""
    return restore_drop_folder(Feeds(spark, data_dir).archived_lines())


def landing_publish_batches(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the six feeds as CSV batches and summarize each batch from its written files.

    Invalid rows are published too. The summary counts records, columns and characters to reveal
    any data lost in CSV serialization.
    """
    folder = DropFolder(spark, destination, multi_line=True, doubled_backslashes=True)
    landing.publish_batches(folder, Feeds(spark, data_dir).landing)
    return landing.summarize_published_batches(folder)


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the batch folders with their files and sizes, and each entity's batch range.

    No files are opened, so this is a cheap way to check that a delivery is complete.
    """
    return archived_drop_folder(spark, data_dir).inventory()


def landing_load(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Load all batches into the six Landing tables and return counts per batch.

    Values are not cast or trimmed, so validation runs on the raw source text.
    """
    return landing.summarize_landing(_load_landing_warehouse(spark, data_dir, storage))


def landing_table_profile(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Load all batches and return row, column and batch counts per Landing table."""
    return (
        _load_landing_warehouse(spark, data_dir, storage)
        .audit(landing.TABLE_PROFILE)
        .read()
    )


def landing_transacoes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction records as raw strings, with source file and row number lineage."""
    transactions_df = archived_drop_folder(spark, data_dir).read(
        TRANSACTIONS, numbered=True
    )
    return transactions_df.select(
        *TRANSACTIONS.columns,
        "_source_file_path",
        "_source_file",
        "_source_file_size",
        "_row_number",
        "_processing_date",
        "_batch_id",
        "_schema_version",
    )


def landing_evolved_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return client records with a non-null segment (evolved schema) and their source files."""
    clients_df = archived_drop_folder(spark, data_dir).read(CLIENTS)
    evolved_df = clients_df.filter("segmento_cliente IS NOT NULL").select(
        "cliente_id",
        "nome",
        "segmento_cliente",
        "_batch_id",
        "_schema_version",
        "_source_file",
        "_source_file_path",
    )
    return sort_result(evolved_df, "cliente_id", "_source_file_path")


def landing_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's missing and extra columns to detect schema drift before loading.

    A missing required column makes a file incompatible. Extra or reordered columns are allowed.
    """
    return landing.check_headers(Feeds(spark, data_dir).archived_lines())


def landing_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines with the wrong field count, which the load would silently pad or truncate."""
    return landing.find_malformed_lines(Feeds(spark, data_dir).archived_lines())


def _load_landing_warehouse(
    spark: SparkSession, data_dir: str, storage: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, storage)
    landing.load_landing(warehouse, archived_drop_folder(spark, data_dir))
    return warehouse
