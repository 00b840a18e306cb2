"""Bronze layer jobs and queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lastro.entities import CDC_ENTITIES, TRANSACTIONS
from lastro.plans import bronze
from lastro.plans.layers import Layers
from lastro.plans.validation import validate_landing
from lastro.sources.feeds import Feeds
from lastro.sources.warehouse import Warehouse


def bronze_load(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Load the six Bronze tables and return row and hash counts per batch."""
    return bronze.summarize_bronze(_load_bronze_warehouse(spark, data_dir, storage))


def bronze_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Bronze, check the type of each cast column, and count values lost in casting.

    A number can pass validation and still overflow its target type, in which case it becomes null.
    """
    return bronze.check_types(_load_bronze_warehouse(spark, data_dir))


def bronze_transacoes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid transaction rows with typed columns and a record hash."""
    transactions_df = Layers.of(spark, data_dir).bronze(TRANSACTIONS)
    return transactions_df.select(
        *TRANSACTIONS.columns,
        "_processing_date",
        "_batch_id",
        bronze.RECORD_HASH,
        "_source_file",
        "_bronze_schema_version",
        "_bronze_table_name",
    )


def bronze_cdc_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts, updates and deletes per CDC entity and batch."""
    layers = Layers.of(spark, data_dir)
    return bronze.count_operations(
        {entity: layers.bronze(entity) for entity in CDC_ENTITIES}
    )


def _load_bronze_warehouse(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> Warehouse:
    warehouse = Warehouse(spark, storage)
    validate_landing(warehouse, Feeds(spark, data_dir).landing)
    bronze.load_bronze(warehouse)
    return warehouse
