"""Single-pass, low-memory approximate aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lastro.analytics import sketches
from lastro.entities import TRANSACTIONS
from lastro.plans.bronze import cast_to_schema
from lastro.plans.layers import Layers
from lastro.plans.validation import filter_well_formed
from lastro.sources.feeds import Feeds
from lastro.sources.warehouse import Warehouse


def approx_monthly_reach(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct ids per month and overall.

    Duplicates don't affect a sketch, so the deduplication shuffle is skipped.
    """
    well_formed_df = filter_well_formed(
        Feeds(spark, data_dir).landing(TRANSACTIONS), TRANSACTIONS
    )
    table = Warehouse(spark, storage).gold("monthly_reach_sketches")
    table.replace(
        sketches.monthly_sketches(cast_to_schema(well_formed_df, TRANSACTIONS))
    )
    return sketches.estimate_distinct_counts(table.read())


def approx_amount_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount and ingestion delay quantiles per transaction type."""
    transactions_df = Layers.of(spark, data_dir).transactions()
    return sketches.estimate_quantiles(
        transactions_df, "tipo_transacao", ["valor", "atraso_ingestao_horas"]
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts, cards and merchants that appear in at least 1% of raw transaction rows."""
    landing_df = Feeds(spark, data_dir).landing(TRANSACTIONS)
    return sketches.find_heavy_hitters(
        landing_df, ["conta_id", "cartao_id", "estabelecimento_id"]
    )
