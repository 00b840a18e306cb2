"""Gold layer jobs: a full rebuild from Silver and a refresh of the monthly client table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from lastro.entities import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    ENTITIES,
    REFUNDS,
    RISK_EVENTS,
    TRANSACTIONS,
)
from lastro.functions.risk import PUBLISHED_LEVEL_MAPPING
from lastro.functions.sql import literal
from lastro.operators.changes import ACTION, BEFORE, compute_changes
from lastro.operators.frames import with_columns, summarize, union_all
from lastro.operators.history import get_active_versions
from lastro.plans import products, star
from lastro.plans.silver_load import still_trusted
from lastro.runtime.concurrency import map_concurrently, run_concurrently
from lastro.runtime.scratch import materialize
from lastro.runtime.session import min_shuffle_partitions
from lastro.sources.upsert import apply_changes
from lastro.sources.warehouse import Warehouse, profile_tables

CLIENT_DIM = "gold_dim_cliente"
ACCOUNT_DIM = "gold_dim_conta"
CARD_DIM = "gold_dim_cartao"
MERCHANT_DIM = "gold_dim_estabelecimento"
FACT = "gold_fato_transacao"
CLIENT_MONTHS = "gold_cliente_mes"
RISK_INDICATORS = "gold_indicadores_risco"
CLIENT_FEATURES = "gold_features_cliente"

TABLE_PROFILE = "gold_tables"
RECONCILIATION = "gold_reconciliation"

PROCESSED_AT = "_gold_processing_timestamp"

# The expression summed for each table's control total.
CONTROL_TOTALS = {
    CLIENT_DIM: "0",
    ACCOUNT_DIM: "saldo",
    CARD_DIM: "limite_cartao",
    MERCHANT_DIM: "valor_total_transacionado",
    FACT: "valor",
    CLIENT_MONTHS: "valor_total_transacionado",
    RISK_INDICATORS: "quantidade_eventos_risco",
    CLIENT_FEATURES: "quantidade_transacoes",
}

# Partition the fact table by month so that queries on a period can prune partitions.
_PARTITION_COLUMNS = {FACT: ("ano_transacao", "mes_transacao")}

# Partition the monthly client table by month so that a refresh can overwrite individual months.
_PARTITIONING = {CLIENT_MONTHS: "100 * ano_transacao + mes_transacao"}

# Sorting this many transactions takes about 300 MB per task.
_FACT_ROWS_PER_TASK = 1_000_000


def build_gold(
    warehouse: Warehouse, grading: Mapping[str, str] = PUBLISHED_LEVEL_MAPPING
) -> None:
    """Rebuild the eight Gold tables from one Silver snapshot, then profile and reconcile them."""
    trusted_dfs = map_concurrently(
        warehouse.spark, ENTITIES, partial(still_trusted, warehouse)
    )
    silver = dict(zip(ENTITIES, trusted_dfs))

    clients = star.client_dimension(get_active_versions(silver[CLIENTS]))
    accounts = star.account_dimension(get_active_versions(silver[ACCOUNTS]), clients)
    clients, accounts, cards, _ = _write_gold_tables(
        warehouse,
        {
            CLIENT_DIM: clients,
            ACCOUNT_DIM: accounts,
            CARD_DIM: star.card_dimension(get_active_versions(silver[CARDS]), accounts),
            MERCHANT_DIM: star.build_merchant_dimension(silver[TRANSACTIONS]),
        },
    )

    enriched = star.with_card_status(silver[TRANSACTIONS], cards)
    enriched = star.with_events(enriched, silver[RISK_EVENTS], silver[REFUNDS], grading)
    enriched = star.cluster_by_account(star.join_account_owners(enriched, accounts))
    num_partitions = (
        warehouse.silver(TRANSACTIONS).read().count() // _FACT_ROWS_PER_TASK + 1
    )
    with min_shuffle_partitions(warehouse.spark, num_partitions):
        fact = write_gold_table(warehouse, FACT, star.build_transaction_fact(enriched))

    _write_gold_tables(
        warehouse,
        {
            CLIENT_MONTHS: products.with_client_key_from_fact(
                products.client_months, fact
            ),
            RISK_INDICATORS: products.with_client_key_from_fact(
                products.risk_indicators, fact
            ),
            CLIENT_FEATURES: products.build_client_features(
                clients, accounts, cards, fact
            ),
        },
    )

    profile = profile_tables([warehouse.gold(name) for name in CONTROL_TOTALS])
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.report(TABLE_PROFILE, profile.drop("quantidade_lotes")),
        lambda: warehouse.report(RECONCILIATION, reconcile(silver[TRANSACTIONS], fact)),
    )


def reconcile(
    transactions: DataFrame, fact: DataFrame, /, **extra_aggs: str
) -> DataFrame:
    """Return one row comparing the distinct transaction counts of Silver and the fact table.

    ``extra_aggs`` reuse the same shuffle and can reference ``transacao_id`` and its ``fact_rows``.
    """
    ids = transactions.selectExpr("transacao_id", "true AS silver").union(
        fact.selectExpr("transacao_id", "false AS silver")
    )
    per_id_aggs = {"in_silver": "max(silver)", "fact_rows": "count_if(NOT silver)"}
    return summarize(
        summarize(ids, ["transacao_id"], **per_id_aggs),
        [],
        transacoes_silver="count_if(in_silver)",
        transacoes_gold="count_if(fact_rows > 0)",
        diferenca="count_if(in_silver) - count_if(fact_rows > 0)",
        **extra_aggs,
    )


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and an exact control total of each Gold table, for comparing builds."""
    return union_all(
        warehouse.gold(name)
        .read()
        .selectExpr(
            f"{literal(name)} AS table_name",
            "count(*) AS quantidade_registros",
            f"CAST(coalesce(sum({measure}), 0) AS DECIMAL(28, 2)) AS total_controle",
        )
        for name, measure in CONTROL_TOTALS.items()
    )


def write_gold_table(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a Gold table, unless this run already wrote it, and return its contents."""
    table = warehouse.gold(name, _PARTITIONING.get(name))
    if not warehouse.has_stored(table):
        table.replace(
            table.stage(
                _with_processing_timestamp(df), _PARTITION_COLUMNS.get(name, ())
            )
        )
    return table.read()


def refresh_client_months(warehouse: Warehouse, client_months: DataFrame) -> DataFrame:
    """Sync the monthly client table to ``client_months`` and return the restated rows.

    Late-arriving transactions, refunds and ownership changes can affect any month, so all months
    are compared. Only the months that differ are written.
    """
    table = warehouse.gold(CLIENT_MONTHS, _PARTITIONING[CLIENT_MONTHS])
    source_df = _with_processing_timestamp(client_months)
    keys = products.CLIENT_MONTH_KEYS
    table.create(source_df.schema)
    changes = materialize(
        compute_changes(
            table.read(), source_df, keys, [PROCESSED_AT], delete_missing=True
        )
    )
    apply_changes(table, changes, keys)
    return changes.selectExpr(
        *keys,
        ACTION,
        f"{BEFORE}.quantidade_transacoes AS quantidade_anterior",
        f"{BEFORE}.valor_total_transacionado AS valor_anterior",
        "quantidade_transacoes AS quantidade_nova",
        "valor_total_transacionado AS valor_novo",
    )


def _write_gold_tables(
    warehouse: Warehouse, tables: dict[str, DataFrame]
) -> list[DataFrame]:
    return map_concurrently(
        warehouse.spark,
        tables,
        lambda name: write_gold_table(warehouse, name, tables[name]),
    )


def _with_processing_timestamp(df: DataFrame) -> DataFrame:
    return with_columns(df, **{PROCESSED_AT: "current_timestamp()"})
