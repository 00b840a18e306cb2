"""Analytical reports. Each takes Gold tables, or any DataFrames with the required columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.functions.measures import mean_amount, mean_cents, percentage
from lastro.functions.risk import severity
from lastro.operators.frames import with_columns, sort_result, summarize
from lastro.plans import gold, quality
from lastro.runtime.scratch import materialize
from lastro.sources.warehouse import Warehouse

_VOLUME_METRICS = {
    "quantidade_transacoes": "count(*)",
    "valor_total_transacionado": "sum(valor)",
    "ticket_medio": mean_amount("valor"),
}

_CLIENT_HOLDINGS = (
    "cliente_id",
    "segmento_cliente",
    "status_cliente",
    "uf",
    "quantidade_contas",
    "quantidade_cartoes",
    "saldo_total",
    "limite_credito_total",
    "limite_cartao_total",
)


def kpis(fact: DataFrame) -> DataFrame:
    """Return overall volume metrics and exact counts of active clients, accounts and merchants."""
    return summarize(
        fact,
        [],
        **_VOLUME_METRICS,
        clientes_com_movimentacao="count(DISTINCT cliente_id)",
        contas_com_movimentacao="count(DISTINCT conta_id)",
        estabelecimentos="count(DISTINCT estabelecimento_id)",
    )


def monthly_volume(fact: DataFrame) -> DataFrame:
    """Return the transaction count, total amount and average amount per month."""
    month_columns = ["ano_transacao", "mes_transacao"]
    return summarize(fact, month_columns, **_VOLUME_METRICS).orderBy(*month_columns)


def channel_share(fact: DataFrame) -> DataFrame:
    """Return each channel's volume metrics and share of all transactions."""
    channels = summarize(fact, ["canal_transacao"], **_VOLUME_METRICS)
    shares = _with_share(channels, "quantidade_transacoes", "percentual_transacoes")
    return shares.orderBy(F.desc("quantidade_transacoes"), "canal_transacao")


def volume_by_type(fact: DataFrame) -> DataFrame:
    """Return volume metrics per transaction type, ordered by total amount descending."""
    type_volumes = summarize(fact, ["tipo_transacao"], **_VOLUME_METRICS)
    return type_volumes.orderBy(F.desc("valor_total_transacionado"), "tipo_transacao")


def approval_rate(fact: DataFrame) -> DataFrame:
    """Return the approval rate per transaction type. Pending counts as not approved."""
    approved_count = "count_if(status_transacao = 'APROVADA')"
    return summarize(
        fact,
        ["tipo_transacao"],
        quantidade_transacoes="count(*)",
        quantidade_aprovadas=approved_count,
        quantidade_nao_aprovadas="count_if(status_transacao <> 'APROVADA')",
        percentual_aprovacao=percentage(approved_count, "count(*)"),
    ).orderBy(F.desc("percentual_aprovacao"), "tipo_transacao")


def high_risk_transactions(
    fact: DataFrame, client_dim: DataFrame, count: int = 100
) -> DataFrame:
    """Return the top high-risk transactions to review: refunded first, then by descending amount.

    The limit is applied before the client join, so one side has at most ``count`` rows.
    """
    sort_order = [F.desc("possui_estorno"), F.desc("valor"), "transacao_id"]
    top_transactions = (
        fact.filter("nivel_risco = 'ALTO'").orderBy(*sort_order).limit(count)
    )
    clients = client_dim.selectExpr(
        "cliente_id", "nome", "segmento_cliente", "true AS _known"
    )
    return (
        top_transactions.join(clients, "cliente_id", "left")
        .selectExpr(
            "transacao_id",
            "data_transacao",
            "if(_known, cliente_id, NULL) AS cliente_id",
            "nome",
            "segmento_cliente",
            "conta_id",
            "cartao_id",
            "tipo_transacao",
            "canal_transacao",
            "valor",
            "quantidade_eventos_risco",
            "nivel_risco",
            "possui_estorno",
            "motivo_estorno",
        )
        .orderBy(*sort_order)
    )


def refund_reasons(fact: DataFrame) -> DataFrame:
    """Aggregate refunded transactions and their original amounts by first refund reason."""
    return summarize(
        fact.filter("possui_estorno"),
        ["motivo_estorno"],
        quantidade_transacoes_estornadas="count(*)",
        valor_total_estornado="sum(valor)",
        ticket_medio_estornado=mean_amount("valor"),
    ).orderBy(F.desc("valor_total_estornado"), "motivo_estorno")


def risk_vs_refund(fact: DataFrame) -> DataFrame:
    """Return the refund rate per risk level, ordered by severity descending."""
    return summarize(
        fact,
        ["nivel_risco"],
        quantidade_transacoes="count(*)",
        quantidade_estornadas="count_if(possui_estorno)",
        percentual_estorno=percentage("count_if(possui_estorno)", "count(*)"),
        valor_total_transacionado="sum(valor)",
    ).orderBy(F.expr(severity("nivel_risco")).desc())


def top_merchants(merchant_dim: DataFrame, count: int = 20) -> DataFrame:
    """Return the top merchants by total transaction amount."""
    merchants = merchant_dim.select(
        "estabelecimento_id",
        "quantidade_transacoes",
        "valor_total_transacionado",
        "primeira_data_transacao",
        "ultima_data_transacao",
    )
    return merchants.orderBy(
        F.desc("valor_total_transacionado"), "estabelecimento_id"
    ).limit(count)


def top_clients(
    features: DataFrame, client_dim: DataFrame, count: int = 20
) -> DataFrame:
    """Return the top clients by total transaction amount, with their holdings and risk class."""
    clients = features.join(
        client_dim.select("cliente_id", "nome"), "cliente_id"
    ).selectExpr(
        "cliente_id",
        "nome",
        "segmento_cliente",
        "uf",
        "quantidade_transacoes",
        "valor_total_transacionado",
        "round(ticket_medio, 2) AS ticket_medio",
        "quantidade_contas",
        "quantidade_cartoes",
        "classificacao_risco_cliente",
    )
    return clients.orderBy(F.desc("valor_total_transacionado"), "cliente_id").limit(
        count
    )


def segments(features: DataFrame) -> DataFrame:
    """Return the client count and per-client averages for each segment."""

    def mean_expr(column: str) -> str:
        return f"{mean_cents(f'CAST({column} AS DECIMAL(30, 6))')} / 100D"

    return summarize(
        features,
        ["segmento_cliente"],
        quantidade_clientes="count(*)",
        saldo_medio=mean_expr("saldo_total"),
        limite_credito_medio=mean_expr("limite_credito_total"),
        movimentacao_media_cliente=mean_expr("valor_total_transacionado"),
        ticket_medio=mean_expr("ticket_medio"),
    ).orderBy(F.desc("quantidade_clientes"), "segmento_cliente")


def risk_classes(indicators: DataFrame) -> DataFrame:
    """Count clients, transactions, risk events and refunds per risk class, most severe first."""
    sum_columns = (
        "quantidade_transacoes",
        "quantidade_eventos_risco",
        "quantidade_transacoes_estornadas",
    )
    class_totals = summarize(
        indicators,
        ["classificacao_risco_cliente"],
        quantidade_clientes="count(*)",
        **{column: f"sum({column})" for column in sum_columns},
    )
    shares = _with_share(class_totals, "quantidade_clientes", "percentual_clientes")
    return shares.orderBy(F.expr(severity("classificacao_risco_cliente")).desc())


def inactive_clients(features: DataFrame) -> DataFrame:
    """Return clients with no transactions, ordered by total balance descending."""
    inactive = features.filter("quantidade_transacoes = 0").select(*_CLIENT_HOLDINGS)
    return sort_result(inactive, F.desc("saldo_total"), "cliente_id")


def active_client_features(features: DataFrame) -> DataFrame:
    """Return numeric and categorical modelling features for clients with transactions."""
    return features.filter("quantidade_transacoes > 0").select(
        *_CLIENT_HOLDINGS,
        "quantidade_transacoes",
        "valor_total_transacionado",
        "ticket_medio",
        "quantidade_transacoes_estornadas",
        "quantidade_transacoes_pix",
        "quantidade_transacoes_alto_risco",
        "classificacao_risco_cliente",
        "percentual_estorno",
        "percentual_pix",
    )


# Maps each report name to its function and input Gold tables.
STORED_REPORTS = {
    "kpis": (kpis, gold.FACT),
    "monthly_volume": (monthly_volume, gold.FACT),
    "channel_share": (channel_share, gold.FACT),
    "volume_by_type": (volume_by_type, gold.FACT),
    "approval_rate": (approval_rate, gold.FACT),
    "high_risk_transactions": (high_risk_transactions, gold.FACT, gold.CLIENT_DIM),
    "refund_reasons": (refund_reasons, gold.FACT),
    "risk_vs_refund": (risk_vs_refund, gold.FACT),
    "top_merchants": (top_merchants, gold.MERCHANT_DIM),
    "top_clients": (top_clients, gold.CLIENT_FEATURES, gold.CLIENT_DIM),
    "segments": (segments, gold.CLIENT_FEATURES),
    "risk_classes": (risk_classes, gold.RISK_INDICATORS),
    "inactive_clients": (inactive_clients, gold.CLIENT_FEATURES),
    "active_client_features": (active_client_features, gold.CLIENT_FEATURES),
    "checks_per_status": (quality.checks_per_status, quality.RESULTS),
    "check_exceptions": (quality.exceptions, quality.RESULTS),
}


def run_stored_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Run one of ``STORED_REPORTS`` against the warehouse's Gold tables."""
    report_fn, *tables = STORED_REPORTS[name]
    return report_fn(*(warehouse.gold(table).read() for table in tables))


def _with_share(groups: DataFrame, count: str, share_col: str) -> DataFrame:
    groups = materialize(groups)
    with_total = groups.withColumn("_total", groups.agg(F.sum(count)).scalar())
    return with_columns(with_total, **{share_col: percentage(count, "_total")}).drop(
        "_total"
    )
