"""Client-level data products: monthly activity, risk indicators and features."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from lastro.functions.measures import percentage
from lastro.functions.risk import NO_ACTIVITY_CLASS, client_class
from lastro.functions.sql import literal
from lastro.operators.frames import with_columns, summarize
from lastro.operators.lookups import lookup
from lastro.plans.star import CLIENT_IS_LIVE, surrogate_key

CLIENT_MONTH_KEYS = ("cliente_id", "ano_transacao", "mes_transacao")

_REFUNDED_COUNT = "count_if(possui_estorno)"
_PIX_COUNT = "count_if(tipo_transacao = 'PIX')"


def count_at_risk_level(level: str, column: str = "nivel_risco") -> str:
    """Return a SQL aggregate that counts the fact rows at a risk level."""
    return f"count_if({column} = {literal(level)})"


def risk_class(column: str = "nivel_risco") -> str:
    """Return a SQL aggregate that derives a client's risk class from the levels in ``column``."""
    return client_class(
        high=count_at_risk_level("ALTO", column),
        high_refunded=f"count_if({column} = 'ALTO' AND possui_estorno)",
        medium=count_at_risk_level("MEDIO", column),
    )


def with_client_key(product_df: DataFrame, client_dim: DataFrame) -> DataFrame:
    """Add ``cliente_sk`` as the first column. It is null for a deleted or unknown client."""
    current_clients = client_dim.selectExpr("cliente_id", f"true AS {CLIENT_IS_LIVE}")
    key_expr = surrogate_key("cliente", exists=CLIENT_IS_LIVE)
    return lookup(product_df, current_clients, "cliente_id").selectExpr(
        key_expr, *product_df.columns
    )


def with_client_key_from_fact(
    build_product: Callable[..., DataFrame], fact: DataFrame
) -> DataFrame:
    """Build a data product and prepend ``cliente_sk``, using the fact table to avoid a join."""
    product_df = build_product(fact, f"cliente_sk IS NOT NULL AS {CLIENT_IS_LIVE}")
    key_expr = surrogate_key("cliente", exists=CLIENT_IS_LIVE)
    return product_df.selectExpr(key_expr, "*").drop(CLIENT_IS_LIVE)


def client_months(fact: DataFrame, *client_columns: str) -> DataFrame:
    """Aggregate volume, amount, approval, refund and high-risk metrics per client and month."""
    return summarize(
        fact.filter("cliente_id IS NOT NULL"),
        [*CLIENT_MONTH_KEYS, *client_columns],
        quantidade_transacoes="count(*)",
        valor_total_transacionado="sum(valor)",
        ticket_medio="avg(valor)",
        maior_valor_transacao="max(valor)",
        menor_valor_transacao="min(valor)",
        quantidade_transacoes_estornadas=_REFUNDED_COUNT,
        quantidade_transacoes_alto_risco=count_at_risk_level("ALTO"),
        quantidade_transacoes_aprovadas="count_if(status_transacao = 'APROVADA')",
        quantidade_transacoes_nao_aprovadas="count_if(status_transacao <> 'APROVADA')",
        percentual_estorno=percentage(_REFUNDED_COUNT, "count(*)"),
        percentual_alto_risco=percentage(count_at_risk_level("ALTO"), "count(*)"),
    )


def risk_indicators(fact: DataFrame, *client_columns: str) -> DataFrame:
    """Compute risk level counts, refund counts and risk class for each client with transactions."""
    return summarize(
        fact.filter("cliente_id IS NOT NULL"),
        ["cliente_id", *client_columns],
        quantidade_transacoes="count(*)",
        quantidade_eventos_risco="sum(quantidade_eventos_risco)",
        quantidade_alto_risco=count_at_risk_level("ALTO"),
        quantidade_medio_risco=count_at_risk_level("MEDIO"),
        quantidade_baixo_risco=count_at_risk_level("BAIXO"),
        quantidade_transacoes_estornadas=_REFUNDED_COUNT,
        quantidade_alto_risco_com_estorno="count_if(nivel_risco = 'ALTO' AND possui_estorno)",
        ultima_data_evento_risco="max(ultima_data_evento_risco)",
        percentual_transacoes_alto_risco=percentage(
            count_at_risk_level("ALTO"), "count(*)"
        ),
        classificacao_risco_cliente=risk_class(),
    )


# Fact-derived features: name -> (aggregate expression, default for clients with no transactions).
ACTIVITY_FEATURES = {
    "quantidade_transacoes": ("count(*)", 0),
    "valor_total_transacionado": ("double(sum(valor))", 0.0),
    "ticket_medio": ("double(avg(valor))", 0.0),
    "ultima_data_transacao": ("max(data_transacao)", None),
    "quantidade_transacoes_estornadas": (_REFUNDED_COUNT, 0),
    "quantidade_transacoes_pix": (_PIX_COUNT, 0),
    "quantidade_transacoes_alto_risco": (count_at_risk_level("ALTO"), 0),
    "classificacao_risco_cliente": (risk_class(), NO_ACTIVITY_CLASS),
    "percentual_estorno": (percentage(_REFUNDED_COUNT, "count(*)"), 0.0),
    "percentual_pix": (percentage(_PIX_COUNT, "count(*)"), 0.0),
}

# A subset of the activity features that requires neither risk events nor refunds.
SPENDING_FEATURES = (
    "quantidade_transacoes",
    "valor_total_transacionado",
    "ticket_medio",
)


def build_client_features(
    client_dim: DataFrame,
    accounts: DataFrame,
    cards: DataFrame,
    fact: DataFrame,
    activity_features: tuple[str, ...] = tuple(ACTIVITY_FEATURES),
) -> DataFrame:
    """Return one row per non-deleted client with account, card and selected activity features.

    ``accounts``, ``cards`` and ``fact`` must include ``cliente_id``. Each is pre-aggregated to one
    row per client, so all joins share the same partitioning and avoid data skew.
    """
    client_aggregates = (
        summarize(
            accounts,
            ["cliente_id"],
            _accounts="count(*)",
            _balance="sum(saldo)",
            _credit="sum(limite_credito)",
        ),
        summarize(
            cards, ["cliente_id"], _cards="count(*)", _card_limit="sum(limite_cartao)"
        ),
        summarize(
            fact,
            ["cliente_id"],
            **{name: ACTIVITY_FEATURES[name][0] for name in activity_features},
        ),
    )
    features_df = client_dim
    for aggregate_df in client_aggregates:
        features_df = features_df.join(aggregate_df, "cliente_id", "left")
    fill_exprs = {
        name: f"coalesce({name}, {literal(ACTIVITY_FEATURES[name][1])})"
        for name in activity_features
    }
    return with_columns(features_df, **fill_exprs).selectExpr(
        surrogate_key("cliente"),
        "cliente_id",
        "segmento_cliente",
        "status_cliente",
        "uf",
        "coalesce(_accounts, 0) AS quantidade_contas",
        "coalesce(_cards, 0) AS quantidade_cartoes",
        "coalesce(double(_balance), 0D) AS saldo_total",
        "coalesce(double(_credit), 0D) AS limite_credito_total",
        "coalesce(double(_card_limit), 0D) AS limite_cartao_total",
        *activity_features,
    )
