"""Star schema: four dimensions and the transaction fact table.

Surrogate keys are hashes of the business keys, so they are stable across rebuilds. Dimensions hold
only current, non-deleted records. A row whose parent is unknown or deleted is kept, with a null
parent key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.functions.hashing import tagged_hash
from lastro.functions.risk import PUBLISHED_LEVEL_MAPPING, max_risk_level
from lastro.functions.sql import key_hash
from lastro.operators.frames import with_columns, summarize
from lastro.operators.lookups import lookup
from lastro.operators.sieves import BloomFilter

CLIENT_IS_LIVE = "_client_is_live"
CARD_IS_LIVE = "_card_is_live"


def surrogate_key(prefix: str, exists: str = "true") -> str:
    """Return SQL that hashes ``<prefix>_id`` into ``<prefix>_sk``, or null unless ``exists``."""
    return f"if({exists}, {tagged_hash(prefix.upper(), f'{prefix}_id')}, NULL) AS {prefix}_sk"


def client_dimension(clients: DataFrame) -> DataFrame:
    """Build the client dimension, with one row per current client."""
    return clients.selectExpr(
        surrogate_key("cliente"),
        "cliente_id",
        "cpf",
        "nome",
        "data_nascimento",
        "cidade",
        "uf",
        "segmento_cliente",
        "status_cliente",
    )


def account_dimension(accounts: DataFrame, client_dim: DataFrame) -> DataFrame:
    """Build the account dimension, with one row per current account, linked to its client."""
    current_clients = client_dim.selectExpr("cliente_id", f"true AS {CLIENT_IS_LIVE}")
    return lookup(accounts, current_clients, "cliente_id").selectExpr(
        surrogate_key("conta"),
        "conta_id",
        surrogate_key("cliente", exists=CLIENT_IS_LIVE),
        "cliente_id",
        "agencia",
        "data_abertura",
        "status_conta",
        "tipo_conta",
        "saldo",
        "limite_credito",
        "modalidade_atendimento",
    )


def card_dimension(cards: DataFrame, account_dim: DataFrame) -> DataFrame:
    """Build the card dimension, with one row per current card, linked to its account and owner."""
    return join_account_owners(cards, account_dim).selectExpr(
        surrogate_key("cartao"),
        "cartao_id",
        surrogate_key("conta", exists="cliente_id IS NOT NULL"),
        "conta_id",
        surrogate_key("cliente", exists=CLIENT_IS_LIVE),
        "cliente_id",
        "bandeira",
        "tipo_cartao",
        "status_cartao",
        "data_emissao",
        "limite_cartao",
        "cartao_virtual",
    )


def build_merchant_dimension(transactions: DataFrame) -> DataFrame:
    """Derive one row per merchant from transactions, since merchants have no source feed."""
    merchants = summarize(
        transactions.filter("estabelecimento_id IS NOT NULL"),
        ["estabelecimento_id"],
        primeira_data_transacao="min(data_transacao)",
        ultima_data_transacao="max(data_transacao)",
        quantidade_transacoes="count(*)",
        valor_total_transacionado="sum(valor)",
    )
    return merchants.selectExpr(surrogate_key("estabelecimento"), "*")


def aggregate_risk_events(
    risk_events: DataFrame, grading: Mapping[str, str] = PUBLISHED_LEVEL_MAPPING
) -> DataFrame:
    """Return the risk event count, latest event time and highest risk level per transaction."""
    return summarize(
        risk_events,
        ["transacao_id"],
        quantidade_eventos_risco="count(*)",
        ultima_data_evento_risco="max(data_evento)",
        nivel_risco=max_risk_level("nivel_risco", grading),
    )


def aggregate_refunds(refunds: DataFrame) -> DataFrame:
    """Return the refund count, latest refund time and first refund's reason per transaction."""
    return summarize(
        refunds,
        ["transacao_id"],
        quantidade_estornos="count(*)",
        ultima_data_estorno="max(data_estorno)",
        motivo_estorno="min_by(motivo_estorno, struct(data_estorno, estorno_id))",
        possui_estorno="true",
    )


def with_calendar(transactions: DataFrame) -> DataFrame:
    """Add the UTC date, year and month of each transaction."""
    return with_columns(
        transactions,
        data_transacao_dia="to_date(data_transacao)",
        ano_transacao="year(data_transacao)",
        mes_transacao="month(data_transacao)",
    )


def with_risk(
    transactions: DataFrame,
    risk_events: DataFrame,
    grading: Mapping[str, str] = PUBLISHED_LEVEL_MAPPING,
) -> DataFrame:
    """Add risk aggregates. Both sides of the join have one row per transaction."""
    return with_columns(
        transactions.join(
            aggregate_risk_events(risk_events, grading), "transacao_id", "left"
        ),
        quantidade_eventos_risco="coalesce(quantidade_eventos_risco, 0)",
        nivel_risco="coalesce(nivel_risco, 'SEM_RISCO')",
    )


def with_refunds(transactions: DataFrame, refunds: DataFrame) -> DataFrame:
    """Add refund aggregates. Both sides of the join have one row per transaction."""
    return with_columns(
        transactions.join(aggregate_refunds(refunds), "transacao_id", "left"),
        quantidade_estornos="coalesce(quantidade_estornos, 0)",
        possui_estorno="possui_estorno IS NOT NULL",
    )


def with_events(
    transactions: DataFrame,
    risk_events: DataFrame,
    refunds: DataFrame,
    grading: Mapping[str, str] = PUBLISHED_LEVEL_MAPPING,
) -> DataFrame:
    """Add risk and refund aggregates to materialized transactions.

    Most transactions have neither, and a Bloom filter lets those skip the shuffle.
    """

    def join_events(
        rows: DataFrame, risk_rows: DataFrame, refund_rows: DataFrame
    ) -> DataFrame:
        return with_refunds(with_risk(rows, risk_rows, grading), refund_rows)

    hash_expr = key_hash(["transacao_id"])
    referenced_ids = risk_events.select("transacao_id").union(
        refunds.select("transacao_id")
    )
    candidates, unmatched = (
        BloomFilter.of(referenced_ids, hash_expr)
        .stored()
        .split(transactions, hash_expr)
    )
    without_events = join_events(unmatched, risk_events.limit(0), refunds.limit(0))
    return join_events(candidates, risk_events, refunds).unionByName(without_events)


def with_card_status(transactions: DataFrame, card_dim: DataFrame) -> DataFrame:
    """Flag whether each materialized transaction's card exists in the card dimension.

    Only cards that a Bloom filter reports as possibly missing are looked up.
    """
    current_cards = card_dim.selectExpr("cartao_id", f"true AS {CARD_IS_LIVE}")
    referenced_ids = (
        transactions.filter("cartao_id IS NOT NULL").select("cartao_id").distinct()
    )
    missing_ids = referenced_ids.join(current_cards, "cartao_id", "left_anti")
    hash_expr = key_hash(["cartao_id"])
    possibly_missing, remaining = (
        BloomFilter.of(missing_ids, hash_expr).stored().split(transactions, hash_expr)
    )
    resolved = with_columns(
        remaining, **{CARD_IS_LIVE: "if(cartao_id IS NULL, NULL, true)"}
    )
    return lookup(possibly_missing, current_cards, "cartao_id").unionByName(resolved)


def join_account_owners(rows: DataFrame, account_dim: DataFrame) -> DataFrame:
    """Add the account's current owner, and whether that client exists in the client dimension.

    Surrogate keys are left out of the join because recomputing them is cheaper than shuffling them.
    """
    owners = account_dim.selectExpr(
        "conta_id", "cliente_id", f"cliente_sk IS NOT NULL AS {CLIENT_IS_LIVE}"
    )
    return lookup(rows, owners, "conta_id")


def cluster_by_account(transactions: DataFrame) -> DataFrame:
    """Cluster rows by account within each partition, without a shuffle.

    This lets a file store surrogate keys once per run of rows. Without clustering, every row stores
    its own keys as soon as account cardinality exceeds the file's dictionary encoding limit.
    """
    return transactions.sortWithinPartitions(F.expr(key_hash(["conta_id"])))


def build_transaction_fact(enriched_transactions: DataFrame) -> DataFrame:
    """Build the fact table from transactions enriched with card, risk, refund and owner data."""
    return with_calendar(enriched_transactions).selectExpr(
        surrogate_key("transacao"),
        "transacao_id",
        surrogate_key("cliente", exists=CLIENT_IS_LIVE),
        "cliente_id",
        surrogate_key("conta", exists="cliente_id IS NOT NULL"),
        "conta_id",
        surrogate_key("cartao", exists=CARD_IS_LIVE),
        "cartao_id",
        surrogate_key("estabelecimento", exists="estabelecimento_id IS NOT NULL"),
        "estabelecimento_id",
        "data_transacao",
        "data_transacao_dia",
        "ano_transacao",
        "mes_transacao",
        "valor",
        "tipo_transacao",
        "status_transacao",
        "canal_transacao",
        "quantidade_eventos_risco",
        "nivel_risco",
        "ultima_data_evento_risco",
        "quantidade_estornos",
        "possui_estorno",
        "ultima_data_estorno",
        "motivo_estorno",
        "data_ingestao_origem",
    )
