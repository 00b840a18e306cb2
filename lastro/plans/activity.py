"""Generate synthetic activity: new accounts, transactions, risk events and refunds.

Every generated row references an existing parent, so a batch passes validation and the referential
integrity checks, and its size scales with the source tables.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from lastro.entities import (
    ACCOUNTS,
    MONEY,
    OPERATION,
    REFUNDS,
    RISK_EVENTS,
    SCORE,
    TRANSACTIONS,
)
from lastro.functions.draws import KeyedRandom
from lastro.functions.risk import score_level
from lastro.functions.sql import literal
from lastro.operators.frames import with_columns, summarize
from lastro.operators.lookups import lookup
from lastro.operators.sequences import (
    with_window_measures,
    with_global_row_number,
    row_number,
)
from lastro.operators.skew import split_hot_keys
from lastro.plans.rehearsal import EVOLVED_VALUES
from lastro.runtime.scratch import materialize

# Percentage of generated transactions with each status.
STATUS_WEIGHTS = {"APROVADA": 92, "NEGADA": 6, "PENDENTE": 2}

_SECONDS_PER_DAY = 24 * 3600


def assign_accounts_to_new_clients(
    accounts: DataFrame, clients: DataFrame, seed: int
) -> DataFrame:
    """Return a CDC batch's inserted accounts, each assigned to a client inserted in that batch.

    Inserts come first in a CDC batch, so a random sequence number up to their count picks one.
    """
    is_insert = f"{OPERATION} = 'I'"
    owners = clients.filter(is_insert).selectExpr(
        "cdc_sequence AS _owner", "cliente_id"
    )
    owner_index = KeyedRandom(seed, "conta_id").below("owner", max(owners.count(), 1))
    new_accounts = with_columns(
        accounts.filter(is_insert).drop("cliente_id"), _owner=f"{owner_index} + 1"
    )
    return lookup(new_accounts, owners, "_owner", how="inner").select(*ACCOUNTS.columns)


def generate_transactions(
    accounts: DataFrame,
    cards: DataFrame,
    past_transactions: DataFrame,
    day: date,
    seed: int,
    per_account: int = 2,
) -> DataFrame:
    """Generate a day of transactions for every account, with merchants from ``past_transactions``.

    Card purchases use one of the account's own cards.
    """
    merchant_ids = past_transactions.select("estabelecimento_id").dropna().distinct()
    merchants = materialize(
        with_global_row_number(merchant_ids, ["estabelecimento_id"], "_merchant")
    )
    rng = KeyedRandom(seed, "transacao_id")
    slots = accounts.selectExpr(
        "conta_id", f"explode(sequence(1, {per_account})) AS _slot"
    )
    df = with_columns(
        slots, transacao_id=f"concat_ws('_', 'TRX', conta_id, '{day:%Y%m%d}', _slot)"
    )
    df = with_columns(
        df,
        tipo_transacao=rng.any_of("type", TRANSACTIONS.allowed("tipo_transacao")),
        valor=f"CAST((500 + {rng.below('cents', 1_500_000)}) * 0.01 AS {MONEY})",
        status_transacao=rng.weighted("status", STATUS_WEIGHTS),
        data_transacao=_add_seconds(
            f"timestamp({literal(day)})", rng.below("time", _SECONDS_PER_DAY)
        ),
        _merchant=f"{rng.below('merchant', max(merchants.count(), 1))} + 1",
        canal_transacao=rng.any_of("channel", EVOLVED_VALUES[TRANSACTIONS]),
    )

    cards = materialize(cards.select("conta_id", "cartao_id"))
    with_card_count = lookup(
        df, summarize(cards, ["conta_id"], _cards="count(*)"), "conta_id"
    )
    with_card_index = with_columns(
        with_card_count,
        _card=f"if(tipo_transacao = 'COMPRA_CARTAO', {rng.below('card', '_cards')} + 1, NULL)",
        data_ingestao_origem=_add_seconds(
            "data_transacao", rng.below("delay", 3 * 3600)
        ),
    )
    numbered_cards = with_window_measures(
        split_hot_keys(cards, "conta_id"), ["cartao_id"], _card=row_number()
    ).rows()
    with_cards = lookup(with_card_index, numbered_cards, "conta_id", "_card")
    return lookup(with_cards, merchants, "_merchant").select(*TRANSACTIONS.columns)


def generate_risk_events(
    transactions: DataFrame, seed: int, per_thousand: int = 40
) -> DataFrame:
    """Generate a risk event, graded by score, within two minutes of each sampled transaction."""
    rng = KeyedRandom(seed, "transacao_id")
    sampled = transactions.filter(f"{rng.below('risk', 1000)} < {per_thousand}")
    return with_columns(sampled, _score=rng.below("score", 10_001)).selectExpr(
        "'RSK_' || transacao_id AS evento_risco_id",
        "transacao_id",
        f"{rng.any_of('event', RISK_EVENTS.allowed('tipo_evento'))} AS tipo_evento",
        f"CAST(_score * 0.0001 AS {SCORE}) AS score_risco",
        f"{score_level('_score * 0.01')} AS nivel_risco",
        f"{_add_seconds('data_transacao', rng.below('detection', 120) + ' + 1')} AS data_evento",
        "string(NULL) AS modelo_risco_versao",
    )


def generate_refunds(
    transactions: DataFrame, now: datetime, seed: int, per_thousand: int = 20
) -> DataFrame:
    """Fully refund a sample of approved transactions 1 to 30 days later, capped at ``now``."""
    rng = KeyedRandom(seed, "transacao_id")
    approved = transactions.filter(
        "status_transacao = 'APROVADA' AND valor IS NOT NULL"
    )
    refund_time = _add_seconds(
        "data_transacao",
        f"{_SECONDS_PER_DAY} + {rng.below('wait', 29 * _SECONDS_PER_DAY)}",
    )
    return approved.filter(f"{rng.below('refund', 1000)} < {per_thousand}").selectExpr(
        "'ESTO_' || transacao_id AS estorno_id",
        "transacao_id",
        "valor AS valor_estorno",
        f"{rng.any_of('reason', REFUNDS.allowed('motivo_estorno'))} AS motivo_estorno",
        f"{rng.any_of('outcome', REFUNDS.allowed('status_estorno'))} AS status_estorno",
        f"least({refund_time}, {literal(now)}) AS data_estorno",
        "string(NULL) AS origem_solicitacao",
    )


def _add_seconds(timestamp: str, seconds: str) -> str:
    return f"timestampadd(SECOND, {seconds}, {timestamp})"
