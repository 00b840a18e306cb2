"""Graph analytics: identity resolution, shared devices and account-merchant risk propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lastro.functions.text import (
    ascii_lower,
    extract_digits,
    is_blank,
    is_serial_number,
)
from lastro.operators.frames import with_columns, summarize
from lastro.operators.graphs import connected_components, nearest_sources
from lastro.operators.lookups import lookup, repeated_lookup
from lastro.runtime.scratch import IterationCheckpointer, materialize

TAX_NUMBER_DIGITS = 11
MIN_PHONE_DIGITS = 10


def identity_clusters(clients: DataFrame) -> DataFrame:
    """Cluster client IDs that share a tax number, phone or email, directly or transitively.

    IDs that share an identifier are linked to the lowest ID among them, avoiding pairwise edges.
    """
    clients = clients.filter(is_serial_number("cliente_id"))
    cpf = extract_digits("cpf")
    phone = extract_digits("telefone")
    email = ascii_lower("trim(email)")
    identifier_exprs = (
        f"if(length({cpf}) = {TAX_NUMBER_DIGITS}, 'cpf:' || {cpf}, NULL)",
        f"if(length({phone}) >= {MIN_PHONE_DIGITS}, 'telefone:' || {phone}, NULL)",
        f"if(contains(email, '@'), 'email:' || {email}, NULL)",
    )
    identifiers = clients.selectExpr(
        "cliente_id AS node",
        f"explode(array_compact(array({', '.join(identifier_exprs)}))) AS identifier",
    )
    id_bounds = summarize(
        identifiers, ["identifier"], neighbour="min(node)", greatest="max(node)"
    )
    edges = lookup(
        identifiers,
        id_bounds.filter("neighbour <> greatest"),
        "identifier",
        how="inner",
    )

    components = connected_components(edges).toDF("cliente_id", "grupo_id")
    client_ids = (
        clients.select("cliente_id").distinct().join(components, "cliente_id", "left")
    )
    clustered = with_columns(client_ids, grupo_id="coalesce(grupo_id, cliente_id)")
    member_counts = summarize(components, ["grupo_id"], others="count(*)")
    return lookup(clustered, member_counts, "grupo_id").selectExpr(
        "cliente_id", "grupo_id", "coalesce(others, 0) + 1 AS tamanho_grupo"
    )


def device_exposure(transactions: DataFrame, risk_decisions: DataFrame) -> DataFrame:
    """Count shared-device hops from each account to the nearest one with a blocked transaction.

    Devices are modeled as nodes, so a widely shared device such as a kiosk adds one edge per account.
    """
    transactions = transactions.filter(is_serial_number("conta_id"))
    block_decisions = risk_decisions.filter(
        f"decisao = 'BLOQUEAR' AND NOT {is_blank('transacao_id')}"
    )
    blocked_transactions = lookup(
        transactions,
        block_decisions.select("transacao_id").distinct(),
        "transacao_id",
        how="left_semi",
    )

    with_device = transactions.filter(f"NOT {is_blank('device_id')}")
    account_devices = with_device.select("conta_id", "device_id").distinct()
    shared_devices = account_devices.groupBy("device_id").count().filter("count > 1")
    edges = lookup(
        account_devices, shared_devices, "device_id", how="inner"
    ).selectExpr("'A' || conta_id AS node", "'D' || device_id AS neighbour")

    distances = nearest_sources(
        edges, blocked_transactions.selectExpr("'A' || conta_id AS node")
    )
    return distances.filter("startswith(node, 'A')").selectExpr(
        "substring(node, 2) AS conta_id",
        "CAST(distance DIV 2 AS INT) AS saltos",
        "substring(source, 2) AS conta_origem",
    )


def propagate_risk(
    fact: DataFrame, iterations: int = 10, prior_weight: float = 0.5
) -> DataFrame:
    """Propagate risk scores over the bipartite graph of accounts and merchants.

    An account's prior is its fraction of high-risk or refunded payments. Each iteration sets a
    merchant's score to the mean of its accounts' scores, then blends an account's prior with the
    mean of its merchants' scores. Both means are weighted by payment count. The edges are shuffled
    once per join key rather than on every iteration.
    """
    if iterations < 1:
        raise ValueError("risk must be propagated at least once")
    edges = materialize(
        summarize(
            fact.filter("estabelecimento_id IS NOT NULL"),
            ["conta_id", "estabelecimento_id"],
            payments="count(*)",
            risky="count_if(nivel_risco = 'ALTO' OR possui_estorno)",
        )
    )
    prior = "sum(risky) / sum(payments)"
    weighted_mean = "sum(payments * score) / sum(payments)"
    blended_score = f"{prior_weight}D * {prior} + {1 - prior_weight}D * {weighted_mean}"
    checkpointer = IterationCheckpointer(keep=2)

    def aggregate_scores(
        messages: DataFrame, group_col: str, score_expr: str
    ) -> DataFrame:
        scores = summarize(
            messages, [group_col], payments="sum(payments)", score=score_expr
        )
        return checkpointer.advance(scores)

    accounts = summarize(edges, ["conta_id"], score=prior)
    with (
        repeated_lookup(edges, "conta_id") as join_on_account,
        repeated_lookup(edges, "estabelecimento_id") as join_on_merchant,
    ):
        for _ in range(iterations):
            messages = join_on_account(accounts.drop("payments"))
            merchants = aggregate_scores(messages, "estabelecimento_id", weighted_mean)
            accounts = aggregate_scores(
                join_on_merchant(merchants.drop("payments")), "conta_id", blended_score
            )
    accounts = accounts.selectExpr("'CONTA'", "*")
    merchants = merchants.selectExpr("'ESTABELECIMENTO'", "*")
    return accounts.union(merchants).toDF(
        "tipo", "chave", "quantidade_transacoes", "score"
    )
