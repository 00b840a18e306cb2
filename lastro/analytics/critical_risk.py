"""Measure the impact of leaving critical events unranked in the risk data product."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lastro.operators.frames import with_columns, summarize
from lastro.plans.products import count_at_risk_level, risk_class


def reclassify_critical(fact: DataFrame, risk_events: DataFrame) -> DataFrame:
    """Return the published and revised risk class of each client with critical events.

    The revised class treats critical events as high risk.
    """
    critical_ids = (
        risk_events.filter("nivel_risco = 'CRITICO'").select("transacao_id").distinct()
    )
    flagged = fact.join(
        with_columns(critical_ids, _critical="true"), "transacao_id", "left"
    )
    revised = with_columns(flagged, _revised="if(_critical, 'ALTO', nivel_risco)")
    client_risk = summarize(
        revised.filter("cliente_id IS NOT NULL"),
        ["cliente_id"],
        transacoes_criticas="count(_critical)",
        alto_risco_atual=count_at_risk_level("ALTO"),
        alto_risco_revisto=count_at_risk_level("ALTO", "_revised"),
        classificacao_atual=risk_class(),
        classificacao_revista=risk_class("_revised"),
    )
    affected_clients = client_risk.filter("transacoes_criticas > 0")
    return with_columns(
        affected_clients, reclassificado="classificacao_atual <> classificacao_revista"
    )
