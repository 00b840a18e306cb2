from __future__ import annotations

from decimal import Decimal

import pytest

from lastro.entities import ACCOUNTS, TRANSACTIONS
from lastro.operators.rules import REASON
from lastro.plans import bronze, validation
from tests.feeds import make_df, make_layers, make_row
from tests.support import values


@pytest.mark.parametrize(
    ("changed", "reason"),
    [
        ({}, ""),
        ({"saldo": "3.1E19", "limite_credito": " 1.5E2 "}, ""),
        ({"conta_id": "  "}, "CAMPO_OBRIGATORIO:conta_id"),
        ({"limite_credito": " "}, "TIPO_NUMERICO_INVALIDO:limite_credito"),
        ({"saldo": " "}, "CAMPO_OBRIGATORIO:saldo | TIPO_NUMERICO_INVALIDO:saldo"),
        (
            {"data_atualizacao": "2026-02-30 10:00:00"},
            "TIMESTAMP_INVALIDO:data_atualizacao",
        ),
        (
            {
                "status_conta": "ativa",
                "data_abertura": "17/03/1991",
                "operacao_cdc": None,
            },
            "CAMPO_OBRIGATORIO:operacao_cdc | DATA_INVALIDA:data_abertura"
            " | DOMINIO_INVALIDO:status_conta",
        ),
    ],
)
def test_validation_reports_rejection_reasons(spark, changed, reason):
    result_df = validation.apply_validation_rules(
        make_df(spark, ACCOUNTS, [make_row(ACCOUNTS, **changed)]), ACCOUNTS
    )
    assert values(result_df, REASON) == [(reason,)]


def test_duplicates_are_flagged_only_within_same_batch(spark):
    rows = [
        make_row(ACCOUNTS, _source_file="b.csv"),
        make_row(ACCOUNTS),
        make_row(ACCOUNTS, batch=2),
    ]
    result_df = validation.apply_validation_rules(
        make_df(spark, ACCOUNTS, rows), ACCOUNTS
    )
    assert values(result_df, "_batch_id", "_source_file", REASON) == [
        ("batch_001", "a.csv", ""),
        ("batch_001", "b.csv", "REGISTRO_DUPLICADO"),
        ("batch_002", "a.csv", ""),
    ]


def test_record_hash_ignores_formatting_and_lineage(spark):
    equivalent_rows = [
        make_row(TRANSACTIONS, valor="1250.00", data_transacao="2026-03-01 00:00:00"),
        make_row(
            TRANSACTIONS, 2, valor="1.250E3", data_transacao="2026-03-01T00:00:00.000"
        ),
        make_row(TRANSACTIONS, 3, valor=" 1249.995 ", data_transacao="2026-3-1"),
        make_row(
            TRANSACTIONS, 4, valor="1250", data_transacao="2026-03-01 03:00:00+03:00"
        ),
    ]
    bronze_df = make_layers(spark, {TRANSACTIONS: equivalent_rows}).bronze(TRANSACTIONS)
    assert values(bronze_df, "valor") == [(Decimal("1250.00"),)] * 4
    assert len(set(values(bronze_df, bronze.RECORD_HASH))) == 1


def test_persisted_layers_preserve_values_and_are_overwritten_on_rerun(
    spark, warehouse
):
    rows = [
        make_row(ACCOUNTS, saldo=" 3.1E19"),
        make_row(ACCOUNTS, conta_id=None, saldo="x"),
    ]
    for _ in range(2):
        validation.validate_landing(
            warehouse, make_layers(spark, {ACCOUNTS: rows}).landing
        )
        bronze.load_bronze(warehouse)

    validated_df = warehouse.validated(ACCOUNTS).read()
    assert values(validated_df, "saldo", validation.ERRORS) == [(" 3.1E19", [])]
    assert values(warehouse.rejected(ACCOUNTS).read(), validation.ERRORS) == [
        (["CAMPO_OBRIGATORIO:conta_id", "TIPO_NUMERICO_INVALIDO:saldo"],)
    ]
    assert values(warehouse.bronze(ACCOUNTS).read(), "saldo", "_source_file") == [
        (None, "a.csv")
    ]
    lossy_casts_df = bronze.check_types(warehouse).filter("valores_perdidos > 0")
    assert values(lossy_casts_df, "coluna") == [("saldo",)]
    column_presence = {
        row[1:] for row in values(bronze.check_technical_columns(warehouse))
    }
    assert column_presence == {(True, False, False, True)}
