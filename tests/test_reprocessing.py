"""Test quarantine reprocessing. The malformed values in this file are synthetic."""

from __future__ import annotations

from decimal import Decimal

import pytest

from lastro.entities import ACCOUNTS
from lastro.operators.rules import REASON
from lastro.plans import reprocessing, validation
from lastro.plans.bronze import RECORD_HASH, load_bronze
from lastro.queries.validation import quarantine_reprocess
from lastro.sources.tables import Table
from tests.feeds import make_df, make_layers, make_row
from tests.support import query_expected_rows, records, values

ROWS = [
    make_row(ACCOUNTS),
    make_row(ACCOUNTS, status_conta="ativa"),
    make_row(ACCOUNTS, 2, status_conta="ativa"),
    make_row(ACCOUNTS, 2, status_conta="ativa"),
    make_row(ACCOUNTS, saldo="7,5"),
    make_row(ACCOUNTS, saldo="R$ 7.5"),
    make_row(ACCOUNTS, saldo="8,5", cliente_id=" "),
]


@pytest.fixture
def loaded(spark, warehouse):
    validation.validate_landing(warehouse, make_layers(spark, {ACCOUNTS: ROWS}).landing)
    load_bronze(warehouse)
    return warehouse


def assert_released_once(warehouse) -> None:
    assert values(
        warehouse.bronze(ACCOUNTS).read(), "_batch_id", "saldo", "_source_file"
    ) == [
        ("batch_001", Decimal("7.50"), "a.csv"),
        ("batch_001", Decimal("10.00"), "a.csv"),
        ("batch_002", Decimal("10.00"), "a.csv"),
    ]
    validated_df = warehouse.validated(ACCOUNTS).read()
    assert (
        values(validated_df, "status_conta", validation.ERRORS) == [("ATIVA", [])] * 3
    )
    rejected = values(warehouse.rejected(ACCOUNTS).read(), "status_conta", "saldo")
    assert (
        len(rejected) == 4
        and rejected.count(("ativa", "10.00")) == 2
        and ("ATIVA", "8,5") in rejected
    )
    assert values(
        warehouse.released(ACCOUNTS).read(), f"{reprocessing.ORIGINAL}.{REASON}"
    ) == [
        ("DOMINIO_INVALIDO:status_conta",),
        ("TIPO_NUMERICO_INVALIDO:saldo",),
    ]


@pytest.mark.parametrize(
    ("column", "written", "mended", "reason"),
    [
        ("saldo", " R$  1.234.567,89 ", "1234567.89", ""),
        ("saldo", "R$80.00", "80.00", ""),
        ("saldo", "1,234.5", "1.234.5", "TIPO_NUMERICO_INVALIDO:saldo"),
        ("saldo", " ", None, "CAMPO_OBRIGATORIO:saldo"),
        ("saldo", " 12.5 ", " 12.5 ", ""),
        ("limite_credito", "  ", None, ""),
        ("status_conta", " encerrada", "ENCERRADA", ""),
        ("status_conta", "ativá", "ATIVá", "DOMINIO_INVALIDO:status_conta"),
        ("data_abertura", "17/03/1991", "1991-03-17", ""),
        ("data_abertura", "30/02/1991", "1991-02-30", "DATA_INVALIDA:data_abertura"),
        ("data_atualizacao", "01/03/2026 10:00:00", "2026-03-01 10:00:00", ""),
    ],
)
def test_repairs_and_revalidates_rejected_rows(spark, column, written, mended, reason):
    df = make_df(
        spark, ACCOUNTS, [make_row(ACCOUNTS, operacao_cdc="u", **{column: written})]
    )
    rejected_df = validation.with_validation_metadata(
        validation.apply_validation_rules(df, ACCOUNTS)
    )
    assert values(
        reprocessing.repair_rejected_rows(rejected_df, ACCOUNTS), column, REASON
    ) == [(mended, reason)]


def test_repaired_valid_rows_are_released_once(loaded):
    results_df = reprocessing.reprocess_quarantine(loaded)
    assert values(results_df, "_batch_id", "liberado", REASON) == [
        ("batch_001", False, "CAMPO_OBRIGATORIO:cliente_id"),
        ("batch_001", False, validation.DUPLICATE),
        ("batch_001", False, validation.DUPLICATE),
        ("batch_001", True, None),
        ("batch_002", True, None),
    ]
    bronze_hashes = values(loaded.bronze(ACCOUNTS).read(), RECORD_HASH)
    assert set(values(results_df, RECORD_HASH)) == {(None,), *bronze_hashes}
    rerun_df = reprocessing.reprocess_quarantine(loaded)
    assert values(rerun_df) == values(results_df.filter("NOT liberado"))
    assert_released_once(loaded)


def test_reprocessing_recovers_from_failure_after_each_write(loaded, monkeypatch):
    original_commit = Table._commit
    failed_tables = set()

    def commit_then_fail_once(table, *args):
        original_commit(table, *args)
        if table.name.endswith(ACCOUNTS.name) and table.name not in failed_tables:
            failed_tables.add(table.name)
            raise OSError("stopped")

    monkeypatch.setattr(Table, "_commit", commit_then_fail_once)
    monkeypatch.setattr(reprocessing, "ENTITIES", [ACCOUNTS])
    for _ in range(4):
        with pytest.raises(OSError, match="stopped"):
            reprocessing.reprocess_quarantine(loaded)
    reprocessing.reprocess_quarantine(loaded)
    assert_released_once(loaded)


def test_query_revalidates_all_non_duplicate_quarantined_rows(
    spark, small_dir, tmp_path
):
    results = records(quarantine_reprocess(spark, small_dir, str(tmp_path)))
    reasons = [row[REASON] for row in query_expected_rows(small_dir, "verdicts")]
    assert len(results) == sum(
        bool(reason) and validation.DUPLICATE not in reason for reason in reasons
    )
    assert all(
        r["liberado"] == (r[REASON] is None) == (r[RECORD_HASH] is not None)
        for r in results
    )
    rejected_count = sum(not row["liberado"] for row in results)
    assert 0 < rejected_count < len(results)
    rerun_df = quarantine_reprocess(spark, small_dir, str(tmp_path))
    assert values(rerun_df, "liberado") == [(False,)] * rejected_count
