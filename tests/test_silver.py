from __future__ import annotations

import pytest

from lastro.entities import ACCOUNTS, CLIENTS, REFUNDS, TRANSACTIONS
from lastro.operators.checks import ChecksFailed
from lastro.operators.frames import with_columns
from lastro.operators.history import find_invalid_keys
from lastro.operators.rules import REASON
from lastro.plans import integrity, silver
from lastro.plans.silver_load import load_silver
from lastro.plans.validation import get_rejected_rows
from lastro.queries import silver as queries
from lastro.runtime.session import settings
from tests.feeds import make_layers, make_row
from tests.support import (
    LOW_HOT_KEY_THRESHOLD_CONFIG,
    at,
    query_expected_rows,
    table,
    values,
)


def make_cdc_row(day: int, batch: int, operation: str = "U", **overrides) -> dict:
    return make_row(
        CLIENTS,
        batch,
        data_atualizacao=f"2026-01-0{day}",
        operacao_cdc=operation,
        **overrides,
    )


def test_late_arriving_change_is_ordered_by_event_time(spark):
    changes = [
        make_cdc_row(1, 1, "I", cidade="A"),
        make_cdc_row(3, 2, cidade="C"),
        make_cdc_row(2, 3, cidade="B"),
    ]
    history = make_layers(spark, {CLIENTS: changes}).history(CLIENTS)
    assert values(
        history, "versao_registro", "cidade", "vigencia_fim", "registro_atual"
    ) == [
        (1, "A", at("2026-01-01 23:59:59.999999"), False),
        (2, "B", at("2026-01-02 23:59:59.999999"), False),
        (3, "C", None, True),
    ]


def test_redelivered_change_is_deduplicated_to_latest_batch(spark):
    history = make_layers(
        spark, {CLIENTS: [make_cdc_row(1, 1), make_cdc_row(1, 2)]}
    ).history(CLIENTS)
    assert values(history, "versao_registro", "_batch_id") == [(1, "batch_002")]


def test_soft_delete_stays_in_history_and_is_reversible(spark):
    layers = make_layers(
        spark, {CLIENTS: [make_cdc_row(1, 1, "I"), make_cdc_row(2, 1, "D")]}
    )
    flags = values(layers.history(CLIENTS), "registro_atual", "registro_excluido")
    assert flags == [(False, False), (True, True)]
    assert layers.live(CLIENTS).isEmpty()
    assert (
        make_layers(spark, {CLIENTS: [make_cdc_row(2, 1, "D"), make_cdc_row(3, 1)]})
        .live(CLIENTS)
        .count()
        == 1
    )


def test_deduplication_orders_by_event_time_before_batch(spark):
    deliveries = [
        make_row(TRANSACTIONS, 1, data_transacao="2026-03-02"),
        make_row(TRANSACTIONS, 2, data_transacao="2026-03-02"),
        make_row(TRANSACTIONS, 3, data_transacao="2026-03-01"),
    ]
    valid_df = make_layers(spark, {TRANSACTIONS: deliveries}).trusted(TRANSACTIONS)
    assert values(valid_df, "_batch_id") == [("batch_002",)]


@pytest.mark.parametrize(
    "config", [{}, LOW_HOT_KEY_THRESHOLD_CONFIG], ids=["ordinary", "hot"]
)
@pytest.mark.parametrize("file", ["a.csv", "b.csv"])
def test_quarantined_duplicate_is_excluded_from_history(spark, config, file):
    valid_row = make_row(CLIENTS, cpf="1", nome="A||B")
    same_hash_row = make_row(CLIENTS, cpf="1||A", nome="B", _source_file=file)
    with settings(spark, config):
        layers = make_layers(spark, {CLIENTS: [same_hash_row] * 10 + [valid_row]})
        assert (
            values(get_rejected_rows(layers.landing(CLIENTS), CLIENTS), "nome")
            == [("B",)] * 10
        )
        assert values(layers.history(CLIENTS), "nome") == [("A||B",)]


def test_one_second_past_24_hours_is_late_only_in_exact_mode(spark):
    timestamps = [
        [at("2026-03-01"), at(f"2026-03-02 00:00:{second:02d}")]
        for second in (0, 1, 18)
    ]
    df = table(
        spark, "data_transacao timestamp, data_ingestao_origem timestamp", *timestamps
    )
    for exact, expected in ((False, [False, False, True]), (True, [False, True, True])):
        assert [
            row[-1] for row in values(silver.with_delay(df, exact=exact))
        ] == expected


def test_orphans_list_all_missing_parents_and_cascade_to_children(spark):
    layers = make_layers(
        spark,
        {
            ACCOUNTS: [make_row(ACCOUNTS, operacao_cdc="D")],
            TRANSACTIONS: [
                make_row(TRANSACTIONS, transacao_id="no card"),
                make_row(TRANSACTIONS, transacao_id="blank card", cartao_id=" "),
                make_row(TRANSACTIONS, conta_id="cta_1", cartao_id="CAR_2"),
            ],
        },
    )
    assert values(layers.trusted(TRANSACTIONS), "transacao_id") == [("no card",)]
    assert values(layers.orphans(TRANSACTIONS), "transacao_id", REASON) == [
        ("TRX_1", "REFERENCIA_INVALIDA:conta_id | REFERENCIA_INVALIDA:cartao_id"),
        ("blank card", "REFERENCIA_INVALIDA:cartao_id"),
    ]
    assert values(layers.orphans(REFUNDS), REASON) == [
        ("REFERENCIA_INVALIDA:transacao_id",)
    ]


def test_finds_keys_with_history_corrupted_by_naive_append(spark):
    initial_layers = make_layers(
        spark,
        {
            CLIENTS: [
                make_cdc_row(1, 1),
                make_cdc_row(3, 1),
                make_cdc_row(1, 1, cliente_id="sound"),
            ]
        },
    )
    appended_df = initial_layers.history(CLIENTS).union(
        make_layers(spark, {CLIENTS: [make_cdc_row(2, 2)]}).history(CLIENTS)
    )
    assert values(find_invalid_keys(appended_df, "cliente_id")) == [("CLI_1", 3, 2, 3)]


def test_integrity_checks_detect_each_type_of_corruption(spark, warehouse):
    transactions = [
        make_row(TRANSACTIONS),
        make_row(TRANSACTIONS, transacao_id="orphan", conta_id="none"),
    ]
    load_silver(warehouse, make_layers(spark, {TRANSACTIONS: transactions}).deliveries)

    def corrupt_table(target, transform):
        target.replace(transform(target.read()))

    corrupt_table(warehouse.silver(CLIENTS), lambda df: df.union(df))
    corrupt_table(
        warehouse.silver(ACCOUNTS), lambda df: with_columns(df, operacao_cdc="'D'")
    )
    corrupt_table(
        warehouse.silver(TRANSACTIONS), lambda df: with_columns(df, late_arrival="true")
    )
    corrupt_table(warehouse.silver(REFUNDS), lambda df: df.union(df))
    corrupt_table(
        warehouse.orphans(TRANSACTIONS), lambda df: with_columns(df, **{REASON: "' '"})
    )

    failed_checks = integrity.check_silver(warehouse).filter("status = 'FAIL'")
    assert values(failed_checks, "table_name", "teste", "violacoes") == [
        ("quarantine_transacoes_referencia", "motivo", 1),
        ("silver_clientes", "registro_atual", 1),
        ("silver_clientes", "vigencia", 1),
        ("silver_contas", "exclusao_logica", 1),
        ("silver_estornos", "chave_unica", 1),
        ("silver_transacoes", "late_arrival", 1),
    ]
    with pytest.raises(ChecksFailed, match="vigencia on silver_clientes"):
        integrity.enforce_integrity(warehouse)


def reference_merge(data_dir, entity) -> list[dict]:
    """Return the expected result of upserting all rows into the first load, with merge actions."""
    merge_keys = silver.get_merge_keys(entity)
    target, source = (
        {
            tuple(r[key] for key in merge_keys): r
            for r in query_expected_rows(data_dir, f"silver_{entity.subject}", day)
        }
        for day in (queries.FIRST_LOAD, None)
    )

    def get_merge_action(key) -> str:
        if key in target and key in source:
            return "UNCHANGED" if target[key] == source[key] else "UPDATE"
        return "KEPT" if key in target else "INSERT"

    return [
        {**row, "acao": get_merge_action(key)} for key, row in (target | source).items()
    ]
