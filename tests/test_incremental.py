"""Rows moving between the Silver and orphan tables must survive a failure at any write."""

from __future__ import annotations

from functools import partial
from itertools import count

import pytest

from lastro.entities import REFUNDS, TRANSACTIONS
from lastro.plans import gold, incremental, quality
from lastro.plans.silver_load import load_silver, stored_keys
from lastro.sources.tables import Table
from tests.feeds import make_layers, make_row
from tests.support import table, values


def make_refund(refund_id: str, transaction_id: str, day: int) -> dict:
    refund_date = f"2026-03-0{day}"
    return make_row(
        REFUNDS,
        day,
        estorno_id=refund_id,
        transacao_id=transaction_id,
        data_estorno=refund_date,
    )


def collect_stored_refunds(warehouse) -> list[list[tuple]]:
    tables = (warehouse.silver(REFUNDS), warehouse.orphans(REFUNDS))
    return [
        values(refund_table.read(), "estorno_id", "_batch_id")
        for refund_table in tables
    ]


@pytest.mark.parametrize("writes_before_stop", [1, 2])
def test_stored_rows_move_between_silver_and_orphans_when_parents_change(
    spark, warehouse, monkeypatch, writes_before_stop
):
    def upsert_refunds(day: int, valid_parent_id: str) -> None:
        layers = make_layers(
            spark,
            {REFUNDS: [make_refund("down", "A", day), make_refund("up", "B", day)]},
        )
        parent_keys = table(spark, "transacao_id string", [valid_parent_id])
        deliveries = incremental.Deliveries(
            layers.bronze(REFUNDS), layers.bronze(REFUNDS).limit(0)
        )
        incremental.upsert_events(warehouse, REFUNDS, deliveries, lambda _: parent_keys)

    original_commit = Table._commit
    write_counter = count(1)

    def commit_then_fail(*args):
        original_commit(*args)
        if next(write_counter) == writes_before_stop:
            raise OSError("stopped")

    upsert_refunds(2, "A")
    assert collect_stored_refunds(warehouse) == [
        [("down", "batch_002")],
        [("up", "batch_002")],
    ]
    monkeypatch.setattr(Table, "_commit", commit_then_fail)
    with pytest.raises(OSError, match="stopped"):
        upsert_refunds(1, "B")
    upsert_refunds(1, "B")
    assert collect_stored_refunds(warehouse) == [
        [("up", "batch_002")],
        [("down", "batch_002")],
    ]


def test_row_retained_by_full_load_does_not_overwrite_newer_orphan(spark, warehouse):
    transactions = [
        make_row(TRANSACTIONS),
        make_row(TRANSACTIONS, 2, conta_id="unknown"),
    ]
    refunds = [make_refund("revised", "TRX_1", 1), make_refund("revised", "TRX_2", 2)]
    for num_batches in (1, 2):
        rows_by_entity = {
            TRANSACTIONS: transactions[:num_batches],
            REFUNDS: refunds[:num_batches],
        }
        load_silver(warehouse, make_layers(spark, rows_by_entity).deliveries)
    assert collect_stored_refunds(warehouse) == [
        [("revised", "batch_001")],
        [("revised", "batch_002")],
    ]

    recheck_ids = incremental.get_ids_to_recheck(warehouse, REFUNDS)
    get_parent_keys = partial(stored_keys, warehouse)
    empty_df = warehouse.silver(REFUNDS).read().limit(0)
    empty_deliveries = incremental.Deliveries(empty_df, empty_df)
    incremental.upsert_events(
        warehouse, REFUNDS, empty_deliveries, get_parent_keys, recheck=recheck_ids
    )
    assert collect_stored_refunds(warehouse) == [[], [("revised", "batch_002")]]


def test_gold_excludes_retained_row_that_became_an_orphan(spark, warehouse):
    transactions = [
        make_row(TRANSACTIONS, transacao_id="sound"),
        make_row(TRANSACTIONS),
    ]
    for updates in ([], [make_row(TRANSACTIONS, 2, conta_id="unknown")]):
        load_silver(
            warehouse,
            make_layers(spark, {TRANSACTIONS: transactions + updates}).deliveries,
        )
    gold.build_gold(warehouse)

    assert values(warehouse.silver(TRANSACTIONS).read(), "transacao_id") == [
        ("TRX_1",),
        ("sound",),
    ]
    assert values(warehouse.gold(gold.FACT).read(), "transacao_id") == [("sound",)]
    assert values(warehouse.audit(gold.RECONCILIATION).read()) == [(1, 1, 0)]
    assert set(values(quality.check_gold(warehouse), "status")) == {("PASS",)}
