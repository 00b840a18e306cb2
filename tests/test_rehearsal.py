"""Test synthetic daily batches by checking how the next load processes them."""

from __future__ import annotations

from datetime import date

import pytest

from lastro import cli
from lastro.entities import ACCOUNTS, CLIENTS, ENTITIES, EVENTS, OPERATION, TRANSACTIONS
from lastro.operators.rules import REASON
from lastro.plans import rehearsal, rehearsal_day, validation
from lastro.plans.layers import Layers
from lastro.queries.rehearsal import derive_change_batch, derive_transaction_batch
from lastro.queries.silver import build_silver_warehouse
from lastro.runtime.concurrency import map_concurrently
from lastro.runtime.scratch import materialize
from lastro.sources.drop_folder import DropFolder
from lastro.sources.feeds import Feeds
from tests.support import values

DAY = date(2026, 7, 21)


@pytest.fixture(scope="module")
def loaded(spark, small_dir):
    return build_silver_warehouse(spark, small_dir)


def read_batches(folder: DropFolder) -> dict:
    batches = map_concurrently(
        folder.spark, ENTITIES, lambda entity: materialize(folder.read(entity))
    )
    return dict(zip(ENTITIES, batches))


def make_layers_with_batches(feeds: Feeds, batches: dict) -> Layers:
    def read_landing(entity):
        existing_df = feeds.landing(entity)
        return existing_df.union(batches[entity].select(*existing_df.columns))

    return Layers(read_landing)


def test_normal_day_passes_validation_without_orphans(spark, small_dir, loaded):
    folder = DropFolder(spark)
    rehearsal_day.publish_ordinary_day(loaded, folder, DAY)
    batches = read_batches(folder)
    for entity, df in batches.items():
        assert set(values(validation.apply_validation_rules(df, entity), REASON)) == {
            ("",)
        }

    layers = make_layers_with_batches(Feeds(spark, small_dir), batches)
    for entity in EVENTS:
        assert (DAY,) not in values(layers.orphans(entity), "_processing_date")
    new_clients, new_account_owners = (
        set(values(batches[entity].filter(f"{OPERATION} = 'I'"), "cliente_id"))
        for entity in (CLIENTS, ACCOUNTS)
    )
    assert set() < new_account_owners <= new_clients


def test_cdc_batch_is_written_with_sequence_numbers(spark, small_dir, tmp_path):
    for _ in range(2):
        batch_df = derive_change_batch(spark, small_dir, destination=str(tmp_path))
    written_df = DropFolder(spark, str(tmp_path)).read(ACCOUNTS)
    assert values(written_df.selectExpr("bigint(cdc_sequence)", "conta_id")) == values(
        batch_df, "cdc_sequence", "conta_id"
    )


def test_injected_faults_trigger_every_targeted_rule(
    spark, small_dir, loaded, tmp_path
):
    command = [
        "rehearse",
        loaded.root.path,
        str(tmp_path),
        "--day",
        str(DAY),
        "--faults",
    ]
    assert cli.main(command) == 0
    batches = read_batches(DropFolder(spark, str(tmp_path)))
    for entity, df in batches.items():
        reasons = " ".join(
            reason
            for (reason,) in values(
                validation.apply_validation_rules(df, entity), REASON
            )
        )
        assert validation.DUPLICATE in reasons
        for column, value in rehearsal.INVALID_VALUES[entity].items():
            is_unknown_parent = value is not None and value.endswith("INEXISTENTE")
            assert (f":{column}" in reasons) != is_unknown_parent

    layers = make_layers_with_batches(Feeds(spark, small_dir), batches)
    for entity in EVENTS:
        assert (DAY,) in values(layers.orphans(entity), "_processing_date")
    assert (DAY, True) in values(
        layers.trusted(TRANSACTIONS), "_processing_date", "late_arrival"
    )
