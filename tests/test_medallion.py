from __future__ import annotations

import pytest

from lastro import cli
from lastro.entities import ACCOUNTS, ENTITIES, EVENTS, REFUNDS, TRANSACTIONS
from lastro.plans import gold, medallion, silver
from lastro.plans.audit import LOG_TABLE
from lastro.plans.validation import summarize_validation
from lastro.sources.drop_folder import DropFolder
from lastro.sources.tables import Table
from lastro.sources.warehouse import Warehouse
from tests import feeds
from tests.support import query_expected_rows, records, values


def reference_landing_rows(data_dir) -> dict[str, list[dict]]:
    """Return the records in the archived files as rows of the six feed tables."""
    tables = {entity.name: [] for entity in ENTITIES}
    for line in query_expected_rows(data_dir, "batch_fields"):
        if line["record"]:
            fields = {
                name: value or None
                for name, value in zip(line["header"], line["fields"])
            }
            lineage = {"_processing_date": line["day"], "_batch_id": line["batch"]}
            tables[line["entidade"]].append(
                {**fields, **lineage, "_source_file": line["parts"][3]}
            )
    return tables


def snapshot_warehouse(warehouse: Warehouse) -> dict[str, list[tuple]]:
    """Collect the rows of every layer by table name, excluding processing timestamps."""
    layers = ("landing", "quarantine", "bronze", "silver", "gold")
    return {
        table.name: values(
            table.read(), *(c for c in table.schema.names if "_timestamp" not in c)
        )
        for layer in layers
        for table in warehouse.tables(layer)
    }


@pytest.fixture
def break_once(monkeypatch):
    """Make the next write of each named table fail after its files are staged."""
    original_stage = Table.stage
    tables_to_fail = set()

    def stage_then_fail(table, *args):
        staged = original_stage(table, *args)
        if table.name in tables_to_fail:
            tables_to_fail.remove(table.name)
            raise OSError(f"lost the disk under {table.name}")
        return staged

    monkeypatch.setattr(Table, "stage", stage_then_fail)
    return lambda *names: tables_to_fail.update(names)


def test_incremental_load_logs_per_run_counts_and_resolves_orphans(
    spark, warehouse, tmp_path, monkeypatch
):
    tables = {entity.name: [feeds.make_row(entity)] for entity in ENTITIES}
    tables["transacoes"] = [feeds.make_row(TRANSACTIONS, conta_id="CTA_LATE")]
    folder = DropFolder(
        spark, feeds.write_files(tmp_path / "drop", feeds.build_csv_files(tables))
    )
    original_replace = Table.replace

    def replace_failing_on_refunds(table, *args, **kwargs):
        if table.name == "silver_estornos":
            raise OSError("stopped between the orphans and their Silver table")
        original_replace(table, *args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="stopped between"
    ):
        patched.setattr(Table, "replace", replace_failing_on_refunds)
        medallion.run_incrementally(folder, warehouse)
    medallion.run_incrementally(folder, warehouse)
    assert [warehouse.orphans(entity).read().count() for entity in EVENTS] == [1, 1, 1]

    tables["contas_cdc"].append(feeds.make_row(ACCOUNTS, 2, conta_id="CTA_LATE"))
    feeds.write_files(tmp_path / "drop", feeds.build_csv_files(tables))
    log = (
        medallion.run_incrementally(folder, warehouse)
        .records()
        .filter("layer = 'silver'")
    )
    assert [warehouse.orphans(entity).read().count() for entity in EVENTS] == [0, 0, 0]
    assert values(
        log, "entity_name", "batch_id", "records_read", "records_written"
    ) == [
        ("contas_cdc", "batch_002", 1, 1),
        ("estornos", "batch_001", 0, 1),
        ("eventos_risco", "batch_001", 0, 1),
        ("transacoes", "batch_001", 0, 1),
    ]


def test_cli_commands_end_to_end(spark, warehouse, tmp_path, capsys):
    tables = {entity.name: [feeds.make_row(entity)] for entity in ENTITIES}
    tables["transacoes"].append(
        feeds.make_row(TRANSACTIONS, transacao_id="bad", valor="47,9")
    )
    drop_path = feeds.write_files(tmp_path / "drop", feeds.build_csv_files(tables))
    warehouse_path = warehouse.root.path

    assert cli.main(["load", drop_path, warehouse_path]) == 0
    first_snapshot = snapshot_warehouse(warehouse)
    assert cli.main(["load", drop_path, warehouse_path]) == 0
    assert snapshot_warehouse(warehouse) == first_snapshot
    assert (
        warehouse.audit(LOG_TABLE).read().select("execution_id").distinct().count() == 2
    )

    capsys.readouterr()
    assert (
        cli.main(
            [
                "sql",
                warehouse_path,
                "SELECT _quarantine_reason FROM quarantine_transacoes",
            ]
        )
        == 0
    )
    assert cli.main(["inspect", drop_path, "inventory"]) == 0
    stdout = capsys.readouterr().out
    assert "TIPO_NUMERICO_INVALIDO:valor" in stdout
    assert "estornos/data=2026-07-01/lote=batch_001" in stdout
    assert cli.main(["rejected", warehouse_path, "transacoes"]) == 0
    assert "|TIPO_NUMERICO_INVALIDO:valor|bad " in capsys.readouterr().out

    assert cli.main(["reprocess", warehouse_path]) == 0
    assert ("bad",) in values(warehouse.silver(TRANSACTIONS).read(), "transacao_id")

    tables["transacoes"].append(
        feeds.make_row(TRANSACTIONS, 2, transacao_id="negative", valor="-1")
    )
    feeds.write_files(tmp_path / "drop", feeds.build_csv_files(tables))
    assert cli.main(["load", drop_path, warehouse_path]) == 1
    assert cli.main(["gate", warehouse_path]) == 1
    assert (
        cli.main(["report", warehouse_path, "kpis", "--output", str(tmp_path / "kpis")])
        == 0
    )
    assert values(
        spark.read.parquet(str(tmp_path / "kpis")), "quantidade_transacoes"
    ) == [(3,)]
