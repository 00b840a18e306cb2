"""Test streaming jobs for recovery after any write and for arbitrary micro-batch boundaries."""

from __future__ import annotations

from datetime import date
from functools import partial
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lastro.entities import ACCOUNTS, REFUNDS, RISK_EVENTS, TRANSACTIONS
from lastro.plans import silver, validation
from lastro.runtime.session import settings
from lastro.sources.drop_folder import DropFolder
from lastro.sources.tables import Table
from lastro.streaming import monitors
from lastro.streaming.layers import (
    event_upsert_job,
    history_job,
    build_landing_job,
    validation_job,
)
from tests import feeds
from tests.support import assert_same_rows, at, query_expected_rows, values


class ManualStream:
    """A Parquet file stream for one entity, with rows added manually by the test."""

    def __init__(self, spark, folder, entity):
        self.folder = folder / entity.name
        self.schema = feeds.get_arrow_schema(entity.name)
        self.folder.mkdir()
        reader = spark.readStream.schema(feeds.make_df(spark, entity, []).schema)
        self.stream = reader.parquet(str(self.folder))

    def deliver(self, *rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            pa.Table.from_pylist(rows, self.schema),
            self.folder / f"{file_index}.parquet",
        )


@pytest.fixture(scope="module")
def tables():
    return feeds.generate_edge_case_tables(seed=11)


@pytest.fixture(scope="module")
def data_dir(tables, tmp_path_factory):
    return feeds.write_tables(tmp_path_factory.mktemp("streamed"), tables)


@pytest.fixture
def stream_with_stops(spark, tmp_path, tables, monkeypatch):
    """Stream rows in three batches, failing once after each table's commit in the second batch."""

    def run(make_job, *entities):
        sources = {entity: ManualStream(spark, tmp_path, entity) for entity in entities}
        original_commit = Table._commit
        failed_tables = set()

        def commit_and_fail_once(table, *args):
            original_commit(table, *args)
            if table.name not in failed_tables:
                failed_tables.add(table.name)
                raise OSError("stopped")

        def try_run_job() -> bool:
            try:
                make_job(*(source.stream for source in sources.values())).catch_up()
            except StreamingQueryException as error:
                assert "stopped" in str(error)
                return False
            return True

        for batch_index in range(3):
            for entity, source in sources.items():
                source.deliver(*tables[entity.name][batch_index::3])
            monkeypatch.setattr(
                Table,
                "_commit",
                commit_and_fail_once if batch_index == 1 else original_commit,
            )
            assert any(try_run_job() for _ in range(5))
        assert failed_tables

    return run


def test_validation_job_recovers_from_failures(warehouse, data_dir, stream_with_stops):
    stream_with_stops(partial(validation_job, warehouse, TRANSACTIONS), TRANSACTIONS)
    counts_df = validation.count_validation_results(warehouse, TRANSACTIONS)
    assert_same_rows(
        counts_df, query_expected_rows(data_dir, "stream_validate_transactions")
    )


@pytest.mark.parametrize("order", [1, -1], ids=["valid_copy_first", "valid_copy_last"])
@pytest.mark.parametrize(
    "entity", [ACCOUNTS, TRANSACTIONS], ids=lambda entity: entity.name
)
def test_duplicate_with_later_processing_date_is_ignored(
    spark, warehouse, tmp_path, entity, order
):
    original = feeds.make_row(entity)
    later_batch_row = feeds.make_row(entity, batch=5)
    duplicate = original | {"_processing_date": date(2026, 7, 9)}
    source = ManualStream(spark, tmp_path, entity)
    known_keys = feeds.make_layers(spark, {}).known_keys
    if entity.is_change_log:
        job = history_job(warehouse, entity, source.stream)
    else:
        job = event_upsert_job(warehouse, entity, known_keys, source.stream)
    for rows in [[original], [duplicate, later_batch_row]][::order]:
        source.deliver(*rows)
        job.catch_up()
    assert values(warehouse.silver(entity).read(), "_processing_date") == [
        (date(2026, 7, 5),)
    ]


def test_history_job_preserves_batch_loaded_versions(spark, warehouse, tmp_path):
    batch_history_df = feeds.make_layers(spark, {}).history(ACCOUNTS)
    warehouse.silver(ACCOUNTS).replace(silver.stamped(batch_history_df))
    source = ManualStream(spark, tmp_path, ACCOUNTS)
    source.deliver(feeds.make_row(ACCOUNTS, batch=2, saldo="20"))
    history_job(warehouse, ACCOUNTS, source.stream).catch_up()
    history_df = warehouse.silver(ACCOUNTS).read()
    assert values(history_df, "versao_registro", "saldo") == [(1, 10), (2, 20)]


def test_job_settings_do_not_modify_session_config(spark, warehouse, tmp_path):
    source = ManualStream(spark, tmp_path, TRANSACTIONS)
    source.deliver(feeds.make_row(TRANSACTIONS))
    with settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        job = monitors.freshness_job(warehouse, source.stream)
        with patch.object(spark.conf, "set", side_effect=AssertionError):
            job.catch_up()
    assert len((warehouse.root / f"streams/{monitors.FRESHNESS}/state/0").names()) == 8


def test_freshness_job_recovers_from_failures(warehouse, data_dir, stream_with_stops):
    stream_with_stops(partial(monitors.freshness_job, warehouse), TRANSACTIONS)
    freshness_df = warehouse.audit(monitors.FRESHNESS).read()
    assert_same_rows(
        freshness_df, query_expected_rows(data_dir, "stream_hourly_freshness")
    )


def test_risk_alert_job_recovers_from_failures(warehouse, data_dir, stream_with_stops):
    stream_with_stops(
        partial(monitors.risk_alert_job, warehouse), TRANSACTIONS, RISK_EVENTS
    )
    assert_same_rows(
        warehouse.gold(monitors.ALERTS).read(),
        query_expected_rows(data_dir, "stream_risk_alerts"),
    )


def test_denied_burst_job_recovers_from_failures(
    warehouse, data_dir, stream_with_stops
):
    stream_with_stops(partial(monitors.denied_burst_job, warehouse), TRANSACTIONS)
    assert_same_rows(
        monitors.get_denial_bursts(warehouse),
        query_expected_rows(data_dir, "stream_denied_bursts"),
    )


def test_late_denial_merges_two_sessions(spark, warehouse, tmp_path):
    def make_denied_row(minute: int) -> dict:
        timestamp = f"2026-03-01 10:{minute:02d}:00"
        return feeds.make_row(
            TRANSACTIONS, status_transacao="NEGADA", data_transacao=timestamp
        )

    source = ManualStream(spark, tmp_path, TRANSACTIONS)
    job = monitors.denied_burst_job(warehouse, source.stream)
    source.deliver(
        make_denied_row(0), make_denied_row(1), make_denied_row(11), make_denied_row(12)
    )
    job.catch_up()
    assert monitors.get_denial_bursts(warehouse).isEmpty()
    source.deliver(make_denied_row(6), make_denied_row(1))
    job.catch_up()
    assert values(monitors.get_denial_bursts(warehouse)) == [
        ("CTA_1", at("2026-03-01 10:00"), at("2026-03-01 10:12"), 5)
    ]


@pytest.fixture
def folders_read(monkeypatch) -> set[str]:
    """Record the table folders included in planned scans, as TABLE/FOLDER."""
    original_read = Table.read_folders
    scanned_folders = set()

    def spy_read_folders(table, folders, *args):
        scanned_folders.update(f"{table.name}/{folder}" for folder in folders)
        return original_read(table, folders, *args)

    monkeypatch.setattr(Table, "read_folders", spy_read_folders)
    return scanned_folders


def get_partition_months(folders: set[str]) -> set[str]:
    return {
        month
        for folder in folders
        for month in folder.partition("part=")[2].split("to")
    }


def test_late_risk_event_is_joined_with_partition_pruning(
    spark, warehouse, tmp_path, folders_read
):
    transactions = ManualStream(spark, tmp_path, TRANSACTIONS)
    events = ManualStream(spark, tmp_path, RISK_EVENTS)
    job = monitors.risk_alert_job(warehouse, transactions.stream, events.stream)
    timestamps = ("2025-11-05 10:00:00", "2026-01-31 23:30:00", "2026-06-05 10:00:00")
    transactions.deliver(
        *(feeds.make_row(TRANSACTIONS, data_transacao=ts) for ts in timestamps)
    )
    events.deliver(
        feeds.make_row(RISK_EVENTS, nivel_risco="ALTO", data_evento=timestamps[2])
    )
    job.catch_up()
    folders_read.clear()
    events.deliver(
        feeds.make_row(
            RISK_EVENTS, nivel_risco="ALTO", data_evento="2026-02-01 00:30:00"
        )
    )
    job.catch_up()
    assert get_partition_months(folders_read) == {"202601", "202602"}
    alerts_df = warehouse.gold(monitors.ALERTS).read()
    assert values(alerts_df, "data_transacao") == [(at(ts),) for ts in timestamps[1:]]


def test_late_denial_extends_session_with_partition_pruning(
    spark, warehouse, tmp_path, folders_read
):
    def make_denied_rows(*timestamps: str) -> list[dict]:
        return [
            feeds.make_row(TRANSACTIONS, status_transacao="NEGADA", data_transacao=ts)
            for ts in timestamps
        ]

    source = ManualStream(spark, tmp_path, TRANSACTIONS)
    job = monitors.denied_burst_job(warehouse, source.stream)
    source.deliver(
        *make_denied_rows(
            "2025-11-05", "2026-01-31 23:58:00", "2026-02-01", "2026-06-05"
        )
    )
    job.catch_up()
    folders_read.clear()
    source.deliver(*make_denied_rows("2026-01-31 23:53:00"))
    job.catch_up()
    assert get_partition_months(folders_read) == {"202601", "202602"}
    assert values(monitors.get_denial_bursts(warehouse), "fim", "tentativas") == [
        (at("2026-02-01"), 3)
    ]


def test_landing_job_identifies_ingested_files_without_scanning_records(
    spark, warehouse, tmp_path, folders_read
):
    drop_dir = tmp_path / "drop"
    batch_path = "estornos/data=2026-07-01/lote=b1"
    job = build_landing_job(warehouse, DropFolder(spark, str(drop_dir)), REFUNDS)
    for name in "ab":
        folders_read.clear()
        feeds.write_files(
            drop_dir, {f"{batch_path}/{name}.csv": f"estorno_id\n{name}\n"}
        )
        job.catch_up()
    first_folder, _ = warehouse.landing(REFUNDS).version.folders
    assert f"landing_estornos/{first_folder}" not in folders_read


def test_running_landing_job_ingests_files_with_new_headers(spark, warehouse, tmp_path):
    drop_dir = tmp_path / "drop"
    batch_path = "estornos/data=2026-07-01/lote=b1"
    job = build_landing_job(warehouse, DropFolder(spark, str(drop_dir)), REFUNDS)
    feeds.write_files(
        drop_dir,
        {f"{batch_path}/a.csv": "estorno_id\nE1\n", "estornos/stray.csv": "x\n1\n"},
    )
    job.catch_up()
    feeds.write_files(drop_dir, {f"{batch_path}/_b.csv": "terminal,estorno_id\nT,E2\n"})
    query = job.follow(every="1 second")
    try:
        (drop_dir / batch_path / "_b.csv").rename(drop_dir / batch_path / "b.csv")
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    landing_df = warehouse.landing(REFUNDS).read()
    assert values(landing_df, "estorno_id", "terminal") == [("E1", None), ("E2", "T")]
