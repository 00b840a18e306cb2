"""Test that loads minimize shuffle volume and storage size."""

from __future__ import annotations

import uuid
from collections import Counter
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from lastro.analytics import anomalies
from lastro.entities import (
    ACCOUNTS,
    CARDS,
    CHILD_EVENTS,
    CLIENTS,
    REFUNDS,
    TRANSACTIONS,
)
from lastro.operators.changes import ACTION
from lastro.operators.frames import with_columns
from lastro.plans import (
    gold,
    incremental,
    products,
    quality,
    silver,
    silver_load,
    star,
    validation,
)
from lastro.plans.layers import Layers
from lastro.runtime.scratch import materialize
from lastro.runtime.session import min_shuffle_partitions, settings
from lastro.sources.increments import Increment
from lastro.sources.upsert import upsert
from lastro.sources.warehouse import Warehouse
from tests import feeds
from tests.support import table, values

ROWS = 20_000
HASH_BYTES = 64


@pytest.fixture
def shuffled(spark):
    """Return a context manager that measures shuffled rows and bytes with auto-broadcast disabled."""

    @contextmanager
    def measure_shuffle():
        sc = spark.sparkContext
        job_group = uuid.uuid4().hex
        metrics = Counter()
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
                yield metrics
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
            try:
                stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            except Py4JJavaError as error:
                # In long sessions, Spark evicts skipped stages first; they have no shuffle writes.
                assert (
                    error.java_exception.getMessage() == f"No stage with id {stage_id}"
                )
                continue
            metrics.update(
                rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
            )

    return measure_shuffle


@pytest.fixture(scope="module")
def busy(spark) -> Layers:
    """Build layers with ``ROWS`` unique synthetic transactions for a single account."""
    base_layers = feeds.make_layers(spark, {})
    id_expr = f"explode(transform(sequence(1, {ROWS}), n -> 'TRX_' || n))"
    transactions_df = with_columns(
        base_layers.landing(TRANSACTIONS), transacao_id=id_expr
    )
    transactions_df = materialize(
        with_columns(transactions_df, valor="string(pmod(hash(transacao_id), 9999))")
    )
    return Layers(
        lambda entity: (
            transactions_df if entity is TRANSACTIONS else base_layers.landing(entity)
        )
    )


@pytest.fixture
def hashes(spark):
    return spark.range(ROWS).selectExpr("id", "sha2(string(id), 256) AS value")


def get_stored_bytes(target_table) -> int:
    files = Path(target_table.location.path.removeprefix("file:")).rglob("*.parquet")
    return sum(file.stat().st_size for file in files)


def generate_row_variants(rows, **columns: str):
    """Generate ``ROWS`` synthetic variants of one row, deriving ``columns`` from row number ``n``."""
    return materialize(
        with_columns(
            with_columns(rows, n=f"explode(sequence(1, {ROWS}))"), **columns
        ).drop("n")
    )


def test_trusted_layer_does_not_shuffle_unique_events(busy, shuffled):
    with shuffled() as metrics:
        assert materialize(busy.trusted(TRANSACTIONS)).count() == ROWS
    assert 0 < metrics["bytes"] < ROWS * HASH_BYTES / 2


def test_hashes_are_compressed_on_disk(warehouse, hashes):
    target_table = warehouse.table("silver", "hashes")
    target_table.replace(hashes)
    files = Path(target_table.location.path.removeprefix("file:")).rglob("*.parquet")
    assert 0 < sum(file.stat().st_size for file in files) < ROWS * HASH_BYTES * 0.7


def test_upsert_shuffles_only_changed_rows(warehouse, hashes, shuffled):
    df = with_columns(hashes, more="sha2(value, 256)")
    upsert(warehouse.table("silver", "hashes"), df.filter("id > 0"), ["id"])
    source_df = with_columns(df.filter("id <> 1"), more="if(id = 2, NULL, more)")
    with shuffled() as metrics:
        merge_result = upsert(warehouse.table("silver", "hashes"), source_df, ["id"])
    assert 0 < metrics["bytes"] < 2 * ROWS * HASH_BYTES
    assert merge_result.counts[2:6] == (ROWS - 1, 1, 1, ROWS)
    affected_df = merge_result.rows.filter(f"{ACTION} <> 'UNCHANGED'")
    assert values(affected_df, "id", ACTION) == [
        (0, "INSERT"),
        (1, "KEPT"),
        (2, "UPDATE"),
    ]


def test_upsert_detects_change_in_null_position(spark, warehouse):
    df = table(spark, "id int, a string, b string", [1, "x", None], [2, "x", None])
    upsert(
        warehouse.table("silver", "nulls"), with_columns(df, both="array(a, b)"), ["id"]
    )
    array_expr = "if(id = 1, array(a, b), array(b, a))"
    swapped_df = with_columns(
        df, a="if(id = 1, b, a)", b="if(id = 1, a, b)", both=array_expr
    )
    assert (
        upsert(warehouse.table("silver", "nulls"), swapped_df, ["id"]).counts.updated
        == 2
    )


def test_initial_load_checks_wide_keys_without_shuffling_them(
    warehouse, hashes, shuffled
):
    with shuffled() as metrics:
        upsert(warehouse.table("silver", "hashes"), hashes, ["id", "value"])
    assert 0 < metrics["bytes"] < ROWS * HASH_BYTES / 2


def test_validation_does_not_shuffle_unique_rows(busy, warehouse, shuffled):
    wide_df = with_columns(
        busy.landing(TRANSACTIONS), estabelecimento_id="sha2(transacao_id, 256)"
    )
    with shuffled() as metrics:
        validation.validate_landing(
            warehouse,
            lambda entity: wide_df if entity is TRANSACTIONS else busy.landing(entity),
        )
    assert warehouse.validated(TRANSACTIONS).read().count() == ROWS
    assert 0 < metrics["bytes"] < ROWS * HASH_BYTES / 2


def test_incremental_load_does_not_shuffle_new_or_unaffected_events(
    busy, warehouse, shuffled
):
    def process_batch(batch_id: int, rows) -> None:
        increment = Increment("job", batch_id)
        deliveries = incremental.validate_deliveries(
            warehouse, TRANSACTIONS, rows, increment
        )
        incremental.upsert_events(warehouse, TRANSACTIONS, deliveries, busy.known_keys)

    initial_df = busy.landing(TRANSACTIONS)
    id_expr = "if(transacao_id = 'TRX_1', transacao_id, transacao_id || 'b')"
    process_batch(0, initial_df)
    with shuffled() as metrics:
        process_batch(
            1, with_columns(initial_df, transacao_id=id_expr, _batch_id="'batch_999'")
        )
    silver_df = warehouse.silver(TRANSACTIONS).read()
    assert [count for _, count in values(silver_df.groupBy("_batch_id").count())] == [
        ROWS - 1,
        ROWS,
    ]
    assert 0 < metrics["bytes"] < 2 * ROWS * HASH_BYTES


def test_transactions_with_live_cards_and_no_events_skip_joins(spark, busy, shuffled):
    cards_df = table(spark, "cartao_id string", ["live"])
    card_id_expr = "CASE transacao_id WHEN 'TRX_1' THEN 'gone' WHEN 'TRX_2' THEN NULL ELSE 'live' END"
    transactions_df = with_columns(busy.landing(TRANSACTIONS), cartao_id=card_id_expr)
    event_dfs = [materialize(busy.latest(entity)) for entity in CHILD_EVENTS]
    with shuffled() as metrics:
        enriched_df = materialize(
            star.with_events(
                star.with_card_status(transactions_df, cards_df), *event_dfs
            )
        )
    assert 0 < metrics["rows"] < ROWS / 10
    assert enriched_df.count() == ROWS
    flagged_df = enriched_df.filter(
        f"{star.CARD_IS_LIVE} IS NULL OR nivel_risco <> 'SEM_RISCO'"
    )
    actual = values(
        flagged_df, "transacao_id", "quantidade_eventos_risco", "possui_estorno"
    )
    assert actual == [("TRX_1", 1, True), ("TRX_2", 0, False)]


def test_scoring_shuffles_transactions_with_null_channel_and_merchant_once(
    busy, warehouse, shuffled
):
    null_columns = {
        "canal_transacao": "string(NULL)",
        "estabelecimento_id": "string(NULL)",
    }
    df = materialize(
        with_columns(busy.latest(TRANSACTIONS), **null_columns).select(
            *anomalies.INPUT_COLUMNS
        )
    )
    profiles = anomalies.build_behavior_profiles(df).store(warehouse)
    with shuffled() as metrics:
        materialize(anomalies.score_anomalies(df, profiles, learned_from=True))
    assert ROWS <= metrics["rows"] < 1.1 * ROWS


def test_spending_features_prune_unused_columns_before_shuffle(busy, shuffled):
    wide_df = with_columns(
        busy.landing(TRANSACTIONS), estabelecimento_id="sha2(transacao_id, 256)"
    )
    layers = Layers(
        lambda entity: wide_df if entity is TRANSACTIONS else busy.landing(entity)
    )
    with shuffled() as metrics:
        assert values(layers.spending_features(), "quantidade_transacoes") == [(ROWS,)]
    assert 0 < metrics["bytes"] < ROWS * HASH_BYTES / 2


def test_validation_shuffles_only_duplicate_cdc_records(busy, shuffled):
    changes_df = generate_row_variants(
        busy.landing(ACCOUNTS), saldo="string(greatest(n, 2))"
    )
    changes_df = with_columns(changes_df, agencia="sha2(saldo, 256)")
    with shuffled() as metrics:
        result_df = materialize(
            validation.apply_validation_rules(changes_df, ACCOUNTS, sift=True)
        )
    assert result_df.count() == ROWS
    assert values(result_df.filter(f"NOT {validation.IS_VALID}"), "saldo") == [("2",)]
    assert 0 < metrics["bytes"] < ROWS * HASH_BYTES / 2


def test_bronze_cdc_records_are_shuffled_without_hashes(busy, warehouse, shuffled):
    changes_df = generate_row_variants(busy.landing(ACCOUNTS), conta_id="'CTA_' || n")
    bronze_table = warehouse.bronze(ACCOUNTS)
    bronze_table.replace(Layers(lambda _: changes_df).bronze(ACCOUNTS))
    with shuffled() as metrics:
        result_df = materialize(
            silver_load._read_bronze(warehouse, ACCOUNTS, silver.unchanged).rows()
        )
    assert values(result_df) == values(bronze_table.read(), *result_df.columns)
    assert 0 < metrics["bytes"] < ROWS * HASH_BYTES / 2


def test_increasing_timestamps_are_delta_encoded(spark, warehouse):
    target_table = warehouse.table("silver", "times")
    target_table.replace(
        spark.range(0, ROWS, numPartitions=1).selectExpr("timestamp_seconds(id) AS at")
    )
    assert 0 < get_stored_bytes(target_table) < ROWS


@pytest.fixture(scope="module")
def busy_gold(spark, busy) -> Warehouse:
    warehouse = Warehouse(spark)
    silver_load.load_silver(warehouse, busy.deliveries)
    gold.build_gold(warehouse)
    return warehouse


def test_gold_quality_checks_shuffle_fact_ids_once(busy_gold, shuffled, monkeypatch):
    monkeypatch.setattr(
        quality,
        "still_trusted",
        lambda warehouse, entity: warehouse.silver(entity).read(),
    )
    with shuffled() as metrics:
        results = quality.check_gold(busy_gold)
    assert values(quality.checks_per_status(results)) == [("PASS", 33)]
    assert 2 * ROWS <= metrics["rows"] < 2.1 * ROWS


def test_orphan_filter_does_not_shuffle_all_silver_ids(busy, warehouse, shuffled):
    transactions_df = busy.landing(TRANSACTIONS)
    warehouse.silver(TRANSACTIONS).replace(transactions_df)
    warehouse.orphans(TRANSACTIONS).replace(
        transactions_df.filter("transacao_id = 'TRX_7'")
    )
    with shuffled() as metrics:
        trusted_df = silver_load.still_trusted(warehouse, TRANSACTIONS)
    assert values(transactions_df.subtract(trusted_df), "transacao_id") == [("TRX_7",)]
    assert 0 < metrics["rows"] < ROWS / 10


@pytest.mark.parametrize("product", [products.client_months, products.risk_indicators])
def test_data_product_shuffles_fact_table_once(busy_gold, shuffled, product):
    fact_df = with_columns(
        busy_gold.gold(gold.FACT).read().drop("cliente_sk"), cliente_id="transacao_id"
    )
    fact_df = fact_df.selectExpr(
        "*", star.surrogate_key("cliente", exists="cliente_id <> 'TRX_1'")
    )
    with shuffled() as metrics:
        actual_df = materialize(products.with_client_key_from_fact(product, fact_df))
    expected_df = products.with_client_key(
        product(fact_df), fact_df.filter("cliente_sk IS NOT NULL")
    )
    assert (actual_df.columns, values(actual_df)) == (
        expected_df.columns,
        values(expected_df),
    )
    assert metrics["rows"] == ROWS


def test_dimension_joins_do_not_shuffle_surrogate_keys(busy, shuffled):
    client_key = {"cliente_id": "'CLI_' || n"}
    account_key = {"conta_id": "'CTA_' || n"}
    clients_df = star.client_dimension(
        generate_row_variants(busy.live(CLIENTS), **client_key)
    )
    accounts_df = star.account_dimension(
        generate_row_variants(busy.live(ACCOUNTS), **account_key, **client_key),
        clients_df,
    )
    cards_df = generate_row_variants(
        busy.live(CARDS), cartao_id="'CAR_' || n", **account_key
    )
    with shuffled() as metrics:
        card_dim_df = materialize(star.card_dimension(cards_df, accounts_df))
    assert values(card_dim_df.selectExpr("count(conta_sk)", "count(cliente_sk)")) == [
        (ROWS, ROWS)
    ]
    assert 0 < metrics["bytes"] < 2 * ROWS * HASH_BYTES


def test_fact_files_are_clustered_by_account(busy_gold, warehouse):
    for source_table in busy_gold.tables("silver"):
        df = source_table.read()
        if source_table.name == "silver_transacoes":
            df = with_columns(df, conta_id="'CTA_' || pmod(hash(transacao_id), 100)")
        warehouse.table("silver", source_table.name).replace(df)
    for source_table in busy_gold.tables("quarantine"):
        warehouse.table("quarantine", source_table.name).replace(source_table.read())
    gold.build_gold(warehouse)
    files = Path(warehouse.gold(gold.FACT).location.path.removeprefix("file:")).rglob(
        "*.parquet"
    )
    accounts_per_file = [
        pq.ParquetFile(file).read(["conta_id"])[0].to_pylist() for file in files
    ]
    assert sum(map(len, accounts_per_file)) == ROWS
    assert [len(list(groupby(ids))) for ids in accounts_per_file] == [
        len(set(ids)) for ids in accounts_per_file
    ]


@pytest.mark.parametrize("wanted, made", [(3, 8), (11, 11)])
def test_min_shuffle_partitions_sets_temporary_lower_bound(spark, wanted, made):
    def count_shuffle_partitions() -> int:
        return spark.range(9).selectExpr("id % 2").distinct().rdd.getNumPartitions()

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        with min_shuffle_partitions(spark, wanted):
            assert count_shuffle_partitions() == made
        assert count_shuffle_partitions() == 8


def test_child_events_are_checked_without_shuffling_all_transactions(
    spark, busy, shuffled
):
    refunds = [
        feeds.make_row(REFUNDS, estorno_id=key, transacao_id=key)
        for key in ("TRX_1", "lost")
    ]
    read_bronze = partial(
        feeds.make_layers(spark, {REFUNDS: refunds}).deliveries, REFUNDS
    )
    parent_keys_df = busy.landing(TRANSACTIONS).select("transacao_id")
    with shuffled() as metrics:
        checked_df = materialize(
            silver.sifted_winners(read_bronze, REFUNDS, lambda _: parent_keys_df)
        )
    assert values(checked_df, "estorno_id", "transacao_valida") == [
        ("TRX_1", True),
        ("lost", False),
    ]
    assert 0 < metrics["rows"] < ROWS / 10


def test_duplicate_events_with_known_parents_skip_lookup(busy, shuffled):
    template_df = busy.landing(TRANSACTIONS).limit(1)
    duplicates_df = generate_row_variants(
        template_df, transacao_id=f"'TRX_' || (n % {ROWS // 2})"
    )
    layers = Layers(
        lambda entity: duplicates_df if entity is TRANSACTIONS else busy.landing(entity)
    )
    with shuffled() as metrics:
        trusted_df = materialize(layers.trusted(TRANSACTIONS))
    assert trusted_df.count() == ROWS / 2
    assert ROWS <= metrics["rows"] < 2.1 * ROWS


def test_account_validation_and_owner_lookup_share_one_join(spark, busy, shuffled):
    transactions_df = with_columns(busy.landing(TRANSACTIONS), conta_id="transacao_id")
    owners_df = transactions_df.filter("conta_id <> 'TRX_1'").selectExpr(
        "conta_id", "conta_id AS cliente_id"
    )
    known_keys = {ACCOUNTS: owners_df, CARDS: busy.known_keys(CARDS)}
    read_bronze = partial(Layers(lambda _: transactions_df).deliveries, TRANSACTIONS)
    with shuffled() as metrics:
        checked_df = materialize(
            silver.sifted_winners(read_bronze, TRANSACTIONS, known_keys.get)
        )
    unmatched_df = checked_df.filter("NOT conta_valida OR cliente_id IS NULL")
    assert values(unmatched_df, "transacao_id", "conta_valida", "cliente_id") == [
        ("TRX_1", False, None)
    ]
    assert ROWS <= metrics["rows"] < 3.1 * ROWS
