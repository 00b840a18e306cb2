"""A hot key with a third of all rows must be spread across tasks without changing results."""

from __future__ import annotations

import re
from itertools import chain

import pytest

from lastro.entities import TRANSACTIONS
from lastro.operators import sequences
from lastro.operators.dedup import IS_DUPLICATE, keep_last, flag_duplicates
from lastro.operators.frames import with_columns, summarize
from lastro.operators.lookups import candidates, lookup, repeated_lookup
from lastro.operators.skew import split_hot_keys
from lastro.plans.layers import Layers
from lastro.queries.history import history_client_lookup
from lastro.runtime.session import settings
from tests import feeds
from tests.support import table, values

ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return rows where a third have key "hot", a third have a null key, and all tie on `instant`."""
    return spark.range(ROWS, numPartitions=6).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key",
        "0 AS instant",
        "if(id % 2500 < 3, id, NULL) AS rare",
    )


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial")[0]
    )


def max_rows_per_task(df) -> int:
    partition_counts = summarize(df, ["spark_partition_id()"], rows="count(*)")
    return max(count for _, count in values(partition_counts))


def test_detects_hot_keys_including_null(skewed, hot_keys):
    split = split_hot_keys(skewed, "key")
    assert values(split.hot.select("key").distinct()) == [(None,), ("hot",)]
    assert values(split.rows()) == values(skewed)
    assert split.hot_share == pytest.approx(2 / 3)


def test_uniformly_distributed_keys_are_not_hot(spark, hot_keys):
    assert (
        split_hot_keys(spark.range(ROWS).selectExpr("id % 100 AS key"), "key").hot
        is None
    )


def test_skew_aware_window_measures_match_native_window(spark, skewed, hot_keys):
    window = "OVER (PARTITION BY key ORDER BY instant, id)"
    expected = with_columns(
        skewed,
        place=f"row_number() {window}",
        total=f"sum(id) {window}",
        seen=f"last(rare, true) {window}",
        before=f"lag(id) {window}",
        after=f"lead(id) {window}",
        record=f"lag(max(hash(id)) {window}) {window}",
    )
    actual = sequences.with_window_measures(
        split_hot_keys(skewed, "key"),
        ["instant", "id"],
        place=sequences.row_number(),
        total=sequences.running_sum("id"),
        seen=sequences.last_non_null("rare"),
        before=sequences.previous("id"),
        after=sequences.following("id"),
        record=sequences.preceding_max("hash(id)"),
    ).rows()
    assert values(actual) == values(expected)
    assert max_rows_per_task(actual.filter("key = 'hot'")) < ROWS / 6


def test_flags_all_but_first_duplicate_without_partition_skew(skewed, hot_keys):
    flagged_df = flag_duplicates(
        split_hot_keys(skewed.select("key", "instant"), "key"), [], ["instant"]
    )
    assert flagged_df.count() == ROWS
    deduplicated_df = flagged_df.filter(f"NOT {IS_DUPLICATE}")
    assert values(deduplicated_df, "key") == values(skewed.select("key").distinct())
    assert (
        max_rows_per_task(flagged_df.filter(f"key = 'hot' AND {IS_DUPLICATE}"))
        < ROWS / 6
    )


def test_keeps_last_row_for_hot_and_regular_keys(skewed, hot_keys):
    latest_df = keep_last(split_hot_keys(skewed, "key"), [], ["instant", "id"]).rows()
    assert values(latest_df, "key", "id") == values(
        summarize(skewed, ["key"], id="max(id)")
    )


def test_global_row_numbers_have_no_gaps(spark, skewed):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = sequences.with_global_row_number(
            skewed.repartition(5), ["id"], "number"
        )
    assert values(numbered_df, "id", "number") == [(id, id + 1) for id in range(ROWS)]


@pytest.mark.parametrize("join", [lookup, candidates])
def test_lookup_uses_skew_join_when_table_is_too_large_to_broadcast(spark, join):
    df = spark.range(60_000, numPartitions=12).selectExpr(
        "id", "if(id % 4 > 0, 0, id) AS key"
    )
    lookup_df = summarize(spark.range(60_000), ["id AS key"], found="count(*)")
    skew_join_config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_config):
        totals = summarize(join(df, lookup_df, "key"), ["key"], total="sum(hash(*))")
        assert "skew=true" in get_executed_plan(totals)


def test_skew_is_detected_with_thousands_of_shuffle_partitions(spark):
    df = spark.range(600_000, numPartitions=4).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(600_000, numPartitions=2).selectExpr(
        "id AS key", "true AS found"
    )
    cluster_config = {
        "spark.sql.shuffle.partitions": "2100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "300k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "300k",
    }
    with settings(spark, cluster_config):
        total = lookup(df, lookup_df, "key").selectExpr("sum(hash(*))")
        assert "skew=true" in get_executed_plan(total)


def test_repeated_lookups_shuffle_only_lookup_tables_and_distribute_hot_key(
    spark, skewed, hot_keys, monkeypatch
):
    monkeypatch.setattr("lastro.operators.lookups._LEAST_ROWS_PER_TASK", 100)
    no_broadcast_config = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_broadcast_config), repeated_lookup(
        skewed, "key"
    ) as look_up:
        for step in (1, 2):
            lookup_df = spark.range(0, 500, step).selectExpr(
                "if(id = 0, 'hot', string(id)) AS key"
            )
            joined_df = look_up(lookup_df)
            assert values(joined_df, "id", "key") == values(
                skewed.join(lookup_df, "key"), "id", "key"
            )
            assert get_executed_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
        hot_key_tasks = joined_df.selectExpr(
            "key", "spark_partition_id() AS task"
        ).filter("key = 'hot'")
        assert (
            max(count for _, count in values(hot_key_tasks.groupBy("task").count()))
            < 0.6 * ROWS / 3
        )


def test_candidates_match_null_keys_without_duplicating_rows(spark, skewed):
    keys_df = table(spark, "key string", [None], ["7"], ["7"], ["absent"])
    matched_df = candidates(skewed, keys_df, "key")
    assert values(matched_df) == values(skewed.filter("key IS NULL OR key = '7'"))


def test_validation_bronze_and_silver_share_one_shuffle(spark, small_dir):
    assert (
        get_executed_plan(Layers.of(spark, small_dir).latest(TRANSACTIONS)).count(
            "Exchange"
        )
        == 1
    )


def test_client_lookup_uses_predicate_pushdown(spark, small_dir):
    assert "PushedFilters: [In(cliente_id" in get_executed_plan(
        history_client_lookup(spark, small_dir)
    )


def test_fact_table_joins_each_dimension_once(spark, small_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(Layers.of(spark, small_dir).fact())
    assert (
        plan.count("FileScan") == 7
    ), "transactions are read with a card and without one"
    assert plan.count("Join ") == 5


def test_non_hot_transactions_are_shuffled_by_id_once_with_cluster_config(
    spark, awkward_dir, hot_keys
):
    def flatten_plan(node) -> list[tuple[str, str]]:
        """Return (operator description, subtree text) for each node in the plan."""
        children = [node.children().apply(i) for i in range(node.children().size())]
        return [
            (node.simpleString(99), node.toString()),
            *chain(*map(flatten_plan, children)),
        ]

    cluster_config = {
        "spark.sql.shuffle.partitions": "2000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "5000",
    }
    with settings(spark, cluster_config):
        layers = Layers.of(spark, awkward_dir)
        assert layers.deliveries(TRANSACTIONS).hot is not None
        plan_nodes = flatten_plan(
            layers.fact()._jdf.queryExecution().executedPlan().initialPlan()
        )
    shuffles = [
        (re.search(r"(\w+_id)#", operator)[1], subtree)
        for operator, subtree in plan_nodes
        if operator.startswith("Exchange") and "transacoes.parquet" in subtree
    ]
    non_hot_shuffles = [
        (key, subtree)
        for key, subtree in shuffles
        if "NOT xxhash64(transacao_id" in subtree
    ]
    assert [key for key, _ in non_hot_shuffles] == [
        "conta_id",
        "transacao_id",
        "cartao_id",
    ]
    card_shuffles = [subtree for key, subtree in shuffles if key == "cartao_id"]
    assert all(
        "IsNotNull(cartao_id)" in subtree and "IsNull(" not in subtree
        for subtree in card_shuffles
    )


def test_hot_key_detection_ignores_rejected_rows(spark, hot_keys):
    rows = [
        feeds.make_row(TRANSACTIONS, transacao_id=str(n) if n % 2 else None)
        for n in range(200)
    ]
    assert (
        feeds.make_layers(spark, {TRANSACTIONS: rows}).deliveries(TRANSACTIONS).hot
        is None
    )
