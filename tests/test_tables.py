from __future__ import annotations

import random

import pytest

from lastro.operators.changes import ACTION, compute_changes
from lastro.sources.upsert import DuplicateKeyError, apply_changes, upsert
from tests.support import table, values


@pytest.fixture
def stored(warehouse):
    """Return a factory that opens a new handle to the same table, simulating a separate job."""
    return lambda partitioning=None: warehouse.table("silver", "things", partitioning)


@pytest.fixture
def things(spark):
    return lambda *rows: table(spark, "id string, value string, seen int", *rows)


def test_reads_use_snapshot_isolation(stored, things):
    stored().replace(things(["a", "old", 1]))
    snapshot_df = stored().read()
    stored().replace(things(["b", "new", 2]).drop("seen"))
    assert values(snapshot_df) == [("a", "old", 1)]
    assert values(stored().read()) == [("b", "new")]
    assert len(stored().unused_folders()) == 1


def test_failed_write_leaves_table_unchanged(stored, things):
    stored().replace(things(["a", "old", 1]))
    failing_df = things(["b", "new", 2]).selectExpr(
        "id", "string(raise_error('full')) AS value", "seen"
    )
    with pytest.raises(Exception, match="full"):
        upsert(stored(), failing_df, ["id"])
    assert values(stored().read()) == [("a", "old", 1)]


def test_second_concurrent_writer_fails_to_commit(stored, things):
    first_writer, second_writer = stored(), stored()
    first_writer.append(things(["a", "first", 1]))
    with pytest.raises(FileExistsError):
        second_writer.append(things(["a", "second", 1]))
    assert values(stored().read(), "value") == [("first",)]


def test_reading_nonexistent_table_raises(stored):
    with pytest.raises(FileNotFoundError):
        stored().read()


def test_partitioned_table_preserves_column_order(stored, things):
    stored().replace(stored().stage(things(["a", "x", 1]), partition_by=["id"]))
    assert values(stored().read()) == [("a", "x", 1)]
    upsert(stored(), things(["a", "y", 2], ["b", "z", 2]), ["id"])
    assert values(stored().read()) == [("a", "y", 2), ("b", "z", 2)]


@pytest.mark.parametrize("partitioning", [None, "coalesce(length(id), 0)", "seen"])
def test_upsert_inserts_updates_and_retains_rows(stored, things, partitioning):
    initial_df = things(
        ["same", None, 1], ["changed", None, 1], ["gone", "x", 1], [None, "x", 1]
    )
    updates_df = things(
        ["same", None, 2], ["changed", "y", 2], ["new", "z", 2], [None, "x", 2]
    )
    initial_result = upsert(stored(partitioning), initial_df, ["id"], ignore=["seen"])
    merge_result = upsert(stored(), updates_df, ["id"], ignore=["seen"])
    rerun_result = upsert(stored(), updates_df, ["id"], ignore=["seen"])

    assert initial_result.counts == ("things", "INITIAL_LOAD", 4, 4, 0, 4, 0, "id")
    assert merge_result.counts == ("things", "MERGE", 4, 1, 1, 5, 0, "id")
    assert rerun_result.counts == ("things", "MERGE", 4, 0, 0, 5, 0, "id")
    assert values(merge_result.rows, "id", ACTION, "seen") == [
        (None, "UNCHANGED", 1),
        ("changed", "UPDATE", 2),
        ("gone", "KEPT", 1),
        ("new", "INSERT", 2),
        ("same", "UNCHANGED", 1),
    ]
    assert values(stored().read()) == values(merge_result.rows.drop(ACTION))


def test_upsert_rejects_duplicate_source_keys_and_empty_key_list(stored, things):
    with pytest.raises(DuplicateKeyError):
        upsert(stored(), things([None, "x", 1], [None, "y", 1]), ["id"])
    with pytest.raises(ValueError, match="key"):
        upsert(stored(), things(["a", "x", 1]), [])
    assert not stored().exists


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(stored, things):
    upsert(stored(), things(["a", "x", 1], ["b", "x", 1]).drop("seen"), ["id"])
    upsert(stored(), things(["a", "x", 5]), ["id"])
    assert values(stored().read()) == [("a", "x", 5), ("b", "x", None)]
    with pytest.raises(TypeError):
        stored().append(things(["c", "x", 1]).selectExpr("id", "seen AS value"))


def test_upsert_rejects_duplicate_target_keys(stored, things):
    stored("seen").replace(things(["a", "x", 1], ["a", "y", 2]))
    with pytest.raises(DuplicateKeyError, match="things repeats 1 values of id"):
        upsert(stored(), things(["b", "x", 3]), ["id"])
    assert values(stored().read(), "id") == [("a",), ("a",)]


def test_upsert_rewrites_only_partitions_with_replaced_rows(spark, stored, things):
    def get_files(*partitions: str) -> set[str]:
        return set(stored().read(partitions).inputFiles())

    rows = [
        ["a", "old", 1],
        ["b", "old", 2],
        ["c", "old", 2],
        ["d", "old", 3],
        ["e", "old", 4],
    ]
    upsert(stored("seen"), things(*rows), ["id"])
    unaffected_files = get_files("1", "3", "4")
    affected_files = get_files("2")
    upsert(
        stored(), things(["a", "old", 1], ["b", "moved", 3], ["f", "new", 4]), ["id"]
    )

    assert unaffected_files < get_files("1", "3", "4")
    assert not affected_files & get_files("2")
    assert [folder[-7:] for folder in stored().unused_folders()] == ["/part=2"]
    expected = sorted(
        map(tuple, [rows[0], ["b", "moved", 3], *rows[2:], ["f", "new", 4]])
    )
    assert (
        values(stored().read())
        == values(spark.read.parquet(*stored().paths()))
        == expected
    )


@pytest.mark.parametrize("partitioning", [None, "value"])
def test_applying_computed_changes_reproduces_source_snapshot(
    stored, things, partitioning
):
    rng = random.Random(3)
    stored(partitioning).create(things().schema)
    for size in (3, 4, 2, 0, 3):
        snapshot = [
            (key, rng.choice("xyz"), 0) for key in sorted(rng.sample("abcde", size))
        ]
        changes_df = compute_changes(
            stored().read(), things(*snapshot), ["id"], delete_missing=True
        )
        apply_changes(stored(), changes_df, ["id"])
        assert values(stored().read()) == snapshot
