from __future__ import annotations

from lastro import cli
from lastro.sources.catalog import publish_catalog
from lastro.sources.upsert import upsert
from lastro.sources.warehouse import Warehouse
from tests.support import table, values

SCHEMA = "month int, `the id` string, errors array<string>"


def test_publishes_views_for_partitioned_merged_and_empty_tables(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "ware [house]"))
    df = table(spark, SCHEMA, [1, "a", None], [2, "b", None])
    partitioned_table = warehouse.gold("by_month")
    empty_table = warehouse.gold("empty")
    partitioned_table.replace(partitioned_table.stage(df, ["month"]))
    empty_table.replace(empty_table.stage_apart(df, "false")[0])
    for source_df in (df, table(spark, SCHEMA, [3, "b", None], [4, "c", None])):
        upsert(warehouse.table("silver", "merged"), source_df, ["the id"])

    published = values(publish_catalog(warehouse, ["silver", "gold"], prefix="shapes_"))
    assert published == [
        ("shapes_gold", "by_month"),
        ("shapes_gold", "empty"),
        ("shapes_silver", "merged"),
    ]
    views = {name: spark.table(f"{database}.{name}") for database, name in published}
    assert all(view.dtypes == df.dtypes for view in views.values())
    assert values(views["by_month"]) == values(df)
    assert values(views["merged"]) == [(1, "a", None), (3, "b", None), (4, "c", None)]
    assert views["empty"].isEmpty()


def test_views_read_previous_snapshot_until_catalog_is_republished(spark, warehouse):
    publish_args = ["catalog", warehouse.root.path, "gold", "--prefix", "builds_"]
    warehouse.gold("numbers").replace(spark.range(1))
    assert cli.main(publish_args) == 0
    warehouse.gold("numbers").replace(spark.range(2))
    assert spark.table("builds_gold.numbers").count() == 1
    assert cli.main(publish_args) == 0
    assert spark.table("builds_gold.numbers").count() == 2


def test_compaction_reports_unused_folders(spark, warehouse, capsys):
    for size in (1, 2):
        warehouse.gold("numbers").append(spark.range(size))
    assert cli.main(["compact", warehouse.root.path, "gold"]) == 0
    reported_folders = capsys.readouterr().out.splitlines()
    assert len(reported_folders) == 2
    assert reported_folders == warehouse.gold("numbers").unused_folders()

    assert cli.main(["tables", warehouse.root.path, "gold", "silver"]) == 0
    assert "|numbers|3|1|NULL|" in capsys.readouterr().out.replace(" ", "")
