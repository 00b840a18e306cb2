"""Register warehouse tables in the session catalog for SQL clients and notebooks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lastro.functions.sql import quoted
from lastro.operators.frames import union_all
from lastro.runtime.files import HadoopPath
from lastro.sources.tables import Table
from lastro.sources.warehouse import Warehouse


def publish_catalog(
    warehouse: Warehouse, areas: Sequence[str] = ("gold",), prefix: str = ""
) -> DataFrame:
    """Create a database per area with a view per table, and list the contents of those databases.

    Each view is pinned to its table's current snapshot, so publishing after the quality gate keeps
    readers on the last successful build. No data is copied.
    """
    spark, listings = warehouse.spark, []
    for area in areas:
        database = quoted(prefix + area)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for table in warehouse.tables(area):
            spark.sql(
                f"CREATE OR REPLACE VIEW {database}.{quoted(table.name)} AS {_build_select_sql(table)}"
            )
        listings.append(
            spark.sql(f"SHOW TABLES IN {database}").filter("NOT isTemporary")
        )
    return union_all(listings).selectExpr(
        "namespace AS database", "tableName AS table_name"
    )


def _build_select_sql(table: Table) -> str:
    """Build a SELECT statement that reads the table using only built-in Spark SQL."""
    source = "range(0)"
    if table.read().inputFiles():
        root = HadoopPath(table.spark, table.location.qualified())
        path_glob = f"{root.pattern}/{{{','.join(table.version.folders)}}}"
        source = f"parquet.{quoted(path_glob)} WITH ('mergeSchema' = 'true')"
    source_columns = table.spark.sql(f"SELECT * FROM {source}").columns
    select_exprs = (
        f"CAST({quoted(column.name) if column.name in source_columns else 'NULL'}"
        f" AS {column.dataType.simpleString()}) AS {quoted(column.name)}"
        for column in table.schema
    )
    return f"SELECT {', '.join(select_exprs)} FROM {source}"
