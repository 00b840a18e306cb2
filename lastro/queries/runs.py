"""Pipeline runs that span multiple medallion layers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lastro.plans import gold, medallion
from lastro.plans.audit import Run
from lastro.queries.landing import archived_drop_folder
from lastro.queries.silver import FIRST_LOAD
from lastro.sources.drop_folder import DropFolder
from lastro.sources.feeds import Feeds
from lastro.sources.line_archive import RestoredFiles
from lastro.sources.warehouse import Warehouse


def medallion_end_to_end(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Run all layers and quality checks on the CSV batches and return the stored client features.

    ``python -m lastro load`` runs the same job on any folder, and fails if any check fails.
    """
    warehouse = Warehouse(spark, storage)
    medallion.run_medallion(archived_drop_folder(spark, data_dir), warehouse)
    return warehouse.gold(gold.CLIENT_FEATURES).read().drop(gold.PROCESSED_AT)


def medallion_incremental_load(
    spark: SparkSession,
    data_dir: str,
    first_load: date = FIRST_LOAD,
    storage: str | None = None,
) -> DataFrame:
    """Load batches up to ``first_load``, then the rest incrementally; return client features."""
    warehouse = Warehouse(spark, storage)
    folder = DropFolder(spark)
    files = RestoredFiles(Feeds(spark, data_dir).archived_lines())
    incremental_paths = {
        path for path in files.paths if path.split("/")[1:2] > [f"data={first_load}"]
    }
    for load_paths in (set(files.paths) - incremental_paths, incremental_paths):
        files.deliver(folder, load_paths)
        medallion.run_incrementally(folder, warehouse)
    return warehouse.gold(gold.CLIENT_FEATURES).read().drop(gold.PROCESSED_AT)


def run_audit_log(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Run validation, Bronze and Silver, and return the run's stored audit records."""
    run = Run(Warehouse(spark, storage), "refine")
    medallion.load_through_silver(run, Feeds(spark, data_dir).landing)
    run.finish()
    return run.records().drop("job_name")
