"""Load the bank's feeds into a warehouse, check them, and report on them."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from lastro.entities import ENTITIES
from lastro.functions.risk import CRITICAL_AS_HIGH, PUBLISHED_LEVEL_MAPPING
from lastro.operators.checks import ChecksFailed
from lastro.plans import landing, medallion, rehearsal_day, strict, validation
from lastro.plans.reports import STORED_REPORTS, run_stored_report
from lastro.plans.reprocessing import reprocess_quarantine
from lastro.plans.silver_load import load_silver
from lastro.runtime.session import build_session
from lastro.sources.catalog import publish_catalog
from lastro.sources.drop_folder import DropFolder
from lastro.sources.tables import Table
from lastro.sources.warehouse import AREAS, Warehouse, profile_tables

log = logging.getLogger(__name__)

_ENTITIES = {entity.name: entity for entity in ENTITIES}

_INSPECTIONS: dict[str, Callable[[DropFolder], DataFrame]] = {
    "inventory": DropFolder.inventory,
    "headers": lambda folder: landing.check_headers(folder.lines()),
    "malformed": lambda folder: landing.find_malformed_lines(folder.lines()),
}


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take a drop folder through all layers; fail if a check fails."""
    warehouse = Warehouse(spark, options.storage)
    folder = DropFolder(spark, options.drop_folder, options.multi_line)
    grading = CRITICAL_AS_HIGH if options.rank_critical else PUBLISHED_LEVEL_MAPPING
    if options.incremental:
        medallion.run_incrementally(folder, warehouse, grading)
    else:
        medallion.run_medallion(folder, warehouse, not options.start_over, grading)
    medallion.enforce_quality_gates(warehouse)


def gate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fail if the stored results of the last load hold a failed check."""
    medallion.enforce_quality_gates(Warehouse(spark, options.storage))


def inspect(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List a drop folder's batches, headers or malformed lines without loading it."""
    return _INSPECTIONS[options.aspect](DropFolder(spark, options.drop_folder))


def report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a report on the stored Gold tables."""
    return run_stored_report(Warehouse(spark, options.storage), options.name)


def rejected(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List an entity's quarantined rows with their reasons."""
    return validation.list_rejections(
        Warehouse(spark, options.storage), _ENTITIES[options.entity]
    )


def reprocess(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Release the quarantined rows that only need respelling, and merge them into Silver."""
    warehouse = Warehouse(spark, options.storage)
    verdicts = reprocess_quarantine(warehouse)
    load_silver(warehouse)
    return verdicts


def sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run Spark SQL on the stored tables of all layers."""
    return Warehouse(spark, options.storage).sql(options.statement)


def tables(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the stored tables of some areas with their rows, columns and batches."""
    return profile_tables(_list_tables(spark, options))


def catalog(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish the stored tables of some areas as views in the catalog."""
    return publish_catalog(
        Warehouse(spark, options.storage), options.areas, options.prefix
    )


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite each table of some areas in few files, and print the folders that it has left."""
    for table in _list_tables(spark, options):
        if len(table.paths()) > len(table.partitions):
            table.replace_partitions(table.partitions, table.read())
        for folder in table.unused_folders():
            print(folder)


def rehearse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Derive a further day of batches from the stored Silver tables."""
    warehouse = Warehouse(spark, options.storage)
    folder = DropFolder(spark, options.drop_folder)
    if options.faults:
        rehearsal_day.publish_faulty_day(warehouse, folder, options.day)
    else:
        rehearsal_day.publish_ordinary_day(warehouse, folder, options.day)


def validate_strict(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Split the second feed's files into valid and rejected rows."""
    return strict.validate_folder(
        spark, options.folder, options.destination, options.run_date
    )


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 1 if a check has failed."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lastro").setLevel(logging.INFO)
    try:
        result = options.command(build_session(), options)
    except ChecksFailed as failure:
        log.error("failed checks: %s", failure)
        return 1
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.show, truncate=False)
    return 0


def _list_tables(spark: SparkSession, options: argparse.Namespace) -> list[Table]:
    warehouse = Warehouse(spark, options.storage)
    if found := [table for area in options.areas for table in warehouse.tables(area)]:
        return found
    raise FileNotFoundError(
        f"there is no table in {', '.join(options.areas)} of {options.storage}"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lastro", description=__doc__)
    commands = parser.add_subparsers(required=True)
    a_day = {"type": date.fromisoformat, "default": datetime.now(timezone.utc).date()}
    some_areas = {"nargs": "+", "choices": AREAS}

    def add(
        command: Callable, *positional: str, result: bool = True
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        added.set_defaults(command=command)
        for argument in positional:
            added.add_argument(argument)
        if result:
            added.add_argument("--show", type=int, default=100, help="rows to print")
            added.add_argument(
                "--output", help="a new folder to write all rows to, as Parquet"
            )
        return added

    loading = add(load, "drop_folder", "storage", result=False)
    extent = loading.add_mutually_exclusive_group()
    extent.add_argument(
        "--incremental", action="store_true", help="load only the new files"
    )
    extent.add_argument(
        "--start-over", action="store_true", help="don't resume a stopped run"
    )
    loading.add_argument(
        "--multi-line", action="store_true", help="values may hold line breaks"
    )
    loading.add_argument(
        "--rank-critical", action="store_true", help="count CRITICO as ALTO"
    )

    add(gate, "storage", result=False)
    add(inspect, "drop_folder").add_argument("aspect", choices=_INSPECTIONS)
    add(report, "storage").add_argument("name", choices=STORED_REPORTS)
    add(rejected, "storage").add_argument("entity", choices=_ENTITIES)
    add(reprocess, "storage")
    add(sql, "storage", "statement")
    add(tables, "storage").add_argument("areas", **some_areas)
    add(compact, "storage", result=False).add_argument("areas", **some_areas)

    publishing = add(catalog, "storage")
    publishing.add_argument("areas", **some_areas)
    publishing.add_argument(
        "--prefix", default="", help="what the databases' names start with"
    )

    rehearsing = add(rehearse, "storage", "drop_folder", result=False)
    rehearsing.add_argument(
        "--day", **a_day, help="the date of the batches; today by default"
    )
    rehearsing.add_argument(
        "--faults", action="store_true", help="derive late and broken rows"
    )

    add(validate_strict, "folder", "destination").add_argument(
        "--run-date",
        **a_day,
        help="birth dates after this day are rejected; today by default",
    )
    return parser
