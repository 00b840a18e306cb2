"""End-to-end medallion loads. Each layer reads the tables written by the previous layer.

Invalid records are quarantined and failed checks are recorded; neither stops a run. Call
``enforce_quality_gates`` to raise on failed checks. An interrupted run resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from lastro.entities import ENTITIES, Entity
from lastro.functions.risk import PUBLISHED_LEVEL_MAPPING
from lastro.functions.sql import literal
from lastro.plans import incremental
from lastro.plans.audit import (
    READ,
    REJECTED,
    WRITTEN,
    CountSources,
    Run,
    find_unfinished_job,
)
from lastro.plans.bronze import load_bronze, to_bronze
from lastro.plans.gold import build_gold
from lastro.plans.integrity import check_silver, enforce_integrity
from lastro.plans.landing import LandingRows, load_landing
from lastro.plans.quality import check_gold, enforce_gold_quality
from lastro.plans.silver import PROCESSED_AT
from lastro.plans.silver_load import LOAD_STAGES, load_silver, stored_keys
from lastro.plans.validation import validate_landing
from lastro.runtime.concurrency import map_concurrently, run_concurrently
from lastro.sources.drop_folder import DropFolder
from lastro.sources.increments import Increment
from lastro.sources.tables import Table
from lastro.sources.warehouse import Warehouse

# For each layer, the audited tables and the row count metrics they contribute to. In Bronze and
# Silver, the quarantine adds to no metric but ensures a fully rejected batch gets an audit record.
_AUDITED_TABLES = {
    "landing": {Warehouse.landing: {READ, WRITTEN}},
    "validation": {
        Warehouse.validated: {READ, WRITTEN},
        Warehouse.rejected: {READ, REJECTED},
    },
    "bronze": {
        Warehouse.validated: {READ},
        Warehouse.bronze: {WRITTEN},
        Warehouse.rejected: set(),
    },
    "silver": {
        Warehouse.bronze: {READ},
        Warehouse.silver: {WRITTEN},
        Warehouse.orphans: {REJECTED},
        Warehouse.rejected: set(),
    },
}


def run_medallion(
    folder: DropFolder,
    warehouse: Warehouse,
    resume: bool = True,
    grading: Mapping[str, str] = PUBLISHED_LEVEL_MAPPING,
) -> Run:
    """Run a full load of the drop folder through every layer and store all check results."""
    run = Run(warehouse, "full_load", resume)
    run.layer(
        "landing",
        partial(load_landing, folder=folder),
        _build_count_sources(warehouse, "landing"),
    )
    load_through_silver(run, lambda entity: warehouse.landing(entity).read())
    return _finalize_run(run, grading)


def run_incrementally(
    folder: DropFolder,
    warehouse: Warehouse,
    grading: Mapping[str, str] = PUBLISHED_LEVEL_MAPPING,
) -> Run:
    """Load only new files from Landing through Silver, then rebuild and check Gold.

    Silver matches the result of an initial full load. Files must not change once ingested.
    """
    job_name = "incremental_load"
    if find_unfinished_job(warehouse) not in (None, job_name):
        raise RuntimeError("a full load was stopped halfway; finish it first")
    run = Run(warehouse, job_name)
    increment = Increment(job_name, run.number)

    def read_run_output(table: Table) -> DataFrame:
        if PROCESSED_AT in table.schema.names:
            return table.read().filter(f"{PROCESSED_AT} >= {literal(run.started)}")
        return increment.rows_in(table)

    steps = {
        "landing": (partial(_land_increment, folder), [ENTITIES]),
        "validation": (_validate_increment, [ENTITIES]),
        "bronze": (_append_bronze_increment, [ENTITIES]),
        "silver": (_merge_increment, LOAD_STAGES),
    }
    for layer, (step, stages) in steps.items():
        job = partial(_run_in_stages, stages, partial(step, increment))
        run.layer(layer, job, _build_count_sources(warehouse, layer, read_run_output))
    return _finalize_run(run, grading)


def run_from_tables(
    landing: LandingRows, warehouse: Warehouse, resume: bool = True
) -> Run:
    """Load already ingested feeds through validation, Bronze, Silver and Gold."""
    run = Run(warehouse, "load_from_tables", resume)
    load_through_silver(run, landing)
    run.layer("gold", build_gold)
    run.finish()
    return run


def load_through_silver(run: Run, landing: LandingRows) -> None:
    """Load Landing rows through validation, Bronze and Silver, auditing each layer."""
    validate = partial(validate_landing, landing=landing)
    jobs = {"validation": validate, "bronze": load_bronze, "silver": load_silver}
    for layer, job in jobs.items():
        run.layer(layer, job, _build_count_sources(run.warehouse, layer))


def enforce_quality_gates(warehouse: Warehouse) -> None:
    """Raise ``ChecksFailed`` if the stored Silver or Gold check results contain a failure."""
    enforce_integrity(warehouse)
    enforce_gold_quality(warehouse)


def _build_count_sources(
    warehouse: Warehouse,
    layer: str,
    read_rows: Callable[[Table], DataFrame] = Table.read,
) -> CountSources:
    def get_sources(entity: Entity) -> list[tuple[DataFrame, set[str]]]:
        tables = [
            (get_table(warehouse, entity), metrics)
            for get_table, metrics in _AUDITED_TABLES[layer].items()
        ]
        return [
            (read_rows(table), metrics) for table, metrics in tables if table.exists
        ]

    return get_sources


def _run_in_stages(
    stages: Sequence[Sequence[Entity]],
    step: Callable[[Warehouse, Entity], None],
    warehouse: Warehouse,
) -> None:
    """Run the stages sequentially, processing the entities within each stage concurrently."""
    for entities in stages:
        map_concurrently(warehouse.spark, entities, partial(step, warehouse))


def _land_increment(
    folder: DropFolder, increment: Increment, warehouse: Warehouse, entity: Entity
) -> None:
    incremental.land_files(warehouse, entity, folder, folder.files(entity), increment)


def _validate_increment(
    increment: Increment, warehouse: Warehouse, entity: Entity
) -> None:
    landing_df = increment.rows_in(warehouse.landing(entity))
    incremental.validate_rows(warehouse, entity, landing_df, increment)


def _append_bronze_increment(
    increment: Increment, warehouse: Warehouse, entity: Entity
) -> None:
    valid_df = increment.rows_in(warehouse.validated(entity))
    increment.append_once(warehouse.bronze(entity), to_bronze(valid_df, entity))


def _merge_increment(
    increment: Increment, warehouse: Warehouse, entity: Entity
) -> None:
    updates_df = incremental.validate_landed_deliveries(warehouse, entity, increment)
    if entity.is_change_log:
        incremental.upsert_history(warehouse, entity, updates_df)
        return
    is_initial_load = not warehouse.silver(entity).exists
    recheck_ids = (
        None if is_initial_load else incremental.get_ids_to_recheck(warehouse, entity)
    )
    incremental.upsert_events(
        warehouse, entity, updates_df, partial(stored_keys, warehouse), recheck_ids
    )


def _finalize_run(run: Run, grading: Mapping[str, str]) -> Run:
    def run_quality_checks(warehouse: Warehouse) -> None:
        run_concurrently(
            warehouse.spark,
            partial(check_gold, warehouse),
            partial(check_silver, warehouse),
        )

    run.layer("gold", partial(build_gold, grading=grading))
    run.layer("quality", run_quality_checks)
    run.finish()
    return run
