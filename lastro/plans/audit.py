"""The audit log of job runs, which also serves as the checkpoint for resuming interrupted runs."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lastro.entities import ENTITIES, Entity
from lastro.functions.sql import literal
from lastro.operators.frames import report_frame, summarize, union_all
from lastro.runtime.scratch import scratch_scope
from lastro.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOG_TABLE = "execution_log"

READ = "records_read"
WRITTEN = "records_written"
REJECTED = "records_rejected"

_COUNT_COLUMNS = (READ, WRITTEN, REJECTED)
_COUNTS_SCHEMA = f"entity_name string, batch_id string, {READ} bigint, {WRITTEN} bigint, {REJECTED} bigint"
LOG_SCHEMA = (
    "execution_id string, job_name string, layer string, entity_name string, batch_id string,"
    f" execution_status string, {READ} bigint, {WRITTEN} bigint, {REJECTED} bigint,"
    " execution_start timestamp, execution_end timestamp, error_message string"
)

# Returns a layer's DataFrames for an entity, each with the count columns that it contributes to.
CountSources = Callable[[Entity], list[tuple[DataFrame, set[str]]]]


def find_unfinished_job(warehouse: Warehouse) -> str | None:
    """Return the job name of the last run if it did not finish, otherwise None."""
    state = warehouse.audit(LOG_TABLE).labels
    return None if state.get("finished") else state.get("job_name")


class Run:
    """One execution of a job, which may span several attempts.

    If the last run was of the same job and never finished, it is resumed as a new attempt, unless
    ``resume`` is false. Tables written through ``warehouse`` are labelled with the execution id and
    the attempt number.
    """

    def __init__(self, warehouse: Warehouse, job_name: str, resume: bool = True):
        warehouse.create_areas()
        self._log = warehouse.audit(LOG_TABLE)
        self._log.create(StructType.fromDDL(LOG_SCHEMA))
        if resume and find_unfinished_job(warehouse) == job_name:
            self._log.label(attempt=self._log.labels["attempt"] + 1)
        else:
            self._log.label(
                job_name=job_name,
                number=self._log.labels.get("number", 0) + 1,
                execution_id=str(uuid.uuid4()),
                started=_now().isoformat(),
                attempt=1,
                layers_done=[],
                finished=False,
            )
        state = self._log.labels
        self.job_name = job_name
        self.number = state["number"]
        self.execution_id = state["execution_id"]
        self.started = datetime.fromisoformat(state["started"])
        self.warehouse = warehouse.stamped(
            execution_id=self.execution_id, attempt=state["attempt"]
        )

    def layer(
        self,
        name: str,
        job: Callable[[Warehouse], object],
        count_sources: CountSources | None = None,
    ) -> None:
        """Run a layer's job, unless an earlier attempt completed it, and log the outcome.

        With ``count_sources``, log one record per entity and batch, counted from the stored tables.
        """
        completed_layers = self._log.labels["layers_done"]
        if name in completed_layers:
            log.info("%s was completed by an earlier attempt", name)
            return
        start = _now()
        try:
            with scratch_scope():
                job(self.warehouse)
        except Exception as error:
            self._log.append(
                self._records(name, start, error=f"{type(error).__name__}: {error}")
            )
            raise
        self._log.append(
            self._records(name, start, count_sources),
            layers_done=[*completed_layers, name],
        )
        log.info("%s took %.1f s", name, (_now() - start).total_seconds())

    def finish(self) -> None:
        """Mark the run as finished, so that the next one starts from the beginning."""
        self._log.label(finished=True)

    def records(self) -> DataFrame:
        """Return this run's audit log records."""
        return self._log.read().filter(f"execution_id = {literal(self.execution_id)}")

    def stored_tables(self, *areas: str) -> DataFrame:
        """List the tables that this run wrote in ``areas``, with row counts and attempt numbers."""
        return union_all(
            table.read().selectExpr(
                f"{literal(table.name)} AS table_name",
                "count(*) AS quantidade_registros",
                f"{table.labels['attempt']} AS tentativa",
            )
            for area in areas
            for table in self.warehouse.tables(area)
            if self.warehouse.has_stored(table)
        )

    def _records(
        self,
        layer: str,
        start: datetime,
        count_sources: CountSources | None = None,
        error: str | None = None,
    ) -> DataFrame:
        spark = self.warehouse.spark
        counts = (
            _count_records(count_sources)
            if count_sources
            else report_frame(spark, [[None] * 5], _COUNTS_SCHEMA)
        )
        return counts.selectExpr(
            f"{literal(self.execution_id)} AS execution_id",
            f"{literal(self.job_name)} AS job_name",
            f"{literal(layer)} AS layer",
            "entity_name",
            "batch_id",
            f"{literal('FAILED' if error else 'SUCCESS')} AS execution_status",
            *_COUNT_COLUMNS,
            f"{literal(start)} AS execution_start",
            f"{literal(max(start, _now()))} AS execution_end",
            f"string({literal(error)}) AS error_message",
        )


def _count_records(count_sources: CountSources) -> DataFrame:
    flagged_df = union_all(
        df.selectExpr(
            f"{literal(entity.name)} AS entity_name",
            "_batch_id AS batch_id",
            *(f"{metric in metrics} AS {metric}" for metric in _COUNT_COLUMNS),
        )
        for entity in ENTITIES
        for df, metrics in count_sources(entity)
    )
    count_exprs = {metric: f"count_if({metric})" for metric in _COUNT_COLUMNS}
    return summarize(flagged_df, ["entity_name", "batch_id"], **count_exprs)


def _now() -> datetime:
    return datetime.now(timezone.utc)
