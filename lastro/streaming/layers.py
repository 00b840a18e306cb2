"""Landing, validation and Silver streaming jobs. None uses a watermark, so late data is kept."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from lastro.entities import Entity
from lastro.plans import incremental, silver
from lastro.sources.drop_folder import DropFolder
from lastro.sources.increments import Increment
from lastro.sources.warehouse import Warehouse
from lastro.streaming.jobs import StreamJob


def build_landing_job(
    warehouse: Warehouse, folder: DropFolder, entity: Entity
) -> StreamJob:
    """Build a job that appends each new batch file to the entity's Landing table exactly once.

    The stream only lists files, so each file is still parsed using its own header.
    """
    warehouse.landing(entity).create(folder.read(entity, paths=[]).schema)
    process_batch = partial(incremental.land_files, warehouse, entity, folder)
    return StreamJob(
        f"landing_{entity.name}", warehouse, folder.watch(entity), process_batch
    )


def validation_job(
    warehouse: Warehouse, entity: Entity, stream: DataFrame
) -> StreamJob:
    """Build a job that routes each incoming row to the entity's validated or quarantine table."""
    process_batch = partial(incremental.validate_rows, warehouse, entity)
    return StreamJob(f"validation_{entity.name}", warehouse, stream, process_batch)


def event_upsert_job(
    warehouse: Warehouse,
    entity: Entity,
    known: silver.ParentKeyLookup,
    stream: DataFrame,
) -> StreamJob:
    """Build a job that deduplicates events by ID and upserts them into Silver or orphan tables."""

    def process_batch(batch_df: DataFrame, increment: Increment) -> None:
        deliveries = incremental.validate_deliveries(
            warehouse, entity, batch_df, increment
        )
        incremental.upsert_events(warehouse, entity, deliveries, known)

    return StreamJob(f"silver_{entity.name}", warehouse, stream, process_batch)


def history_job(warehouse: Warehouse, entity: Entity, stream: DataFrame) -> StreamJob:
    """Build a job that maintains SCD Type 2 history from a possibly out-of-order change log."""

    def process_batch(batch_df: DataFrame, increment: Increment) -> None:
        deliveries = incremental.validate_deliveries(
            warehouse, entity, batch_df, increment
        )
        incremental.upsert_history(warehouse, entity, deliveries)

    return StreamJob(f"silver_{entity.name}", warehouse, stream, process_batch)
