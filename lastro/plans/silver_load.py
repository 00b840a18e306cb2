"""Job that builds the Silver layer and merges it into the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from lastro.entities import CDC_ENTITIES, CHILD_EVENTS, TRANSACTIONS, Entity
from lastro.operators.references import orphans
from lastro.operators.sieves import bloom_semi_join
from lastro.operators.skew import KeyedRows, split_hot_keys, estimate_hot_key_shares
from lastro.plans import silver
from lastro.plans.bronze import with_record_hash
from lastro.runtime.concurrency import map_concurrently, run_concurrently
from lastro.runtime.scratch import materialize, scratch_scope
from lastro.sources.tables import StagedWrite
from lastro.sources.upsert import MergeCounts, MergeResult, build_merge_report, upsert
from lastro.sources.warehouse import Warehouse

MERGE_REPORT = "silver_merges"

# Reads an entity's Bronze rows, applies a pre-shuffle step and prepares them for per-key work.
BronzeRows = Callable[[Entity, silver.Preparation], KeyedRows]

# Parents are written before their children, so readers never see a child without its parent.
LOAD_STAGES = (CDC_ENTITIES, (TRANSACTIONS,), CHILD_EVENTS)


@dataclass(frozen=True)
class _PendingMerge:
    """An entity's Silver rows, ready to merge. They are already staged if the table is new."""

    entity: Entity
    rows: DataFrame
    staged: StagedWrite | None = None
    orphans: DataFrame | None = None

    def ids(self) -> DataFrame:
        """Return the key column, backed by storage.

        Events for an existing table haven't been written yet, so their keys are materialized here.
        """
        ids = self.rows.select(self.entity.key)
        return ids if self.staged or self.entity.is_change_log else materialize(ids)


def load_silver(warehouse: Warehouse, bronze: BronzeRows | None = None) -> DataFrame:
    """Merge all six entities into Silver, overwrite their orphans, and return the stored report.

    Reads from the warehouse's Bronze tables unless ``bronze`` is given. Load stages are pipelined:
    the next stage is prepared while the current one is merged.
    """
    spark, bronze = warehouse.spark, bronze or partial(_read_bronze, warehouse)

    def prepare_stage(
        stage: Sequence[Entity], parents: list[_PendingMerge]
    ) -> list[_PendingMerge]:
        key_lookup = partial(
            _get_parent_keys,
            warehouse,
            {parent.entity: parent.ids() for parent in parents},
        )
        to_load = [
            entity
            for entity in stage
            if not warehouse.has_stored(warehouse.silver(entity))
        ]
        return map_concurrently(
            spark,
            to_load,
            lambda entity: _prepare_merge(warehouse, entity, bronze, key_lookup),
        )

    def merge_stage(pending: list[_PendingMerge]) -> list[MergeCounts]:
        return map_concurrently(spark, pending, partial(_merge, warehouse))

    merge_counts, pending = [], []
    with scratch_scope():
        for stage in LOAD_STAGES:
            stage_counts, pending = run_concurrently(
                spark,
                partial(merge_stage, pending),
                partial(prepare_stage, stage, pending),
            )
            merge_counts += stage_counts
        merge_counts += merge_stage(pending)
    return warehouse.report(MERGE_REPORT, build_merge_report(spark, merge_counts))


def merge_into_silver(
    warehouse: Warehouse, entity: Entity, source: DataFrame | StagedWrite
) -> MergeResult:
    """Upsert materialized rows that have a processing timestamp into the entity's Silver table."""
    return upsert(
        warehouse.silver(entity),
        source,
        silver.get_merge_keys(entity),
        [silver.PROCESSED_AT],
    )


def still_trusted(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Read the Silver table, excluding rows that a merge retained but that are now orphans.

    The few orphaned keys are computed first, so the wide rows rarely need a shuffle.
    """
    rows = warehouse.silver(entity).read()
    key = entity.key
    if entity.is_change_log:
        return rows
    quarantined = warehouse.orphans(entity).read()
    orphaned_keys = bloom_semi_join(rows.select(key), quarantined, key).join(
        quarantined, key, "left_semi"
    )
    return rows.join(materialize(orphaned_keys), key, "left_anti")


def stored_keys(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Return the keys in a stored Silver table that child rows may reference."""
    return _keys(still_trusted(warehouse, entity), entity)


def _read_bronze(
    warehouse: Warehouse, entity: Entity, prepare: silver.Preparation
) -> KeyedRows:
    """Read the entity's Bronze rows, apply ``prepare`` and split out hot keys.

    The record hash would double the size of a shuffled row, so it is recomputed after the shuffle.
    """
    rows = silver.deliveries(warehouse.bronze(entity).read(), entity)
    keyed_rows = split_hot_keys(
        prepare(rows), entity.key, hot=estimate_hot_key_shares(rows, [entity.key])
    )
    return replace(keyed_rows, ordinary=with_record_hash(keyed_rows.ordinary, entity))


def _keys(rows: DataFrame, entity: Entity) -> DataFrame:
    return (
        rows.select(entity.key).distinct()
        if entity.is_change_log
        else rows.select(entity.key)
    )


def _get_parent_keys(
    warehouse: Warehouse, computed_keys: dict[Entity, DataFrame], parent: Entity
) -> DataFrame:
    """Return a parent's newly computed keys, or those stored by an earlier attempt of this run."""
    return (
        _keys(computed_keys[parent], parent)
        if parent in computed_keys
        else stored_keys(warehouse, parent)
    )


def _prepare_merge(
    warehouse: Warehouse,
    entity: Entity,
    bronze: BronzeRows,
    key_lookup: silver.ParentKeyLookup,
) -> _PendingMerge:
    table = warehouse.silver(entity)
    if entity.is_change_log:
        versions = silver.stamped(
            silver.history(bronze(entity, silver.unchanged), entity)
        )
        if table.exists:
            return _PendingMerge(entity, materialize(versions, compact=True))
        staged = table.stage(versions)
        return _PendingMerge(entity, staged.rows, staged)

    checked = silver.sifted_winners(partial(bronze, entity), entity, key_lookup)
    if table.exists:
        checked = silver.stamped(checked)
        return _PendingMerge(
            entity, silver.trusted(checked, entity), orphans=orphans(checked)
        )
    staged, unresolved = silver.stage_events(table, checked, entity)
    return _PendingMerge(entity, staged.rows, staged, unresolved)


def _merge(warehouse: Warehouse, pending: _PendingMerge) -> MergeCounts:
    """Write orphans first and Silver last, as retries treat the Silver write as completion."""
    if pending.orphans is not None:
        warehouse.orphans(pending.entity).replace(pending.orphans)
    return merge_into_silver(
        warehouse, pending.entity, pending.staged or pending.rows
    ).counts
