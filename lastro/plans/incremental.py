"""Load new rows into each layer incrementally, without reprocessing existing data.

The tables are the only state. Each step reads the existing rows for the affected keys, applies the
batch transformations to them together with the new rows, and writes only the changes. As a result,
late-arriving data has no cutoff, and every step is safe to retry after an interruption.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.entities import Entity
from lastro.functions.months import month_of
from lastro.functions.sql import key_hash, literal
from lastro.operators.changes import IS_WRITTEN, compute_changes, anti_join
from lastro.operators.dedup import IS_DUPLICATE
from lastro.operators.frames import with_columns, summarize, union_all
from lastro.operators.lookups import candidates, lookup
from lastro.operators.references import orphans
from lastro.operators.rules import REASON
from lastro.operators.sieves import BloomFilter
from lastro.operators.skew import (
    KeyedRows,
    DedupSplit,
    split_hot_keys,
    estimate_hot_key_shares,
)
from lastro.plans import silver, validation
from lastro.plans.bronze import to_bronze
from lastro.runtime.concurrency import map_concurrently, run_concurrently
from lastro.runtime.scratch import materialize
from lastro.sources.csv_files import collect_file_paths
from lastro.sources.drop_folder import DropFolder
from lastro.sources.increments import Increment
from lastro.sources.tables import Table
from lastro.sources.upsert import apply_changes
from lastro.sources.warehouse import CURRENT, Warehouse

_EVENT_TIME = "_instant"


class Deliveries(NamedTuple):
    """Materialized Bronze rows to merge into Silver, and duplicates (``copies``) to retract."""

    valid: DataFrame
    copies: DataFrame


def land_files(
    warehouse: Warehouse,
    entity: Entity,
    folder: DropFolder,
    files: DataFrame,
    increment: Increment,
) -> None:
    """Append the records of any ``files`` not yet ingested to the Landing table."""
    landing = warehouse.landing(entity)
    landed_files = warehouse.state(f"landed_files_{entity.name}")

    def get_source_paths(df: DataFrame) -> DataFrame:
        return df.selectExpr("_source_file_path AS file_path").distinct()

    landing.create(folder.read(entity, paths=[]).schema)
    _rebuild_state_if_stale(landed_files, landing, increment, get_source_paths)
    new_paths = collect_file_paths(
        files.join(landed_files.read(), "file_path", "left_anti")
    )
    increment.append_once(landing, folder.read(entity, new_paths))
    increment.append_once(landed_files, get_source_paths(increment.rows_in(landing)))


def validate_rows(
    warehouse: Warehouse, entity: Entity, rows: DataFrame, increment: Increment
) -> None:
    """Validate ``rows`` and append each to the entity's validated or quarantine table.

    Duplicates are detected however late they arrive, because the two tables retain every first
    occurrence. The quarantine is written first. Whether a row is valid depends only on the
    validated table, so a failure between the two writes doesn't change the result on retry.
    """
    validated = warehouse.validated(entity)
    quarantine = warehouse.rejected(entity)
    if increment.is_in(validated):
        return
    rows = with_columns(
        validation.select_declared_columns(rows, entity), _is_new="true"
    )
    if validated.exists:
        originals = _read_stored_originals(rows, entity, validated, quarantine)
        rows = union_all([rows, with_columns(originals, _is_new="false")])
    checked_df = validation.apply_validation_rules(rows, entity, first_by=["_is_new"])
    checked_df = validation.with_validation_metadata(
        checked_df.filter("_is_new").drop("_is_new")
    )
    valid, rejected = validated.stage_apart(checked_df, validation.IS_VALID)
    increment.append_once(quarantine, rejected)
    increment.append_once(validated, valid.without(REASON))


def validate_deliveries(
    warehouse: Warehouse, entity: Entity, rows: DataFrame, increment: Increment
) -> Deliveries:
    """Append raw ``rows`` to the state table and deduplicate the affected keys and event times.

    Which duplicate is kept doesn't depend on arrival order, so a new row can supersede an existing
    one. Duplicates share an event time, so only the new rows' monthly partitions are read.
    """
    state_table = _get_delivery_state_table(warehouse, entity)
    increment.append_once(state_table, _with_event_time(rows, entity))
    state_df = state_table.read(increment.partitions_in(state_table))
    new_df = increment.rows_in(state_table)
    hash_expr = key_hash([entity.key, _EVENT_TIME])
    counts_by_hash = summarize(state_df, [f"{hash_expr} AS hashed"], _rows="count(*)")
    duplicate_filter = BloomFilter.of(
        counts_by_hash.filter("_rows > 1"), "hashed"
    ).stored()
    possible_duplicates, unique_df = duplicate_filter.split(new_df, hash_expr)
    matched_df = candidates(
        duplicate_filter.caught(state_df, hash_expr),
        possible_duplicates,
        entity.key,
        _EVENT_TIME,
    )
    keyed_rows = split_hot_keys(
        DedupSplit(matched_df, unique_df),
        entity.key,
        hot=estimate_hot_key_shares(state_df, [entity.key]),
    )
    bronze_df = to_bronze(validation.mark_copies(keyed_rows, entity), entity)
    flagged_df = materialize(
        silver.deliveries(bronze_df, entity, [IS_DUPLICATE]), compact=True
    )
    return Deliveries(
        flagged_df.filter(f"NOT {IS_DUPLICATE}").drop(IS_DUPLICATE),
        flagged_df.filter(IS_DUPLICATE),
    )


def validate_landed_deliveries(
    warehouse: Warehouse, entity: Entity, increment: Increment
) -> Deliveries:
    """Run ``validate_deliveries`` on the records that ``land_files`` added in this increment."""
    landing = warehouse.landing(entity)
    state_table = _get_delivery_state_table(warehouse, entity)
    _rebuild_state_if_stale(
        state_table, landing, increment, partial(_with_event_time, entity=entity)
    )
    return validate_deliveries(warehouse, entity, increment.rows_in(landing), increment)


def upsert_history(
    warehouse: Warehouse, entity: Entity, deliveries: Deliveries
) -> None:
    """Merge new changes into the entity's SCD Type 2 history.

    Only the tail of a key's history is rebuilt, starting from the version before its earliest new
    change. Partitions that ended before all new changes are pruned.
    """
    table = warehouse.silver(entity)
    key = entity.key
    event_time = entity.event_time
    changes = deliveries.valid
    if not table.exists:
        table.replace(
            silver.stamped(silver.history(split_hot_keys(changes, key), entity))
        )
        return

    cutoff_expr = f"min({event_time}) - INTERVAL 1 MICROSECOND"
    start_month = changes.selectExpr(month_of(cutoff_expr)).first()[0]
    if start_month is None:
        return
    recent_versions = table.read(
        [p for p in table.partitions if p == CURRENT or int(p) >= start_month]
    )
    matched_versions = lookup(
        recent_versions, summarize(changes, [key], _since=cutoff_expr), key, how="inner"
    )
    tail = materialize(
        matched_versions.filter("vigencia_fim IS NULL OR vigencia_fim >= _since")
    )

    hot_key_shares = estimate_hot_key_shares(
        changes.select(key).union(tail.select(key)), [key]
    )
    versions = silver.history(
        split_hot_keys(
            _get_merge_candidates(entity, deliveries, tail), key, hot=hot_key_shares
        ),
        entity,
    )
    rebuilt = lookup(
        versions, summarize(tail, [key], _untouched="min(versao_registro) - 1"), key
    )
    renumbered = with_columns(
        rebuilt, versao_registro="versao_registro + coalesce(_untouched, 0)"
    )
    merge_keys = silver.get_merge_keys(entity)
    apply_changes(
        table,
        _diff_rows(tail, silver.stamped(renumbered.drop("_untouched")), merge_keys),
        merge_keys,
    )


def upsert_events(
    warehouse: Warehouse,
    entity: Entity,
    deliveries: Deliveries,
    get_parent_keys: silver.ParentKeyLookup,
    recheck: DataFrame | None = None,
) -> None:
    """Deduplicate ``deliveries`` against the existing rows with the same ids and upsert the result.

    The row kept for each id is written to either the entity's Silver table or its orphan table, and
    removed from the other. Orphans take part in deduplication, so a lower-ranked delivery never
    replaces one. The ids in ``recheck`` have their parent references checked again.
    """
    spark, keys = warehouse.spark, [entity.key]
    trusted_table = warehouse.silver(entity)
    orphan_table = warehouse.orphans(entity)

    def deduplicate_and_check(
        df: DataFrame, parent_lookup: silver.ParentKeyLookup
    ) -> DataFrame:
        def build_keyed_rows(prepare: silver.Preparation) -> KeyedRows:
            return split_hot_keys(
                prepare(df), *keys, hot=estimate_hot_key_shares(df, keys)
            )

        return silver.sifted_winners(build_keyed_rows, entity, parent_lookup)

    if not trusted_table.exists:
        checked_df = deduplicate_and_check(deliveries.valid, get_parent_keys)
        staged, orphan_rows = silver.stage_events(trusted_table, checked_df, entity)
        orphan_table.replace(orphan_rows)
        trusted_table.replace(staged)
        return
    if not orphan_table.exists:
        orphan_table.create(
            silver.stamped(
                deduplicate_and_check(deliveries.valid, get_parent_keys)
            ).schema
        )
    affected_ids = union_all(
        df.select(*keys) for df in (deliveries.valid, recheck) if df is not None
    )

    def read_existing_rows(table: Table) -> DataFrame:
        """Search all partitions for the affected ids, as an id can recur with any event time."""
        hash_expr = key_hash(keys)
        id_filter = BloomFilter.of(
            candidates(table.read().select(*keys), affected_ids, *keys), hash_expr
        ).stored()
        partitions = table.partitions_of(id_filter.caught(table.read(), hash_expr))
        possible_matches = id_filter.caught(table.read(partitions), hash_expr)
        return materialize(
            candidates(
                possible_matches, id_filter.caught(affected_ids, hash_expr), *keys
            ),
            compact=True,
        )

    existing_trusted, existing_orphans = map_concurrently(
        spark, (trusted_table, orphan_table), read_existing_rows
    )
    existing_df = materialize(
        _drop_retracted_rows(entity, deliveries, existing_trusted, existing_orphans),
        compact=True,
    )
    merge_candidates = silver.deliveries(deliveries.valid, entity).union(existing_df)
    checked_df = deduplicate_and_check(
        merge_candidates,
        lambda parent: materialize(
            candidates(get_parent_keys(parent), merge_candidates, parent.key)
        ),
    )
    checked_df = silver.stamped(checked_df)
    trusted_changes, orphan_changes = run_concurrently(
        spark,
        lambda: _diff_insert_heavy(
            existing_trusted, silver.trusted(checked_df, entity), keys
        ),
        lambda: _diff_rows(existing_orphans, orphans(checked_df), keys),
    )

    # Write a row to its new table before deleting it from the old one, so a failure can't lose it.
    apply_changes(orphan_table, orphan_changes.filter(IS_WRITTEN), keys)
    apply_changes(trusted_table, trusted_changes, keys)
    apply_changes(orphan_table, orphan_changes.filter(f"NOT {IS_WRITTEN}"), keys)


def get_ids_to_recheck(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Return the existing ids that new parent rows may affect, for ``upsert_events`` to recheck.

    These are the orphans, and the trusted rows whose parent has become an orphan.
    """
    recheck_dfs = [warehouse.orphans(entity).read()]
    for parent in (ref.entity for ref in entity.parents if ref.entity.parents):
        orphaned_parents = warehouse.orphans(parent).read()
        recheck_dfs.append(
            candidates(warehouse.silver(entity).read(), orphaned_parents, parent.key)
        )
    return materialize(union_all(df.select(entity.key) for df in recheck_dfs))


def _rebuild_state_if_stale(
    state_table: Table, landing: Table, increment: Increment, extract: silver.Transform
) -> None:
    """Rebuild a state table if a full load has replaced the Landing table it is derived from."""
    if state_table.labels.get("landing_origin") != landing.version.origin:
        state_df = extract(increment.rows_before(landing))
        state_table.replace(state_df, landing_origin=landing.version.origin)


def _get_delivery_state_table(warehouse: Warehouse, entity: Entity) -> Table:
    return warehouse.state(f"deliveries_{entity.name}", month_of(_EVENT_TIME))


def _with_event_time(rows: DataFrame, entity: Entity) -> DataFrame:
    event_time_expr = f"try_cast({entity.event_time} AS TIMESTAMP) AS {_EVENT_TIME}"
    well_formed_df = validation.filter_well_formed(rows, entity)
    return well_formed_df.selectExpr(
        *entity.columns, "_batch_id", *validation.DEDUP_ORDER, event_time_expr
    )


def _read_stored_originals(
    rows: DataFrame, entity: Entity, validated: Table, quarantine: Table
) -> DataFrame:
    """Return the stored first occurrences that ``rows`` may duplicate.

    Filtering on the new rows' batch id range lets the scan skip the files of other batches.
    """
    dedup_columns = [*entity.columns, "_batch_id"]
    malformed_df = quarantine.read().filter(
        f"NOT endswith({REASON}, {literal(validation.DUPLICATE)})"
    )
    existing_df = (
        validated.read()
        .select(*dedup_columns)
        .union(malformed_df.select(*dedup_columns))
    )
    batch_range = rows.selectExpr("min(_batch_id)", "max(_batch_id)").first()
    in_range_df = existing_df.filter(F.col("_batch_id").between(*batch_range))
    return materialize(candidates(in_range_df, rows, *dedup_columns))


def _get_merge_candidates(
    entity: Entity, deliveries: Deliveries, existing_df: DataFrame
) -> DataFrame:
    """Union the valid deliveries with the existing rows that weren't retracted as duplicates."""
    return silver.deliveries(deliveries.valid, entity).union(
        _drop_retracted_rows(entity, deliveries, existing_df)
    )


def _drop_retracted_rows(
    entity: Entity, deliveries: Deliveries, *existing_dfs: DataFrame
) -> DataFrame:
    join_keys = [entity.key, *silver.DELIVERY_ORDER]
    existing_deliveries = union_all(
        silver.deliveries(df, entity) for df in existing_dfs
    )
    return anti_join(
        existing_deliveries, deliveries.copies.select(*join_keys).distinct(), join_keys
    )


def _diff_insert_heavy(
    target_df: DataFrame, source_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Diff a small target against a large source, skipping the join for keys known to be new."""
    possible_matches, new_df = (
        BloomFilter.of(target_df, key_hash(keys))
        .stored()
        .split(source_df, key_hash(keys))
    )
    inserts = compute_changes(target_df.limit(0), new_df, keys, [silver.PROCESSED_AT])
    return _diff_rows(target_df, possible_matches, keys).unionByName(inserts)


def _diff_rows(
    target_df: DataFrame, source_df: DataFrame, keys: list[str]
) -> DataFrame:
    changes = compute_changes(
        target_df, source_df, keys, [silver.PROCESSED_AT], delete_missing=True
    )
    return materialize(changes, compact=True)
