"""Silver transformations: SCD Type 2 history for CDC entities, and one validated row per event."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from lastro.entities import OPERATION, TRANSACTIONS, Entity
from lastro.functions.measures import LATE_AFTER_HOURS, delay_seconds, is_late, to_hours
from lastro.operators.dedup import keep_last
from lastro.operators.frames import with_columns
from lastro.operators.history import build_scd2_history
from lastro.operators.references import (
    IS_RESOLVED,
    SuspectKeys,
    Reference,
    flag_references,
    filter_resolved,
    with_quarantine_reason,
)
from lastro.operators.rules import REASON
from lastro.operators.sieves import bloom_semi_join
from lastro.operators.skew import KeyedRows, DedupSplit
from lastro.plans.bronze import RECORD_HASH
from lastro.runtime.scratch import materialize
from lastro.sources.tables import StagedWrite, Table

PROCESSED_AT = "_silver_processing_timestamp"

# Tie-breakers for rows with the same key and event time: ingestion order, then the record hash.
DELIVERY_ORDER = ("_processing_date", "_batch_id", RECORD_HASH)

# Returns the distinct keys of a parent entity.
ParentKeyLookup = Callable[[Entity], DataFrame]

# A transformation that adds columns to a DataFrame.
Transform = Callable[[DataFrame], DataFrame]

# A step applied before the shuffle by key. It may also split off rows that can skip the shuffle.
Preparation = Callable[[DataFrame], DataFrame | DedupSplit]


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


def deliveries(
    bronze: DataFrame, entity: Entity, carried: Sequence[str] = ()
) -> DataFrame:
    """Select the Bronze columns that are passed through to Silver."""
    return bronze.selectExpr(*entity.columns, *DELIVERY_ORDER, *carried)


def history(bronze: KeyedRows, entity: Entity) -> DataFrame:
    """Build the full SCD Type 2 history of a CDC entity, deduplicating redelivered changes."""
    deduplicated = keep_last(
        bronze.transform(deliveries, entity), [RECORD_HASH], DELIVERY_ORDER[:2]
    )
    return build_scd2_history(
        deduplicated, entity.event_time, DELIVERY_ORDER, OPERATION
    )


def latest(bronze: KeyedRows, entity: Entity) -> DataFrame:
    """Return the latest row per key. Event time takes precedence over ingestion order."""
    return _get_latest_events(bronze, entity).rows()


def with_delay(
    transactions: DataFrame,
    late_after_hours: int = LATE_AFTER_HOURS,
    exact: bool = False,
) -> DataFrame:
    """Add each transaction's source ingestion delay in hours and a late-arrival flag.

    The delay is rounded before the comparison, so the flag always agrees with the stored value.
    With ``exact``, even one microsecond over the threshold counts as late.
    """
    delay_hours = to_hours(delay_seconds("data_transacao", "data_ingestao_origem"))
    if exact:
        late_expr = (
            f"data_ingestao_origem > data_transacao + INTERVAL {late_after_hours} HOURS"
        )
    else:
        late_expr = is_late("atraso_ingestao_horas", late_after_hours)
    return with_columns(
        with_columns(transactions, atraso_ingestao_horas=delay_hours),
        late_arrival=late_expr,
    )


def checked_winners(
    bronze: Callable[[Transform], KeyedRows],
    entity: Entity,
    known: ParentKeyLookup,
    by_id: Transform = unchanged,
) -> DataFrame:
    """Return the ``latest`` event rows with foreign keys checked. Deleted parents still match.

    ``bronze`` must apply the given transform before shuffling. That transform looks up optional
    parents, only for rows that reference one. ``by_id`` runs while the deduplicated rows are still
    partitioned by id, so a join on that key doesn't shuffle them again.
    """
    references = _references(entity, known)
    optional_refs = [ref for ref in references if ref.optional]
    required_refs = [ref for ref in references if not ref.optional]
    flagged = bronze(lambda rows: flag_references(rows, optional_refs))
    latest_events = _get_latest_events(
        flagged,
        entity,
        [column for ref in optional_refs for column in ref.added_columns],
    )
    return with_quarantine_reason(
        flag_references(latest_events.transform(by_id).rows(), required_refs),
        references,
    )


def sifted_winners(
    bronze: Callable[[Preparation], KeyedRows], entity: Entity, known: ParentKeyLookup
) -> DataFrame:
    """Return the same rows as ``checked_winners``, for callers that don't need partitioning by id.

    Rows with a unique id and known parents need no deduplication or further checks. Only the
    remaining rows are shuffled, and their result is materialized so the output is cheap to reread.
    A parent that adds columns is joined to all rows anyway, so that join serves as its only check.
    """
    references = _references(entity, known)
    enrichment_refs = [ref for ref in references if ref.added_columns != [ref.flag]]
    key_only_refs = [ref for ref in references if ref.added_columns == [ref.flag]]
    suspect_keys = None

    def split_suspect_rows(rows: DataFrame) -> DedupSplit:
        nonlocal suspect_keys
        suspect_keys = SuspectKeys(
            rows,
            entity.key,
            [_filter_to_referenced_keys(rows, ref) for ref in key_only_refs],
        )
        return DedupSplit(*suspect_keys.split(rows))

    latest_events = _get_latest_events(bronze(split_suspect_rows), entity)
    suspect_rows = materialize(replace(latest_events, single=None).rows(), compact=True)
    flagged = suspect_keys.flag(suspect_rows, latest_events.single)
    return with_quarantine_reason(flag_references(flagged, enrichment_refs), references)


def trusted(checked: DataFrame, entity: Entity) -> DataFrame:
    """Keep the ``checked_winners`` rows whose foreign keys resolved, and drop the check columns."""
    return filter_resolved(checked).drop(*(parent.flag for parent in entity.parents))


def stage_events(
    table: Table, checked: DataFrame, entity: Entity
) -> tuple[StagedWrite, DataFrame]:
    """Stage the resolved rows in a new Silver table, and return the orphans separately."""
    staged, unresolved = table.stage_apart(stamped(checked), IS_RESOLVED)
    return (
        staged.without(REASON, *(parent.flag for parent in entity.parents)),
        unresolved,
    )


def get_merge_keys(entity: Entity) -> list[str]:
    """Return the Silver merge keys. The hash distinguishes versions with the same start time."""
    return (
        [entity.key, "vigencia_inicio", RECORD_HASH]
        if entity.is_change_log
        else [entity.key]
    )


def stamped(rows: DataFrame) -> DataFrame:
    """Add the processing timestamp, which is stored but excluded from change detection."""
    return with_columns(rows, **{PROCESSED_AT: "current_timestamp()"})


def _references(entity: Entity, known: ParentKeyLookup) -> list[Reference]:
    return [
        Reference(
            parent.entity.key,
            known(parent.entity),
            parent.flag,
            optional=parent.entity.key not in entity.required_columns,
        )
        for parent in entity.parents
    ]


def _filter_to_referenced_keys(rows: DataFrame, reference: Reference) -> Reference:
    """Prune transaction keys with a Bloom filter before shuffling, as few have child events."""
    if reference.column != TRANSACTIONS.key:
        return reference
    return replace(
        reference, known=bloom_semi_join(reference.known, rows, reference.column)
    )


def _get_latest_events(
    bronze: KeyedRows, entity: Entity, carried: Sequence[str] = ()
) -> KeyedRows:
    order_by = [entity.event_time, *DELIVERY_ORDER]
    latest_events = keep_last(
        bronze.transform(deliveries, entity, carried), [], order_by
    )
    return (
        latest_events.transform(with_delay) if entity is TRANSACTIONS else latest_events
    )
