"""Validate raw Landing rows and quarantine invalid ones with their rejection reasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lastro.entities import DATE, ENTITIES, MONEY, SCORE, TIMESTAMP, Entity
from lastro.functions.hashing import row_hash
from lastro.functions.measures import percentage
from lastro.functions.sql import literal, is_in
from lastro.functions.text import is_blank, is_unparseable
from lastro.operators.dedup import IS_DUPLICATE, keep_first, flag_duplicates
from lastro.operators.frames import with_columns, summarize, union_all
from lastro.operators.rules import (
    REASON,
    Rule,
    errors_as_array,
    error_message,
    passes_all_rules,
)
from lastro.operators.sieves import split_duplicate_candidates
from lastro.operators.skew import (
    KeyedRows,
    DedupSplit,
    split_hot_keys,
    estimate_hot_key_shares,
)
from lastro.plans.landing import LandingRows
from lastro.runtime.concurrency import map_concurrently
from lastro.runtime.scratch import scratch_scope
from lastro.sources.warehouse import Warehouse

PAYLOAD_HASH = "_record_payload_hash"
ERRORS = "_validation_errors"
VALIDATED_AT = "_validation_timestamp"
IS_VALID = f"{REASON} = ''"
DUPLICATE = "REGISTRO_DUPLICADO"

# Rows with the same payload in the same batch are duplicates. The first by DEDUP_ORDER is kept.
DEDUP_KEYS = ("_batch_id", PAYLOAD_HASH)
DEDUP_ORDER = ("_source_file", "_processing_date")

# Parse checks, as (error code, declared types it applies to, type to cast to).
_TYPE_ERRORS = (
    ("TIPO_NUMERICO_INVALIDO", (MONEY, SCORE), "double"),
    ("DATA_INVALIDA", (DATE,), DATE),
    ("TIMESTAMP_INVALIDO", (TIMESTAMP,), TIMESTAMP),
)


def build_field_rules(entity: Entity) -> list[Rule]:
    """Build the field-level rules, in the order they appear in a rejection reason."""
    required_rules = [
        Rule(f"CAMPO_OBRIGATORIO:{name}", is_blank(name))
        for name in entity.required_columns
    ]
    type_rules = [
        Rule(f"{code}:{field.name}", is_unparseable(field.name, cast_type))
        for code, data_types, cast_type in _TYPE_ERRORS
        for field in entity.fields
        if field.data_type in data_types
    ]
    domain_rules = [
        Rule(
            f"DOMINIO_INVALIDO:{field.name}", f"NOT {is_in(field.name, field.allowed)}"
        )
        for field in entity.fields
        if field.allowed
    ]
    return [*required_rules, *type_rules, *domain_rules]


def filter_well_formed(rows: DataFrame, entity: Entity) -> DataFrame:
    """Return rows that pass all field rules. Duplicates are kept, so no shuffle is needed."""
    return rows.filter(passes_all_rules(build_field_rules(entity)))


def deduplicate(well_formed_rows: KeyedRows, entity: Entity) -> KeyedRows:
    """Deduplicate well-formed rows, keeping those that ``apply_validation_rules`` would accept."""
    return keep_first(
        well_formed_rows.transform(with_payload_hash, entity),
        DEDUP_KEYS,
        _get_dedup_order(entity),
    )


def mark_copies(
    keyed_rows: KeyedRows, entity: Entity, first_by: Sequence[str] = ()
) -> DataFrame:
    """Add the payload hash and a duplicate flag to every row.

    The ``first_by`` columns take precedence in the ordering that picks the row left unflagged.
    """
    hashed_rows = keyed_rows.transform(with_payload_hash, entity)
    return flag_duplicates(
        hashed_rows, DEDUP_KEYS, [*first_by, *_get_dedup_order(entity)]
    )


def apply_validation_rules(
    rows: DataFrame, entity: Entity, first_by: Sequence[str] = (), sift: bool = False
) -> DataFrame:
    """Add the payload hash and a rejection reason listing all errors (empty for valid rows).

    With ``sift``, an extra pass finds duplicate candidates so that other rows skip the shuffle.
    """
    dedup_input = _find_duplicate_candidates(rows, entity) if sift else rows
    keyed_rows = split_hot_keys(
        dedup_input, entity.key, hot=estimate_hot_key_shares(rows, [entity.key])
    )
    flagged_df = mark_copies(keyed_rows, entity, first_by)
    rules = [*build_field_rules(entity), Rule(DUPLICATE, IS_DUPLICATE)]
    return with_columns(flagged_df, **{REASON: error_message(rules)}).drop(IS_DUPLICATE)


def with_payload_hash(rows: DataFrame, entity: Entity) -> DataFrame:
    """Add or replace the hash of the raw business values."""
    return with_columns(rows, **{PAYLOAD_HASH: row_hash(entity.columns)})


def get_rejected_rows(rows: DataFrame, entity: Entity) -> DataFrame:
    """Return the rows that fail validation."""
    return apply_validation_rules(rows, entity).filter(f"NOT {IS_VALID}")


def with_validation_metadata(checked_df: DataFrame) -> DataFrame:
    """Add the error array and the validation timestamp."""
    return with_columns(
        checked_df,
        **{ERRORS: errors_as_array(REASON), VALIDATED_AT: "current_timestamp()"},
    )


def validate_landing(warehouse: Warehouse, landing: LandingRows) -> None:
    """Overwrite each entity's validated and quarantine tables in one pass over its rows."""

    def validate_entity(entity: Entity) -> None:
        validated_table = warehouse.validated(entity)
        quarantine_table = warehouse.rejected(entity)
        if not warehouse.has_stored(quarantine_table):
            rows = select_declared_columns(landing(entity), entity)
            checked_df = with_validation_metadata(
                apply_validation_rules(rows, entity, sift=True)
            )
            staged_valid, staged_rejected = validated_table.stage_apart(
                checked_df, IS_VALID
            )
            validated_table.replace(staged_valid.without(REASON))
            quarantine_table.replace(staged_rejected)

    with scratch_scope():
        map_concurrently(warehouse.spark, ENTITIES, validate_entity)


def select_declared_columns(rows: DataFrame, entity: Entity) -> DataFrame:
    """Select the business and lineage columns. Undeclared source columns stay in Landing."""
    return rows.selectExpr(
        *entity.columns, *(c for c in rows.columns if c.startswith("_"))
    )


def summarize_validation(warehouse: Warehouse) -> DataFrame:
    """Compute each entity's row counts and percentage of valid rows from the stored tables."""

    def count_rows(entity: Entity) -> DataFrame:
        valid_df = warehouse.validated(entity).read().selectExpr("true AS valid")
        rejected_df = warehouse.rejected(entity).read().selectExpr("false AS valid")
        return valid_df.union(rejected_df).selectExpr(
            f"{literal(entity.name)} AS entidade",
            "count(*) AS registros_origem",
            "count_if(valid) AS registros_validos",
            "count_if(NOT valid) AS registros_quarentena",
        )

    valid_pct = percentage("registros_validos", "registros_origem")
    return with_columns(
        union_all(map(count_rows, ENTITIES)), percentual_validos=valid_pct
    )


def list_rejections(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """List quarantined rows and their reasons by batch and key, for the data producer to fix."""
    rows = warehouse.rejected(entity).read()
    rejections_df = rows.select("_batch_id", "_source_file", REASON, *entity.columns)
    return rejections_df.orderBy("_batch_id", entity.key)


def count_validation_results(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Count stored rows by batch and ``resultado`` (VALIDO or the full rejection reason)."""
    valid_df = (
        warehouse.validated(entity)
        .read()
        .selectExpr("_batch_id", "'VALIDO' AS resultado")
    )
    rejected_df = warehouse.rejected(entity).read().select("_batch_id", REASON)
    return summarize(
        valid_df.union(rejected_df), valid_df.columns, quantidade_registros="count(*)"
    )


def compute_error_rates(checked_by_entity: dict[Entity, DataFrame]) -> DataFrame:
    """Compute the rate of each error per batch. A row counts toward each of its errors."""
    reasons_df = union_all(
        rows.selectExpr(f"{literal(entity.name)} AS entidade", "_batch_id", REASON)
        for entity, rows in checked_by_entity.items()
    )
    batch_window = "OVER (PARTITION BY entidade, _batch_id)"
    reason_counts_df = with_columns(
        summarize(reasons_df, reasons_df.columns, _rows="count(*)"),
        _rejected=f"sum(if({IS_VALID}, 0, _rows)) {batch_window}",
        _all=f"sum(_rows) {batch_window}",
    )
    error_counts_df = summarize(
        with_columns(reason_counts_df, erro=f"explode({errors_as_array(REASON)})"),
        ["entidade", "_batch_id", "erro"],
        quantidade_registros="sum(_rows)",
        registros_quarentena="max(_rejected)",
        registros_lote="max(_all)",
    )
    return with_columns(
        error_counts_df,
        percentual_erro="100D * quantidade_registros / registros_lote",
        percentual_quarentena="100D * registros_quarentena / registros_lote",
    )


def _find_duplicate_candidates(rows: DataFrame, entity: Entity) -> DedupSplit:
    """Find candidates per batch: by id for events, by payload for CDC, where ids often repeat."""
    if not entity.is_change_log:
        return DedupSplit(*split_duplicate_candidates(rows, [entity.key, "_batch_id"]))
    hashed_df = with_columns(
        rows, _content=f"xxhash64(_batch_id, {row_hash(entity.columns)})"
    )
    return DedupSplit(
        *(
            df.drop("_content")
            for df in split_duplicate_candidates(hashed_df, ["_content"])
        )
    )


def _get_dedup_order(entity: Entity) -> list[str]:
    """Return sort columns with tiebreakers, as values containing the hash separator can collide."""
    return [*DEDUP_ORDER, *entity.columns[1:]]
