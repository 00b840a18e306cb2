"""Repair and release quarantined rows that were rejected only for formatting errors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lastro.entities import ENTITIES, Entity
from lastro.functions.sql import literal
from lastro.functions.text import ascii_upper, with_decimal_point, with_year_first
from lastro.operators.frames import with_columns, summarize, union_all
from lastro.operators.lookups import candidates, lookup
from lastro.operators.rules import REASON, error_message
from lastro.plans import validation
from lastro.plans.bronze import RECORD_HASH, to_bronze
from lastro.plans.validation import (
    DEDUP_KEYS,
    DUPLICATE,
    ERRORS,
    IS_VALID,
    PAYLOAD_HASH,
)
from lastro.runtime.concurrency import map_concurrently
from lastro.runtime.scratch import materialize
from lastro.sources.increments import Increment
from lastro.sources.warehouse import Warehouse

# Struct column holding a repaired row's original values, payload hash and rejection reason.
ORIGINAL = "_original"

_JOB = "reprocessing"
_IS_DUPLICATE = f"array_contains({ERRORS}, {literal(DUPLICATE)})"

# The repair to attempt for each error code, applied after trimming the value.
_REPAIRS_BY_ERROR = {
    "DOMINIO_INVALIDO": ascii_upper,
    "TIPO_NUMERICO_INVALIDO": with_decimal_point,
    "DATA_INVALIDA": with_year_first,
    "TIMESTAMP_INVALIDO": with_year_first,
}


def reprocess_quarantine(warehouse: Warehouse) -> DataFrame:
    """Repair and revalidate all non-duplicate quarantined rows, and return each row's outcome.

    Rows that now pass move to the validated and Bronze tables, with their original values recorded
    in ``released_ENTITY``. All other rows stay in quarantine unchanged. Reruns never release a row
    twice.
    """

    def reprocess_entity(entity: Entity) -> DataFrame:
        _propagate_released_rows(warehouse, entity)
        quarantine = warehouse.rejected(entity)
        audit_table = warehouse.released(entity)
        repaired = materialize(
            repair_rejected_rows(
                quarantine.read().filter(f"NOT {_IS_DUPLICATE}"), entity
            )
        )
        revalidated = materialize(
            _reject_duplicates(repaired, warehouse.validated(entity).read())
        )

        staged = audit_table.stage(
            validation.with_validation_metadata(revalidated.filter(IS_VALID)).drop(
                REASON
            )
        )
        release_number = audit_table.version.number
        origin = quarantine.version.origin
        audit_table.append(
            staged,
            release=release_number,
            folders=staged.folders,
            quarantine_origin=origin,
        )
        _propagate_released_rows(warehouse, entity)
        return to_bronze(revalidated, entity).selectExpr(
            f"{literal(entity.name)} AS entidade",
            "_batch_id",
            f"{ORIGINAL}.{PAYLOAD_HASH}",
            f"{IS_VALID} AS liberado",
            f"nullif({REASON}, '') AS {REASON}",
            f"if({IS_VALID}, {RECORD_HASH}, NULL) AS {RECORD_HASH}",
        )

    return union_all(map_concurrently(warehouse.spark, ENTITIES, reprocess_entity))


def repair_rejected_rows(rejected: DataFrame, entity: Entity) -> DataFrame:
    """Normalize only the columns named in each row's errors, then rehash and revalidate the row."""
    rules = validation.build_field_rules(entity)
    repair_exprs = {}
    for column in entity.columns:
        errors = [rule.error for rule in rules if rule.error.endswith(f":{column}")]
        value_expr = f"nullif(trim({column}), '')"
        for error in errors:
            value_expr = _REPAIRS_BY_ERROR.get(error.partition(":")[0], str)(value_expr)
        has_error = " OR ".join(
            f"array_contains({ERRORS}, {literal(error)})" for error in errors
        )
        repair_exprs[column] = f"if({has_error or 'false'}, {value_expr}, {column})"
    original_struct = f"struct({', '.join(entity.columns)}, {PAYLOAD_HASH}, {REASON})"
    repaired = with_columns(rejected, **repair_exprs, **{ORIGINAL: original_struct})
    return with_columns(
        validation.with_payload_hash(repaired, entity), **{REASON: error_message(rules)}
    )


def _reject_duplicates(repaired: DataFrame, existing_valid: DataFrame) -> DataFrame:
    """Flag post-repair duplicates. Prefer an existing valid row, then the lowest original hash."""
    newly_valid = repaired.filter(IS_VALID)
    original_hash = f"{ORIGINAL}.{PAYLOAD_HASH}"
    key_ranks = newly_valid.selectExpr(*DEDUP_KEYS, f"{original_hash} AS _rank").union(
        candidates(existing_valid, newly_valid, *DEDUP_KEYS).selectExpr(
            *DEDUP_KEYS, "''"
        )
    )
    ranked = lookup(
        repaired, summarize(key_ranks, DEDUP_KEYS, _first="min(_rank)"), *DEDUP_KEYS
    )
    reason = (
        f"if({IS_VALID} AND _first < {original_hash}, {literal(DUPLICATE)}, {REASON})"
    )
    return with_columns(ranked, **{REASON: reason}).drop("_first")


def _propagate_released_rows(warehouse: Warehouse, entity: Entity) -> None:
    """Apply the latest release in the audit table to any tables that don't reflect it yet.

    The audit table is written first and the quarantine last, so this also completes an interrupted
    run. A release is ignored if a full load has since replaced the quarantine it came from.
    """
    audit_table = warehouse.released(entity)
    quarantine = warehouse.rejected(entity)
    if audit_table.labels.get("quarantine_origin") != quarantine.version.origin:
        return
    increment = Increment(_JOB, audit_table.labels["release"])
    if increment.is_in(quarantine):
        return
    released = audit_table.read_folders(audit_table.labels["folders"])
    increment.append_once(warehouse.validated(entity), released.drop(ORIGINAL))
    increment.append_once(
        warehouse.bronze(entity), to_bronze(released.drop(ORIGINAL), entity)
    )
    if released.isEmpty():
        quarantine.label(**increment.label)
        return
    released_keys = released.selectExpr(
        "_batch_id", f"{ORIGINAL}.{PAYLOAD_HASH}", "false AS _is_copy"
    )
    quarantined = with_columns(quarantine.read(), _is_copy=_IS_DUPLICATE)
    remaining = lookup(
        quarantined, released_keys, *released_keys.columns, how="left_anti"
    ).drop("_is_copy")
    quarantine.replace_partitions(quarantine.partitions, remaining, **increment.label)
