"""The 16 integrity checks that enforce business rules on the Silver and orphan tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lastro.entities import ENTITIES, OPERATION, TRANSACTIONS, Entity
from lastro.functions.measures import is_late
from lastro.functions.text import is_blank
from lastro.operators.checks import Check, raise_on_failure, run_checks
from lastro.operators.frames import summarize, union_all
from lastro.operators.history import audit_history
from lastro.operators.rules import REASON
from lastro.runtime.concurrency import map_concurrently
from lastro.sources.warehouse import Warehouse

RESULTS = "silver_integrity_results"

_ONE_CURRENT_VERSION = Check(
    "registro_atual",
    "count_if(registros_atuais <> 1)",
    "each key has one current version",
)
_CONTINUOUS_HISTORY = Check(
    "vigencia",
    "coalesce(sum(linhas_invalidas), 0)",
    "versions are numbered and don't overlap",
)
_DELETES_MARKED = Check(
    "exclusao_logica",
    f"count_if({OPERATION} = 'D' AND registro_excluido IS NOT TRUE)",
    "every delete is marked as one",
)
_UNIQUE_KEY = Check("chave_unica", "count_if(_rows > 1)", "no id repeats")
_LATE_FLAG = Check(
    "late_arrival",
    f"count_if(late_arrival IS DISTINCT FROM {is_late('atraso_ingestao_horas')})",
    "the late flag agrees with the delay",
)
_HAS_REASON = Check(
    "motivo", f"count_if({is_blank(REASON)})", "every orphan has a reason"
)


def check_silver(warehouse: Warehouse) -> DataFrame:
    """Run the integrity checks, write the results to the audit area, and return them."""

    def check_entity(entity: Entity) -> DataFrame:
        run_entity_checks = (
            _run_history_checks if entity.is_change_log else _run_event_checks
        )
        return union_all(run_entity_checks(warehouse, entity))

    table = warehouse.audit(RESULTS)
    table.replace(
        union_all(map_concurrently(warehouse.spark, ENTITIES, check_entity)).selectExpr(
            "table_name",
            "check_name AS teste",
            "rows_checked AS linhas_verificadas",
            "offenders AS violacoes",
            "status",
        )
    )
    return table.read()


def enforce_integrity(warehouse: Warehouse) -> None:
    """Raise ``ChecksFailed``, listing the failed checks, if any stored result is a FAIL."""
    raise_on_failure(warehouse.audit(RESULTS).read(), "teste")


def _run_history_checks(warehouse: Warehouse, entity: Entity) -> list[DataFrame]:
    table = warehouse.silver(entity)
    versions = table.read()
    audit_df = audit_history(versions, entity.key)
    return [
        run_checks(
            audit_df,
            table.name,
            [_ONE_CURRENT_VERSION, _CONTINUOUS_HISTORY],
            checked="sum(versoes)",
        ),
        run_checks(versions, table.name, [_DELETES_MARKED]),
    ]


def _run_event_checks(warehouse: Warehouse, entity: Entity) -> list[DataFrame]:
    table = warehouse.silver(entity)
    orphan_table = warehouse.orphans(entity)
    events = table.read()
    counts_by_id = summarize(events, [entity.key], _rows="count(*)")
    results = [
        run_checks(counts_by_id, table.name, [_UNIQUE_KEY], checked="sum(_rows)"),
        run_checks(orphan_table.read(), orphan_table.name, [_HAS_REASON]),
    ]
    if entity is TRANSACTIONS:
        results.append(run_checks(events, table.name, [_LATE_FLAG]))
    return results
