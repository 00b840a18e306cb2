"""Gold quality gate: run 33 data quality checks on the stored tables and enforce the results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.entities import TRANSACTIONS
from lastro.functions.risk import CLIENT_CLASSES, TRANSACTION_LEVELS
from lastro.functions.sql import array_of, literal, is_in
from lastro.operators.checks import (
    FAIL,
    PASS,
    WARNING,
    Check,
    raise_on_failure,
    run_checks,
)
from lastro.operators.frames import summarize, union_all
from lastro.plans import gold
from lastro.plans.silver_load import still_trusted
from lastro.runtime.concurrency import run_concurrently
from lastro.sources.warehouse import Warehouse

RESULTS = "gold_quality_check_results"
CHECKED_AT = "quality_check_timestamp"

_SEVERITY_ORDER = f"array_position({array_of([FAIL, WARNING, PASS])}, status)"


def _not_null_checks(*columns: str) -> list[Check]:
    return [
        Check(f"nao_nulo_{name}", f"count_if({name} IS NULL)", f"{name} is never null")
        for name in columns
    ]


def _key_checks(key_prefix: str) -> list[Check]:
    key = f"{key_prefix}_id"
    unique_check = Check(
        f"unicidade_{key}", f"count(*) - count(DISTINCT {key})", f"{key} is unique"
    )
    return [unique_check, *_not_null_checks(key, f"{key_prefix}_sk")]


def _percentage_range_check(name: str, *columns: str) -> Check:
    out_of_range = " OR ".join(f"{column} NOT BETWEEN 0 AND 100" for column in columns)
    return Check(
        name, f"count_if({out_of_range})", f"{' and '.join(columns)} lie from 0 to 100"
    )


def _domain_check(column: str, allowed_values: Sequence[str]) -> Check:
    violation_count = f"count_if(NOT {is_in(column, allowed_values)})"
    return Check(
        f"dominio_{column}",
        violation_count,
        f"{column} is one of {', '.join(allowed_values)}",
    )


TABLE_CHECKS = {
    gold.CLIENT_DIM: _key_checks("cliente"),
    gold.ACCOUNT_DIM: [*_key_checks("conta"), *_not_null_checks("cliente_id")],
    gold.CARD_DIM: [*_key_checks("cartao"), *_not_null_checks("conta_id")],
    gold.MERCHANT_DIM: _key_checks("estabelecimento"),
    gold.FACT: [
        *_not_null_checks(
            "transacao_id", "transacao_sk", "conta_id", "data_transacao", "valor"
        ),
        Check(
            "valor_transacao_nao_negativo",
            "count_if(valor < 0)",
            "valor is never negative",
        ),
        _domain_check("nivel_risco", TRANSACTION_LEVELS),
    ],
    gold.CLIENT_MONTHS: [
        _percentage_range_check(
            "percentuais_cliente_mes_validos",
            "percentual_estorno",
            "percentual_alto_risco",
        )
    ],
    gold.RISK_INDICATORS: [
        _domain_check("classificacao_risco_cliente", CLIENT_CLASSES)
    ],
    gold.CLIENT_FEATURES: [
        *_key_checks("cliente"),
        _percentage_range_check(
            "percentuais_features_validos", "percentual_estorno", "percentual_pix"
        ),
    ],
}

# Both checks group by transaction ID, so they share a single reconciliation query.
TRANSACTION_CHECKS = (
    Check("unicidade_transacao_id", "sum(repeats)", "transacao_id is unique"),
    Check(
        "reconciliacao_silver_gold", "sum(diferenca)", "no transaction is lost or added"
    ),
)
_DUPLICATE_COUNT = (
    "coalesce(sum(fact_rows), 0) - count_if(fact_rows > 0 AND transacao_id IS NOT NULL)"
)

# Each entry is (name, child table, foreign key, dimension, severity). Dimensions exclude deleted
# clients and accounts that older rows still legitimately reference, so those checks only warn.
FOREIGN_KEY_CHECKS = (
    (
        "integridade_conta_cliente",
        gold.ACCOUNT_DIM,
        "cliente_id",
        gold.CLIENT_DIM,
        WARNING,
    ),
    ("integridade_cartao_conta", gold.CARD_DIM, "conta_id", gold.ACCOUNT_DIM, WARNING),
    ("integridade_transacao_conta", gold.FACT, "conta_id", gold.ACCOUNT_DIM, WARNING),
    (
        "integridade_transacao_estabelecimento",
        gold.FACT,
        "estabelecimento_id",
        gold.MERCHANT_DIM,
        FAIL,
    ),
)


def check_gold(warehouse: Warehouse) -> DataFrame:
    """Run all checks, store the results with a summary and return them. Failures don't raise."""
    tables = {name: warehouse.gold(name).read() for name in TABLE_CHECKS}
    results = [
        run_checks(tables[name], name, checks) for name, checks in TABLE_CHECKS.items()
    ]

    for name, child, column, dimension, severity in FOREIGN_KEY_CHECKS:
        key_counts = summarize(
            tables[child].filter(f"{column} IS NOT NULL"), [column], _rows="count(*)"
        )
        unmatched_df = key_counts.join(tables[dimension], column, "left_anti")
        check = Check(
            name, "coalesce(sum(_rows), 0)", f"{column} is in {dimension}", severity
        )
        results.append(run_checks(unmatched_df, child, [check]))

    silver_df = still_trusted(warehouse, TRANSACTIONS)
    totals = gold.reconcile(silver_df, tables[gold.FACT], repeats=_DUPLICATE_COUNT)
    results.append(run_checks(totals, gold.FACT, TRANSACTION_CHECKS))

    results_table = warehouse.gold(RESULTS)
    results_table.replace(
        union_all(results).selectExpr(
            "check_name",
            "table_name",
            "status",
            "string(offenders) AS metric_value",
            "'0' AS expected_value",
            "description",
            f"current_timestamp() AS {CHECKED_AT}",
        )
    )
    stored_results = results_table.read()
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.report("quality_summary", checks_per_status(stored_results)),
        lambda: warehouse.report("quality_exceptions", exceptions(stored_results)),
    )
    return stored_results


def checks_per_status(results: DataFrame) -> DataFrame:
    """Count checks by status, ordered by severity."""
    status_counts = summarize(results, ["status"], quantidade_checks="count(*)")
    return status_counts.orderBy(F.expr(_SEVERITY_ORDER))


def exceptions(results: DataFrame) -> DataFrame:
    """Return the checks that didn't pass, failures first."""
    not_passed = results.filter(f"status <> {literal(PASS)}")
    return not_passed.orderBy(F.expr(_SEVERITY_ORDER), "table_name", "check_name")


def enforce_gold_quality(warehouse: Warehouse) -> None:
    """Raise ``ChecksFailed`` if any stored result is a FAIL. Warnings are non-blocking."""
    raise_on_failure(warehouse.gold(RESULTS).read())
