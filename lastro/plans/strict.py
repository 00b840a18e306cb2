"""Strict validation of the second feed, whose files have wider schemas than the main feed's.

In addition to required fields and allowed values, it checks numeric ranges, email addresses and
birth dates, and requires ids to be unique within each batch.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lastro.functions.sql import literal, column_list, is_in
from lastro.functions.text import is_email, is_unparseable, is_whitespace
from lastro.operators.dedup import IS_DUPLICATE, flag_duplicates
from lastro.operators.frames import with_columns, summarize, union_all
from lastro.operators.rules import Rule, error_message
from lastro.operators.skew import split_hot_keys
from lastro.runtime.concurrency import map_concurrently, run_concurrently
from lastro.runtime.files import HadoopPath
from lastro.runtime.scratch import materialize
from lastro.sources.csv_files import WRITE_OPTIONS
from lastro.sources.second_feed import read_dataset

ERRORS = "_validation_errors"
IS_VALID = "_is_valid"
POSITION_COLUMNS = ("_source_file", "_row_number")

_ERROR_SEPARATOR = "; "


@dataclass(frozen=True)
class NumericColumn:
    """A numeric column with optional inclusive bounds."""

    name: str
    least: float | None = None
    greatest: float | None = None


@dataclass(frozen=True)
class DatasetSpec:
    """Validation constraints for one dataset."""

    name: str
    key: str
    required: tuple[str, ...]
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    emails: tuple[str, ...] = ()
    past_dates: tuple[str, ...] = ()
    numbers: tuple[NumericColumn, ...] = ()
    timestamps: tuple[str, ...] = ()


# Required columns, allowed values and ranges agreed with the data provider.
CLIENTS = DatasetSpec(
    "clientes_cdc",
    key="cliente_id",
    required=("cpf", "nome", "data_nascimento", "email", "status_cliente"),
    allowed={
        "status_cliente": ("ATIVO", "INATIVO", "BLOQUEADO"),
        "segmento": ("VAREJO", "ALTA_RENDA", "EMPRESARIAL", "COOPERADO"),
    },
    emails=("email",),
    past_dates=("data_nascimento",),
    numbers=(NumericColumn("cliente_id", 1),),
)
ACCOUNTS = DatasetSpec(
    "contas_cdc",
    key="conta_id",
    required=("cliente_id", "numero_conta", "tipo_conta", "saldo", "status_conta"),
    allowed={
        "tipo_conta": ("CORRENTE", "POUPANCA", "PAGAMENTO"),
        "status_conta": ("ATIVA", "INATIVA", "BLOQUEADA", "ENCERRADA"),
    },
    numbers=(
        NumericColumn("conta_id", 1),
        NumericColumn("cliente_id", 1),
        NumericColumn("saldo"),
        NumericColumn("limite_credito", 0),
    ),
)
CARDS = DatasetSpec(
    "cartoes_cdc",
    key="cartao_id",
    required=(
        "conta_id",
        "numero_cartao_mascarado",
        "tipo_cartao",
        "limite_total",
        "status_cartao",
    ),
    allowed={
        "tipo_cartao": ("CREDITO", "DEBITO", "MULTIPLO"),
        "status_cartao": ("ATIVO", "BLOQUEADO", "CANCELADO"),
        "bandeira": ("VISA", "MASTERCARD", "ELO"),
    },
    numbers=(
        NumericColumn("cartao_id", 1),
        NumericColumn("conta_id", 1),
        NumericColumn("limite_total", 0),
        NumericColumn("limite_disponivel", 0),
    ),
)
TRANSACTIONS = DatasetSpec(
    "transacoes",
    key="transacao_id",
    required=(
        "conta_id",
        "tipo_transacao",
        "valor",
        "moeda",
        "status_transacao",
        "data_hora_transacao",
    ),
    allowed={
        "tipo_transacao": ("PIX", "TED", "CARTAO", "BOLETO", "SAQUE"),
        "status_transacao": ("APROVADA", "NEGADA", "PENDENTE"),
        "moeda": ("BRL",),
    },
    numbers=(NumericColumn("conta_id", 1), NumericColumn("valor", 0.01)),
    timestamps=("data_hora_transacao", "data_processamento"),
)
RISK_EVENTS = DatasetSpec(
    "eventos_risco",
    key="evento_risco_id",
    required=(
        "transacao_id",
        "score_risco",
        "nivel_risco",
        "decisao",
        "data_hora_evento",
    ),
    allowed={
        "nivel_risco": ("BAIXO", "MEDIO", "ALTO"),
        "decisao": ("APROVAR", "REVISAR", "BLOQUEAR"),
    },
    numbers=(NumericColumn("score_risco", 0, 100),),
    timestamps=("data_hora_evento",),
)
REFUNDS = DatasetSpec(
    "estornos",
    key="estorno_id",
    required=(
        "transacao_id",
        "valor_estorno",
        "motivo_estorno",
        "status_estorno",
        "data_hora_estorno",
    ),
    allowed={"status_estorno": ("SOLICITADO", "PROCESSADO", "NEGADO")},
    numbers=(NumericColumn("valor_estorno", 0.01),),
    timestamps=("data_hora_estorno",),
)
DATASETS = (CLIENTS, ACCOUNTS, CARDS, TRANSACTIONS, RISK_EVENTS, REFUNDS)


def build_strict_rules(
    dataset: DatasetSpec, columns: Collection[str], run_date: date
) -> list[Rule]:
    """Build the dataset's validation rules for the given ``columns``, in error message order.

    A missing required column rejects every row. Rules on other missing columns are skipped.
    """
    rules = [
        (
            Rule(f"campo_obrigatorio_nulo:{name}", is_whitespace(name))
            if name in columns
            else Rule(f"coluna_ausente:{name}", "true")
        )
        for name in (dataset.key, *dataset.required)
    ]

    def add_rule(column: str, error: str, failure_condition: str) -> None:
        if column in columns:
            rules.append(Rule(error, failure_condition))

    for name, values in dataset.allowed.items():
        add_rule(name, f"dominio_invalido:{name}", f"NOT {is_in(name, values)}")
    add_rule(dataset.key, f"duplicidade:{dataset.key}", IS_DUPLICATE)
    for name in dataset.emails:
        add_rule(name, f"{name}_invalido", f"NOT {is_email(name)}")
    for name in dataset.past_dates:
        add_rule(name, f"data_invalida:{name}", is_unparseable(name, "date"))
        add_rule(
            name, f"{name}_futura", f"try_cast({name} AS DATE) > {literal(run_date)}"
        )
    for numeric_col in dataset.numbers:
        name, value = numeric_col.name, f"try_cast({numeric_col.name} AS DOUBLE)"
        add_rule(name, f"tipo_numerico_invalido:{name}", is_unparseable(name, "double"))
        add_rule(
            name,
            f"valor_abaixo_minimo:{name}",
            f"{value} < {literal(numeric_col.least)}",
        )
        add_rule(
            name,
            f"valor_acima_maximo:{name}",
            f"{value} > {literal(numeric_col.greatest)}",
        )
    for name in dataset.timestamps:
        add_rule(name, f"data_invalida:{name}", is_unparseable(name, "timestamp"))
    return rules


def apply_strict_rules(
    rows: DataFrame, dataset: DatasetSpec, run_date: date
) -> DataFrame:
    """Add validation errors and a validity flag to every row."""
    rules = build_strict_rules(dataset, rows.columns, run_date)
    if dataset.key in rows.columns:
        rows = flag_duplicates(
            split_hot_keys(rows, dataset.key), ["_source_batch"], POSITION_COLUMNS
        )
    checked = with_columns(
        rows, **{ERRORS: error_message(rules, _ERROR_SEPARATOR)}
    ).drop(IS_DUPLICATE)
    return with_columns(checked, **{IS_VALID: f"{ERRORS} = ''"})


def validate_strictly(
    rows: DataFrame, dataset: DatasetSpec, output_dir: str, run_date: date
) -> DataFrame:
    """Validate a dataset, write its outputs, and return all rows with their validation results.

    Overwrites ``valid/NAME`` and ``rejected/NAME`` under ``output_dir``. Valid rows are written as
    Parquet for downstream jobs, and rejected rows as CSV to send back to the data provider.
    """
    checked = materialize(apply_strict_rules(rows, dataset, run_date))
    valid_writer = checked.filter(IS_VALID).write.mode("overwrite")
    rejected_writer = (
        checked.filter(f"NOT {IS_VALID}")
        .write.mode("overwrite")
        .options(**WRITE_OPTIONS)
    )
    run_concurrently(
        rows.sparkSession,
        lambda: valid_writer.parquet(f"{output_dir}/valid/{dataset.name}"),
        lambda: rejected_writer.csv(f"{output_dir}/rejected/{dataset.name}"),
    )
    return checked


def validate_folder(
    spark: SparkSession, input_dir: str, output_dir: str, run_date: date
) -> DataFrame:
    """Validate all six datasets under ``input_dir`` and overwrite their valid and rejected outputs.

    Nothing is written unless every dataset has an input file. Returns row, error and character
    counts per batch, read back from the outputs so that any data loss is visible.
    """
    raw_dfs = map_concurrently(
        spark, DATASETS, lambda dataset: read_dataset(spark, input_dir, dataset.name)
    )

    def validate_dataset(dataset: DatasetSpec, rows: DataFrame) -> DataFrame:
        schema = validate_strictly(rows, dataset, output_dir, run_date).schema
        output_path = HadoopPath(spark, output_dir)
        valid = spark.read.schema(schema).parquet(
            (output_path / "valid" / dataset.name).pattern
        )
        rejected = spark.read.options(multiLine=True, **WRITE_OPTIONS).csv(
            (output_path / "rejected" / dataset.name).pattern, schema
        )
        data_columns = column_list(
            name for name in rows.columns if not name.startswith("_")
        )
        return summarize(
            valid.union(rejected),
            ["_dataset_name", "_source_batch"],
            registros_validos=f"count_if({IS_VALID})",
            registros_quarentena=f"count_if(NOT {IS_VALID})",
            quantidade_erros=f"sum(if({IS_VALID}, 0, size(split({ERRORS}, '{_ERROR_SEPARATOR}'))))",
            quantidade_caracteres=f"sum(char_length(concat_ws('', {data_columns})))",
        )

    return union_all(
        map_concurrently(
            spark, zip(DATASETS, raw_dfs), lambda pair: validate_dataset(*pair)
        )
    )
