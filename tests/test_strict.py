from __future__ import annotations

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from lastro.plans import strict
from lastro.queries.validation import strict_validate_landing
from lastro.sources.second_feed import publish_dataset, read_dataset
from tests.feeds import generate_edge_case_tables, write_files, write_tables
from tests.support import query_expected_rows, table, values

TODAY = date(2026, 7, 21)

VALIDATORS_BY_TABLE = {
    "clientes_ext": "strict_validate_clients",
    "contas_ext": "strict_validate_accounts",
    "cartoes_ext": "strict_validate_cards",
    "transacoes_ext": "strict_validate_transactions",
    "eventos_risco_ext": "strict_validate_risk_scores",
    "estornos_ext": "strict_validate_refunds",
}

# All data in these files is synthetic, including the card numbers.
FILES = {
    "contas_cdc/batch_001/contas_cdc.csv": (
        "conta_id,cliente_id,numero_conta,tipo_conta,saldo,status_conta\n"
        "1,1,001,CORRENTE,-5,ATIVA\n"
        "1,1,001,CORRENTE,7,ATIVA\n"
    ),
    "contas_cdc/batch_002/contas_cdc.csv": (
        "conta_id,cliente_id,numero_conta,tipo_conta,saldo,status_conta,limite_credito\n"
        "1,1,001,CORRENTE,7,ATIVA,0\n"
        "2,0,002,SALARIO,muito,ATIVA,-1\n"
    ),
    "cartoes_cdc/batch_001/cartoes_cdc.csv": (
        "cartao_id,conta_id,numero_cartao_mascarado,tipo_cartao,limite_total,status_cartao\n"
        "1,1,**** 0000,DEBITO,-1,ATIVO\n"
    ),
    "estornos/batch_001/estornos.csv": (
        "estorno_id,transacao_id,valor_estorno,motivo_estorno,status_estorno,data_hora_estorno\n"
        'a,t,0.01,"said ""no"",\ntwice",NEGADO,2026-07-01\n'
        "b,t,0,FRAUDE,APROVADO,ontem\n"
    ),
    "clientes_cdc/batch_001/empty.csv": "cliente_id\n",
    "transacoes/batch_001/empty.csv": "transacao_id\n",
    "eventos_risco/batch_001/empty.csv": "evento_risco_id\n",
    "estornos/notes.txt": "not a batch\n",
}


def test_validate_folder_splits_valid_and_rejected_rows(spark, tmp_path):
    input_dir = write_files(tmp_path / "landing", FILES)
    output_dir = str(tmp_path / "output")
    for _ in range(2):
        summary_df = strict.validate_folder(spark, input_dir, output_dir, TODAY)

    assert values(summary_df.drop("quantidade_caracteres")) == [
        ("cartoes_cdc", "batch_001", 0, 1, 1),
        ("contas_cdc", "batch_001", 1, 1, 1),
        ("contas_cdc", "batch_002", 1, 1, 4),
        ("estornos", "batch_001", 1, 1, 3),
    ]
    assert values(
        spark.read.parquet(f"{output_dir}/valid/estornos"), "motivo_estorno"
    ) == [('said "no",\ntwice',)]

    def read_rejected_rows(dataset_name):
        rejected_df = spark.read.csv(
            f"{output_dir}/rejected/{dataset_name}", header=True
        )
        return values(rejected_df, "_source_batch", "_row_number", strict.ERRORS)

    assert read_rejected_rows("cartoes_cdc") == [
        ("batch_001", "1", "valor_abaixo_minimo:limite_total")
    ]
    assert read_rejected_rows("contas_cdc") == [
        ("batch_001", "2", "duplicidade:conta_id"),
        (
            "batch_002",
            "2",
            "dominio_invalido:tipo_conta; valor_abaixo_minimo:cliente_id;"
            " tipo_numerico_invalido:saldo; valor_abaixo_minimo:limite_credito",
        ),
    ]


def test_summary_counts_match_rule_results_with_empty_strings_as_null(spark, tmp_path):
    tables, (raw_dir, normalized_dir) = generate_edge_case_tables(seed=2), (
        tmp_path / "sent",
        tmp_path / "landed",
    )
    normalized_tables = {
        name: [
            {column: value or None for column, value in row.items()}
            for row in tables[name]
        ]
        for name in VALIDATORS_BY_TABLE
    }
    for folder, content in ((raw_dir, tables), (normalized_dir, normalized_tables)):
        folder.mkdir()
        write_tables(folder, content)

    expected = defaultdict(lambda: np.zeros(4, int))
    for dataset, (name, validator) in zip(strict.DATASETS, VALIDATORS_BY_TABLE.items()):
        errors = {
            row["_row_number"]: row[strict.ERRORS]
            for row in query_expected_rows(normalized_dir, validator)
        }
        for row in normalized_tables[name]:
            error_count = len(errors[row["_row_number"]].split())
            char_count = sum(
                len(row[column] or "") for column in row if column[0] != "_"
            )
            expected[dataset.name, row["_source_batch"]] += (
                error_count == 0,
                error_count > 0,
                error_count,
                char_count,
            )
    summary_df = strict_validate_landing(spark, str(raw_dir))
    assert values(summary_df) == sorted(
        (*batch_key, *counts) for batch_key, counts in expected.items()
    )


def test_missing_dataset_files_raise_before_any_write(spark, tmp_path):
    files = {
        path: text for path, text in FILES.items() if not path.startswith("transacoes")
    }
    input_dir = write_files(tmp_path / "landing", files)
    output_dir = tmp_path / "output"
    with pytest.raises(FileNotFoundError, match="transacoes"):
        strict.validate_folder(spark, input_dir, str(output_dir), TODAY)
    assert not output_dir.exists()


def test_publish_preserves_row_order_and_omits_unused_evolved_columns(spark, tmp_path):
    schema = "id string, source_batch string, new string, _source_batch string, _source_file string"
    rows = [["c", None, None, "b1", "y", 1], ["b", None, None, "b1", "x", 10]]
    rows += [["a", None, None, "b1", "x", 2], ["d", "b2", "filled", "b2", "z", 1]]
    publish_dataset(
        table(spark, f"{schema}, _row_number int", *rows), str(tmp_path), "things"
    )
    published_df = read_dataset(spark, str(tmp_path), "things")
    assert [
        row[2:]
        for row in values(
            published_df, *strict.POSITION_COLUMNS, "id", "_source_file_columns"
        )
    ] == [
        ("a", 2),
        ("b", 2),
        ("c", 2),
        ("d", 3),
    ]


def test_missing_required_column_rejects_every_row(spark):
    df = table(
        spark,
        "transacao_id string, score_risco string, decisao string",
        ["t", "5", "APROVAR"],
    )
    assert values(
        strict.apply_strict_rules(df, strict.RISK_EVENTS, TODAY), strict.ERRORS
    ) == [
        (
            "coluna_ausente:evento_risco_id; coluna_ausente:nivel_risco;"
            " coluna_ausente:data_hora_evento",
        )
    ]
