"""Test data builders for the feeds. All people, numbers and addresses are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lastro.entities import (
    ACCOUNTS,
    CARDS,
    CDC_ENTITIES,
    CLIENTS,
    DATE,
    ENTITIES,
    MONEY,
    REFUNDS,
    RISK_EVENTS,
    SCORE,
    TIMESTAMP,
    TRANSACTIONS,
    Entity,
    Field,
)
from lastro.plans.layers import Layers

SECOND_FEED_COLUMNS = {
    "clientes_ext": """cliente_id cpf nome data_nascimento email telefone cidade estado segmento
        status_cliente data_cadastro updated_at cdc_operation cdc_sequence cdc_event_at
        source_batch canal_preferencial consentimento_lgpd""",
    "transacoes_ext": """transacao_id conta_id cartao_id tipo_transacao valor moeda descricao
        estabelecimento cidade status_transacao data_hora_transacao data_processamento
        ingestion_at source_batch device_id ip_origem""",
    "eventos_risco_ext": """evento_risco_id transacao_id score_risco nivel_risco regra_acionada
        decisao data_hora_evento detalhes source_batch modelo_risco versao_modelo""",
    "contas_ext": """conta_id cliente_id agencia numero_conta tipo_conta saldo limite_credito
        status_conta data_abertura source_batch pix_habilitado""",
    "cartoes_ext": """cartao_id conta_id numero_cartao_mascarado bandeira tipo_cartao limite_total
        limite_disponivel status_cartao source_batch cartao_virtual""",
    "estornos_ext": """estorno_id transacao_id valor_estorno motivo_estorno status_estorno
        data_hora_estorno observacao source_batch origem_solicitacao""",
}

_ID_PREFIXES = {
    "cliente_id": "CLI",
    "conta_id": "CTA",
    "cartao_id": "CAR",
    "transacao_id": "TRX",
    "evento_risco_id": "RSK",
    "estorno_id": "ESTO",
}
_ID_COUNTS = {"CLI": 25, "CTA": 30, "CAR": 20, "TRX": 500, "RSK": 250, "ESTO": 120}
_ROW_COUNTS = {
    CLIENTS: 90,
    ACCOUNTS: 150,
    CARDS: 60,
    TRANSACTIONS: 900,
    RISK_EVENTS: 400,
    REFUNDS: 200,
}
_DEFAULT_VALUES = {
    MONEY: "10.00",
    SCORE: "0.5",
    DATE: "2000-01-01",
    TIMESTAMP: "2026-03-01 10:00:00",
}

# One batch ID appears on two dates, and one date has two batches.
_BATCHES = (
    (date(2026, 4, 30), "batch_001"),
    (date(2026, 6, 30), "batch_002"),
    (date(2026, 6, 30), "batch_003"),
    (date(2026, 7, 10), "batch_002"),
    (date(2026, 7, 20), "batch 4+%"),
)
_TEXT_VALUES = (
    "Ana",
    "ana",
    " ",
    "",
    'Zé, o "Grande"',
    "José",
    "José",
    "a,\\\\b",
    "𝒳",
    "￥",
)
_NUMERIC_VALUES = (
    "12",
    " 12.5 ",
    "12.345",
    "-12.345",
    "1.250E3",
    "1250.00",
    "0.005",
    "0",
    "3.1E19",
    "7.77",
)
_UNPARSEABLE_VALUES = (
    None,
    "",
    "  ",
    "47,9",
    "17/03/1991",
    "2026-02-30 10:00:00",
    "pix",
)


def get_arrow_schema(table: str) -> pa.Schema:
    string_type, long_type = pa.string(), pa.int64()
    if table == "landing_lines":
        return pa.schema(
            {"file_path": string_type, "line_no": long_type, "line_text": string_type}
        )
    if table in SECOND_FEED_COLUMNS:
        columns = [*SECOND_FEED_COLUMNS[table].split(), "_source_batch", "_source_file"]
        return pa.schema(
            {**dict.fromkeys(columns, string_type), "_row_number": long_type}
        )
    [entity] = [entity for entity in ENTITIES if entity.name == table]
    lineage = {
        "_processing_date": pa.date32(),
        "_batch_id": string_type,
        "_source_file": string_type,
    }
    return pa.schema({**dict.fromkeys(entity.columns, string_type), **lineage})


def make_row(entity: Entity, batch: int = 1, **overrides) -> dict:
    """Build a valid row and apply ``overrides``. Default IDs all end in 1, so foreign keys match."""

    def get_default_value(field: Field) -> str:
        if field.name in _ID_PREFIXES:
            return f"{_ID_PREFIXES[field.name]}_1"
        return (
            field.allowed[0]
            if field.allowed
            else _DEFAULT_VALUES.get(field.data_type, "text")
        )

    return {
        **{
            field.name: get_default_value(field) if field.required else None
            for field in entity.fields
        },
        "_processing_date": date(2026, 7, batch),
        "_batch_id": f"batch_{batch:03d}",
        "_source_file": "a.csv",
        **overrides,
    }


def make_df(spark: SparkSession, entity: Entity, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, get_arrow_schema(entity.name))
    )


def make_layers(
    spark: SparkSession, rows_by_entity: dict[Entity, list[dict]]
) -> Layers:
    """Build layers from the given rows, using one default row for each omitted entity."""
    return Layers(
        lambda entity: make_df(
            spark, entity, rows_by_entity.get(entity, [make_row(entity)])
        )
    )


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all feed tables as Parquet. Omitted tables are written empty."""
    for name in (
        *(entity.name for entity in ENTITIES),
        "landing_lines",
        *SECOND_FEED_COLUMNS,
    ):
        table = pa.Table.from_pylist(tables.get(name, []), get_arrow_schema(name))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_files(folder: Path, files: dict[str, str]) -> str:
    for path, text in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())
    return str(folder)


def build_csv_files(tables: dict[str, list[dict]]) -> dict[str, str]:
    """Render the main feed as drop folder CSVs, reversing the columns for batch IDs ending in 2."""

    def format_csv_field(value: str | None) -> str:
        text = value or ""
        return '"' + text.replace('"', '\\"') + '"' if set(text) & set(',"') else text

    files: dict[str, str] = {}
    for entity in ENTITIES:
        for row in tables[entity.name]:
            day = row["_processing_date"]
            batch = row["_batch_id"]
            columns = entity.columns[::-1] if batch.endswith("2") else entity.columns
            path = f"{entity.name}/data={day}/lote={batch}/{row['_source_file']}"
            files.setdefault(path, ",".join(columns) + "\n")
            files[path] += (
                ",".join(format_csv_field(row[name]) for name in columns) + "\n"
            )
    return files


def build_line_archive(files: dict[str, str]) -> list[dict]:
    return [
        {"file_path": path, "line_no": line_no, "line_text": line}
        for path, text in files.items()
        for line_no, line in enumerate(text.split("\n")[:-1], start=1)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random low-cardinality tables. One hot key per ID type covers about a third of rows."""
    rng = random.Random(seed)
    tables = {entity.name: _generate_edge_case_rows(entity, rng) for entity in ENTITIES}
    for entity in CDC_ENTITIES:
        tables[entity.name] += [
            make_row(entity, **{entity.key: f"quiet {n}"}) for n in range(120)
        ]
    tables[REFUNDS.name].append(
        make_row(REFUNDS, batch=9, valor_estorno="rejects the whole batch")
    )
    files = build_csv_files({name: rows[:60] for name, rows in tables.items()})
    files["estornos/data=2026-05-01/lote=odd/ragged.csv"] = (
        "\n  \nestorno_id,Transacao_ID,,novo,novo\nE1\n\t\nE2,a,b,c,d,e\n"
        "estorno_id,Transacao_ID,,novo,novo\n"
    )
    files["transacoes/data=2026-05-01/lote=odd/only header.csv"] = "transacao_id\n"
    for invalid_path in (
        "data=2026-02-30/lote=a/x",
        "data=2026-05-01/lote=odd/_x",
        "data=2026-05-01/x",
    ):
        files[f"transacoes/{invalid_path}"] = "transacao_id\nSTRAY\n"
    tables["landing_lines"] = build_line_archive(files)
    rng.shuffle(tables["landing_lines"])
    return tables | {
        name: _generate_second_feed_rows(name, rng) for name in SECOND_FEED_COLUMNS
    }


def _generate_edge_case_rows(entity: Entity, rng: random.Random) -> list[dict]:
    rows: list[dict] = []
    for _ in range(_ROW_COUNTS[entity]):
        if rows and rng.random() < 0.2:
            values = dict(rng.choice(rows[:3] if rng.random() < 0.5 else rows))
        else:
            values = {
                field.name: _generate_edge_case_value(field, rng)
                for field in entity.fields
            }
        day, batch = rng.choice(_BATCHES)
        source_file = rng.choice(("a.csv", "b [1].csv"))
        rows.append(
            values
            | {"_processing_date": day, "_batch_id": batch, "_source_file": source_file}
        )
    return rows


def _generate_edge_case_value(field: Field, rng: random.Random) -> str | None:
    if rng.random() < 0.015:
        return rng.choice(_UNPARSEABLE_VALUES)
    if not field.required and rng.random() < 0.4:
        return None
    if prefix := _ID_PREFIXES.get(field.name):
        number = 1 if rng.random() < 0.3 else rng.randint(2, _ID_COUNTS[prefix])
        return f"{prefix}_{number:06d}"
    if field.data_type == TIMESTAMP:
        return _generate_edge_case_timestamp(rng)
    if field.data_type == DATE:
        return rng.choice(("1991-03-17", "1500-01-01", "2024-02-29"))
    return rng.choice(
        field.allowed
        or (_NUMERIC_VALUES if field.data_type in (MONEY, SCORE) else _TEXT_VALUES)
    )


def _generate_edge_case_timestamp(rng: random.Random) -> str:
    """Generate a timestamp likely to tie or hit a boundary, such as five minutes or a month end."""
    day = datetime(2026, rng.choice((3, 3, 3, 6)), 1) + timedelta(
        days=rng.choice((0, 0, 1))
    )
    timestamp = day + timedelta(
        seconds=rng.choice((0, 0, -0.25, 0.25, 17, 18, 300, 600, 901, 3600))
    )
    return timestamp.isoformat(rng.choice("   T"))


def _generate_second_feed_rows(table: str, rng: random.Random) -> list[dict]:
    def make_ids(count: int) -> list[str]:
        return [
            *map(str, range(1, count)),
            *["7"] * (count // 3),
            "0",
            "07",
            "-3",
            "x",
            "5\n",
        ]

    timestamps = ["2026-04-20T23:29:59", "2026-07-20T23:29:59", "sem hora"]
    values_by_column = {
        "cliente_id": make_ids(150),
        "conta_id": make_ids(120),
        "transacao_id": make_ids(300),
        "evento_risco_id": make_ids(200),
        "cpf": [
            fmt.format(n)
            for n in range(300)
            for fmt in ("{:011d}", "000.000.{:05d}", "{}")
        ],
        "telefone": [
            fmt.format(n) for n in range(500) for fmt in ("+55 {:09d}", "55({:09d})")
        ],
        "email": [
            fmt.format(n)
            for n in range(300)
            for fmt in ("a{}@b.c", " A{}@B.c", "é{}@b", "{}@b.c\n")
        ],
        "device_id": [*(f"dev-{n}" for n in range(150)), *["kiosk"] * 5],
        "data_nascimento": ["1990-01-01", "2026-07-21", "2026-07-22", "sem data"],
        "segmento": ["VAREJO", "COOPERADO", "varejo"],
        "status_cliente": ["ATIVO", "BLOQUEADO", "ATIVA"],
        "cdc_operation": ["I", "U", "D", "d", None],
        "cdc_sequence": ["2", "10", "x", None],
        "cdc_event_at": [*timestamps, None],
        "tipo_transacao": ["PIX", "CARTAO", "DOC"],
        "status_transacao": ["APROVADA", "NEGADA"],
        "moeda": ["BRL", "BRL", "USD"],
        "valor": ["0.01", "0.0099", "-1", "1,5", " 20 "],
        "score_risco": [
            "0",
            "39.999",
            "40",
            "74.999",
            "75",
            "100",
            "100.01",
            "-0.1",
            "91%",
        ],
        "nivel_risco": ["BAIXO", "ALTO", "CRITICO"],
        "decisao": [*["APROVAR", "REVISAR"] * 15, "BLOQUEAR", "bloquear"],
        "cartao_id": make_ids(200),
        "estorno_id": make_ids(200),
        "tipo_conta": ["CORRENTE", "POUPANCA", "SALARIO"],
        "status_conta": ["ATIVA", "ENCERRADA", "ativa"],
        "bandeira": ["VISA", "ELO", "AMEX"],
        "tipo_cartao": ["CREDITO", "MULTIPLO", "PRE"],
        "status_cartao": ["ATIVO", "CANCELADO", "ATIVA"],
        "status_estorno": ["PROCESSADO", "NEGADO", "APROVADO"],
        "observacao": [
            'said "no",\r\ntwice',
            "ends in \\",
            '\\"',
            "a,\\\\b",
            "𝒳\r",
            '""',
        ],
    }
    amount_columns = (
        "saldo",
        "limite_credito",
        "limite_total",
        "limite_disponivel",
        "valor_estorno",
    )
    values_by_column |= dict.fromkeys(amount_columns, values_by_column["valor"])

    def sample_value(column: str) -> str | None:
        is_blank = rng.random() < 0.04
        return rng.choice(
            (None, "", " ", "\t\n")
            if is_blank
            else values_by_column.get(column, timestamps)
        )

    rows = [
        {name: sample_value(name) for name in SECOND_FEED_COLUMNS[table].split()}
        for _ in range(240)
    ]
    return [
        {
            **values,
            "_source_batch": f"b{n % 2}",
            "_source_file": f"b{n % 2}/{n % 3}",
            "_row_number": n,
        }
        for n, values in enumerate(rows + rng.choices(rows, k=30), start=1)
    ]
