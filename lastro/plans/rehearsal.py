"""Deterministic synthetic batches and samples derived from real tables, for full-scale testing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame

from lastro.entities import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    MONEY,
    OPERATION,
    REFUNDS,
    RISK_EVENTS,
    TIMESTAMP,
    TRANSACTIONS,
    Entity,
    Field,
)
from lastro.functions.hashing import tagged_hash
from lastro.functions.sql import array_of, literal
from lastro.operators.frames import with_columns, union_all
from lastro.operators.sequences import with_global_row_number
from lastro.runtime.scratch import materialize
from lastro.sources.drop_folder import DropFolder

SEED = 42
NEW_ID_SUFFIX = "_N"


@dataclass(frozen=True)
class Change:
    """A CDC operation and column updates for the rows at positions ``places`` in each cycle."""

    operation: str
    places: range
    at: time
    values: Mapping[str, str]


@dataclass(frozen=True)
class ChangeMix:
    """The ordered changes in a batch, repeated for every ``cycle`` consecutive keys."""

    cycle: int
    changes: Sequence[Change]


# Column expressions applied by each change. ``_day`` is the batch date.
_NEW_CLIENT = {"status_cliente": "'ATIVO'"}
_CLIENT_CITY_UPDATE = {"cidade": "'Nova ' || coalesce(cidade, uf, 'Cidade')"}
_NEW_ACCOUNT = {"status_conta": "'ATIVA'", "data_abertura": "_day"}
_ACCOUNT_BALANCE_UPDATE = {
    "saldo": f"try_cast(saldo + 500 AS {MONEY})",
    "limite_credito": f"try_cast(limite_credito + 1000 AS {MONEY})",
}
_CLOSED_ACCOUNT = {"status_conta": "'ENCERRADA'"}
_NEW_CARD = {"status_cartao": "'ATIVO'", "data_emissao": "_day"}
_CARD_LIMIT_UPDATE = {"limite_cartao": f"try_cast(limite_cartao * 1.1 AS {MONEY})"}
_CANCELLED_CARD = {"status_cartao": "'CANCELADO'"}

CHANGE_MIXES = {
    CLIENTS: ChangeMix(
        cycle=1000,
        changes=(
            Change("I", range(70, 90), time(8), _NEW_CLIENT),
            Change("U", range(60), time(9), _CLIENT_CITY_UPDATE),
            Change("D", range(60, 70), time(9, 30), {}),
        ),
    ),
    ACCOUNTS: ChangeMix(
        cycle=1200,
        changes=(
            Change("I", range(110, 130), time(8), _NEW_ACCOUNT),
            Change("U", range(100), time(10), _ACCOUNT_BALANCE_UPDATE),
            Change("D", range(100, 110), time(10, 30), _CLOSED_ACCOUNT),
        ),
    ),
    CARDS: ChangeMix(
        cycle=900,
        changes=(
            Change("I", range(68, 83), time(8), _NEW_CARD),
            Change("U", range(60), time(11), _CARD_LIMIT_UPDATE),
            Change("D", range(60, 68), time(11, 30), _CANCELLED_CARD),
        ),
    ),
}

# Fault injection scenarios and their positions within every 1000 consecutive keys.
FAULT_CYCLE = 1000
FAULT_POSITIONS = {
    "ATRASADO": range(20),
    "DUPLICADO": range(20, 30),
    "INVALIDO": range(30, 60),
    "EVOLUIDO": range(60, 360),
}

# Invalid values to inject, assigned round-robin with one per invalid row.
INVALID_VALUES = {
    CLIENTS: {
        "cliente_id": None,
        "nome": None,
        "data_nascimento": "DATA_INVALIDA",
        "uf": "XX",
        "status_cliente": "STATUS_INVALIDO",
        "operacao_cdc": "X",
        "data_atualizacao": "DATA_INVALIDA",
    },
    ACCOUNTS: {
        "conta_id": None,
        "cliente_id": "CLI_INEXISTENTE",
        "tipo_conta": "TIPO_INVALIDO",
        "saldo": "VALOR_INVALIDO",
        "status_conta": "STATUS_INVALIDO",
        "operacao_cdc": "X",
    },
    CARDS: {
        "cartao_id": None,
        "conta_id": "CTA_INEXISTENTE",
        "bandeira": "BANDEIRA_INVALIDA",
        "limite_cartao": "VALOR_INVALIDO",
        "operacao_cdc": "X",
    },
    TRANSACTIONS: {
        "transacao_id": None,
        "conta_id": "CTA_INEXISTENTE",
        "cartao_id": "CAR_INEXISTENTE",
        "valor": "VALOR_INVALIDO",
        "tipo_transacao": "TIPO_INVALIDO",
        "status_transacao": "STATUS_INVALIDO",
        "data_transacao": "DATA_INVALIDA",
    },
    RISK_EVENTS: {
        "evento_risco_id": None,
        "transacao_id": "TRX_INEXISTENTE",
        "score_risco": "VALOR_INVALIDO",
        "nivel_risco": "NIVEL_INVALIDO",
        "data_evento": "DATA_INVALIDA",
    },
    REFUNDS: {
        "estorno_id": None,
        "transacao_id": "TRX_INEXISTENTE",
        "valor_estorno": "VALOR_INVALIDO",
        "status_estorno": "STATUS_INVALIDO",
        "data_estorno": "DATA_INVALIDA",
    },
}

# Values for the schema evolution column, assigned round-robin to the rows in that scenario.
EVOLVED_VALUES = {
    CLIENTS: ("VAREJO", "ALTA_RENDA", "EMPRESARIAL"),
    ACCOUNTS: ("DIGITAL", "AGENCIA", "HIBRIDO"),
    CARDS: ("SIM", "NAO"),
    TRANSACTIONS: ("APP", "INTERNET_BANKING", "ATM", "AGENCIA"),
    RISK_EVENTS: ("v2",),
    REFUNDS: ("APP", "CENTRAL_ATENDIMENTO", "AGENCIA"),
}


def generate_change_batch(
    current_df: DataFrame, entity: Entity, batch_date: date
) -> DataFrame:
    """Generate CDC inserts, updates and deletes from current rows, numbered by ``cdc_sequence``.

    A row's rank by key determines its operation, so no key is both updated and deleted. Sequence
    numbers are computed from the ranks to avoid a second sort.
    """
    mix = CHANGE_MIXES[entity]
    ranked_df = _with_cycle_position(
        current_df.select(*entity.columns), entity.key, mix.cycle
    )
    full_cycles, remainder = divmod(ranked_df.count(), mix.cycle)
    change_dfs, sequence_start = [], 1
    for change in mix.changes:
        positions = change.places
        column_exprs = {
            **change.values,
            OPERATION: literal(change.operation),
            entity.event_time: literal(datetime.combine(batch_date, change.at)),
            "cdc_sequence": f"{sequence_start - positions.start} + _cycle * {len(positions)} + _place",
        }
        if change.operation == "I":
            column_exprs[entity.key] = f"{entity.key} || {literal(NEW_ID_SUFFIX)}"
        selected_df = with_columns(
            ranked_df.filter(_position_in_range(positions)), _day=literal(batch_date)
        )
        change_dfs.append(
            with_columns(selected_df, **column_exprs).select(
                *entity.columns, "cdc_sequence"
            )
        )
        sequence_start += full_cycles * len(positions) + sum(
            position < remainder for position in positions
        )
    return union_all(change_dfs)


def generate_fault_batch(
    df: DataFrame, entity: Entity, late_timestamps: Mapping[str, datetime]
) -> DataFrame:
    """Generate raw late-arriving, duplicate, invalid and schema-evolved rows, tagged by ``cenario``.

    ``df`` has one typed row per key. ``late_timestamps`` maps columns to their values in late rows.
    """
    ranked_df = _with_cycle_position(
        df.select(*entity.columns), entity.key, FAULT_CYCLE
    )
    cases = (
        f"WHEN {_position_in_range(positions)} THEN '{name}'"
        for name, positions in FAULT_POSITIONS.items()
    )
    selected_df = with_columns(ranked_df, cenario=f"CASE {' '.join(cases)} END").filter(
        "cenario IS NOT NULL"
    )
    string_casts = {field.name: _cast_to_string(field) for field in entity.fields}
    batch_df = with_columns(
        selected_df, **string_casts | {entity.evolution_column: "string(NULL)"}
    )

    late_exprs = {
        name: _format_timestamp(literal(timestamp))
        for name, timestamp in late_timestamps.items()
    }
    batch_df = _update_where(batch_df, "cenario = 'ATRASADO'", late_exprs)
    values = EVOLVED_VALUES[entity]
    evolution_exprs = {
        entity.evolution_column: f"{array_of(values)}[int(_rank % {len(values)})]"
    }
    batch_df = _update_where(batch_df, "cenario = 'EVOLUIDO'", evolution_exprs)
    for index, (column, value) in enumerate(INVALID_VALUES[entity].items()):
        condition = (
            f"cenario = 'INVALIDO' AND _rank % {len(INVALID_VALUES[entity])} = {index}"
        )
        batch_df = _update_where(batch_df, condition, {column: literal(value)})

    duplicate_expr = (
        "explode(array_repeat(cenario, if(cenario = 'DUPLICADO', 2, 1))) AS cenario"
    )
    return batch_df.selectExpr(*entity.columns, duplicate_expr)


def publish_batch(
    folder: DropFolder, entity: Entity, df: DataFrame, batch_date: date, batch_id: str
) -> None:
    """Write generated rows to the drop folder as one batch for the next load.

    CDC batches keep their ``cdc_sequence`` column in the output files.
    """
    batch_df = with_columns(
        df, _processing_date=literal(batch_date), _batch_id=literal(batch_id)
    )
    folder.publish(
        entity, batch_df, [name for name in df.columns if name == "cdc_sequence"]
    )


def sample_rows(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample deterministically by hashing key and seed. Larger samples contain smaller ones."""
    hashed_df = with_columns(df, _draw=tagged_hash(seed, key))
    return hashed_df.orderBy("_draw").limit(size).drop("_draw")


def sample_with_children(
    transactions: DataFrame, children: Mapping[Entity, DataFrame], size: int, seed: int
) -> dict[Entity, DataFrame]:
    """Sample transactions with all their child events, preserving referential integrity."""
    key = TRANSACTIONS.key
    sample_df = materialize(sample_rows(transactions, key, size, seed))
    child_samples = {
        entity: df.join(sample_df, key, "left_semi") for entity, df in children.items()
    }
    return {TRANSACTIONS: sample_df, **child_samples}


def _with_cycle_position(df: DataFrame, key: str, cycle_size: int) -> DataFrame:
    ranked_df = with_columns(
        with_global_row_number(df, [key], "_rank"), _rank="_rank - 1"
    )
    return with_columns(
        ranked_df, _cycle=f"_rank DIV {cycle_size}", _place=f"_rank % {cycle_size}"
    )


def _position_in_range(positions: range) -> str:
    return f"_place BETWEEN {positions[0]} AND {positions[-1]}"


def _update_where(
    df: DataFrame, condition: str, updates: Mapping[str, str]
) -> DataFrame:
    return with_columns(
        df,
        **{name: f"if({condition}, {expr}, {name})" for name, expr in updates.items()},
    )


def _cast_to_string(field: Field) -> str:
    return (
        _format_timestamp(field.name)
        if field.data_type == TIMESTAMP
        else f"string({field.name})"
    )


def _format_timestamp(timestamp_expr: str) -> str:
    return f"date_format({timestamp_expr}, 'yyyy-MM-dd HH:mm:ss')"
