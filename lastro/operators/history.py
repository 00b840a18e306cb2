"""Build, query and audit slowly changing dimension (SCD Type 2) histories."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from lastro.functions.sql import array_of, literal, column_list, quoted, explode_rows
from lastro.operators.frames import with_columns, sort_result, summarize, union_all
from lastro.operators.lookups import candidates
from lastro.operators.sequences import (
    following,
    with_window_measures,
    last_non_null,
    row_number,
    previous,
)
from lastro.operators.skew import KeyedRows, split_hot_keys
from lastro.runtime.scratch import materialize

VALIDITY_COLUMNS = (
    "vigencia_inicio",
    "vigencia_fim",
    "registro_atual",
    "registro_excluido",
    "versao_registro",
)

_CHUNK_SIZE = 10_000


def build_scd2_history(
    changes: KeyedRows, start_col: str, tie_breakers: Sequence[str], operation_col: str
) -> DataFrame:
    """Turn each change into a version that is valid until one microsecond before the next.

    Versions are ordered by ``start_col``, not by arrival, so late-arriving changes are placed
    correctly. A delete is also a version: it may be current, and other versions may follow it.
    """
    windowed = with_window_measures(
        changes,
        [start_col, *tie_breakers],
        _next=following(start_col),
        _place=row_number(),
    )
    return with_columns(
        windowed.rows(),
        vigencia_inicio=start_col,
        vigencia_fim="_next - INTERVAL 1 MICROSECOND",
        registro_atual="_next IS NULL",
        registro_excluido=f"{operation_col} <=> 'D'",
        versao_registro="CAST(_place AS INT)",
    ).drop("_next", "_place")


def get_active_versions(history: DataFrame) -> DataFrame:
    """Return the current version of every key that isn't deleted."""
    return history.filter("registro_atual AND registro_excluido IS NOT TRUE")


def get_deletions(history: DataFrame, key: str) -> DataFrame:
    """Return all soft deletes. Those still in effect are marked as current."""
    return sort_result(history.filter("registro_excluido"), key, "versao_registro")


def get_daily_snapshots(
    history: DataFrame, days: Sequence[date], date_col: str
) -> DataFrame:
    """Return each key's end-of-day version for each of ``days``, with the day in ``date_col``."""
    day_end = "CAST(day + 1 AS TIMESTAMP) - INTERVAL 1 MICROSECOND"
    is_effective = f"vigencia_inicio <= {day_end} AND (vigencia_fim IS NULL OR vigencia_fim >= {day_end})"
    return history.selectExpr(
        "*", f"explode(filter({array_of(days)}, day -> {is_effective})) AS {date_col}"
    )


def join_as_of(
    events: DataFrame,
    history: DataFrame,
    key: str,
    time_col: str,
    event_id_col: str,
    /,
    **columns: str,
) -> DataFrame:
    """Add ``columns`` from the version in effect at each event's ``time_col``, or nulls if none.

    Joining on the key would pair every event with every version. Instead, both are unioned into
    one timeline per key, and the latest version is forward-filled onto each event.
    """
    struct_fields = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
    versions_df = history.filter(f"{key} IS NOT NULL").selectExpr(
        key,
        "vigencia_inicio AS _time",
        "false AS _is_event",
        "versao_registro AS _number",
        f"struct({struct_fields}) AS _version",
    )
    timeline_df = materialize(
        union_all([with_columns(events, _time=time_col, _is_event="true"), versions_df])
    )
    order = ["_time", "_is_event", "_number", event_id_col]
    filled_df = with_window_measures(
        split_hot_keys(timeline_df, key), order, _held=last_non_null("_version")
    ).rows()
    return filled_df.filter("_is_event").selectExpr(
        *map(quoted, events.columns), "_held.*"
    )


def get_attribute_changes(
    history: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per version and tracked column that differs from the previous version."""
    previous_values = previous(f"struct({column_list(tracked_cols)})")
    lagged_df = with_window_measures(
        split_hot_keys(history, key), ["versao_registro"], _before=previous_values
    ).rows()
    comparisons = explode_rows(
        {
            "coluna": literal(name),
            "valor_anterior": f"CAST(_before.{quoted(name)} AS STRING)",
            "valor_novo": f"CAST({quoted(name)} AS STRING)",
        }
        for name in tracked_cols
    )
    return (
        lagged_df.filter("_before IS NOT NULL")
        .selectExpr(key, "versao_registro", *extra_cols, comparisons)
        .filter("valor_anterior IS DISTINCT FROM valor_novo")
        .select(
            key,
            "versao_registro",
            "coluna",
            *extra_cols,
            "valor_anterior",
            "valor_novo",
        )
    )


def find_timestamp_ties(history: DataFrame, key: str, operation_col: str) -> DataFrame:
    """Return the keys and start times shared by several versions, with their operations in order.

    All but the last tied version end before they start, which narrows down the timestamps to check.
    Operations are concatenated in bounded chunks first, so no task collects too many rows.
    """
    versions_df = materialize(
        history.select(key, operation_col, "_batch_id", *VALIDITY_COLUMNS)
    )
    superseded_df = versions_df.filter("vigencia_fim < vigencia_inicio")
    chunks_df = summarize(
        candidates(versions_df, superseded_df, key, "vigencia_inicio"),
        [
            f"{key} AS chave",
            "vigencia_inicio",
            f"versao_registro DIV {_CHUNK_SIZE} AS _piece",
        ],
        _versions="count(*)",
        _batches="collect_set(_batch_id)",
        _operations=f"listagg({operation_col}, ',') WITHIN GROUP (ORDER BY versao_registro)",
    )
    timestamp_stats_df = summarize(
        chunks_df,
        ["chave", "vigencia_inicio"],
        quantidade="sum(_versions)",
        quantidade_lotes="bigint(size(array_distinct(flatten(collect_set(_batches)))))",
        operacoes="listagg(_operations, ',') WITHIN GROUP (ORDER BY _piece)",
    )
    return timestamp_stats_df.filter("quantidade > 1")


def profile_history(history: DataFrame, key: str) -> DataFrame:
    """Return one row with the counts of versions, keys, current versions and deleted keys."""
    key_stats_df = summarize(
        history,
        [key],
        _versions="count(*)",
        _current="count_if(registro_atual)",
        _deleted="count_if(registro_atual AND registro_excluido)",
    )
    return summarize(
        key_stats_df,
        [],
        registros_historicos="coalesce(sum(_versions), 0)",
        chaves_distintas="count(*)",
        registros_atuais="coalesce(sum(_current), 0)",
        registros_atuais_excluidos="coalesce(sum(_deleted), 0)",
        chaves_com_registro_atual_invalido="count_if(_current <> 1)",
    )


def audit_history(
    history: DataFrame, key: str, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Count the total, current and invalid versions per key.

    A version is invalid if it is misnumbered, overlaps the next one, or is last but not open-ended.
    """
    windowed = with_window_measures(
        split_hot_keys(history.select(key, *tie_breakers, *VALIDITY_COLUMNS), key),
        ["vigencia_inicio", *tie_breakers, "versao_registro"],
        _next=following("vigencia_inicio"),
        _place=row_number(),
    )
    is_invalid = (
        "versao_registro IS DISTINCT FROM _place OR vigencia_fim >= _next"
        " OR (_next IS NULL AND vigencia_fim IS NOT NULL)"
    )
    return summarize(
        windowed.rows(),
        [key],
        versoes="count(*)",
        registros_atuais="count_if(registro_atual)",
        linhas_invalidas=f"count_if({is_invalid})",
    )


def find_invalid_keys(
    history: DataFrame, key: str, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Return audit rows for keys with an invalid version or without exactly one current version."""
    audit_df = audit_history(history, key, tie_breakers)
    return audit_df.filter("registros_atuais <> 1 OR linhas_invalidas > 0")
