"""Streaming monitors for the transaction feed: freshness, severe risk alerts and denial bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lastro.entities import RISK_EVENTS, TRANSACTIONS, Entity
from lastro.functions.measures import delay_seconds, is_late, to_hours
from lastro.functions.months import month_of, months_around
from lastro.functions.sql import is_in
from lastro.operators.changes import compute_changes
from lastro.operators.frames import with_columns, summarize, union_all
from lastro.operators.intervals import (
    join_within,
    merge_sessions,
    build_partial_sessions,
)
from lastro.operators.lookups import candidates
from lastro.plans.bronze import cast_to_schema
from lastro.plans.validation import filter_well_formed
from lastro.runtime.concurrency import run_concurrently
from lastro.runtime.scratch import materialize
from lastro.sources.increments import Increment
from lastro.sources.tables import StagedWrite, Table
from lastro.sources.upsert import apply_changes
from lastro.sources.warehouse import Warehouse
from lastro.streaming.jobs import StreamJob

FRESHNESS = "hourly_freshness"
ALERTS = "risk_alerts"
ALERT_TRANSACTIONS = "risk_alert_transactions"
ALERT_EVENTS = "risk_alert_events"
DENIED_RUNS = "denied_runs"
DENIED_ATTEMPTS = "denied_attempts"

SEVERE_LEVELS = ("ALTO", "CRITICO")

# After partial aggregation, only one row per hour and task reaches the state stores.
_FRESHNESS_STATE_STORES = 8

_ALERT_TRANSACTION_COLUMNS = ("transacao_id", "conta_id", "data_transacao", "valor")
_ALERT_EVENT_COLUMNS = ("evento_risco_id", "transacao_id", "nivel_risco", "data_evento")
_RUN_KEYS = ("conta_id", "first")


def freshness_job(warehouse: Warehouse, transactions: DataFrame) -> StreamJob:
    """Build a job that maintains row counts and delay metrics per ingestion hour.

    This is a streaming aggregation without a watermark. Its state is one row per hour.
    """
    delay = delay_seconds("data_transacao", "data_ingestao_origem")
    hourly_df = summarize(
        with_columns(cast_to_schema(transactions, TRANSACTIONS), _delay=delay).filter(
            "_delay IS NOT NULL"
        ),
        ["date_trunc('HOUR', data_ingestao_origem) AS hora"],
        quantidade_registros="count(*)",
        quantidade_atrasados=f"count_if({is_late(to_hours('_delay'))})",
        atraso_maximo_segundos="max(_delay)",
        evento_mais_recente="max(data_transacao)",
    )
    warehouse.audit(FRESHNESS).create(hourly_df.schema)

    def process_batch(batch_df: DataFrame, _: Increment) -> None:
        table = warehouse.audit(FRESHNESS)
        apply_changes(
            table,
            materialize(compute_changes(table.read(), batch_df, ["hora"])),
            ["hora"],
        )

    state_config = {"spark.sql.shuffle.partitions": str(_FRESHNESS_STATE_STORES)}
    return StreamJob(
        FRESHNESS,
        warehouse,
        hourly_df,
        process_batch,
        output_mode="update",
        config=state_config,
    )


def risk_alert_job(
    warehouse: Warehouse,
    transactions: DataFrame,
    risk_events: DataFrame,
    seconds: int = 3600,
) -> StreamJob:
    """Build a job that appends an alert per severe event within ``seconds`` after its transaction.

    Either side may arrive first, with unbounded delay. Both are therefore persisted in state
    tables, since a stream-stream join would need a watermark to bound its state. Only new rows are
    joined, and only against the monthly partitions that overlap their time window.
    """
    transactions_df = _parse_well_formed_rows(transactions, TRANSACTIONS).select(
        *_ALERT_TRANSACTION_COLUMNS
    )
    events_df = _parse_well_formed_rows(risk_events, RISK_EVENTS).select(
        *_ALERT_EVENT_COLUMNS
    )
    combined_df = union_all(
        [transactions_df, events_df.filter(is_in("nivel_risco", SEVERE_LEVELS))]
    )

    def build_alerts(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        time_columns = (TRANSACTIONS.event_time, RISK_EVENTS.event_time)
        joined_df = join_within(
            left_df, right_df, "transacao_id", *time_columns, seconds
        )
        return joined_df.select(
            "evento_risco_id", *_ALERT_TRANSACTION_COLUMNS, "nivel_risco", "data_evento"
        )

    transaction_month = month_of(TRANSACTIONS.event_time)
    event_month = month_of(RISK_EVENTS.event_time)
    warehouse.gold(ALERTS, transaction_month).create(
        build_alerts(transactions_df, events_df).schema
    )

    def process_batch(batch_df: DataFrame, increment: Increment) -> None:
        transaction_state = warehouse.state(ALERT_TRANSACTIONS, transaction_month)
        event_state = warehouse.state(ALERT_EVENTS, event_month)

        def append_to_state(
            state_table: Table, df: DataFrame, months_expr: str
        ) -> tuple[DataFrame, list[str]]:
            increment.append_once(state_table, df.distinct())
            return increment.rows_in(state_table), df.selectExpr(months_expr).first()[0]

        (new_transactions_df, lookahead_months), (new_events_df, lookback_months) = (
            run_concurrently(
                warehouse.spark,
                lambda: append_to_state(
                    transaction_state,
                    batch_df.filter("evento_risco_id IS NULL").select(
                        *_ALERT_TRANSACTION_COLUMNS
                    ),
                    months_around(TRANSACTIONS.event_time, 0, seconds),
                ),
                lambda: append_to_state(
                    event_state,
                    batch_df.filter("evento_risco_id IS NOT NULL").select(
                        *_ALERT_EVENT_COLUMNS
                    ),
                    months_around(RISK_EVENTS.event_time, seconds, 0),
                ),
            )
        )
        alerts_df = build_alerts(
            new_transactions_df, event_state.read(lookahead_months)
        )
        alerts_df = materialize(
            alerts_df.union(
                build_alerts(transaction_state.read(lookback_months), new_events_df)
            )
        )
        alerts_table = warehouse.gold(ALERTS)
        increment.append_once(alerts_table, _stage_new_rows(alerts_df, alerts_table))

    return StreamJob(ALERTS, warehouse, combined_df, process_batch)


def denied_burst_job(
    warehouse: Warehouse, transactions: DataFrame, gap_seconds: int = 300
) -> StreamJob:
    """Build a job that sessionizes denied attempts per account, with gaps up to ``gap_seconds``.

    Sessions of every length are stored, because a late attempt may extend one or merge two. They
    are partitioned by start and end month, so an increment reads only partitions it can affect.
    """
    denied_df = _parse_well_formed_rows(transactions, TRANSACTIONS).filter(
        "status_transacao = 'NEGADA'"
    )
    attempts_df = denied_df.select("conta_id", "transacao_id", "data_transacao")

    def sessionize(df: DataFrame) -> DataFrame:
        return build_partial_sessions(df, "conta_id", "data_transacao", gap_seconds)

    partition_expr = f"{month_of('first')} || 'to' || {month_of('last')}"
    warehouse.state(DENIED_ATTEMPTS, month_of("data_transacao")).create(
        attempts_df.schema
    )
    warehouse.gold(DENIED_RUNS, partition_expr).create(sessionize(attempts_df).schema)

    def process_batch(batch_df: DataFrame, increment: Increment) -> None:
        attempt_state = warehouse.state(DENIED_ATTEMPTS)
        sessions_table = warehouse.gold(DENIED_RUNS)
        staged = _stage_new_rows(batch_df, attempt_state)
        if not increment.is_in(sessions_table):
            months_expr = months_around("data_transacao", gap_seconds, gap_seconds)
            months = staged.rows.selectExpr(months_expr).first()[0]
            pruned_df = sessions_table.read(
                [
                    span
                    for span in sessions_table.partitions
                    if _covers_any_month(span, months)
                ]
            )
            existing_df = materialize(candidates(pruned_df, staged.rows, "conta_id"))
            merged_df = merge_sessions(
                existing_df.unionByName(sessionize(staged.rows)),
                "conta_id",
                gap_seconds,
            )
            changes_df = compute_changes(
                existing_df, merged_df, _RUN_KEYS, delete_missing=True
            )
            apply_changes(
                sessions_table, materialize(changes_df), _RUN_KEYS, **increment.label
            )
        increment.append_once(attempt_state, staged)

    return StreamJob(DENIED_RUNS, warehouse, attempts_df, process_batch)


def get_denial_bursts(warehouse: Warehouse, min_attempts: int = 3) -> DataFrame:
    """Return the stored denial sessions with at least ``min_attempts`` attempts."""
    bursts_df = warehouse.gold(DENIED_RUNS).read().filter(f"events >= {min_attempts}")
    return bursts_df.selectExpr(
        "conta_id", "first AS inicio", "last AS fim", "events AS tentativas"
    )


def _parse_well_formed_rows(raw_df: DataFrame, entity: Entity) -> DataFrame:
    return cast_to_schema(filter_well_formed(raw_df, entity), entity)


def _covers_any_month(span: str, months: list[str]) -> bool:
    start_month, end_month = map(int, span.split("to"))
    return any(start_month <= int(month) <= end_month for month in months)


def _stage_new_rows(df: DataFrame, table: Table) -> StagedWrite:
    """Stage the distinct rows that aren't in ``table`` yet.

    The relevant partitions are first filtered to candidate matches, which needs no shuffle for a
    small increment.
    """
    candidates_df = candidates(table.read(table.partitions_of(df)), df, *df.columns)
    return table.stage(df.subtract(materialize(candidates_df)))
