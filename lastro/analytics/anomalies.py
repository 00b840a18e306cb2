"""Build per-account behavior profiles and use them to score transactions for anomalies.

The anomaly score is the sum of the negative log-likelihoods of the amount, time of day, channel
and merchant. Accounts with little history are smoothed toward a global prior.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

from lastro.functions.measures import signed_log
from lastro.functions.sql import array_of, literal, explode_rows
from lastro.operators.frames import with_columns, summarize, union_all
from lastro.operators.lookups import lookup
from lastro.runtime.concurrency import map_concurrently
from lastro.runtime.scratch import materialize
from lastro.sources.warehouse import Warehouse

INPUT_COLUMNS = (
    "transacao_id",
    "conta_id",
    "data_transacao",
    "valor",
    "canal_transacao",
    "estabelecimento_id",
)

# SQL expression for each categorical feature. A null value contributes 0 to the score.
CATEGORICAL_FEATURES = {
    "horario": "string(hour(data_transacao) DIV 3)",
    "canal": "canal_transacao",
    "estabelecimento": "estabelecimento_id",
}

# This feature has low cardinality, so its counts fit in an array on the account's row.
_TIME_OF_DAY_FEATURE = "horario"
_NUM_TIME_BUCKETS = 8

# Pseudo-count: the global prior is weighted as this many of an account's own transactions.
PRIOR_WEIGHT = 5

# Log amounts follow Student's t distribution, whose heavy tails allow for occasional large payments.
_DEGREES_OF_FREEDOM = 8
_MIN_VARIANCE = 0.01

_LOG_AMOUNT = signed_log("valor")


@dataclass(frozen=True)
class BehaviorProfiles:
    """Counts and sums aggregated by account, by account and feature value, and by feature value."""

    accounts: DataFrame
    account_traits: DataFrame
    traits: DataFrame

    def store(self, warehouse: Warehouse) -> BehaviorProfiles:
        """Overwrite the Gold profile tables and return the profiles reloaded from them."""

        def write_table(field_name: str) -> None:
            warehouse.gold(f"habits_{field_name}").replace(getattr(self, field_name))

        map_concurrently(
            warehouse.spark, [field.name for field in fields(self)], write_table
        )
        return self.load(warehouse)

    @classmethod
    def load(cls, warehouse: Warehouse) -> BehaviorProfiles:
        return cls(
            *(warehouse.gold(f"habits_{field.name}").read() for field in fields(cls))
        )


def build_behavior_profiles(transactions: DataFrame) -> BehaviorProfiles:
    """Aggregate transactions into counts and sums, which stay cheap for high-volume accounts."""
    account_stats = summarize(
        transactions,
        ["conta_id"],
        amounts="count(valor)",
        amount_sum=f"coalesce(sum({_LOG_AMOUNT}), 0)",
        amount_squares=f"coalesce(sum(pow({_LOG_AMOUNT}, 2)), 0)",
        **{
            f"with_{feature}": f"count({expr})"
            for feature, expr in CATEGORICAL_FEATURES.items()
        },
    )
    unpivot_expr = explode_rows(
        {"trait": literal(feature), "value": expr}
        for feature, expr in CATEGORICAL_FEATURES.items()
    )
    feature_values = transactions.selectExpr("conta_id", unpivot_expr).filter(
        "value IS NOT NULL"
    )
    return BehaviorProfiles(
        account_stats,
        summarize(feature_values, ["conta_id", "trait", "value"], own_uses="count(*)"),
        summarize(feature_values, ["trait", "value"], all_uses="count(*)"),
    )


def score_anomalies(
    transactions: DataFrame, profiles: BehaviorProfiles, learned_from: bool
) -> DataFrame:
    """Return each transaction's per-feature scores, total score and top contributing feature.

    Set ``learned_from`` if the profiles were built from these transactions. Each one is then
    excluded from its account's profile (leave-one-out), so an outlier cannot mask itself.
    """
    self_count = int(learned_from)
    sum_exprs = (
        f"coalesce(double(sum({c})), 0) AS {c}" for c in profiles.accounts.columns[1:]
    )
    global_stats = profiles.accounts.selectExpr(*sum_exprs).first()

    df = _join_profiles(transactions, profiles).fillna(0, profiles.accounts.columns[1:])
    df = with_columns(
        df, surpresa_valor=_amount_anomaly_score(global_stats.asDict(), self_count)
    )
    for feature, expr in CATEGORICAL_FEATURES.items():
        prior = f"coalesce(all_{feature}, 1) / {literal(max(global_stats[f'with_{feature}'], 1.0))}"
        smoothed_count = (
            f"coalesce(own_{feature}, 0) - {self_count} + {PRIOR_WEIGHT} * {prior}"
        )
        smoothed_total = f"with_{feature} - {self_count} + {PRIOR_WEIGHT}"
        score_expr = (
            f"if({expr} IS NULL, 0D, ln(({smoothed_total}) / ({smoothed_count})))"
        )
        df = with_columns(df, **{f"surpresa_{feature}": score_expr})

    score_cols = {
        feature: f"surpresa_{feature}" for feature in ("valor", *CATEGORICAL_FEATURES)
    }
    score_structs = (
        f"struct({name} AS size, '{feature.upper()}' AS trait)"
        for feature, name in score_cols.items()
    )
    return df.selectExpr(
        "transacao_id",
        "conta_id",
        "data_transacao",
        "valor",
        *score_cols.values(),
        f"{' + '.join(score_cols.values())} AS score_anomalia",
        f"greatest({', '.join(score_structs)}).trait AS motivo_principal",
    )


def _join_profiles(transactions: DataFrame, profiles: BehaviorProfiles) -> DataFrame:
    """Join the account aggregates and the ``own_FEATURE`` and ``all_FEATURE`` counts.

    Rows with a null feature skip its joins. The wide aggregates are joined last to keep them out
    of earlier shuffles.
    """

    def select_counts(counts_df: DataFrame, feature: str) -> DataFrame:
        renames = {"own_uses": f"own_{feature}", "all_uses": f"all_{feature}"}
        return (
            counts_df.filter(f"trait = {literal(feature)}")
            .drop("trait")
            .withColumnsRenamed(renames)
        )

    def pivot_time_buckets(count_col: str) -> str:
        counts = (
            f"max(if(value = '{bucket}', {count_col}, NULL))"
            for bucket in range(_NUM_TIME_BUCKETS)
        )
        return f"array({', '.join(counts)})"

    df = transactions
    for feature, expr in CATEGORICAL_FEATURES.items():
        if feature != _TIME_OF_DAY_FEATURE:
            # Materialize each feature's counts so Spark can tell if they are small enough to broadcast.
            global_counts = materialize(select_counts(profiles.traits, feature))
            joined = lookup(
                with_columns(df.filter(f"{expr} IS NOT NULL"), value=expr),
                global_counts,
                "value",
            )
            joined = lookup(
                joined,
                select_counts(profiles.account_traits, feature),
                "conta_id",
                "value",
            )
            df = union_all([joined.drop("value"), df.filter(f"{expr} IS NULL")])

    account_col = f"own_{_TIME_OF_DAY_FEATURE}"
    global_col = f"all_{_TIME_OF_DAY_FEATURE}"
    bucket = f"int({CATEGORICAL_FEATURES[_TIME_OF_DAY_FEATURE]})"
    account_time_counts = summarize(
        select_counts(profiles.account_traits, _TIME_OF_DAY_FEATURE),
        ["conta_id"],
        _times=pivot_time_buckets(account_col),
    )
    [global_time_counts] = (
        select_counts(profiles.traits, _TIME_OF_DAY_FEATURE)
        .selectExpr(pivot_time_buckets(global_col))
        .first()
    )
    global_counts = f"CAST({array_of(global_time_counts)} AS ARRAY<BIGINT>)"
    df = lookup(
        df, profiles.accounts.join(account_time_counts, "conta_id", "left"), "conta_id"
    )
    return with_columns(
        df,
        **{
            account_col: f"get(_times, {bucket})",
            global_col: f"get({global_counts}, {bucket})",
        },
    )


def _amount_anomaly_score(global_stats: dict[str, float], self_count: int) -> str:
    def estimate_moment(sum_col: str, row_term: str) -> str:
        prior = literal(
            PRIOR_WEIGHT * global_stats[sum_col] / max(global_stats["amounts"], 1.0)
        )
        return f"(({sum_col} - {self_count} * {row_term} + {prior}) / (amounts - {self_count} + {PRIOR_WEIGHT}))"

    mean = estimate_moment("amount_sum", _LOG_AMOUNT)
    second_moment = estimate_moment("amount_squares", f"pow({_LOG_AMOUNT}, 2)")
    variance = f"greatest({second_moment} - pow({mean}, 2), {_MIN_VARIANCE})"
    z_squared = f"pow({_LOG_AMOUNT} - {mean}, 2) / {variance}"
    return f"coalesce({_DEGREES_OF_FREEDOM + 1} / 2 * log1p({z_squared} / {_DEGREES_OF_FREEDOM}), 0)"
