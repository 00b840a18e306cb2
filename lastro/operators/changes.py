"""Row-level change detection between two snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.functions.sql import key_hash, literal, is_in, quoted
from lastro.operators.frames import summarize

ACTION = "acao"
BEFORE = "_before"

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
UNCHANGED = "UNCHANGED"
KEPT = "KEPT"

IS_WRITTEN = is_in(ACTION, (INSERT, UPDATE))


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` with no null-safe match on ``keys`` in ``other_df``."""
    join_condition = _all_equal(
        [(f"own.{quoted(key)}", f"other.{quoted(key)}") for key in keys]
    )
    other_keys_df = other_df.selectExpr(*map(quoted, keys)).alias("other")
    return df.alias("own").join(other_keys_df, F.expr(join_condition), "left_anti")


def find_changed_keys(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    ignore_cols: Collection[str] = (),
) -> DataFrame:
    """Return the ``key_hash`` of every key that is changed, duplicated or missing on one side.

    ``contested`` is true unless the key occurs only once, in the target. Only hashes are
    shuffled: two rows of a key are considered equal if their 96-bit checksums match.
    """
    compare_cols = [
        name for name in source.columns if name in keys or name not in ignore_cols
    ]

    def compute_checksums(df: DataFrame, in_source: int) -> DataFrame:
        dtypes = dict(df.dtypes)
        hash_inputs = ", ".join(
            _null_safe_hash_inputs(name, dtypes.get(name)) for name in compare_cols
        )
        return df.selectExpr(
            f"{key_hash(keys)} AS key_hash",
            f"{in_source} AS in_source",
            f"xxhash64({hash_inputs}) AS long_sum",
            f"hash({hash_inputs}) AS short_sum",
        )

    key_stats_df = summarize(
        compute_checksums(source, 1).union(compute_checksums(target, 0)),
        ["key_hash"],
        new="sum(in_source)",
        old="sum(1 - in_source)",
        long_sums="bit_xor(long_sum)",
        short_sums="bit_xor(short_sum)",
    )
    changed_df = key_stats_df.filter(
        "new <> 1 OR old <> 1 OR long_sums <> 0 OR short_sums <> 0"
    )
    return changed_df.selectExpr("key_hash", "new > 0 OR old > 1 AS contested")


def upsert_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    ignore_cols: Collection[str] = (),
) -> DataFrame:
    """Upsert ``source`` into ``target`` and return every resulting row with its merge action.

    Target-only columns keep their values and are null in inserted rows.
    """
    joined_df, action_expr = _join_and_classify(
        target, source, keys, ignore_cols, "full"
    )

    def build_value_expr(name: str) -> str:
        new, old = _column_pair(name, target)
        return f"if({IS_WRITTEN}, {new}, {old})" if name in source.columns else old

    classified_df = joined_df.withColumn(
        ACTION, F.expr(f"replace({action_expr}, '{DELETE}', '{KEPT}')")
    )
    columns = dict.fromkeys([*target.columns, *source.columns])
    return classified_df.selectExpr(
        *(f"{build_value_expr(name)} AS {quoted(name)}" for name in columns), ACTION
    )


def compute_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    ignore_cols: Collection[str] = (),
    delete_missing: bool = False,
) -> DataFrame:
    """Return the inserts, updates and optional deletes that sync ``target`` with ``source``.

    Each change has the source columns, its action, and the target row as a struct. For deletes,
    all source columns except the keys are null.
    """
    joined_df, action_expr = _join_and_classify(
        target, source, keys, ignore_cols, "full" if delete_missing else "left"
    )

    def build_value_expr(name: str) -> str:
        new, old = _column_pair(name, target)
        return f"coalesce({new}, {old})" if delete_missing and name in keys else new

    return joined_df.selectExpr(
        *(f"{build_value_expr(name)} AS {quoted(name)}" for name in source.columns),
        f"{action_expr} AS {ACTION}",
        f"struct({', '.join(f'old.{quoted(name)}' for name in target.columns)}) AS {BEFORE}",
    ).filter(f"{ACTION} <> {literal(UNCHANGED)}")


def _join_and_classify(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    ignore_cols: Collection[str],
    how: str,
) -> tuple[DataFrame, str]:
    """Return the join of source (``new``) and target (``old``), and the merge action expression.

    A matched row is an update if any column outside ``ignore_cols`` differs. Comparisons are
    null-safe, and columns missing from the target are treated as null.
    """
    if not keys:
        raise ValueError("a merge needs at least one key column")
    column_pairs = [
        _column_pair(name, target)
        for name in source.columns
        if name not in {*keys, *ignore_cols}
    ]
    action_expr = (
        f"CASE WHEN old._present IS NULL THEN {literal(INSERT)}"
        f" WHEN new._present IS NULL THEN {literal(DELETE)}"
        f" WHEN {_all_equal(column_pairs)} THEN {literal(UNCHANGED)} ELSE {literal(UPDATE)} END"
    )
    join_condition = F.expr(_all_equal([_column_pair(key, target) for key in keys]))
    return (
        _alias_join_side(source, "new").join(
            _alias_join_side(target, "old"), join_condition, how
        ),
        action_expr,
    )


def _null_safe_hash_inputs(name: str, data_type: str | None) -> str:
    """Build hash inputs that encode null positions, as Spark's hashes skip nulls, even nested."""
    if data_type is None:
        return "true"
    json_input = f", to_json({quoted(name)})" if "<" in data_type else ""
    return f"{quoted(name)} IS NULL, {quoted(name)}{json_input}"


def _column_pair(name: str, target: DataFrame) -> tuple[str, str]:
    return f"new.{quoted(name)}", (
        f"old.{quoted(name)}" if name in target.columns else "NULL"
    )


def _alias_join_side(df: DataFrame, alias: str) -> DataFrame:
    return df.selectExpr("*", "true AS _present").alias(alias)


def _all_equal(pairs: Sequence[tuple[str, str]]) -> str:
    return " AND ".join(f"{left} <=> {right}" for left, right in pairs) or "true"
