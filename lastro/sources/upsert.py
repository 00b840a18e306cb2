"""Idempotent upserts into a table by merge key.

Only partitions with updated or deleted rows are rewritten. Inserts are appended to their partition.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lastro.functions.sql import key_hash, literal, is_in, quoted
from lastro.operators.changes import (
    ACTION,
    BEFORE,
    INSERT,
    IS_WRITTEN,
    UNCHANGED,
    UPDATE,
    upsert_rows,
    find_changed_keys,
    anti_join,
)
from lastro.operators.checks import FAIL, PASS
from lastro.operators.dedup import profile_keys
from lastro.operators.frames import with_columns, report_frame, union_all
from lastro.operators.sieves import BloomFilter
from lastro.runtime.concurrency import run_concurrently
from lastro.runtime.scratch import materialize
from lastro.sources.tables import DEFAULT_PARTITION, StagedWrite, Table

_COUNTS_SCHEMA = (
    "table_name string, operation string, source_count bigint, inserted bigint, updated bigint,"
    " target_count bigint, duplicated_target_keys bigint, merge_keys string"
)

_ORIGIN_COLUMN = "_came_from"


class DuplicateKeyError(ValueError):
    """Raised when duplicate keys in the source or target would make a merge ambiguous."""


class MergeCounts(NamedTuple):
    """Metrics for a single merge, forming one row of the merge report."""

    table_name: str
    operation: str
    source_count: int
    inserted: int
    updated: int
    target_count: int
    duplicated_target_keys: int
    merge_keys: str


@dataclass(frozen=True)
class MergeResult:
    """Result of a merge. ``rows`` is the post-merge snapshot, with each row's merge action."""

    counts: MergeCounts
    rows: DataFrame


def upsert(
    table: Table,
    source: DataFrame | StagedWrite,
    keys: Sequence[str],
    ignore: Collection[str] = (),
) -> MergeResult:
    """Insert new keys, update rows that differ in a column not in ``ignore``, and keep the rest.

    The initial load creates the table, reusing the files of an already staged source. Later merges
    scan ``source`` several times, so it should be cheap to read. Checksums identify the keys that
    may have changed, and only those rows are shuffled and compared. Duplicate keys in the source
    or target raise ``DuplicateKeyError`` and leave the table unchanged.
    """
    if not keys:
        raise ValueError(f"a merge into {table.name} needs at least one key column")
    if not table.exists:
        staged = source if isinstance(source, StagedWrite) else table.stage(source)
        return _run_initial_load(table, staged, keys)

    source_df = _widen_key_types(
        table, source.rows if isinstance(source, StagedWrite) else source, keys
    )
    target_df = table.read()
    hash_expr = key_hash(keys)
    changed_keys_df = materialize(find_changed_keys(target_df, source_df, keys, ignore))
    candidate_filter = BloomFilter.of(
        changed_keys_df.filter("contested"), "key_hash"
    ).stored()
    incoming_df, (existing_df, untouched_df) = candidate_filter.caught(
        source_df, hash_expr
    ), candidate_filter.split(target_df, hash_expr)
    source_count, untouched_count, _ = run_concurrently(
        table.spark,
        source_df.count,
        untouched_df.count,
        lambda: _count_and_check_unique_keys(
            incoming_df, keys, f"the source of {table.name}"
        ),
    )
    merge_target_df = with_columns(
        existing_df, **{_ORIGIN_COLUMN: table.partition_of_row}
    )
    merged_df = materialize(
        upsert_rows(merge_target_df, incoming_df, keys, ignore), compact=True
    )
    inserted, updated, affected_partitions = merged_df.selectExpr(
        f"count_if({ACTION} = {literal(INSERT)})",
        f"count_if({ACTION} = {literal(UPDATE)})",
        f"collect_set({_ORIGIN_COLUMN}) FILTER (WHERE {ACTION} = {literal(UPDATE)})",
    ).first()

    rewrite_partitions = [*affected_partitions, DEFAULT_PARTITION]
    rewritten_df = merged_df.filter(
        f"{IS_WRITTEN} OR {is_in(_ORIGIN_COLUMN, rewrite_partitions)}"
    )
    _, copied_df = candidate_filter.split(table.read(rewrite_partitions), hash_expr)
    output_df = union_all([rewritten_df.drop(_ORIGIN_COLUMN, ACTION), copied_df])
    merged_count, staged = run_concurrently(
        table.spark,
        # Duplicate target keys are always merge candidates, so this validates the whole table.
        lambda: _count_and_check_unique_keys(merged_df, keys, table.name),
        lambda: table.stage(output_df) if inserted or updated else None,
    )
    if staged:
        table.replace_partitions(rewrite_partitions, staged)
    else:
        # Commit the run metadata so that a resumed run knows this merge has completed.
        table.label()
    counts = (source_count, inserted, updated, merged_count + untouched_count, 0)
    target_only_filter = BloomFilter.of(
        changed_keys_df.filter("NOT contested"), "key_hash"
    )
    result_df = union_all(
        [
            merged_df.drop(_ORIGIN_COLUMN),
            _label_untouched_rows(untouched_df, source_df, keys, target_only_filter),
        ]
    )
    return MergeResult(
        MergeCounts(table.name, "MERGE", *counts, ", ".join(keys)), result_df
    )


def apply_changes(
    table: Table, changes: DataFrame, keys: Sequence[str], **labels
) -> None:
    """Apply the materialized output of ``compute_changes`` in a single commit."""
    preimage_df = changes.filter(f"{ACTION} <> {literal(INSERT)}").select(f"{BEFORE}.*")
    is_empty, affected_partitions = run_concurrently(
        table.spark, changes.isEmpty, lambda: table.partitions_of(preimage_df)
    )
    if is_empty:
        table.label(**labels)
        return
    rewrite_partitions = affected_partitions | {DEFAULT_PARTITION}
    hash_expr = key_hash(keys)
    candidates_df, untouched_df = BloomFilter.of(preimage_df, hash_expr).split(
        table.read(rewrite_partitions), hash_expr
    )
    retained_df = anti_join(candidates_df, preimage_df, keys)
    upserts_df = changes.filter(IS_WRITTEN).drop(ACTION, BEFORE)
    table.replace_partitions(
        rewrite_partitions, union_all([untouched_df, retained_df, upserts_df]), **labels
    )


def build_merge_report(spark: SparkSession, merges: Iterable[MergeCounts]) -> DataFrame:
    """Return one row of counts per merge. A merge passes if the target has no duplicate keys."""
    status = f"if(duplicated_target_keys = 0, {literal(PASS)}, {literal(FAIL)})"
    return with_columns(report_frame(spark, merges, _COUNTS_SCHEMA), status=status)


def _run_initial_load(
    table: Table, source: StagedWrite, keys: Sequence[str]
) -> MergeResult:
    """Commit the staged source as the table. One uniqueness check covers source and target."""
    count = _count_and_check_unique_keys(
        source.rows, keys, f"the source of {table.name}"
    )
    table.replace(source)
    counts = MergeCounts(
        table.name, "INITIAL_LOAD", count, count, 0, count, 0, ", ".join(keys)
    )
    return MergeResult(counts, with_columns(source.rows, **{ACTION: literal(INSERT)}))


def _widen_key_types(table: Table, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upcast keys to the table's types, since equal values of different types hash differently."""
    keys_df = (
        table.read(()).select(*map(quoted, keys)).union(df.select(*map(quoted, keys)))
    )
    table.check_types(keys_df)
    return with_columns(
        df, **{key: f"CAST({quoted(key)} AS {dtype})" for key, dtype in keys_df.dtypes}
    )


def _label_untouched_rows(
    untouched_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    target_only_filter: BloomFilter,
) -> DataFrame:
    """Add the merge action to untouched rows. The Bloom filter holds keys not in the source."""
    candidates_df, matched_df = target_only_filter.split(untouched_df, key_hash(keys))
    source_keys_df = target_only_filter.caught(
        source_df.select(*map(quoted, keys)), key_hash(keys)
    )
    labeled_df = upsert_rows(candidates_df, source_keys_df, keys).filter(
        f"{ACTION} <> {literal(INSERT)}"
    )
    return labeled_df.unionByName(
        with_columns(matched_df, **{ACTION: literal(UNCHANGED)})
    )


def _count_and_check_unique_keys(
    df: DataFrame, keys: Sequence[str], dataset_name: str
) -> int:
    """Count rows and raise on duplicate keys. Full keys are compared only if hashes collide."""
    count, duplicate_count = profile_keys(
        df.selectExpr(f"{key_hash(keys)} AS hashed"), ["hashed"]
    ).first()
    if duplicate_count:
        count, duplicate_count = profile_keys(df, keys).first()
    if duplicate_count:
        raise DuplicateKeyError(
            f"{dataset_name} repeats {duplicate_count} values of {', '.join(keys)}"
        )
    return count
