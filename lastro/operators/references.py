"""Check referential integrity and separate orphan rows from valid ones."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lastro.functions.sql import quoted, explode_rows
from lastro.operators.frames import with_columns, summarize, union_all
from lastro.operators.lookups import lookup, lookup_if_named
from lastro.operators.rules import REASON, Rule, error_message
from lastro.operators.sieves import BloomFilter
from lastro.runtime.scratch import materialize

IS_RESOLVED = f"{REASON} = ''"


@dataclass(frozen=True)
class Reference:
    """A foreign key constraint: ``column`` must be in ``known``, unless null and ``optional``.

    ``known`` must have one row per ID. Its other columns are added to the rows by the same join.
    """

    column: str
    known: DataFrame
    flag: str
    optional: bool = False

    @property
    def added_columns(self) -> list[str]:
        return [
            *(name for name in self.known.columns if name != self.column),
            self.flag,
        ]


def missing_parent_rule(column: str, condition: str) -> Rule:
    """Build the rule that reports a foreign key violation in ``column``."""
    return Rule(f"REFERENCIA_INVALIDA:{column}", condition)


def flag_references(rows: DataFrame, references: Sequence[Reference]) -> DataFrame:
    """Add a validity flag for each reference. An optional reference reads ``rows`` twice."""
    for reference in references:
        column, flag = reference.column, reference.flag
        join = lookup_if_named if reference.optional else lookup
        rows = join(rows, reference.known.selectExpr("*", f"true AS {flag}"), column)
        null_clause = f" OR {column} IS NULL" if reference.optional else ""
        rows = with_columns(rows, **{flag: f"{flag} IS NOT NULL{null_clause}"})
    return rows


class SuspectKeys:
    """The duplicate keys and unmatched foreign keys in materialized ``rows``.

    A single aggregate over just the IDs finds both. The parent tables aren't read again, and
    their other columns aren't added.
    """

    def __init__(self, rows: DataFrame, key: str, references: Sequence[Reference]):
        id_exprs = [
            f"string({name})" for name in (key, *(ref.column for ref in references))
        ]
        unpivot_expr = explode_rows(
            {"place": str(index), "id": expr} for index, expr in enumerate(id_exprs)
        )
        used_ids_df = rows.selectExpr(unpivot_expr, "1 AS uses")
        parent_dfs = []
        self._references = references
        self._hashes = [
            f"xxhash64({index}, {expr})" for index, expr in enumerate(id_exprs)
        ]
        for index, reference in enumerate(references, start=1):
            if reference.optional:
                used_ids_df = used_ids_df.filter(f"place <> {index} OR id IS NOT NULL")
                self._hashes[index] = (
                    f"if({id_exprs[index]} IS NULL, NULL, {self._hashes[index]})"
                )
            parent_df = reference.known.selectExpr(
                f"{index} AS place", f"{id_exprs[index]} AS id", "0 AS uses"
            )
            parent_dfs.append(parent_df.filter("id IS NOT NULL"))
        id_counts_df = summarize(
            union_all([used_ids_df, *parent_dfs]),
            ["place", "id"],
            uses="sum(uses)",
            is_known="max(uses = 0)",
        )
        suspect_ids_df = id_counts_df.filter("if(place = 0, uses > 1, NOT is_known)")
        self._ids = materialize(suspect_ids_df.select("place", "id"))
        self._sieve = BloomFilter.of(self._ids, "xxhash64(place, id)").stored()

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible duplicates or orphans, and rows known to be neither."""
        return self._sieve.split(rows, *self._hashes)

    def flag(self, suspect_df: DataFrame, clean_df: DataFrame) -> DataFrame:
        """Flag and union both outputs of ``split``. ``suspect_df`` should be materialized.

        Only possible orphans are looked up, and that result is materialized.
        """
        candidates_df, resolved_df = self._sieve.split(suspect_df, *self._hashes[1:])
        for index, reference in enumerate(self._references, start=1):
            column, flag = reference.column, reference.flag
            unmatched_df = self._ids.filter(f"place = {index}")
            join = lookup_if_named if reference.optional else lookup
            candidates_df = join(
                candidates_df,
                unmatched_df.selectExpr(f"id AS {column}", f"false AS {flag}"),
                column,
            )
            is_valid = f"if({column} IS NULL, {reference.optional}, {flag} IS NULL)"
            candidates_df = with_columns(candidates_df, **{flag: is_valid})
        valid_flags = {ref.flag: "true" for ref in self._references}
        valid_df = with_columns(resolved_df.unionByName(clean_df), **valid_flags)
        return materialize(candidates_df, compact=True).unionByName(valid_df)


def with_quarantine_reason(
    flagged_df: DataFrame, references: Sequence[Reference]
) -> DataFrame:
    """Move the flag columns last and append a reason listing failed references (empty if none)."""
    flags = [ref.flag for ref in references]
    reason = error_message(
        missing_parent_rule(ref.column, f"NOT {ref.flag}") for ref in references
    )
    other_cols = (quoted(name) for name in flagged_df.columns if name not in flags)
    return flagged_df.selectExpr(*other_cols, *flags, f"{reason} AS {REASON}")


def filter_resolved(checked_df: DataFrame) -> DataFrame:
    """Return the checked rows whose parents all exist."""
    return checked_df.filter(IS_RESOLVED).drop(REASON)


def orphans(checked_df: DataFrame) -> DataFrame:
    """Return the checked rows with at least one missing parent."""
    return checked_df.filter(f"NOT {IS_RESOLVED}")
