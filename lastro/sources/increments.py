"""Idempotent appends: each numbered increment is written exactly once, even when retried."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lastro.sources.tables import StagedWrite, Table, partition_of


@dataclass(frozen=True)
class Increment:
    """One batch of a job. Numbers increase monotonically, and only the latest is ever retried."""

    job: str
    number: int

    @property
    def label(self) -> dict[str, int]:
        """The commit label that a write must include for ``is_in`` to detect it."""
        return {self.job: self.number}

    def is_in(self, table: Table) -> bool:
        """Return whether this increment is already committed to ``table``."""
        last_committed = table.labels.get(self.job, -1)
        if last_committed > self.number:
            raise RuntimeError(
                f"{table.name} is ahead of the saved progress of {self.job}"
            )
        return last_committed == self.number

    def append_once(self, table: Table, source: DataFrame | StagedWrite) -> None:
        """Append ``source`` unless this increment is already committed."""
        if not self.is_in(table):
            staged = source if isinstance(source, StagedWrite) else table.stage(source)
            table.append(
                staged, **self.label, **{f"{self.job}_folders": staged.folders}
            )

    def rows_in(self, table: Table) -> DataFrame:
        """Read the rows that ``append_once`` added to ``table``."""
        return table.read_folders(table.labels[f"{self.job}_folders"])

    def rows_before(self, table: Table) -> DataFrame:
        """Read ``table``, excluding any rows that ``append_once`` added for this increment."""
        appended = table.labels[f"{self.job}_folders"] if self.is_in(table) else ()
        return table.read_folders(
            [folder for folder in table.version.folders if folder not in appended]
        )

    def partitions_in(self, table: Table) -> set[str]:
        """Return the partitions of ``table`` that ``append_once`` wrote to."""
        return set(map(partition_of, table.labels[f"{self.job}_folders"]))
