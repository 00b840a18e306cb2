"""Versioned Parquet tables with atomic commits and snapshot isolation.

Spark stages every write in a new folder. The write is committed by creating a small, numbered JSON
manifest that lists the table's folders. An interrupted write leaves a folder that no manifest
references, so it is never read. Any Parquet reader can load the table from the listed folders.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lastro.functions.sql import quoted
from lastro.operators.frames import with_columns
from lastro.runtime.files import HadoopPath
from lastro.runtime.scratch import COMPACT_OPTIONS

# Name of the single partition in an unpartitioned table.
DEFAULT_PARTITION = "all"

_PARTITION_COLUMN = "part"
_ISOLATED = "apart"

_WRITE_OPTIONS = {
    **COMPACT_OPTIONS,
    # A task buffers one row group in memory for each partition it is writing.
    "parquet.block.size": str(16 << 20),
    # IDs and timestamps fall back to delta encoding when the dictionary gets too large.
    "parquet.writer.version": "v2",
}


@dataclass(frozen=True)
class TableVersion:
    """Manifest of a table version. ``origin`` is the version number of the last full overwrite."""

    number: int = 0
    origin: int = 1
    schema: dict = field(default_factory=dict)
    partitioning: str | None = None
    folders: Sequence[str] = ()
    labels: Mapping = field(default_factory=dict)


@dataclass(frozen=True)
class StagedWrite:
    """Rows written under a table's location but not yet committed."""

    folders: Sequence[str]
    rows: DataFrame

    def without(self, *columns: str) -> StagedWrite:
        return StagedWrite(self.folders, self.rows.drop(*columns))


class Table:
    """A table snapshot taken at construction, plus any commits made through this instance.

    ``partitioning`` is a SQL expression that gives each row's alphanumeric partition value. It is
    fixed by the first write. Concurrency is optimistic: if another writer has committed since the
    snapshot, the next write raises ``FileExistsError`` and has no effect. Labels are metadata
    committed atomically with a write; ``stamp`` is added to the labels of every commit.
    """

    def __init__(
        self,
        location: HadoopPath,
        stamp: Mapping | None = None,
        partitioning: str | None = None,
    ):
        self.location = location
        self.spark = location.spark
        self.name = location.path.rpartition("/")[2]
        self._stamp = stamp or {}
        self.version = TableVersion(partitioning=partitioning)
        if latest := (location / "versions").last_name("*.json"):
            self.version = TableVersion(
                **json.loads((location / "versions" / latest).read_text())
            )

    @property
    def exists(self) -> bool:
        return self.version.number > 0

    @property
    def labels(self) -> Mapping:
        return self.version.labels

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"there is no table at {self.location.path}")
        return StructType.fromJson(self.version.schema)

    @property
    def partition_of_row(self) -> str:
        return f"string({self.version.partitioning or repr(DEFAULT_PARTITION)})"

    @property
    def partitions(self) -> set[str]:
        return set(map(partition_of, self.version.folders))

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        return set(rows.selectExpr(f"collect_set({self.partition_of_row})").first()[0])

    def paths(self) -> list[str]:
        """Return the paths of the table's data folders, for use with any Parquet reader."""
        return [(self.location / folder).path for folder in self.version.folders]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only ``partitions``. Later writes don't affect the DataFrame."""
        selected = self.partitions if partitions is None else partitions
        return self.read_folders(
            [f for f in self.version.folders if partition_of(f) in selected]
        )

    def read_folders(
        self, folders: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self.schema
        paths = [(self.location / folder).pattern for folder in folders]
        df = self.spark.read.schema(schema).parquet(*paths)
        return (
            df
            if df.columns == schema.names
            else df.selectExpr(*map(quoted, schema.names))
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.exists:
            self._commit(replace(self.version, schema=schema.jsonValue()), {})

    def stage(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> StagedWrite:
        """Write ``rows`` without committing, so that they can be validated first.

        ``partition_by`` sets the partition columns for a table that is always fully overwritten.
        """
        folder = f"rows-{uuid.uuid4().hex}"
        schema = rows.schema
        target = self.location / folder
        if self.version.partitioning is None or partition_by:
            rows.write.options(**_WRITE_OPTIONS).partitionBy(*partition_by).parquet(
                target.path
            )
            folders = [folder]
        else:
            writer = with_columns(rows, part=self.partition_of_row).write.options(
                **_WRITE_OPTIONS
            )
            writer.partitionBy(_PARTITION_COLUMN).parquet(target.path)
            folders = [f"{folder}/{name}" for name in target.names()]
        return StagedWrite(folders, self.read_folders(folders, schema))

    def stage_apart(
        self, rows: DataFrame, condition: str
    ) -> tuple[StagedWrite, DataFrame]:
        """Stage rows matching ``condition`` and write the rest to a separate folder in one pass."""
        partition_expr = f"if({condition}, {self.partition_of_row}, '{_ISOLATED}')"
        [staging_root] = self.stage(
            with_columns(rows, part=partition_expr), [_PARTITION_COLUMN]
        ).folders
        folders = [
            f"{staging_root}/{name}" for name in (self.location / staging_root).names()
        ]
        matched_folders = [
            folder for folder in folders if partition_of(folder) != _ISOLATED
        ]
        unmatched_df = self.read_folders(
            [f for f in folders if f not in matched_folders], rows.schema
        )
        return (
            StagedWrite(
                matched_folders, self.read_folders(matched_folders, rows.schema)
            ),
            unmatched_df,
        )

    def replace(self, rows: DataFrame | StagedWrite, **labels) -> None:
        """Overwrite the table's data and schema with ``rows``."""
        staged = rows if isinstance(rows, StagedWrite) else self.stage(rows)
        schema = staged.rows.schema.jsonValue()
        origin = self.version.number + 1
        new_version = replace(self.version, origin=origin, schema=schema, labels={})
        self._commit(replace(new_version, folders=staged.folders), labels)

    def append(self, rows: DataFrame | StagedWrite, **labels) -> None:
        """Append ``rows``. New columns are added to the schema and are null in existing rows."""
        self.replace_partitions((), rows, **labels)

    def replace_partitions(
        self, partitions: Collection[str], rows: DataFrame | StagedWrite, **labels
    ) -> None:
        """Drop ``partitions`` and append ``rows``. Files in other partitions are not rewritten."""
        staged = rows if isinstance(rows, StagedWrite) else self.stage(rows)
        retained_folders = [
            f for f in self.version.folders if partition_of(f) not in partitions
        ]
        schema = self._widened(staged.rows)
        folders = [*retained_folders, *staged.folders]
        self._commit(replace(self.version, schema=schema, folders=folders), labels)

    def check_types(self, rows: DataFrame) -> None:
        """Raise ``TypeError`` if a column type in ``rows`` doesn't match the table schema."""
        self._widened(rows)

    def label(self, **labels) -> None:
        """Update labels in a metadata-only commit."""
        self._commit(self.version, labels)

    def unused_folders(self) -> list[str]:
        """List folders left by overwrites and uncommitted writes, for retention cleanup."""
        referenced = set(self.version.folders)
        partition_roots = {
            folder.partition("/")[0] for folder in referenced
        } - referenced
        existing = set(self.location.names()) - partition_roots - {"versions"}
        existing |= {
            f"{f}/{name}"
            for f in partition_roots
            for name in (self.location / f).names()
        }
        return [
            (self.location / folder).path for folder in sorted(existing - referenced)
        ]

    def _widened(self, rows: DataFrame) -> dict:
        """Return the table schema merged with that of ``rows``, rejecting any type change."""
        schema = self.schema if self.exists else StructType()
        for column in rows.schema:
            if column.name not in schema.names:
                schema.add(column)
            elif (
                schema[column.name].dataType.simpleString()
                != column.dataType.simpleString()
            ):
                raise TypeError(
                    f"{column.simpleString()} doesn't fit the stored {self.name}"
                )
        return schema.jsonValue()

    def _commit(self, version: TableVersion, labels: Mapping) -> None:
        labels = {**version.labels, **self._stamp, **labels}
        version = replace(version, number=self.version.number + 1, labels=labels)
        manifest_path = self.location / f"versions/{version.number:010d}.json"
        manifest_path.write_new(json.dumps(asdict(version)))
        self.version = version


def partition_of(folder: str) -> str:
    """Parse the partition value from a data folder's path."""
    return folder.partition(f"/{_PARTITION_COLUMN}=")[2] or DEFAULT_PARTITION
