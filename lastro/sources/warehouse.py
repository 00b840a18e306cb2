"""Storage layout and table names for all warehouse layers."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from lastro.entities import Entity
from lastro.functions.months import month_of, quarter_end_of
from lastro.functions.sql import literal
from lastro.operators.frames import union_all
from lastro.runtime.files import HadoopPath
from lastro.runtime.scratch import create_scratch_folder
from lastro.runtime.session import configure
from lastro.sources.tables import Table

log = logging.getLogger(__name__)

AREAS = ("landing", "bronze", "silver", "gold", "quarantine", "audit")

# The partition of an SCD Type 2 table that holds the current version of each key.
CURRENT = "current"


class Warehouse:
    """Tables stored at ``root/AREA/NAME``. ``root`` defaults to a scratch folder for trial runs.

    Every commit is labeled with ``stamp``, the metadata of the current run.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, stamp: Mapping | None = None
    ):
        self.spark = configure(spark)
        self.root = (
            create_scratch_folder(spark, "warehouse")
            if root is None
            else HadoopPath(spark, root)
        )
        self.stamp = stamp or {}

    def stamped(self, **stamp) -> Warehouse:
        """Return a copy that labels commits with ``stamp``; ``execution_id`` identifies the run."""
        return type(self)(self.spark, self.root.path, stamp)

    def has_stored(self, table: Table) -> bool:
        """Return whether this run already wrote ``table``, including in an earlier attempt."""
        execution_id = self.stamp.get("execution_id")
        return (
            execution_id is not None
            and table.labels.get("execution_id") == execution_id
        )

    def create_areas(self) -> None:
        """Create any missing layer folders."""
        for layer in AREAS:
            (self.root / layer).make_folder()

    def table(self, layer: str, name: str, partitioning: str | None = None) -> Table:
        return Table(self.root / layer / name, self.stamp, partitioning)

    def tables(self, layer: str, prefix: str = "") -> list[Table]:
        """List the tables in ``layer`` whose names start with ``prefix``."""
        names = [
            name for name in (self.root / layer).names() if name.startswith(prefix)
        ]
        return [table for name in names if (table := self.table(layer, name)).exists]

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL on the latest snapshots, creating views only for the tables it mentions."""
        for layer in AREAS:
            for table in self.tables(layer):
                if table.name in statement.lower():
                    table.read().createOrReplaceTempView(table.name)
        return self.spark.sql(statement)

    def report(self, name: str, report_df: DataFrame) -> DataFrame:
        """Overwrite a job's summary report in the audit layer, log it and return the saved rows."""
        table = self.audit(name)
        table.replace(report_df)
        saved_df = table.read()
        if log.isEnabledFor(logging.INFO):
            for row in saved_df.toLocalIterator():
                log.info("%s: %s", name, row.asDict())
        return saved_df

    def landing(self, entity: Entity) -> Table:
        return self.table("landing", f"landing_{entity.name}")

    def validated(self, entity: Entity) -> Table:
        return self.table("landing", f"validated_{entity.name}")

    def rejected(self, entity: Entity) -> Table:
        return self.table("quarantine", f"quarantine_{entity.name}")

    def released(self, entity: Entity) -> Table:
        return self.table("quarantine", f"released_{entity.name}")

    def bronze(self, entity: Entity) -> Table:
        return self.table("bronze", f"bronze_{entity.name}")

    def silver(self, entity: Entity) -> Table:
        """Return the entity's Silver table.

        Events are partitioned by month. SCD Type 2 versions are partitioned by the quarter of
        their end date, with open versions in the ``CURRENT`` partition.
        """
        end_quarter_expr = (
            f"coalesce(string({quarter_end_of('vigencia_fim')}), {literal(CURRENT)})"
        )
        partitioning = (
            end_quarter_expr if entity.is_change_log else month_of(entity.event_time)
        )
        return self.table("silver", f"silver_{entity.subject}", partitioning)

    def orphans(self, entity: Entity) -> Table:
        return self.table("quarantine", f"quarantine_{entity.name}_referencia")

    def gold(self, name: str, partitioning: str | None = None) -> Table:
        return self.table("gold", name, partitioning)

    def audit(self, name: str) -> Table:
        return self.table("audit", name)

    def state(self, name: str, partitioning: str | None = None) -> Table:
        """Return a state table for a streaming job or incremental load."""
        return self.table("streams", name, partitioning)

    def inbox(self, name: str) -> HadoopPath:
        """Return the input folder of a replayed stream."""
        return self.root / "streams" / "inboxes" / name

    def new_model_path(self, name: str) -> str:
        """Return a timestamped path for a new model, so that its versions sort by training time."""
        return (
            self.root / f"models/{name}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
        ).path


def profile_tables(tables: Sequence[Table]) -> DataFrame:
    """Count each table's rows, columns and distinct batches (null without ``_batch_id``)."""

    def profile_table(table: Table) -> DataFrame:
        columns = table.schema.names
        batch_count_expr = (
            "count(DISTINCT _batch_id)"
            if "_batch_id" in columns
            else "CAST(NULL AS BIGINT)"
        )
        return table.read().selectExpr(
            f"{literal(table.name)} AS table_name",
            "count(*) AS quantidade_registros",
            f"{len(columns)} AS quantidade_colunas",
            f"{batch_count_expr} AS quantidade_lotes",
        )

    return union_all(map(profile_table, tables))
