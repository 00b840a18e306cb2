"""Raw feeds that were already landed as Parquet tables, one per entity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lastro.entities import Entity
from lastro.functions.sql import literal
from lastro.runtime.files import HadoopPath
from lastro.runtime.session import configure

LINEAGE_SCHEMA = "_processing_date date, _batch_id string, _source_file string"
LINES_SCHEMA = "file_path string, line_no bigint, line_text string"


class Feeds:
    """Reads ``folder/NAME.parquet`` tables. ``as_of`` is an inclusive cutoff for landing rows."""

    def __init__(self, spark: SparkSession, folder: str, as_of: date | None = None):
        self.spark = configure(spark)
        self.folder = HadoopPath(spark, folder)
        self.as_of = as_of

    def landing(self, entity: Entity) -> DataFrame:
        """Read the entity's rows as strings, with processing date, batch ID and source file."""
        business_schema = ", ".join(f"{name} string" for name in entity.columns)
        df = self.table(entity.name, f"{business_schema}, {LINEAGE_SCHEMA}")
        return (
            df.filter(f"_processing_date <= {literal(self.as_of)}")
            if self.as_of
            else df
        )

    def archived_lines(self) -> DataFrame:
        """Read the archived drop folder lines, each with its file path and line number."""
        return self.table("landing_lines", LINES_SCHEMA)

    def table(self, name: str, schema: str | None = None) -> DataFrame:
        path = (self.folder / f"{name}.parquet").pattern
        return self.spark.read.load(path, format="parquet", schema=schema)
