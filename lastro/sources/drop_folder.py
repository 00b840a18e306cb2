"""Drop folder for the main feed's CSV batches, laid out as ``ENTITY/data=DATE/lote=BATCH/FILE``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lastro.entities import ENTITIES, Entity
from lastro.functions.sql import literal
from lastro.operators.frames import with_columns, summarize
from lastro.operators.lookups import lookup
from lastro.runtime.files import HadoopPath
from lastro.runtime.scratch import materialize, create_scratch_folder
from lastro.runtime.session import configure
from lastro.sources.csv_files import WRITE_OPTIONS, CsvFiles, collect_file_paths

BATCH_FILE_PATTERN = (
    rf"\A({'|'.join(entity.name for entity in ENTITIES)})"
    r"/data=\d{4}-\d{2}-\d{2}/lote=[^/]+/[^_./][^/]*\z"
)


def filter_batch_files(df: DataFrame) -> DataFrame:
    """Keep rows whose relative ``file_path`` is a batch file, and parse batch metadata from it."""
    matched_df = df.filter(f"file_path RLIKE {literal(BATCH_FILE_PATTERN)}")
    return _with_batch_columns(matched_df, "file_path").filter(
        "_processing_date IS NOT NULL"
    )


class DropFolder:
    """Reads and writes CSV batches under ``root``, which defaults to a new scratch folder.

    ``multi_line`` allows line breaks in quoted values, but each file is then read by a single task.
    Upstream systems escape only quotes, so their quoted values can't end in a backslash. With
    ``doubled_backslashes``, backslashes inside quotes are escaped too, so any text is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        multi_line: bool = False,
        doubled_backslashes: bool = False,
    ):
        self.spark = configure(spark)
        self.root = (
            create_scratch_folder(spark, "drop")
            if root is None
            else HadoopPath(spark, root)
        )
        self._quoting = {
            "charToEscapeQuoteEscaping": "\\" if doubled_backslashes else "\0"
        }
        self._csv = CsvFiles(self.root, depth=4, multiLine=multi_line, **self._quoting)

    def files(self, entity: Entity | None = None) -> DataFrame:
        """List batch files and their sizes, optionally for a single entity."""
        return filter_batch_files(
            self._csv.listing(self.root / entity.name if entity else self.root)
        )

    def watch(self, entity: Entity, max_files_per_trigger: int = 10_000) -> DataFrame:
        """Return the entity's ``files`` listing as a streaming DataFrame."""
        return filter_batch_files(
            self._csv.arrivals(self.root / entity.name, max_files_per_trigger)
        )

    def paths(self, entity: Entity | None = None) -> list[str]:
        """Return the relative paths of the batch files."""
        return collect_file_paths(self.files(entity))

    def inventory(self) -> DataFrame:
        """Return file count and size per batch, plus each entity's batch count and date range."""
        batches_df = summarize(
            self.files(),
            [
                "_entity_name AS entity_name",
                "_processing_date AS processing_date",
                "_batch_id AS batch_id",
                "substring_index(file_path, '/', 3) AS batch_path",
            ],
            quantidade_arquivos="count(*)",
            tamanho_bytes="sum(file_size)",
        )
        entity_window = "OVER (PARTITION BY entity_name)"
        return with_columns(
            batches_df,
            quantidade_lotes=f"CAST(size(collect_set(batch_id) {entity_window}) AS BIGINT)",
            primeira_data=f"min(processing_date) {entity_window}",
            ultima_data=f"max(processing_date) {entity_window}",
        )

    def read(
        self, entity: Entity, paths: Sequence[str] | None = None, numbered: bool = False
    ) -> DataFrame:
        """Read the entity's batch files, or only ``paths``, as strings with lineage columns."""
        paths = self.paths(entity) if paths is None else paths
        return with_columns(
            _with_batch_columns(
                self._csv.records(paths, entity.columns, numbered), "_source_file_path"
            ),
            _source_file="substring_index(_source_file_path, '/', -1)",
            _source_path="substring_index(_source_file_path, '/', 3)",
            _landing_ingestion_timestamp="current_timestamp()",
            _schema_version=entity.schema_version,
        )

    def lines(self) -> DataFrame:
        """Read every line of the batch files as ``file_path``, ``line_no`` and ``line_text``."""
        return self._csv.lines(self.paths())

    def publish(
        self, entity: Entity, df: DataFrame, extra_columns: Sequence[str] = ()
    ) -> None:
        """Write ``df`` as CSV batches, partitioned by ``_processing_date`` and ``_batch_id``.

        Only the batches present in ``df`` are overwritten. A batch whose schema evolution column
        is entirely null is written with the original schema, which omits that column.
        ``extra_columns`` are written after the entity's columns.
        """
        cast_exprs = (
            f"string({name}) AS {name}" for name in (*entity.columns, *extra_columns)
        )
        batches_df = df.selectExpr(
            *cast_exprs, "_processing_date AS data", "_batch_id AS lote"
        )
        non_null_df = batches_df.filter(f"{entity.evolution_column} IS NOT NULL")
        evolved_df = materialize(non_null_df.select("data", "lote").distinct())
        for output_df in (
            lookup(batches_df, evolved_df, "data", "lote", how="left_anti").drop(
                entity.evolution_column
            ),
            lookup(batches_df, evolved_df, "data", "lote", how="left_semi"),
        ):
            writer = output_df.write.options(
                partitionOverwriteMode="dynamic", **WRITE_OPTIONS
            )
            writer = writer.options(**self._quoting).partitionBy("data", "lote")
            writer.csv((self.root / entity.name).path, mode="overwrite")


def _with_batch_columns(df: DataFrame, path_column: str) -> DataFrame:
    return with_columns(
        df,
        _entity_name=f"substring_index({path_column}, '/', 1)",
        _processing_date=f"try_cast(substring(split_part({path_column}, '/', 2), 6) AS DATE)",
        _batch_id=f"substring(split_part({path_column}, '/', 3), 6)",
    )
