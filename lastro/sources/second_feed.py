"""Read and write the second feed's files, laid out as ``DATASET/BATCH/FILE.csv``."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lastro.functions.sql import literal
from lastro.operators.frames import with_columns, summarize
from lastro.runtime.concurrency import map_concurrently
from lastro.runtime.files import HadoopPath
from lastro.runtime.session import configure
from lastro.sources.csv_files import WRITE_OPTIONS, CsvFiles, collect_file_paths

_DATASET_FILE_PATTERN = r"\A[^/]+/[^/]+/[^/]+\.csv\z"

# This feed escapes quotes by doubling them, and its free-text fields contain line breaks.
_DIALECT = {"multiLine": True, "escape": '"'}

# The columns after this one were added to the feed later.
_LAST_ORIGINAL_COLUMN = "source_batch"


def read_dataset(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read all batches of a dataset as strings, with each record's batch, file and row number.

    Raises ``FileNotFoundError`` if the dataset has no files.
    """
    files = CsvFiles(HadoopPath(configure(spark), root), depth=3, **_DIALECT)
    listing_df = files.listing(files.root / name)
    paths = collect_file_paths(
        listing_df.filter(f"file_path RLIKE {literal(_DATASET_FILE_PATTERN)}")
    )
    if not paths:
        raise FileNotFoundError(f"no batch of {name} in {root}")
    return with_columns(
        files.records(paths, numbered=True).withColumnRenamed(
            "_source_file_path", "_source_file"
        ),
        _dataset_name=literal(name),
        _source_batch="split_part(_source_file, '/', 2)",
    )


def publish_dataset(df: DataFrame, root: str, name: str) -> None:
    """Write ``df`` as a new CSV dataset, with each batch ordered by source file and row number.

    Columns added by schema evolution are omitted from batches where they are entirely null. Each
    batch is written to a folder named after it, with unsafe path characters percent-encoded.
    """
    columns = [column for column in df.columns if not column.startswith("_")]
    evolved_columns = columns[columns.index(_LAST_ORIGINAL_COLUMN) + 1 :]
    count_exprs = {
        column: f"count({column})"
        for column in (_LAST_ORIGINAL_COLUMN, *evolved_columns)
    }

    def write_batch(batch: Row) -> None:
        batch_df = df.filter(F.col("_source_batch") == batch._source_batch)
        sorted_df = batch_df.orderBy("_source_file", "_row_number")
        output_columns = [
            column
            for column in columns
            if column not in evolved_columns or batch[column]
        ]
        folder = re.sub(
            r"\A[_.]", lambda m: f"%{ord(m[0]):X}", quote(batch._source_batch, safe="")
        )
        writer = sorted_df.select(*output_columns).write.options(
            **WRITE_OPTIONS, **_DIALECT
        )
        writer.csv(f"{root}/{name}/{folder}")

    map_concurrently(
        df.sparkSession,
        summarize(df, ["_source_batch"], **count_exprs).collect(),
        write_batch,
    )
