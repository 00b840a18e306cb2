"""Run Python on the executors, in Arrow batches of bounded size."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lastro.runtime.scratch import create_application_folder
from lastro.runtime.session import configure

# A worker needs roughly 20 times the batch size in memory while tokenizing text.
BATCH_BYTES = 2 * 1024 * 1024
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_contexts: weakref.WeakSet = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, and cap the Arrow batch size unless it is already set."""
    configure(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))
    package_dir = Path(__file__).parents[1]
    # If the package is not a directory, it was imported from an archive the executors already have.
    if spark.sparkContext not in _prepared_contexts and package_dir.is_dir():
        archive = create_application_folder(spark, "code") / "lastro-workers.zip"
        archive.write_new(_zip_package(package_dir))
        spark.sparkContext.addPyFile(archive.qualified())
        _prepared_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict | list[dict]]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``func``, which yields dicts of columns or lists of rows."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            if isinstance(result, dict):
                yield pa.RecordBatch.from_pydict(result, schema=arrow_schema)
            else:
                yield pa.RecordBatch.from_pylist(result, schema=arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def batch_rows(
    rows: Iterator[dict], get_size: Callable[[dict], int]
) -> Iterator[list[dict]]:
    """Group rows into batches of about ``BATCH_BYTES``."""
    batch, num_bytes = [], 0
    for row in rows:
        batch.append(row)
        num_bytes += get_size(row)
        if num_bytes >= BATCH_BYTES:
            yield batch
            batch, num_bytes = [], 0
    if batch:
        yield batch


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
