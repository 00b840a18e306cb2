"""Materialize intermediate results in the cluster's shared checkpoint folder.

Results reused by several jobs are written as Parquet. Unlike cached blocks, the files survive
executor loss, support column pruning and give the planner accurate size statistics.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lastro.runtime.files import HadoopPath, ManagedFolder

# Hex hashes make up most of a stored row. Zstandard compresses them by half; Snappy can't.
COMPACT_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

# Scratch files are short-lived. Disabling dictionary encoding makes writes a third faster and
# gives the planner a more accurate estimate of the broadcast size.
SCRATCH_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def create_application_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Create a folder that is deleted when the application exits."""
    folder = ManagedFolder(_get_checkpoint_folder(spark), f"lastro-{purpose}")
    folder.remove_at_exit()
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Create a folder that is deleted when the enclosing ``scratch_scope`` or application exits."""
    folder = create_application_folder(spark, purpose)
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


def materialize(
    df: DataFrame, spark: SparkSession | None = None, compact: bool = False
) -> DataFrame:
    """Eagerly compute ``df`` and return it with truncated lineage, in ``spark`` or its own session.

    Use ``compact`` only for wide rows: it can make a key table look small enough to broadcast.
    """
    return _write_and_reload(
        df, create_scratch_folder(spark or df.sparkSession, "rows"), compact
    )


class IterationCheckpointer:
    """Checkpoints each iteration of a loop, retaining only the latest ``keep`` checkpoints."""

    def __init__(self, keep: int = 1):
        self._keep = keep
        self._folders: list[ManagedFolder] = []

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint the next iteration. Evicted checkpoints can no longer be read."""
        self._folders.append(create_scratch_folder(df.sparkSession, "iteration"))
        checkpointed_df = _write_and_reload(df, self._folders[-1])
        if len(self._folders) > self._keep:
            self._folders.pop(0).remove()
        return checkpointed_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the ``with`` block on exit."""
    tracked_folders: list[ManagedFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def _write_and_reload(
    df: DataFrame, folder: HadoopPath, compact: bool = False
) -> DataFrame:
    options = SCRATCH_OPTIONS | (COMPACT_OPTIONS if compact else {})
    df.write.options(**options).parquet(folder.path, mode="append")
    return folder.spark.read.schema(df.schema).parquet(folder.pattern)


def _get_checkpoint_folder(spark: SparkSession) -> HadoopPath:
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lastro-"))
        path = sc.getCheckpointDir()
    return HadoopPath(spark, path)
