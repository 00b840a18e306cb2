"""Replay stored feeds through a streaming job to backfill its tables or test a change."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from lastro.functions.sql import key_hash
from lastro.operators.frames import with_columns
from lastro.runtime.concurrency import map_concurrently
from lastro.runtime.files import HadoopPath, ManagedFolder
from lastro.runtime.scratch import COMPACT_OPTIONS, SCRATCH_OPTIONS, scratch_scope
from lastro.sources.drop_folder import DropFolder
from lastro.sources.line_archive import RestoredFiles
from lastro.streaming.jobs import StreamJob

DEFAULT_NUM_DELIVERIES = 3


class TableReplay:
    """Split a table into deliveries and publish them to ``stream`` one at a time.

    Rows are partitioned by a hash of all columns, so deliveries are evenly sized even if the
    original batches were skewed. Rows for a given key, including duplicates, arrive in no
    particular order. Files are stored under ``replay_dir``; if they already exist, the replay
    resumes where the previous one stopped.
    """

    def __init__(self, rows: DataFrame, replay_dir: HadoopPath, num_deliveries: int):
        self._no_rows = rows.limit(0)
        self._waiting = replay_dir / "waiting"
        self._delivered = replay_dir / "delivered"
        if not self._waiting.exists():
            staging_dir = ManagedFolder(replay_dir, "draft")
            deliveries_df = with_columns(
                rows, delivery=f"pmod({key_hash(rows.columns)}, {num_deliveries})"
            )
            writer = deliveries_df.write.options(
                **SCRATCH_OPTIONS, **COMPACT_OPTIONS
            ).partitionBy("delivery")
            writer.parquet(staging_dir.path, mode="append")
            staging_dir.move_to(self._waiting)
        self._delivered.make_folder()
        self.stream = rows.sparkSession.readStream.schema(rows.schema).parquet(
            self._delivered.pattern, recursiveFileLookup=True
        )

    def deliver(self, delivery_index: int) -> None:
        """Publish a delivery to the stream, even if it is empty, so the job always creates its tables."""
        partition_dir = self._waiting / f"delivery={delivery_index}"
        target_dir = self._delivered / str(delivery_index)
        if target_dir.exists():
            return
        if not partition_dir.exists():
            self._no_rows.write.parquet(partition_dir.path)
        partition_dir.move_to(target_dir)


def replay_tables(
    job_factory: Callable[..., StreamJob],
    replay_dir: HadoopPath,
    *tables: DataFrame,
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Replay tables through a job built by ``job_factory``, which receives one stream per table.

    The job stops and resumes between deliveries.
    """
    replays = map_concurrently(
        replay_dir.spark,
        range(len(tables)),
        lambda i: TableReplay(tables[i], replay_dir / str(i), num_deliveries),
    )
    job = job_factory(*(replay.stream for replay in replays))
    for delivery_index in range(num_deliveries):
        for replay in replays:
            replay.deliver(delivery_index)
        job.catch_up()


def replay_files(
    job: StreamJob,
    lines_df: DataFrame,
    folder: DropFolder,
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Restore archived files to the job's input folder in batches, running ``job`` after each batch."""
    with scratch_scope():
        files = RestoredFiles(lines_df)
        for delivery_index in range(num_deliveries):
            files.deliver(folder, files.paths[delivery_index::num_deliveries])
            job.catch_up()
