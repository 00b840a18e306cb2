"""Store line hashes from earlier batches as sorted runs, compacted level by level.

A run is a bucketed, sorted Parquet table. Each batch adds a level-0 run, and ``fanout`` runs at one
level are compacted into a single run at the next. Each batch is therefore joined against a
logarithmic number of runs, using sort-merge joins that shuffle only the batch.

Batches are numbered from 0, and each run's folder is named after the batch range it covers. The
active runs are derived from the batch number, so there is no other state to keep consistent.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.sql import literal
from lastro.runtime.files import HadoopPath, ManagedFolder
from lastro.runtime.session import get_shuffle_partitions

HASH_COLUMNS = ["hash_high", "hash_low"]
RUN_SCHEMA = "hash_high bigint, hash_low bigint, owner bigint"

# Lets a sort-merge join use each bucket's existing order instead of sorting it again.
_SORTED_BUCKETS_SETTING = "spark.sql.legacy.bucketedTableScan.outputOrdering"


class LineRunStore:
    """Manage the sorted runs in ``folder``. Concurrent writers are not supported.

    ``buckets`` is fixed when the folder is first used and defaults to the shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self.spark = spark
        self.folder = HadoopPath(spark, folder)
        self.fanout = fanout
        buckets_file = self.folder / "_buckets"
        if not buckets_file.exists():
            buckets_file.write_new(str(buckets or get_shuffle_partitions(spark)))
        self.buckets = int(buckets_file.read_text())
        if spark.conf.get(_SORTED_BUCKETS_SETTING, None) is None:
            spark.conf.set(_SORTED_BUCKETS_SETTING, "true")

    def add(self, batch_id: int, lines: DataFrame) -> DataFrame:
        """Store and return the hashes not seen in earlier batches, each with its minimum ``owner``.

        Idempotent: adding a batch again returns the stored result, so a failed job can be rerun.
        """
        run = self._run(batch_id, 1)
        if not run.exists():
            with self.unseen(batch_id, lines) as new_hashes:
                self._write(new_hashes, run)
        return self._read(run)

    @contextmanager
    def unseen(self, batch_id: int, lines: DataFrame) -> Iterator[DataFrame]:
        """Yield the rows ``add`` would store. The DataFrame is valid only inside the context."""
        new_hashes = lines.groupBy(*HASH_COLUMNS).agg(F.min("owner").alias("owner"))
        new_hashes = new_hashes.repartition(self.buckets, *HASH_COLUMNS)
        with ExitStack() as stack:
            for run in self.runs_before(batch_id):
                seen_hashes = self.spark.table(stack.enter_context(self._table(run)))
                new_hashes = new_hashes.join(
                    seen_hashes.hint("merge"), HASH_COLUMNS, "left_anti"
                )
            yield new_hashes

    def runs_before(self, batch_id: int) -> list[HadoopPath]:
        """Return the runs that cover all earlier batches, compacting them as needed.

        Superseded runs are needed only to rerun earlier batches and may be archived.
        """
        runs, first_batch = [], 0
        while first_batch < batch_id:
            num_batches = 1
            while first_batch + num_batches * self.fanout <= batch_id:
                num_batches *= self.fanout
            runs.append(self._compacted(first_batch, num_batches))
            first_batch += num_batches
        return runs

    def _compacted(self, first_batch: int, num_batches: int) -> HadoopPath:
        run = self._run(first_batch, num_batches)
        if not run.exists():
            if num_batches == 1:
                raise ValueError(f"batch {first_batch} has not been added")
            step = num_batches // self.fanout
            child_runs = [
                self._compacted(start, step)
                for start in range(first_batch, first_batch + num_batches, step)
            ]
            self._write(
                self._read(*child_runs).repartition(self.buckets, *HASH_COLUMNS), run
            )
        return run

    def _run(self, first_batch: int, num_batches: int) -> HadoopPath:
        return (
            self.folder
            / f"batches-{first_batch:08d}-{first_batch + num_batches - 1:08d}"
        )

    def _read(self, *runs: HadoopPath) -> DataFrame:
        return self.spark.read.schema(RUN_SCHEMA).parquet(
            *(run.pattern for run in runs)
        )

    def _write(self, hashes: DataFrame, run: HadoopPath) -> None:
        staging_dir = ManagedFolder(self.folder, "draft")
        with self._table(staging_dir) as table_name:
            hashes.write.insertInto(table_name)
        staging_dir.move_to(run)

    @contextmanager
    def _table(self, run: HadoopPath) -> Iterator[str]:
        """Temporarily register a run as an external table and yield the table name.

        Spark supports bucketing only for catalog tables. Dropping the table keeps its files.
        """
        table_name = f"line_run_{uuid.uuid4().hex}"
        bucket_key = ", ".join(HASH_COLUMNS)
        self.spark.sql(f"""CREATE TABLE {table_name} ({RUN_SCHEMA}) USING parquet
            OPTIONS ('parquet.enable.dictionary' 'false')
            CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {self.buckets} BUCKETS
            LOCATION {literal(run.qualified())}""")
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
