"""Run streams as micro-batches, with checkpoints stored alongside the output tables.

After a restart, Spark replays the unfinished micro-batch. Every job is therefore idempotent: it
either merges by key or labels its commit with the batch ID.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lastro.runtime.scratch import materialize, scratch_scope
from lastro.sources.increments import Increment
from lastro.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A stream and its micro-batch handler. ``config`` overrides Spark settings for this job."""

    name: str
    warehouse: Warehouse
    stream: DataFrame
    apply: Callable[[DataFrame, Increment], None]
    output_mode: str = "append"
    config: Mapping[str, str] = field(default_factory=dict)

    def catch_up(self) -> None:
        """Process all data available since the last checkpoint, then stop."""
        self._start(availableNow=True).awaitTermination()

    def follow(self, every: str = "1 minute") -> StreamingQuery:
        """Process new data at the given trigger interval until the returned query is stopped."""
        return self._start(processingTime=every)

    def _start(self, **trigger) -> StreamingQuery:
        checkpoint = self.warehouse.root / "streams" / self.name
        stream = (
            _with_isolated_session(self.stream, self.config)
            if self.config
            else self.stream
        )
        writer = stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._process
        )
        return writer.trigger(**trigger).start(checkpointLocation=checkpoint.path)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Materialize the micro-batch once, then run the handler in the warehouse's session."""
        with scratch_scope():
            materialized_df = materialize(batch_df, self.warehouse.spark, compact=True)
            self.apply(materialized_df, Increment(self.name, batch_id))


def _with_isolated_session(stream: DataFrame, config: Mapping[str, str]) -> DataFrame:
    """Rebind the stream to a new session so that ``config`` doesn't affect other jobs."""
    shared_spark = stream.sparkSession
    job_spark = shared_spark.newSession()
    view = f"stream_{uuid.uuid4().hex}"
    for name, value in (
        shared_spark.conf.getAll | dict(config)
    ).items() - job_spark.conf.getAll.items():
        job_spark.conf.set(name, value)
    stream.createGlobalTempView(view)
    try:
        return job_spark.readStream.table(
            f"{shared_spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        shared_spark.catalog.dropGlobalTempView(view)
