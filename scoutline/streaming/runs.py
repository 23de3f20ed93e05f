"""Trigger and checkpoint configuration for starting streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scoutline.sources.scratch import job_scratch

BatchHandler = Callable[[DataFrame], None]
MaintenanceCallback = Callable[[], None] | None


@dataclass(frozen=True)
class StreamRun:
    """A streaming job's checkpoint location and optional trigger interval, such as ``5 minutes``.

    Without an interval, the job processes all available data and stops, which suits scheduled
    runs. In either mode, restarting with the same checkpoint resumes where the job left off.
    Jobs that append to a table compact its small files every ``upkeep_every`` micro-batches.
    """

    checkpoint: str
    interval: str | None = None
    upkeep_every: int = 100

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query with this checkpoint and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self,
        df: DataFrame,
        handler: BatchHandler,
        maintenance_fn: MaintenanceCallback = None,
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler`` on each micro-batch. The last batch may be replayed after a failure."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with job_scratch(batch_df.sparkSession):
                handler(batch_df)
            if maintenance_fn and (batch_id + 1) % self.upkeep_every == 0:
                maintenance_fn()

        return self.start(df.writeStream.outputMode(mode).foreachBatch(process_batch))

    def for_each_change(
        self,
        aggregated_df: DataFrame,
        handler: BatchHandler,
        maintenance_fn: MaintenanceCallback = None,
    ) -> StreamingQuery:
        """Run ``for_each_batch`` in update mode, passing the changed aggregate rows to ``handler``.

        The rows are cached while it runs, since every action would otherwise update the state again.
        """

        def process_cached_batch(batch_df: DataFrame) -> None:
            batch_df.persist()
            try:
                handler(batch_df)
            finally:
                batch_df.unpersist()

        return self.for_each_batch(
            aggregated_df, process_cached_batch, maintenance_fn, "update"
        )
