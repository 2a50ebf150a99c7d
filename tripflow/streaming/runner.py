"""Trigger configuration, batch size limits and startup helpers for streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripflow.sources.topics import StreamSource


@dataclass(frozen=True)
class Schedule:
    """Trigger and rate limit for a streaming query.

    ``every`` is a processing-time interval, such as "1 minute"; if unset, the available-now trigger
    is used. ``max_intake`` caps the files or offsets per batch, leaving the rest for later batches.
    """

    every: str | None = None
    max_intake: int | None = None

    def start(self, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
        """Start the query, resuming from ``checkpoint`` if it has run before."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
        )


AVAILABLE_NOW = Schedule()
EVERY_MINUTE = Schedule(every="1 minute")


def start_foreach_batch(
    source: StreamSource,
    process_batch: Callable[[DataFrame], None],
    checkpoint: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch of ``source``.

    A failed batch is retried after a restart, so ``process_batch`` must be idempotent.
    """
    writer = source.stream(schedule.max_intake).writeStream
    return schedule.start(
        writer.foreachBatch(lambda batch_df, _: process_batch(batch_df)), checkpoint
    )
