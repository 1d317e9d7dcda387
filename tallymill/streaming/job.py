"""Base class for streaming jobs, with a root directory, checkpoint and idempotent batch handler."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.sources.loads import LoadLog
from tallymill.sources.scratch import Scratch, releasing_tables

# Compaction interval in micro-batches. Dates with at least half this many fragments are compacted.
COMPACT_EVERY = 32


class StreamJob(ABC):
    """A streaming job whose tables and checkpoint live under `root` and are only valid together.

    On restart, Spark replays the uncommitted micro-batch with the same ID and rows. `absorb` must
    be idempotent so that each row is counted exactly once.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.logs: list[LoadLog] = []

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose output is passed to `absorb`."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result from the stored tables."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every `interval`, or with `availableNow` if none is given."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id % COMPACT_EVERY == 0:
                for log in self.logs:
                    log.compact(min_pieces=COMPACT_EVERY // 2, before=batch_id)
            with releasing_tables(self.spark, "batch") as scratch:
                self.absorb(batch_df, batch_id, scratch)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()
