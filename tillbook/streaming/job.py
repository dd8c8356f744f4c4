"""Base class and shared definitions for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillbook.job_log import logged
from tillbook.schemas import TableSchema
from tillbook.sources.lake import Lake

PROGRESS = "progress"

_POLL_SECONDS = 5


class LateRowsError(RuntimeError):
    """Raised when a job drops rows that arrived behind its watermark."""


class StreamJob(ABC):
    """A streaming job that stores its output, checkpoint and state in the lake under its `name`.

    A job restarted on the same lake resumes from its checkpoint, and applies each input row to the
    output exactly once.
    """

    name: str
    # Schemas of the input streams, in argument order.
    reads: tuple[TableSchema, ...]

    def __init__(self, lake: Lake):
        self.lake = lake

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's query and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    def catch_up(self, *streams: DataFrame) -> StreamingQuery:
        """Process all available input, then stop. Suited to a nightly schedule."""
        with logged(self.name):
            return self.wait_for(
                self._resumable(streams).trigger(availableNow=True).start()
            )

    def follow(self, *streams: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Run the query in the background until it is stopped. See `wait_for`."""
        return self._resumable(streams).trigger(processingTime=every).start()

    def wait_for(self, query: StreamingQuery) -> StreamingQuery:
        """Wait for the query to terminate. Stop it and raise `LateRowsError` if it drops late rows.

        Dropped rows remain in the source files and are included when the job's table is rebuilt.
        """
        while True:
            terminated = query.awaitTermination(_POLL_SECONDS)
            for progress in query.recentProgress:
                if self._ignored_rows(progress):
                    query.stop()
                    raise LateRowsError(
                        f"{self.name} ignored late rows in batch {progress.batchId}"
                    )
            if terminated:
                return query

    def _ignored_rows(self, progress: StreamingQueryProgress) -> bool:
        return any(state.numRowsDroppedByWatermark for state in progress.stateOperators)

    def _resumable(self, streams: Sequence[DataFrame]) -> DataStreamWriter:
        checkpoint_path = self.lake.path(PROGRESS, self.name)
        return self.writer(*streams).option("checkpointLocation", checkpoint_path)

    def _append_to(self, df: DataFrame, layer: str) -> DataStreamWriter:
        """Build a writer for Spark's file sink, whose metadata log hides uncommitted files."""
        self.lake.ensure_writable(layer, [self.name])
        self.lake.declare(df.schema, layer, self.name)
        return df.writeStream.format("parquet").option(
            "path", self.lake.path(layer, self.name)
        )
