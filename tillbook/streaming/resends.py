"""Deduplicate order lines that a branch resends."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lag, lit, pmod
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillbook import schemas
from tillbook.functions.times import (
    MICROS_PER_HOUR,
    interval_to_micros,
    interval_since_epoch,
)
from tillbook.operators.sizing import small_tasks_for
from tillbook.sources.lake import SILVER, Lake
from tillbook.sources.versions import AppendTable, arrival_week_shard
from tillbook.streaming.job import PROGRESS, StreamJob

_DEDUP_COLUMNS = [name for name in schemas.ITEMS.columns if name != "received_at"]
# A micro-batch does not expose its input files, so its size is estimated from the row count.
_STORED_BYTES_PER_ROW = 16


class ResendFilter(StreamJob):
    """Drop a row if a duplicate (ignoring `received_at`) arrived at most `memory_hours` before it.

    Every occurrence, kept or dropped, resets the TTL, unlike with `dropDuplicatesWithinWatermark`.
    Time is split into buckets (`span`) of that length, and duplicates are pre-aggregated before the
    shuffle into a first and last arrival per bucket. Only the first arrival can be kept, depending
    on the last arrival in the previous bucket. Each batch resolves this by sorting and persists only
    its two latest buckets as state, so a large backlog never has to fit in memory. Rows must come
    in arrival order: a row older than the latest bucket is dropped and stops the job.
    """

    name = "streamed_unique_items"
    reads = (schemas.ITEMS,)

    def __init__(self, lake: Lake, memory_hours: int = 72):
        super().__init__(lake)
        self.memory_hours = memory_hours
        self.table = AppendTable(lake, SILVER, self.name, arrival_week_shard())
        self._late_batches: set[int] = set()

    def writer(self, items: DataFrame) -> DataStreamWriter:
        return items.writeStream.foreachBatch(self.apply)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        bucket = col("span")
        received_at = col("received_at")
        arrivals = batch.dropna(subset="received_at").select(
            *_DEDUP_COLUMNS,
            self._span(received_at).alias("span"),
            received_at.alias("first"),
            received_at.alias("last"),
            lit(None).cast(schemas.TIMESTAMP).alias("settled"),
        )
        row_count, min_bucket, max_bucket = arrivals.agg(
            count("*"), F.min(bucket), F.max(bucket)
        ).first()
        if batch_id:
            state = self.remembered(batch_id - 1).withColumn("settled", col("first"))
            state_count, current_bucket = state.agg(count("*"), F.max(bucket)).first()
            if state_count:
                if row_count and min_bucket < current_bucket:
                    self._late_batches.add(batch_id)
                arrivals = arrivals.filter(bucket >= current_bucket).unionByName(state)
                row_count = row_count + state_count
                max_bucket = max(max_bucket or current_bucket, current_bucket)

        with small_tasks_for(batch.sparkSession, row_count * _STORED_BYTES_PER_ROW):
            self.table.append(batch_id, self._newly_kept(_aggregate_by_span(arrivals)))
            next_state = _aggregate_by_span(
                arrivals.filter(bucket >= lit(max_bucket) - 1)
            ).drop("settled")
            self.lake.overwrite(next_state, PROGRESS, self._slot(batch_id))

    def remembered(self, batch_id: int) -> DataFrame:
        """Read the deduplication state: each recent row's first and last arrival per bucket.

        `batch_id` must be one of the last two batches.
        """
        return self.lake.read(PROGRESS, self._slot(batch_id))

    def read(self) -> DataFrame:
        return self.table.read()

    def _ignored_rows(self, progress: StreamingQueryProgress) -> bool:
        has_late_rows = progress.batchId in self._late_batches
        self._late_batches.discard(progress.batchId)
        return has_late_rows

    def _newly_kept(self, buckets: DataFrame) -> DataFrame:
        """Return the first arrivals that have no duplicate in the preceding `memory_hours`.

        Arrivals already processed by an earlier batch (`settled`) are excluded.
        """
        previous_arrival = lag("last").over(
            Window.partitionBy(*_DEDUP_COLUMNS).orderBy("span")
        )
        gap = col("first") - col("previous")
        return (
            buckets.withColumn("previous", previous_arrival)
            .filter(
                col("previous").isNull() | (gap > timedelta(hours=self.memory_hours))
            )
            .filter(~col("first").eqNullSafe(col("settled")))
            .select(*_DEDUP_COLUMNS, col("first").alias("received_at"))
        )

    def _span(self, timestamp: Column) -> Column:
        epoch_micros = interval_to_micros(interval_since_epoch(timestamp))
        bucket_micros = lit(self.memory_hours * MICROS_PER_HOUR)
        return call_function(
            "div", epoch_micros - pmod(epoch_micros, bucket_micros), bucket_micros
        )

    def _slot(self, batch_id: int) -> str:
        """Return the state location for a batch.

        Two locations alternate so that a retried batch can still read the previous batch's state.
        """
        return f"{self.name}_recent/slot-{batch_id % 2}"


def _aggregate_by_span(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy(*_DEDUP_COLUMNS, "span").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min("settled").alias("settled"),
    )
