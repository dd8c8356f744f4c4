"""Streaming alerts on order headers. A header dropped by the watermark stops the job.

Neither job filters its input before the watermark. Every header advances event time, including
those not counted toward any branch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    lit,
    timestamp_micros,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillbook import schemas
from tillbook.functions.orders import CANCELLED, COMPLETED, has_status
from tillbook.functions.times import (
    MICROS_PER_HOUR,
    to_event_time,
    from_epoch_micros,
    interval_to_micros,
    interval_since_epoch,
)
from tillbook.sources.inbox import read_inbox
from tillbook.sources.lake import GOLD, Lake
from tillbook.streaming.job import PROGRESS, StreamJob

_END_OF_TIME = "9999-01-01"
_MICROS_PER_MILLI = 1_000


class CancellationAlerts(StreamJob):
    """Alert on each window in which a branch has a high cancellation rate.

    Only completed and cancelled orders are counted. Sliding windows last `window_days` and start
    every midnight. A window is evaluated, and its alert written, once event time is `lateness`
    past its end.
    """

    name = "cancellation_alerts"
    reads = (schemas.ORDERS,)

    def __init__(
        self,
        lake: Lake,
        window_days: int = 3,
        min_orders: int = 5,
        min_percent: int = 40,
        lateness: str = "1 hour",
    ):
        super().__init__(lake)
        self.window_days = window_days
        self.min_orders = min_orders
        self.min_percent = min_percent
        self.lateness = lateness
        self._end_marks = lake.path(PROGRESS, f"{self.name}_end")

    def writer(self, orders: DataFrame) -> DataStreamWriter:
        self.lake.storage.make_folder(self._end_marks)
        sentinels = read_inbox(self.lake.spark, self._end_marks, schemas.ORDERS)
        is_eligible = col("branch_id").isNotNull() & has_status(COMPLETED, CANCELLED)
        window_start = date_from_unix_date(
            (unix_seconds("window.start") / 86_400).cast("int")
        )
        alerts = (
            orders.unionByName(sentinels)
            .withColumn("at", to_event_time(col("received_at")))
            .withWatermark("at", self.lateness)
            .groupBy("branch_id", window("at", f"{self.window_days} days", "1 day"))
            .agg(
                count_if(is_eligible).alias("orders"),
                count_if(is_eligible & has_status(CANCELLED)).alias("cancelled"),
            )
            .where(col("orders") >= self.min_orders)
            .where(col("cancelled") * 100 >= col("orders") * self.min_percent)
            .select(
                "branch_id", window_start.alias("window_start"), "orders", "cancelled"
            )
        )
        return self._append_to(alerts, GOLD)

    def finish(self, orders: DataFrame) -> None:
        """End the stream permanently: process the remaining input, then flush all open windows."""
        self.catch_up(orders)
        sentinel = self.lake.spark.range(1, numPartitions=1).select(
            lit(_END_OF_TIME).cast(schemas.TIMESTAMP).alias("received_at")
        )
        sentinel.write.mode("append").parquet(self._end_marks)
        self.catch_up(orders)

    def read(self) -> DataFrame:
        return self.lake.read(GOLD, self.name)


class SilenceAlerts(StreamJob):
    """Alert when a branch sends nothing for more than `silence_hours`, and when it resumes.

    The state is one last-seen timestamp per branch. Its timeout raises the alert as soon as other
    branches' headers advance the watermark far enough. Timeouts have millisecond precision, so they
    are set up to 1 ms early, and the exact event time is also logged to resolve borderline cases.
    """

    name = "silence_alerts"
    reads = (schemas.ORDERS,)

    def __init__(self, lake: Lake, silence_hours: int = 72):
        super().__init__(lake)
        self.silence_micros = silence_hours * MICROS_PER_HOUR

    def writer(self, orders: DataFrame) -> DataStreamWriter:
        arrivals = orders.select(
            "branch_id",
            interval_to_micros(interval_since_epoch(col("received_at"))).alias("sign"),
        )
        events = (
            arrivals.mapInArrow(
                _downsample_events(self.silence_micros), arrivals.schema
            )
            .withColumn("at", timestamp_micros("sign"))
            # Rows at the watermark count as late, and rows with the same timestamp may span batches.
            .withWatermark("at", "1 millisecond")
            .groupBy("branch_id")
            .applyInPandasWithState(
                _track_silence(self.silence_micros),
                outputStructType="branch_id long, last_seen long, resumed_at long",
                stateStructType="last_seen long",
                outputMode="append",
                timeoutConf=GroupStateTimeout.EventTimeTimeout,
            )
        )
        timestamp_cols = {
            name: from_epoch_micros(col(name)) for name in ("last_seen", "resumed_at")
        }
        return self._append_to(events.withColumns(timestamp_cols), GOLD)

    def events(self) -> DataFrame:
        """Return the raw event log: a row when an alert is raised and one when the branch resumes.

        Rows with a null `branch_id` record the latest arrival time so far in `last_seen`.
        """
        return self.lake.read(GOLD, self.name)

    def read(self) -> DataFrame:
        """Return one row per inactivity period. `resumed_at` is null while it is ongoing."""
        events = self.events()
        has_branch = col("branch_id").isNotNull()
        max_event_time = events.where(~has_branch).agg(F.max("last_seen")).scalar()
        gap_micros = interval_to_micros(
            coalesce("resumed_at", max_event_time) - col("last_seen")
        )
        events_by_gap = events.where(has_branch).groupBy("branch_id", "last_seen")
        gaps = events_by_gap.agg(F.max("resumed_at").alias("resumed_at"))
        return gaps.where(gap_micros > self.silence_micros)


def _downsample_events(
    bucket_micros: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a `mapInArrow` function that keeps each branch's first and last event per time bucket.

    A reportable gap is longer than a bucket, so it cannot fall between those two events. Running
    before the shuffle limits the rows that reach a branch's stateful task, whatever its volume. The
    maximum timestamp is also emitted with a null `branch_id` to track global event time.
    """

    def downsample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrivals = pa.table(batch).append_column(
                "span", pc.divide(batch["sign"], bucket_micros)
            )
            buckets = arrivals.group_by(["branch_id", "span"])
            bounds = buckets.aggregate([("sign", "min"), ("sign", "max")])
            for bound_col in ("sign_min", "sign_max"):
                boundary_events = bounds.select(["branch_id", bound_col])
                yield from boundary_events.rename_columns(
                    batch.schema.names
                ).to_batches()
            max_time_arrays = [
                pa.nulls(1, pa.int64()),
                pa.repeat(pc.max(batch["sign"]), 1),
            ]
            yield pa.record_batch(max_time_arrays, batch.schema.names)

    return downsample


def _track_silence(threshold_micros: int) -> Callable[..., Iterator[pd.DataFrame]]:
    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        def build_alerts(last_seen, resumed_at) -> pd.DataFrame:
            branch_ids = [key[0]] * len(last_seen)
            columns = {
                "branch_id": branch_ids,
                "last_seen": last_seen,
                "resumed_at": resumed_at,
            }
            return pd.DataFrame(
                {name: pd.array(v, dtype="Int64") for name, v in columns.items()}
            )

        if state.hasTimedOut:
            # Keep the state so that an event can be emitted when the branch resumes.
            yield build_alerts(list(state.get), [None])
            return

        timestamps = np.array(state.getOption or (), dtype="int64")
        for batch in batches:
            timestamps = np.union1d(timestamps, batch["sign"])
        if pd.isna(key[0]):
            yield build_alerts(timestamps[-1:], [None])
            return
        gap_indices = np.flatnonzero(
            np.diff(timestamps) > threshold_micros - _MICROS_PER_MILLI
        )
        yield build_alerts(timestamps[gap_indices], timestamps[gap_indices + 1])

        last_seen = int(timestamps[-1])
        state.update((last_seen,))
        # The watermark lags by 1 ms and must exceed the timeout for it to fire.
        timeout_ms = (last_seen + threshold_micros) // _MICROS_PER_MILLI - 2
        state.setTimeoutTimestamp(max(timeout_ms, state.getCurrentWatermarkMs() + 1))

    return update_state
