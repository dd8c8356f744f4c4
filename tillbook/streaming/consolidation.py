"""Join the order header and order line streams, regardless of which side arrives first.

Spark's built-in stream-stream join pins each key to one state partition, so it cannot redistribute
a key that becomes hot. This job buffers rows in a table instead. Each micro-batch looks up the
buffered rows for its order IDs and joins on order ID and time, detecting hot keys per batch.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import DataStreamWriter

from tillbook import schemas
from tillbook.operators.sizing import small_tasks
from tillbook.operators.temporal import band_join
from tillbook.sales.consolidate import select_wide_columns, with_geography, with_product
from tillbook.sources.lake import QUARANTINE, SILVER, Lake
from tillbook.sources.scratch import materialize, scratch_scope
from tillbook.sources.tables import Dimensions, union_with_label
from tillbook.sources.versions import AppendTable
from tillbook.streaming.job import StreamJob
from tillbook.streaming.waiting import Times, StreamJoinBuffer, arrived_before


class ConsolidationJob(StreamJob):
    """Append a wide-table row for each header and line arriving within `wait_hours` of each other.

    A buffered row expires once the other stream advances past its join window. Each stream may be
    out of order by up to `lateness`; later rows may have missed their matches and are written to
    the quarantine table `late`.
    """

    name = "streamed_consolidated_sales"
    reads = schemas.FACTS

    def __init__(
        self,
        lake: Lake,
        dimensions: Dimensions,
        wait_hours: int = 72,
        lateness: timedelta = timedelta(hours=1),
    ):
        super().__init__(lake)
        self.dimensions = dimensions
        self.wait = timedelta(hours=wait_hours)
        self.lateness = lateness
        self.table = AppendTable(lake, SILVER, self.name)
        self.late = AppendTable(lake, QUARANTINE, f"{self.name}_late")
        self._room = StreamJoinBuffer(
            lake, f"{self.name}_waiting", "order_id", self.wait + lateness
        )

    def writer(self, orders: DataFrame, items: DataFrame) -> DataStreamWriter:
        combined = union_with_label(
            "source", {schemas.ORDERS.name: orders, schemas.ITEMS.name: items}
        )
        return combined.writeStream.foreachBatch(self.apply)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch = materialize(batch.dropna(subset="order_id"))
            max_event_times = self._room.clocks(batch_id - 1)
            watermarks = {
                source: max_time - self.lateness
                for source, max_time in max_event_times.items()
            }
            is_late = coalesce(arrived_before(watermarks), lit(False))
            self.late.append(batch_id, batch.filter(is_late))

            new_rows = batch.filter(~is_late)
            if not self.table.has(batch_id):
                with small_tasks(batch):
                    self.table.append(batch_id, self._new_sales(new_rows, batch_id))
            self._room.admit(batch_id, new_rows)

    def waiting(self, batch_id: int) -> DataFrame:
        """Return the rows buffered after `batch_id`, which must be one of the last two batches."""
        return self._room.read(batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    def _new_sales(self, new_rows: DataFrame, batch_id: int) -> DataFrame:
        """Join new headers to both new and buffered lines, and buffered headers to new lines."""
        if not batch_id:
            return self._sales(new_rows, new_rows)
        candidates = self._within_reach(new_rows, self._room.clocks(batch_id - 1))
        buffered = self._room.keyed_like(candidates, batch_id - 1)
        return self._sales(new_rows, buffered.unionByName(new_rows)).unionByName(
            self._sales(buffered, candidates)
        )

    def _within_reach(self, new_rows: DataFrame, max_event_times: Times) -> DataFrame:
        """Filter to the new rows that could fall within a buffered row's join window.

        Buffered rows are never later than their stream's maximum event time.
        """
        upper_bounds = {
            source: lit(str(max_time)).cast(schemas.TIMESTAMP) + self.wait
            for source, max_time in max_event_times.items()
        }
        conditions = (
            (col("source") != other_source) & (col("received_at") <= upper_bound)
            for other_source, upper_bound in upper_bounds.items()
        )
        return new_rows.filter(reduce(or_, conditions, lit(False)))

    def _sales(self, header_source: DataFrame, line_source: DataFrame) -> DataFrame:
        def select_source(
            df: DataFrame, schema: schemas.TableSchema, time_col: str
        ) -> DataFrame:
            source_rows = df.filter(col("source") == schema.name).select(schema.columns)
            return source_rows.withColumnRenamed("received_at", time_col)

        headers = select_source(header_source, schemas.ORDERS, "header_at")
        lines = select_source(line_source, schemas.ITEMS, "line_at")
        enriched = with_geography(headers, self.dimensions), with_product(
            lines, self.dimensions
        )
        time_cols = ("header_at", "line_at")
        return select_wide_columns(
            band_join(*enriched, ["order_id"], time_cols, self.wait, (headers, lines))
        )
