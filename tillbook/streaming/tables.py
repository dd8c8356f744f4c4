"""Streaming jobs that merge each micro-batch into a persisted table.

These jobs accept arbitrarily late data, so a watermark cannot bound their state. Instead they are
stateless: each batch is aggregated independently and merged into a persisted table under its batch
ID, which makes replays idempotent.
"""

from __future__ import annotations

import hashlib
import uuid
from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tillbook import schemas
from tillbook.functions.money import round_to_cents, money_sum_or_zero
from tillbook.functions.orders import COMPLETED
from tillbook.operators.latest import get_latest_records
from tillbook.plans.incremental import read_matching_order_rows
from tillbook.sales import marts
from tillbook.sales.consolidate import with_geography
from tillbook.sales.orders import ORDER_KEY, filter_by_status
from tillbook.sources.lake import GOLD, SILVER, Lake
from tillbook.sources.scratch import scratch_scope
from tillbook.sources.tables import SalesTables
from tillbook.sources.versions import (
    ORDERS_PER_SHARD,
    AppendTable,
    MergeTable,
    order_number_sharding,
    month_shard,
)
from tillbook.streaming.job import StreamJob

_FIRST_COMPACTION = 16


class MergeJob(StreamJob):
    """Base class for incremental aggregations that are independent of row order and batching."""

    def __init__(self, lake: Lake, layer: str, shard: str | None = None):
        super().__init__(lake)
        self.table = MergeTable(lake, layer, self.name, shard)

    @abstractmethod
    def summarise(self, batch_df: DataFrame) -> DataFrame:
        """Compute the partial aggregates for a single batch."""

    @abstractmethod
    def combine(self, summaries_df: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Cache the summary: the merge reads it to find affected shards, then to rewrite them.
            summary_df = self.summarise(batch_df).persist()
            try:
                self.table.merge(
                    batch_id,
                    summary_df,
                    lambda stored_df, new_df: self.combine(
                        stored_df.unionByName(new_df)
                    ),
                )
            finally:
                summary_df.unpersist()

    def read(self) -> DataFrame:
        return self.table.read()


class OrderUpsert(StreamJob):
    """Upsert order headers, tracking each order's latest status, total and `versions` count.

    Late headers can update orders of any age, so rewriting the affected shards would approach a
    full table rewrite. The job uses merge-on-read instead: each batch appends only its own orders.
    The table is compacted to one row per order each time the batch count doubles.
    """

    name = "streamed_current_orders"
    reads = (schemas.ORDERS,)

    def __init__(self, lake: Lake, orders_per_shard: int = ORDERS_PER_SHARD):
        super().__init__(lake)
        self.table = AppendTable(
            lake, SILVER, self.name, **order_number_sharding(orders_per_shard)
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        headers_df = batch_df.dropna(subset=list(ORDER_KEY)).withColumn(
            "versions", lit(1)
        )
        latest_df = self._latest(headers_df)
        should_compact = batch_id >= _FIRST_COMPACTION and batch_id.bit_count() == 1
        if should_compact:
            latest_df = self._latest(
                self.table.read(as_of=batch_id - 1).unionByName(latest_df)
            )
        self.table.append(batch_id, latest_df, compacts=should_compact)

    def read(self) -> DataFrame:
        return self._latest(self.table.read())

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        tie_break_cols = ["status", "order_date", "order_total"]
        version_count = F.sum("versions").alias("versions")
        value_cols = ["status", "order_total", "order_date", "received_at", "versions"]
        latest_df = get_latest_records(df, ORDER_KEY, tie_break_cols, version_count)
        return latest_df.select("branch_id", "order_id", *value_cols)


class DailySales(MergeJob):
    """Aggregate completed orders and revenue by branch and day, totalling late arrivals separately.

    Lateness depends only on a row's `order_date` and `received_at`, so a bad date cannot affect
    other rows.
    """

    name = "streamed_daily_sales"
    reads = (schemas.ORDERS,)

    def __init__(self, lake: Lake, late_after_days: int = 7):
        super().__init__(lake, GOLD, month_shard("order_date"))
        self.late_after_days = late_after_days

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        is_late = (
            datediff(col("received_at").cast("date"), "order_date")
            > self.late_after_days
        )
        completed_df = filter_by_status(batch_df, COMPLETED).dropna(
            subset=["branch_id", "order_date"]
        )
        return self.combine(
            completed_df.withColumns(
                {
                    "orders": (~is_late).cast("int"),
                    "revenue": when(~is_late, col("order_total")),
                    "late_orders": is_late.cast("int"),
                    "late_revenue": when(is_late, col("order_total")),
                }
            )
        )

    def combine(self, summaries_df: DataFrame) -> DataFrame:
        return summaries_df.groupBy("branch_id", "order_date").agg(
            F.sum("orders").alias("orders"),
            money_sum_or_zero("revenue").alias("revenue"),
            F.sum("late_orders").alias("late_orders"),
            money_sum_or_zero("late_revenue").alias("late_revenue"),
        )


class ProductMart(MergeJob):
    """Build the product mart from streaming line items and static order headers and dimensions.

    A line item only needs the count of headers it joins to. These counts are stored as weights per
    `order_id` and recomputed only if the static tables' input files have changed at startup. Each
    batch reads only the shards that cover its order IDs.
    """

    name = "streamed_sales_by_product"
    reads = (schemas.ITEMS,)

    def __init__(
        self,
        lake: Lake,
        static_tables: SalesTables,
        orders_per_shard: int = ORDERS_PER_SHARD,
    ):
        super().__init__(lake, GOLD)
        self.stored = static_tables
        source_dfs = [
            static_tables.orders,
            *static_tables.dimensions.by_name().values(),
        ]
        files = sorted(
            file for df in source_dfs for file in df.inputFiles() or [uuid.uuid4().hex]
        )
        fingerprint = hashlib.sha256("\n".join(files).encode()).hexdigest()[:16]
        sharding = order_number_sharding(orders_per_shard)
        self.weights = AppendTable(
            lake, SILVER, f"header_weights/{fingerprint}", **sharding
        )

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        if not self.weights.has(0):
            headers_df = with_geography(self.stored.orders, self.stored.dimensions)
            self.weights.append(
                0, headers_df.dropna(subset="order_id").groupBy("order_id").count()
            )
        line_totals_df = batch_df.groupBy("order_id", "product_id").agg(
            count("*").alias("sales"),
            F.sum("quantity").alias("units_sold"),
            F.sum(round_to_cents("item_value")).alias("revenue"),
        )
        # Filtering by order ID is only worthwhile if the shards have more rows than the batch.
        weights_df = self.weights.read_around(batch_df.dropna(subset="order_id"))
        if weights_df.count() > batch_df.count():
            weights_df = read_matching_order_rows(self.weights, None, batch_df)
        weighted_df = line_totals_df.join(weights_df, "order_id").withColumns(
            {
                name: col(name) * col("count")
                for name in ("sales", "units_sold", "revenue")
            }
        )
        product_totals_df = marts.add_up(weighted_df, ["product_id"])
        return marts.named_product_totals(product_totals_df, self.stored.dimensions)

    def combine(self, summaries_df: DataFrame) -> DataFrame:
        return marts.add_up(summaries_df, marts.PRODUCT_KEYS)

    def read(self) -> DataFrame:
        return super().read().withColumnRenamed("sales", "line_count")
