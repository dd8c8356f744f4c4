"""The end-to-end nightly job: ingest branch files, append to silver and update the gold marts.

A new header can complete, change or cancel an order of any age, which also determines whether the
lines with that order number are counted. Each run therefore computes what the order numbers in its
files contribute before and after the run, and applies the delta to the marts. No other history is
shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from tillbook import schemas
from tillbook.functions.money import round_to_cents, money_sum_or_zero
from tillbook.functions.orders import COMPLETED
from tillbook.job_log import logged
from tillbook.operators.sizing import small_tasks
from tillbook.operators.skew import lookup_join
from tillbook.plans.incremental import read_matching_order_rows
from tillbook.sales.orders import (
    get_current_orders,
    log_status_counts,
    status_counts,
    filter_by_status,
)
from tillbook.sources import drops
from tillbook.sources.lake import GOLD, QUARANTINE, SILVER, Lake
from tillbook.sources.scratch import materialize, scratch_scope
from tillbook.sources.tables import union_with_label
from tillbook.sources.versions import (
    ORDERS_PER_SHARD,
    AppendTable,
    MergeTable,
    order_number_sharding,
)
from tillbook.threads import run_concurrently

MART_KEYS = {"branch_month": ("branch_id", "order_month"), "product": ("product_id",)}

_ORDER_COLUMNS = ("order_id", "branch_id", "order_date", "order_total")
_ITEM_COLUMNS = ("order_id", "line_no", "product_id", "quantity", "item_value")


class NightlyFilePipeline:
    """Loads silver headers and lines, a quarantine table and two gold marts, one version per run.

    The marts count each order once if its latest version is completed, and count each distinct line
    with a completed order's number once.
    """

    def __init__(self, lake: Lake, orders_per_shard: int = ORDERS_PER_SHARD):
        self._spark = lake.spark
        sharding = order_number_sharding(orders_per_shard)
        self.orders = AppendTable(lake, SILVER, "received_orders", **sharding)
        self.items = AppendTable(lake, SILVER, "received_items", **sharding)
        self.unnumbered = {
            kind: AppendTable(lake, SILVER, f"unnumbered_{kind}s")
            for kind in drops.SCHEMAS_BY_KIND
        }
        self.rejections = AppendTable(lake, QUARANTINE, "nightly_rejections")
        self.marts = {
            name: MergeTable(lake, GOLD, f"net_sales_by_{name}") for name in MART_KEYS
        }

    def start_from(self, orders: DataFrame, items: DataFrame) -> None:
        """Backfill the history as run 0, unless it is already loaded."""
        with logged("nightly files, history"), scratch_scope():
            with small_tasks(orders, items):
                self._advance(0, orders, items)

    def load(self, run_no: int, files: DataFrame) -> DataFrame:
        """Load one run's `drop_files`, and return both marts as of that run.

        Run numbers must increase. Rerunning a completed run is a no-op. An interrupted run resumes
        at its first unfinished table, and must be resumed before the next run can start.
        """
        with logged(f"nightly files, run {run_no}"), scratch_scope():
            for table in (self.orders, self.items, self.rejections):
                prev_run = table.latest(as_of=run_no - 1)
                if prev_run is not None and not self._is_finished(prev_run):
                    raise RuntimeError(
                        f"run {prev_run} stopped early and must be run again first"
                    )

            validated = materialize(drops.validate_lines(files))
            orders = drops.parse_valid_records(validated, drops.ORDER).select(
                schemas.ORDERS.columns
            )
            items = drops.parse_valid_records(validated, drops.ITEM).select(
                schemas.ITEMS.columns
            )
            log_status_counts(status_counts(orders).first().asDict())
            self.rejections.append(run_no, drops.rejections(validated))
            self._advance(run_no, orders, items)
        return self.read(as_of=run_no)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the union of both marts. Key columns that a mart lacks are null."""
        df = union_with_label(
            "mart", {name: table.read(as_of) for name, table in self.marts.items()}
        )
        return df.select(
            "mart", "branch_id", "order_month", "product_id", "sales", "revenue"
        )

    def _is_finished(self, run_no: int) -> bool:
        return all(table.has(run_no) for table in self.marts.values())

    def _advance(self, run_no: int, orders: DataFrame, items: DataFrame) -> None:
        if self._is_finished(run_no):
            return
        has_order_id = col("order_id").isNotNull()
        inputs = {
            self.orders: orders.filter(has_order_id),
            self.items: items.filter(has_order_id),
            self.unnumbered[drops.ORDER]: orders.filter(~has_order_id),
            self.unnumbered[drops.ITEM]: items.filter(~has_order_id),
        }
        appends = {
            table: partial(table.append, run_no, df) for table, df in inputs.items()
        }
        run_concurrently(self._spark, appends)

        new_dfs = self.orders.added_in(run_no), self.items.added_in(run_no)
        if self.orders.latest(as_of=run_no - 1) is None:
            deltas = _build_mart_deltas(*new_dfs, sign=1)
        else:
            old_dfs = [
                read_matching_order_rows(t, run_no - 1, *new_dfs)
                for t in (self.orders, self.items)
            ]
            before = _build_mart_deltas(*old_dfs, sign=-1)
            after = _build_mart_deltas(
                *map(DataFrame.unionByName, old_dfs, new_dfs), sign=1
            )
            deltas = {name: before[name].unionByName(after[name]) for name in MART_KEYS}

        def merge_mart(name: str) -> None:
            def apply_deltas(existing: DataFrame, mart_deltas: DataFrame) -> DataFrame:
                return _totals(
                    existing.unionByName(mart_deltas), MART_KEYS[name]
                ).filter("sales > 0")

            self.marts[name].merge(
                run_no, _totals(deltas[name], MART_KEYS[name]), apply_deltas
            )

        run_concurrently(
            self._spark, {name: partial(merge_mart, name) for name in MART_KEYS}
        )


def _build_mart_deltas(
    orders: DataFrame, items: DataFrame, sign: int
) -> dict[str, DataFrame]:
    """Return a signed row per completed order or line, by mart; a negative `sign` retracts them."""
    latest = get_current_orders(orders, ["order_date", "order_total", "status"])
    completed = materialize(filter_by_status(latest, COMPLETED).select(*_ORDER_COLUMNS))
    order_ids = completed.select("order_id").distinct()
    # The join co-locates lines by order number, so deduplicating them needs no extra shuffle.
    lines = lookup_join(
        items.select(*_ITEM_COLUMNS), order_ids, ["order_id"], "left_semi"
    ).distinct()
    sales = lit(sign).alias("sales")
    month = trunc("order_date", "month").alias("order_month")
    return {
        "branch_month": completed.select(
            "branch_id", month, sales, (sign * col("order_total")).alias("revenue")
        ),
        "product": lines.select(
            "product_id", sales, (sign * round_to_cents("item_value")).alias("revenue")
        ),
    }


def _totals(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    revenue = money_sum_or_zero("revenue").alias("revenue")
    return df.groupBy(*group_cols).agg(F.sum("sales").alias("sales"), revenue)
