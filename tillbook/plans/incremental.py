"""Incremental nightly loads that update the wide table and year mart without rebuilding history.

Each run joins its new headers and lines. If a branch or product has changed since the previous run,
its old rows are retracted and its headers or lines are reprocessed as if they were new. Each
version therefore equals a full refresh with that run's dimensions, and no other existing row is
rejoined or rewritten.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillbook import schemas
from tillbook.functions.money import money_sum
from tillbook.job_log import log, logged
from tillbook.operators.sizing import small_tasks
from tillbook.operators.skew import dimension_join, materialize_join_keys
from tillbook.plans.compaction import by_date_and_branch
from tillbook.sales.consolidate import consolidate, with_state_and_country
from tillbook.sales.marts import YEAR_KEYS
from tillbook.sources.lake import GOLD, SILVER, Lake
from tillbook.sources.lookups import filter_by_keys
from tillbook.sources.restatements import RestatedTable
from tillbook.sources.scratch import materialize, scratch_scope
from tillbook.sources.tables import (
    Dimensions,
    SalesTables,
    read_received_between,
    union_with_label,
)
from tillbook.sources.versions import (
    ORDERS_PER_SHARD,
    AppendTable,
    MergeTable,
    VersionedTable,
    order_number_sharding,
)
from tillbook.threads import run_concurrently

_DATE_KEY_FORMAT = "%Y%m%d"
_BRANCH, _PRODUCT = _IDS = ("branch_id", "product_id")


class NightlyLoader:
    """Incremental loader for tables that are versioned together, one version per run.

    Headers and lines are retained because either may arrive long after the other, or long before
    its branch or product is in the dimensions. They are sharded by order number, so a run reads only
    the pages that contain its own order numbers. The dimensions are snapshotted so that the next
    run can detect changes.
    """

    def __init__(self, lake: Lake, orders_per_shard: int = ORDERS_PER_SHARD):
        self._spark = lake.spark
        sharding = order_number_sharding(orders_per_shard)
        self.orders = AppendTable(
            lake, SILVER, f"nightly_{schemas.ORDERS.name}", **sharding
        )
        self.items = AppendTable(
            lake, SILVER, f"nightly_{schemas.ITEMS.name}", **sharding
        )
        self.sales = RestatedTable(lake, SILVER, "nightly_consolidated_sales", _IDS)
        self.year_mart = AppendTable(lake, GOLD, "nightly_sales_by_year_branch")
        self._totals = MergeTable(lake, SILVER, "nightly_year_totals")
        self._dimensions = {
            schema.name: AppendTable(lake, SILVER, f"nightly_{schema.name}")
            for schema in schemas.DIMENSIONS
        }

    def load_through(
        self, run_date: date, data_dir: str, compact: bool = False
    ) -> DataFrame:
        """Load data received since the last run through the end of `run_date`, as run `yyyyMMdd`.

        The first run therefore loads the full history, and later runs catch up on missed nights.
        """
        run_no = int(run_date.strftime(_DATE_KEY_FORMAT))
        one_day = timedelta(days=1)
        prev_run = self.orders.latest(as_of=run_no - 1)
        start_date = (
            prev_run
            and datetime.strptime(str(prev_run), _DATE_KEY_FORMAT).date() + one_day
        )
        return self.load(
            run_no,
            read_received_between(
                self._spark, data_dir, start_date, run_date + one_day
            ),
            compact,
        )

    def load(self, run_no: int, batch: SalesTables, compact: bool = False) -> DataFrame:
        """Load one run's new headers and lines and its dimensions; return its year mart.

        Run numbers must increase. Rerunning a completed run is a no-op. An interrupted run resumes
        at its first unfinished table, and must be resumed before the next run can start.
        With `compact`, the run also compacts the wide table's small files from earlier runs.
        """
        task_sizing = small_tasks(batch.orders, batch.items)
        with logged(f"nightly load {run_no}"), scratch_scope(), task_sizing:
            self._store_inputs(run_no, batch)
            if not self.sales.has(run_no):
                cluster_fn = by_date_and_branch if compact else None
                self.sales.append(
                    run_no, *self._fresh_sales(run_no), ["status"], cluster_fn
                )

            def apply_deltas(existing: DataFrame, deltas: DataFrame) -> DataFrame:
                return _sum_deltas(existing.unionByName(deltas)).filter(
                    col("sales") > 0
                )

            if not self._totals.has(run_no):
                added = self.sales.added_in(run_no)
                retracted = self.sales.withdrawn_in(run_no)
                deltas = _to_signed_deltas(added, 1).unionByName(
                    _to_signed_deltas(retracted, -1)
                )
                self._totals.merge(run_no, _sum_deltas(deltas), apply_deltas)
            revenue = when(col("priced") > 0, col("revenue")).alias("revenue")
            mart = self._totals.read(as_of=run_no).select(*YEAR_KEYS, "sales", revenue)
            self.year_mart.append(run_no, mart, compacts=True)
            return self.year_mart.read(as_of=run_no)

    def _store_inputs(self, run_no: int, batch: SalesTables) -> None:
        """Store the inputs for all later steps, so a resumed run sees its first attempt's data."""
        inputs = {self.orders: batch.orders, self.items: batch.items}
        appends = {
            table: partial(table.append, run_no, df.dropna(subset=["order_id"]))
            for table, df in inputs.items()
        }
        for name, df in batch.dimensions.by_name().items():
            table = self._dimensions[name]
            appends[table] = partial(table.append, run_no, df, compacts=True)
        for prev_run in (table.latest(as_of=run_no - 1) for table in appends):
            if prev_run is not None and not self.year_mart.has(prev_run):
                raise RuntimeError(
                    f"run {prev_run} stopped early and must be run again first"
                )
        run_concurrently(self._spark, appends)

    def _fresh_sales(self, run_no: int) -> tuple[DataFrame, Mapping[str, DataFrame]]:
        """Return a run's sales rows and the changed dimension keys whose old rows they replace.

        New and restated headers are joined to all lines to date. The remaining headers are joined
        to the new and restated lines.
        """
        orders = self.orders.added_in(run_no)
        items = self.items.added_in(run_no)
        dimensions = self._dimensions_of(run_no)
        prev_run = run_no - 1

        def build_sales(headers: DataFrame, lines: DataFrame) -> DataFrame:
            return consolidate(SalesTables(headers, lines, dimensions), keep=_IDS)

        if self.orders.latest(as_of=prev_run) is None:
            return build_sales(orders, items), {}

        changed_keys = find_changed_dimension_keys(
            self._dimensions_of(prev_run), dimensions
        )

        def add_restated_rows(
            new_rows: DataFrame, table: AppendTable, key: str
        ) -> DataFrame:
            if key not in changed_keys:
                return new_rows
            restated = dimension_join(
                table.read(prev_run), changed_keys[key], [key], "left_semi"
            )
            return new_rows.unionByName(materialize(restated))

        orders = add_restated_rows(orders, self.orders, _BRANCH)
        items = add_restated_rows(items, self.items, _PRODUCT)
        other_orders = read_matching_order_rows(self.orders, prev_run, items)
        if _BRANCH in changed_keys:
            other_orders = dimension_join(
                other_orders, changed_keys[_BRANCH], [_BRANCH], "left_anti"
            )
        sales = build_sales(
            orders, read_matching_order_rows(self.items, run_no, orders)
        )
        return sales.unionByName(build_sales(other_orders, items)), changed_keys

    def _dimensions_of(self, run_no: int) -> Dimensions:
        return Dimensions.load(
            lambda schema: self._dimensions[schema.name].read(as_of=run_no)
        )


def find_changed_dimension_keys(
    old: Dimensions, new: Dimensions
) -> Mapping[str, DataFrame]:
    """Return the branch and product IDs whose wide-table attributes changed, keyed by ID column.

    This includes inserted and deleted IDs, and the branches of a changed state or country. ID
    columns with no changes are omitted.
    """

    def get_attributes(dimensions: Dimensions) -> dict[str, DataFrame]:
        geography = with_state_and_country(dimensions.branches, dimensions)
        branches = geography.select(_BRANCH, "branch", "state", "country")
        return {_BRANCH: branches, _PRODUCT: dimensions.products}

    before = get_attributes(old)
    after = get_attributes(new)
    changed_keys = {}
    for key in _IDS:
        grouped = union_with_label("sign", {-1: before[key], 1: after[key]}).groupBy(
            after[key].columns
        )
        ids = materialize_join_keys(
            [key], grouped.agg(F.sum("sign").alias("sign")).filter(col("sign") != 0)
        )
        if count := ids.count():
            log.info("restating the sales of %d values of %s", count, key)
            changed_keys[key] = ids
    return changed_keys


def read_matching_order_rows(
    table: VersionedTable, as_of: int | None, *new_dfs: DataFrame
) -> DataFrame:
    """Read the rows whose order number occurs in `new_dfs` from a table sharded by order number."""
    order_ids = materialize_join_keys(["order_id"], *new_dfs)
    return materialize(filter_by_keys(table.read_around(order_ids, as_of), order_ids))


def _to_signed_deltas(sales: DataFrame, sign: int) -> DataFrame:
    """Convert sales rows to signed deltas for the yearly totals.

    `priced` counts non-null order totals, so revenue reverts to null once the last is retracted.
    """
    return sales.select(
        *YEAR_KEYS,
        lit(sign).alias("sales"),
        (sign * col("order_total").isNotNull().cast("int")).alias("priced"),
        (sign * col("order_total")).alias("revenue"),
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    counts = [F.sum(name).alias(name) for name in ("sales", "priced")]
    return deltas.groupBy(*YEAR_KEYS).agg(
        *counts, money_sum("revenue").alias("revenue")
    )
