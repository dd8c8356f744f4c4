"""Simulate the reorder policy against historical demand before branches adopt it.

Each day's stock depends on the previous day's, a recurrence that window functions cannot express.
Spark instead collects one row per branch and product, with arrays bounded by the number of days,
and each task runs the daily simulation vectorized across many of those rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, datediff, lit, struct

from tillbook.operators.sizing import small_tasks
from tillbook.sales.demand import BRANCH_PRODUCT_KEY, compute_daily_demand
from tillbook.shipping import ship_library
from tillbook.sources.scratch import materialize
from tillbook.stock.policy import ReplenishmentPolicy

_RESULT_SCHEMA = (
    "branch_id long, product_id long, demand_units long, lost_units long, stockout_days long, "
    "orders_placed long, mean_stock double"
)
_PAIRS_PER_CHUNK = 1_000
# Up to this many units a day, sums of squares are exact in 64 bits.
_MAX_EXACT_UNITS = 1 << 22


def replay_policy(
    orders: DataFrame,
    items: DataFrame,
    start_date: date,
    end_date: date,
    policy: ReplenishmentPolicy = ReplenishmentPolicy(),
) -> DataFrame:
    """Simulate lost sales and stock held for each branch and product with demand in the period.

    Each day's reorder level covers the lead time, and its target adds one cycle of mean demand;
    both are computed from the preceding days and rounded up. Stock starts at the first target. Each
    day, deliveries arrive, demand is fulfilled or lost, and an order up to the target is placed if
    the inventory position (on hand plus in transit) is at or below the reorder level.
    """
    ship_library(orders.sparkSession)
    history_start = start_date - timedelta(days=policy.history_days)
    sale = struct(datediff("order_date", lit(history_start)).alias("day"), "units")
    histories = (
        compute_daily_demand(orders, items, history_start, end_date)
        .groupBy(*BRANCH_PRODUCT_KEY)
        .agg(collect_list(sale).alias("sales"), F.max("order_date").alias("last_sale"))
        .filter(col("last_sale") >= start_date)
        .select(*BRANCH_PRODUCT_KEY, "sales.day", "sales.units")
    )
    replay = partial(
        _replay_batches, days=(end_date - history_start).days + 1, policy=policy
    )
    fulfilled_units = col("demand_units") - col("lost_units")
    with small_tasks(orders, items):
        results = materialize(histories.mapInArrow(replay, _RESULT_SCHEMA))
    return results.withColumn("fill_rate", fulfilled_units / col("demand_units"))


def _replay_batches(
    batches: Iterator[pa.RecordBatch], days: int, policy: ReplenishmentPolicy
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _PAIRS_PER_CHUNK):
            chunk = batch.slice(offset, _PAIRS_PER_CHUNK)
            pair_indices = np.repeat(
                np.arange(len(chunk)), chunk["day"].value_lengths()
            )
            demand = np.zeros((days, len(chunk)), np.int64)
            demand[chunk["day"].flatten().to_numpy(), pair_indices] = (
                chunk["units"].flatten().to_numpy()
            )
            yield pa.record_batch(
                {name: chunk[name] for name in BRANCH_PRODUCT_KEY}
                | _replay(demand, policy)
            )


def _replay(demand: np.ndarray, policy: ReplenishmentPolicy) -> dict[str, np.ndarray]:
    """Simulate the policy and return summary metrics per branch-product pair.

    `demand` has shape (days, pairs). Its first `policy.history_days` rows are lookback only.
    """
    reorder_levels, targets = _compute_reorder_levels_and_targets(demand, policy)
    demand = demand[policy.history_days :]
    stock = targets[0].copy()
    in_transit = np.zeros_like(stock)
    ordered, lost, closing_stock = np.zeros((3, *demand.shape), np.int64)
    for day, daily_demand in enumerate(demand):
        if day >= policy.lead_days:
            stock += ordered[day - policy.lead_days]
            in_transit -= ordered[day - policy.lead_days]
        lost[day] = np.maximum(daily_demand - stock, 0)
        closing_stock[day] = stock = stock - daily_demand + lost[day]
        position = stock + in_transit
        ordered[day] = np.where(
            position <= reorder_levels[day], targets[day] - position, 0
        )
        in_transit += ordered[day]
    return {
        "demand_units": demand.sum(axis=0),
        "lost_units": lost.sum(axis=0),
        "stockout_days": (lost > 0).sum(axis=0),
        "orders_placed": (ordered > 0).sum(axis=0),
        "mean_stock": closing_stock.mean(axis=0),
    }


def _compute_reorder_levels_and_targets(
    demand: np.ndarray, policy: ReplenishmentPolicy
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each day's reorder level and order-up-to target from trailing demand.

    Sums use integer arithmetic so that floating-point error is not rounded up to an extra unit.
    """
    n = policy.history_days

    def trailing_sum(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(values, axis=0) - values
        return prefix_sums[n:] - prefix_sums[:-n]

    exact_demand = demand if demand.max() <= _MAX_EXACT_UNITS else demand.astype(object)
    total = trailing_sum(exact_demand)
    variance = (n * trailing_sum(exact_demand * exact_demand) - total * total).astype(
        float
    ) / (n * (n - 1))
    total = total.astype(np.int64)
    safety_stock = policy.service_factor * np.sqrt(variance * policy.lead_days)
    reorder_levels = np.ceil(policy.lead_days * total / n + safety_stock).astype(
        np.int64
    )
    return reorder_levels, reorder_levels - (-policy.cycle_days * total // n)
