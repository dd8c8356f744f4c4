"""Reorder points and order recommendations, from the mean and standard deviation of recent daily demand."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    date_add,
    greatest,
    lit,
    sqrt,
    when,
)

from tillbook.operators.skew import dimension_join
from tillbook.sales.demand import (
    BRANCH_PRODUCT_KEY,
    compute_daily_demand,
    get_period_start,
)
from tillbook.sources.tables import SalesTables


@dataclass(frozen=True)
class ReplenishmentPolicy:
    """Parameters of the chain's inventory replenishment policy.

    A delivery takes `lead_days` and should last `cycle_days`. `service_factor` is the z-score of
    the target service level; 1.645 avoids a stockout in 95% of cycles.
    """

    history_days: int = 84
    lead_days: int = 3
    cycle_days: int = 7
    service_factor: float = 1.645

    def safety_stock(self, days: int) -> Column:
        return self.service_factor * col("daily_sd") * math.sqrt(days)

    def cover(self, days: int) -> Column:
        """Return the stock needed to cover `days` days of demand at the target service level."""
        return days * col("daily_mean") + self.safety_stock(days)


def reorder_points(
    orders: DataFrame,
    items: DataFrame,
    as_of: date,
    policy: ReplenishmentPolicy = ReplenishmentPolicy(),
) -> DataFrame:
    """Compute the reorder point for each branch and product with recent demand."""
    return _demand_statistics(orders, items, as_of, policy).select(
        *BRANCH_PRODUCT_KEY,
        "units",
        "daily_mean",
        "daily_sd",
        policy.safety_stock(policy.lead_days).alias("safety_stock"),
        policy.cover(policy.lead_days).alias("reorder_point"),
    )


def replenishment_plan(
    tables: SalesTables,
    as_of: date,
    stock: DataFrame,
    policy: ReplenishmentPolicy = ReplenishmentPolicy(),
    horizon_days: int = 365,
) -> DataFrame:
    """Compute the next order date and quantity for each branch and product with recent demand.

    `stock` is the `current_stock` at the close of `as_of`; uncounted products default to zero.
    Projected stock falls by the mean demand each day. The order is due on the first day on or after
    `as_of` when stock is at or below `reorder_level`, and replenishes it to a `target` that covers
    one more cycle. If that day is beyond the horizon, `order_on` is null. IDs missing from the
    dimension tables are kept with a null name.
    """

    def ceil_div(dividend: Column, divisor: Column | int) -> Column:
        """Divide and round up using integers, so float error cannot shift an order by a day or unit."""
        return call_function("div", dividend + divisor - 1, lit(divisor))

    def expected_demand(days: Column | int) -> Column:
        return ceil_div(col("units") * days, policy.history_days)

    stats = _demand_statistics(tables.orders, tables.items, as_of, policy)
    stats = stats.join(stock, list(BRANCH_PRODUCT_KEY), "left").fillna({"stock": 0})
    for dimension in (tables.dimensions.branches, tables.dimensions.products):
        stats = dimension_join(
            stats, dimension, dimension.columns[:1], "left", skewed=False
        )

    reorder_level = ceil(policy.cover(policy.lead_days))
    target = reorder_level + expected_demand(policy.cycle_days)
    surplus = greatest(col("stock") - reorder_level, lit(0))
    days_of_surplus = ceil_div(surplus * policy.history_days, col("units"))
    days_until_order = when(
        days_of_surplus <= horizon_days, days_of_surplus.cast("int")
    )
    return stats.select(
        *BRANCH_PRODUCT_KEY,
        "branch",
        "product",
        "count_date",
        "stock",
        reorder_level.alias("reorder_level"),
        target.alias("target"),
        date_add(lit(as_of), days_until_order).alias("order_on"),
        coalesce(
            target - col("stock") + expected_demand(days_until_order), lit(0)
        ).alias("order_units"),
    )


def _demand_statistics(
    orders: DataFrame, items: DataFrame, as_of: date, policy: ReplenishmentPolicy
) -> DataFrame:
    """Compute the mean and sample standard deviation of daily demand over the full period.

    Zero-demand days add nothing to the sums, so they are included without generating rows for them.
    """
    n = policy.history_days
    units = col("units").cast("decimal(18,0)")
    scaled_variance = F.sum(units * units) * n - F.sum(units) * F.sum(units)
    return (
        compute_daily_demand(orders, items, get_period_start(as_of, n), as_of)
        .groupBy(*BRANCH_PRODUCT_KEY)
        .agg(
            F.sum("units").alias("units"),
            (F.sum("units") / n).alias("daily_mean"),
            sqrt(scaled_variance.cast("double") / (n * (n - 1))).alias("daily_sd"),
        )
    )
