"""Demand rate estimates and stalled product alerts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    get,
    sort_array,
    struct,
    unix_date,
    when,
)

from tillbook.operators.sizing import small_tasks
from tillbook.sales.demand import (
    BRANCH_PRODUCT_KEY,
    compute_daily_demand,
    get_period_start,
)
from tillbook.sources.scratch import materialize


def croston_rates(days: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Estimate daily rates for products with intermittent demand using Croston's method.

    Demand size and the interval between demand days are smoothed separately. `days` is daily
    demand, with at most one row per branch, product and day. Branch-product pairs with fewer than
    two demand days are excluded.
    """
    observation = struct(unix_date("order_date").alias("day"), "units")
    series = days.groupBy(*BRANCH_PRODUCT_KEY).agg(
        sort_array(collect_list(observation)).alias("series")
    )

    def build_state(day: Column, size: Column, interval: Column) -> Column:
        size = size.cast("double")
        interval = interval.cast("double")
        return struct(day.alias("day"), size.alias("size"), interval.alias("interval"))

    def update_state(state: Column, current: Column) -> Column:
        size, interval = state["size"], state["interval"]
        return build_state(
            current["day"],
            size + alpha * (current["units"] - size),
            interval + alpha * (current["day"] - state["day"] - interval),
        )

    first = get("series", 0)
    second = get("series", 1)
    count = F.size("series")
    initial_state = build_state(
        first["day"], first["units"], second["day"] - first["day"]
    )
    smoothed = aggregate(F.slice("series", 2, count), initial_state, update_state)
    rates = (
        series.filter(count >= 2)
        .select(
            *BRANCH_PRODUCT_KEY,
            count.cast("long").alias("demand_days"),
            smoothed.alias("smoothed"),
        )
        .select(
            *BRANCH_PRODUCT_KEY,
            "demand_days",
            col("smoothed.size").alias("demand_size"),
            col("smoothed.interval").alias("demand_interval"),
            (col("smoothed.size") / col("smoothed.interval")).alias("daily_rate"),
        )
    )
    with small_tasks(days):
        return materialize(rates)


def stalled_products(
    orders: DataFrame,
    items: DataFrame,
    as_of: date,
    recent_days: int = 28,
    base_days: int = 84,
    min_selling_days: int = 6,
) -> DataFrame:
    """Find products that a branch sold regularly in the base period and never in the recent one.

    Branches with no recent sales are excluded. `selling_branches` distinguishes a local stockout
    from a discontinued product.
    """
    recent_start = get_period_start(as_of, recent_days)
    in_base_period = col("order_date") < recent_start
    stats = materialize(
        compute_daily_demand(
            orders, items, recent_start - timedelta(days=base_days), as_of
        )
        .groupBy(*BRANCH_PRODUCT_KEY)
        .agg(
            count_if(in_base_period).alias("base_days"),
            F.sum(when(in_base_period, col("units"))).alias("base_units"),
            F.max("order_date").alias("last_sold"),
        )
    )
    has_recent_sales = col("last_sold") >= recent_start
    active_products = stats.filter(has_recent_sales)
    branch_counts = active_products.groupBy("product_id").agg(
        F.count("*").alias("selling_branches")
    )
    return (
        stats.filter(~has_recent_sales & (col("base_days") >= min_selling_days))
        .join(active_products.select("branch_id").distinct(), "branch_id", "left_semi")
        .join(materialize(branch_counts), "product_id", "left")
        .fillna(0, ["selling_branches"])
        .select(*stats.columns, "selling_branches")
    )
