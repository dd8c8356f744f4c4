"""Chain-wide revenue reports.

Revenue is pre-aggregated per branch before the dimension joins, so that high-volume branches do
not skew those joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    get,
    grouping,
    lit,
    percentile_approx,
    trunc,
)

from tillbook.functions.money import round_to_cents, money_sum, safe_divide
from tillbook.functions.orders import COMPLETED, order_year
from tillbook.functions.times import month_index
from tillbook.operators.skew import dimension_join
from tillbook.sales.consolidate import with_geography
from tillbook.sales.orders import get_completed_orders, filter_by_status
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Dimensions

_ROLLUP_LEVELS = ("country", "state", "branch")
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_monthly_growth(orders: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Compute month-over-month and year-over-year growth in completed revenue per country."""
    monthly_revenue = (
        _aggregate_branch_revenue(
            orders, dimensions, trunc("order_date", "month").alias("month_start")
        )
        .groupBy("country_id", "month_start", "country")
        .agg(money_sum("revenue").alias("revenue"))
    )
    country_window = Window.partitionBy("country_id").orderBy(
        month_index("month_start")
    )

    def lag_revenue(months: int) -> Column:
        return F.max("revenue").over(country_window.rangeBetween(-months, -months))

    def growth_rate(baseline_col: str) -> Column:
        return safe_divide(col("revenue") - col(baseline_col), col(baseline_col))

    lag_cols = {"previous_month": lag_revenue(1), "previous_year": lag_revenue(12)}
    growth_cols = {
        "month_growth": growth_rate("previous_month"),
        "year_growth": growth_rate("previous_year"),
    }
    return monthly_revenue.withColumns(lag_cols).withColumns(growth_cols)


def build_geography_rollup(orders: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Roll up yearly completed revenue by branch, state, country and chain, with parent shares."""
    id_cols = [f"{level}_id" for level in _ROLLUP_LEVELS]
    depth = sum(1 - grouping(name) for name in id_cols)
    rollup = materialize(
        _aggregate_branch_revenue(orders, dimensions, order_year())
        .groupingSets(
            [["order_year", *id_cols[:n]] for n in range(len(id_cols) + 1)],
            "order_year",
            *id_cols,
        )
        .agg(
            depth.alias("depth"),
            get(array(*map(F.max, _ROLLUP_LEVELS)), depth - 1).alias("name"),
            F.sum("orders").alias("orders"),
            money_sum("revenue").alias("revenue"),
        )
    )

    def hierarchy_path(path_depth: Column) -> Column:
        path = array(*(col(name).cast("string") for name in ("order_year", *id_cols)))
        return F.slice(path, 1, path_depth + 1)

    depth = col("depth")
    parents = rollup.filter(depth < len(id_cols)).select(
        hierarchy_path(depth).alias("parent"), col("revenue").alias("parent_revenue")
    )
    children = rollup.withColumn("parent", hierarchy_path(depth - 1))
    return dimension_join(
        children, materialize(parents), ["parent"], "left", skewed=False
    ).select(
        "order_year",
        lit(["chain", *_ROLLUP_LEVELS])[depth].alias("level"),
        *id_cols,
        "name",
        "orders",
        "revenue",
        safe_divide(col("revenue"), col("parent_revenue")).alias("parent_share"),
    )


def build_channel_status_cube(orders: DataFrame) -> DataFrame:
    """Build a cube of orders, revenue, fees and branch counts by year, channel and status.

    A grouping flag per dimension distinguishes subtotal rows from null values in the data. Orders
    are pre-aggregated per branch, so the cube's 8x row expansion applies only to those aggregates.
    """
    grouping_flags = {
        "order_year": "all_years",
        "channel": "all_channels",
        "status": "all_statuses",
    }
    branch_totals = orders.groupBy(order_year(), "channel", "status", "branch_id").agg(
        count("*").alias("orders"),
        F.sum("order_total").alias("revenue"),
        F.sum(round_to_cents("delivery_fee")).alias("delivery_fees"),
    )
    cube = branch_totals.cube(*grouping_flags).agg(
        *((grouping(name) == 1).alias(flag) for name, flag in grouping_flags.items()),
        F.sum("orders").alias("orders"),
        money_sum("revenue").alias("revenue"),
        money_sum("delivery_fees").alias("delivery_fees"),
        count_distinct("branch_id").alias("branch_count"),
    )
    measures = ["orders", "revenue", "delivery_fees", "branch_count"]
    return cube.select(*grouping_flags.values(), *grouping_flags, *measures)


def estimate_order_value_quantiles(
    orders: DataFrame, dimensions: Dimensions, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the p50, p90 and p99 of completed order totals per country and channel.

    Each estimate is an observed order total with a relative rank error of at most about
    `1 / accuracy`. Only fixed-size sketches are shuffled, not the individual totals.
    """
    completed_orders = filter_by_status(orders, COMPLETED).dropna(
        subset=["order_total"]
    )
    quantiles = percentile_approx("order_total", list(_QUANTILES.values()), accuracy)
    return (
        with_geography(completed_orders, dimensions)
        .groupBy("country_id", "channel")
        .agg(
            count("*").alias("orders"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def _aggregate_branch_revenue(
    orders: DataFrame, dimensions: Dimensions, period: Column
) -> DataFrame:
    branch_totals = (
        get_completed_orders(orders)
        .groupBy("branch_id", period)
        .agg(count("*").alias("orders"), money_sum("order_total").alias("revenue"))
    )
    return with_geography(branch_totals, dimensions, totals=True)
