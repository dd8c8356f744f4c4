"""Daily operational reports for branches.

Every window here runs over one row per branch and day, so window partition size is bounded by the
number of days, even for the largest branch.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    dayofweek,
    lit,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from tillbook.functions.money import MONEY_TOTAL, money_sum_or_zero, safe_divide
from tillbook.functions.orders import (
    CANCELLED,
    COMPLETED,
    PENDING,
    count_by_status,
    has_status,
)
from tillbook.functions.times import MICROS_PER_HOUR, interval_to_micros, month_index
from tillbook.operators.quantiles import sorted_median
from tillbook.operators.ranking import with_rank
from tillbook.operators.skew import lookup_join
from tillbook.sales.orders import ORDER_KEY, get_current_orders, compute_daily_revenue


def compute_daily_close(orders: DataFrame) -> DataFrame:
    """Return current order counts by status, revenue and month-to-date revenue per branch and day."""
    latest = get_current_orders(orders, ["order_date", "order_total", "status"])
    revenue = money_sum_or_zero(when(has_status(COMPLETED), col("order_total")))
    month_window = Window.partitionBy("branch_id", month_index("order_date")).orderBy(
        "order_date"
    )
    return (
        latest.dropna(subset=["order_date"])
        .groupBy("branch_id", "order_date")
        .agg(*count_by_status(), revenue.alias("revenue"))
        .withColumn(
            "month_to_date", F.sum("revenue").over(month_window).cast(MONEY_TOTAL)
        )
    )


def compute_rolling_revenue(orders: DataFrame) -> DataFrame:
    """Compute rolling 7- and 28-day revenue per branch and day, and rank branches by the latter."""
    branch_window = Window.partitionBy("branch_id").orderBy(unix_date("order_date"))

    def rolling_sum(days: int) -> Column:
        total = F.sum("revenue").over(branch_window.rangeBetween(1 - days, 0))
        return total.cast(MONEY_TOTAL).alias(f"revenue_{days}d")

    rolling_revenue = compute_daily_revenue(orders).select(
        "branch_id", "order_date", "revenue", rolling_sum(7), rolling_sum(28)
    )
    return with_rank(
        rolling_revenue, "revenue_28d", "chain_rank", group_by=["order_date"]
    )


def detect_revenue_anomalies(
    orders: DataFrame,
    lookback_weeks: int = 8,
    min_weeks: int = 6,
    mad_threshold: int = 5,
) -> DataFrame:
    """Return the days when a branch's revenue is an outlier for that weekday in recent weeks.

    `expected` is the median of the baseline days and `spread` is their median absolute deviation
    (MAD), so one outlier does not mask the next. Later days never change an alert.
    """
    weekday_window = Window.partitionBy("branch_id", dayofweek("order_date"))
    lookback_window = weekday_window.orderBy(unix_date("order_date")).rangeBetween(
        -7 * lookback_weeks, -7
    )
    revenue = col("revenue")
    expected = col("expected")
    mad = col("spread")
    deviations = transform("baseline", lambda value: F.abs(value - expected))
    return (
        compute_daily_revenue(orders)
        .withColumn(
            "baseline", sort_array(collect_list("revenue").over(lookback_window))
        )
        .filter(size("baseline") >= min_weeks)
        .withColumn("expected", sorted_median(col("baseline")))
        .withColumn("spread", sorted_median(sort_array(deviations)))
        .filter((mad > 0) & (F.abs(revenue - expected) > mad * mad_threshold))
        .select(
            "branch_id",
            "order_date",
            "revenue",
            expected.cast("double"),
            mad.cast("double"),
            when(revenue > expected, "high").otherwise("low").alias("direction"),
        )
    )


def summarize_pending_resolution(
    orders: DataFrame, overdue_after: timedelta = timedelta(days=7)
) -> DataFrame:
    """Summarize pending orders per branch: outcomes, mean time to resolution and overdue count.

    An order opens at its first pending event and is resolved by the first completed or cancelled
    event at or after that time; ties resolve to cancelled. Order age is measured against the latest
    `received_at` in the input.
    """
    key_cols = list(ORDER_KEY)
    events = orders.filter(has_status(PENDING, COMPLETED, CANCELLED)).dropna(
        subset=key_cols
    )
    events = events.select(*key_cols, "status", "received_at")
    first_pending = (
        events.filter(has_status(PENDING))
        .groupBy(*key_cols)
        .agg(F.min("received_at").alias("opened"))
    )
    is_resolution = ~has_status(PENDING) & (col("received_at") >= col("opened"))
    outcome = struct(
        col("received_at").alias("at"), has_status(COMPLETED).alias("completed")
    )
    pending = (
        lookup_join(events, first_pending, key_cols)
        .groupBy(*key_cols, "opened")
        .agg(F.min(when(is_resolution, outcome)).alias("outcome"))
        .withColumn("age", orders.agg(F.max("received_at")).scalar() - col("opened"))
    )

    is_open = col("outcome").isNull()
    wait_micros = interval_to_micros(col("outcome.at") - col("opened")).cast(
        "decimal(19,0)"
    )
    return pending.groupBy("branch_id").agg(
        count("*").alias("pending_orders"),
        count_if(col("outcome.completed")).alias("completed"),
        count_if(~col("outcome.completed")).alias("cancelled"),
        count_if(is_open).alias("still_open"),
        count_if(is_open & (col("age") > lit(overdue_after))).alias("overdue"),
        (safe_divide(F.sum(wait_micros), count(wait_micros)) / MICROS_PER_HOUR).alias(
            "mean_hours"
        ),
    )
