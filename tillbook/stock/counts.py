"""Stock levels, deliveries and losses derived from the branches' physical stock counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lag, lit, struct, when

from tillbook.sales.demand import BRANCH_PRODUCT_KEY, compute_daily_demand


def current_stock(
    orders: DataFrame, items: DataFrame, counts: DataFrame, as_of: date
) -> DataFrame:
    """Return the latest `count_date` and closing `stock` at `as_of` per counted branch and product.

    Stock is the latest count minus subsequent sales, floored at 0. Stock is counted on every
    delivery, so there are no deliveries after the latest count.
    """
    stock_count = when(
        col("on_hand").isNotNull(), struct("day", "on_hand", "sold_so_far")
    )
    latest_count = F.max(stock_count)
    stock = latest_count["on_hand"] - (
        F.max("sold_so_far") - latest_count["sold_so_far"]
    )
    return (
        _build_stock_ledger(orders, items, counts, as_of)
        .groupBy(*BRANCH_PRODUCT_KEY)
        .agg(
            latest_count["day"].alias("count_date"),
            greatest(stock, lit(0)).alias("stock"),
        )
        .dropna(subset="count_date")
    )


def reconcile_stock_movements(
    orders: DataFrame, items: DataFrame, counts: DataFrame, as_of: date
) -> DataFrame:
    """Reconcile consecutive counts of each branch and product with the sales between them.

    If the closing count exceeds the opening count minus sales, the surplus is an implied delivery.
    A shortfall is an unexplained loss. A delivery can mask a loss in the same period.
    """
    window = Window.partitionBy(*BRANCH_PRODUCT_KEY).orderBy("day")
    stock_variance = col("sold") + col("closing") - col("opening")
    return (
        _build_stock_ledger(orders, items, counts, as_of)
        .dropna(subset="on_hand")
        .select(
            *BRANCH_PRODUCT_KEY,
            lag("day").over(window).alias("from_date"),
            col("day").alias("to_date"),
            lag("on_hand").over(window).alias("opening"),
            col("on_hand").alias("closing"),
            (col("sold_so_far") - lag("sold_so_far").over(window)).alias("sold"),
        )
        .dropna(subset="from_date")
        .withColumn("implied_delivery", greatest(stock_variance, lit(0)))
        .withColumn("unexplained_loss", greatest(-stock_variance, lit(0)))
    )


def _build_stock_ledger(
    orders: DataFrame, items: DataFrame, counts: DataFrame, as_of: date
) -> DataFrame:
    """Union daily sales and `on_hand` counts, with cumulative `sold_so_far` per branch and product.

    Null and negative counts are ignored, and same-day recounts resolve to the lowest value. Sales
    and counts are aggregated by day first, so the number of days bounds each window partition.
    """
    valid_counts = counts.filter((col("count_date") <= as_of) & (col("on_hand") >= 0))
    first_day = valid_counts.agg(F.min("count_date")).first()[0] or as_of
    sales = compute_daily_demand(orders, items, first_day, as_of).withColumnRenamed(
        "order_date", "day"
    )
    cumulative_units = F.sum(coalesce("units", lit(0))).over(
        Window.partitionBy(*BRANCH_PRODUCT_KEY).orderBy("day")
    )
    return (
        valid_counts.dropna(subset=list(BRANCH_PRODUCT_KEY))
        .groupBy(*BRANCH_PRODUCT_KEY, col("count_date").alias("day"))
        .agg(F.min("on_hand").alias("on_hand"))
        .unionByName(sales, allowMissingColumns=True)
        .withColumn("sold_so_far", cumulative_units)
    )
