"""Estimate the price elasticity of demand for each product."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    trunc,
    when,
)

from tillbook.operators.quantiles import exact_median
from tillbook.sales.demand import compute_demand
from tillbook.sources.scratch import materialize


def fit_price_elasticity(
    orders: DataFrame,
    items: DataFrame,
    start_date: date,
    end_date: date,
    min_weeks: int = 20,
) -> DataFrame:
    """Fit a log-log least-squares regression of weekly unit share on weekly price per product.

    Using the share of total units controls for seasonality and chain growth. The weekly price is
    the median value of single-unit line items, where the unit price equals the line total.
    """
    product_week_key = ["product_id", "week"]
    price = when((col("quantity") == 1) & (col("item_value") > 0), col("item_value"))
    demand = materialize(
        compute_demand(
            orders.withColumn("week", trunc("order_date", "week")),
            items.withColumn("price", price),
            [*product_week_key, "price"],
            col("order_date").between(start_date, end_date),
        )
    )
    prices = exact_median(demand, product_week_key, "price", weight=col("pairs"))
    product_units = demand.groupBy(*product_week_key).agg(F.sum("units").alias("units"))
    weekly_totals = demand.groupBy("week").agg(F.sum("units").alias("all_units"))

    def has_variance(value: Column) -> Column:
        return F.min(value) < F.max(value)

    share = col("units") / col("all_units")
    median_price = col("median")
    y, x = log(share), log(median_price)
    return (
        prices.join(product_units, product_week_key)
        .join(weekly_totals, "week")
        .groupBy("product_id")
        .agg(
            count("*").alias("weeks"),
            regr_slope(y, x).alias("elasticity"),
            regr_intercept(y, x).alias("intercept"),
            regr_r2(y, x).alias("r_squared"),
            (has_variance(share) & has_variance(median_price)).alias("informative"),
        )
        .filter(col("informative") & (col("weeks") >= min_weeks))
        .drop("informative")
    )
