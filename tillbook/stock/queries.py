"""Stock planning queries over a directory of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.sales.demand import FIRST_DAY, LAST_DAY, compute_daily_demand
from tillbook.sources.tables import (
    read_items,
    read_orders,
    read_sales_tables,
    read_table,
)
from tillbook.stock import counts, forecast, policy, rates, replay


def intermittent_demand_rates(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Estimate smoothed daily demand per branch and product, suited to intermittent demand."""
    orders = read_orders(spark, data_dir)
    items = read_items(spark, data_dir)
    return rates.croston_rates(compute_daily_demand(orders, items, first, last))


def stalled_product_alerts(
    spark: SparkSession, data_dir: str, as_of: date = LAST_DAY
) -> DataFrame:
    """Find products that a branch sold regularly and has stopped selling."""
    return rates.stalled_products(
        read_orders(spark, data_dir), read_items(spark, data_dir), as_of
    )


def reorder_points(
    spark: SparkSession, data_dir: str, as_of: date = LAST_DAY
) -> DataFrame:
    """Compute the safety stock and reorder point per branch and product."""
    return policy.reorder_points(
        read_orders(spark, data_dir), read_items(spark, data_dir), as_of
    )


def stock_replenishment(
    spark: SparkSession, data_dir: str, as_of: date = LAST_DAY
) -> DataFrame:
    """Recommend supplier order dates and quantities for each branch, based on its stock counts."""
    tables = read_sales_tables(spark, data_dir)
    stock_counts = read_table(spark, data_dir, schemas.STOCK_COUNTS)
    stock = counts.current_stock(tables.orders, tables.items, stock_counts, as_of)
    return policy.replenishment_plan(tables, as_of, stock)


def stock_movements(
    spark: SparkSession, data_dir: str, as_of: date = LAST_DAY
) -> DataFrame:
    """Infer deliveries and unexplained losses from consecutive stock counts and sales."""
    orders = read_orders(spark, data_dir)
    items = read_items(spark, data_dir)
    return counts.reconcile_stock_movements(
        orders, items, read_table(spark, data_dir, schemas.STOCK_COUNTS), as_of
    )


def stock_policy_replay(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 1, 1),
    last: date = LAST_DAY,
) -> DataFrame:
    """Simulate the reorder policy over a past year and report lost sales and stock held."""
    orders = read_orders(spark, data_dir)
    items = read_items(spark, data_dir)
    return replay.replay_policy(orders, items, first, last)


def demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 12, 1)
) -> DataFrame:
    """Return four weeks of forecast and actual units per branch and product."""
    orders = read_orders(spark, data_dir)
    items = read_items(spark, data_dir)
    return forecast.forecast_demand(orders, items, start)


def forecast_backtest(
    spark: SparkSession, data_dir: str, end: date = date(2025, 12, 29), trials: int = 3
) -> DataFrame:
    """Compare forecast error on past weeks with a naive baseline that repeats the previous week."""
    orders = read_orders(spark, data_dir)
    items = read_items(spark, data_dir)
    return forecast.backtest(orders, items, end, trials)
