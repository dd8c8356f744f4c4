"""Business report queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.reports import (
    baskets,
    branches,
    corrected,
    currency,
    customers,
    products,
    revenue,
)
from tillbook.sources.lake import GOLD, create_lake
from tillbook.sources.tables import (
    read_dimensions,
    read_items,
    read_optional_table,
    read_orders,
    read_sales_tables,
    read_table,
)

ADDRESS_SKETCHES_TABLE = "monthly_address_sketches"


def owned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide table from deduplicated lines, each joined to its order's latest version."""
    return corrected.owned_sales(read_sales_tables(spark, data_dir))


def net_sales_by_year_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yearly mart, counting only the latest version of each completed order."""
    return corrected.compute_net_sales(
        read_orders(spark, data_dir), read_dimensions(spark, data_dir)
    )


def revenue_restatements(
    spark: SparkSession, data_dir: str, days_to_close: int = 3
) -> DataFrame:
    """Compute post-close changes to monthly branch revenue from late and corrected orders."""
    return corrected.compute_restatements(read_orders(spark, data_dir), days_to_close)


def product_revenue_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product mart from deduplicated lines of completed orders.

    Revenue is reported two ways: with `item_value` treated as a line total and as a unit price.
    """
    tables = read_sales_tables(spark, data_dir)
    return corrected.compute_product_revenue(
        tables.orders, tables.items, tables.dimensions.products
    )


def order_total_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's total across its products, exact to the cent."""
    return corrected.allocate_totals(
        read_orders(spark, data_dir), read_items(spark, data_dir)
    )


def revenue_in_one_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the three marts to a single currency using each day's effective exchange rates."""
    exchange_rates = read_table(spark, data_dir, schemas.EXCHANGE_RATES)
    return currency.convert_mart_currency(
        read_sales_tables(spark, data_dir), exchange_rates
    )


def completed_revenue_in_one_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum completed order totals in a single currency, by country and by year and branch.

    Uses the `exchange_rates` table if present; otherwise infers rates from typical order values.
    """
    orders = read_orders(spark, data_dir)
    dimensions = read_dimensions(spark, data_dir)
    exchange_rates = read_optional_table(spark, data_dir, schemas.EXCHANGE_RATES)
    if exchange_rates is None:
        rates = currency.compute_implied_rates(orders, dimensions)
    else:
        rates = currency.get_valid_rates(exchange_rates)
    return currency.convert_revenue_currency(orders, dimensions, rates)


def daily_branch_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order counts by status, revenue and month-to-date revenue per branch and day."""
    return branches.compute_daily_close(read_orders(spark, data_dir))


def rolling_branch_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each branch's rolling 7-day and 28-day revenue and its daily rank in the chain."""
    return branches.compute_rolling_revenue(read_orders(spark, data_dir))


def sales_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a branch's revenue is an outlier against its day-of-week baseline."""
    return branches.detect_revenue_anomalies(read_orders(spark, data_dir))


def pending_order_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pending orders per branch: outcomes, resolution time and overdue count."""
    return branches.summarize_pending_resolution(read_orders(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per country with month-over-month and year-over-year growth."""
    return revenue.compute_monthly_growth(
        read_orders(spark, data_dir), read_dimensions(spark, data_dir)
    )


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly revenue from branch to chain, with each row's share of its parent."""
    return revenue.build_geography_rollup(
        read_orders(spark, data_dir), read_dimensions(spark, data_dir)
    )


def channel_status_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue and fees for every combination of year, channel and status."""
    return revenue.build_channel_status_cube(read_orders(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order totals per country and channel."""
    orders = read_orders(spark, data_dir)
    dimensions = read_dimensions(spark, data_dir)
    return revenue.estimate_order_value_quantiles(orders, dimensions)


def top_products_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by completed revenue for each branch and year."""
    return products.get_top_products(read_sales_tables(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each branch's products as A, B or C by their share of branch revenue."""
    return products.assign_abc_classes(
        read_orders(spark, data_dir), read_items(spark, data_dir)
    )


def note_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent customer requests for each product."""
    return products.note_requests(read_items(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products that are bought together, with confidence and lift."""
    return baskets.find_product_pairs(read_items(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets (sets of products often ordered together)."""
    return baskets.find_frequent_itemsets(read_items(spark, data_dir))


def delivery_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention rates for monthly cohorts of delivery addresses."""
    return customers.compute_cohort_retention(read_orders(spark, data_dir))


def approx_delivery_reach(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write a sketch per country and month, then estimate distinct addresses from the sketches."""
    orders = read_orders(spark, data_dir)
    dimensions = read_dimensions(spark, data_dir)
    sketches = customers.build_monthly_address_sketches(orders, dimensions)
    lake = create_lake(spark, data_dir, output_root)
    return customers.estimate_delivery_reach(
        lake.overwrite(sketches, GOLD, ADDRESS_SKETCHES_TABLE)
    )


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent delivery addresses across the chain."""
    return customers.find_frequent_addresses(read_orders(spark, data_dir))
