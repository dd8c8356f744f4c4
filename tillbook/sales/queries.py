"""Read-only sales model queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.sales import branches, orders
from tillbook.sources.tables import read_orders, read_sales_tables, read_table


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order headers in total and by status (completed, pending and cancelled)."""
    return orders.status_counts(read_orders(spark, data_dir))


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order."""
    return orders.get_current_orders(read_orders(spark, data_dir))


def branch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each branch's name and state, with validity periods."""
    return branches.build_branch_history(
        read_table(spark, data_dir, schemas.BRANCH_EXPORTS)
    )


def sales_by_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed sales by each branch's state as of the order date."""
    return branches.compute_sales_by_state_as_of(
        read_orders(spark, data_dir),
        read_table(spark, data_dir, schemas.BRANCH_EXPORTS),
        read_table(spark, data_dir, schemas.STATES),
    )
