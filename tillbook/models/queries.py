"""Entry points that run the models on a directory of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import cancellation, elasticity, menus, segments
from tillbook.sales.demand import FIRST_DAY, LAST_DAY
from tillbook.sources.tables import read_items, read_orders, read_sales_tables


def cancellation_risk(
    spark: SparkSession, data_dir: str, score_from: date = date(2025, 10, 1)
) -> DataFrame:
    """Train a cancellation model on historical orders and score the newer ones."""
    return cancellation.predict_cancellation_risk(
        read_orders(spark, data_dir), score_from
    )


def branch_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster branches into four segments by product mix."""
    return segments.segment_branches(
        read_orders(spark, data_dir), read_items(spark, data_dir)
    )


def menu_recommendations(
    spark: SparkSession, data_dir: str, learn_before: date = date(2025, 1, 1)
) -> DataFrame:
    """Recommend five products per branch that it had not sold before the cutoff date."""
    return menus.recommend_products(read_sales_tables(spark, data_dir), learn_before)


def price_elasticity(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Estimate the price elasticity of each product's share of weekly demand."""
    orders = read_orders(spark, data_dir)
    items = read_items(spark, data_dir)
    return elasticity.fit_price_elasticity(orders, items, first, last)
