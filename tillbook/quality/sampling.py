"""Stratified random sampling of orders for audits against the branches' paper records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, xxhash64

from tillbook.functions.orders import order_year
from tillbook.operators.ranking import top_n_per_group


def sample_orders(orders: DataFrame, seed: int, size: int = 20) -> DataFrame:
    """Sample `size` distinct orders per branch and year, or all of them if there are fewer.

    Orders are ranked by a hash of the seed and the order key, so the sample is deterministic for a
    given seed and duplicate rows do not increase an order's selection probability.
    """
    stratum_keys = ["branch_id", "order_year"]
    distinct_orders = (
        orders.select("branch_id", order_year(), "order_id").dropna().distinct()
    )
    sort_hash = xxhash64(lit(seed).cast("long"), *stratum_keys, "order_id")
    sampled = top_n_per_group(
        distinct_orders, stratum_keys, [sort_hash, col("order_id")], size, "draw"
    )
    stratum_sizes = distinct_orders.groupBy(*stratum_keys).agg(
        count("*").alias("population")
    )
    return sampled.join(stratum_sizes, stratum_keys).select(
        *stratum_keys, "draw", "order_id", "population"
    )
