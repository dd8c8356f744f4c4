"""Demand: the sum of positive line quantities on completed orders, by branch, product and day.

Headers and lines are joined on `order_id` only, as in the wide table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillbook.functions.orders import COMPLETED, has_status
from tillbook.operators.skew import join_and_sum

BRANCH_PRODUCT_KEY = ("branch_id", "product_id")

# Default query date range (the trading period). Dates outside it are data entry errors.
FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2025, 12, 31)


def compute_demand(
    orders: DataFrame,
    items: DataFrame,
    group_cols: Sequence[str],
    date_filter: Column | None = None,
) -> DataFrame:
    """Aggregate demand as `units`, with the joined row count as `pairs`.

    `group_cols` may come from either table. `date_filter` is applied to headers before the join.
    """
    headers = orders.filter(has_status(COMPLETED)).dropna(
        subset=["branch_id", "order_date"]
    )
    if date_filter is not None:
        headers = headers.filter(date_filter)
    lines = items.filter((col("quantity") > 0) & col("product_id").isNotNull())
    return join_and_sum(
        headers.select(
            "order_id", *(name for name in group_cols if name in orders.columns)
        ),
        lines.select(
            "order_id",
            *(name for name in group_cols if name in items.columns),
            col("quantity").alias("units"),
        ),
        ["order_id"],
        group_cols,
        ["units"],
    )


def compute_daily_demand(
    orders: DataFrame, items: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Sum `units` per branch, product and `order_date` over an inclusive date range.

    Days without demand are omitted.
    """
    daily_demand = compute_demand(
        orders,
        items,
        [*BRANCH_PRODUCT_KEY, "order_date"],
        col("order_date").between(start_date, end_date),
    )
    return daily_demand.select(*BRANCH_PRODUCT_KEY, "order_date", "units")


def get_period_start(end_date: date, days: int) -> date:
    """Return the start date of a period of `days` days ending on `end_date`, inclusive."""
    return end_date - timedelta(days=days - 1)
