"""Views of the order headers, which include duplicates, corrections and late-arriving records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillbook.functions.money import money_sum
from tillbook.functions.orders import COMPLETED, count_by_status, has_status
from tillbook.functions.text import clean_address, has_content
from tillbook.job_log import log
from tillbook.operators.latest import get_latest_records

ORDER_KEY = ("order_id", "branch_id")
HEADER_VALUE_COLUMNS = (
    "channel",
    "order_date",
    "order_total",
    "delivery_address",
    "delivery_fee",
    "status",
)
_TIE_BREAK_COLUMNS = ("status", *HEADER_VALUE_COLUMNS[:-1])


def status_counts(orders: DataFrame) -> DataFrame:
    """Return a single row with the total, completed, pending and cancelled header counts."""
    return orders.agg(*count_by_status())


def log_status_counts(counts: Mapping[str, int]) -> None:
    """Write the `status_counts` of a run's headers to the job log."""
    log.info(
        "%(orders)d orders: %(completed)d completed, %(pending)d pending, %(cancelled)d cancelled",
        counts,
    )


def filter_by_status(df: DataFrame, status: str) -> DataFrame:
    """Return the rows whose status exactly matches `status`."""
    return df.filter(has_status(status))


def get_completed_orders(orders: DataFrame) -> DataFrame:
    """Return completed headers with a non-null branch, date and total, without deduplicating."""
    return filter_by_status(orders, COMPLETED).dropna(
        subset=["branch_id", "order_date", "order_total"]
    )


def compute_daily_revenue(orders: DataFrame) -> DataFrame:
    """Count completed `orders` and sum their `revenue` per branch and day."""
    return (
        get_completed_orders(orders)
        .groupBy("branch_id", "order_date")
        .agg(count("*").alias("orders"), money_sum("order_total").alias("revenue"))
    )


def get_current_orders(
    orders: DataFrame, value_cols: Sequence[str] = HEADER_VALUE_COLUMNS
) -> DataFrame:
    """Return the latest version of each order, with its version count and first arrival time.

    Orders are keyed by `order_id` and `branch_id`. Ties on `received_at` are broken by status, then
    by the other columns in schema order, all ascending. Requesting fewer `value_cols` prunes the
    trailing tie-break columns from the scan and shuffle, since they cannot affect the result.
    """
    tie_break_cols = _TIE_BREAK_COLUMNS[
        : max(map(_TIE_BREAK_COLUMNS.index, value_cols)) + 1
    ]
    history_aggs = count("*").alias("versions"), F.min("received_at").alias(
        "first_received_at"
    )
    latest = get_latest_records(
        orders.dropna(subset=list(ORDER_KEY)), ORDER_KEY, tie_break_cols, *history_aggs
    )
    return latest.select(
        "branch_id",
        "order_id",
        *value_cols,
        "received_at",
        "versions",
        "first_received_at",
    )


def get_unambiguous_orders(orders: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return headers whose `order_id` occurs exactly once, so lines join to them unambiguously."""
    return (
        orders.dropna(subset=["order_id"])
        .groupBy("order_id")
        .agg(
            count("*").alias("headers"),
            *(F.max(name).alias(name) for name in value_cols),
        )
        .filter(col("headers") == 1)
        .drop("headers")
    )


def with_clean_address(orders: DataFrame) -> DataFrame:
    """Add the normalized delivery address as `address` and drop orders without one."""
    # This filter is pushed down to the scan, which avoids running the regex on in-store orders.
    delivery_orders = orders.filter(has_content(col("delivery_address")))
    return delivery_orders.withColumn("address", clean_address()).filter(
        has_content(col("address"))
    )
