"""Column expressions for order headers and line items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, count, count_if, month, year

# Status and channel values as they appear in the branches' source data. Matching is exact.
COMPLETED = "Finalizado"
PENDING = "Pendente"
CANCELLED = "Cancelado"
STATUSES = {"completed": COMPLETED, "pending": PENDING, "cancelled": CANCELLED}
IN_STORE = "Balcão"
DELIVERED = "Site"


def has_status(*statuses: str) -> Column:
    return col("status").isin(*statuses)


def count_by_status() -> list[Column]:
    """Return the `orders`, `completed`, `pending` and `cancelled` counts, 0 for absent statuses."""
    return [count("*").alias("orders")] + [
        count_if(has_status(status)).alias(name) for name, status in STATUSES.items()
    ]


def order_year() -> Column:
    return year("order_date").alias("order_year")


def order_month() -> Column:
    return month("order_date").alias("order_month")


def line_uid() -> Column:
    """Build a line item's display ID, such as `201-1-2024-11-15`, skipping null parts.

    The ID omits the branch, so it is not unique. Never use it as a join key.
    """
    parts = [col(name).cast("string") for name in ("order_id", "line_no", "order_date")]
    return concat_ws("-", *parts).alias("uid")
