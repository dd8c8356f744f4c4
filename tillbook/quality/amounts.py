"""Data quality checks for manually entered amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    lit,
    trunc,
    when,
)

from tillbook.operators.quantiles import exact_median
from tillbook.operators.skew import dimension_join
from tillbook.sales.orders import get_unambiguous_orders
from tillbook.sources.scratch import materialize


def reconcile_totals(
    orders: DataFrame, items: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Infer whether each branch's item values are unit prices or line totals.

    An order is tested if its ID has a single header and none of its amounts are missing. An
    interpretation matches if the lines plus the delivery fee are within `tolerance` of the total.
    """
    extended_price = col("quantity") * col("item_value")
    line_sums = (
        items.groupBy("order_id")
        .agg(
            F.sum("item_value").alias("as_line_total"),
            F.sum(extended_price).alias("as_unit_price"),
            bool_and(extended_price.isNotNull()).alias("complete"),
        )
        .filter("complete")
    )
    headers = get_unambiguous_orders(
        orders, ["branch_id", "order_total", "delivery_fee"]
    )

    def matches_total(subtotal_col: str) -> Column:
        expected_total = col(subtotal_col) + coalesce("delivery_fee", lit(0))
        return F.abs(expected_total - col("order_total")) <= tolerance

    fits_line_total = matches_total("as_line_total")
    fits_unit_price = matches_total("as_unit_price")
    count_diff = col("only_line_total") - col("only_unit_price")
    interpretation = (
        when(count_diff > 0, "line_total")
        .when(count_diff < 0, "unit_price")
        .otherwise("undecided")
    )
    return (
        headers.dropna(subset=["order_total"])
        .join(line_sums, "order_id")
        .groupBy("branch_id")
        .agg(
            count("*").alias("tested"),
            count_if(fits_line_total & fits_unit_price).alias("fits_both"),
            count_if(fits_line_total & ~fits_unit_price).alias("only_line_total"),
            count_if(~fits_line_total & fits_unit_price).alias("only_unit_price"),
            count_if(~fits_line_total & ~fits_unit_price).alias("fits_neither"),
        )
        .withColumn("reading", interpretation)
    )


def find_item_value_outliers(
    items: DataFrame, factor: int = 3, min_lines: int = 10
) -> DataFrame:
    """Return lines priced more than `factor` times above or below the product's monthly median.

    Only lines with a quantity of 1 are checked, because their unit price equals their line total.
    """
    group_keys = ["product_id", "month"]
    single_unit_lines = (
        items.filter(col("quantity") == 1)
        .dropna(subset=["product_id", "item_value"])
        .withColumn("month", trunc(col("received_at").cast("date"), "month"))
    )
    value = col("item_value")
    median = col("median")
    medians = exact_median(single_unit_lines, group_keys, "item_value")
    medians = materialize(medians.filter((col("total") >= min_lines) & (median > 0)))
    return (
        dimension_join(single_unit_lines, medians, group_keys)
        .filter((value > median * factor) | (value * factor < median))
        .select(
            "order_id",
            "line_no",
            "product_id",
            "item_value",
            "received_at",
            median.cast("double").alias("usual_value"),
        )
    )
