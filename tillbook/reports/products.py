"""Reports on product sales by branch and on customer requests in line item notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    coalesce,
    col,
    desc,
    explode,
    lit,
    lower,
    split,
    transform,
    when,
)

from tillbook.functions.money import MONEY_TOTAL, round_to_cents, safe_divide
from tillbook.functions.orders import COMPLETED, order_year
from tillbook.functions.text import normalize_nfc, has_content, squeeze
from tillbook.operators.ranking import top_n_per_group
from tillbook.operators.skew import join_and_sum
from tillbook.sales.consolidate import with_geography, with_product
from tillbook.sales.orders import filter_by_status
from tillbook.sources.tables import SalesTables


def get_top_products(tables: SalesTables, n: int = 5) -> DataFrame:
    """Return the top `n` products by completed revenue for each branch and year."""
    group_cols = ["branch_id", "order_year"]
    headers = filter_by_status(tables.orders, COMPLETED).select(
        "order_id", "branch_id", order_year()
    )
    lines = tables.items.select(
        "order_id",
        "product_id",
        coalesce("quantity", lit(0)).alias("units_sold"),
        coalesce(round_to_cents("item_value"), lit(0)).alias("revenue"),
    )
    totals = join_and_sum(
        headers.dropna(),
        lines,
        ["order_id"],
        [*group_cols, "product_id"],
        ["units_sold", "revenue"],
    )
    product_totals = with_product(totals, tables.dimensions, keyed_like=lines)
    enriched = with_geography(product_totals, tables.dimensions, totals=True)
    top_n = top_n_per_group(
        enriched, group_cols, [desc("revenue"), asc("product_id")], n, "position"
    )
    revenue = col("revenue").cast(MONEY_TOTAL)
    return top_n.select(
        *group_cols, "position", "product_id", "product", "units_sold", revenue
    )


def assign_abc_classes(
    orders: DataFrame, items: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes to each branch's products by revenue, to prioritize inventory control.

    A product is class A if higher-ranked products make up less than `a_percent` of branch revenue,
    B if less than `b_percent`, and C otherwise. Products without positive revenue are excluded.
    """
    headers = (
        filter_by_status(orders, COMPLETED).select("order_id", "branch_id").dropna()
    )
    lines = items.select(
        "order_id", "product_id", round_to_cents("item_value").alias("revenue")
    ).dropna()
    totals = join_and_sum(
        headers, lines, ["order_id"], ["branch_id", "product_id"], ["revenue"]
    )

    # With one row per branch and product, window partitions are bounded by the number of products.
    branch_window = Window.partitionBy("branch_id").orderBy(
        desc("revenue"), "product_id"
    )
    running_total = F.sum("revenue").over(branch_window)
    total = F.sum("revenue").over(
        branch_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    preceding_x100 = (running_total - col("revenue")) * 100
    abc_class = (
        when(preceding_x100 < total * a_percent, "A")
        .when(preceding_x100 < total * b_percent, "B")
        .otherwise("C")
    )
    return totals.filter(col("revenue") > 0).select(
        "branch_id",
        "product_id",
        col("revenue").cast(MONEY_TOTAL),
        safe_divide(running_total, total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def note_requests(items: DataFrame, n: int = 3) -> DataFrame:
    """Return the `n` most frequent requests per product, parsed from line item notes.

    Notes are split on commas and semicolons; case, Unicode form and whitespace are normalized.
    Identical notes are aggregated first, so each is parsed only once per product.
    """
    items_with_notes = items.filter(
        col("product_id").isNotNull() & col("note").isNotNull()
    )
    note_counts = items_with_notes.groupBy("product_id", "note").count()
    tokens = split(lower(normalize_nfc(col("note"))), "[,;]")
    requests = (
        note_counts.withColumn(
            "request", explode(array_distinct(transform(tokens, squeeze)))
        )
        .filter(has_content(col("request")))
        .groupBy("product_id", "request")
        .agg(F.sum("count").alias("line_count"))
    )
    sort_cols = [desc("line_count"), asc("request")]
    return top_n_per_group(requests, ["product_id"], sort_cols, n, "position").select(
        "product_id", "position", "request", "line_count"
    )
