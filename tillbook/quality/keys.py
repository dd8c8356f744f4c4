"""Join key checks that detect row loss and fan-out in the consolidation.

All metrics are derived from per-key counts, so no check materializes the fanned-out rows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
)

from tillbook.functions.money import round_to_cents, money_sum_or_zero, safe_divide
from tillbook.functions.orders import line_uid
from tillbook.operators.sizing import small_tasks
from tillbook.operators.skew import (
    PAIR_COUNT_COL,
    join_and_sum,
    lookup_join,
    many_to_many_join,
)
from tillbook.sales.consolidate import with_geography, with_product
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Dimensions, SalesTables, union_with_label


def find_orphan_keys(tables: SalesTables) -> DataFrame:
    """Return the unmatched key values of each join, with their row counts."""
    dimensions = tables.dimensions

    def count_unmatched(df: DataFrame, key: str, dimension: DataFrame) -> DataFrame:
        counts = df.groupBy(key).agg(count("*").alias("row_count"))
        return counts.join(dimension.select(key), key, "left_anti").select(
            col(key).cast("string").alias("key_value"), "row_count"
        )

    checks = {
        "line_product": count_unmatched(
            tables.items, "product_id", dimensions.products
        ),
        "order_branch": count_unmatched(
            tables.orders, "branch_id", dimensions.branches
        ),
        "branch_state": count_unmatched(
            dimensions.branches, "state_id", dimensions.states
        ),
        "state_country": count_unmatched(
            dimensions.states, "country_id", dimensions.countries
        ),
    }
    return _find_unmatched_order_ids(tables.orders, tables.items).unionByName(
        union_with_label("check_name", checks)
    )


def _find_unmatched_order_ids(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Find headers without lines and lines without headers in a single aggregation."""
    sides = {
        "order_lines": orders.select("order_id"),
        "line_order": items.select("order_id"),
    }
    counts = union_with_label("side", sides).groupBy("order_id")
    counts = counts.agg(*(count_if(col("side") == name).alias(name) for name in sides))
    return (
        counts.filter(col("order_id").isNull() | (least(*sides) == 0))
        .unpivot("order_id", list(sides), "check_name", "row_count")
        .filter(col("row_count") > 0)
        .select(
            "check_name", col("order_id").cast("string").alias("key_value"), "row_count"
        )
    )


def find_reused_order_ids(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return order IDs used by multiple branches, with the row count each produces when joined."""
    header_stats = (
        orders.dropna(subset=["order_id"])
        .groupBy("order_id")
        .agg(
            count_distinct("branch_id").alias("branch_count"),
            count("*").alias("header_rows"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
        .filter(col("branch_count") > 1)
    )
    line_counts = items.groupBy("order_id").agg(count("*").alias("line_rows"))
    return (
        header_stats.join(line_counts, "order_id", "left")
        .fillna(0, ["line_rows"])
        .select(
            "order_id",
            "branch_count",
            "header_rows",
            "line_rows",
            (col("header_rows") * col("line_rows")).alias("joined_rows"),
            "first_date",
            "last_date",
        )
    )


def uid_collisions(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the line UIDs shared by multiple header-line pairs.

    Pairs that span at most one branch and one product are just duplicates.
    """
    header_counts = orders.groupBy("order_id", "order_date").agg(
        count("*").alias("headers"), count_distinct("branch_id").alias("branch_count")
    )
    line_counts = items.groupBy("order_id", "line_no").agg(
        count("*").alias("lines"), count_distinct("product_id").alias("product_count")
    )
    # A UID encodes the order ID, order date and line number, so each joined row is one UID.
    with small_tasks(orders, items):
        return materialize(
            many_to_many_join(
                header_counts, line_counts, ["order_id"], keyed_like=(orders, items)
            )
            .withColumn("pair_count", col("headers") * col("lines"))
            .filter(col("pair_count") > 1)
            .select(line_uid(), "pair_count", "branch_count", "product_count")
        )


def compute_revenue_inflation(tables: SalesTables) -> DataFrame:
    """Compare each country's order totals with its mart revenue, which repeats them per line."""
    line_counts = (
        with_product(tables.items, tables.dimensions)
        .groupBy("order_id")
        .agg(count("*").alias("weight"))
    )
    headers = tables.orders.select("order_id", "branch_id", "order_total")
    branch_totals = (
        lookup_join(headers, line_counts, ["order_id"], "left")
        .fillna(0, ["weight"])
        .groupBy("branch_id")
        .agg(
            count("*").alias("header_rows"),
            count_if(col("weight") == 0).alias("headers_lost"),
            F.sum("order_total").alias("header_revenue"),
            F.sum("weight").alias("mart_sales"),
            F.sum(col("order_total") * col("weight")).alias("mart_revenue"),
        )
    )
    return (
        with_geography(branch_totals, tables.dimensions, totals=True)
        .groupBy("country")
        .agg(
            F.sum("header_rows").alias("header_rows"),
            F.sum("headers_lost").alias("headers_lost"),
            money_sum_or_zero("header_revenue").alias("header_revenue"),
            F.sum("mart_sales").alias("mart_sales"),
            money_sum_or_zero("mart_revenue").alias("mart_revenue"),
        )
        .withColumn(
            "inflation", safe_divide(col("mart_revenue"), col("header_revenue"))
        )
    )


def build_consolidation_funnel(tables: SalesTables) -> DataFrame:
    """Return the row count and item revenue retained and lost at each of the five joins.

    The first step is the join of headers and lines; the last one matches the wide table.
    """
    dimension_cols = ["product", "branch", "state", "country"]
    # Replace each name with a true flag, so a null after a left join always means no match.
    dimensions = zip(tables.dimensions.by_name().values(), dimension_cols)
    flagged_dimensions = Dimensions(
        *(df.withColumn(name, lit(True)) for df, name in dimensions)
    )
    headers = with_geography(tables.orders, flagged_dimensions, "left").select(
        "order_id", *dimension_cols[1:]
    )
    lines = with_product(tables.items, flagged_dimensions, "left").select(
        "order_id", "product", round_to_cents("item_value").alias("revenue")
    )
    totals = join_and_sum(headers, lines, ["order_id"], dimension_cols, ["revenue"])

    def is_retained_after(num_joins: int) -> Column:
        return reduce(
            and_,
            [col(name).isNotNull() for name in dimension_cols[:num_joins]],
            lit(True),
        )

    def build_step_metrics(num_joins: int, name: str) -> Column:
        is_retained = is_retained_after(num_joins)
        is_lost = is_retained_after(max(num_joins - 1, 0)) & ~is_retained_after(
            num_joins
        )
        return struct(
            lit(num_joins + 1).alias("step"),
            lit(name).alias("joined"),
            coalesce(F.sum(when(is_retained, col(PAIR_COUNT_COL))), lit(0)).alias(
                "sales"
            ),
            money_sum_or_zero(when(is_retained, col("revenue"))).alias("item_revenue"),
            coalesce(F.sum(when(is_lost, col(PAIR_COUNT_COL))), lit(0)).alias(
                "sales_lost"
            ),
            money_sum_or_zero(when(is_lost, col("revenue"))).alias("item_revenue_lost"),
        )

    steps = [
        build_step_metrics(num_joins, name)
        for num_joins, name in enumerate(["lines", *dimension_cols])
    ]
    return totals.agg(array(*steps).alias("steps")).select(inline("steps"))
