"""Convert revenue to a reporting currency. The marts sum local currencies under a single label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, desc, lit, trunc, when

from tillbook.functions.money import round_to_cents, money_sum, safe_divide
from tillbook.functions.orders import order_year
from tillbook.operators.quantiles import exact_median
from tillbook.operators.skew import (
    PAIR_COUNT_COL,
    dimension_join,
    join_and_sum,
    lookup_join,
)
from tillbook.operators.temporal import as_of_join
from tillbook.sales.consolidate import with_geography, with_product
from tillbook.sales.marts import COUNTRY_KEYS, PRODUCT_KEYS, YEAR_KEYS
from tillbook.sales.orders import get_completed_orders, compute_daily_revenue
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Dimensions, SalesTables, union_with_label

RATE_TYPE = "decimal(18,8)"


def get_valid_rates(quotes: DataFrame) -> DataFrame:
    """Return valid `exchange_rates`, dropping null or non-positive quotes so the prior rate applies."""
    return (
        quotes.filter(col("rate") > 0)
        .groupBy("country_id", "valid_from")
        .agg(F.max("currency").alias("local_currency"), F.max("rate").alias("rate"))
        .withColumn("rate_source", lit("quoted"))
    )


def compute_implied_rates(orders: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Estimate purchasing power parity rates from sales, for use when no quotes are available.

    The chain sells the same meals everywhere, so each country's yearly median order is assumed to
    equal the base country's in value. The base country is the one with the most orders, and its
    rate is always 1. `rate_source` marks the rates as estimates. Each year is computed
    independently: its rate is null if either country has no positive order total that year.
    """
    sales = with_geography(get_completed_orders(orders), dimensions)
    sales = sales.withColumn("valid_from", trunc("order_date", "year"))
    group_cols = ["country_id", "valid_from"]
    medians = exact_median(
        sales.filter(col("order_total") > 0), group_cols, "order_total"
    )
    yearly_stats = materialize(
        sales.groupBy(group_cols).count().join(medians, group_cols, "left")
    )

    counts = yearly_stats.groupBy("country_id").agg(F.sum("count").alias("orders"))
    [base_country] = counts.orderBy(desc("orders"), "country_id").select(
        "country_id"
    ).first() or [None]
    is_base = col("country_id") == lit(base_country)
    base_medians = yearly_stats.filter(is_base).select(
        "valid_from", col("median").alias("worth")
    )
    rate = when(is_base, 1).otherwise(safe_divide(col("worth"), col("median")))
    return yearly_stats.join(base_medians, "valid_from", "left").select(
        *group_cols,
        lit(None).cast("string").alias("local_currency"),
        rate.cast(RATE_TYPE).alias("rate"),
        lit(f"implied by median orders against {base_country}").alias("rate_source"),
    )


def convert_mart_currency(tables: SalesTables, quotes: DataFrame) -> DataFrame:
    """Return the three marts with both `booked_revenue` and `revenue` in the reporting currency.

    Each sales row uses the latest positive quote for its branch's country as of its order date.
    Rows with no date or no such quote are excluded from `revenue` and counted in
    `unconverted_sales`. Sums are exact and rounded once. As in the marts themselves, the row-level
    join of headers and lines is never computed.
    """
    dimensions = tables.dimensions
    rate_keys = ["country_id", "order_date"]
    lines = with_product(tables.items, dimensions).dropna(subset="order_id")
    booked = col("order_total").alias("booked")
    daily_totals = join_and_sum(
        tables.orders.select("order_id", "branch_id", "order_date", booked),
        lines.select("order_id"),
        ["order_id"],
        ["branch_id", "order_date"],
        ["booked"],
    )
    daily_totals = materialize(with_geography(daily_totals, dimensions, totals=True))
    country_dates = daily_totals.select(rate_keys).dropna().distinct()
    rates = as_of_join(
        country_dates,
        get_valid_rates(quotes),
        ["country_id"],
        "order_date",
        "valid_from",
    )
    rates = materialize(rates.select(*rate_keys, "rate"))
    by_day = dimension_join(daily_totals, rates, rate_keys, "left").select(
        "*",
        order_year(),
        when(col("rate").isNull(), col(PAIR_COUNT_COL))
        .otherwise(0)
        .alias("unconverted"),
        (col("booked").cast("decimal(25,2)") * col("rate")).alias("converted"),
    )

    # A line counts once per matching header, at that header's rate, so sum the rates per order ID.
    headers = with_geography(tables.orders.dropna(subset="order_id"), dimensions)
    weights = (
        dimension_join(headers, rates, rate_keys, "left")
        .groupBy("order_id")
        .agg(
            count("*").alias(PAIR_COUNT_COL),
            count_if(col("rate").isNull()).alias("unconverted"),
            F.sum("rate").alias("rates"),
        )
    )
    item_value = round_to_cents("item_value").cast("decimal(15,2)")
    items_with_order_id = tables.items.dropna(subset="order_id")
    by_line = lookup_join(
        lines, weights, ["order_id"], keyed_like=items_with_order_id
    ).withColumns(
        {
            "booked": item_value * col(PAIR_COUNT_COL),
            "converted": item_value * col("rates"),
        }
    )

    def build_mart(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            F.sum(PAIR_COUNT_COL).alias("sales"),
            money_sum("booked").alias("booked_revenue"),
            money_sum("converted").alias("revenue"),
            F.sum("unconverted").alias("unconverted_sales"),
        )

    marts = {
        "product": build_mart(by_line, PRODUCT_KEYS),
        "country": build_mart(by_day, COUNTRY_KEYS),
        "year_branch": build_mart(by_day, YEAR_KEYS),
    }
    metric_cols = marts["product"].drop(*PRODUCT_KEYS).columns
    return union_with_label("mart", marts).select(
        "mart", *PRODUCT_KEYS, *YEAR_KEYS, *metric_cols
    )


def convert_revenue_currency(
    orders: DataFrame, dimensions: Dimensions, rates: DataFrame
) -> DataFrame:
    """Return completed revenue by country and by year and branch, in local and reporting currency.

    `rates` has one row per `country_id` and `valid_from`, with the `local_currency`, the `rate` to
    multiply it by and the `rate_source`. Each day uses the rate in effect on that date, and the
    result includes the order-weighted mean rate and the maximum rate age. Orders without a rate are
    excluded from `revenue` and counted as `unconverted_orders`; no rate is imputed.
    """
    daily_totals = materialize(
        with_geography(compute_daily_revenue(orders), dimensions, totals=True)
    )
    rate_keys = ["country_id", "order_date"]
    rates = rates.withColumns(
        {"rate": col("rate").cast(RATE_TYPE), "set_on": col("valid_from")}
    )
    daily_rates = as_of_join(
        daily_totals.select(rate_keys).distinct(),
        rates,
        ["country_id"],
        "order_date",
        "valid_from",
    )
    joined = dimension_join(daily_totals, materialize(daily_rates), rate_keys).select(
        "*", order_year()
    )

    def aggregate_by(*group_cols: str) -> DataFrame:
        rate = col("rate")
        local_revenue = col("revenue")
        orders = col("orders")
        return joined.groupBy(*group_cols, "country_id", "country").agg(
            F.sum("orders").alias("orders"),
            money_sum("revenue").alias("local_revenue"),
            F.max("local_currency").alias("local_currency"),
            money_sum(local_revenue * rate).alias("revenue"),
            F.sum(when(rate.isNull(), orders).otherwise(0)).alias("unconverted_orders"),
            safe_divide(
                F.sum(orders * rate), F.sum(when(rate.isNotNull(), orders))
            ).alias("mean_rate"),
            F.max("rate_source").alias("rate_source"),
            F.max(datediff("order_date", "set_on")).alias("oldest_rate_days"),
        )

    marts = {
        "year_branch": aggregate_by("order_year", "branch_id", "branch"),
        "country": aggregate_by(),
    }
    return union_with_label("mart", marts)
