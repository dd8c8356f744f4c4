"""Revenue reports that, unlike the three marts, deduplicate orders and line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    lead,
    lit,
    row_number,
    trunc,
    when,
)

from tillbook.functions.money import (
    MONEY,
    round_to_cents,
    money_sum,
    money_sum_or_zero,
    safe_divide,
)
from tillbook.functions.orders import COMPLETED, order_year
from tillbook.operators.latest import get_latest_records
from tillbook.operators.ranking import with_rank
from tillbook.operators.sizing import small_tasks
from tillbook.operators.skew import lookup_join
from tillbook.sales.consolidate import with_geography, with_product
from tillbook.sales.orders import (
    ORDER_KEY,
    get_current_orders,
    get_unambiguous_orders,
    filter_by_status,
)
from tillbook.sales.ownership import with_owning_branch
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Dimensions, SalesTables


def owned_sales(tables: SalesTables) -> DataFrame:
    """Build the denormalized sales table with one row per line, without fan-out or dropped rows.

    Lines of an order ID that differ only in `received_at` are deduplicated. Each line is attributed
    to the order received closest to its first arrival and joined to that order's latest version.
    Lines with a null order ID cannot be identified as resends, so each arrival is kept. Unmatched
    join keys produce null columns.
    """
    line_cols = ["line_no", "product_id", "quantity", "item_value", "note"]
    header_cols = ["channel", "order_date", "status"]
    arrival_if_null_id = when(col("order_id").isNull(), col("received_at")).alias(
        "apart"
    )
    headers = get_current_orders(tables.orders, header_cols).select(
        *ORDER_KEY, *header_cols
    )
    with small_tasks(tables.orders, tables.items):
        deduped = materialize(
            tables.items.groupBy("order_id", *line_cols, arrival_if_null_id)
            .agg(F.min("received_at").alias("received_at"))
            .drop("apart")
        )
        lines = with_owning_branch(deduped, tables.orders).select(
            *ORDER_KEY, *line_cols, "received_at"
        )
        attributed = materialize(
            lookup_join(materialize(lines), headers, ORDER_KEY, "left")
        )
    # Join the dimensions last to avoid shuffling their name columns with the lines.
    enriched = with_product(attributed, tables.dimensions, "left")
    return with_geography(enriched, tables.dimensions, "left").select(
        *ORDER_KEY,
        *header_cols,
        *line_cols,
        "received_at",
        "product",
        "branch",
        "state",
        "country",
    )


def compute_net_sales(orders: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Aggregate orders whose latest version is completed, by year and branch.

    Branches missing from the dimension tables are kept, with null names.
    """
    latest = get_current_orders(
        orders, ["order_date", "order_total", "delivery_fee", "status"]
    )
    totals = (
        filter_by_status(latest, COMPLETED)
        .groupBy(order_year(), "branch_id")
        .agg(
            count("*").alias("orders"),
            money_sum("order_total").alias("revenue"),
            money_sum(round_to_cents("delivery_fee")).alias("delivery_fees"),
            count("order_total").alias("priced"),
        )
    )
    return with_geography(totals, dimensions, "left", totals=True).select(
        "order_year",
        "branch_id",
        "branch",
        "country",
        "orders",
        "revenue",
        "delivery_fees",
        safe_divide(col("revenue"), col("priced")).alias("average_order"),
    )


def compute_restatements(orders: DataFrame, days_to_close: int = 3) -> DataFrame:
    """Compare completed revenue `reported` at close with its current value, per branch and month.

    A month's close includes everything received through day `days_to_close` of the following month.
    The difference is split into `late_revenue`, from orders first received after the close, and
    `corrections`, from later versions of orders already received. Each version is booked under its
    own order date, so moving an order to another month corrects both months.
    """
    # Only the last version before each close was reported, which bounds the window to one row per period.
    period = trunc(date_sub(col("received_at").cast("date"), days_to_close), "month")
    versions = get_latest_records(
        orders.dropna(subset=list(ORDER_KEY)).withColumn("period", period),
        [*ORDER_KEY, "period"],
        ["status", "channel", "order_date", "order_total"],
    )
    window = Window.partitionBy(*ORDER_KEY)
    month = trunc("order_date", "month")
    next_period = lead("period").over(window.orderBy("period"))
    was_reported = (col("period") <= month) & (
        next_period.isNull() | (month < next_period)
    )
    booked = coalesce(when(col("status") == COMPLETED, col("order_total")), lit(0))
    is_late = (F.min("period").over(window) > month) & F.max("then").over(
        window
    ).isNull()
    order_months = (
        versions.withColumn("then", when(was_reported, booked))
        .withColumns({"now": when(next_period.isNull(), booked), "is_late": is_late})
        .filter(month.isNotNull() & coalesce("then", "now").isNotNull())
        .groupBy(*ORDER_KEY, month.alias("month_start"), "is_late")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in ("then", "now")))
    )

    late_flag = col("is_late")
    delta = col("now") - col("then")
    totals = order_months.groupBy("branch_id", "month_start").agg(
        money_sum_or_zero("then").alias("reported"),
        count_if(late_flag).alias("late_orders"),
        money_sum_or_zero(when(late_flag, delta)).alias("late_revenue"),
        count_if(~late_flag & (delta != 0)).alias("corrected_orders"),
        money_sum_or_zero(when(~late_flag, delta)).alias("corrections"),
        money_sum_or_zero("now").alias("revenue"),
    )
    with small_tasks(orders):
        return materialize(totals)


def compute_product_revenue(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute and rank every product's revenue from the distinct lines of completed orders.

    Some branches record `item_value` as a unit price and others as a line total, so revenue is
    reported under both interpretations. The rank uses the unit price interpretation.
    """
    completed_ids = filter_by_status(orders, COMPLETED).select("order_id").distinct()
    lines = items.drop("received_at").dropna(subset=["order_id", "product_id"])
    product_totals = (
        lookup_join(lines, completed_ids, ["order_id"], "left_semi")
        .distinct()
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units_sold"),
            money_sum("item_value").alias("revenue_as_line_total"),
            money_sum(col("quantity") * col("item_value")).alias(
                "revenue_as_unit_price"
            ),
        )
    )
    product_revenue = products.join(product_totals, "product_id", "left").withColumns(
        {name: coalesce(name, lit(0)) for name in product_totals.columns[1:]}
    )
    return with_rank(product_revenue, "revenue_as_unit_price", "revenue_rank")


def allocate_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Allocate each unambiguous order's total across its products, pro rata by value.

    Uses the largest remainder method: shares are rounded down and leftover cents go to the largest
    remainders, so an order's allocations sum to its total. Integer arithmetic keeps this exact.
    """
    headers = get_unambiguous_orders(orders, ["branch_id", "order_total"])
    thousandths = (col("item_value") * 1000).cast("decimal(12,0)")
    weights = (
        items.filter((col("quantity") > 0) & (col("item_value") > 0))
        .dropna(subset=["product_id"])
        .groupBy("order_id", "product_id")
        .agg(F.sum(col("quantity") * thousandths).alias("weight"))
    )

    # With one row per order and product, window partitions are bounded by the number of products.
    order_window = Window.partitionBy("order_id")
    total_cents = (col("order_total") * 100).cast("decimal(12,0)")
    weighted_cents = total_cents * col("weight")
    remainder_rank = row_number().over(
        order_window.orderBy(desc("remainder"), "product_id")
    )
    leftover_cents = total_cents - F.sum("floor").over(order_window)
    return (
        weights.join(headers.filter(col("order_total") >= 0), "order_id")
        .withColumn("whole", F.sum("weight").over(order_window))
        .withColumn("floor", call_function("div", weighted_cents, col("whole")))
        .withColumn("remainder", weighted_cents % col("whole"))
        .withColumn(
            "cents", col("floor") + (remainder_rank <= leftover_cents).cast("long")
        )
        .select(
            "order_id",
            "product_id",
            "branch_id",
            (col("cents").cast(MONEY) / 100).cast(MONEY).alias("allocated"),
        )
    )
