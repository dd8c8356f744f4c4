"""Branch attribution for order lines, which have no `branch_id` in the source data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    dense_rank,
    least,
    lit,
    struct,
    when,
)

from tillbook.operators.skew import HotKeys, find_hot_keys, salted_join
from tillbook.operators.temporal import with_adjacent_events


def with_owning_branch(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Add `branch_id` to each line from the header with the same `order_id` and nearest arrival.

    A branch sends its header and line files within minutes of each other, so arrival time
    disambiguates reused order ids. Ties are broken by the lowest `branch_id`. `gap_seconds` and
    `candidate_branches` indicate how reliable the match is.
    """
    join_keys = ["order_id"]
    headers = orders.dropna(subset=["order_id", "branch_id"])
    header_hot_keys, line_hot_keys = find_hot_keys(
        join_keys, headers, lines.dropna(subset=join_keys)
    )
    hot_keys = header_hot_keys | line_hot_keys

    events = _aggregate_arrivals(headers, hot_keys)

    def build_candidate(event_col: str) -> Column:
        event = col(event_col)
        gap = F.abs(event["received_at"] - col("received_at")).alias("gap")
        return when(
            event.isNotNull(), struct(gap, event["branch_id"].alias("branch_id"))
        )

    nearest_match = least(build_candidate("before"), build_candidate("after"))
    return with_adjacent_events(lines, events, "received_at", hot_keys).select(
        *lines.columns,
        nearest_match["branch_id"].alias("branch_id"),
        nearest_match["gap"].cast("long").alias("gap_seconds"),
        coalesce("before.candidates", "after.candidates", lit(0)).alias(
            "candidate_branches"
        ),
    )


def _aggregate_arrivals(headers: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return the lowest `branch_id` per order id and arrival time.

    `candidates` is the number of distinct branches that use the order id.
    """
    min_branch_id = F.min("branch_id").alias("branch_id")
    if hot_keys:
        candidate_counts = headers.groupBy(*hot_keys.on).agg(
            count_distinct("branch_id").alias("candidates")
        )
        return salted_join(
            headers.groupBy(*hot_keys.on, "received_at").agg(min_branch_id),
            candidate_counts,
            hot_keys,
        )
    # Without hot keys, each key fits in one task, so both aggregates share one scan and shuffle.
    order_window = Window.partitionBy(*hot_keys.on)
    return (
        headers.withColumn("rank", dense_rank().over(order_window.orderBy("branch_id")))
        .withColumn("candidates", F.max("rank").over(order_window).cast("long"))
        .groupBy(*hot_keys.on, "received_at", "candidates")
        .agg(min_branch_id)
    )
