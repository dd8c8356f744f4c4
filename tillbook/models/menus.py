"""Recommend products to each branch based on sales at similar branches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from tillbook.models.segments import assign_segments, compute_product_mixes
from tillbook.operators.skew import dimension_join
from tillbook.sales.demand import BRANCH_PRODUCT_KEY, compute_demand
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import SalesTables

# Smoothing prior: the chain-wide share is weighted as this many branches in each segment.
_PRIOR_BRANCHES = 3


def recommend_products(
    tables: SalesTables,
    learn_before: date,
    top_n: int = 5,
    num_segments: int = 4,
    seed: int = 1,
) -> DataFrame:
    """Recommend the top products in each branch's segment that it had not sold before a date.

    `score` is the smoothed share of branches in the segment that sold the product. Products are
    ranked once per segment and each branch gets its `top_n` unsold ones, which avoids a cross join
    with all products or all other branches. `sold_later` is for evaluation only and does not
    affect the ranking.
    """
    orders = tables.orders.withColumn("is_later", col("order_date") >= learn_before)
    demand = materialize(
        compute_demand(orders, tables.items, [*BRANCH_PRODUCT_KEY, "is_later"])
        .join(tables.dimensions.products, "product_id", "left_semi")
        .join(tables.dimensions.branches, "branch_id", "left_semi")
    )
    mixes = compute_product_mixes(demand.filter(~col("is_later")))
    segmented_mixes = mixes.join(
        assign_segments(mixes, num_segments, seed), "branch_id"
    )
    scores = _score_segment_products(segmented_mixes, num_segments)

    # Both arrays contain only known products, so their size is bounded by the product dimension.
    ranked_products = sort_array(collect_list(struct(-col("score"), "product_id")))
    rankings = scores.groupBy("segment").agg(
        ranked_products["product_id"].alias("ranking")
    )
    menus = segmented_mixes.groupBy("branch_id", "segment").agg(
        collect_list("product_id").alias("menu")
    )

    holdout_sales = demand.filter("is_later").select(*BRANCH_PRODUCT_KEY, "is_later")
    return (
        dimension_join(menus, materialize(rankings), ["segment"])
        .withColumn("unsold", array_except("ranking", "menu"))
        .select(
            "branch_id",
            "segment",
            size("unsold").cast("long").alias("candidates"),
            posexplode(F.slice("unsold", 1, top_n)).alias("index", "product_id"),
        )
        .join(scores, ["segment", "product_id"])
        .join(holdout_sales, list(BRANCH_PRODUCT_KEY), "left")
        .select(
            "branch_id",
            (col("index") + 1).alias("position"),
            "product_id",
            "score",
            col("is_later").isNotNull().alias("sold_later"),
            "candidates",
        )
    )


def _score_segment_products(segmented_mixes: DataFrame, num_segments: int) -> DataFrame:
    """Score every (segment, product) pair for products sold by at least one branch."""
    seller_counts = segmented_mixes.groupBy("segment", "product_id").agg(
        count("*").alias("sellers")
    )
    segment_sizes = segmented_mixes.groupBy("segment").agg(
        count_distinct("branch_id").alias("branches")
    )
    segment_ids = explode(sequence(lit(1), lit(num_segments)))
    product_window = Window.partitionBy("product_id")
    chain_share = F.sum("sellers").over(product_window) / F.sum("branches").over(
        product_window
    )
    smoothed_count = col("sellers") + _PRIOR_BRANCHES * chain_share
    score = smoothed_count / (col("branches") + _PRIOR_BRANCHES)
    return materialize(
        seller_counts.select("product_id")
        .distinct()
        .withColumn("segment", segment_ids)
        .join(segment_sizes, "segment")
        .join(seller_counts, ["segment", "product_id"], "left")
        .fillna(0, ["sellers"])
        .select("segment", "product_id", score.alias("score"))
    )
