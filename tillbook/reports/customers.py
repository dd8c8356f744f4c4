"""Reports on delivery customers, who are identified only by their free-text address."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    collect_set,
    count,
    date_format,
    explode,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    trunc,
    xxhash64,
)

from tillbook.functions.orders import COMPLETED
from tillbook.functions.times import month_index
from tillbook.sales.consolidate import with_geography
from tillbook.sales.orders import with_clean_address, filter_by_status
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Dimensions

# 2**14 registers give a standard error of 0.8%, in at most 16 KB per sketch.
_SKETCH_BITS = 14
_BUCKETS_PER_HEAVY_HITTER = 32


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for each cohort of new customers, based on completed orders.

    A customer is a (branch, address) pair. Only the set of active months is collected per customer.
    """
    deliveries = with_clean_address(filter_by_status(orders, COMPLETED))
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        deliveries.dropna(subset=["branch_id", "order_date"])
        .groupBy("branch_id", "address")
        .agg(collect_set(trunc("order_date", "month")).alias("months"))
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .withColumn("months_since", month_index("month") - month_index("cohort_month"))
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("customers"))
        .withColumn("cohort_size", first("customers").over(cohort_window))
        .withColumn("retention", col("customers") / col("cohort_size"))
    )


def build_monthly_address_sketches(
    orders: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Count deliveries and build a HyperLogLog sketch of their addresses per country and month."""
    deliveries = with_clean_address(orders.dropna(subset=["order_date"]))
    return (
        with_geography(deliveries, dimensions)
        .groupBy("country_id", trunc("order_date", "month").alias("month"))
        .agg(
            count("*").alias("deliveries"),
            hll_sketch_agg("address", _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_delivery_reach(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct addresses per country by month, year and all time."""
    month = date_format("month", "yyyy-MM")
    year = date_format("month", "yyyy")
    return (
        sketches.withColumn("period", explode(array(month, year, lit("all"))))
        .groupBy("country_id", "period")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("addresses"),
        )
    )


def find_frequent_addresses(
    orders: DataFrame, min_share: Fraction = Fraction(1, 2000)
) -> DataFrame:
    """Return the addresses that receive at least `min_share` of all deliveries, with exact counts.

    The first pass counts into a fixed number of hash buckets, giving an upper bound per address.
    The second counts only the addresses in buckets that meet the threshold, which avoids shuffling
    most of the long tail of occasional customers.
    """
    bucket = pmod(xxhash64("address"), lit(int(_BUCKETS_PER_HEAVY_HITTER / min_share)))
    addresses = with_clean_address(orders).select("address", bucket.alias("bucket"))
    bucket_counts = materialize(
        addresses.groupBy("bucket").agg(count("*").alias("orders"))
    )
    total = bucket_counts.agg(F.sum("orders")).scalar()
    meets_threshold = (
        col("orders") * min_share.denominator >= total * min_share.numerator
    )

    # Safe to broadcast: at most 1 / min_share buckets can meet the threshold.
    candidate_buckets = broadcast(bucket_counts.filter(meets_threshold))
    return (
        addresses.join(candidate_buckets, "bucket", "left_semi")
        .groupBy("address")
        .agg(count("*").alias("orders"))
        .filter(meets_threshold)
        .withColumn("total_deliveries", total)
    )
