"""Completeness, timeliness and validity checks for the branches' nightly files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lit,
    nullif,
    sha2,
    struct,
    to_json,
    when,
)

from tillbook.operators.skew import lookup_join
from tillbook.sources import drops
from tillbook.sources.scratch import materialize

# Files are due the night after their business date.
_MAX_DELAY_DAYS = 1


def build_file_manifest(files: DataFrame) -> DataFrame:
    """Return one row per file with its readability, record counts, delay and duplicate status.

    `copy_of` is the first file with the same sender, kind, business date and content. Contents
    are compared by SHA-256 to avoid shuffling the file text.
    """
    dedup_key = struct(
        "branch_id", "kind", "business_date", sha2("content", 256).alias("text")
    )
    delay = datediff(col("received_at").cast("date"), "business_date") - _MAX_DELAY_DAYS
    manifest = materialize(
        files.select(
            "file_id",
            "received_at",
            to_json(dedup_key).alias("identity"),
            drops.has_valid_header().alias("readable"),
            drops.record_count().cast("long").alias("records"),
            when(delay < 0, 0).otherwise(delay).alias("days_late"),
        )
    )
    originals = manifest.groupBy("identity").agg(
        F.min(struct("received_at", "file_id"))["file_id"].alias("original")
    )
    valid_lines = drops.validate_lines(files).filter(col("fault").isNull())
    valid_counts = valid_lines.groupBy("file_id").count()
    return (
        lookup_join(manifest, originals, ["identity"])
        .join(valid_counts, "file_id", "left")
        .select(
            "file_id",
            "readable",
            "records",
            coalesce("count", lit(0)).alias("well_formed"),
            "days_late",
            nullif("original", "file_id").alias("copy_of"),
        )
    )


def find_missing_drops(files: DataFrame, branches: DataFrame) -> DataFrame:
    """Return the date ranges with missing files, per branch and file kind.

    Every branch is expected to send both kinds daily, from the earliest to the latest business date
    of any file. Ranges come from the gaps between files, which avoids a date spine per branch.
    """
    group_keys = ["branch_id", "kind"]
    first_day = files.agg(F.min("business_date")).scalar()
    last_day = files.agg(F.max("business_date")).scalar()

    file_dates = files.select(*group_keys, col("business_date").alias("day")).dropna()
    # A sentinel on the day after the period closes the last gap, even for a branch with no files.
    sentinels = branches.select(
        "branch_id",
        explode(lit(list(drops.SCHEMAS_BY_KIND))).alias("kind"),
        date_add(last_day, 1).alias("day"),
    )
    previous_day = lag("day").over(Window.partitionBy(*group_keys).orderBy("day"))
    return (
        file_dates.filter(col("kind").isin(*drops.SCHEMAS_BY_KIND))
        .distinct()
        .unionByName(sentinels)
        .withColumn("previous", previous_day)
        .select(
            *group_keys,
            coalesce(date_add("previous", 1), first_day).alias("first_day"),
            date_sub("day", 1).alias("last_day"),
        )
        .withColumn("days", datediff("last_day", "first_day") + 1)
        .filter(col("days") > 0)
        .join(branches.select("branch_id", "branch"), "branch_id")
    )


def arrival_delays(orders: DataFrame) -> DataFrame:
    """Compute per-branch statistics for the days between an order's date and its first arrival.

    An order received before its order date is `misdated` and has no delay. The percentiles are
    exact; they come from a histogram of delays, which stays small with one bin per day.
    """
    order_keys = ["branch_id", "order_id", "order_date"]
    days_to_arrival = datediff(F.min("received_at").cast("date"), "order_date")
    histogram = (
        orders.dropna(subset=order_keys)
        .groupBy(*order_keys)
        .agg(days_to_arrival.alias("days"))
        .groupBy("branch_id", when(col("days") >= 0, col("days")).alias("delay"))
        .count()
    )
    delay, count = col("delay"), col("count")
    valid_count = when(delay.isNotNull(), count).otherwise(0)
    branch_window = Window.partitionBy("branch_id")

    def percentile(percent: int) -> Column:
        return F.min(when(col("reached") * 100 >= col("all") * percent, delay))

    return (
        histogram.withColumn(
            "reached", F.sum(valid_count).over(branch_window.orderBy("delay"))
        )
        .withColumn("all", F.sum(valid_count).over(branch_window))
        .groupBy("branch_id")
        .agg(
            F.sum(valid_count).alias("orders"),
            F.sum(count - valid_count).alias("misdated"),
            F.sum(when(delay > _MAX_DELAY_DAYS, count).otherwise(0)).alias(
                "late_orders"
            ),
            percentile(50).alias("median_days"),
            percentile(95).alias("p95_days"),
            F.max(delay).alias("max_days"),
        )
    )
