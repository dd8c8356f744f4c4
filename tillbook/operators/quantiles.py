"""Exact order statistics of a decimal or integer column, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, get, lit, shiftright, size

from tillbook.sources.scratch import materialize

_VALUES_PER_BUCKET = 1_000_000


def value_counts(
    df: DataFrame, group_by: Sequence[str], value_col: str, weight: Column | None = None
) -> DataFrame:
    """Return the frequency of each value per group as `at`, excluding null keys and values."""
    count = F.sum(lit(1) if weight is None else weight)
    return (
        df.dropna(subset=[*group_by, value_col])
        .groupBy(*group_by, value_col)
        .agg(count.alias("at"))
    )


def with_cumulative_counts(
    counts: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Extend `value_counts` with the group's count of smaller values (`below`) and its `total`.

    Values are bucketed into ranges of at most a million possible values. Running sums are computed
    within each bucket and across bucket totals, so no window partition has to hold all of a
    group's rows or distinct values. `counts` is read twice.
    """
    scale = getattr(counts.schema[value_col].dataType, "scale", 0)
    bucket = floor(col(value_col).cast("double") / (_VALUES_PER_BUCKET / 10**scale))
    histogram = counts.withColumn("_band", bucket)

    group_window = Window.partitionBy(*group_by)
    bucket_offsets = (
        histogram.groupBy(*group_by, "_band")
        .agg(F.sum("at").alias("_size"))
        .select(
            *group_by,
            "_band",
            (F.sum("_size").over(group_window.orderBy("_band")) - col("_size")).alias(
                "_earlier"
            ),
            F.sum("_size").over(group_window).alias("total"),
        )
    )
    below_in_bucket = F.sum("at").over(
        Window.partitionBy(*group_by, "_band").orderBy(value_col)
    ) - col("at")
    return (
        histogram.withColumn("_in_band", below_in_bucket)
        .join(bucket_offsets, [*group_by, "_band"])
        .withColumn("below", col("_earlier") + col("_in_band"))
        .select(*group_by, value_col, "below", "at", "total")
    )


def exact_median(
    df: DataFrame, group_by: Sequence[str], value_col: str, weight: Column | None = None
) -> DataFrame:
    """Return each group's `total` count and its `median` as an exact decimal.

    For an even count, the median is the mean of the two middle values.
    """
    below = col("below")
    frequency = col("at")
    total = col("total")
    is_middle_value = (2 * below <= total) & (2 * (below + frequency) >= total)
    counts = materialize(value_counts(df, group_by, value_col, weight))
    return (
        with_cumulative_counts(counts, group_by, value_col)
        .filter(is_middle_value)
        .groupBy(*group_by)
        .agg(
            F.max("total").alias("total"),
            midpoint(F.min(value_col), F.max(value_col)).alias("median"),
        )
    )


def sorted_median(values: Column) -> Column:
    """Return the exact median of a short, sorted, non-empty array."""
    last_index = size(values) - 1
    return midpoint(
        get(values, shiftright(last_index, 1)),
        get(values, shiftright(last_index + 1, 1)),
    )


def midpoint(low: Column, high: Column) -> Column:
    """Return the mean of two numbers, multiplying by 0.5 as decimal division may lose precision."""
    return (low + high) * lit("0.5").cast("decimal(1,1)")
