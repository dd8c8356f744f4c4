"""Exact column statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    grouping,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and distinct counts, top frequency and max string length.

    Values of all columns are counted in one scan and one shuffle. Frequent values are partially
    aggregated before the shuffle. An empty table still yields one row per column.
    """
    column_names = df.columns
    grouping_column = coalesce(
        *(when(grouping(name) == 0, name) for name in column_names)
    )
    frequencies = df.groupingSets([[name] for name in column_names], *column_names).agg(
        grouping_column.alias("_column"), F.count("*").alias("_rows")
    )

    def build_column_stats(field: StructField) -> Column:
        value, count = col(field.name), col("_rows")
        is_current_column = col("_column") == field.name
        is_string = isinstance(field.dataType, StringType)
        metrics = {
            "row_count": F.sum(when(is_current_column, count)),
            "null_count": F.sum(when(is_current_column & value.isNull(), count)),
            "distinct_count": F.count(value),
            "top_count": F.max(when(value.isNotNull(), count)),
        }
        return struct(
            lit(field.name).alias("column_name"),
            *(coalesce(metric, lit(0)).alias(name) for name, metric in metrics.items()),
            (F.max(length(value)) if is_string else lit(None))
            .cast("int")
            .alias("max_length"),
        )

    column_stats = array(*map(build_column_stats, df.schema))
    return frequencies.agg(column_stats.alias("columns")).select(inline("columns"))
