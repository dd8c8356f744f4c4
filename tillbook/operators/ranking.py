"""Compute row numbers and ranks without shuffling a whole table or group to one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from tillbook.operators.quantiles import with_cumulative_counts, value_counts
from tillbook.operators.skew import lookup_join
from tillbook.sources.scratch import materialize

# `monotonically_increasing_id` stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str = "position"
) -> DataFrame:
    """Add a 1-based global row number by a total ordering, and return the rows in that order.

    Rows are numbered within sorted range partitions, then offset by the preceding partition sizes.
    """
    numbered_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    row_index = col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)

    row_counts = dict(numbered_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    partition_offset = array(*(lit(offset).cast("long") for offset in offsets))[
        partition_id
    ]
    return numbered_df.withColumn(output_col, partition_offset + row_index).orderBy(
        output_col
    )


def with_rank(
    df: DataFrame, value_col: str, output_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Rank rows within each group by descending `value_col`. Ties share a rank, as in SQL `RANK`.

    The grouping and value columns must not be null.
    """
    df = materialize(df)
    num_greater = col("total") - col("below") - col("at")
    counts = with_cumulative_counts(
        value_counts(df, group_by, value_col), group_by, value_col
    )
    ranks = counts.select(*group_by, value_col, (num_greater + 1).alias(output_col))
    return lookup_join(df, ranks, [*group_by, value_col]).select(
        *df.columns, output_col
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the top `n` rows of each group, with their row number in `output_col`.

    Spark also applies the limit before the shuffle, so a map task emits at most `n` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= n)
