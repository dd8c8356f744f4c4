"""Deduplicate to the latest record per key, with partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tillbook.functions.times import interval_since_epoch


def latest_record_agg(
    tie_break_cols: Sequence[str], condition: Column | None = None
) -> Column:
    """Aggregate to a struct with the latest record's `received_at` and `tie_break_cols`.

    Ties on `received_at` are broken by `tie_break_cols` in the order given, ascending with nulls
    last. All values come from the same row, regardless of input order. Only rows matching
    `condition` are considered, and the result is null if none match.
    """
    sort_keys = [-interval_since_epoch(col("received_at"))]
    for name in tie_break_cols:
        sort_keys += [col(name).isNull(), col(name)]
    record = struct(*sort_keys, "received_at")
    return F.min(record if condition is None else when(condition, record))


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    tie_break_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return the latest record per key (see `latest_record_agg`) plus any extra aggregates.

    Spark sorts by the keys to aggregate, so put the most selective key first for best performance.
    """
    grouped_df = df.groupBy(*keys).agg(
        latest_record_agg(tie_break_cols).alias("_winner"), *aggregates
    )
    latest_cols = [
        col("_winner")[name].alias(name) for name in (*tie_break_cols, "received_at")
    ]
    return grouped_df.select(*keys, *latest_cols, *grouped_df.columns[len(keys) + 1 :])


def get_last_by_sequence(
    df: DataFrame, keys: Sequence[str], sequence_cols: Sequence[str]
) -> DataFrame:
    """Return the last full row per key by `sequence_cols`, which must have no nulls or ties."""
    value_cols = [name for name in df.columns if name not in (*keys, *sequence_cols)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*sequence_cols, *value_cols)).alias("_last")
    )
    return latest_df.select(*keys, "_last.*").select(df.columns)
