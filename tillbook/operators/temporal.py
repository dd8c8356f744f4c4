"""Temporal joins that avoid a Cartesian product within each join key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    call_function,
    col,
    desc,
    explode,
    last,
    lit,
    sequence,
    spark_partition_id,
    struct,
    to_date,
    unix_date,
    when,
)

from tillbook.functions.times import interval_since_epoch
from tillbook.operators.skew import SALT_COL, HotKeys, many_to_many_join

_EVENT_COL = "_event"
_TIME_BUCKET_COL = "_slot"


def band_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    time_cols: tuple[str, str],
    tolerance: timedelta,
    key_sources: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Join rows with the same key whose `time_cols` are at most `tolerance` apart, in either order.

    A null key or timestamp matches nothing. If given, `key_sources` are sampled for hot keys
    instead of the inputs, like `keyed_like` in `many_to_many_join`.
    """
    candidates = get_band_join_candidates(
        left, right, on, time_cols, tolerance, key_sources
    )
    return candidates.filter(F.abs(col(time_cols[0]) - col(time_cols[1])) <= tolerance)


def get_band_join_candidates(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    time_cols: tuple[str, str],
    tolerance: timedelta,
    key_sources: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Return candidate pairs for `band_join`: about twice its matches, whatever a key's time span.

    Time is split into buckets as wide as the band, which become part of the join key. A left row's
    band overlaps two buckets and the row is replicated to both, so pass the smaller side as `left`.
    A right row falls in exactly one bucket, so no pair is duplicated.
    """
    bucket_width = lit(max(2 * tolerance, timedelta(microseconds=1)))

    def to_bucket(timestamp: Column) -> Column:
        return call_function("div", interval_since_epoch(timestamp), bucket_width)

    def add_buckets(
        left_df: DataFrame, right_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        left_buckets = sequence(
            to_bucket(col(time_cols[0]) - tolerance),
            to_bucket(col(time_cols[0]) + tolerance),
        )
        right_bucket = to_bucket(col(time_cols[1]))
        return left_df.withColumn(
            _TIME_BUCKET_COL, explode(left_buckets)
        ), right_df.withColumn(_TIME_BUCKET_COL, right_bucket)

    bucketed_sources = key_sources and add_buckets(*key_sources)
    return many_to_many_join(
        *add_buckets(left, right), [*on, _TIME_BUCKET_COL], bucketed_sources
    ).drop(_TIME_BUCKET_COL)


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    on: Sequence[str],
    date_col: str,
    valid_from_col: str,
) -> DataFrame:
    """Add the value columns of the key's latest history row on or before each row's date.

    The columns are null if there is no such row. Both sides must first be reduced to one row per
    key and date, which bounds each window partition by the number of calendar days.
    """
    value_cols = [name for name in history.columns if name not in (*on, valid_from_col)]
    changes = history.select(
        *on, col(valid_from_col).alias(date_col), struct(*value_cols).alias(_EVENT_COL)
    )
    timeline = df.unionByName(
        changes.dropna(subset=[*on, date_col]), allowMissingColumns=True
    )
    running_window = (
        Window.partitionBy(*on)
        .orderBy(date_col, col(_EVENT_COL).isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "_valid", last(_EVENT_COL, ignorenulls=True).over(running_window)
        )
        .filter(col(_EVENT_COL).isNull())
        .select(*df.columns, "_valid.*")
    )


def with_adjacent_events(
    df: DataFrame, events: DataFrame, time_col: str, hot_keys: HotKeys
) -> DataFrame:
    """Add the key's last event at or before each row's time, and its first at or after that time.

    They are added as the structs `before` and `after`, null if there is no such event. The join key
    is `hot_keys.on`, and `events` must have one row per key and time. A hot key is bucketed by day
    and then salted; each salt bucket gets that day's events and the nearest ones from other days.
    """
    on = list(hot_keys.on)
    value_cols = [name for name in events.columns if name not in (*on, time_col)]
    bucket = (
        when(hot_keys.pieces() > 1, unix_date(to_date(time_col)))
        .otherwise(0)
        .alias(_TIME_BUCKET_COL)
    )
    # Rows with a null key match no event, so they can go to any partition.
    has_key = reduce(and_, [col(name).isNotNull() for name in on])
    probe_rows = df.withColumn(
        _TIME_BUCKET_COL, when(has_key, bucket).otherwise(spark_partition_id())
    )
    event_rows = events.dropna(subset=on).select(
        *on, bucket, struct(time_col, *value_cols).alias(_EVENT_COL)
    )
    partition_cols = [*on, _TIME_BUCKET_COL]
    if hot_keys:
        event_rows = event_rows.unionByName(
            _get_cross_bucket_events(probe_rows, event_rows, hot_keys)
        )
        event_rows = event_rows.withColumn(SALT_COL, hot_keys.every_piece())
        probe_rows = probe_rows.withColumn(SALT_COL, hot_keys.piece_of(df.columns))
        partition_cols.append(SALT_COL)

    event_rows = event_rows.withColumn(time_col, col(_EVENT_COL)[time_col])
    timeline = probe_rows.unionByName(event_rows, allowMissingColumns=True)
    window = Window.partitionBy(*partition_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_probe = col(_EVENT_COL).isNull()
    last_event = last(_EVENT_COL, ignorenulls=True)
    return (
        timeline.withColumn(
            "before", last_event.over(window.orderBy(asc(time_col), is_probe))
        )
        .withColumn("after", last_event.over(window.orderBy(desc(time_col), is_probe)))
        .filter(is_probe)
        .select(*df.columns, "before", "after")
    )


def _get_cross_bucket_events(
    probe_rows: DataFrame, event_rows: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """For each time bucket of a hot key, return the nearest events in earlier and later buckets."""
    buckets = (
        probe_rows.select(*hot_keys.on, _TIME_BUCKET_COL)
        .unionByName(event_rows, allowMissingColumns=True)
        .filter(hot_keys.pieces() > 1)
        .groupBy(*hot_keys.on, _TIME_BUCKET_COL)
        .agg(F.min(_EVENT_COL).alias("first"), F.max(_EVENT_COL).alias("last"))
    )
    preceding_window = Window.partitionBy(*hot_keys.on).rowsBetween(
        Window.unboundedPreceding, -1
    )
    nearest_events = array(
        F.max("last").over(preceding_window.orderBy(asc(_TIME_BUCKET_COL))),
        F.min("first").over(preceding_window.orderBy(desc(_TIME_BUCKET_COL))),
    )
    return buckets.withColumn(_EVENT_COL, nearest_events).select(
        *hot_keys.on,
        _TIME_BUCKET_COL,
        explode(array_compact(_EVENT_COL)).alias(_EVENT_COL),
    )
