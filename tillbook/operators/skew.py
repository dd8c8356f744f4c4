"""Skew-aware joins, for data in which one join key may hold a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle
and the skew shows in their size in bytes. It misses joins against a per-key aggregate, highly
compressible duplicates, and keys that are moderate on both sides but fan out. Joins between large
tables therefore detect hot keys first and salt only those; without hot keys they are plain joins.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    col,
    count_if,
    create_map,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillbook.sources.scratch import materialize
from tillbook.sources.storage import Storage

SALT_COL = "_salt"
PAIR_COUNT_COL = "pairs"

# A key with more rows than this session setting is hot, and is split into salt buckets of that size.
ROWS_PER_SALT_CONF = "spark.tillbook.skew.rowsPerPiece"

_DEFAULT_ROWS_PER_SALT = 5_000
_SAMPLED_ROWS_PER_SALT = 50
# Output row limit of a salt bucket, as a multiple of its input row limit.
_FAN_OUT_PER_SALT = 20
# Enough salt buckets to keep every task busy; more would only add replication.
_SALTS_PER_PARTITION = 8
# Any key beyond this limit accounts for under 0.1% of the work, and is joined unsalted.
_MAX_HOT_KEYS = 1_000
_BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets for each hot key, indexed by key hash.

    This only affects partitioning. Any set of hot keys gives the same join result.
    """

    on: Sequence[str]
    pieces_by_hash: Mapping[int, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    def __or__(self, other: HotKeys) -> HotKeys:
        return HotKeys(self.on, {**self.pieces_by_hash, **other.pieces_by_hash})

    def pieces(self) -> Column:
        """Return the number of salt buckets for a row's key: 1 unless the key is hot."""
        if not self:
            return lit(1)
        key_hash = xxhash64(*self.on)
        entries = [
            lit(n).cast("long") for entry in self.pieces_by_hash.items() for n in entry
        ]
        num_buckets = create_map(*entries)[key_hash].cast("int")
        return when(key_hash.isin(*self.pieces_by_hash), num_buckets).otherwise(1)

    def piece_of(self, columns: Sequence[str]) -> Column:
        """Return the salt bucket that a row is assigned to.

        Hashing in the input partition ID distributes even identical rows. Unlike a random number
        or a row counter, it is deterministic across task retries.
        """
        salt = pmod(xxhash64(*columns, spark_partition_id()), self.pieces())
        return when(self.pieces() > 1, salt).otherwise(0).cast("int")

    def every_piece(self) -> Column:
        """Return a generator expression that replicates a row to every salt bucket of its key."""
        return explode(sequence(lit(0), self.pieces() - 1))


def find_hot_keys(on: Sequence[str], *tables: DataFrame) -> list[HotKeys]:
    """Estimate the hot keys of each table in one pass over the key columns.

    A key is hot if it has many rows in one table, or if the join would fan it out into many. It is
    then salted on each large side, so that the buckets form a grid of roughly equal cells.
    """
    conf = tables[0].sparkSession.conf
    rows_per_salt = int(conf.get(ROWS_PER_SALT_CONF, str(_DEFAULT_ROWS_PER_SALT)))
    max_buckets = _SALTS_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)

    samples = [
        table.select(*on)
        .sample(fraction, seed=side)
        .select(xxhash64(*on).alias("key"), lit(side).alias("side"))
        for side, table in enumerate(tables)
    ]
    sizes = array(*(count_if(col("side") == n) / fraction for n in range(len(tables))))
    num_pairs = aggregate("sizes", lit(1.0), lambda acc, x: acc * x)
    num_cells = (
        greatest(array_max("sizes"), num_pairs / _FAN_OUT_PER_SALT) / rows_per_salt
    )
    top_keys = (
        reduce(DataFrame.unionAll, samples)
        .groupBy("key")
        .agg(sizes.alias("sizes"))
        .withColumn("cells", num_cells)
        .filter(col("cells") > 1)
        .orderBy(desc("cells"))
        .limit(_MAX_HOT_KEYS)
        .collect()
    )
    buckets_by_side: list[dict[int, int]] = [{} for _ in tables]
    for key_hash, sizes, num_cells in top_keys:
        for side, count in enumerate(
            _allocate_salt_buckets(sizes, min(num_cells, max_buckets))
        ):
            if count > 1:
                buckets_by_side[side][key_hash] = count
    return [HotKeys(on, bucket_counts) for bucket_counts in buckets_by_side]


def _allocate_salt_buckets(sizes: Sequence[float], num_cells: float) -> list[int]:
    """Return bucket counts for one or two sides, proportional to size to minimize replication."""
    larger = sizes.index(max(sizes))
    min_buckets = (
        max(1, round(math.sqrt(num_cells * min(sizes) / max(sizes))))
        if len(sizes) > 1
        else 1
    )
    return [
        math.ceil(num_cells / min_buckets) if side == larger else min_buckets
        for side in range(len(sizes))
    ]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed rows to a lookup table with one or a few rows per key.

    If given, `keyed_like` is sampled for hot keys instead of `rows`. Pass the stored source table
    if computing `rows` requires a shuffle.
    """
    _validate_join_type(how)
    [hot_keys] = find_hot_keys(on, rows if keyed_like is None else keyed_like)
    return salted_join(rows, lookup, hot_keys, how=how)


def dimension_join(
    rows: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keyed_like: DataFrame | None = None,
    skewed: bool = True,
) -> DataFrame:
    """Join rows to a stored dimension that is far smaller than the facts, but may grow with them.

    The dimension is broadcast if its files are small enough. Otherwise this falls back to
    `lookup_join`, which replicates only the hot keys, or to a plain join if the rows are not
    `skewed` (per-key aggregates, for example).
    """
    _validate_join_type(how)
    if fits_broadcast(dimension):
        return rows.join(broadcast(dimension), list(on), how)
    if skewed:
        return lookup_join(rows, dimension, on, how, keyed_like)
    return rows.join(dimension, list(on), how)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table has input files whose total size is within the broadcast threshold."""
    setting = table.sparkSession.conf.get(_BROADCAST_SETTING).lower()
    number, unit = re.fullmatch(r"\s*(-?\d+)([kmgt]?)b?\s*", setting).groups()
    threshold_bytes = int(number) * 1024 ** " kmgt".index(unit or " ")
    files = table.inputFiles()
    cumulative_sizes = accumulate(map(Storage(table.sparkSession).size, files))
    return bool(files) and all(total <= threshold_bytes for total in cumulative_sizes)


def materialize_join_keys(on: Sequence[str], *tables: DataFrame) -> DataFrame:
    """Materialize the distinct non-null join keys of new rows, for filtering a large history table.

    Materializing lets Spark know their size. As long as it can broadcast them, a semi join drops
    the unmatched history rows in the scan stage, so they are never shuffled.
    """
    keys = reduce(DataFrame.unionAll, [table.select(*on) for table in tables])
    return materialize(keys.dropna().distinct())


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    keyed_like: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Inner join two tables that may have hot keys on either or both sides."""
    key_sources = [side.dropna(subset=list(on)) for side in keyed_like or (left, right)]
    left, right = left.dropna(subset=list(on)), right.dropna(subset=list(on))
    return salted_join(left, right, *find_hot_keys(on, *key_sources))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join with known hot keys, salting each on its own side and replicating it on the other."""
    on = list(left_hot_keys.on)
    right_hot_keys = right_hot_keys or HotKeys(on)
    if not (left_hot_keys or right_hot_keys):
        return left.join(right, on, how)
    salt_cols = [f"{SALT_COL}_left", f"{SALT_COL}_right"]
    left = _add_salt(left, left_hot_keys, right_hot_keys, *salt_cols)
    right = _add_salt(right, right_hot_keys, left_hot_keys, *reversed(salt_cols))
    return left.join(right, [*on, *salt_cols], how).drop(*salt_cols)


def join_and_sum(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    group_cols: Sequence[str],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Count and sum the rows of a many-to-many inner join, without fanning out hot keys.

    The result equals grouping the joined rows by `group_cols`, with the row count as `pairs` and
    each of `sum_cols` summed under its own name. A side with no grouping column is pre-aggregated
    to one row per key, reusing the join's shuffle, and then weights the other side. A side with
    grouping columns is pre-aggregated only if there are hot keys, since that adds a shuffle.
    """
    left, right = left.dropna(subset=list(on)), right.dropna(subset=list(on))

    def filter_cols(names: Sequence[str], df: DataFrame) -> list[str]:
        return [name for name in names if name in df.columns]

    if any(
        not filter_cols(group_cols, df) and fits_broadcast(df) for df in (left, right)
    ):
        # A broadcast side with one row per key causes neither fan-out nor skew.
        hot_keys = [HotKeys(on)] * 2
    else:
        hot_keys = find_hot_keys(
            on,
            *(
                df if filter_cols(group_cols, df) else df.limit(0)
                for df in (left, right)
            ),
        )

    def pre_aggregate(df: DataFrame, weight_col: str) -> DataFrame:
        if filter_cols(group_cols, df) and not any(hot_keys):
            return df.withColumn(weight_col, lit(1))
        totals = [F.sum(name).alias(name) for name in filter_cols(sum_cols, df)]
        return df.groupBy(*on, *filter_cols(group_cols, df)).agg(
            F.count("*").alias(weight_col), *totals
        )

    joined = salted_join(
        pre_aggregate(left, "_left"), pre_aggregate(right, "_right"), *hot_keys
    )
    totals = [
        F.sum(col(name) * col("_right" if name in left.columns else "_left")).alias(
            name
        )
        for name in sum_cols
    ]
    return joined.groupBy(*group_cols).agg(
        F.sum(col("_left") * col("_right")).alias(PAIR_COUNT_COL), *totals
    )


def _add_salt(
    rows: DataFrame,
    hot_keys: HotKeys,
    other_hot_keys: HotKeys,
    salt_col: str,
    other_salt_col: str,
) -> DataFrame:
    """Assign each row one salt for its own side, and replicate it for every salt of the other."""
    salted = rows.withColumn(
        salt_col, hot_keys.piece_of(rows.columns) if hot_keys else lit(0)
    )
    return salted.withColumn(
        other_salt_col, other_hot_keys.every_piece() if other_hot_keys else lit(0)
    )


def _validate_join_type(how: str) -> None:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would keep the copies that salting makes of its right side"
        )
