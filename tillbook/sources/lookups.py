"""Look up keys in a large Parquet table using predicate pushdown to avoid a full scan.

Files are sorted by the key and written with small pages and a Bloom filter per row group. Spark
only pushes down literal predicates, not join keys, so the lookup keys are collected, up to a
limit, and inlined in a predicate that Parquet checks against page statistics and Bloom filters.
Above the limit, the keys are aggregated into ranges that prune pages before an exact join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftright

from tillbook.operators.skew import dimension_join

# Maximum number of keys or key ranges collected to the driver to build predicates.
MAX_PUSHED_KEYS = 50_000
MAX_SCANS = 16

# A predicate with many more runs would be too large for Spark's code generation.
_RUNS_PER_SCAN = 256
# A smaller gap between two keys cannot contain a full page.
_MIN_GAP = 32
_ROWS_PER_PAGE = 256
_ROW_GROUP_BYTES = 16 << 20
# Number of low bits ignored when grouping keys into ranges. Each step is 16 times coarser.
_SPAN_BITS = range(7, 64, 4)


class _KeyRange(NamedTuple):
    first: int
    last: int


def lookup_write_options(key: str) -> dict[str, str]:
    """Return Parquet write options that speed up lookups on a table sorted by `key`."""
    return {
        f"parquet.bloom.filter.enabled#{key}": "true",
        f"parquet.bloom.filter.fpp#{key}": "0.001",
        "parquet.bloom.filter.adaptive.enabled": "true",
        # With dictionary encoding, Parquet would omit the Bloom filter and read the dictionary.
        f"parquet.enable.dictionary#{key}": "false",
        "parquet.page.row.count.limit": str(_ROWS_PER_PAGE),
        "parquet.block.size": str(_ROW_GROUP_BYTES),
    }


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, file_group: Column | None = None
) -> DataFrame:
    """Return rows whose key is in `keys_df`, a single materialized column of distinct integers.

    If `file_group` maps keys to a few groups of files, each group is scanned for its own keys only.
    """
    [name], groups = keys_df.columns, defaultdict(list)
    key_rows = (
        keys_df.dropna()
        .select(name, lit(file_group))
        .limit(MAX_PUSHED_KEYS + 1)
        .collect()
    )
    if len(key_rows) > MAX_PUSHED_KEYS:
        predicates = (
            _range_predicate(name, runs)
            for runs in _group_runs_by_scan(_compute_key_ranges(keys_df), MAX_SCANS)
        )
        return dimension_join(
            _union_scans(df, predicates), keys_df, [name], "left_semi"
        ).select(df.columns)
    for key, group in sorted(key_rows):
        groups[group].append(_KeyRange(int(key), int(key)))
    predicates = (
        _in_predicate(name, runs)
        for ranges in groups.values()
        for runs in _group_runs_by_scan(ranges, max(1, MAX_SCANS // len(groups)))
    )
    return _union_scans(df, predicates)


def _union_scans(df: DataFrame, predicates: Iterable[str]) -> DataFrame:
    return reduce(DataFrame.union, map(df.where, predicates), df.limit(0))


def _compute_key_ranges(keys_df: DataFrame) -> list[_KeyRange]:
    """Return sorted ranges covering all keys, as narrow as the `MAX_PUSHED_KEYS` limit allows."""
    key = keys_df[0].cast("long")
    for bits in _SPAN_BITS:
        ranges_df = (
            keys_df.dropna().groupBy(shiftright(key, bits)).agg(F.min(key), F.max(key))
        )
        if ranges_df.count() <= MAX_PUSHED_KEYS:
            break
    return sorted(_KeyRange(first, last) for _, first, last in ranges_df.collect())


def _group_runs_by_scan(
    ranges: list[_KeyRange], max_scans: int
) -> Iterator[list[list[_KeyRange]]]:
    """Split sorted ranges into runs at the widest gaps and yield one batch of runs per scan.

    The ranges stay in a single run if those gaps cover at most half of the overall key range.
    """
    gaps = {i: ranges[i].first - ranges[i - 1].last for i in range(1, len(ranges))}
    widest_gaps = sorted(gaps, key=gaps.get, reverse=True)[
        : max_scans * _RUNS_PER_SCAN - 1
    ]
    split_points = sorted(i for i in widest_gaps if gaps[i] > _MIN_GAP)
    if 2 * sum(map(gaps.get, split_points)) <= ranges[-1].last - ranges[0].first:
        split_points = []
    runs = [
        ranges[start:end] for start, end in pairwise([0, *split_points, len(ranges)])
    ]
    for start in range(0, len(runs), _RUNS_PER_SCAN):
        yield runs[start : start + _RUNS_PER_SCAN]


def _in_predicate(name: str, runs: Sequence[list[_KeyRange]]) -> str:
    """Build an IN predicate that also excludes the gaps between runs.

    Bucket pruning and Bloom filters use the full list, but page pruning only uses its min and max.
    """
    keys = ", ".join(str(key_range.first) for key_range in chain(*runs))
    return f"{name} IN ({keys}) AND {_gap_exclusion_predicate(name, runs)}"


def _range_predicate(name: str, runs: Sequence[list[_KeyRange]]) -> str:
    bounds = f"{name} >= {runs[0][0].first} AND {name} <= {runs[-1][-1].last}"
    return f"{bounds} AND {_gap_exclusion_predicate(name, runs)}"


def _gap_exclusion_predicate(name: str, runs: Sequence[list[_KeyRange]]) -> str:
    """Exclude gaps between runs, using a binary tree to limit comparisons and stack depth."""
    mid = len(runs) // 2
    if not mid:
        return "true"
    left = f"{name} <= {runs[mid - 1][-1].last} AND {_gap_exclusion_predicate(name, runs[:mid])}"
    right = f"{name} >= {runs[mid][0].first} AND {_gap_exclusion_predicate(name, runs[mid:])}"
    return f"({left} OR {right})"
