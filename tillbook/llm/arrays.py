"""Column expressions over per-document arrays. All are subquadratic in the array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, which may reference it repeatedly or in loops."""
    return transform(array(value), lambda x: func(x))[0]


def index_range(start: Column, end: Column) -> Column:
    """Return the integers in [`start`, `end`), or an empty array if there are none."""
    return when(start < end, sequence(start, end - 1)).otherwise(array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a cumulative sum or maximum of non-negative numbers by recursive doubling."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(initial: Column) -> Column:
        num_steps = ceil(log2(greatest(F.size(initial), lit(1)))).cast("int")
        return aggregate(index_range(lit(0), num_steps), initial, scan_step)

    return evaluate_once(values.cast("array<int>"), scan)


def span(start: Column, end: Column) -> Column:
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Sort and merge overlapping or adjacent spans. Ends are exclusive, and null means no spans."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        group_starts = F.filter(
            index_range(lit(0), F.size(sorted_spans)),
            lambda i: (i == 0) | (get(sorted_spans, i)["start"] > get(max_ends, i - 1)),
        )

        def merge_group(starts: Column, i: Column, n: Column) -> Column:
            last_idx = coalesce(get(starts, n + 1), F.size(sorted_spans)) - 1
            return span(get(sorted_spans, i)["start"], get(max_ends, last_idx))

        return evaluate_once(
            group_starts,
            lambda starts: transform(starts, lambda i, n: merge_group(starts, i, n)),
        )

    return evaluate_once(
        sort_array(coalesce(spans, array())),
        lambda sorted_spans: evaluate_once(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: merge(sorted_spans, max_ends),
        ),
    )


def span_gaps(merged_spans: Column, size: Column) -> Column:
    """Return the gaps before, between and after merged spans. The first and last may be empty."""

    def build_gaps(spans: Column) -> Column:
        return transform(
            sequence(lit(0), F.size(spans)),
            lambda i: span(
                coalesce(get(spans, i - 1)["end"], lit(0)),
                coalesce(get(spans, i)["start"], size),
            ),
        )

    return evaluate_once(merged_spans, build_gaps)


def total_span_length(merged_spans: Column) -> Column:
    """Return the total length of merged spans."""
    return aggregate(
        merged_spans, lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
