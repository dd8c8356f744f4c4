"""Tests for the generic operators against brute-force reference implementations."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    least,
    lit,
    spark_partition_id,
    when,
)

from tests.support import (
    assert_same_rows,
    physical_plan,
    count_rows_shuffled_or_written,
    collect_rows,
    settings,
)
from tillbook.operators.components import connected_components
from tillbook.operators.quantiles import exact_median
from tillbook.operators.ranking import (
    top_n_per_group,
    with_global_row_number,
    with_rank,
)
from tillbook.operators.similarity import find_similar_pairs
from tillbook.operators.skew import (
    dimension_join,
    find_hot_keys,
    join_and_sum,
    lookup_join,
    many_to_many_join,
)
from tillbook.operators.temporal import get_band_join_candidates, band_join
from tillbook.sources.scratch import materialize

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def table(spark):
    def make_df(columns: str, rows):
        return spark.createDataFrame(pa.table(dict(zip(columns.split(), zip(*rows)))))

    return make_df


@pytest.fixture
def skewed(spark):
    """Key 0 is hot on the left, key 1 on the right and key 2 on both; both sides have nulls."""

    def make_skewed_df(num_rows: int, hot_key: int, value_col: str):
        n = col("id")
        key = when(n % 3 == 0, hot_key).when(n % 7 == 0, 2).when(n % 11 != 0, n % 90)
        return spark.range(num_rows, numPartitions=4).select(
            key.alias("key"), (n % 5).alias(value_col)
        )

    return make_skewed_df(900, 0, "a"), make_skewed_df(600, 1, "b")


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def expected_components(edges) -> dict:
    """Map each node to the smallest node in its connected component by merging sets."""
    components: dict = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_salted_joins_match_plain_joins(skewed, as_if_large):
    left, right = skewed
    assert all(find_hot_keys(["key"], left, right))
    assert_same_rows(
        many_to_many_join(left, right, ["key"]), collect_rows(left.join(right, "key"))
    )

    lookup = right.filter(col("key") != 5).groupBy("key").count()
    for how in ("inner", "left", "left_semi", "left_anti"):
        expected = collect_rows(left.join(lookup, "key", how))
        assert_same_rows(lookup_join(left, lookup, ["key"], how), expected)
        assert_same_rows(dimension_join(left, lookup, ["key"], how), expected)


@pytest.mark.parametrize("by", [["a"], ["b"], ["a", "b"]])
def test_join_and_sum_matches_aggregating_after_join(skewed, as_if_large, by):
    left = skewed[0].withColumn("x", when(col("a") > 0, col("key") + 1))
    right = skewed[1].withColumn("y", col("b") * 2)
    expected = (
        left.join(right, "key").groupBy(by).agg(count("*"), F.sum("x"), F.sum("y"))
    )
    assert_same_rows(
        join_and_sum(left, right, ["key"], by, ["x", "y"]), collect_rows(expected)
    )


@pytest.mark.parametrize("join", [lookup_join, dimension_join])
@pytest.mark.parametrize("hot_key", [0, None])
def test_hot_key_is_spread_across_partitions(spark, join, hot_key):
    key = when(col("id") % 2 == 1, col("id") % 1000).otherwise(hot_key)
    df = spark.range(400_000, numPartitions=64).select(key.alias("key"), "id")
    lookup = spark.range(1000).groupBy(col("id").alias("key")).count()
    with settings(
        spark, NO_COALESCE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined = join(df, lookup, ["key"], "left")
        partition_counts = joined.groupBy(spark_partition_id()).agg(
            count("id"), count("count")
        )
        sizes = [row[1] for row in partition_counts.collect()]
    assert sum(sizes) == 400_000 and max(sizes) < 0.25 * 400_000


def test_large_dimension_is_replicated_only_for_hot_keys(spark):
    dimension = materialize(spark.range(1000).withColumn("name", lit("x")))
    facts = spark.range(100_000).select(least("id", lit(999)).alias("id"))
    assert "Broadcast" in physical_plan(dimension_join(facts, dimension, ["id"]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        plan = physical_plan(
            dimension_join(facts.distinct(), dimension, ["id"], skewed=False)
        )
        assert "Broadcast" not in plan and "explode" not in plan
        rows_moved = count_rows_shuffled_or_written(
            spark, dimension_join(facts, dimension, ["id"]).collect
        )
    assert 101_000 < rows_moved < 101_500


def test_high_fanout_key_is_spread_evenly_despite_small_inputs(spark):
    def make_skewed_df(value_col: str):
        key = when(col("id") % 10 == 0, -1).otherwise(col("id"))
        return (
            spark.range(30_000, numPartitions=4)
            .select(key, "id")
            .toDF("key", value_col)
        )

    with settings(
        spark, NO_COALESCE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined = many_to_many_join(make_skewed_df("a"), make_skewed_df("b"), ["key"])
        sizes = [
            row["count"]
            for row in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 3_000**2 + 27_000
    assert max(sizes) < 2 * sum(sizes) / 8


def test_join_is_not_salted_without_hot_keys(spark):
    df = spark.range(1000)
    assert "_salt" not in physical_plan(many_to_many_join(df, df, ["id"]))


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(5000).select("id", (col("id") * 7919 % 101).alias("score"))
    with settings(spark, NO_COALESCE_CONF):
        numbered = collect_rows(with_global_row_number(df, [desc("score"), asc("id")]))
    ordered = sorted(collect_rows(df), key=lambda row: (-row[1], row[0]))
    assert numbered == [
        (*row, position) for position, row in enumerate(ordered, start=1)
    ]


def test_ranks_and_medians_are_exact_across_value_buckets(table):
    rng = random.Random(1)
    values = [Decimal(rng.randrange(-(10**8), 10**8)) / 100 for _ in range(40)]
    rows = [
        (group, rng.choice(values)) for group in range(1, 9) for _ in range(group**2)
    ]
    groups = {group: [v for g, v in rows if g == group] for group, _ in rows}

    assert_same_rows(
        with_rank(table("g v", rows), "v", "rank", ["g"]),
        [(g, v, 1 + sum(other > v for other in groups[g])) for g, v in rows],
    )
    medians = [
        (g, len(members), statistics.median(members)) for g, members in groups.items()
    ]
    assert_same_rows(exact_median(table("g v", rows), ["g"], "v"), medians)
    weighted = table("g v n", [(*row, n) for row, n in Counter(rows).items()])
    assert_same_rows(exact_median(weighted, ["g"], "v", weight=col("n")), medians)


def test_top_n_limit_is_applied_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("group", col("id") % 2)
    plan = physical_plan(top_n_per_group(df, ["group"], [desc("id")], 3, "position"))
    assert plan.index("Exchange") < plan.rindex("WindowGroupLimit")


def test_similar_pairs_match_brute_force_when_blocks_are_split(table):
    rng = random.Random(1)
    texts = {"".join(rng.choices("ab🙂", k=rng.randrange(1, 8))) for _ in range(120)}
    for _ in range(120):
        letters = list("rua das flores")
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(letters) + 1)
            letters[index : index + rng.randrange(2)] = rng.choice(["", "a", "ç"])
        texts.add("".join(letters))
    rows = [(0, text) for text in texts] + [(1, "a"), (1, "b"), (2, "a")]

    expected = [
        (block, left, right)
        for (block, left), (right_block, right) in combinations(sorted(rows), 2)
        if block == right_block and edit_distance(left, right) <= 2
    ]
    # Three letters in two positions give at most 9 combinations, so a limit of 9 returns all pairs.
    assert_same_rows(
        find_similar_pairs(table("block text", rows), ["block"], "text", 9), expected
    )

    def get_components(pairs) -> dict:
        return expected_components(
            ((block, left), (block, right)) for block, left, right in pairs
        )

    spanning = collect_rows(
        find_similar_pairs(table("block text", rows), ["block"], "text", 2)
    )
    assert set(spanning) <= set(expected) and get_components(
        spanning
    ) == get_components(expected)


def test_dense_similar_pairs_are_pruned_without_changing_components(table):
    rng = random.Random(1)
    letters = [chr(0x4E00 + n) for n in range(40)]
    texts = {
        "r" + "".join(rng.choices(letters, k=size)) for size in [2] * 300 + [3, 4] * 30
    }
    pairs = find_similar_pairs(
        table("block text", [(0, text) for text in texts]), ["block"], "text", 8
    )
    actual = set(collect_rows(pairs.drop("block")))
    all_pairs = {
        pair for pair in combinations(sorted(texts), 2) if edit_distance(*pair) <= 2
    }
    assert actual <= all_pairs and len(actual) < len(all_pairs) / 5
    assert expected_components(actual) == expected_components(all_pairs)


def test_connected_components_handles_long_chains_and_large_stars(table, as_if_large):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1999, n) for n in range(1000, 1100)),
        (7000, 7001),
        (9, 9),
    ]
    expected = [
        (node, root)
        for node, root in expected_components(edges).items()
        if node != root
    ]
    assert_same_rows(connected_components(table("a b", edges)), expected)


@pytest.mark.parametrize("hours", [0, 72])
def test_band_join_returns_each_pair_within_tolerance_once(spark, as_if_large, hours):
    rng = random.Random(hours)
    tolerance = timedelta(hours=hours)

    def generate_events() -> list[tuple]:
        offsets = [
            (12 * rng.randint(-30, 30), rng.choice([-1, 0, 0, 1])) for _ in range(200)
        ]
        times = [
            datetime(1970, 1, 1) + timedelta(hours=h, microseconds=m)
            for h, m in offsets
        ]
        return [
            (rng.choice([1, 1, 2, None]), timestamp) for timestamp in (*times, None)
        ]

    def make_df(rows: list[tuple], time_col: str):
        columns = dict(zip(("key", time_col), zip(*rows)))
        return spark.createDataFrame(
            pa.table(columns), f"key long, {time_col} timestamp_ntz"
        )

    left, right = generate_events(), generate_events()
    joined = band_join(
        make_df(left, "a"), make_df(right, "b"), ["key"], ("a", "b"), tolerance
    )
    pairs = [
        (k, a, b)
        for k, a in left
        for right_key, b in right
        if k == right_key and all((k, a, b))
    ]
    assert_same_rows(
        joined, [(key, a, b) for key, a, b in pairs if abs(a - b) <= tolerance]
    )


def test_band_join_candidates_scale_with_matches_for_key_reused_all_year(spark):
    time_expr = (
        "TIMESTAMP_NTZ '2025-01-01 00:00:00' + make_dt_interval(0, 6 * CAST(id AS INT))"
    )
    sides = [
        spark.range(1_460).selectExpr("7 AS key", f"{time_expr} AS {name}")
        for name in "ab"
    ]
    join_args = ["key"], ("a", "b"), timedelta(hours=72)
    assert (
        get_band_join_candidates(*sides, *join_args).count()
        < 2 * band_join(*sides, *join_args).count()
        < 75_000
    )
