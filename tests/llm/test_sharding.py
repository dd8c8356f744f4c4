"""Tests for sharding with rendezvous hashing."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import physical_plan, settings
from tillbook.llm.sharding import assign_shards, shard_for_key, write_shards


def collect_shard_ids(spark, weights) -> list[int]:
    return [
        row[0]
        for row in spark.range(20_000).select(shard_for_key("id", weights)).collect()
    ]


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = Counter(collect_shard_ids(spark, [1, 0, 3, 6]))
    assert [sizes[n] / 20_000 for n in range(4)] == pytest.approx(
        [0.1, 0, 0.3, 0.6], abs=0.015
    )


def test_adding_shard_moves_rows_only_to_new_shard(spark):
    reassigned = [
        new
        for old, new in zip(
            collect_shard_ids(spark, [1] * 9), collect_shard_ids(spark, [1] * 10)
        )
        if old != new
    ]
    assert set(reassigned) == {9}
    assert len(reassigned) == pytest.approx(2_000, rel=0.1)


def test_removing_shard_reassigns_only_its_rows(spark):
    pairs = zip(
        collect_shard_ids(spark, [1, 1, 1]), collect_shard_ids(spark, [1, 0, 1])
    )
    assert {old for old, new in pairs if old != new} == {1}


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    results = [
        assign_shards(spark.range(0, 5_000, 1, n), "id", [1] * 5) for n in (1, 7)
    ]
    first, second = (sorted(result.collect()) for result in results)
    assert first == second
    assert_contiguous_slots(first)
    assert "Python" not in physical_plan(results[0])


def test_assigns_shard_and_slot_to_all_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "b"),
        (3, "x"),
        (9, "long " * 200_000),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    result = assign_shards(docs, "doc_id", [1, 1])
    assert result.columns == docs.columns
    sharded_rows = result.collect()
    assert Counter((row.doc_id, row.text, row.cell) for row in sharded_rows) == Counter(
        (*row, "extra") for row in rows
    )
    assert len({row.shard for row in sharded_rows if row.doc_id is None}) == 1
    assert_contiguous_slots(sharded_rows)
    assert assign_shards(create_documents_df(spark, []), "doc_id", [1]).count() == 0


@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_maps_to_one_shard_but_is_split_across_tasks(
    spark, as_if_large, hot_key
):
    key = when(col("id") % 3 > 0, col("id") + 10).otherwise(hot_key)
    skewed_df = spark.range(0, 3_000, 1, 12).select(key.alias("key"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sharded_df = assign_shards(skewed_df, "key", [1] * 3)
        sharded_rows = sharded_df.withColumn("task", spark_partition_id()).collect()
    assert len(sharded_rows) == 3_000
    assert_contiguous_slots(sharded_rows)
    hot_key_rows = [row for row in sharded_rows if row.key == hot_key]
    assert len({row.shard for row in hot_key_rows}) == 1
    assert (
        max(Counter(row.task for row in hot_key_rows).values()) < len(hot_key_rows) / 2
    )


def test_written_shards_round_trip(spark, tmp_path):
    sharded_df = assign_shards(spark.range(100), "id", [1, 1])
    write_shards(sharded_df, str(tmp_path / "out"), rows_per_file=20)
    loaded_df = spark.read.parquet(str(tmp_path / "out")).select(sharded_df.columns)
    assert sorted(loaded_df.collect()) == sorted(sharded_df.collect())


@pytest.mark.parametrize("weights", [[], [0], [1, -1]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        shard_for_key("id", weights)
