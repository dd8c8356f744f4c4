"""Tests for tables stored by order ID: shuffle-free joins and data skipping in lookups."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, nullif, xxhash64

from tests.support import (
    assert_same_rows,
    item,
    order,
    collect_rows,
    count_rows_scanned,
)
from tillbook.plans.incremental import read_matching_order_rows
from tillbook.plans.order_store import OrderStore
from tillbook.sales.consolidate import consolidate
from tillbook.sources import lookups
from tillbook.sources.lake import SILVER, Lake
from tillbook.sources.lookups import lookup_write_options, filter_by_keys
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_received_between, read_sales_tables
from tillbook.sources.versions import (
    ORDERS_PER_SHARD,
    AppendTable,
    order_number_sharding,
)


def test_wide_table_needs_no_shuffle_after_catalog_reset(
    spark, lake, sample_dir, written_plans
):
    tables = read_sales_tables(spark, sample_dir)
    OrderStore(lake).build(tables.orders, tables.items, buckets=3)
    for table in spark.catalog.listTables(pattern="tillbook_*"):
        spark.sql(f"DROP TABLE {table.name}")

    sales = OrderStore(Lake(spark, lake.root)).publish_wide_table(tables.dimensions)
    plan = written_plans[-1]
    assert "SortMergeJoin [order_id" in plan and plan.count("Bucketed: true") == 2
    assert "Exchange hashpartitioning" not in plan and "Sort [order_id" not in plan
    expected = consolidate(tables).withColumn("status", nullif("status", lit("")))
    assert_same_rows(sales, collect_rows(expected))


def test_hot_order_id_is_stored_outside_buckets_without_data_loss(
    lake, sales_tables, as_if_large
):
    order_ids = [*range(200), *[7] * 150, *[None] * 150]
    orders = [order(order_id=n) for n in range(200)]
    items = [item(order_id=n) for n in order_ids]
    tables = sales_tables(orders, items)
    store = OrderStore(lake)
    store.build(tables.orders, tables.items, buckets=4)
    bucket_files = Path(lake.location(SILVER, "sales_items_by_number")).glob(
        "*.parquet"
    )
    sizes = [pq.read_metadata(file).num_rows for file in bucket_files]
    assert len(sizes) == 4 and max(sizes) < 75
    assert sum(sizes) + lake.read(SILVER, "sales_items_kept_apart").count() == len(
        order_ids
    )
    assert store.pairs().count() == 350


def test_point_lookup_scans_small_fraction_of_rows(spark, lake, data_root):
    tables = read_sales_tables(spark, str(data_root / "sf0.1"))
    store = OrderStore(lake)
    store.build(tables.orders, tables.items)
    sampled_orders = tables.orders.dropna().orderBy(xxhash64("order_id")).limit(20)
    requests = materialize(sampled_orders)
    results = []
    scanned = count_rows_scanned(
        spark, lambda: results.extend(store.look_up(requests).collect())
    )
    assert {row.order_id for row in results} == {
        row.order_id for row in requests.collect()
    }
    assert scanned < 0.02 * (tables.orders.count() + tables.items.count())


@pytest.mark.parametrize("bound", [lookups.MAX_PUSHED_KEYS, 100], ids=["keys", "spans"])
def test_nightly_batch_scans_under_ten_percent_of_stored_items(
    spark, lake, data_root, monkeypatch, bound
):
    monkeypatch.setattr(lookups, "MAX_PUSHED_KEYS", bound)
    data_dir = str(data_root / "sf0.1")
    batch_date = date(2025, 12, 30)
    items = AppendTable(
        lake, SILVER, "lines", **order_number_sharding(ORDERS_PER_SHARD)
    )
    items.append(0, read_sales_tables(spark, data_dir).items.dropna(subset="order_id"))
    batch = materialize(
        read_received_between(spark, data_dir, batch_date, date(2025, 12, 31)).orders
    )
    results = []
    scanned = count_rows_scanned(
        spark, lambda: results.append(read_matching_order_rows(items, None, batch))
    )
    assert scanned < 0.1 * items.read().count()
    assert_same_rows(
        results[0], collect_rows(items.read().join(batch, "order_id", "left_semi"))
    )


def test_bloom_filters_skip_data_when_min_max_stats_cannot(spark, lake):
    hashed_keys = spark.range(100_000, numPartitions=4).select(
        xxhash64("id").alias("key")
    )
    lookup_keys = materialize(hashed_keys.limit(12))

    def measure_scan(table_name: str, options: dict[str, str]) -> int:
        stored = lake.overwrite(hashed_keys, SILVER, table_name, options=options)
        return count_rows_scanned(spark, filter_by_keys(stored, lookup_keys).collect)

    assert (
        measure_scan("with", lookup_write_options("key")),
        measure_scan("without", {}),
    ) == (25_000, 100_000)


@pytest.mark.parametrize("count", [0, 1, 900, 1_001])
def test_filter_by_keys_returns_exact_matches_for_any_key_count(
    spark, lake, monkeypatch, count
):
    monkeypatch.setattr(lookups, "MAX_PUSHED_KEYS", 1_000)
    df = spark.range(-5_000, 5_000, numPartitions=1).toDF("key")
    stored = lake.overwrite(df, SILVER, "t", options=lookup_write_options("key"))
    keys = [
        -(2**63),
        2**63 - 1,
        *(n * 7_919 % 12_007 - 6_000 for n in range(count)),
    ][:count]
    lookup_keys = spark.createDataFrame(
        [(key,) for key in (*keys, None)], "key long"
    ).coalesce(1)
    assert_same_rows(
        filter_by_keys(stored, lookup_keys), [(n,) for n in keys if -5_000 <= n < 5_000]
    )


def test_sparse_keys_exceeding_single_filter_limit_skip_most_pages(spark, lake):
    df = spark.range(2_000_000, numPartitions=2).toDF("key")
    stored = lake.overwrite(df, SILVER, "t", options=lookup_write_options("key"))
    results = []
    filtered = filter_by_keys(stored, spark.range(0, 2_100_000, 3_001).toDF("key"))
    assert (
        count_rows_scanned(spark, lambda: results.extend(collect_rows(filtered)))
        < 200_000
    )
    assert sorted(results) == [(n,) for n in range(0, 2_000_000, 3_001)]


def test_keys_exceeding_pushdown_limit_still_skip_pages(spark, lake, as_if_large):
    df = spark.range(2_000_000, numPartitions=2).toDF("key")
    stored = lake.overwrite(df, SILVER, "t", options=lookup_write_options("key"))
    late = range(0, 1_800_000, 6_001)
    recent = range(1_880_000, 2_000_000, 2)
    assert len(recent) > lookups.MAX_PUSHED_KEYS
    old_keys, new_keys = (
        spark.range(keys.start, keys.stop, keys.step) for keys in (late, recent)
    )
    filtered = filter_by_keys(stored, materialize(old_keys.union(new_keys).toDF("key")))
    results = []
    scanned = count_rows_scanned(spark, lambda: results.extend(collect_rows(filtered)))
    assert sorted(results) == [(n,) for n in (*late, *recent)]
    assert scanned - len(results) < 0.1 * 2_000_000


def test_coarse_range_filters_match_keys_across_full_key_space(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_PUSHED_KEYS", 40)
    df = spark.range(3_000, numPartitions=1).select(
        xxhash64(col("id") % 1_000).alias("key")
    )
    stored = lake.overwrite(
        df.sort("key"), SILVER, "t", options=lookup_write_options("key")
    )
    lookup_keys = materialize(
        spark.range(500, 1_500).select(xxhash64("id").alias("key"))
    )
    results = collect_rows(filter_by_keys(stored, lookup_keys))
    assert len(results) == 1_500
    assert_same_rows(stored.join(lookup_keys, "key", "left_semi"), results)
