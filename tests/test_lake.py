"""Tests for lake tables: overwrites, create-only writes, partitioning and versioning."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    raise_error,
    struct,
    when,
    xxhash64,
)

from tests.support import assert_same_rows, snapshot_files, settings
from tillbook.sources.lake import SILVER, IncompleteTableError, Lake, TableExistsError
from tillbook.sources.scratch import (
    IterationCheckpointer,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from tillbook.sources.storage import InputOverlapError
from tillbook.sources.versions import AppendTable, MergeTable, order_number_sharding


@pytest.fixture
def table(spark):
    def build_df(*rows):
        structs = [struct(lit(key).alias("key"), lit(n).alias("n")) for key, n in rows]
        return spark.range(1, numPartitions=1).select(inline(array(*structs)))

    return build_df


def with_failing_column(df):
    return df.withColumn("n", when(col("n") < 0, 0).otherwise(raise_error("planned")))


def add(stored, changes):
    return (
        stored.unionByName(changes)
        .groupBy("key")
        .agg(F.sum("n").cast("int").alias("n"))
    )


def test_partition_columns_keep_position_and_type_on_read(lake, table):
    rows = [("01", 1), ("1", 2), ("a/b=%", 3), ("x ", 4), (None, 5)]
    lake.overwrite(table(*rows), SILVER, "t", ["key"])
    assert_same_rows(Lake(lake.spark, f"file://{lake.root}").read(SILVER, "t"), rows)


def test_overwrite_drops_old_partitions_even_in_dynamic_overwrite_mode(
    spark, lake, table
):
    lake.overwrite(table(("a", 1), ("b", 2)), SILVER, "t", ["key"])
    lake.overwrite(table(("c", 3)), SILVER, "t2")
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        assert_same_rows(
            lake.overwrite(table(("a", 9)), SILVER, "t", ["key"]), [("a", 9)]
        )
    assert_same_rows(lake.read(SILVER, "t2"), [("c", 3)])


def test_create_leaves_existing_table_unchanged(lake, table):
    lake.create(table(("a", 1)), SILVER, "t", ["key"])
    files_before = snapshot_files(lake.root)
    with pytest.raises(TableExistsError):
        lake.create(table(("b", 2)), SILVER, "t", ["key"])
    assert snapshot_files(lake.root) == files_before


def test_create_can_be_retried_after_failure_or_crash(lake, table, monkeypatch):
    def simulate_crash(*_):
        raise SystemExit

    with pytest.raises(Exception, match="planned"):
        lake.create(with_failing_column(table(("a", 1))), SILVER, "t", ["key"])
    assert snapshot_files(lake.root) == {}
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(lake, "declare", simulate_crash)
        lake.create(table(("b", 2)), SILVER, "t", ["key"])
    assert not lake.is_complete(SILVER, "t")
    assert_same_rows(lake.create(table(("c", 3)), SILVER, "t", ["key"]), [("c", 3)])


def test_exactly_one_concurrent_create_succeeds(lake, table, monkeypatch):
    write_barrier = Barrier(4, timeout=120)
    original_declare = lake.declare
    monkeypatch.setattr(
        lake, "declare", lambda *args: (original_declare(*args), write_barrier.wait())
    )
    with ThreadPoolExecutor(4) as pool:
        futures = [
            pool.submit(lake.create, table(("a", n)), SILVER, "t") for n in range(4)
        ]
    [winner] = [n for n, future in enumerate(futures) if future.exception() is None]
    assert (
        sum(isinstance(future.exception(), TableExistsError) for future in futures) == 3
    )
    assert_same_rows(lake.read(SILVER, "t"), [("a", winner)])
    assert len(list(Path(lake.root).rglob("*.parquet"))) == 1


def test_create_fails_if_table_was_written_externally_or_by_release(lake, table):
    table(("a", 1)).write.parquet(lake.path(SILVER, "foreign"))
    with lake.release() as staging:
        staging.overwrite(table(("a", 1)), SILVER, "released")
    for name in ("foreign", "released"):
        with pytest.raises(TableExistsError):
            lake.create(table(("b", 2)), SILVER, name)


def test_input_overlap_check_resolves_symlinks_and_ignores_shared_name_prefix(
    spark, tmp_path, table
):
    (tmp_path / SILVER / "t").mkdir(parents=True)
    (tmp_path / "link").symlink_to(tmp_path / SILVER / "t")
    lake = Lake(spark, str(tmp_path), inputs=[str(tmp_path / "link")])
    with pytest.raises(InputOverlapError):
        lake.overwrite(table(("a", 1)), SILVER, "t")
    lake.overwrite(table(("a", 1)), SILVER, "t2")


def test_replace_partition_leaves_other_partitions_unchanged(lake, table):
    lake.overwrite(table(("a", 1), ("b", 2)), SILVER, "t", ["n"])
    other_partition = Path(lake.path(SILVER, "t"), "n=2")
    files_before = snapshot_files(other_partition)

    with pytest.raises(Exception, match="planned"):
        lake.replace_partition(
            with_failing_column(table(("x", 1))), SILVER, "t", {"n": 1}
        )
    assert_same_rows(lake.read(SILVER, "t"), [("a", 1), ("b", 2)])

    replaced_df = lake.replace_partition(
        table(("x", 1), ("y", 3)), SILVER, "t", {"n": 1}
    )
    assert_same_rows(replaced_df, [("x", 1), ("b", 2)])
    remaining_df = lake.replace_partition(table(("y", 3)), SILVER, "t", {"n": 1})
    assert_same_rows(remaining_df, [("b", 2)])
    assert snapshot_files(other_partition) == files_before


def test_compacting_append_supersedes_earlier_versions(lake, table):
    log = AppendTable(lake, SILVER, "t")
    log.append(0, table(("a", 1)))
    log.append(1, table(("a", 5)), compacts=True)
    log.append(2, table(("b", 2)))
    assert_same_rows(log.read(), [("a", 5), ("b", 2)])
    assert log.superseded() == [lake.path(SILVER, "t/version=0")]


def test_order_sharding_is_monotonic_with_bounded_shard_count(spark):
    def compute_shards(order_id_expr) -> list[int]:
        df = (
            spark.range(20_000)
            .select(order_id_expr.alias("order_id"))
            .orderBy("order_id")
        )
        return [
            shard
            for (shard,) in df.selectExpr(order_number_sharding(10)["shard"]).collect()
        ]

    assert compute_shards(col("id"))[:10_000] == [n // 10 for n in range(10_000)]
    hashed_id_shards = compute_shards(xxhash64("id"))
    assert (
        hashed_id_shards == sorted(hashed_id_shards)
        and len(set(hashed_id_shards)) < 7_000
    )


def test_append_is_idempotent_and_atomic(lake, table):
    log = AppendTable(lake, SILVER, "t")
    with pytest.raises(IncompleteTableError):
        log.read()
    log.append(0, table(("a", 1)))
    log.append(0, table(("a", 1)))
    with pytest.raises(Exception, match="planned"):
        log.append(5, with_failing_column(table(("b", 2))))
    assert_same_rows(log.read(), [("a", 1)])

    log.append(5, table(("b", 2)))
    assert_same_rows(log.read(), [("a", 1), ("b", 2)])
    assert_same_rows(log.read(as_of=4), [("a", 1)])
    with pytest.raises(ValueError, match="past version 3"):
        log.append(3, table(("c", 3)))


def test_merge_rewrites_only_changed_shards(lake, table):
    totals = MergeTable(lake, SILVER, "t", shard="length(key)")
    totals.merge(0, table(("a", 1), ("b", 2), ("cc", 3)), add)
    with pytest.raises(Exception, match="planned"):
        totals.merge(1, with_failing_column(table(("a", 10))), add)
    assert_same_rows(totals.read(), [("a", 1), ("b", 2), ("cc", 3)])

    for _ in range(2):
        totals.merge(1, table(("a", 10), ("ddd", 4)), add)
    assert_same_rows(totals.read(), [("a", 11), ("b", 2), ("cc", 3), ("ddd", 4)])
    assert not Path(lake.path(SILVER, "t"), "version=1", "shard=2").exists()
    assert totals.superseded() == [lake.path(SILVER, "t/version=0/shard=1")]


def test_merge_rejects_changed_shard_expression(lake, table):
    MergeTable(lake, SILVER, "t", shard="length(key)").merge(0, table(("a", 1)), add)
    resharded = MergeTable(lake, SILVER, "t", shard="length(key) + 1")
    with pytest.raises(ValueError, match="is sharded by length"):
        resharded.merge(1, table(("a", 10)), add)
    assert_same_rows(resharded.read(), [("a", 1)])


def test_materialize_writes_to_shared_folder(spark, table):
    [file] = materialize(table(("a", 1))).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


def test_scratch_scope_deletes_only_its_own_files(lake, table):
    [outer_file] = materialize(table(("a", 1))).inputFiles()
    with scratch_scope():
        [inner_file] = materialize(table(("b", 2))).inputFiles()
    assert lake.storage.exists(outer_file) and not lake.storage.exists(inner_file)


def test_iteration_checkpointer_keeps_only_latest_checkpoint(lake, table):
    with scratch_scope():
        checkpointer = IterationCheckpointer()
        first_df = checkpointer.store(table(("a", 1)))
        [old_file], [new_file] = (
            first_df.inputFiles(),
            checkpointer.store(first_df).inputFiles(),
        )
        assert lake.storage.exists(new_file) and not lake.storage.exists(old_file)
    assert not lake.storage.exists(new_file)
