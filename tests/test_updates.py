"""Tests that jobs updating stored tables are idempotent and lose no data on failure."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, raise_error

from tests.support import (
    NOON,
    assert_same_rows,
    snapshot_files,
    create_df,
    item,
    order,
    physical_plan,
    collect_rows,
    settings,
)
from tillbook import schemas
from tillbook.plans.incremental import NightlyLoader
from tillbook.plans.merges import BranchDimension, CurrentOrdersTable
from tillbook.plans.nightly_files import NightlyFilePipeline
from tillbook.quality.validation import VALID_ORDERS_TABLE, validate_and_write_orders
from tillbook.sources.lake import SILVER
from tillbook.sources.tables import (
    ARRIVAL_DAY,
    read_orders,
    read_received_between,
    read_table,
)


def with_failing_column(df, column: str):
    return df.withColumn(
        column, raise_error("planned").cast(df.schema[column].dataType)
    )


def test_nightly_load_joins_rows_across_runs_and_is_idempotent(lake, sales_tables):
    loader = NightlyLoader(lake)
    first_batch = sales_tables(
        [order(order_id=1, order_total="1.00")], [item(order_id=900_000)]
    )
    second_batch = sales_tables(
        [
            order(order_id=900_000, order_total="20.00"),
            order(order_id=3, order_total="300.00"),
        ],
        [item(order_id=1), item(order_id=3)],
    )
    assert loader.load(1, first_batch).collect() == []

    products_df = with_failing_column(second_batch.dimensions.products, "product")
    with pytest.raises(Exception, match="planned"):
        loader.load(
            2,
            replace(
                second_batch,
                dimensions=replace(second_batch.dimensions, products=products_df),
            ),
        )
    with pytest.raises(RuntimeError, match="run 2 stopped early"):
        loader.load(3, first_batch)

    expected = [(2025, "Harbour", "North", 3, Decimal("321.00"))]
    assert collect_rows(loader.load(2, second_batch)) == expected
    files_before = snapshot_files(lake.root)
    assert collect_rows(loader.load(2, second_batch)) == expected
    assert snapshot_files(lake.root) == files_before
    assert loader.sales.read().count() == 3


@pytest.mark.parametrize("by_day", [False, True])
def test_nightly_load_resumes_from_last_loaded_day(
    spark, lake, tmp_path, sales_tables, by_day
):
    arrival_times = [
        datetime(2020, 1, 1),
        datetime(2025, 3, 2),
        datetime(2025, 3, 4, 23, 59, 59),
    ]
    orders = [order(received_at=ts) for ts in (*arrival_times, datetime(2025, 3, 5))]
    data_dir = str(tmp_path / "tables")
    loader = NightlyLoader(lake)
    for name, df in sales_tables(orders, [item()]).by_name().items():
        writer = df.write
        if by_day and "received_at" in df.columns:
            dated_df = df.withColumn(ARRIVAL_DAY, col("received_at").cast("date"))
            writer = dated_df.write.partitionBy(ARRIVAL_DAY)
        writer.parquet(f"{data_dir}/{name}.parquet")

    for day, expected_sales in [(1, 1), (4, 3), (4, 3), (5, 4)]:
        assert (
            loader.load_through(date(2025, 3, day), data_dir).first().sales
            == expected_sales
        )
    with pytest.raises(ValueError, match="already past version"):
        loader.load_through(date(2025, 3, 3), data_dir)

    incremental_df = read_received_between(
        spark, data_dir, since=date(2025, 3, 5)
    ).orders
    assert incremental_df.columns == schemas.ORDERS.columns
    assert ("PartitionFilters: []" not in physical_plan(incremental_df)) == by_day


def test_nightly_file_load_retracts_superseded_rows_and_is_idempotent(
    spark, lake, sales_tables
):
    def make_drop_files(kind: str, *records: str):
        header = {"order": schemas.ORDERS, "item": schemas.ITEMS}[kind].header_line
        row = (1, 9, kind, None, datetime(2025, 3, 2), "\n".join([header, *records]))
        return create_df(spark, schemas.DROP_FILES, [row])

    history = sales_tables(
        [order(order_id=1), order(order_id=2, status="Pendente")],
        [item(order_id=1), item(order_id=2, product_id=2, item_value="0.505")],
    )
    job = NightlyFilePipeline(lake)
    job.start_from(history.orders, history.items)
    # The last record is intentionally malformed.
    order_files_df = make_drop_files(
        "order", "1,1,,,,,,Cancelado", "1,2,,2025-03-01,5.00,,,Finalizado", "1;3"
    )
    with pytest.raises(Exception, match="planned"):
        job.load(1, with_failing_column(order_files_df, "content"))
    month_row = ("branch_month", 1, date(2025, 3, 1), None, 1, 5)
    for _ in range(2):
        marts_df = job.load(1, order_files_df)
        assert_same_rows(
            marts_df, [month_row, ("product", None, None, 2, 1, Decimal("0.51"))]
        )
    assert job.rejections.read().count() == 1 and job.orders.read().count() == 4

    item_files_df = make_drop_files(
        "item", "2,1,2,1,0.505,again", "2,2,2,1,1,", "1,2,1,1,1,", ",1,1,1,1,"
    )
    marts_df = job.load(2, item_files_df)
    assert_same_rows(
        marts_df, [month_row, ("product", None, None, 2, 2, Decimal("1.51"))]
    )


def test_mart_backfill_shuffles_orders_and_items_once_each(
    spark, lake, sales_tables, written_plans
):
    orders = [order(order_id=n) for n in range(500)]
    history = sales_tables(
        orders, [item(order_id=n % 500, line_no=n) for n in range(10_000)]
    )
    job = NightlyFilePipeline(lake)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job.start_from(history.orders, history.items)
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*)\)", "\n".join(written_plans)
    )
    assert sum("order_id" in key and "branch_id" in key for key in shuffle_keys) == 1
    assert not any("line_no" in key for key in shuffle_keys)
    counts_df = job.read().select("mart", "sales")
    assert_same_rows(counts_df, [("branch_month", 500), ("product", 10_000)])


def test_branch_export_merge_is_idempotent(spark, lake, hostile_dir):
    dimension = BranchDimension(lake)
    branches_df = read_table(spark, hostile_dir, schemas.BRANCHES)
    exports_df = read_table(spark, hostile_dir, schemas.BRANCH_EXPORTS)
    dimension.start_from(branches_df)
    with pytest.raises(Exception, match="planned"):
        dimension.merge(with_failing_column(exports_df, "branch"))
    assert_same_rows(dimension.table.read(), collect_rows(branches_df))

    merged_rows = collect_rows(
        dimension.merge(exports_df).select(schemas.BRANCHES.columns)
    )
    assert {row.action for row in dimension.merge(exports_df).collect()} <= {
        "unchanged",
        "absent",
    }
    assert_same_rows(dimension.table.read(), merged_rows)


def test_upsert_replaces_entire_order_unless_existing_row_is_newer(spark, lake):
    current_orders = CurrentOrdersTable(lake)
    newer_order = order(order_id=2, received_at=datetime(2025, 3, 2))
    existing_rows = [order(order_id=1), newer_order, order(order_id=500_000)]
    current_orders.start_from(create_df(spark, schemas.ORDERS, existing_rows))

    records = [
        "1,1,Site,,5.00,,,Pendente",
        "1,1,,,6.00,Quay,,Cancelado",
        "1,2,,,,,,",
        "2,1,,,,,,",
    ]
    content = "\n".join([schemas.ORDERS.header_line, *records])
    files_df = create_df(
        spark, schemas.DROP_FILES, [(1, 9, "order", None, NOON, content)]
    )
    with pytest.raises(Exception, match="planned"):
        current_orders.merge(with_failing_column(files_df, "content"))
    assert_same_rows(current_orders.table.read(), existing_rows)

    expected = [
        (1, 1, None, None, Decimal("6.00"), "Quay", None, "Cancelado", NOON),
        newer_order,
        existing_rows[2],
        (2, 1, None, None, None, None, None, None, NOON),
    ]
    actions = ["updated", "kept", "kept", "inserted"]
    assert_same_rows(
        current_orders.merge(files_df),
        [(*row, action) for row, action in zip(expected, actions)],
    )
    assert_same_rows(current_orders.merge(files_df).drop("action"), expected)


def test_validation_writes_every_order_exactly_once(spark, lake, hostile_dir):
    orders_df = read_orders(spark, hostile_dir)
    invalid_df = validate_and_write_orders(
        lake, orders_df, read_table(spark, hostile_dir, schemas.BRANCHES)
    )
    assert_same_rows(
        lake.read(SILVER, VALID_ORDERS_TABLE).union(invalid_df.drop("faults")),
        collect_rows(orders_df),
    )
