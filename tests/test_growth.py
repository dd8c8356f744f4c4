"""Test that nightly load cost does not grow with history, even with late and reused order IDs."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import explode, lit, sequence

from tests.support import NOON, create_df, item, order, count_rows_shuffled_or_written
from tillbook import schemas
from tillbook.plans.incremental import NightlyLoader
from tillbook.plans.nightly_files import NightlyFilePipeline
from tillbook.sources.lake import Lake
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import SalesTables
from tillbook.streaming.tables import OrderUpsert, ProductMart

SHARD = 5_000
MARCH = date(2025, 3, 1)


def incremental_refresh(lake, history, night):
    loader = NightlyLoader(lake, SHARD)
    loader.load(1, history)
    return lambda: loader.load(2, night)


def nightly_files(lake, history, night):
    job = NightlyFilePipeline(lake, SHARD)
    job.start_from(history.orders, history.items)
    records = [
        f"1,{row.order_id},,2025-03-01,1,,,Cancelado" for row in night.orders.collect()
    ]
    content = "\n".join([schemas.ORDERS.header_line, *records])
    files_df = create_df(
        lake.spark, schemas.DROP_FILES, [(1, 1, "order", None, NOON, content)]
    )
    return lambda: job.load(1, files_df)


def order_upsert(lake, history, night):
    job = OrderUpsert(lake, SHARD)
    job.apply(history.orders, 0)
    return lambda: job.apply(night.orders, 1)


def product_mart(lake, history, night):
    job = ProductMart(lake, history, SHARD)
    job.apply(history.items, 0)
    return lambda: job.apply(night.items, 1)


@pytest.mark.parametrize(
    "job", [incremental_refresh, nightly_files, order_upsert, product_mart]
)
def test_rows_shuffled_or_written_stay_flat_as_history_grows_tenfold(
    spark, tmp_path, sales_tables, job
):
    def measure_load_cost(history_size: int) -> int:
        template = sales_tables([order()], [item()])
        order_ids = explode(sequence(lit(0), lit(history_size - 1).cast("long")))
        orders_df, items_df = (
            materialize(df.withColumn("order_id", order_ids))
            for df in (template.orders, template.items)
        )
        batch_order_ids = [
            *range(0, history_size, history_size // 20),
            *range(history_size, history_size + 200),
        ]
        batch = sales_tables(
            [order(order_id=n, order_date=MARCH) for n in batch_order_ids],
            [item(order_id=n) for n in batch_order_ids],
        )
        lake = Lake(spark, str(tmp_path / str(history_size)))
        return count_rows_shuffled_or_written(
            spark,
            job(lake, SalesTables(orders_df, items_df, template.dimensions), batch),
        )

    assert measure_load_cost(50_000) < 1.25 * measure_load_cost(5_000)
