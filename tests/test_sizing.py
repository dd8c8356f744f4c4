"""Tests that heavy stages keep tasks small regardless of the session's shuffle partition count."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.support import item, order, settings, collect_stage_metrics, write_tables
from tillbook.catalog import QUERIES
from tillbook.operators.sizing import TASK_BYTES_CONF, small_tasks_for

# Widely spaced order IDs, so that a table sharded by order ID has many shards.
NUMBERS = range(0, 6_000 * 997, 997)
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
LOW_PARALLELISM_CONF = {
    SHUFFLE_PARTITIONS_SETTING: "2",
    TASK_BYTES_CONF: "8192",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}
HEAVY_QUERIES = [
    "uid_collisions",
    "branch_change_refresh",
    "intermittent_demand_rates",
    "revenue_restatements",
    "demand_forecast",
    "forecast_backtest",
    "owned_sales",
    "stock_policy_replay",
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    def get_date(order_id: int) -> date:
        return date(2025, 12, 28) - timedelta(days=order_id % 211)

    return write_tables(
        tmp_path_factory.mktemp("sizing"),
        sales_orders=[
            order(order_id=n, branch_id=n % 41, order_date=get_date(n)) for n in NUMBERS
        ],
        sales_items=[item(order_id=n, product_id=n % 43) for n in NUMBERS],
        products=[(n, f"Dish {n}") for n in range(43)],
        branches=[(n, f"Branch {n}", 1) for n in range(41)],
        branch_exports=[(n, f"Branch {n}", 1, date(2025, 1, 1)) for n in range(41)],
        states=[(1, "NN", "Coast")],
        countries=[("NN", "North")],
    )


@pytest.mark.parametrize("name", HEAVY_QUERIES)
def test_largest_shuffle_partition_count_scales_with_input_size(spark, data_dir, name):
    with settings(spark, LOW_PARALLELISM_CONF):
        stages = list(
            collect_stage_metrics(
                spark, lambda: QUERIES[name](spark, data_dir).collect()
            )
        )
        assert spark.conf.get(SHUFFLE_PARTITIONS_SETTING) == "2"
    max_records = max(stage.shuffleReadRecords() for stage in stages)
    assert (
        max(
            stage.numTasks()
            for stage in stages
            if stage.shuffleReadRecords() == max_records
        )
        >= 6
    )


def test_small_tasks_for_keeps_finer_settings_and_restores_conf_on_error(spark):
    with settings(
        spark, {SHUFFLE_PARTITIONS_SETTING: "2", MAX_PARTITION_BYTES_SETTING: "1m"}
    ):
        with pytest.raises(KeyError), small_tasks_for(spark, 1 << 30):
            assert spark.conf.get(SHUFFLE_PARTITIONS_SETTING) == "256"
            assert spark.conf.get(MAX_PARTITION_BYTES_SETTING) == str(1 << 20)
            raise KeyError
        assert (
            spark.conf.get(SHUFFLE_PARTITIONS_SETTING),
            spark.conf.get(MAX_PARTITION_BYTES_SETTING),
        ) == ("2", "1m")
