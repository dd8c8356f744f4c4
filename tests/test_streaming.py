"""Tests for the streaming jobs. Each query stops after its input and restarts on the next run."""

from __future__ import annotations

import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    item,
    order,
    collect_rows,
    settings,
    collect_stage_metrics,
)
from tillbook import schemas
from tillbook.sources.inbox import read_inbox
from tillbook.sources.tables import union_with_label
from tillbook.streaming.alerts import CancellationAlerts, SilenceAlerts
from tillbook.streaming.consolidation import ConsolidationJob
from tillbook.streaming.job import PROGRESS, LateRowsError
from tillbook.streaming.landing import DropIngestionJob
from tillbook.streaming.resends import ResendFilter
from tillbook.streaming.tables import DailySales, OrderUpsert, ProductMart
from tillbook.streaming.waiting import StreamJoinBuffer

TICK = timedelta(microseconds=1)


def at_hour(hours: float) -> datetime:
    """Return the base time plus `hours`. DST starts in the session time zone about two days in."""
    return datetime(2025, 9, 5) + timedelta(hours=hours)


class FileStreamSource:
    def __init__(self, spark, folder: Path, layout):
        folder.mkdir()
        self.spark = spark
        self.folder = folder
        self.layout = layout
        self.numbers = count()

    def deliver(self, *rows):
        """Write the rows to a new Parquet file and return a stream over the source directory."""
        path = self.folder / f"{next(self.numbers)}.parquet"
        pq.write_table(create_arrow_table(self.layout, rows), path)
        return read_inbox(self.spark, str(self.folder), self.layout)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def orders(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "orders", schemas.ORDERS)


@pytest.fixture
def items(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "items", schemas.ITEMS)


def delete_last_commit(job) -> None:
    """Simulate a crash between writing a batch and committing it to the checkpoint."""
    commits_dir = Path(job.lake.path(PROGRESS, job.name), "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    for path in commits_dir.glob(f".{last_commit.name}.*"):
        path.unlink()
    last_commit.unlink()


def count_state_rows(query) -> int:
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_files_are_ingested_exactly_once_after_batch_replay(spark, lake, tmp_path):
    source = FileStreamSource(spark, tmp_path / "files", schemas.DROP_FILES)
    job = DropIngestionJob(lake)
    # The second record is intentionally malformed.
    items_csv = f"{schemas.ITEMS.header_line}\n1,1,5,2,9.5,\n1;2\n"
    orders_csv = f"{schemas.ORDERS.header_line}\n7,1,,,,,,\n"
    job.catch_up(source.deliver((1, 7, "item", None, at_hour(0), items_csv)))
    delete_last_commit(job)
    job.catch_up(
        source.deliver(
            (2, 7, "item", None, at_hour(1), items_csv),
            (3, 7, "order", None, at_hour(1), orders_csv),
        )
    )
    assert_same_rows(job.read().select("file_id", "file_line"), [(1, 2), (2, 2)])
    assert_same_rows(
        job.rejections.read().select("file_id", "file_line"), [(1, 3), (2, 3)]
    )
    assert job.records["order"].read().count() == 1


def test_orders_and_items_join_within_72_hours(lake, orders, items, sales_tables):
    job = ConsolidationJob(lake, sales_tables().dimensions)
    job.catch_up(
        orders.deliver(
            order(order_id=1, received_at=at_hour(0), order_date=date(2015, 1, 1))
        ),
        items.deliver(item(order_id=2, received_at=at_hour(0))),
    )
    job.catch_up(
        orders.deliver(order(order_id=2, received_at=at_hour(72))),
        items.deliver(
            item(order_id=1, line_no=1, received_at=at_hour(72)),
            item(order_id=1, line_no=2, received_at=at_hour(72) + TICK),
        ),
    )
    delete_last_commit(job)
    query = job.catch_up(
        orders.deliver(order(order_id=8, received_at=at_hour(500))),
        items.deliver(
            item(order_id=9, received_at=at_hour(500)), item(received_at=at_hour(3))
        ),
    )
    assert_same_rows(
        job.read().select("uid"), [("1-1-2015-01-01",), ("2-1-2025-02-28",)]
    )
    assert job.waiting(query.lastProgress.batchId).count() == 2
    assert collect_rows(job.late.read().select("source", "received_at")) == [
        ("sales_items", at_hour(3))
    ]


def test_join_key_that_becomes_skewed_is_spread_across_partitions(
    spark, lake, orders, items, sales_tables, as_if_large
):
    job = ConsolidationJob(lake, sales_tables().dimensions)
    job.catch_up(orders.deliver(order()), items.deliver(item()))
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        job.catch_up(
            orders.deliver(), items.deliver(*(item(line_no=n) for n in range(2_000)))
        )
    rows_per_file = job.read().groupBy(input_file_name()).count().collect()
    assert sum(row["count"] for row in rows_per_file) == 2_001
    assert max(row["count"] for row in rows_per_file) < 700


@pytest.mark.parametrize("job", [ResendFilter, CancellationAlerts, SilenceAlerts])
def test_row_older_than_watermark_fails_job(lake, orders, items, job):
    source, make_row = (items, item) if job is ResendFilter else (orders, order)
    job(lake).catch_up(source.deliver(make_row(received_at=at_hour(500))))
    with pytest.raises(LateRowsError):
        job(lake).catch_up(
            source.deliver(make_row(order_id=2, received_at=at_hour(500 - 7 * 24)))
        )


def test_deduplication_keeps_first_row_of_chained_resends(lake, items):
    def make_item(ts: datetime, note: str | None = None) -> tuple:
        return item(product_id=None, note=note, received_at=ts)

    job = ResendFilter(lake)
    job.catch_up(
        items.deliver(
            make_item(at_hour(0)), make_item(at_hour(0)), make_item(at_hour(1), "other")
        )
    )
    assert job.read().count() == 2
    delete_last_commit(job)
    job.catch_up(
        items.deliver(
            make_item(at_hour(1), "other"),
            make_item(at_hour(2)),
            make_item(at_hour(74)),
        )
    )
    query = job.catch_up(
        items.deliver(
            make_item(at_hour(146)),
            make_item(at_hour(218) + TICK),
            make_item(at_hour(900), "other"),
        )
    )
    expected = [
        make_item(at_hour(0)),
        make_item(at_hour(1), "other"),
        make_item(at_hour(218) + TICK),
        make_item(at_hour(900), "other"),
    ]
    assert_same_rows(job.read(), expected)
    assert count_state_rows(query) == 0
    dedup_state_df = job.remembered(query.lastProgress.batchId).select(
        "note", "first", "last"
    )
    assert collect_rows(dedup_state_df) == [("other", at_hour(900), at_hour(900))]


def test_backlog_is_deduplicated_without_state_store(lake, items):
    rng = random.Random(3)
    events = sorted((rng.randrange(2_000), rng.randrange(30)) for _ in range(600))
    job = ResendFilter(lake)
    for batch in (events[:250], [], events[250:251], events[251:]):
        item_rows = (
            item(order_id=order_id, received_at=at_hour(hour))
            for hour, order_id in batch
        )
        query = job.catch_up(items.deliver(*item_rows))
        assert not any(progress.stateOperators for progress in query.recentProgress)
    expected = {
        (hour, key)
        for hour, key in events
        if not any(k == key and 0 < hour - h <= 72 for h, k in events)
    }
    assert_same_rows(
        job.read(),
        [item(order_id=key, received_at=at_hour(hour)) for hour, key in expected],
    )
    [oldest] = job.remembered(query.lastProgress.batchId).agg(F.min("first")).first()
    assert oldest > at_hour(events[-1][0] - 2 * 72)


def test_upsert_keeps_latest_order_despite_out_of_order_rows_and_replay(lake, orders):
    job = OrderUpsert(lake)
    job.catch_up(
        orders.deliver(
            order(status=None, received_at=at_hour(5)), order(branch_id=None)
        )
    )
    job.catch_up(
        orders.deliver(
            order(received_at=at_hour(1)), order(branch_id=2, status="Pendente")
        )
    )
    delete_last_commit(job)
    job.catch_up(orders.deliver(order(branch_id=2, status="Cancelado")))
    assert_same_rows(
        job.read().select("branch_id", "status", "versions"),
        [(1, None, 2), (2, "Cancelado", 2)],
    )


def test_compaction_preserves_orders(spark, lake):
    job = OrderUpsert(lake)
    for batch_id, hour in [(14, 2), (15, 9), (16, 1), (17, 3)]:
        job.apply(
            create_df(spark, schemas.ORDERS, [order(received_at=at_hour(hour))]),
            batch_id,
        )
    assert collect_rows(job.read().select("received_at", "versions")) == [
        (at_hour(9), 4)
    ]
    assert job.table.read().count() == 2


def test_daily_sales_aggregate_late_rows_separately_without_data_loss(lake, orders):
    day, job = at_hour(0).date(), DailySales(lake)
    job.catch_up(
        orders.deliver(order(order_date=date(2035, 1, 1), received_at=at_hour(0)))
    )
    job.catch_up(
        orders.deliver(order(order_date=day, received_at=at_hour(8 * 24) - TICK))
    )
    delete_last_commit(job)
    job.catch_up(
        orders.deliver(
            order(order_date=day, received_at=at_hour(8 * 24), order_total="3")
        )
    )
    assert_same_rows(
        job.read(),
        [(1, date(2035, 1, 1), 1, 10, 0, 0), (1, day, 1, 10, 1, Decimal("3"))],
    )


def test_product_mart_is_updated_after_each_batch(lake, items, sales_tables):
    tables = sales_tables([order(branch_id=1), order(branch_id=2), order(branch_id=99)])
    job = ProductMart(lake, tables)
    job.catch_up(
        items.deliver(item(quantity=None, item_value="1.005"), item(order_id=5))
    )
    assert collect_rows(job.read()) == [("Pão", 2, None, Decimal("2.02"))]
    delete_last_commit(job)
    job.catch_up(items.deliver(item(quantity=3)))
    assert collect_rows(job.read()) == [("Pão", 4, 6, Decimal("22.02"))]


def test_cancellation_alerts_evaluate_each_window_once_after_it_closes(lake, orders):
    def make_orders(
        branch_id: int, hour: float, completed: int, cancelled: int
    ) -> list[tuple]:
        statuses = ["Finalizado"] * completed + ["Cancelado"] * cancelled + ["Pendente"]
        return [
            order(branch_id=branch_id, status=s, received_at=at_hour(hour))
            for s in statuses
        ]

    job = CancellationAlerts(lake)
    job.catch_up(orders.deliver(*make_orders(1, 0, 3, 2)))
    job.catch_up(
        orders.deliver(*make_orders(1, 48, 1, 0), *make_orders(None, 200, 0, 9))
    )
    expected = [(1, date(2025, 9, 3), 5, 2), (1, date(2025, 9, 4), 5, 2)]
    assert_same_rows(job.read(), expected)

    job.finish(orders.deliver(*make_orders(2, 240, 0, 5)))
    assert_same_rows(
        job.read(), expected + [(2, date(2025, 9, day), 5, 5) for day in (13, 14, 15)]
    )


def test_inactivity_alert_fires_before_branch_resumes(lake, orders):
    large_id, job = 2**53 + 1, SilenceAlerts(lake)

    def make_order(branch_id: int | None, ts: datetime) -> tuple:
        return order(branch_id=branch_id, received_at=ts)

    job.catch_up(
        orders.deliver(
            make_order(large_id, at_hour(0)),
            make_order(2, at_hour(0)),
            make_order(None, at_hour(72)),
        )
    )
    assert job.read().collect() == []
    job.catch_up(
        orders.deliver(make_order(2, at_hour(72)), make_order(None, at_hour(72.01)))
    )
    assert collect_rows(job.read()) == [(large_id, at_hour(0), None)]

    job.catch_up(
        orders.deliver(
            make_order(large_id, at_hour(100)), make_order(2, at_hour(144) + TICK)
        )
    )
    assert_same_rows(
        job.read(),
        [(large_id, at_hour(0), at_hour(100)), (2, at_hour(72), at_hour(144) + TICK)],
    )


def test_inactivity_threshold_has_microsecond_precision(lake, orders):
    job = SilenceAlerts(lake)
    start = at_hour(0) + 500 * TICK

    def make_order(branch_id: int, offset: timedelta) -> tuple:
        return order(branch_id=branch_id, received_at=start + offset)

    threshold = timedelta(hours=72)
    job.catch_up(
        orders.deliver(
            make_order(1, 0 * TICK), make_order(2, TICK), make_order(3, threshold)
        )
    )
    assert job.read().collect() == []
    job.catch_up(orders.deliver(make_order(3, threshold + TICK)))
    assert collect_rows(job.read()) == [(1, start, None)]
    job.catch_up(
        orders.deliver(
            make_order(2, threshold + TICK),
            make_order(3, threshold + timedelta(hours=1)),
        )
    )
    assert collect_rows(job.read()) == [(1, start, None)]


def test_batch_is_joined_on_order_id_and_time_bucket(
    lake, sales_tables, as_if_large, written_plans
):
    tables = sales_tables(
        [order(received_at=at_hour(200 * n)) for n in range(30)],
        [item(received_at=at_hour(200 * n + 72)) for n in range(30)],
    )
    job = ConsolidationJob(lake, tables.dimensions)
    job.apply(
        union_with_label(
            "source", {"sales_orders": tables.orders, "sales_items": tables.items}
        ),
        0,
    )
    join_keys = re.findall(r"Join \[(order_id[^]]*)\]", "".join(written_plans))
    assert (
        join_keys
        and all("_slot" in key for key in join_keys)
        and job.read().count() == 30
    )


def test_small_batch_does_not_scan_or_rewrite_unrelated_buffered_rows(
    spark, lake, sales_tables
):
    def make_batch(order_rows: list[tuple], item_rows: list[tuple]):
        tables = sales_tables(order_rows, item_rows)
        return union_with_label(
            "source", {"sales_orders": tables.orders, "sales_items": tables.items}
        )

    job = ConsolidationJob(lake, sales_tables().dimensions)
    job.apply(
        make_batch([order(order_id=n) for n in range(40_000)], [item(order_id=0)]), 0
    )
    small_batch_df = make_batch([], [item(order_id=n) for n in (7, 30_000, 50_000)])
    stages = list(collect_stage_metrics(spark, lambda: job.apply(small_batch_df, 1)))
    assert sum(stage.inputRecords() for stage in stages) < 2_000
    assert (
        sum(stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages)
        < 200
    )
    assert (job.read().count(), job.waiting(1).count()) == (3, 40_004)


def test_only_batch_rows_within_join_window_are_joined_to_buffer(
    spark, lake, sales_tables
):
    def make_batch(order_rows, item_rows):
        tables = sales_tables(order_rows, item_rows)
        return union_with_label(
            "source", {"sales_orders": tables.orders, "sales_items": tables.items}
        )

    job = ConsolidationJob(lake, sales_tables().dimensions)
    initial_rows = [order(order_id=1, received_at=at_hour(0))], [
        item(order_id=2, received_at=at_hour(1))
    ]
    job.apply(make_batch(*initial_rows), 0)
    tick = timedelta.resolution
    order_rows = [
        order(order_id=2, received_at=ts) for ts in (at_hour(73), at_hour(73) + tick)
    ]
    item_rows = [
        item(order_id=1, received_at=ts) for ts in (at_hour(72), at_hour(72) + tick)
    ]
    out_of_window = [item(order_id=n, received_at=at_hour(500)) for n in range(20_000)]
    stages = list(
        collect_stage_metrics(
            spark,
            lambda: job.apply(make_batch(order_rows, item_rows + out_of_window), 1),
        )
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < len(out_of_window)
    assert sorted(row.uid for row in job.read().collect()) == [
        "1-1-2025-02-28",
        "2-1-2025-02-28",
    ]


def test_join_buffer_matches_reference_with_bounded_slots_across_failures(
    spark, lake, monkeypatch
):
    join_window, rng, expected = timedelta(hours=30), random.Random(3), []
    buffer = StreamJoinBuffer(lake, "room", "key", join_window)

    def is_retained(source: str, received_at: datetime, rows: list[tuple]) -> bool:
        source_max_ts = max(ts for name, _, ts in rows if name == source)
        other_times = [ts for name, _, ts in rows if name != source]
        return not other_times or received_at >= min(
            source_max_ts, max(other_times) - join_window
        )

    def fail_on_metadata_write(file: str, text: str) -> None:
        if "_notes" in file:
            raise OSError("planned")
        lake.storage.create_file(file, text.encode())

    for batch_id, sources in enumerate(
        ["", "aa", "a", "ab", "bb", "", "ab", "ab", "b", "ab"]
    ):
        new_rows = [
            (name, batch_id, at_hour(20 * batch_id + 20 * rng.random()))
            for name in sources
        ]
        batch_df = spark.createDataFrame(
            new_rows, "source string, key long, received_at timestamp_ntz"
        )
        batch_df = batch_df.coalesce(1)
        if batch_id in (4, 7):
            with monkeypatch.context() as patch, pytest.raises(
                OSError, match="planned"
            ):
                patch.setattr(lake.storage, "create_text", fail_on_metadata_write)
                buffer.admit(batch_id, batch_df)
            assert_same_rows(buffer.read(batch_id - 1), expected)
        for _ in range(2):
            buffer.admit(batch_id, batch_df)
        expected = [
            row
            for row in expected + new_rows
            if is_retained(row[0], row[2], expected + new_rows)
        ]
        assert_same_rows(buffer.read(batch_id), expected)
    assert len(list(Path(lake.path(PROGRESS, "room")).glob("slot-*"))) <= 5


def test_batch_covering_its_shards_is_joined_without_lookup(
    spark, lake, sales_tables, written_plans
):
    job = ProductMart(lake, sales_tables([order(order_id=n) for n in range(20)]))
    job.apply(create_df(spark, schemas.ITEMS, [item(order_id=1)]), 0)
    written_plans.clear()
    job.apply(
        create_df(spark, schemas.ITEMS, [item(order_id=n) for n in (None, *range(30))]),
        1,
    )
    assert len(written_plans) == 1
    assert collect_rows(job.read()) == [("Pão", 21, 21, Decimal("210.00"))]
