"""Tests for reports on deduplicated orders and lines, with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import NOON, assert_same_rows, item, order
from tillbook.quality.keys import build_consolidation_funnel
from tillbook.reports.corrected import owned_sales, compute_restatements
from tillbook.reports.queries import net_sales_by_year_branch, revenue_restatements

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


def make_order_version(
    order_id: int,
    order_date: date | None,
    received_month_day: tuple[int, int],
    total: str,
) -> tuple:
    received_at = datetime(2025, *received_month_day, 23, 59)
    return order(
        order_id=order_id,
        order_date=order_date,
        order_total=total,
        received_at=received_at,
    )


def test_order_moved_to_another_month_restates_both_months(sales_tables):
    orders = [
        make_order_version(1, date(2025, 1, 31), (2, 3), "100"),
        make_order_version(1, FEBRUARY, (2, 4), "100"),
        make_order_version(2, FEBRUARY, (2, 10), "20"),
        make_order_version(2, date(2025, 1, 30), (4, 1), "20"),
        make_order_version(3, JANUARY, (2, 4), "3"),
    ]
    assert_same_rows(
        compute_restatements(sales_tables(orders).orders),
        [(1, JANUARY, 100, 1, 3, 2, -80, 23), (1, FEBRUARY, 120, 0, 0, 1, -20, 100)],
    )


def test_restatements_use_only_month_close_and_current_versions(sales_tables):
    orders = [
        make_order_version(1, JANUARY, (1, 2), "7"),
        make_order_version(1, None, (3, 1), "7"),
        make_order_version(2, JANUARY, (1, 2), "50"),
        make_order_version(2, FEBRUARY, (2, 2), "50"),
    ]
    assert_same_rows(
        compute_restatements(sales_tables(orders).orders),
        [(1, JANUARY, 7, 0, 0, 1, -7, 0), (1, FEBRUARY, 50, 0, 0, 0, 0, 50)],
    )


def test_restated_revenue_equals_dated_net_sales(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    dated_sales_df = net_sales_by_year_branch(spark, data_dir).dropna(
        subset="order_year"
    )
    [net_sales] = dated_sales_df.select(F.sum("revenue")).first()
    monthly_df = revenue_restatements(spark, data_dir)
    restated_revenue = col("reported") + col("late_revenue") + col("corrections")
    assert tuple(
        monthly_df.select(F.sum("revenue"), F.sum(restated_revenue)).first()
    ) == (net_sales, net_sales)


def test_resent_line_keeps_original_branch_and_null_order_ids_deduplicate_per_arrival(
    sales_tables,
):
    resent_at = NOON + timedelta(days=40)
    tables = sales_tables(
        [order(branch_id=1), order(branch_id=2, received_at=resent_at)],
        [
            item(),
            item(received_at=resent_at),
            item(line_no=2, received_at=resent_at),
            *[item(order_id=None)] * 2,
            item(order_id=None, received_at=resent_at),
        ],
    )
    assert_same_rows(
        owned_sales(tables).select("order_id", "line_no", "branch", "received_at"),
        [
            (1, 1, "Harbour", NOON),
            (1, 2, "Market", resent_at),
            (None, 1, None, NOON),
            (None, 1, None, resent_at),
        ],
    )


def test_funnel_reports_rows_dropped_by_each_join(sales_tables):
    tables = sales_tables(
        [order(branch_id=1), order(branch_id=99)],
        [item(item_value="1"), item(product_id=99, item_value="20"), item(order_id=5)],
    )
    assert_same_rows(
        build_consolidation_funnel(tables),
        [
            (1, "lines", 4, 42, 0, 0),
            (2, "product", 2, 2, 2, 40),
            (3, "branch", 1, 1, 1, 1),
            (4, "state", 1, 1, 0, 0),
            (5, "country", 1, 1, 0, 0),
        ],
    )
