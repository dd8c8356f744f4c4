"""Tests for currency conversion and stock planning against hand-computed results."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import year

from tests.support import (
    assert_same_rows,
    create_df,
    item,
    order,
    collect_rows,
    fetch_sql_rows,
)
from tillbook import schemas
from tillbook.reports.currency import (
    compute_implied_rates,
    get_valid_rates,
    convert_revenue_currency,
)
from tillbook.reports.queries import completed_revenue_in_one_currency
from tillbook.sales.sql import COMPLETED_ROWS, DEMAND_ROWS, GEOGRAPHY
from tillbook.stock.counts import current_stock, reconcile_stock_movements
from tillbook.stock.forecast import ForecastConfig, forecast_demand
from tillbook.stock.policy import replenishment_plan
from tillbook.stock.queries import stock_policy_replay, stock_replenishment
from tillbook.stock.replay import replay_policy

TODAY = date(2025, 12, 31)


def test_revenue_is_converted_at_rate_effective_on_order_date(spark, sales_tables):
    days = [date(2024, 12, 31), date(2025, 1, 1), date(2025, 5, 31), date(2025, 6, 1)]
    orders = [order(branch_id=2, order_date=day, order_total="100.00") for day in days]
    tables = sales_tables(
        [*orders, order(), order(status="Cancelado"), order(order_total=None)]
    )
    quotes = [("NN", date(2020, 1, 1), "crown", Decimal(1))]
    for month, rate in [(1, "0.5"), (1, "0.5"), (3, "0"), (4, None), (6, "0.25")]:
        quotes.append(("SS", date(2025, month, 1), "shell", rate and Decimal(rate)))
    rates = get_valid_rates(create_df(spark, schemas.EXCHANGE_RATES, quotes))
    assert_same_rows(
        convert_revenue_currency(tables.orders, tables.dimensions, rates).drop(
            "branch", "country"
        ),
        [
            ("year_branch", 2025, 1, "NN", 1, 10, "crown", 10, 0, 1.0, "quoted", 1885),
            ("year_branch", 2024, 2, "SS", 1, 100, None, None, 1, None, None, None),
            (
                "year_branch",
                2025,
                2,
                "SS",
                3,
                300,
                "shell",
                125,
                0,
                1.25 / 3,
                "quoted",
                150,
            ),
            ("country", None, None, "NN", 1, 10, "crown", 10, 0, 1.0, "quoted", 1885),
            (
                "country",
                None,
                None,
                "SS",
                4,
                400,
                "shell",
                125,
                1,
                1.25 / 3,
                "quoted",
                150,
            ),
        ],
    )


def test_implied_rates_apply_per_year_and_fully_cover_target_country(sales_tables):
    north = [
        order(order_total=total) for total in ("8", "10", "10", "12", "9000", "-1")
    ]
    south = [order(branch_id=2, order_total=total) for total in ("300", "400", "500")]
    sparse_year_orders = [order(order_date=date(2015, 1, 1), order_total="0")]
    sparse_year_orders += [order(branch_id=2, order_date=date(2035, 1, 1))]
    tables = sales_tables([*north, *south, *sparse_year_orders])
    rates = compute_implied_rates(tables.orders, tables.dimensions)
    assert_same_rows(
        rates.select("country_id", year("valid_from"), "rate"),
        [
            ("NN", 2015, 1),
            ("NN", 2025, 1),
            ("SS", 2025, Decimal("0.025")),
            ("SS", 2035, None),
        ],
    )
    converted = convert_revenue_currency(
        tables.orders, tables.dimensions, rates
    ).filter("mart = 'country'")
    source = "implied by median orders against NN"
    assert_same_rows(
        converted.select("country_id", "unconverted_orders", "rate_source"),
        [("NN", 0, source), ("SS", 1, source)],
    )


def test_currency_conversion_preserves_all_orders(spark, hostile_dir):
    expected_sql = f"""
        SELECT country_id, count(*), sum(order_total) FROM {COMPLETED_ROWS} {GEOGRAPHY} GROUP BY ALL
    """
    converted = completed_revenue_in_one_currency(spark, hostile_dir)
    for mart in ("country", "year_branch"):
        totals = converted.filter(converted.mart == mart).groupBy("country_id")
        assert_same_rows(
            totals.sum("orders", "local_revenue"),
            fetch_sql_rows(hostile_dir, expected_sql),
        )


@pytest.mark.parametrize(
    "counted, wait, units",
    [(None, 0, 20), (1, 0, 19), (6, 0, 14), (15, 5, 15), (40, 17, 14), (737, None, 0)],
)
def test_order_is_due_at_reorder_point(spark, sales_tables, counted, wait, units):
    """Demand is 2 units per day, so the reorder point is 6 and the target stock level is 20."""
    days = range(90)
    tables = sales_tables(
        [order(order_id=n, order_date=TODAY - timedelta(days=n)) for n in days],
        [
            item(order_id=n, product_id=product, quantity=2)
            for n in days
            for product in (1, 99)
        ],
    )
    counts = create_df(spark, schemas.STOCK_COUNTS, [(1, 1, TODAY, counted)])
    stock = current_stock(tables.orders, tables.items, counts, TODAY)
    due_date = None if wait is None else TODAY + timedelta(days=wait)
    assert sorted(collect_rows(replenishment_plan(tables, TODAY, stock))) == [
        (
            1,
            1,
            "Harbour",
            "Pão",
            counted and TODAY,
            counted or 0,
            6,
            20,
            due_date,
            units,
        ),
        (1, 99, "Harbour", None, None, 0, 6, 20, TODAY, 20),
    ]


def test_replenishment_plan_has_one_valid_row_per_branch_and_product(
    spark, hostile_dir
):
    plan = stock_replenishment(spark, hostile_dir).collect()
    assert plan and len({(row.branch_id, row.product_id) for row in plan}) == len(plan)
    due = [row for row in plan if row.order_on]
    assert due and all(
        0 < row.order_units <= row.target and row.order_on >= TODAY for row in due
    )
    assert all(
        row.order_units == 0 and row.stock > row.target
        for row in plan
        if not row.order_on
    )


def test_stock_is_latest_valid_count_minus_subsequent_sales(spark, sales_tables):
    def days_ago(days: int) -> date:
        return TODAY - timedelta(days=days)

    tables = sales_tables(
        [order(order_id=n, order_date=days_ago(n)) for n in range(-1, 6)],
        [item(order_id=n, quantity=2) for n in range(-1, 6)],
    )
    history = [(9, 50), (3, 20), (3, 21), (2, None), (1, -4), (-1, 99)]
    counts = [(1, 1, days_ago(age), units) for age, units in history] + [
        (1, 2, days_ago(5), 7)
    ]
    inputs = (
        tables.orders,
        tables.items,
        create_df(spark, schemas.STOCK_COUNTS, counts),
        TODAY,
    )
    assert_same_rows(
        current_stock(*inputs), [(1, 1, days_ago(3), 14), (1, 2, days_ago(5), 7)]
    )
    assert_same_rows(
        reconcile_stock_movements(*inputs),
        [(1, 1, days_ago(9), days_ago(3), 50, 20, 6, 0, 24)],
    )


def test_forecast_uses_full_history_and_clips_outliers_only_when_configured(
    sales_tables,
):
    def forecast(weekly_units: dict[int, int], **options) -> float:
        tables = sales_tables(
            [
                order(order_id=n, order_date=TODAY - timedelta(weeks=n))
                for n in weekly_units
            ],
            [item(order_id=n, quantity=units) for n, units in weekly_units.items()],
        )
        df = forecast_demand(
            tables.orders, tables.items, TODAY, 1, ForecastConfig(**options)
        )
        return sum(row.forecast_units for row in df.collect())

    steady = dict.fromkeys(range(1, 61), 2)
    assert forecast(steady) == pytest.approx(2)
    assert forecast(steady | {13: 1_000}) > 5
    assert forecast(steady | {1: 1_000}) > 5 * forecast(
        steady | {1: 1_000}, typo_factor=2
    )
    assert forecast({13: 5}) == 0


def test_replay_has_no_lost_sales_with_constant_demand(sales_tables):
    """At 2 units/day (reorder point 6, target 20), 14 are ordered on days 7, 14, 21 and 28."""
    days = range(84 + 28)
    tables = sales_tables(
        [order(order_id=n, order_date=TODAY - timedelta(days=n)) for n in days],
        [item(order_id=n, quantity=2) for n in days],
    )
    closing_stock = [18, 16, 14, 12, 10, 8, 6] + [4, 2, 14, 12, 10, 8, 6] * 3
    replayed = replay_policy(
        tables.orders, tables.items, TODAY - timedelta(days=27), TODAY
    )
    assert collect_rows(replayed) == [
        (1, 1, 56, 0, 0, 4, pytest.approx(sum(closing_stock) / 28), 1.0)
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "hostile_dir"])
def test_replay_matches_daily_reference_simulation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    demand = defaultdict(Counter)
    for branch, product, day, units, _ in fetch_sql_rows(
        data_dir, f"SELECT * FROM {DEMAND_ROWS}"
    ):
        demand[branch, product][(day - date(2025, 1, 1)).days] += units

    def simulate_policy(units: Counter) -> tuple:
        stock = None
        deliveries = {}
        lost_sales = []
        closing_stock = []
        for day in range(365):
            history = [units[n] for n in range(day - 84, day)]
            stddev = math.sqrt(
                (84 * sum(x * x for x in history) - sum(history) ** 2) / (84 * 83)
            )
            reorder_point = math.ceil(
                3 * sum(history) / 84 + 1.645 * stddev * math.sqrt(3)
            )
            target = math.ceil(reorder_point + 7 * sum(history) / 84)
            stock = (target if stock is None else stock) + deliveries.get(day, 0)
            lost_sales.append(max(0, units[day] - stock))
            stock = max(0, stock - units[day])
            closing_stock.append(stock)
            position = stock + deliveries.get(day + 1, 0) + deliveries.get(day + 2, 0)
            if position <= reorder_point and position < target:
                deliveries[day + 3] = target - position
        total = sum(units[day] for day in range(365))
        lost = sum(lost_sales)
        stockout_days = sum(map(bool, lost_sales))
        return (
            total,
            lost,
            stockout_days,
            len(deliveries),
            statistics.fmean(closing_stock),
            1 - lost / total,
        )

    active = {
        pair: units
        for pair, units in demand.items()
        if any(0 <= n < 365 for n in units)
    }
    expected = [(*pair, *simulate_policy(units)) for pair, units in active.items()]
    assert_same_rows(stock_policy_replay(spark, data_dir), expected)
