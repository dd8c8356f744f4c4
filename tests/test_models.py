"""Tests for the ML models: accuracy on held-out data and absence of data leakage."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    assert_same_rows,
    item,
    order,
    collect_rows,
    settings,
    fetch_sql_rows,
)
from tillbook.models import queries
from tillbook.models.cancellation import predict_cancellation_risk
from tillbook.models.menus import recommend_products
from tillbook.models.segments import segment_branches
from tillbook.sales.orders import get_current_orders
from tillbook.sales.sql import CURRENT_ORDERS, DEMAND_ROWS
from tillbook.sources.tables import read_orders, read_sales_tables
from tillbook.stock.forecast import backtest, forecast_demand
from tillbook.stock.queries import demand_forecast

DECEMBER = date(2025, 12, 1)


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_naive_baseline(spark, data_root, scale):
    data_dir = str(data_root / scale)
    weekly_sql = f"""
        SELECT branch_id, product_id, date_trunc('week', order_date)::DATE, sum(quantity)::BIGINT
        FROM {DEMAND_ROWS} GROUP BY ALL
    """
    units = {row[:3]: row[3] for row in fetch_sql_rows(data_dir, weekly_sql)}
    pairs = {
        key[:2] for key in units if DECEMBER - timedelta(days=84) <= key[2] < DECEMBER
    }
    weeks = [DECEMBER + timedelta(weeks=n) for n in range(4)]

    rows = collect_rows(demand_forecast(spark, data_dir))
    expected = [
        (*pair, week, units.get((*pair, week), 0)) for pair in pairs for week in weeks
    ]
    assert_same_rows([row[:4] for row in rows], expected)

    actual, forecast = np.array([row[3:] for row in rows]).T
    baseline = np.array([units.get((*row[:2], date(2025, 11, 24)), 0) for row in rows])
    assert np.isfinite(forecast).all() and forecast.min() >= 0
    assert np.sum((forecast - actual) ** 2) < np.sum((baseline - actual) ** 2)
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.3)


def test_forecast_does_not_leak_future_data(spark, hostile_dir):
    tables = read_sales_tables(spark, hostile_dir)
    past_orders = tables.orders.where(col("order_date") < DECEMBER)
    with_future, without_future = (
        forecast_demand(orders, tables.items, DECEMBER).drop("actual_units")
        for orders in (tables.orders, past_orders)
    )
    assert_same_rows(with_future, collect_rows(without_future))


def test_backtest_metrics_match_point_in_time_forecasts(spark, sample_dir):
    tables = read_sales_tables(spark, sample_dir)
    daily_demand = fetch_sql_rows(
        sample_dir, f"SELECT * EXCLUDE (item_value) FROM {DEMAND_ROWS}"
    )
    expected = []
    for start in (DECEMBER - timedelta(weeks=2), DECEMBER - timedelta(weeks=4)):
        last_week = defaultdict(int)
        for branch, product, day, units in daily_demand:
            last_week[branch, product] += units * (0 < (start - day).days <= 7)
        rows = collect_rows(
            forecast_demand(tables.orders, tables.items, start, weeks=2)
        )
        for horizon in (1, 2):
            week = [
                row for row in rows if row[2] == start + timedelta(weeks=horizon - 1)
            ]
            actual, *preds = np.array(
                [(*row[3:], last_week[row[:2]]) for row in week]
            ).T
            rmses = [np.sqrt(np.mean((pred - actual) ** 2)) for pred in preds]
            expected.append(
                (start, horizon, len(week), int(actual.sum()), sum(preds[0]), *rmses)
            )

    assert_same_rows(
        backtest(tables.orders, tables.items, DECEMBER, trials=2, weeks=2), expected
    )


def test_cancellation_risk_auc_and_calibration_on_holdout(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scores = queries.cancellation_risk(spark, data_dir).toPandas()
    holdout_sql = f"""
        SELECT branch_id, order_id, status = 'Cancelado' FROM ({CURRENT_ORDERS})
        WHERE status IN ('Finalizado', 'Cancelado') AND order_date >= DATE '2025-10-01'
    """
    keys = scores.drop(columns="risk").itertuples(index=False, name=None)
    assert_same_rows(keys, fetch_sql_rows(data_dir, holdout_sql))

    positives = scores.cancelled.sum()
    negatives = (~scores.cancelled).sum()
    rank_sum = scores.risk.rank()[scores.cancelled].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= 0.63
    assert scores.risk.mean() == pytest.approx(scores.cancelled.mean(), abs=0.03)


def test_cancellation_risk_scores_dirty_orders_without_label_leakage(
    spark, hostile_dir
):
    cutoff = date(2025, 10, 1)
    orders = get_current_orders(read_orders(spark, hostile_dir))
    orders = orders.where(col("status").isin("Finalizado", "Cancelado"))
    masked_status = when(col("order_date") >= cutoff, "Cancelado").otherwise(
        col("status")
    )
    risks = collect_rows(predict_cancellation_risk(orders, cutoff).drop("cancelled"))
    assert risks and all(0 <= row[2] <= 1 for row in risks)
    masked_risks = predict_cancellation_risk(
        orders.withColumn("status", masked_status), cutoff
    ).drop("cancelled")
    assert_same_rows(masked_risks, risks)


def test_cancellation_risk_is_low_without_past_cancellations(sales_tables):
    past_orders = [order(order_id=n) for n in range(50)]
    orders = sales_tables(
        [*past_orders, order(branch_id=9, order_date=DECEMBER)]
    ).orders
    [prediction] = predict_cancellation_risk(orders, DECEMBER).collect()
    assert 0 < prediction.risk < 0.02


def test_segments_are_compact_converged_and_deterministic(spark, large_dir):
    query = f"SELECT branch_id, product_id, sum(quantity)::BIGINT FROM {DEMAND_ROWS} GROUP BY ALL"
    units = (
        pd.DataFrame(fetch_sql_rows(large_dir, query))
        .pivot(index=0, columns=1, values=2)
        .fillna(0)
    )
    units = units[units.sum(axis=1) >= 200]
    mixes = units.div(units.sum(axis=1), axis=0)

    result = (
        queries.branch_segments(spark, large_dir)
        .toPandas()
        .set_index("branch_id")
        .sort_index()
    )
    assert result.units.to_dict() == units.sum(axis=1).to_dict()
    assert set(result.segment) == {1, 2, 3, 4}

    centroids = mixes.groupby(result.segment).mean().to_numpy()
    distances = np.linalg.norm(mixes.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(result)), result.segment - 1]
    assert result.distance.to_numpy() == pytest.approx(assigned_distances, abs=1e-7)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    assert (
        np.sum(assigned_distances**2)
        <= 0.7 * ((mixes - mixes.mean()) ** 2).to_numpy().sum()
    )

    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        rerun = (
            queries.branch_segments(spark, large_dir)
            .select("branch_id", "segment")
            .collect()
        )
    assert dict(rerun) == result.segment.to_dict()


def test_identical_product_mixes_share_segment_with_few_branches(sales_tables):
    sales = [(1, 1, 200), (2, 1, 900), (3, 2, 300), (4, 2, 199)]
    tables = sales_tables(
        [order(branch_id=branch, order_id=branch) for branch, _, _ in sales],
        [
            item(order_id=branch, product_id=product, quantity=n)
            for branch, product, n in sales
        ],
    )
    by_branch = {
        row.branch_id: row
        for row in segment_branches(tables.orders, tables.items).collect()
    }
    assert set(by_branch) == {1, 2, 3} and all(
        row.distance < 1e-7 for row in by_branch.values()
    )
    assert by_branch[1].segment == by_branch[2].segment != by_branch[3].segment


def test_recommendations_are_new_to_branch_and_beat_random_baseline(spark, large_dir):
    sales_sql = f"""
        SELECT DISTINCT order_date >= DATE '2025-01-01', branch_id, product_id
        FROM {DEMAND_ROWS} JOIN branches USING (branch_id) JOIN products USING (product_id)
    """
    train = defaultdict(set)
    holdout = defaultdict(set)
    for is_holdout, branch, product in fetch_sql_rows(large_dir, sales_sql):
        (holdout if is_holdout else train)[branch].add(product)
    all_products = set().union(*train.values())
    candidates = {branch: all_products - sold for branch, sold in train.items()}

    recommendations = defaultdict(list)
    for row in sorted(queries.menu_recommendations(spark, large_dir).collect()):
        recommendations[row.branch_id].append(row)
    assert set(recommendations) == {
        branch for branch, unsold in candidates.items() if unsold
    }
    for branch, rows in recommendations.items():
        assert [row.position for row in rows] == list(
            range(1, min(5, len(candidates[branch])) + 1)
        )
        assert len({row.product_id for row in rows} & candidates[branch]) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        assert all(
            row.sold_later == (row.product_id in holdout[branch]) for row in rows
        )
        assert {row.candidates for row in rows} == {len(candidates[branch])}

    base_rate = np.mean(
        [p in holdout[branch] for branch, unsold in candidates.items() for p in unsold]
    )
    assert (
        np.mean([row.sold_later for rows in recommendations.values() for row in rows])
        >= 1.25 * base_rate
    )


def test_recommendations_do_not_leak_future_demand(spark, hostile_dir):
    cutoff = date(2025, 7, 1)
    tables = read_sales_tables(spark, hostile_dir)
    past_tables = replace(
        tables, orders=tables.orders.where(col("order_date") < cutoff)
    )
    expected = collect_rows(recommend_products(past_tables, cutoff).drop("sold_later"))
    assert expected
    assert_same_rows(recommend_products(tables, cutoff).drop("sold_later"), expected)
