"""Tests comparing approximate, sampling and search-based queries with exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import rand

from tests.support import assert_same_rows, item, collect_rows, fetch_sql_rows
from tests.test_operators import edit_distance, expected_components
from tillbook.quality.queries import address_clusters, audit_sample
from tillbook.quality.sampling import sample_orders
from tillbook.quality.sql import ADDRESS_COUNTS
from tillbook.reports.baskets import find_frequent_itemsets, find_product_pairs
from tillbook.reports.queries import approx_delivery_reach, approx_order_value_quantiles
from tillbook.reports.sql import EXACT_DELIVERY_REACH
from tillbook.sales.sql import GEOGRAPHY
from tillbook.sources.tables import read_orders


@pytest.fixture(params=["hostile", "sf0.1"])
def data_dir(request, data_root, hostile_dir) -> str:
    return hostile_dir if request.param == "hostile" else str(data_root / request.param)


def test_approx_delivery_reach_is_within_five_percent(spark, data_dir):
    exact = {row[:3]: row[3] for row in fetch_sql_rows(data_dir, EXACT_DELIVERY_REACH)}
    estimated = {
        row[:3]: row[3] for row in collect_rows(approx_delivery_reach(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_order_value_quantiles_are_observed_totals_within_rank_tolerance(
    spark, data_dir
):
    totals_sql = f"""
        SELECT country_id, channel, list(order_total ORDER BY order_total)
        FROM sales_orders {GEOGRAPHY}
        WHERE status = 'Finalizado' AND order_total IS NOT NULL GROUP BY ALL
    """
    totals_by_group = {row[:2]: row[2] for row in fetch_sql_rows(data_dir, totals_sql)}
    rows = collect_rows(approx_order_value_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in rows} == {
        key: len(v) for key, v in totals_by_group.items()
    }
    for row in rows:
        values = totals_by_group[row[:2]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.005) * len(values) + 1
            assert (
                bisect_right(values, estimate) >= (quantile - 0.005) * len(values) - 1
            )


def test_audit_sample_has_expected_stratum_sizes_and_is_unbiased(spark, data_dir):
    strata_sql = """
        SELECT branch_id, year(order_date), list(DISTINCT order_id ORDER BY order_id)
        FROM sales_orders WHERE COLUMNS(['branch_id', 'order_id', 'order_date']) IS NOT NULL
        GROUP BY ALL
    """
    strata = {row[:2]: row[2] for row in fetch_sql_rows(data_dir, strata_sql)}
    rows = collect_rows(audit_sample(spark, data_dir))
    assert_same_rows(
        [(*row[:3], row[4]) for row in rows],
        [
            (*key, n + 1, len(ids))
            for key, ids in strata.items()
            for n in range(min(20, len(ids)))
        ],
    )
    assert len({(*row[:2], row[3]) for row in rows}) == len(rows)
    relative_ranks = [(strata[row[:2]].index(row[3]) + 0.5) / row[4] for row in rows]
    assert sum(relative_ranks) / len(relative_ranks) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(relative_ranks))
    )


def test_audit_sample_depends_on_seed_not_row_order(spark, hostile_dir):
    orders_df = read_orders(spark, hostile_dir)
    sample = collect_rows(sample_orders(orders_df, seed=5))
    assert_same_rows(
        sample_orders(orders_df.union(orders_df).orderBy(rand(1)), seed=5), sample
    )
    assert set(collect_rows(sample_orders(orders_df, seed=6))) != set(sample)


def test_address_clusters_match_brute_force(spark, data_dir):
    counts = {row[:2]: row[2] for row in fetch_sql_rows(data_dir, ADDRESS_COUNTS)}
    blocks = defaultdict(list)
    for branch, address in counts:
        blocks[branch, "".join(c for c in address if c in "0123456789")].append(
            (branch, address)
        )
    edges = [
        (left, right)
        for block in blocks.values()
        for left, right in combinations(block, 2)
        if abs(len(left[1]) - len(right[1])) <= 2
        and edit_distance(left[1], right[1]) <= 2
    ]
    component_roots = {key: key for key in counts} | expected_components(edges)
    cluster_sizes = Counter(component_roots.values())
    assert edges
    assert_same_rows(
        address_clusters(spark, data_dir),
        [
            (*key, counts[key], root[1], cluster_sizes[root])
            for key, root in component_roots.items()
        ],
    )


def test_basket_with_thousands_of_products_is_not_truncated(sales_tables):
    products = range(3000)
    lines = [item(order_id=0, product_id=product) for product in products]
    lines += [
        item(order_id=p * 10 + n + 1, product_id=p) for p in products for n in range(9)
    ]
    lines += [item(order_id=-n - 1, product_id=p) for p in (7, 2999) for n in range(9)]
    items_df = sales_tables(items=lines).items

    pairs_df = find_product_pairs(items_df).select(
        "product_id", "other_product_id", "baskets"
    )
    assert_same_rows(pairs_df, [(7, 2999, 10), (2999, 7, 10)])
    itemsets_df = find_frequent_itemsets(items_df, min_support=0).select(
        "product_ids", "baskets"
    )
    singletons = [(str(p), 19 if p in (7, 2999) else 10) for p in products]
    assert_same_rows(itemsets_df, [*singletons, ("7,2999", 10)])
