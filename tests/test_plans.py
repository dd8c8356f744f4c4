"""Tests for column pruning and predicate pushdown, which limit how much of a table is read."""

from __future__ import annotations

import re

import pytest

from tests.support import physical_plan, settings
from tillbook.catalog import QUERIES


@pytest.fixture
def scans(spark, sample_dir):
    """Return a helper that extracts a table's FileScan lines from a query's physical plan."""

    def get_file_scans(query: str, table: str) -> list[str]:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            lines = physical_plan(QUERIES[query](spark, sample_dir)).splitlines()
        return [
            line for line in lines if "FileScan" in line and f"{table}.parquet" in line
        ]

    return get_file_scans


@pytest.mark.parametrize(
    "query, table, columns",
    [
        ("order_status_counts", "sales_orders", "status"),
        ("arrival_delays", "sales_orders", "branch_id order_id order_date received_at"),
        ("missing_daily_drops", "drop_files", "branch_id kind business_date"),
    ],
)
def test_unused_columns_are_pruned(scans, query, table, columns):
    read_columns = {
        name for scan in scans(query, table) for name in re.findall(r"[<,](\w+):", scan)
    }
    assert read_columns == set(columns.split())


@pytest.mark.parametrize(
    "query, table, condition",
    [
        ("reorder_points", "sales_orders", "EqualTo(status,Finalizado)"),
        ("reorder_points", "sales_orders", "GreaterThanOrEqual(order_date,2025-10-09)"),
        ("reorder_points", "sales_items", "GreaterThan(quantity,0)"),
        ("note_requests", "sales_items", "IsNotNull(note)"),
    ],
)
def test_filters_are_pushed_down_to_scan(scans, query, table, condition):
    [scan] = scans(query, table)
    assert condition in scan.split("PushedFilters")[1]
