"""Publishing jobs that read a directory of Parquet tables. Each returns the data it wrote.

If `output_root` is omitted, a job writes to a new directory in the cluster's shared scratch space.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillbook import schemas
from tillbook.functions.orders import COMPLETED
from tillbook.plans import drops
from tillbook.plans.incremental import NightlyLoader
from tillbook.plans.merges import BranchDimension, CurrentOrdersTable
from tillbook.plans.nightly_files import NightlyFilePipeline
from tillbook.plans.order_store import OrderStore
from tillbook.sales.branches import get_latest_export
from tillbook.sources.drops import ORDER, parse_valid_records, validate_lines
from tillbook.sources.lake import SILVER, TableExistsError, create_lake
from tillbook.sources.tables import (
    read_dimensions,
    read_items,
    read_orders,
    read_received_between,
    read_sales_tables,
    read_table,
)


def bucketed_consolidation(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Bucket headers and lines by order ID, and publish the wide table without a shuffle."""
    store = OrderStore(create_lake(spark, data_dir, output_root))
    store.build(read_orders(spark, data_dir), read_items(spark, data_dir))
    return store.publish_wide_table(read_dimensions(spark, data_dir))


def order_lookup(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Look up the earlier versions and the lines of every order in the nightly files.

    If the lake has no order store, one is first built from all headers and lines.
    """
    store = OrderStore(create_lake(spark, data_dir, output_root))
    if not store.is_built():
        store.build(read_orders(spark, data_dir), read_items(spark, data_dir))
    files = read_table(spark, data_dir, schemas.DROP_FILES)
    return store.look_up(parse_valid_records(validate_lines(files), ORDER))


def merge_branch_export(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Upsert the latest database export into the branch dimension, and report what changed."""
    dimension = BranchDimension(create_lake(spark, data_dir, output_root))
    dimension.start_from(read_table(spark, data_dir, schemas.BRANCHES))
    return dimension.merge(read_table(spark, data_dir, schemas.BRANCH_EXPORTS))


def merge_order_drops(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Upsert new and corrected orders from the nightly files into the current orders table."""
    current_orders = CurrentOrdersTable(create_lake(spark, data_dir, output_root))
    current_orders.start_from(read_orders(spark, data_dir))
    return current_orders.merge(read_table(spark, data_dir, schemas.DROP_FILES)).select(
        "branch_id",
        "order_id",
        "order_date",
        "order_total",
        "status",
        "received_at",
        "action",
    )


def land_daily_drops(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Parse the nightly files into typed tables and a quarantine; return the order records."""
    lake = create_lake(spark, data_dir, output_root)
    records = drops.land_drops(lake, read_table(spark, data_dir, schemas.DROP_FILES))
    return records[ORDER].select("file_id", "file_line", *schemas.ORDERS.columns)


def drop_quarantine(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Quarantine every rejected nightly file and record with its rejection reason."""
    lake = create_lake(spark, data_dir, output_root)
    return drops.quarantine_drops(lake, read_table(spark, data_dir, schemas.DROP_FILES))


def repair_drop_records(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Repair nightly records rejected only for their formatting, and return the repair report."""
    lake = create_lake(spark, data_dir, output_root)
    drops.land_with_repairs(lake, read_table(spark, data_dir, schemas.DROP_FILES))
    return drops.build_repair_report(lake)


def consolidate_drops(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Build sales rows from the nightly files, joining lines to orders from the same sender."""
    return drops.consolidate_drops(
        create_lake(spark, data_dir, output_root),
        read_table(spark, data_dir, schemas.DROP_FILES),
        read_dimensions(spark, data_dir),
    )


def nightly_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_starts: tuple[date, ...] = (date(2025, 12, 30), date(2025, 12, 31)),
) -> DataFrame:
    """Run an initial load and nightly incremental loads; return the year mart after each run.

    Run 1 loads everything received before the first date in `run_starts`, and each date starts
    the next run.
    """
    loader = NightlyLoader(create_lake(spark, data_dir, output_root))
    snapshots = []
    for run_no, (since, before) in enumerate(
        pairwise([None, *run_starts, None]), start=1
    ):
        mart = loader.load(
            run_no, read_received_between(spark, data_dir, since, before)
        )
        snapshots.append(mart.select(lit(run_no).alias("run_no"), "*"))
    return reduce(DataFrame.unionByName, snapshots)


def branch_change_refresh(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_starts: tuple[date, ...] = (date(2025, 4, 1), date(2025, 12, 1)),
) -> DataFrame:
    """Load incrementally with point-in-time branch data; return the year mart after each run.

    Runs are split as in `nightly_incremental_refresh`. Each uses the latest branch export before
    its end, and historical sales are restated as branches are renamed, moved, removed or added.
    """
    loader = NightlyLoader(create_lake(spark, data_dir, output_root))
    exports = read_table(spark, data_dir, schemas.BRANCH_EXPORTS)
    snapshots = []
    for run_no, (since, before) in enumerate(
        pairwise([None, *run_starts, None]), start=1
    ):
        batch = read_received_between(spark, data_dir, since, before)
        dimensions = replace(
            batch.dimensions, branches=get_latest_export(exports, before)
        )
        mart = loader.load(run_no, replace(batch, dimensions=dimensions))
        snapshots.append(mart.select(lit(run_no).alias("run_no"), "*"))
    return reduce(DataFrame.unionByName, snapshots)


def nightly_files_to_gold(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_starts: tuple[date, ...] = (date(2026, 1, 31), date(2026, 2, 1)),
) -> DataFrame:
    """Load the nightly files on top of the historical data; return the net marts after each run.

    Run 1 loads the files received before the first date in `run_starts`, and each date starts
    the next run.
    """
    pipeline = NightlyFilePipeline(create_lake(spark, data_dir, output_root))
    pipeline.start_from(read_orders(spark, data_dir), read_items(spark, data_dir))
    files = read_table(spark, data_dir, schemas.DROP_FILES)
    received_date = col("received_at").cast("date")
    snapshots = []
    for run_no, (since, before) in enumerate(
        pairwise([None, *run_starts, None]), start=1
    ):
        pending_files = files.filter(received_date >= since) if since else files
        marts = pipeline.load(
            run_no,
            pending_files.filter(received_date < before) if before else pending_files,
        )
        snapshots.append(marts.select(lit(run_no).alias("run_no"), "*"))
    return reduce(DataFrame.unionByName, snapshots)
