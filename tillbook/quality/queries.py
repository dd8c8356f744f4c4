"""Data quality checks that read a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.quality import addresses, amounts, arrivals, keys, sampling, validation
from tillbook.quality.profile import profile_columns
from tillbook.sales.ownership import with_owning_branch
from tillbook.sources.lake import create_lake
from tillbook.sources.tables import (
    read_items,
    read_orders,
    read_sales_tables,
    read_table,
    union_with_label,
)


def order_validation(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write valid and quarantined headers; return the latter with their rule violations."""
    quarantined = validation.validate_and_write_orders(
        create_lake(spark, data_dir, output_root),
        read_orders(spark, data_dir),
        read_table(spark, data_dir, schemas.BRANCHES),
    )
    return quarantined.select(
        "branch_id",
        "order_id",
        "order_date",
        "order_total",
        "status",
        "received_at",
        "faults",
    )


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality, skew and max string length for every header and line column."""
    profiles = {
        schema.name: profile_columns(read_table(spark, data_dir, schema))
        for schema in schemas.FACTS
    }
    return union_with_label("table_name", profiles)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the null and unmatched join keys that cause the consolidation to drop rows."""
    return keys.find_orphan_keys(read_sales_tables(spark, data_dir))


def consolidation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales rows and item revenue retained and lost at each consolidation join."""
    return keys.build_consolidation_funnel(read_sales_tables(spark, data_dir))


def reused_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order IDs used by multiple branches, and the join fan-out they cause."""
    return keys.find_reused_order_ids(
        read_orders(spark, data_dir), read_items(spark, data_dir)
    )


def uid_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the UIDs shared by multiple order lines."""
    return keys.uid_collisions(
        read_orders(spark, data_dir), read_items(spark, data_dir)
    )


def revenue_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each country's mart revenue exceeds its order totals."""
    return keys.compute_revenue_inflation(read_sales_tables(spark, data_dir))


def line_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order line to one branch, based on the closest file arrival time."""
    lines = read_items(spark, data_dir).drop("item_value", "note")
    return with_owning_branch(lines, read_orders(spark, data_dir))


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer from order totals whether each branch enters unit prices or line totals."""
    return amounts.reconcile_totals(
        read_orders(spark, data_dir), read_items(spark, data_dir)
    )


def item_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose value is far from the product's monthly median price."""
    return amounts.find_item_value_outliers(read_items(spark, data_dir))


def drop_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nightly file manifest: readability, record counts, delays and exact duplicates."""
    return arrivals.build_file_manifest(read_table(spark, data_dir, schemas.DROP_FILES))


def missing_daily_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges for which a branch's nightly files are missing."""
    return arrivals.find_missing_drops(
        read_table(spark, data_dir, schemas.DROP_FILES),
        read_table(spark, data_dir, schemas.BRANCHES),
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days after the sale each branch's orders are received."""
    return arrivals.arrival_delays(read_orders(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Return a reproducible random sample of 20 orders per branch and year."""
    return sampling.sample_orders(read_orders(spark, data_dir), seed)


def address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each branch's address spelling variants into customer locations."""
    return addresses.cluster_addresses(read_orders(spark, data_dir))
