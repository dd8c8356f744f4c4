"""Upserts into stored tables.

Each merge first writes its change set and then applies it as a new version of the table. A failure
at any point leaves the previous version readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillbook import schemas
from tillbook.job_log import logged
from tillbook.operators.latest import get_last_by_sequence
from tillbook.plans.drops import ARRIVAL_ORDER
from tillbook.sales.branches import compare_branches, get_latest_export
from tillbook.sales.orders import ORDER_KEY, get_current_orders
from tillbook.sources import drops
from tillbook.sources.lake import QUARANTINE, SILVER, Lake
from tillbook.sources.scratch import materialize, scratch_scope
from tillbook.sources.versions import (
    ORDERS_PER_SHARD,
    MergeTable,
    order_number_sharding,
)


class BranchDimension:
    """The branch table, kept up to date from database exports."""

    def __init__(self, lake: Lake):
        self._lake = lake
        self.table = MergeTable(lake, SILVER, "current_branches")

    def start_from(self, branches: DataFrame) -> None:
        """Write the initial version, unless the table already exists."""
        self.table.start_from(branches)

    def merge(self, exports: DataFrame) -> DataFrame:
        """Upsert the latest export and return every branch with its old values and merge action."""
        with logged("branch merge"):
            version = self.table.next_version()
            changes = compare_branches(self.table.read(), get_latest_export(exports))
            changes = self._lake.overwrite(
                changes, SILVER, f"branch_changes/merge={version}"
            )
            merged = changes.select(schemas.BRANCHES.columns)
            self.table.merge(version, merged, lambda existing, snapshot: snapshot)
            return changes


class CurrentOrdersTable:
    """The latest version of each order, kept up to date from nightly files."""

    def __init__(self, lake: Lake, orders_per_shard: int = ORDERS_PER_SHARD):
        self._lake = lake
        self.table = MergeTable(
            lake, SILVER, "current_orders", **order_number_sharding(orders_per_shard)
        )

    def start_from(self, orders: DataFrame) -> None:
        """Initialize the table with the latest version of each order, unless it already exists."""
        self.table.start_from(get_current_orders(orders).select(schemas.ORDERS.columns))

    def merge(self, files: DataFrame) -> DataFrame:
        """Upsert the files' order records and return the merged table with each row's `action`.

        An order's latest record replaces the entire existing row, unless that row was received
        later. Only the shards that contain changed orders are read and rewritten.
        """
        with logged("order merge"), scratch_scope():
            key_cols = list(ORDER_KEY)
            version = self.table.next_version()
            partition_dir = f"merge={version}"
            validated = materialize(
                drops.validate_lines(files.filter(col("kind") != drops.ITEM))
            )
            self._lake.overwrite(
                drops.rejections(validated),
                QUARANTINE,
                f"order_rejections/{partition_dir}",
            )

            changes = self._lake.overwrite(
                self._changes(validated), SILVER, f"order_changes/{partition_dir}"
            )
            self.table.merge(
                version,
                changes.drop("action"),
                lambda existing, updates: updates.unionByName(
                    existing.join(updates, key_cols, "left_anti")
                ),
            )
            actions = changes.select(*key_cols, "action")
            merged = (
                self.table.read()
                .join(actions, key_cols, "left")
                .fillna("kept", ["action"])
            )
            return merged.select(*schemas.ORDERS.columns, "action")

    def _changes(self, validated: DataFrame) -> DataFrame:
        records = drops.parse_valid_records(validated, drops.ORDER).dropna(
            subset=list(ORDER_KEY)
        )
        latest = get_last_by_sequence(records, ORDER_KEY, ARRIVAL_ORDER)
        latest = materialize(latest.select(schemas.ORDERS.columns))
        existing = self.table.read_around(latest).select(
            *ORDER_KEY, col("received_at").alias("held")
        )
        is_new = col("held").isNull()
        return (
            latest.join(existing, list(ORDER_KEY), "left")
            .filter(is_new | (col("held") <= col("received_at")))
            .select(
                *latest.columns,
                when(is_new, "inserted").otherwise("updated").alias("action"),
            )
        )
