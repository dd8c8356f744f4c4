"""Branch dimension history, derived from monthly snapshots of the branch table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    get,
    lag,
    max_by,
    sort_array,
    struct,
    when,
)

from tillbook.functions.money import money_sum
from tillbook.functions.orders import order_year
from tillbook.operators.temporal import as_of_join
from tillbook.sales.orders import compute_daily_revenue

_ATTRIBUTE_COLUMNS = ("branch", "state_id")


def get_latest_export(exports: DataFrame, before: date | None = None) -> DataFrame:
    """Return the latest branch snapshot, considering only dates earlier than `before` if given."""
    exports = exports.filter(col("export_date") < before) if before else exports
    latest_date = exports.agg(F.max("export_date")).scalar()
    return (
        exports.filter(col("export_date") == latest_date)
        .select("branch_id", *_ATTRIBUTE_COLUMNS)
        .distinct()
    )


def compare_branches(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge the source and target branch tables and label each branch with its merge `action`.

    Source values take precedence, including nulls. Branches missing from the source are marked
    `absent` but retained, because historical sales reference them.
    """
    old = target.select("branch_id", struct(*_ATTRIBUTE_COLUMNS).alias("old"))
    new = source.select("branch_id", struct(*_ATTRIBUTE_COLUMNS).alias("new"))
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "absent")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    return old.join(new, "branch_id", "full").select(
        "branch_id",
        *(coalesce("new", "old")[name].alias(name) for name in _ATTRIBUTE_COLUMNS),
        *(col("old")[name].alias(f"old_{name}") for name in _ATTRIBUTE_COLUMNS),
        action.alias("action"),
    )


def build_branch_history(exports: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each branch's name and state.

    Consecutive snapshots with unchanged attributes form one version. `valid_to` is the date of the
    first snapshot after that version, or null if it is current. A branch that is missing from a
    snapshot starts a new version when it reappears.
    """
    # The number of export dates bounds the size of this array and of each window partition.
    export_dates = exports.agg(sort_array(collect_set("export_date"))).scalar()
    next_export_date = get(
        "dumps", array_position("dumps", col("export_date")).cast("int")
    )
    snapshots = (
        exports.distinct()
        .withColumn("dumps", export_dates)
        .select(
            "branch_id",
            *_ATTRIBUTE_COLUMNS,
            "export_date",
            next_export_date.alias("next_dump"),
        )
    )

    branch_window = Window.partitionBy("branch_id").orderBy("export_date")
    is_same_version = (
        lag("next_dump").over(branch_window).eqNullSafe(col("export_date"))
    )
    for name in _ATTRIBUTE_COLUMNS:
        is_same_version &= lag(name).over(branch_window).eqNullSafe(col(name))
    return (
        snapshots.withColumn("starts", ~is_same_version)
        .withColumn("version_no", count_if("starts").over(branch_window).cast("int"))
        .groupBy("branch_id", "version_no", *_ATTRIBUTE_COLUMNS)
        .agg(
            F.min("export_date").alias("valid_from"),
            max_by("next_dump", "export_date").alias("valid_to"),
        )
    )


def compute_sales_by_state_as_of(
    orders: DataFrame, exports: DataFrame, states: DataFrame
) -> DataFrame:
    """Aggregate completed sales by year and the branch's state as of the order date.

    Sales that predate a branch's first snapshot are grouped under a null state.
    """
    branch_states = exports.select("branch_id", "export_date", "state_id").distinct()
    daily_revenue = as_of_join(
        compute_daily_revenue(orders),
        branch_states,
        ["branch_id"],
        "order_date",
        "export_date",
    )
    return (
        daily_revenue.groupBy(order_year(), "state_id")
        .agg(
            F.sum("orders").alias("orders"),
            money_sum("revenue").alias("revenue"),
            count_distinct("branch_id").alias("branch_count"),
        )
        .join(states, "state_id", "left")
        .select("order_year", "state_id", "state", "orders", "revenue", "branch_count")
    )
