"""Validate order headers and quarantine invalid rows for the branches to correct."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from tillbook.functions.orders import IN_STORE, STATUSES, has_status
from tillbook.job_log import logged
from tillbook.operators.skew import dimension_join
from tillbook.sources.lake import QUARANTINE, SILVER, Lake
from tillbook.threads import run_concurrently

VALID_ORDERS_TABLE = "valid_orders"
INVALID_ORDERS_TABLE = "invalid_orders"


def _build_validation_rules() -> dict[str, Column]:
    """Return the header validation predicates by rule name. A null result counts as a failure."""
    fee = coalesce("delivery_fee", lit(0))
    return {
        "order_id": col("order_id").isNotNull(),
        "branch": col("_known_branch"),
        "date": col("order_date") <= col("received_at").cast("date"),
        "total": col("order_total") >= 0,
        "fee": (fee == 0) | ((fee > 0) & ~col("channel").eqNullSafe(IN_STORE)),
        "status": has_status(*STATUSES.values()),
    }


def with_validation_errors(orders: DataFrame, branches: DataFrame) -> DataFrame:
    """Add a `faults` column of comma-separated failed rule names, empty for a valid header."""
    known_branches = branches.select("branch_id", lit(True).alias("_known_branch"))
    errors = [
        when(~rule.eqNullSafe(True), name)
        for name, rule in _build_validation_rules().items()
    ]
    return dimension_join(orders, known_branches, ["branch_id"], "left").select(
        *orders.columns, concat_ws(",", *errors).alias("faults")
    )


def validate_and_write_orders(
    lake: Lake, orders: DataFrame, branches: DataFrame
) -> DataFrame:
    """Write valid headers to silver and invalid ones to quarantine, and return the invalid rows."""
    with logged("order validation"):
        validated = with_validation_errors(orders, branches)
        is_valid = col("faults") == ""
        valid = validated.filter(is_valid).drop("faults")
        invalid = validated.filter(~is_valid)
        writes = {
            VALID_ORDERS_TABLE: partial(
                lake.overwrite, valid, SILVER, VALID_ORDERS_TABLE
            ),
            INVALID_ORDERS_TABLE: partial(
                lake.overwrite, invalid, QUARANTINE, INVALID_ORDERS_TABLE
            ),
        }
        return run_concurrently(lake.spark, writes)[INVALID_ORDERS_TABLE]
