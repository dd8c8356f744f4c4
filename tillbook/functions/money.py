"""Monetary expressions. Amounts use decimal types so that sums do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def round_to_cents(amount: Column | str) -> Column:
    """Round to cents, with ties rounded away from zero."""
    return F.round(amount, 2).cast(MONEY)


def money_sum(amount: Column | str) -> Column:
    """Return the sum rounded to cents, or null if there are no values."""
    return F.round(F.sum(amount), 2).cast(MONEY_TOTAL)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Return the sum rounded to cents, or zero if there are no values."""
    return coalesce(money_sum(amount), lit(0).cast(MONEY_TOTAL))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid decimal precision loss. Return null if `denominator` is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
