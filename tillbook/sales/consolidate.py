"""The wide sales table: one row per order header and matching line, with ids resolved to names.

Lines have no `branch_id`, so `order_id` is the only join key. Order ids reused across branches and
duplicate rows cause join fan-out. All joins are inner joins, so rows with null or unmatched ids
are dropped. `tillbook.quality.keys` measures both effects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.functions.money import MONEY, round_to_cents
from tillbook.functions.orders import line_uid, order_month, order_year
from tillbook.operators.skew import dimension_join, fits_broadcast, many_to_many_join
from tillbook.sources.tables import Dimensions, SalesTables


def with_product(
    df: DataFrame,
    dimensions: Dimensions,
    how: str = "inner",
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Add the product name."""
    return dimension_join(df, dimensions.products, ["product_id"], how, keyed_like)


def with_state_and_country(
    branches: DataFrame, dimensions: Dimensions, how: str = "inner"
) -> DataFrame:
    """Add the state name, country id and country name."""
    with_state = dimension_join(
        branches, dimensions.states, ["state_id"], how, skewed=False
    )
    return dimension_join(
        with_state, dimensions.countries, ["country_id"], how, skewed=False
    )


def with_geography(
    df: DataFrame, dimensions: Dimensions, how: str = "inner", totals: bool = False
) -> DataFrame:
    """Add the branch name and the ids and names of its state and country.

    Set `totals` if `df` is pre-aggregated per branch and therefore not skewed on `branch_id`.
    """
    if all(
        map(
            fits_broadcast,
            (dimensions.branches, dimensions.states, dimensions.countries),
        )
    ):
        with_branch = dimension_join(df, dimensions.branches, ["branch_id"], how)
        return with_state_and_country(with_branch, dimensions, how)
    # The branch table can outgrow a broadcast. Join the dimensions first to shuffle `df` only once.
    branches = with_state_and_country(dimensions.branches, dimensions, how)
    return dimension_join(df, branches, ["branch_id"], how, skewed=not totals)


def select_wide_columns(order_lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the wide table's columns from joined headers and lines with dimension names added."""
    return order_lines.select(
        line_uid(),
        "channel",
        "order_date",
        col("order_total").cast(MONEY),
        "delivery_address",
        round_to_cents("delivery_fee").alias("delivery_fee"),
        "status",
        "quantity",
        round_to_cents("item_value").alias("item_value"),
        "note",
        order_year(),
        order_month(),
        "product",
        "branch",
        "state",
        "country",
        *keep,
    )


def consolidate(
    tables: SalesTables, always_shuffle: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the wide table from the six input tables, appending the id columns listed in `keep`.

    Geography is joined to the headers before the fan-out. The product name is joined last to avoid
    shuffling it with the lines. By default Spark may broadcast a small side, which suits nightly
    incremental loads; `always_shuffle` forces a shuffle join to spread the fan-out over all cores.
    """
    orders = tables.orders.drop("received_at")
    items = tables.items.drop("received_at")
    keys_to_drop = {"branch_id", "state_id", "country_id"} - set(keep)
    headers = with_geography(orders, tables.dimensions).drop(*keys_to_drop)
    lines = items.hint("merge") if always_shuffle else items
    order_lines = many_to_many_join(
        headers, lines, ["order_id"], keyed_like=(orders, items)
    )
    return select_wide_columns(
        with_product(order_lines, tables.dimensions, keyed_like=items), keep
    )
