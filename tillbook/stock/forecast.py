"""Weekly demand forecasts per branch and product.

Most products sell a few units a month at any one branch, too few to show a trend. The forecast is
therefore the branch's current weekly volume, which is large enough to track closely, times the
product's share of it, which is averaged over a longer period and shrunk to its chain-wide share.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
)

from tillbook.operators.sizing import small_tasks
from tillbook.sales.demand import BRANCH_PRODUCT_KEY, compute_demand
from tillbook.sources.scratch import materialize


@dataclass(frozen=True)
class ForecastConfig:
    """Forecast model parameters.

    The model is fitted on all earlier weeks, with exponential decay set by the half-lives. A
    product gets a forecast if the branch has sold it within `active_weeks`. `prior_units` is the
    weight of the chain-wide product mix, in units of branch demand. Where mistyped quantities are
    common, `typo_factor` caps a week's units per line at that multiple of the chain-wide mean.
    """

    active_weeks: int = 12
    volume_half_life: float = 2.0
    share_half_life: float = 8.0
    prior_units: float = 100.0
    typo_factor: float | None = None

    def weekly_rates(self, history: DataFrame) -> DataFrame:
        """Estimate `forecast_units` per branch and product from history that ends at week -1."""
        if self.typo_factor is not None:
            mean_units_per_line = history.agg(F.sum("units") / F.sum("pairs")).scalar()
            max_units = col("pairs") * mean_units_per_line * self.typo_factor
            history = history.withColumn("units", least("units", max_units))
        weighted_demand = materialize(
            history.groupBy(*BRANCH_PRODUCT_KEY).agg(
                F.max("week").alias("last_week"),
                F.sum(self._fade(self.volume_half_life) * col("units")).alias("recent"),
                F.sum(self._fade(self.share_half_life) * col("units")).alias("longer"),
            )
        )
        chain_share = try_divide(
            "chain_units", weighted_demand.agg(F.sum("longer")).scalar()
        )
        chain_demand = materialize(
            weighted_demand.groupBy("product_id").agg(
                F.sum("longer").alias("chain_units")
            )
        )

        # Each branch now has one row per product, so the product count bounds the window partition.
        branch_window = Window.partitionBy("branch_id")
        volume = F.sum("recent").over(branch_window) * (
            1 - 0.5 ** (1 / self.volume_half_life)
        )
        share = col("blend") / (F.sum("longer").over(branch_window) + self.prior_units)
        return (
            weighted_demand.join(chain_demand, "product_id")
            .withColumn("blend", col("longer") + self.prior_units * chain_share)
            .withColumn("forecast_units", volume * share)
            .filter(col("last_week") >= -self.active_weeks)
            .select(*BRANCH_PRODUCT_KEY, "forecast_units")
        )

    @staticmethod
    def _fade(half_life: float) -> Column:
        return F.pow(0.5, (-1 - col("week")) / half_life)


def forecast_demand(
    orders: DataFrame,
    items: DataFrame,
    start: date,
    weeks: int = 4,
    config: ForecastConfig = ForecastConfig(),
) -> DataFrame:
    """Forecast weekly demand from `start` for each branch and product with recent demand.

    The model is fitted only on demand dated before `start`. Any demand already observed in the
    forecast horizon is included as `actual_units`.
    """
    with small_tasks(orders, items):
        weekly_demand = _weekly_demand(orders, items, start, weeks)
        forecasts = materialize(_forecast_with_actuals(weekly_demand, weeks, config))
    return forecasts.select(
        *BRANCH_PRODUCT_KEY,
        date_add(lit(start), col("week") * 7).alias("week_start"),
        "actual_units",
        "forecast_units",
    )


def backtest(
    orders: DataFrame,
    items: DataFrame,
    end: date,
    trials: int = 3,
    weeks: int = 4,
    config: ForecastConfig = ForecastConfig(),
) -> DataFrame:
    """Run a rolling-origin backtest over the last `trials` periods of `weeks` weeks before `end`.

    For each `start` and `weeks_ahead`, `error` is the RMSE across branches and products. The model
    is useful while that stays below `naive_error`, the RMSE of repeating the last observed week.
    """

    def rmse(prediction: Column) -> Column:
        return sqrt(avg(F.pow(prediction - col("actual_units"), 2)))

    def run_trial(weekly_demand: DataFrame, weeks_back: int) -> DataFrame:
        shifted = weekly_demand.withColumn("week", col("week") + weeks_back)
        last_week = shifted.filter(col("week") == -1).select(
            *BRANCH_PRODUCT_KEY, "units"
        )
        start = lit(end - timedelta(weeks=weeks_back))
        return (
            _forecast_with_actuals(shifted, weeks, config)
            .join(last_week, list(BRANCH_PRODUCT_KEY), "left")
            .groupBy(start.alias("start"), (col("week") + 1).alias("weeks_ahead"))
            .agg(
                count("*").alias("forecasts"),
                F.sum("actual_units").alias("actual_units"),
                F.sum("forecast_units").alias("forecast_units"),
                rmse(col("forecast_units")).alias("error"),
                rmse(coalesce("units", lit(0))).alias("naive_error"),
            )
        )

    with small_tasks(orders, items):
        weekly_demand = _weekly_demand(orders, items, end, 0)
        scores = [run_trial(weekly_demand, n * weeks) for n in range(1, trials + 1)]
        return materialize(reduce(DataFrame.unionByName, scores))


def _weekly_demand(
    orders: DataFrame, items: DataFrame, origin: date, weeks_after: int
) -> DataFrame:
    """Aggregate demand by week, up to `weeks_after` weeks past `origin`, where `week` 0 starts."""
    week = floor(datediff("order_date", lit(origin)) / 7).cast("int")
    date_filter = col("order_date") < origin + timedelta(weeks=weeks_after)
    return materialize(
        compute_demand(
            orders.withColumn("week", week),
            items,
            [*BRANCH_PRODUCT_KEY, "week"],
            date_filter,
        )
    )


def _forecast_with_actuals(
    weekly_demand: DataFrame, weeks: int, config: ForecastConfig
) -> DataFrame:
    """Fit on the weeks before week 0, forecast from week 0 onward and join the actual demand."""
    return (
        config.weekly_rates(weekly_demand.filter(col("week") < 0))
        .withColumn("week", explode(sequence(lit(0), lit(weeks - 1))))
        .join(
            weekly_demand.filter(col("week") >= 0),
            [*BRANCH_PRODUCT_KEY, "week"],
            "left",
        )
        .withColumn("actual_units", coalesce("units", lit(0)))
        .select(*BRANCH_PRODUCT_KEY, "week", "actual_units", "forecast_units")
    )
