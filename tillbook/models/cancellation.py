"""Predict cancellation probability from features available when an order is placed."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    count,
    count_if,
    dayofweek,
    exp,
    get,
    lit,
    log,
    log1p,
    lower,
    rint,
    trim,
    when,
)

from tillbook.functions.orders import CANCELLED, COMPLETED, DELIVERED, has_status
from tillbook.functions.text import clean_address, has_content
from tillbook.operators.skew import dimension_join
from tillbook.sales.orders import get_current_orders
from tillbook.sources.scratch import materialize

# Smoothing prior: at this many orders, the branch and chain cancellation rates have equal weight.
_PRIOR_ORDERS = 50
_BINS_PER_UNIT = 5
_WEEKEND_DAYS = (1, 7)
_OUTPUT_COLUMNS = ["branch_id", "order_id", "cancelled", "risk"]


def predict_cancellation_risk(orders: DataFrame, score_from: date) -> DataFrame:
    """Train on completed or cancelled orders before `score_from`, and score those on or after it.

    The model is a logistic regression. Each branch is target-encoded as its smoothed cancellation
    rate, so model size is independent of the number of branches. Features are binned, so one pass
    aggregates the training orders into a small table of weighted samples.
    """
    settled_orders = materialize(
        get_current_orders(orders)
        .filter(has_status(COMPLETED, CANCELLED) & col("order_date").isNotNull())
        .select(
            "branch_id",
            "order_id",
            (col("order_date") < score_from).alias("is_past"),
            has_status(CANCELLED).alias("cancelled"),
            array(*_build_order_features()).alias("features"),
        )
    )
    train_df = settled_orders.filter("is_past")
    scoring_df = settled_orders.filter(~col("is_past"))
    num_orders, num_cancelled = train_df.agg(count("*"), count_if("cancelled")).first()
    chain_rate = (num_cancelled + 0.5) / (num_orders + 1)
    if num_cancelled in (0, num_orders):
        return scoring_df.withColumn("risk", lit(chain_rate)).select(_OUTPUT_COLUMNS)

    rate = (count_if("cancelled") + _PRIOR_ORDERS * chain_rate) / (
        count("*") + _PRIOR_ORDERS
    )
    branch_rates = materialize(train_df.groupBy("branch_id").agg(rate.alias("rate")))

    def with_branch_feature(df: DataFrame) -> DataFrame:
        rate = coalesce("rate", lit(chain_rate))
        features = array_append("features", _discretize(log(rate / (1 - rate))))
        joined_df = dimension_join(df, branch_rates, ["branch_id"], "left")
        return joined_df.withColumn("features", features)

    weighted_samples = materialize(
        with_branch_feature(train_df)
        .groupBy("features")
        .agg(
            count("*").alias("orders"), avg(col("cancelled").cast("int")).alias("label")
        )
    )
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="orders", regParam=1e-4, tol=1e-4
    )
    model = regression.fit(
        weighted_samples.withColumn("features", array_to_vector("features"))
    )

    terms = [
        get("features", i) * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    risk = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    return (
        with_branch_feature(scoring_df).withColumn("risk", risk).select(_OUTPUT_COLUMNS)
    )


def _discretize(value: Column) -> Column:
    return rint(value * _BINS_PER_UNIT) / _BINS_PER_UNIT


def _build_order_features() -> list[Column]:
    """Build the feature columns. Amounts are log-scaled so a 100x typo does not distort the fit."""
    total = col("order_total")
    fee = col("delivery_fee")
    features = [
        lower(trim("channel")) == DELIVERED.lower(),
        has_content(clean_address()),
        dayofweek("order_date").isin(*_WEEKEND_DAYS),
        total > 0,
        when(total > 0, _discretize(log(total))),
        fee > 0,
        when(fee > 0, _discretize(log1p(fee))),
        when(fee > 0, _discretize(log1p(fee)) ** 2),
    ]
    return [coalesce(feature.cast("double"), lit(0.0)) for feature in features]
