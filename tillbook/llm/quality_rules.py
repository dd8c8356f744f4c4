"""Filter documents using two fixed rules and boosted trees trained on quality labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tillbook.llm.boosting import BoostingSettings, Forest, fit_forest
from tillbook.llm.text_stats import (
    TextStats,
    compute_features,
    build_stats_matrix,
    collect_training_stats,
)
from tillbook.shipping import ship_library

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Increasing these rates never raises the score, and increasing `variety` never lowers it.
MONOTONE_CONSTRAINTS = {
    "symbol_rate": -1,
    "shout_rate": -1,
    "stutter_rate": -1,
    "repeat_rate": -1,
    "duplicate_line_rate": -1,
    "variety": 1,
}


def train_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Train on at most `max_rows` documents whose `label` in `labels` is 1 (good) or 0.

    Null labels are ignored. With no labels, the model accepts every text.
    """
    stats, targets = collect_training_stats(docs, labels, max_rows)
    constraints = [
        MONOTONE_CONSTRAINTS.get(name, 0) for name in compute_features(stats)
    ]
    return fit_forest(_build_feature_matrix(stats), targets, constraints, settings)


def apply_quality_rules(docs: DataFrame, forest: Forest) -> DataFrame:
    """Add the `TextStats` counts, the model's `score`, and the `base_failed` and `kept` flags.

    The fixed rules reject text with fewer than `MIN_WORDS` words (including null or empty text) or
    more than `MAX_REPEAT_PERCENT` percent repeated words. Other rows are kept if they score at
    least 0.5. Each row is evaluated independently on its full text, so duplicates get the same
    result and empty input gives empty output. Memory use is about 25 times the text size. Existing
    columns with the output names, including `score`, are replaced.
    """
    ship_library(docs.sparkSession)
    count_cols = TextStats._fields

    @arrow_udf(", ".join([*(f"{name} long" for name in count_cols), "score double"]))
    def compute_metrics(texts: pa.Array) -> pa.Array:
        stats = build_stats_matrix(texts)
        columns = [
            *np.ascontiguousarray(stats.T),
            forest.probability(_build_feature_matrix(stats)),
        ]
        return pa.StructArray.from_arrays(columns, [*count_cols, "score"])

    metrics = compute_metrics("text")
    n_words = col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return (
        docs.withColumn("score", metrics)
        .withColumns({name: col("score")[name] for name in (*count_cols, "score")})
        .withColumns({"base_failed": failed, "kept": ~failed & (col("score") >= 0.5)})
    )


def _build_feature_matrix(stats: np.ndarray) -> np.ndarray:
    return np.column_stack(list(compute_features(stats).values()))
