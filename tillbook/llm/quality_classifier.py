"""Score document quality with regularised quadratic discriminant analysis of text statistics.

Each class is a Gaussian over transformed statistics. Its covariance is shrunk toward that of all
documents and toward the identity (Friedman, "Regularized Discriminant Analysis", 1989), so that a
rate which is always zero in good text does not let a single stray symbol dominate the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tillbook.llm.text_stats import (
    compute_features,
    build_stats_matrix,
    collect_training_stats,
)
from tillbook.shipping import ship_library

THRESHOLD = 0.5

# Repetition rates are excluded: good text often repeats a line, which makes them too heavy-tailed
# for a Gaussian. Highly repetitive text is still caught by `variety`.
FEATURES = (
    "symbol_rate",
    "shout_rate",
    "stutter_rate",
    "capital_rate",
    "stop_rate",
    "word_length",
    "variety",
)


@dataclass(frozen=True)
class Gaussian:
    """A class's mean, the inverse of its covariance's Cholesky factor, and its constant terms."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(axis=1)
        return self.log_weight - mahalanobis / 2


@dataclass(frozen=True)
class QuadraticDiscriminant:
    bad: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        pooling: float = 0.02,
        ridge: float = 1e-3,
    ) -> QuadraticDiscriminant:
        """Fit a Gaussian per class. Unless both labels occur, only the smoothed priors differ."""

        def compute_moments(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            mean = rows.sum(axis=0) / max(1, len(rows))
            return mean, (rows - mean).T @ (rows - mean) / max(1, len(rows))

        pooled_cov = compute_moments(features)[1]

        def fit_gaussian(label: int) -> Gaussian:
            mean, cov = compute_moments(
                features[labels == label] if len(set(labels)) == 2 else features
            )
            shrunk_cov = (
                (1 - pooling) * cov + pooling * pooled_cov + ridge * np.eye(len(mean))
            )
            return Gaussian.of(
                mean, shrunk_cov, (np.sum(labels == label) + 1) / (len(labels) + 2)
            )

        return cls(fit_gaussian(0), fit_gaussian(1))

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior of label 1: the sigmoid of the difference in log densities."""
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def extract_features(stats: np.ndarray) -> np.ndarray:
    """Return the features with a square root transform, which stabilises the variance of rates."""
    rates = compute_features(stats)
    return np.sqrt(np.column_stack([rates[name] for name in FEATURES]))


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> QuadraticDiscriminant:
    """Train on at most `max_rows` documents whose `label` in `labels` is 1 (good) or 0.

    Null labels are ignored. With no labels, every text scores 0.5 and passes the threshold.
    """
    stats, targets = collect_training_stats(docs, labels, max_rows)
    return QuadraticDiscriminant.fit(extract_features(stats), targets)


def score_quality(docs: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """Add a quality `score` from 0 to 1, computed only from each document's full text.

    Null text is scored as empty text, which shows no defects. Rows are scored independently without
    a shuffle, so duplicates get the same score and empty input gives empty output. Memory use is
    about 25 times the text size. An existing `score` column is replaced; rename it first to keep it.
    """
    return docs.withColumn("score", _score_column(docs, model))


def drop_low_quality(docs: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """Keep the rows that score at least `THRESHOLD`, with their columns unchanged."""
    return docs.filter(_score_column(docs, model) >= THRESHOLD)


def _score_column(docs: DataFrame, model: QuadraticDiscriminant) -> Column:
    ship_library(docs.sparkSession)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(extract_features(build_stats_matrix(texts))))

    return score("text")
