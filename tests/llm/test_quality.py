"""Tests for text statistics, the quality classifier and the quality rules."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    junk,
    prose,
    with_conflicting_columns,
)
from tillbook.llm.boosting import BoostingSettings, fit_forest
from tillbook.llm.quality_classifier import (
    QuadraticDiscriminant,
    drop_low_quality,
    score_quality,
    train_quality_classifier,
)
from tillbook.llm.quality_rules import apply_quality_rules, train_quality_rules
from tillbook.llm.sampling import bounded_sample
from tillbook.llm.text_stats import compute_text_stats

TEXTS = {n: (junk if n % 5 == 0 else prose)(n, 30 + n % 200) for n in range(600)}
HELD_OUT_IDS = range(400, 600)


@pytest.fixture(scope="module")
def corpus(spark):
    return with_conflicting_columns(create_documents_df(spark, TEXTS.items()))


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(n, int(n % 5 > 0)) for n in range(400)] + [
        (400, None),
        (None, 1),
        (9_999, 0),
    ]
    return spark.createDataFrame(rows, "doc_id long, label int")


@given(
    st.lists(
        st.sampled_from(
            ["a", "é#", " ", "\n", "\r", "\x0b", "\xa0", "a b c d e ", "😀<"]
        )
    )
)
def test_base_counts_match_brute_force(parts):
    text = "".join(parts)
    assert compute_text_stats(text.encode())[:5] == brute_force.base_counts(text)


def test_discriminant_matches_gaussian_posterior():
    rng = np.random.default_rng(0)
    features = np.concatenate(
        [rng.normal(0, 3, (300, 2)), rng.normal(0, 0.5, (100, 2))]
    )
    labels = np.repeat([0, 1], [300, 100])

    def weighted_density(label: int) -> np.ndarray:
        class_features = features[labels == label]
        covariance = np.cov(class_features.T, bias=True)
        centred = features - class_features.mean(axis=0)
        distance = np.einsum("ni,ij,nj->n", centred, np.linalg.inv(covariance), centred)
        return (
            (len(class_features) + 1)
            * np.exp(-distance / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    expected = weighted_density(1) / (weighted_density(0) + weighted_density(1))
    model = QuadraticDiscriminant.fit(features, labels, pooling=0, ridge=0)
    assert model.probability(features) == pytest.approx(expected)


def test_classifier_drops_only_junk_from_held_out_set(corpus, labels):
    filtered_df = drop_low_quality(corpus, train_quality_classifier(corpus, labels))
    assert filtered_df.columns == corpus.columns
    assert {n for n in collect_by_id(filtered_df) if n in HELD_OUT_IDS} == {
        n for n in HELD_OUT_IDS if n % 5
    }


def test_classifier_handles_edge_cases_and_scores_full_text(spark, corpus, labels):
    long_text = prose(1, 100_000)
    junk_suffix_text = long_text[:5_000] + " " + junk(0, 100_000)
    docs = create_documents_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (20, long_text),
            (21, junk_suffix_text),
            (None, "x"),
        ]
        * 2,
    )
    scores = collect_by_id(
        score_quality(docs, train_quality_classifier(corpus, labels))
    )
    assert all(0 <= row.score <= 1 for row in scores.values())
    assert scores[0].score == scores[1].score
    assert scores[20].score > 0.5 > scores[21].score


def test_models_reject_nothing_with_empty_or_positive_only_training_data(
    spark, corpus, labels
):
    empty_df = create_documents_df(spark, [])
    model = train_quality_classifier(corpus, labels.limit(0))
    assert drop_low_quality(corpus, model).count() == len(TEXTS)
    assert (
        score_quality(empty_df, train_quality_classifier(empty_df, labels)).count() == 0
    )
    positive_only_model = train_quality_classifier(corpus, labels.filter("label = 1"))
    assert drop_low_quality(corpus, positive_only_model).count() == len(TEXTS)
    forest = train_quality_rules(empty_df, labels)
    assert apply_quality_rules(corpus, forest).filter("kept = base_failed").count() == 0
    assert apply_quality_rules(empty_df, forest).count() == 0


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(1)
    features = rng.uniform(0, 1, (3_000, 3))
    oscillation = np.sin(9 * features)
    labels = (
        2 * features[:, 0] - 2 * features[:, 1] + oscillation.sum(axis=1) > 0
    ).astype(int)
    forest = fit_forest(
        features, labels, [1, -1, 0], BoostingSettings(trees=30, depth=4)
    )

    def compute_margin_deltas(feature_index: int) -> np.ndarray:
        grid = np.repeat(features[:50, None], 100, axis=1)
        grid[:, :, feature_index] = np.linspace(0, 1, 100)
        return np.diff(forest.margin(grid.reshape(-1, 3)).reshape(50, 100))

    assert (
        compute_margin_deltas(0).min() >= -1e-12 and compute_margin_deltas(0).max() > 0
    )
    assert (
        compute_margin_deltas(1).max() <= 1e-12 and compute_margin_deltas(1).min() < 0
    )
    assert compute_margin_deltas(2).min() < 0 < compute_margin_deltas(2).max()


def test_rules_keep_held_out_prose_and_reject_base_check_failures(
    spark, corpus, labels
):
    forest = train_quality_rules(corpus, labels)
    results = collect_by_id(apply_quality_rules(corpus, forest))
    assert [results[n].kept for n in HELD_OUT_IDS] == [n % 5 > 0 for n in HELD_OUT_IDS]

    boundary_text = "a b c d e 1 a b c d e " + " ".join(map(str, range(100, 139)))
    texts = [
        *EDGE_CASE_TEXTS[:4],
        "w " * 9,
        boundary_text[:-4],
        boundary_text,
        prose(2, 100_000),
    ]
    docs = create_documents_df(spark, [*enumerate(texts), (None, None)] * 2)
    edge_case_results = collect_by_id(apply_quality_rules(docs, forest))
    assert [edge_case_results[n].base_failed for n in range(len(texts))] == [
        True
    ] * 6 + [False] * 2
    assert not any(row.kept for row in edge_case_results.values() if row.base_failed)
    assert edge_case_results[7].n_words == 100_000


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    dfs = [spark.range(9_000, numPartitions=n) for n in (1, 5)]
    first, second = (bounded_sample(df, "id", 100).collect() for df in dfs)
    assert first == second and 70 < len(first) <= 100
