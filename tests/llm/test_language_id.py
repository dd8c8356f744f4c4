"""Tests for the byte-level network and language identification."""

from __future__ import annotations

from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tillbook.llm.byte_network import (
    WINDOW_BYTES,
    ByteNetwork,
    NetworkSettings,
    fit_network,
)
from tillbook.llm.language_id import (
    LanguageModel,
    identify_languages,
    sample_labelled_windows,
    train_language_model,
)

LANGUAGES = list(SYLLABLES)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, prose(n, 60, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(150)]
    rows += [
        (200, None, "xx"),
        (201, "123", "xx"),
        (202, "no label", None),
        (None, "ther", "en"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows, "lang"))
    return train_language_model(docs, settings=NetworkSettings(steps=150))


def test_gradients_match_finite_differences():
    settings = NetworkSettings(filters_per_width=2, steps=2)
    trained = fit_network([b"abcabc", b"xyz"], np.array([0, 1]), 2, settings)
    assert not trained.filters[2 * settings.embedding_size :, :2].any()
    weights = [weight.astype(float) for weight in astuple(trained)]
    network = ByteNetwork(*weights)
    rng = np.random.default_rng(0)
    windows = rng.integers(0, 256, (4, WINDOW_BYTES))
    labels = np.array([0, 1, 1, 0])

    def compute_loss() -> float:
        return -network.log_probabilities(windows)[np.arange(4), labels].mean()

    for weight, gradient in zip(weights, network.gradients(windows, labels)):
        loss_before = compute_loss()
        step = rng.normal(0, 1e-7, weight.shape)
        weight += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-12
        )


def test_held_out_accuracy(spark, model):
    rows = [(n, prose(n, 6 + n % 40, LANGUAGES[n % 3])) for n in range(1_000, 1_300)]
    result = collect_by_id(
        identify_languages(
            with_conflicting_columns(create_documents_df(spark, rows)), model
        )
    )
    assert model.languages == ("de", "en", "fi")
    assert sum(row.lang_pred == LANGUAGES[n % 3] for n, row in result.items()) >= 297


def test_predicts_from_full_text_and_returns_undetermined_without_letters(spark, model):
    mostly_finnish = prose(1, 20_000, "en") + prose(2, 40_000, "fi")
    rows = [
        (0, None),
        (1, ""),
        (2, "12 😀 !"),
        (3, "語"),
        (4, mostly_finnish),
        (None, "schung"),
    ]
    result = collect_by_id(
        identify_languages(create_documents_df(spark, rows * 2), model)
    )
    assert [(result[n].lang_pred, result[n].score) for n in range(3)] == [
        ("und", 0)
    ] * 3
    assert result[3].lang_pred in LANGUAGES
    assert result[4].lang_pred == "fi" and 0.55 < result[4].score < 0.8


def test_samples_training_windows_across_full_text(spark):
    text = "".join(f"w{n:0{WINDOW_BYTES - 1}}" for n in range(2_000))
    docs = create_documents_df(spark, [(1, text, "en")], "lang")
    all_windows = sorted(
        bytes(row.window) for row in sample_labelled_windows(docs, 10, 2_000).collect()
    )
    assert b"".join(all_windows) == text.encode()
    sampled_ids = [
        int(row.window[1:]) for row in sample_labelled_windows(docs, 10, 200).collect()
    ]
    assert len(sampled_ids) <= 200 and {n // 200 for n in sampled_ids} == set(range(10))


def test_breaks_language_ties_alphabetically(model):
    zero_network = ByteNetwork(*map(np.zeros_like, astuple(model.network)))
    languages, scores = LanguageModel(model.languages, zero_network).predict(
        pa.array(["ther"])
    )
    assert (languages[0], scores[0]) == ("de", pytest.approx(1 / 3))


def test_handles_empty_input(spark, model):
    empty_docs = create_documents_df(spark, [], "lang")
    assert identify_languages(empty_docs, model).count() == 0
    result = identify_languages(
        create_documents_df(spark, [(1, "words")]), train_language_model(empty_docs)
    )
    assert result.first().lang_pred == "und"
